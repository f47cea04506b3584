"""Approximate summaries that stay small and mergeable at any scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.plans.shop import ShopTables


def approx_delivery_percentiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of delivery days per purchase month.

    ``percentile_approx`` keeps a mergeable quantile summary per group whose
    rank error is at most 1/``accuracy`` of the group size; the values it
    returns occur in the data.
    """
    d = F.col("delivery_days")
    q = F.percentile_approx(d, [0.5, 0.9, 0.99], accuracy)
    return (fact.filter(d.isNotNull()).groupBy("year_month")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
            .select("year_month", "n", F.col("__q")[0].cast("bigint").alias("p50"),
                    F.col("__q")[1].cast("bigint").alias("p90"),
                    F.col("__q")[2].cast("bigint").alias("p99"))
            .orderBy("year_month"))


def approx_top_products(items: DataFrame, share: float = 0.005) -> DataFrame:
    """Products holding at least ``share`` of all order lines, ranked.

    Line counts per product come from one grouping with map-side partial
    counts (a hot product costs one row per map task), which makes the
    estimates exact; the share test then keeps at most 1/``share`` products,
    so the ranking window sees a bounded number of rows.
    """
    lines = items.filter(F.col("product_id").isNotNull())
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("est_lines"))
    total = lines.agg(F.count(F.lit(1))).scalar()
    heavy = counts.filter(F.col("est_lines").cast("double") >= total.cast("double") * F.lit(share))
    w = Window.orderBy(F.desc("est_lines"), F.asc("product_id"))
    return heavy.select("product_id", "est_lines", F.row_number().over(w).cast("int").alias("rank"))


def run_approx_delivery_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_delivery_percentiles(ShopTables(spark, root).fact_order_items)


def run_approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    return approx_top_products(ShopTables(spark, root).clean_order_items)
