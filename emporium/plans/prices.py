"""What products cost at their previous sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.plans.cleaned_tables_sql import with_tables
from emporium.plans.shop import ShopTables


def previous_sale_price(items: DataFrame, latest: DataFrame) -> DataFrame:
    """Each order line beside the price of its product at the last sale before its own.

    Sales at one moment count as one, at their lowest price. A product's history is cut into
    months: within a month the previous sale is the row before, and the first sales of a
    month look to the last month that has any. So no task reads more than a month of a best seller.
    """
    sold = latest.filter("order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL").select(
        "order_id", F.col("order_purchase_timestamp").alias("sold_at"))
    lines = (items.filter("product_id IS NOT NULL").select("order_id", "order_item_id", "product_id", "price").join(sold, "order_id")
             .withColumn("month", F.trunc("sold_at", "month")))
    moments = (lines.groupBy("product_id", "month", "sold_at").agg(F.min("price").alias("lowest"))
               .withColumn("sale", F.when(F.col("lowest").isNotNull(), F.struct("sold_at", "lowest"))))
    earlier = Window.partitionBy("product_id", "month").orderBy("sold_at").rowsBetween(Window.unboundedPreceding, -1)
    months = Window.partitionBy("product_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    carried = (moments.groupBy("product_id", "month").agg(F.max("sale").alias("last"))
               .withColumn("carried", F.last("last", ignorenulls=True).over(months)).drop("last"))
    previous = (moments.withColumn("same_month", F.last("sale", ignorenulls=True).over(earlier))
                .join(carried, ["product_id", "month"])
                .select("product_id", "month", "sold_at", F.coalesce("same_month", "carried").alias("previous")))
    before, price = F.col("previous.lowest"), F.col("price")
    return (lines.join(previous, ["product_id", "month", "sold_at"])
            .select("order_id", "order_item_id", "product_id", "sold_at", "price",
                    F.col("previous.sold_at").alias("previous_sold_at"), before.alias("previous_price"),
                    F.when(before != 0, 100 * (price - before).cast("double") / before.cast("double")).alias("change_pct")))


def run_previous_sale_price(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return previous_sale_price(t.clean_order_items, t.latest_order_state)


# Reference SQL (DuckDB dialect, raw tables as views).
PREVIOUS_SALE_PRICE_SQL = with_tables("clean_order_items", "latest_order_state") + """,
lines AS (SELECT i.order_id, i.order_item_id, i.product_id, o.order_purchase_timestamp AS sold_at, i.price
          FROM clean_order_items i JOIN latest_order_state o ON o.order_id = i.order_id
          WHERE i.product_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL),
found AS (SELECT *, (SELECT max(p.sold_at) FROM lines p WHERE p.product_id = l.product_id AND p.sold_at < l.sold_at
                                                              AND p.price IS NOT NULL) AS previous_sold_at FROM lines l),
priced AS (SELECT *, (SELECT min(p.price) FROM lines p WHERE p.product_id = f.product_id AND p.sold_at = f.previous_sold_at) AS previous_price
           FROM found f)
SELECT *, CASE WHEN previous_price <> 0 THEN 100 * CAST(price - previous_price AS DOUBLE) / CAST(previous_price AS DOUBLE) END AS change_pct
FROM priced
"""
