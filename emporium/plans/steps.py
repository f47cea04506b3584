"""Single steps of the batch, each runnable on its own over the raw tables.

The batch composes these operators (index removal, date parsing, repeats
removed, the product fill, the null policy, the merge-tag counts, and the
scalar measures of the fact). Running one alone on the full tables lets a team
time it, look at its output, or rerun it after changing only that step. Every
job here is a narrow projection or filter of one scan, or one aggregation, so
none adds a shuffle beyond what its step needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.dates import parse_timestamp, whole_days_between, year_month
from emporium.functions.money import line_total, percentage
from emporium.operators.cleaning import (
    dedup_rows,
    drop_columns,
    drop_export_index,
    drop_incomplete_rows,
    fill_missing,
    parse_date_columns,
)
from emporium.operators.joins import MERGE_COL, MERGE_TAGS
from emporium.plans.shop import DATE_COLUMNS, PRODUCT_FILL, REVIEW_COMMENT_COLUMNS, ShopTables
from emporium.sources.sql_tables import sink_compatible
from emporium.sources.tables import EXPORT_INDEX, RAW_TABLES
from emporium.plans.cleaned_tables_sql import parsed, with_tables

# How missing values are treated per table: products are filled then rows
# still incomplete are dropped; every other table keeps its NULLs.
MISSING_VALUE_POLICY = {"products": "fill_then_drop"}


def apply_missing_value_policy(name: str, df: DataFrame) -> DataFrame:
    """The table with its missing-value policy applied."""
    if MISSING_VALUE_POLICY.get(name) == "fill_then_drop":
        return drop_incomplete_rows(fill_missing(df, PRODUCT_FILL))
    return df


def missing_value_policy_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: its policy and the rows before and after applying it.

    One aggregation per table; the row counts come from a single pass that
    counts all rows and the rows the policy keeps.
    """
    parts = []
    for name, df in tables.items():
        policy = MISSING_VALUE_POLICY.get(name, "keep")
        if policy == "fill_then_drop":
            filled = fill_missing(df, PRODUCT_FILL)
            complete = F.lit(True)
            for c in filled.columns:
                complete = complete & F.col(f"`{c}`").isNotNull()
            counts = filled.agg(F.count(F.lit(1)).alias("n_rows_in"),
                                F.count_if(complete).alias("n_rows_out"))
        else:
            counts = df.agg(F.count(F.lit(1)).alias("n_rows_in"),
                            F.count(F.lit(1)).alias("n_rows_out"))
        parts.append(counts.select(F.lit(name).alias("table_name"), F.lit(policy).alias("policy"),
                                   "n_rows_in", "n_rows_out"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def join_match_counts(tagged: dict[str, DataFrame]) -> DataFrame:
    """(relation, _merge, n_rows) for each tagged join, all three tags present.

    One aggregation per relation with a conditional count per tag, so tags
    without rows still show 0.
    """
    parts = []
    for relation, df in tagged.items():
        aggs = [F.count_if(F.col(MERGE_COL) == F.lit(t)).alias(t) for t in MERGE_TAGS]
        rows = [F.struct(F.lit(relation).alias("relation"), F.lit(t).alias(MERGE_COL),
                         F.col(t).alias("n_rows")) for t in MERGE_TAGS]
        parts.append(df.agg(*aggs).select(F.inline(F.array(*rows))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def parsed_date_texts(raw_orders: DataFrame) -> DataFrame:
    """Each order date text beside its parsed value, one row per (row, column)."""
    cols = list(DATE_COLUMNS["shop_orders"])
    long = raw_orders.select(
        F.col(EXPORT_INDEX), "order_id",
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text"))
                           for c in cols])))
    return long.withColumn("parsed", parse_timestamp("text"))


def status_shares(raw_orders: DataFrame) -> DataFrame:
    """Rows per raw order status and their percentage of all order rows."""
    counts = raw_orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("n_rows"))
    total = counts.agg(F.sum("n_rows")).first()[0] or 0
    return counts.select("order_status", "n_rows", percentage("n_rows", F.lit(total)).alias("pct"))


# ---------------------------------------------------------------- jobs

def run_drop_export_index(spark: SparkSession, root: str) -> DataFrame:
    return drop_export_index(ShopTables(spark, root).raw("shop_orders"))


def run_parse_date_columns(spark: SparkSession, root: str) -> DataFrame:
    raw = drop_export_index(ShopTables(spark, root).raw("shop_orders"))
    return parse_date_columns(raw, DATE_COLUMNS["shop_orders"])


def run_dedup_rows(spark: SparkSession, root: str) -> DataFrame:
    return dedup_rows(drop_export_index(ShopTables(spark, root).raw("customers")))


def run_drop_unused_columns(spark: SparkSession, root: str) -> DataFrame:
    raw = drop_export_index(ShopTables(spark, root).raw("order_reviews"))
    return drop_columns(raw, REVIEW_COMMENT_COLUMNS)


def run_fill_missing(spark: SparkSession, root: str) -> DataFrame:
    return fill_missing(drop_export_index(ShopTables(spark, root).raw("products")), PRODUCT_FILL)


def run_drop_incomplete_rows(spark: SparkSession, root: str) -> DataFrame:
    return drop_incomplete_rows(drop_export_index(ShopTables(spark, root).raw("products")))


def run_missing_value_policy(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return missing_value_policy_report(
        {n: t.geoloc_first_per_zip if n == "geoloc" else dedup_rows(drop_export_index(t.raw(n)))
         for n in RAW_TABLES})


def run_filter_delivered(spark: SparkSession, root: str) -> DataFrame:
    return ShopTables(spark, root).fact_order_items.filter(F.col("delivery_days").isNotNull())


def run_sink_type_coercion(spark: SparkSession, root: str) -> DataFrame:
    """Orders with their delivery time as an interval, made storable as text."""
    orders = ShopTables(spark, root).clean_orders
    timed = orders.select("order_id", "order_purchase_timestamp", "order_delivered_customer_date",
                          (F.col("order_delivered_customer_date")
                           - F.col("order_purchase_timestamp")).alias("delivery_time"))
    return sink_compatible(timed)


def run_join_match_counts(spark: SparkSession, root: str) -> DataFrame:
    from emporium.plans.audits import orders_customers, orders_payments
    t = ShopTables(spark, root)
    return join_match_counts({
        "orders_customers": orders_customers(t.clean_orders, t.dim_customers),
        "orders_payments": orders_payments(t.clean_orders, t.clean_order_pymts),
        "customers_geoloc": t.fact_customers_geoloc})


def run_item_total(spark: SparkSession, root: str) -> DataFrame:
    items = ShopTables(spark, root).clean_order_items
    return items.select("order_id", "order_item_id", "price", "freight_value",
                        line_total("price", "freight_value").alias("item_total"))


def run_year_month(spark: SparkSession, root: str) -> DataFrame:
    orders = ShopTables(spark, root).clean_orders
    return orders.select("order_id", "order_purchase_timestamp",
                         year_month("order_purchase_timestamp").alias("year_month"))


def run_delivery_days(spark: SparkSession, root: str) -> DataFrame:
    orders = ShopTables(spark, root).clean_orders
    return orders.select("order_id", "order_purchase_timestamp", "order_delivered_customer_date",
                         whole_days_between("order_purchase_timestamp",
                                            "order_delivered_customer_date").alias("delivery_days"))


def run_parse_timestamp(spark: SparkSession, root: str) -> DataFrame:
    return parsed_date_texts(ShopTables(spark, root).raw("shop_orders"))


def run_percentage(spark: SparkSession, root: str) -> DataFrame:
    return status_shares(ShopTables(spark, root).raw("shop_orders"))


# Reference SQL (DuckDB dialect, raw tables as views) for the single steps.
DROP_EXPORT_INDEX_SQL = 'SELECT * EXCLUDE ("index") FROM shop_orders'

PARSE_DATE_COLUMNS_SQL = (
    "SELECT order_id, customer_id, order_status, "
    + ", ".join(f"{parsed(c)} AS {c}" for c in DATE_COLUMNS["shop_orders"])
    + " FROM shop_orders")

DEDUP_ROWS_SQL = 'SELECT DISTINCT * EXCLUDE ("index") FROM customers'

DROP_UNUSED_COLUMNS_SQL = (
    'SELECT * EXCLUDE ("index", review_comment_title, review_comment_message) FROM order_reviews')

_FILLED_PRODUCTS = (
    "SELECT product_id, coalesce(product_category_name, 'Inconnu') AS product_category_name, "
    "product_name_lenght, coalesce(product_description_lenght, 0) AS product_description_lenght, "
    "coalesce(product_photos_qty, 0) AS product_photos_qty, product_weight_g, product_length_cm, "
    "product_height_cm, product_width_cm FROM products")

FILL_MISSING_SQL = _FILLED_PRODUCTS

DROP_INCOMPLETE_ROWS_SQL = (
    'SELECT * FROM (SELECT * EXCLUDE ("index") FROM products) WHERE COLUMNS(*) IS NOT NULL')

MISSING_VALUE_POLICY_SQL = with_tables("dim_products", "geoloc_first_per_zip") + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, "
    + ("'fill_then_drop' AS policy, " if t == "products" else "'keep' AS policy, ")
    + f"(SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (\"index\") FROM {t})) AS n_rows_in, "
    + ("(SELECT count(*) FROM dim_products)" if t == "products" else
       f"(SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (\"index\") FROM {t}))")
    + " AS n_rows_out"
    for t in RAW_TABLES if t != "geoloc") + """
UNION ALL SELECT 'geoloc', 'keep', count(*), count(*) FROM geoloc_first_per_zip"""

FILTER_DELIVERED_SQL = (with_tables("fact_order_items")
                        + "SELECT * FROM fact_order_items WHERE delivery_days IS NOT NULL")

JOIN_MATCH_COUNTS_SQL = with_tables("clean_orders", "dim_customers", "clean_order_pymts",
                                    "fact_customers_geoloc") + """,
tagged AS (
  SELECT 'orders_customers' AS relation,
         CASE WHEN o.o AND c.c THEN 'both' WHEN o.o THEN 'left_only' ELSE 'right_only' END AS _merge
  FROM (SELECT customer_id, TRUE AS o FROM clean_orders) o
  FULL OUTER JOIN (SELECT customer_id, TRUE AS c FROM dim_customers) c
    ON o.customer_id IS NOT DISTINCT FROM c.customer_id
  UNION ALL
  SELECT 'orders_payments',
         CASE WHEN o.o AND p.p THEN 'both' WHEN o.o THEN 'left_only' ELSE 'right_only' END
  FROM (SELECT order_id, TRUE AS o FROM clean_orders) o
  FULL OUTER JOIN (SELECT order_id, TRUE AS p FROM clean_order_pymts) p
    ON o.order_id IS NOT DISTINCT FROM p.order_id
  UNION ALL
  SELECT 'customers_geoloc', _merge FROM fact_customers_geoloc)
SELECT r.relation, t._merge, count(g._merge) AS n_rows
FROM (VALUES ('orders_customers'), ('orders_payments'), ('customers_geoloc')) r(relation)
CROSS JOIN (VALUES ('both'), ('left_only'), ('right_only')) t(_merge)
LEFT JOIN tagged g ON g.relation = r.relation AND g._merge = t._merge
GROUP BY r.relation, t._merge
"""

ITEM_TOTAL_SQL = with_tables("clean_order_items") + (
    "SELECT order_id, order_item_id, price, freight_value, price + freight_value AS item_total "
    "FROM clean_order_items")

YEAR_MONTH_SQL = with_tables("clean_orders") + (
    "SELECT order_id, order_purchase_timestamp, "
    "coalesce(strftime(order_purchase_timestamp, '%Y-%m'), 'NaT') AS year_month FROM clean_orders")

DELIVERY_DAYS_SQL = with_tables("clean_orders") + (
    "SELECT order_id, order_purchase_timestamp, order_delivered_customer_date, "
    "CAST(floor(date_diff('microsecond', order_purchase_timestamp, "
    "order_delivered_customer_date) / 86400000000.0) AS BIGINT) AS delivery_days FROM clean_orders")

PARSE_TIMESTAMP_SQL = "\nUNION ALL\n".join(
    f"SELECT \"index\", order_id, '{c}' AS column_name, {c} AS text, {parsed(c)} AS parsed "
    "FROM shop_orders" for c in DATE_COLUMNS["shop_orders"])

PERCENTAGE_SQL = (
    "SELECT order_status, count(*) AS n_rows, 100.0 * count(*) / sum(count(*)) OVER () AS pct "
    "FROM shop_orders GROUP BY order_status")
