"""Orders as self-contained documents, and where each buyer lived over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.operators.cleaning import keep_last_per_key
from emporium.plans.cleaned_tables_sql import with_tables
from emporium.plans.shop import ShopTables, latest_order_state
from emporium.sources.tables import EXPORT_INDEX

# Fields of the entries nested in an order document; entries are sorted by them.
ITEM_FIELDS = ("order_item_id", "product_id", "seller_id", "price", "freight_value")
PAYMENT_FIELDS = ("payment_sequential", "payment_type", "payment_installments", "payment_value")
REVIEW_FIELDS = ("review_id", "review_score", "review_creation_date")


def current_customers(customers: DataFrame) -> DataFrame:
    """The last row of each customer_id in export order; rows without one are left out."""
    return keep_last_per_key(customers.filter("customer_id IS NOT NULL"), "customer_id", EXPORT_INDEX)


def order_documents(latest: DataFrame, customers: DataFrame, items: DataFrame, payments: DataFrame,
                    reviews: DataFrame) -> DataFrame:
    """One row per order with its buyer, and its lines, payments and reviews as sorted lists.

    Each list is built before it is joined, so lines and payments do not multiply each
    other. An order without entries has an empty list.
    """
    buyers = current_customers(customers).select("customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_state")
    docs = (latest.filter("order_id IS NOT NULL")
            .select("order_id", "customer_id", "order_status", "order_purchase_timestamp")
            .join(buyers, "customer_id", "left").drop("customer_id"))
    for name, rows, fields in (("items", items, ITEM_FIELDS), ("payments", payments, PAYMENT_FIELDS),
                               ("reviews", reviews, REVIEW_FIELDS)):
        lists = (rows.filter("order_id IS NOT NULL").groupBy("order_id")
                 .agg(F.sort_array(F.collect_list(F.struct(*fields))).alias(name)))
        docs = docs.join(lists, "order_id", "left").withColumn(
            name, F.coalesce(name, F.array().cast(lists.schema[name].dataType)))
    return docs


def _periods(stays: DataFrame, *within: str) -> DataFrame:
    """Joins consecutive stays at one address; ``since`` orders them, n_orders adds up."""
    order = Window.partitionBy(*within).orderBy("since")
    address = F.struct("customer_zip_code_prefix", "customer_state")
    before = F.lag(address).over(order)
    return (stays.withColumn("moved", (before.isNull() | ~before.eqNullSafe(address)).cast("int"))
            .withColumn("period", F.sum("moved").over(order))
            .groupBy(*within, "period", "customer_zip_code_prefix", "customer_state")
            .agg(F.min("since").alias("since"), F.sum("n_orders").alias("n_orders")))


def person_address_history(latest: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per person and period at one address (zip prefix and state), in time.

    Periods are found within each month first, then over the months, so that a person
    with very many orders is not one task's work.
    """
    buyers = (current_customers(customers).filter("customer_unique_id IS NOT NULL")
              .select("customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_state"))
    stays = (latest.filter("order_purchase_timestamp IS NOT NULL").join(buyers, "customer_id")
             .select("customer_unique_id", "customer_zip_code_prefix", "customer_state",
                     F.struct("order_purchase_timestamp", "source_index").alias("since"), F.lit(1).alias("n_orders"),
                     F.trunc("order_purchase_timestamp", "month").alias("month")))
    periods = _periods(_periods(stays, "customer_unique_id", "month").drop("period"), "customer_unique_id")
    next_one = F.lead("since.order_purchase_timestamp").over(Window.partitionBy("customer_unique_id").orderBy("period"))
    return periods.select("customer_unique_id", F.col("period").cast("int").alias("period"), "customer_zip_code_prefix",
                          "customer_state", F.col("since.order_purchase_timestamp").alias("valid_from"),
                          next_one.alias("valid_to"), "n_orders")


# ---------------------------------------------------------------- jobs

def run_order_documents(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return order_documents(t.latest_order_state, t.raw("customers"), t.clean_order_items, t.clean_order_pymts, t.clean_order_reviews)


def run_person_address_history(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    orders = t.raw("shop_orders").select(EXPORT_INDEX, "order_id", "customer_id", "order_purchase_timestamp")
    return person_address_history(latest_order_state(orders), t.raw("customers"))


# Reference SQL (DuckDB dialect, raw tables as views); it leaves the lists of an order unsorted.
_BUYERS = """,
buyers AS (SELECT * FROM customers WHERE customer_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY "index" DESC) = 1)
"""

ORDER_DOCUMENTS_SQL = (with_tables("latest_order_state", "clean_order_items", "clean_order_pymts", "clean_order_reviews")
                       + _BUYERS + "SELECT o.order_id, order_status, order_purchase_timestamp, customer_unique_id, "
                       "customer_zip_code_prefix, customer_state, " + ", ".join(
    f"coalesce((SELECT list(row({', '.join(fields)})) FROM {table} e "
    f"WHERE e.order_id = o.order_id), []) AS {name}" for name, table, fields in (
        ("items", "clean_order_items", ITEM_FIELDS), ("payments", "clean_order_pymts", PAYMENT_FIELDS),
        ("reviews", "clean_order_reviews", REVIEW_FIELDS)))
    + " FROM latest_order_state o LEFT JOIN buyers b ON b.customer_id = o.customer_id WHERE o.order_id IS NOT NULL")

PERSON_ADDRESS_HISTORY_SQL = with_tables("latest_order_state") + _BUYERS + """,
stays AS (SELECT customer_unique_id AS person, customer_zip_code_prefix AS zip, customer_state AS state,
                 order_purchase_timestamp AS bought, source_index
          FROM latest_order_state o JOIN buyers b ON b.customer_id = o.customer_id
          WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
marked AS (SELECT *, row_number() OVER w = 1 OR lag(zip) OVER w IS DISTINCT FROM zip
                     OR lag(state) OVER w IS DISTINCT FROM state AS moved
           FROM stays WINDOW w AS (PARTITION BY person ORDER BY bought, source_index)),
numbered AS (SELECT *, sum(CAST(moved AS INT)) OVER (PARTITION BY person ORDER BY bought, source_index) AS period FROM marked)
SELECT person AS customer_unique_id, CAST(period AS INT) AS period, zip AS customer_zip_code_prefix, state AS customer_state,
       min(bought) AS valid_from, lead(min(bought)) OVER (PARTITION BY person ORDER BY period) AS valid_to, count(*) AS n_orders
FROM numbered GROUP BY person, period, zip, state
"""
