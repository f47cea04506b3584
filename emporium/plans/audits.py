"""Key audits between the cleaned tables.

The exports enforce no keys; these jobs measure how well they link. Every
comparison treats NULL keys as equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.money import percentage
from emporium.operators.joins import MERGE_COL, anti_join, merge, merge_counts, semi_join
from emporium.plans.shop import ShopTables
from emporium.plans.cleaned_tables_sql import with_tables


def orders_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Full outer join of orders and customers on customer_id, tagged."""
    return merge(orders, customers, "customer_id", how="full", indicator=True)


def orders_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Full outer join of orders and payments on order_id, tagged; an order
    repeats once per payment."""
    return merge(orders, payments, "order_id", how="full", indicator=True)


def missing_payments(orders_payments_df: DataFrame) -> DataFrame:
    """Orders without any payment: the ``left_only`` rows of the audit."""
    return orders_payments_df.filter(F.col(MERGE_COL) == F.lit("left_only"))


def integrity_audit(relations: dict[str, DataFrame]) -> DataFrame:
    """(relation, _merge, n_rows): three tags per relation, zeros included."""
    parts = [merge_counts(df).select(F.lit(name).alias("relation"), MERGE_COL, "n_rows")
             for name, df in relations.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orders_without_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return anti_join(orders, customers, "customer_id").select("order_id", "customer_id")


def customers_without_order(customers: DataFrame, orders: DataFrame) -> DataFrame:
    return anti_join(customers, orders, "customer_id")


def valid_reviews(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Reviews whose order exists; each review once however many order rows match."""
    return semi_join(reviews, orders, "order_id")


def orphan_reviews(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """(n_reviews, n_valid, n_orphans) in one pass: each review is tagged by a
    left join to the distinct order ids."""
    keys = orders.select(F.col("order_id").alias("__k")).distinct().withColumn("__hit", F.lit(True))
    tagged = reviews.join(keys, reviews["order_id"].eqNullSafe(keys["__k"]), "left")
    return (tagged.agg(F.count(F.lit(1)).alias("n_reviews"),
                       F.count_if(F.col("__hit").isNotNull()).alias("n_valid"))
            .withColumn("n_orphans", F.col("n_reviews") - F.col("n_valid")))


def geoloc_unmatched_rate(customers_geoloc: DataFrame) -> DataFrame:
    return (customers_geoloc
            .agg(F.count_if(F.col(MERGE_COL) == F.lit("left_only")).alias("n_unmatched"),
                 F.count(F.lit(1)).alias("n_rows"))
            .withColumn("unmatched_pct", percentage("n_unmatched", "n_rows")))


def distinct_zip_counts(customers: DataFrame, geoloc: DataFrame) -> DataFrame:
    """Distinct zip prefixes among customers and among locations; NULL is one
    value (a grouping, not ``count_distinct``, which skips NULL)."""
    def count_keys(df, col, source):
        return (df.groupBy(col).agg(F.lit(1).alias("__one"))
                .agg(F.count(F.lit(1)).alias("n_distinct_zips"))
                .select(F.lit(source).alias("source"), "n_distinct_zips"))
    return (count_keys(customers, "customer_zip_code_prefix", "customers")
            .unionByName(count_keys(geoloc, "geolocation_zip_code_prefix", "geoloc")))


def missing_zip_codes(customers: DataFrame, geoloc: DataFrame) -> DataFrame:
    """Distinct customer zips that no location row has (set difference; a NULL
    customer zip is listed unless locations also hold a NULL zip)."""
    return (customers.select("customer_zip_code_prefix")
            .subtract(geoloc.select(F.col("geolocation_zip_code_prefix")
                                    .alias("customer_zip_code_prefix"))))


# ---------------------------------------------------------------- jobs

def run_orders_customers(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return orders_customers(t.clean_orders, t.dim_customers)


def run_orders_payments(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return orders_payments(t.clean_orders, t.clean_order_pymts)


def run_missing_payments(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return missing_payments(orders_payments(t.clean_orders, t.clean_order_pymts))


def run_integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return integrity_audit({
        "orders_customers": orders_customers(t.clean_orders, t.dim_customers),
        "orders_payments": orders_payments(t.clean_orders, t.clean_order_pymts),
    })


def run_orders_without_customer(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return orders_without_customer(t.clean_orders, t.dim_customers)


def run_customers_without_order(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return customers_without_order(t.dim_customers, t.clean_orders)


def run_valid_reviews(spark: SparkSession, root: str) -> DataFrame:
    return ShopTables(spark, root).valid_reviews


def run_orphan_reviews(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return orphan_reviews(t.clean_order_reviews, t.clean_orders)


def run_geoloc_match_counts(spark: SparkSession, root: str) -> DataFrame:
    return merge_counts(ShopTables(spark, root).fact_customers_geoloc)


def run_geoloc_unmatched_rate(spark: SparkSession, root: str) -> DataFrame:
    return geoloc_unmatched_rate(ShopTables(spark, root).fact_customers_geoloc)


def run_distinct_zip_counts(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return distinct_zip_counts(t.dim_customers, t.raw("geoloc"))


def run_missing_zip_codes(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return missing_zip_codes(t.dim_customers, t.raw("geoloc"))


# Reference SQL (DuckDB dialect, raw tables as views) for the audits.
ORDERS_CUSTOMERS_SQL = with_tables("clean_orders", "dim_customers") + """
SELECT o.order_id, coalesce(o.customer_id, c.customer_id) AS customer_id,
       o.order_status, o.order_purchase_timestamp, o.order_approved_at,
       o.order_delivered_carrier_date, o.order_delivered_customer_date,
       o.order_estimated_delivery_date, c.customer_unique_id, c.customer_zip_code_prefix,
       c.customer_city, c.customer_state,
       CASE WHEN o.o_present AND c.c_present THEN 'both'
            WHEN o.o_present THEN 'left_only' ELSE 'right_only' END AS _merge
FROM (SELECT *, TRUE AS o_present FROM clean_orders) o
FULL OUTER JOIN (SELECT *, TRUE AS c_present FROM dim_customers) c
  ON o.customer_id IS NOT DISTINCT FROM c.customer_id
"""

ORDERS_PAYMENTS_SQL = with_tables("clean_orders", "clean_order_pymts") + """
SELECT coalesce(o.order_id, p.order_id) AS order_id, o.customer_id, o.order_status,
       o.order_purchase_timestamp, o.order_approved_at, o.order_delivered_carrier_date,
       o.order_delivered_customer_date, o.order_estimated_delivery_date,
       p.payment_sequential, p.payment_type, p.payment_installments, p.payment_value,
       CASE WHEN o.o_present AND p.p_present THEN 'both'
            WHEN o.o_present THEN 'left_only' ELSE 'right_only' END AS _merge
FROM (SELECT *, TRUE AS o_present FROM clean_orders) o
FULL OUTER JOIN (SELECT *, TRUE AS p_present FROM clean_order_pymts) p
  ON o.order_id IS NOT DISTINCT FROM p.order_id
"""

MISSING_PAYMENTS_SQL = ("SELECT * FROM (" + ORDERS_PAYMENTS_SQL
                        + ") WHERE _merge = 'left_only'")

INTEGRITY_AUDIT_SQL = """
SELECT r.relation, t._merge, coalesce(n.n_rows, 0) AS n_rows
FROM (VALUES ('orders_customers'), ('orders_payments')) r(relation)
CROSS JOIN (VALUES ('both'), ('left_only'), ('right_only')) t(_merge)
LEFT JOIN (
  SELECT 'orders_customers' AS relation, _merge, count(*) AS n_rows
  FROM (""" + ORDERS_CUSTOMERS_SQL + """) GROUP BY _merge
  UNION ALL
  SELECT 'orders_payments' AS relation, _merge, count(*) AS n_rows
  FROM (""" + ORDERS_PAYMENTS_SQL + """) GROUP BY _merge
) n ON n.relation = r.relation AND n._merge = t._merge
"""

ORDERS_WITHOUT_CUSTOMER_SQL = with_tables("clean_orders", "dim_customers") + """
SELECT order_id, customer_id FROM clean_orders o
WHERE NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_id IS NOT DISTINCT FROM o.customer_id)
"""

CUSTOMERS_WITHOUT_ORDER_SQL = with_tables("clean_orders", "dim_customers") + """
SELECT * FROM dim_customers c
WHERE NOT EXISTS (SELECT 1 FROM clean_orders o WHERE o.customer_id IS NOT DISTINCT FROM c.customer_id)
"""

VALID_REVIEWS_SQL = with_tables("valid_reviews") + "SELECT * FROM valid_reviews"

ORPHAN_REVIEWS_SQL = with_tables("valid_reviews") + """
SELECT (SELECT count(*) FROM clean_order_reviews) AS n_reviews,
       (SELECT count(*) FROM valid_reviews) AS n_valid,
       (SELECT count(*) FROM clean_order_reviews) - (SELECT count(*) FROM valid_reviews) AS n_orphans
"""

GEOLOC_MATCH_COUNTS_SQL = with_tables("fact_customers_geoloc") + """
SELECT t._merge, count(f._merge) AS n_rows
FROM (VALUES ('both'), ('left_only'), ('right_only')) t(_merge)
LEFT JOIN fact_customers_geoloc f ON f._merge = t._merge
GROUP BY t._merge
"""

GEOLOC_UNMATCHED_RATE_SQL = with_tables("fact_customers_geoloc") + """
SELECT count(*) FILTER (WHERE _merge = 'left_only') AS n_unmatched, count(*) AS n_rows,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE 100.0 * count(*) FILTER (WHERE _merge = 'left_only') / count(*) END AS unmatched_pct
FROM fact_customers_geoloc
"""

DISTINCT_ZIP_COUNTS_SQL = with_tables("dim_customers") + """
SELECT 'customers' AS source,
       count(DISTINCT customer_zip_code_prefix) + max(CASE WHEN customer_zip_code_prefix IS NULL THEN 1 ELSE 0 END) AS n_distinct_zips
FROM dim_customers
UNION ALL
SELECT 'geoloc' AS source,
       count(DISTINCT geolocation_zip_code_prefix) + max(CASE WHEN geolocation_zip_code_prefix IS NULL THEN 1 ELSE 0 END)
FROM geoloc
"""

MISSING_ZIP_CODES_SQL = with_tables("dim_customers") + """
SELECT DISTINCT customer_zip_code_prefix FROM dim_customers c
WHERE NOT EXISTS (SELECT 1 FROM geoloc g
                  WHERE g.geolocation_zip_code_prefix IS NOT DISTINCT FROM c.customer_zip_code_prefix)
"""
