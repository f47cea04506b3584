"""Customer analytics at person grain.

A person is a non-NULL ``customer_unique_id``; each order names a
``customer_id`` (a new one per order), linked to its person through the
customer table. A person's orders are the distinct non-NULL order ids of the
current order state reached through any of the person's customer ids.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.dates import whole_days_between, year_month
from emporium.functions.money import percentage
from emporium.plans.shop import ShopTables
from emporium.plans.cleaned_tables_sql import with_tables

REVENUE = "decimal(29,2)"


def person_orders(latest: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct (customer_unique_id, order_id, order_purchase_timestamp)."""
    links = (customers.filter(F.col("customer_unique_id").isNotNull()
                              & F.col("customer_id").isNotNull())
             .select("customer_id", "customer_unique_id").distinct())
    orders = (latest.filter(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull())
              .select("order_id", "customer_id", "order_purchase_timestamp"))
    return (orders.join(links, "customer_id")
            .select("customer_unique_id", "order_id", "order_purchase_timestamp").distinct())


def repeat_purchase_rate(po: DataFrame) -> DataFrame:
    per_person = po.groupBy("customer_unique_id").agg(F.count_distinct("order_id").alias("n"))
    return (per_person.agg(F.count(F.lit(1)).alias("n_persons"),
                           F.count_if(F.col("n") >= 2).alias("n_repeat"))
            .withColumn("repeat_pct", percentage("n_repeat", "n_persons")))


def customer_rfm(po: DataFrame, fact: DataFrame, latest: DataFrame, as_of=None) -> DataFrame:
    """Recency, frequency and spend per person.

    Spend is pre-aggregated per order over the fact rows from lines (each
    fact row counting), then summed over the person's orders, so no person is
    joined to raw fact rows.
    """
    if as_of is None:
        as_of = latest.agg(F.max("order_purchase_timestamp")).scalar()
    elif not hasattr(as_of, "alias"):
        as_of = F.lit(as_of).cast("timestamp_ntz")
    bought = po.filter(F.col("order_purchase_timestamp").isNotNull())
    spend = (fact.filter(F.col("order_item_id").isNotNull() & F.col("order_id").isNotNull())
             .groupBy("order_id").agg(F.sum("item_total").alias("__spend")))
    per_order = bought.join(spend, "order_id", "left")
    return (per_order.groupBy("customer_unique_id")
            .agg(F.min("order_purchase_timestamp").alias("first_purchase"),
                 F.max("order_purchase_timestamp").alias("last_purchase"),
                 F.count_distinct("order_id").alias("n_orders"),
                 F.coalesce(F.sum("__spend"), F.lit(0)).cast(REVENUE).alias("monetary"))
            .withColumn("recency_days", whole_days_between(F.col("last_purchase"), as_of)))


def cohort_retention(po: DataFrame) -> DataFrame:
    """Persons active per (first-purchase month, months since)."""
    bought = po.filter(F.col("order_purchase_timestamp").isNotNull())
    first = (bought.groupBy("customer_unique_id")
             .agg(F.min("order_purchase_timestamp").alias("__first")))
    month_index = lambda ts: F.year(ts) * 12 + F.month(ts)
    active = (bought.join(first, "customer_unique_id")
              .select("customer_unique_id",
                      year_month("__first", null_label=None).alias("cohort_month"),
                      (month_index(F.col("order_purchase_timestamp"))
                       - month_index(F.col("__first"))).cast("int").alias("month_offset"))
              .distinct())
    sizes = (first.groupBy(year_month("__first", null_label=None).alias("cohort_month"))
             .agg(F.count(F.lit(1)).alias("cohort_size")))
    counts = active.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("n_active"))
    return (counts.join(sizes, "cohort_month")
            .select("cohort_month", "month_offset", "n_active", "cohort_size",
                    percentage("n_active", "cohort_size").alias("retention_pct"))
            .orderBy("cohort_month", "month_offset"))


def customers_by_state(customers: DataFrame, latest: DataFrame) -> DataFrame:
    """Customer records, persons and orders per state (NULL state a group)."""
    base = (customers.groupBy("customer_state")
            .agg(F.count_distinct("customer_id").alias("n_customer_ids"),
                 F.count_distinct("customer_unique_id").alias("n_persons")))
    ids = (customers.filter(F.col("customer_id").isNotNull())
           .select("customer_state", "customer_id").distinct())
    orders = (latest.filter(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull())
              .select("customer_id", "order_id"))
    per_state = (ids.join(orders, "customer_id")
                 .groupBy("customer_state").agg(F.count_distinct("order_id").alias("__n")))
    joined = base.join(per_state, base["customer_state"].eqNullSafe(per_state["customer_state"]), "left")
    return joined.select(base["customer_state"], "n_customer_ids", "n_persons",
                         F.coalesce(F.col("__n"), F.lit(0)).cast("bigint").alias("n_orders"))


def approx_distinct_persons_monthly(po: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct buying persons per purchase month (HyperLogLog,
    relative standard deviation at most ``rsd``); orders are counted exactly.

    Each order is brought together first and counted with its first person. A distinct
    count beside the estimate would keep a sketch of many kilobytes for every order.
    """
    sketch_size = math.ceil(2 * math.log2(1.04 / rsd))
    bought = po.filter(F.col("order_purchase_timestamp").isNotNull())
    orders = (bought.groupBy(year_month("order_purchase_timestamp", null_label=None).alias("year_month"), "order_id")
              .agg(F.collect_set("customer_unique_id").alias("persons")))
    return (orders.select("year_month", F.posexplode("persons").alias("place", "person"))
            .groupBy("year_month")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("person", sketch_size)).alias("n_persons_approx"),
                 F.count_if(F.col("place") == 0).alias("n_orders"))
            .orderBy("year_month"))


# ---------------------------------------------------------------- jobs

def _po(t: ShopTables) -> DataFrame:
    return person_orders(t.latest_order_state, t.dim_customers)


def run_repeat_purchase_rate(spark: SparkSession, root: str) -> DataFrame:
    return repeat_purchase_rate(_po(ShopTables(spark, root)))


def run_customer_rfm(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return customer_rfm(_po(t), t.fact_order_items_left, t.latest_order_state)


def run_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return cohort_retention(_po(ShopTables(spark, root)))


def run_customers_by_state(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return customers_by_state(t.dim_customers, t.latest_order_state)


def run_approx_distinct_persons_monthly(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_persons_monthly(_po(ShopTables(spark, root)))


# Reference SQL (DuckDB dialect, raw tables as views) for the customer reports.
CUSTOMERS_BY_STATE_SQL = with_tables("dim_customers", "latest_order_state") + """
SELECT s.customer_state, s.n_customer_ids, s.n_persons, coalesce(o.n_orders, 0) AS n_orders
FROM (SELECT customer_state, count(DISTINCT customer_id) AS n_customer_ids,
             count(DISTINCT customer_unique_id) AS n_persons
      FROM dim_customers GROUP BY customer_state) s
LEFT JOIN (SELECT c.customer_state, count(DISTINCT l.order_id) AS n_orders
           FROM (SELECT DISTINCT customer_state, customer_id FROM dim_customers) c
           JOIN latest_order_state l ON l.customer_id = c.customer_id
           GROUP BY c.customer_state) o
  ON o.customer_state IS NOT DISTINCT FROM s.customer_state
"""

REPEAT_PURCHASE_RATE_SQL = with_tables("dim_customers", "latest_order_state") + """
SELECT count(*) AS n_persons, count(*) FILTER (WHERE n >= 2) AS n_repeat,
       CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE n >= 2) / count(*) END
         AS repeat_pct
FROM (SELECT c.customer_unique_id, count(DISTINCT l.order_id) AS n
      FROM dim_customers c JOIN latest_order_state l ON l.customer_id = c.customer_id
      WHERE c.customer_unique_id IS NOT NULL AND l.order_id IS NOT NULL
      GROUP BY c.customer_unique_id)
"""


_PERSON_ORDERS = """
person_orders AS (
  SELECT DISTINCT c.customer_unique_id AS person, l.order_id, l.order_purchase_timestamp AS ts
  FROM dim_customers c JOIN latest_order_state l ON l.customer_id = c.customer_id
  WHERE c.customer_unique_id IS NOT NULL AND l.order_id IS NOT NULL
    AND l.order_purchase_timestamp IS NOT NULL)
"""

CUSTOMER_RFM_SQL = with_tables("dim_customers", "latest_order_state", "fact_order_items") + """,
""" + _PERSON_ORDERS + """
SELECT p.person AS customer_unique_id, p.first_purchase, p.last_purchase, p.n_orders,
       coalesce(m.monetary, 0) AS monetary,
       CAST(floor(date_diff('microsecond', p.last_purchase,
                            (SELECT max(order_purchase_timestamp) FROM latest_order_state))
                  / 86400000000.0) AS BIGINT) AS recency_days
FROM (SELECT person, min(ts) AS first_purchase, max(ts) AS last_purchase,
             count(DISTINCT order_id) AS n_orders
      FROM person_orders GROUP BY person) p
LEFT JOIN (SELECT po.person, sum(f.item_total) AS monetary
           FROM (SELECT DISTINCT person, order_id FROM person_orders) po
           JOIN fact_order_items f ON f.order_id = po.order_id AND f.order_item_id IS NOT NULL
           GROUP BY po.person) m
  ON m.person = p.person
"""

COHORT_RETENTION_SQL = with_tables("dim_customers", "latest_order_state") + """,
""" + _PERSON_ORDERS + """,
firsts AS (SELECT person, min(ts) AS first_ts FROM person_orders GROUP BY person),
active AS (
  SELECT strftime(f.first_ts, '%Y-%m') AS cohort_month,
         CAST((year(o.ts) * 12 + month(o.ts)) - (year(f.first_ts) * 12 + month(f.first_ts))
              AS INTEGER) AS month_offset,
         o.person
  FROM person_orders o JOIN firsts f ON f.person = o.person),
sizes AS (SELECT strftime(first_ts, '%Y-%m') AS cohort_month, count(*) AS cohort_size
          FROM firsts GROUP BY 1)
SELECT a.cohort_month, a.month_offset, count(DISTINCT a.person) AS n_active, s.cohort_size,
       100.0 * count(DISTINCT a.person) / s.cohort_size AS retention_pct
FROM active a JOIN sizes s ON s.cohort_month = a.cohort_month
GROUP BY a.cohort_month, a.month_offset, s.cohort_size
"""
