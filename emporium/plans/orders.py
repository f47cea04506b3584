"""Order-level analytics: current order state, statuses, delivery timing,
payments and baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from emporium.functions.dates import whole_days_between, year_month
from emporium.functions.money import percentage
from emporium.operators.cleaning import keep_last_per_key, parse_date_columns
from emporium.plans.shop import DATE_COLUMNS, ShopTables, latest_order_state
from emporium.sources.tables import EXPORT_INDEX
from emporium.plans.cleaned_tables_sql import with_tables

REVENUE = "decimal(29,2)"


def upsert_order_state(current: DataFrame | None, batch_raw: DataFrame) -> DataFrame:
    """Merge a batch of raw order snapshots into the current-state table.

    The state holds one row per order_id; a row is replaced only by a row of
    larger ``source_index``, so applying the same batch again changes nothing
    and any split of the input into batches ends in the same state.
    """
    parsed = parse_date_columns(batch_raw, DATE_COLUMNS["shop_orders"])
    incoming = parsed.withColumnRenamed(EXPORT_INDEX, "source_index")
    cols = [c for c in incoming.columns if c != "source_index"] + ["source_index"]
    incoming = incoming.select(*cols)
    union = incoming if current is None else current.select(*cols).unionByName(incoming)
    return keep_last_per_key(union, "order_id", "source_index")


def order_key_conflicts(clean_orders: DataFrame) -> DataFrame:
    """Order ids still on several rows after cleaning (conflicting snapshots)."""
    return (clean_orders.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("order_status").alias("n_statuses"))
            .filter(F.col("n_rows") >= 2))


def normalized_status(c: str = "order_status"):
    return F.lower(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))


def order_status_monthly(latest: DataFrame) -> DataFrame:
    return (latest.groupBy(year_month("order_purchase_timestamp").alias("year_month"),
                           normalized_status().alias("status"))
            .agg(F.count(F.lit(1)).alias("n_orders"))
            .orderBy("year_month", "status"))


def late_delivery_rate_monthly(latest: DataFrame) -> DataFrame:
    """Share of delivered orders that arrived on a later calendar day than
    estimated, per purchase month."""
    done = latest.filter(F.col("order_delivered_customer_date").isNotNull()
                         & F.col("order_estimated_delivery_date").isNotNull()
                         & F.col("order_purchase_timestamp").isNotNull())
    late = F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")
    return (done.groupBy(year_month("order_purchase_timestamp").alias("year_month"))
            .agg(F.count(F.lit(1)).alias("n_delivered"), F.count_if(late).alias("n_late"))
            .withColumn("late_pct", percentage("n_late", "n_delivered"))
            .orderBy("year_month"))


def seller_late_delivery_rate(latest: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller: delivered orders holding at least one of the seller's lines,
    how many arrived on a later calendar day than estimated, and that share,
    worst sellers first. Each order counts once per seller, at its latest
    snapshot.

    The lines join the orders on ``order_id`` first; the repeats of a seller
    within an order are then removed on that same partitioning, so no extra
    shuffle is needed. The final grouping combines map-side, so a seller with a
    third of all orders costs one partial row per task."""
    late = F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")
    done = (latest.filter(F.col("order_id").isNotNull()
                          & F.col("order_delivered_customer_date").isNotNull()
                          & F.col("order_estimated_delivery_date").isNotNull())
            .select("order_id", late.alias("late")))
    lines = items.filter(F.col("order_id").isNotNull() & F.col("seller_id").isNotNull())
    per_order = lines.select("order_id", "seller_id").join(done, "order_id").distinct()
    return (per_order.groupBy("seller_id")
            .agg(F.count(F.lit(1)).alias("n_delivered"), F.count_if("late").alias("n_late"))
            .withColumn("late_pct", percentage("n_late", "n_delivered"))
            .orderBy(F.col("late_pct").desc(), F.col("n_delivered").desc(), "seller_id"))


def seller_repeat_customers(latest: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Per seller: distinct customer persons (``customer_unique_id``) who
    bought at least one of its lines, how many of them did so in two or more
    orders, and that share, most loyal sellers first.

    Orders count at their latest snapshot; a customer id that maps to several
    persons counts for each of them. The first grouping is per (seller,
    person), so a seller with a third of all lines spreads over many keys; the
    second combines map-side to one partial row per task and seller."""
    orders = (latest.filter(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull())
              .select("order_id", "customer_id"))
    persons = (customers.filter(F.col("customer_id").isNotNull()
                                & F.col("customer_unique_id").isNotNull())
               .select("customer_id", "customer_unique_id").distinct())
    lines = (items.filter(F.col("order_id").isNotNull() & F.col("seller_id").isNotNull())
             .select("order_id", "seller_id"))
    bought = lines.join(orders, "order_id").join(persons, "customer_id")
    per_person = (bought.groupBy("seller_id", "customer_unique_id")
                  .agg(F.count_distinct("order_id").alias("n_orders")))
    return (per_person.groupBy("seller_id")
            .agg(F.count(F.lit(1)).alias("n_customers"),
                 F.count_if(F.col("n_orders") >= 2).alias("n_repeat_customers"))
            .withColumn("repeat_pct", percentage("n_repeat_customers", "n_customers"))
            .orderBy(F.col("repeat_pct").desc(), F.col("n_customers").desc(), "seller_id"))


def delivery_anomalies(clean_orders: DataFrame, max_days: int = 90) -> DataFrame:
    """Orders delivered before purchase ('negative') or after more than
    ``max_days`` days ('extreme')."""
    days = whole_days_between("order_purchase_timestamp", "order_delivered_customer_date")
    flagged = clean_orders.select("order_id", "order_purchase_timestamp",
                                  "order_delivered_customer_date", days.alias("delivery_days"))
    anomaly = (F.when(F.col("delivery_days") < 0, F.lit("negative"))
               .when(F.col("delivery_days") > max_days, F.lit("extreme")))
    return flagged.withColumn("anomaly", anomaly).filter(F.col("anomaly").isNotNull())


def delivery_days_by_state(latest: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivery days per customer state at order grain: count, mean, exact
    median (one counter per distinct day value per group)."""
    pairs = latest.filter(F.col("customer_id").isNotNull()).join(
        customers.filter(F.col("customer_id").isNotNull()).select("customer_id", "customer_state"),
        "customer_id")
    days = whole_days_between("order_purchase_timestamp", "order_delivered_customer_date")
    return (pairs.select("customer_state", days.alias("d")).filter(F.col("d").isNotNull())
            .groupBy("customer_state")
            .agg(F.count(F.lit(1)).alias("n_orders"), F.avg("d").alias("avg_days"),
                 F.median("d").cast("double").alias("median_days"))
            .orderBy("customer_state"))


def order_months(clean_orders: DataFrame) -> DataFrame:
    """(order_id, year_month) from the earliest parsed purchase time per order;
    a NULL order id is one order, like any other key value."""
    return (clean_orders.groupBy("order_id")
            .agg(F.min("order_purchase_timestamp").alias("__first"))
            .select(F.col("order_id").alias("__oid"),
                    year_month("__first", null_label=None).alias("__ym")))


def payment_type_monthly(payments: DataFrame, clean_orders: DataFrame) -> DataFrame:
    """Payments per purchase month and type; unknown orders and orders
    without a purchase time fall in 'NaT'."""
    months = order_months(clean_orders)
    tagged = (payments.join(months, payments["order_id"].eqNullSafe(months["__oid"]), "left")
              .withColumn("year_month", F.coalesce(F.col("__ym"), F.lit("NaT"))))
    return (tagged.groupBy("year_month", "payment_type")
            .agg(F.count(F.lit(1)).alias("n_payments"),
                 F.coalesce(F.sum("payment_value"), F.lit(0)).cast("decimal(28,2)").alias("total_value"),
                 F.avg("payment_installments").alias("avg_installments"))
            .orderBy("year_month", "payment_type"))


def payment_installment_mix(payments: DataFrame) -> DataFrame:
    """Per payment type and number of installments: payments, distinct known
    orders, total and mean value, and the share of the type's payments.

    One aggregation with map-side partials; the share is a window over the
    aggregated rows only (one per type and installment count), never over
    the payments themselves.
    """
    mix = (payments.groupBy("payment_type", "payment_installments")
           .agg(F.count(F.lit(1)).alias("n_payments"),
                F.count_distinct("order_id").alias("n_orders"),
                F.coalesce(F.sum("payment_value"), F.lit(0)).cast("decimal(28,2)").alias("total_value"),
                F.avg("payment_value").cast("double").alias("avg_value")))
    of_type = F.sum("n_payments").over(Window.partitionBy("payment_type"))
    return (mix.withColumn("share_pct", F.lit(100.0) * F.col("n_payments") / of_type)
            .orderBy("payment_type", "payment_installments"))


def order_payment_reconciliation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order: line totals against payments. Both sides are aggregated to
    one row per order before the full outer join, so keys are unique there."""
    lines = (items.filter(F.col("order_id").isNotNull()).groupBy("order_id")
             .agg(F.sum(F.col("price") + F.col("freight_value")).alias("__items")))
    paid = (payments.filter(F.col("order_id").isNotNull()).groupBy("order_id")
            .agg(F.sum("payment_value").alias("__paid")))
    joined = lines.join(paid, "order_id", "full")
    items_total = F.coalesce(F.col("__items"), F.lit(0)).cast(REVENUE)
    paid_total = F.coalesce(F.col("__paid"), F.lit(0)).cast("decimal(28,2)")
    out = joined.select("order_id", items_total.alias("items_total"), paid_total.alias("paid_total"))
    diff = (F.col("paid_total") - F.col("items_total")).cast("decimal(30,2)")
    return out.withColumn("difference", diff).withColumn("matched", F.col("difference") == 0)


def basket_size_distribution(items: DataFrame) -> DataFrame:
    """Orders per number of lines (NULL order_id is one order)."""
    sizes = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_items"))
    dist = sizes.groupBy("n_items").agg(F.count(F.lit(1)).alias("n_orders"))
    total = sizes.agg(F.count(F.lit(1))).scalar()
    return (dist.select("n_items", "n_orders",
                        (F.col("n_items") * F.col("n_orders")).alias("n_lines"),
                        percentage("n_orders", total).alias("share_pct"))
            .orderBy("n_items"))


def product_pair_cooccurrence(items: DataFrame, min_orders: int = 2) -> DataFrame:
    """Pairs of distinct products bought in the same order at least
    ``min_orders`` times, with support and lift.

    A pair can only reach the support threshold when both products do, so
    the (order, product) set is first restricted to products bought in at
    least ``min_orders`` orders; only then are products of one order paired.
    """
    basket = (items.filter(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
              .select("order_id", "product_id").distinct())
    per_product = basket.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    n_orders_total = basket.agg(F.count_distinct("order_id")).scalar()
    frequent = per_product.filter(F.col("n") >= min_orders)
    kept = basket.join(frequent.select("product_id"), "product_id", "left_semi")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (a.join(b, "order_id").filter(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_orders"))
             .filter(F.col("n_orders") >= min_orders))
    fa = frequent.select(F.col("product_id").alias("product_a"), F.col("n").alias("orders_a"))
    fb = frequent.select(F.col("product_id").alias("product_b"), F.col("n").alias("orders_b"))
    out = pairs.join(fa, "product_a").join(fb, "product_b")
    lift = (F.col("n_orders").cast("double") * n_orders_total.cast("double")
            / (F.col("orders_a").cast("double") * F.col("orders_b").cast("double")))
    return out.select("product_a", "product_b", "n_orders", "orders_a", "orders_b",
                      lift.alias("lift"))


def price_fences(items: DataFrame, whisker: float = 1.5) -> tuple[float | None, float | None]:
    """Interquartile fences of all non-NULL line prices.

    The quartiles are exact, interpolating linearly between the sorted prices
    at position p * (n - 1). Spark's exact percentile keeps one counter per
    distinct price, merged across partitions, so only the count of distinct
    prices (not of lines) is held in the final aggregation. One row reaches
    the driver.
    """
    price = F.col("price").cast("double")
    q = (items.filter(F.col("price").isNotNull())
         .agg(F.percentile(price, F.lit(0.25)).alias("q1"),
              F.percentile(price, F.lit(0.75)).alias("q3"))
         .first())
    if q is None or q["q1"] is None:
        return None, None
    spread = q["q3"] - q["q1"]
    return q["q1"] - whisker * spread, q["q3"] + whisker * spread


def price_outliers(items: DataFrame, whisker: float = 1.5) -> DataFrame:
    """Order lines priced below the low fence ('low') or above the high fence
    ('high'); repeated lines each appear. The fences are constants of the
    filter, so it runs in the scan stage without a join."""
    low, high = price_fences(items, whisker)
    cols = ["order_id", "order_item_id", "product_id", "seller_id", "price"]
    if low is None:
        return items.select(*cols, F.lit(None).cast("string").alias("side"),
                            F.lit(None).cast("double").alias("low_fence"),
                            F.lit(None).cast("double").alias("high_fence")).filter(F.lit(False))
    price = F.col("price").cast("double")
    side = F.when(price < F.lit(low), F.lit("low")).when(price > F.lit(high), F.lit("high"))
    return (items.filter(F.col("price").isNotNull())
            .select(*cols, side.alias("side"), F.lit(low).alias("low_fence"),
                    F.lit(high).alias("high_fence"))
            .filter(F.col("side").isNotNull()))


# ---------------------------------------------------------------- jobs

def run_order_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return order_key_conflicts(ShopTables(spark, root).clean_orders)


def run_order_status_monthly(spark: SparkSession, root: str) -> DataFrame:
    return order_status_monthly(ShopTables(spark, root).latest_order_state)


def run_late_delivery_rate_monthly(spark: SparkSession, root: str) -> DataFrame:
    return late_delivery_rate_monthly(ShopTables(spark, root).latest_order_state)


def run_seller_late_delivery_rate(spark: SparkSession, root: str) -> DataFrame:
    # The export index is unique, so the latest snapshot of the four columns
    # read here is the same row as that of the whole order; repeated lines
    # fall away in the per-order distinct. Both scans read only what is used.
    t = ShopTables(spark, root)
    orders = t.raw("shop_orders").select(EXPORT_INDEX, "order_id", "order_delivered_customer_date",
                                         "order_estimated_delivery_date")
    return seller_late_delivery_rate(latest_order_state(orders), t.raw("order_items"))


def run_delivery_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return delivery_anomalies(ShopTables(spark, root).clean_orders)


def run_delivery_days_by_state(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return delivery_days_by_state(t.latest_order_state, t.dim_customers)


def run_seller_repeat_customers(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    orders = t.raw("shop_orders").select(EXPORT_INDEX, "order_id", "customer_id")
    return seller_repeat_customers(latest_order_state(orders), t.raw("order_items"),
                                   t.raw("customers"))


def run_payment_type_monthly(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return payment_type_monthly(t.clean_order_pymts, t.clean_orders)


def run_payment_installment_mix(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return payment_installment_mix(t.clean_order_pymts)


def run_order_payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return order_payment_reconciliation(t.clean_order_items, t.clean_order_pymts)


def run_basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    return basket_size_distribution(ShopTables(spark, root).clean_order_items)


def run_product_pair_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return product_pair_cooccurrence(ShopTables(spark, root).clean_order_items)


# Reference SQL (DuckDB dialect, raw tables as views) for the order reports.
ORDER_STATUS_MONTHLY_SQL = with_tables("latest_order_state") + """
SELECT coalesce(strftime(order_purchase_timestamp, '%Y-%m'), 'NaT') AS year_month,
       lower(regexp_replace(order_status, '^\\s+|\\s+$', '', 'g')) AS status, count(*) AS n_orders
FROM latest_order_state GROUP BY 1, 2
"""

LATE_DELIVERY_RATE_MONTHLY_SQL = with_tables("latest_order_state") + """
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS year_month, count(*) AS n_delivered,
       count(*) FILTER (WHERE CAST(order_delivered_customer_date AS DATE)
                              > CAST(order_estimated_delivery_date AS DATE)) AS n_late,
       100.0 * count(*) FILTER (WHERE CAST(order_delivered_customer_date AS DATE)
                                      > CAST(order_estimated_delivery_date AS DATE)) / count(*) AS late_pct
FROM latest_order_state
WHERE order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
  AND order_purchase_timestamp IS NOT NULL
GROUP BY 1
"""

SELLER_LATE_DELIVERY_RATE_SQL = with_tables("latest_order_state", "clean_order_items") + """
SELECT p.seller_id, count(*) AS n_delivered, count(*) FILTER (WHERE d.late) AS n_late,
       100.0 * count(*) FILTER (WHERE d.late) / count(*) AS late_pct
FROM (SELECT DISTINCT order_id, seller_id FROM clean_order_items
      WHERE order_id IS NOT NULL AND seller_id IS NOT NULL) p
JOIN (SELECT order_id, CAST(order_delivered_customer_date AS DATE)
                       > CAST(order_estimated_delivery_date AS DATE) AS late
      FROM latest_order_state
      WHERE order_id IS NOT NULL AND order_delivered_customer_date IS NOT NULL
        AND order_estimated_delivery_date IS NOT NULL) d
  ON p.order_id = d.order_id
GROUP BY p.seller_id
"""

SELLER_REPEAT_CUSTOMERS_SQL = with_tables("latest_order_state") + """
SELECT seller_id, count(*) AS n_customers, count(*) FILTER (WHERE n_orders >= 2) AS n_repeat_customers,
       100.0 * count(*) FILTER (WHERE n_orders >= 2) / count(*) AS repeat_pct
FROM (SELECT i.seller_id, c.customer_unique_id, count(DISTINCT i.order_id) AS n_orders
      FROM order_items i
      JOIN latest_order_state o ON o.order_id = i.order_id
      JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM customers
            WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL) c
        ON c.customer_id = o.customer_id
      WHERE i.seller_id IS NOT NULL
      GROUP BY 1, 2)
GROUP BY seller_id
"""

PAYMENT_TYPE_MONTHLY_SQL = with_tables("clean_orders", "clean_order_pymts") + """
SELECT coalesce(strftime(m.first_purchase, '%Y-%m'), 'NaT') AS year_month, p.payment_type,
       count(*) AS n_payments, coalesce(sum(p.payment_value), 0) AS total_value,
       avg(p.payment_installments) AS avg_installments
FROM clean_order_pymts p
LEFT JOIN (SELECT order_id, min(order_purchase_timestamp) AS first_purchase
           FROM clean_orders GROUP BY order_id) m
  ON m.order_id IS NOT DISTINCT FROM p.order_id
GROUP BY 1, 2
"""

PAYMENT_INSTALLMENT_MIX_SQL = with_tables("clean_order_pymts") + """
SELECT payment_type, payment_installments, count(*) AS n_payments,
       count(DISTINCT order_id) AS n_orders, coalesce(sum(payment_value), 0) AS total_value,
       CAST(avg(payment_value) AS DOUBLE) AS avg_value,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY payment_type) AS share_pct
FROM clean_order_pymts
GROUP BY payment_type, payment_installments
"""

BASKET_SIZE_DISTRIBUTION_SQL = with_tables("clean_order_items") + """
SELECT n_items, count(*) AS n_orders, n_items * count(*) AS n_lines,
       100.0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM (SELECT order_id, count(*) AS n_items FROM clean_order_items GROUP BY order_id)
GROUP BY n_items
"""


def run_price_outliers(spark: SparkSession, root: str) -> DataFrame:
    return price_outliers(ShopTables(spark, root).clean_order_items)


PRICE_OUTLIERS_SQL = with_tables("clean_order_items") + """
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price,
       CASE WHEN CAST(i.price AS DOUBLE) < f.low_fence THEN 'low' ELSE 'high' END AS side,
       f.low_fence, f.high_fence
FROM clean_order_items i,
     (SELECT q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
      FROM (SELECT quantile_cont(CAST(price AS DOUBLE), 0.25) AS q1,
                   quantile_cont(CAST(price AS DOUBLE), 0.75) AS q3
            FROM clean_order_items WHERE price IS NOT NULL)) f
WHERE CAST(i.price AS DOUBLE) < f.low_fence OR CAST(i.price AS DOUBLE) > f.high_fence
"""


ORDER_PAYMENT_RECONCILIATION_SQL = with_tables("clean_order_items", "clean_order_pymts") + """
SELECT coalesce(i.order_id, p.order_id) AS order_id,
       coalesce(i.items_total, 0) AS items_total, coalesce(p.paid_total, 0) AS paid_total,
       coalesce(p.paid_total, 0) - coalesce(i.items_total, 0) AS difference,
       coalesce(p.paid_total, 0) - coalesce(i.items_total, 0) = 0 AS matched
FROM (SELECT order_id, sum(price + freight_value) AS items_total FROM clean_order_items
      WHERE order_id IS NOT NULL GROUP BY order_id) i
FULL OUTER JOIN (SELECT order_id, sum(payment_value) AS paid_total FROM clean_order_pymts
                 WHERE order_id IS NOT NULL GROUP BY order_id) p
  ON i.order_id = p.order_id
"""

DELIVERY_DAYS_BY_STATE_SQL = with_tables("latest_order_state", "dim_customers") + """
SELECT customer_state, count(*) AS n_orders, avg(d) AS avg_days, quantile_cont(d, 0.5) AS median_days
FROM (SELECT c.customer_state,
             floor(date_diff('microsecond', l.order_purchase_timestamp,
                             l.order_delivered_customer_date) / 86400000000.0) AS d
      FROM latest_order_state l JOIN dim_customers c ON l.customer_id = c.customer_id)
WHERE d IS NOT NULL
GROUP BY customer_state
"""

DELIVERY_ANOMALIES_SQL = with_tables("clean_orders") + """
SELECT order_id, order_purchase_timestamp, order_delivered_customer_date, delivery_days,
       CASE WHEN delivery_days < 0 THEN 'negative' ELSE 'extreme' END AS anomaly
FROM (SELECT *, CAST(floor(date_diff('microsecond', order_purchase_timestamp,
                                     order_delivered_customer_date) / 86400000000.0) AS BIGINT)
                AS delivery_days
      FROM clean_orders)
WHERE delivery_days < 0 OR delivery_days > 90
"""

ORDER_KEY_CONFLICTS_SQL = with_tables("clean_orders") + """
SELECT order_id, count(*) AS n_rows, count(DISTINCT order_status) AS n_statuses
FROM clean_orders GROUP BY order_id HAVING count(*) >= 2
"""


PRODUCT_PAIR_COOCCURRENCE_SQL = with_tables("clean_order_items") + """,
basket AS (SELECT DISTINCT order_id, product_id FROM clean_order_items
           WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
per_product AS (SELECT product_id, count(*) AS n FROM basket GROUP BY product_id),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_orders
          FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.product_id < b.product_id
          GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT p.product_a, p.product_b, p.n_orders, pa.n AS orders_a, pb.n AS orders_b,
       CAST(p.n_orders AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM basket)
         / (CAST(pa.n AS DOUBLE) * CAST(pb.n AS DOUBLE)) AS lift
FROM pairs p JOIN per_product pa ON pa.product_id = p.product_a
JOIN per_product pb ON pb.product_id = p.product_b
"""
