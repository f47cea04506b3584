"""Reports for those who ship the orders: backlog, late orders, demand and sourcing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.geo import haversine_km
from emporium.functions.dates import whole_days_between
from emporium.operators.cleaning import keep_last_per_key, parse_date_columns
from emporium.operators.nearest import with_nearest
from emporium.plans.cleaned_tables_sql import with_tables
from emporium.plans.geo import locate_ends
from emporium.plans.orders import normalized_status
from emporium.plans.shop import DATE_COLUMNS, ShopTables, latest_order_state
from emporium.session import saved
from emporium.sources.tables import EXPORT_INDEX

WINDOW_DAYS = 28
# History from which the level of all sales and each category's share of them are taken.
LEVEL_DAYS = 84
SHARE_DAYS = 364


def awaited_orders(latest: DataFrame) -> DataFrame:
    """Orders that were or will be delivered; those without a delivery time are open.

    Canceled and unavailable orders are left out, as are those that say they are
    delivered but not when, or were delivered before their purchase.
    """
    bought, delivered = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    status = F.coalesce(normalized_status(), F.lit(""))
    return latest.filter(bought.isNotNull() & ~status.isin("canceled", "unavailable")
                         & ~((status == "delivered") & delivered.isNull())
                         & F.coalesce(delivered >= bought, F.lit(True)))


def order_backlog_daily(latest: DataFrame) -> DataFrame:
    """Orders purchased, delivered and still open, for each day from the first purchase to the last.

    Which orders count is told at :func:`awaited_orders`. The running total reads one row for each day.
    """
    bought, delivered = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    kept = awaited_orders(latest)
    events = kept.select(F.inline(F.array(
        F.struct(F.to_date(bought).alias("day"), F.lit(1).alias("bought"), F.lit(0).alias("delivered")),
        F.struct(F.to_date(delivered).alias("day"), F.lit(0).alias("bought"), F.lit(1).alias("delivered")))))
    daily = (events.filter("day IS NOT NULL").groupBy("day")
             .agg(F.sum("bought").alias("n_purchased"), F.sum("delivered").alias("n_delivered")))
    days = (daily.filter("n_purchased > 0").agg(F.min("day").alias("a"), F.max("day").alias("b"))
            .filter("a IS NOT NULL").select(F.explode(F.sequence("a", "b")).alias("day")))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (days.join(daily, "day", "left").na.fill(0, ["n_purchased", "n_delivered"])
            .withColumn("n_open", F.sum(F.col("n_purchased") - F.col("n_delivered")).over(so_far)))


def undelivered_share_by_state(latest: DataFrame, customers: DataFrame) -> DataFrame:
    """The share of orders still on their way after each number of days, per customer state.

    A Kaplan-Meier estimate over :func:`awaited_orders`: an open order counts for the days it
    has been on its way so far. The state is that of the customer's last row in ``customers``
    (raw, with its export row number). Orders are counted per state and day first, so running
    products read few rows however many orders a state has.
    """
    orders = saved(awaited_orders(latest).select("customer_id", "order_purchase_timestamp", "order_delivered_customer_date"),
                   "awaited-orders")
    bought, delivered = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    now = F.lit(orders.agg(F.greatest(F.max(bought), F.max(delivered))).first()[0]).cast("timestamp_ntz")
    states = (keep_last_per_key(customers.filter("customer_id IS NOT NULL"), "customer_id", EXPORT_INDEX)
              .select("customer_id", "customer_state"))
    daily = (orders.join(states, "customer_id", "left")
             .groupBy("customer_state", whole_days_between(bought, F.coalesce(delivered, now)).alias("days"))
             .agg(F.count("*").alias("n"), F.count(delivered).alias("n_delivered")))
    by_day = Window.partitionBy("customer_state").orderBy("days")
    at_risk = F.sum("n").over(by_day.rowsBetween(0, Window.unboundedFollowing))
    return (daily.withColumn("n_at_risk", at_risk).filter("n_delivered > 0")
            .withColumn("undelivered_share", F.product(1 - F.col("n_delivered") / F.col("n_at_risk")).over(
                by_day.rowsBetween(Window.unboundedPreceding, 0)))
            .select("customer_state", "days", "n_at_risk", "n_delivered", "undelivered_share"))


def late_delivery_causes(latest: DataFrame, items: DataFrame) -> DataFrame:
    """Late orders, and whether the seller or the carrier lost the time.

    An order is late when it arrived on a later day than estimated. The seller is the
    cause when the carrier got it after the last shipping limit of its lines; without
    one of these times the cause is unknown.
    """
    late_by = F.date_diff("order_delivered_customer_date", "order_estimated_delivery_date")
    late = latest.filter(F.col("order_purchase_timestamp").isNotNull() & (late_by > 0))
    limits = items.groupBy(F.col("order_id").alias("__order")).agg(F.max("shipping_limit_date").alias("shipping_limit"))
    handed_over = F.col("order_delivered_carrier_date")
    cause = (F.when(F.col("shipping_limit").isNull() | handed_over.isNull(), "unknown")
             .when(handed_over > F.col("shipping_limit"), "seller").otherwise("carrier"))
    return (late.join(limits, F.col("order_id").eqNullSafe(F.col("__order")), "left")
            .select("order_id", late_by.alias("days_late"), "shipping_limit", cause.alias("cause")))


def category_demand_forecast(fact: DataFrame) -> DataFrame:
    """Order lines that each category will sell in four weeks, beside what it sold.

    The last four weeks of ``fact`` are held out. The forecast is the level of all sales
    in the twelve weeks before them, dealt out by each category's share of the year
    before them: a single category sells too little for a level of its own.
    """
    lines = (fact.filter("product_category_name IS NOT NULL AND order_purchase_timestamp IS NOT NULL")
             .groupBy(F.col("product_category_name").alias("product_category"),
                      F.to_date("order_purchase_timestamp").alias("day")).agg(F.count("*").alias("n")))
    daily = saved(lines, "category-days")
    age = F.date_diff(F.lit(daily.agg(F.max("day")).first()[0]).cast("date"), F.col("day")) - WINDOW_DAYS

    def sold(first: int, end: int):
        return F.coalesce(F.sum(F.when(age.between(first, end - 1), F.col("n"))), F.lit(0))

    recent, year = daily.agg(sold(0, LEVEL_DAYS), sold(0, SHARE_DAYS)).first()
    level = recent * WINDOW_DAYS / LEVEL_DAYS
    return (daily.groupBy("product_category")
            .agg(sold(0, SHARE_DAYS).alias("own"), sold(-WINDOW_DAYS, 0).alias("actual_lines"), F.max(age).alias("oldest"))
            .filter("oldest >= 0")
            .select("product_category", (F.col("own") * F.lit(level / max(year, 1))).alias("forecast_lines"), "actual_lines"))


def local_sourcing_gap(fact: DataFrame, geo_per_zip: DataFrame) -> DataFrame:
    """Per category, the mean way from seller to buyer, and from the nearest seller of that category.

    Lines are counted for each pair of positions first. A position belongs to a zip
    prefix, so what one category compares is bounded by their number, not by the lines.
    """
    located = locate_ends(fact.filter("product_category_name IS NOT NULL"), geo_per_zip, "inner")
    ways = saved(located.groupBy(F.col("product_category_name").alias("product_category"), F.col("__clat").alias("clat"),
                                 F.col("__clng").alias("clng"), F.col("__slat").alias("slat"), F.col("__slng").alias("slng"))
                 .agg(F.count("*").alias("n")), "category-ways")
    way = haversine_km("slat", "slng", "clat", "clng")
    buyers = ways.groupBy("product_category", F.col("clat").alias("lat"), F.col("clng").alias("lng")).agg(F.sum("n").alias("n"))
    sellers = ways.select("product_category", F.col("slat").alias("to_lat"), F.col("slng").alias("to_lng")).distinct()
    nearest = (with_nearest(buyers, sellers, "product_category")
               .groupBy("product_category", "lat", "lng", "n").agg(F.min(haversine_km("to_lat", "to_lng", "lat", "lng")).alias("way")))

    def mean_way(df: DataFrame, way: Column, name: str) -> DataFrame:
        return df.groupBy("product_category").agg(F.sum("n").alias("n_lines"), (F.sum(way * F.col("n")) / F.sum("n")).alias(name))

    return (mean_way(ways, way, "avg_distance_km").join(mean_way(nearest, F.col("way"), "avg_nearest_km").drop("n_lines"), "product_category")
            .select("product_category", "n_lines", "avg_distance_km", "avg_nearest_km"))


# ---------------------------------------------------------------- jobs

def run_order_backlog_daily(spark: SparkSession, root: str) -> DataFrame:
    orders = ShopTables(spark, root).raw("shop_orders").select(
        EXPORT_INDEX, "order_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date")
    return order_backlog_daily(latest_order_state(orders))


def run_late_delivery_causes(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    # Repeated lines do not change the last shipping limit.
    items = parse_date_columns(t.raw("order_items").select("order_id", "shipping_limit_date"), DATE_COLUMNS["order_items"])
    return late_delivery_causes(t.latest_order_state, items)


def run_category_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return category_demand_forecast(ShopTables(spark, root).fact_order_items_left)


def run_undelivered_share_by_state(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return undelivered_share_by_state(t.latest_order_state, t.raw("customers").select(EXPORT_INDEX, "customer_id", "customer_state"))


def run_local_sourcing_gap(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return local_sourcing_gap(t.fact_order_items_left, t.geoloc_first_per_zip)


# Reference SQL (DuckDB dialect, raw tables as views).
ORDER_BACKLOG_DAILY_SQL = with_tables("latest_order_state") + r""",
kept AS (SELECT CAST(order_purchase_timestamp AS DATE) AS bought, CAST(order_delivered_customer_date AS DATE) AS delivered
         FROM (SELECT *, coalesce(lower(regexp_replace(order_status, '^\s+|\s+$', '', 'g')), '') AS status
               FROM latest_order_state)
         WHERE order_purchase_timestamp IS NOT NULL AND status NOT IN ('canceled', 'unavailable')
           AND NOT (status = 'delivered' AND order_delivered_customer_date IS NULL)
           AND coalesce(order_delivered_customer_date >= order_purchase_timestamp, TRUE)),
days AS (SELECT CAST(unnest(generate_series(min(bought), max(bought), INTERVAL 1 DAY)) AS DATE) AS day FROM kept)
SELECT day, (SELECT count(*) FROM kept WHERE bought = day) AS n_purchased,
       (SELECT count(*) FROM kept WHERE delivered = day) AS n_delivered,
       (SELECT count(*) FROM kept WHERE bought <= day AND (delivered IS NULL OR delivered > day)) AS n_open
FROM days
"""

UNDELIVERED_SHARE_BY_STATE_SQL = with_tables("latest_order_state") + r""",
kept AS (SELECT customer_id, order_purchase_timestamp AS bought, order_delivered_customer_date AS delivered
         FROM (SELECT *, coalesce(lower(regexp_replace(order_status, '^\s+|\s+$', '', 'g')), '') AS status
               FROM latest_order_state)
         WHERE order_purchase_timestamp IS NOT NULL AND status NOT IN ('canceled', 'unavailable')
           AND NOT (status = 'delivered' AND order_delivered_customer_date IS NULL)
           AND coalesce(order_delivered_customer_date >= order_purchase_timestamp, TRUE)),
aged AS (SELECT (SELECT arg_max({'s': c.customer_state}, c."index").s FROM customers c WHERE c.customer_id = k.customer_id) AS customer_state,
                date_diff('second', bought, coalesce(delivered, (SELECT greatest(max(bought), max(delivered)) FROM kept))) // 86400 AS days,
                delivered IS NOT NULL AS done FROM kept k),
steps AS (SELECT d.customer_state, d.days,
                 (SELECT count(*) FROM aged a WHERE a.customer_state IS NOT DISTINCT FROM d.customer_state AND a.days >= d.days) AS n_at_risk,
                 (SELECT count(*) FROM aged a WHERE a.customer_state IS NOT DISTINCT FROM d.customer_state AND a.days = d.days
                                                    AND a.done) AS n_delivered
          FROM (SELECT DISTINCT customer_state, days FROM aged WHERE done) d)
SELECT customer_state, days, n_at_risk, n_delivered,
       (SELECT product(1.0::DOUBLE - p.n_delivered / p.n_at_risk) FROM steps p
        WHERE p.customer_state IS NOT DISTINCT FROM s.customer_state AND p.days <= s.days) AS undelivered_share
FROM steps s
"""

LATE_DELIVERY_CAUSES_SQL = with_tables("latest_order_state", "clean_order_items") + """
SELECT order_id, date_diff('day', order_estimated_delivery_date, order_delivered_customer_date) AS days_late,
       shipping_limit,
       CASE WHEN shipping_limit IS NULL OR order_delivered_carrier_date IS NULL THEN 'unknown'
            WHEN order_delivered_carrier_date > shipping_limit THEN 'seller' ELSE 'carrier' END AS cause
FROM (SELECT l.*, (SELECT max(i.shipping_limit_date) FROM clean_order_items i
                   WHERE i.order_id IS NOT DISTINCT FROM l.order_id) AS shipping_limit
      FROM latest_order_state l)
WHERE order_purchase_timestamp IS NOT NULL
  AND CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE)
"""

LOCAL_SOURCING_GAP_SQL = with_tables("fact_order_items_left", "geoloc_first_per_zip") + """,
points AS (SELECT geolocation_zip_code_prefix AS zip, geolocation_lat AS lat, geolocation_lng AS lng
           FROM geoloc_first_per_zip WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL),
lines AS (SELECT f.product_category_name AS category, c.lat AS clat, c.lng AS clng, s.lat AS slat, s.lng AS slng
          FROM fact_order_items_left f JOIN points s ON s.zip = f.seller_zip_code_prefix
          JOIN points c ON c.zip = f.customer_zip_code_prefix WHERE f.product_category_name IS NOT NULL),
ways AS (SELECT l.*, 2.0 * 6371.0 * asin(sqrt(least(greatest(pow(sin(radians(clat - p.lat) / 2), 2)
                + cos(radians(p.lat)) * cos(radians(clat)) * pow(sin(radians(clng - p.lng) / 2), 2), 0.0), 1.0))) AS way,
                p.lat = slat AND p.lng = slng AS own
         FROM (SELECT *, row_number() OVER () AS line FROM lines) l
         JOIN (SELECT DISTINCT category, slat AS lat, slng AS lng FROM lines) p ON p.category = l.category)
SELECT category AS product_category, count(*) AS n_lines, avg(own_way) AS avg_distance_km, avg(nearest) AS avg_nearest_km
FROM (SELECT category, line, min(way) FILTER (WHERE own) AS own_way, min(way) AS nearest FROM ways GROUP BY ALL)
GROUP BY category
"""
