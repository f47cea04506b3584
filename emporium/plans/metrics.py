"""Monthly and category metrics over the order-line fact and the reviews.

Metric tables are small (one row per month or category), so they are sorted
for reading. Revenue sums stay decimal; a group whose line totals are all NULL
sums to 0, while a mean over no values stays NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.dates import NULL_MONTH, month_start, year_month
from emporium.functions.money import line_total, percentage
from emporium.plans.shop import ShopTables
from emporium.plans.cleaned_tables_sql import with_tables

REVENUE = "decimal(29,2)"


def revenue_sum(col: str = "item_total", dtype: str = REVENUE):
    """Sum of the non-NULL values; 0 when there are none."""
    return F.coalesce(F.sum(col), F.lit(0)).cast(dtype)


def monthly_revenue(fact: DataFrame) -> DataFrame:
    return (fact.groupBy("year_month").agg(revenue_sum().alias("revenue_total"))
            .orderBy("year_month"))


def monthly_revenue_freight_optional(fact: DataFrame) -> DataFrame:
    """Monthly revenue where a missing freight counts as 0 (missing price still voids)."""
    lines = fact.withColumn("__value", line_total("price", "freight_value", freight_optional=True))
    return (lines.groupBy("year_month").agg(revenue_sum("__value").alias("revenue_total"))
            .orderBy("year_month"))


def category_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per untranslated category; rows without category are left out."""
    return (fact.filter(F.col("product_category_name").isNotNull())
            .groupBy(F.col("product_category_name").alias("product_category"))
            .agg(revenue_sum().alias("revenue"))
            .orderBy(F.desc("revenue"), "product_category"))


def top_categories(cat_revenue: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best categories, ties broken by name; a distributed top-n,
    after which the ranking window sees at most ``n`` rows."""
    top = cat_revenue.orderBy(F.desc("revenue"), F.asc("product_category")).limit(n)
    w = Window.orderBy(F.desc("revenue"), F.asc("product_category"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "product_category", "revenue")


def delivery_metrics(fact: DataFrame) -> DataFrame:
    """Mean delivery days per purchase month over fact rows with a delivery
    time (negative ones included; each fact row counts)."""
    return (fact.filter(F.col("delivery_days").isNotNull())
            .groupBy("year_month")
            .agg(F.avg("delivery_days").alias("avg_delivery_days"))
            .orderBy("year_month"))


def delivery_stats(fact: DataFrame) -> DataFrame:
    """Mean, exact median, min and max of delivery days over the fact rows.

    The exact median keeps one counter per distinct day value (not per row),
    merged across partitions, so its memory follows the day range only.
    """
    d = F.col("delivery_days")
    return fact.filter(d.isNotNull()).agg(
        F.avg(d).alias("mean_days"), F.median(d).cast("double").alias("median_days"),
        F.min(d).cast("bigint").alias("min_days"), F.max(d).cast("bigint").alias("max_days"))


def reviews_monthly(valid: DataFrame) -> DataFrame:
    """Mean and number of non-NULL scores per review creation month."""
    return (valid.withColumn("year_month", year_month("review_creation_date"))
            .groupBy("year_month")
            .agg(F.avg("review_score").alias("avg_review_score"),
                 F.count("review_score").alias("review_count"))
            .orderBy("year_month"))


def cumulative_monthly_revenue(monthly: DataFrame) -> DataFrame:
    """Running revenue total in month order, the ``NaT`` month left out.

    The window runs over the monthly table, which holds one row per calendar
    month of the data, not per order.
    """
    w = Window.orderBy("year_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (monthly.filter(F.col("year_month") != F.lit(NULL_MONTH))
            .select("year_month", "revenue_total",
                    F.sum("revenue_total").over(w).cast("decimal(38,2)").alias("cumulative_revenue"))
            .orderBy("year_month"))


def revenue_growth_mom(monthly: DataFrame) -> DataFrame:
    """Growth against the calendar month just before (NULL when that month
    has no row or no revenue); an equi-join on the previous month's label."""
    months = monthly.filter(F.col("year_month") != F.lit(NULL_MONTH))
    prev = months.select(
        F.date_format(F.add_months(month_start("year_month"), 1),
                      "yyyy-MM").alias("__next"),
        F.col("revenue_total").alias("prev_revenue"))
    joined = months.join(prev, months["year_month"] == prev["__next"], "left")
    growth = F.try_divide((F.col("revenue_total") - F.col("prev_revenue")).cast("double") * 100.0,
                          F.col("prev_revenue").cast("double"))
    return (joined.select("year_month", "revenue_total", "prev_revenue",
                          F.when(F.col("prev_revenue") != 0, growth).alias("growth_pct"))
            .orderBy("year_month"))


def category_monthly_revenue(fact: DataFrame) -> DataFrame:
    return (fact.filter(F.col("product_category_name").isNotNull())
            .groupBy("year_month", F.col("product_category_name").alias("product_category"))
            .agg(revenue_sum().alias("revenue"))
            .orderBy("year_month", "product_category"))


def monthly_revenue_by_state(fact: DataFrame) -> DataFrame:
    return (fact.groupBy("year_month", "customer_state")
            .agg(revenue_sum().alias("revenue"))
            .orderBy("year_month", "customer_state"))


def seller_monthly_revenue(fact: DataFrame) -> DataFrame:
    """Per seller and purchase month: lines, distinct orders and revenue, over
    fact rows that came from a line with a seller. The grouping combines
    map-side, so the seller holding a large share of lines costs one partial
    row per map task before the shuffle."""
    lines = fact.filter(F.col("seller_id").isNotNull() & F.col("order_item_id").isNotNull())
    return (lines.groupBy("seller_id", "year_month")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_distinct("order_id").alias("n_orders"),
                 revenue_sum().alias("revenue"))
            .orderBy("seller_id", "year_month"))


def category_delivery_days(fact: DataFrame) -> DataFrame:
    """Per product category: fact rows with a delivery time, their mean and
    exact median delivery days (one counter per distinct day value)."""
    d = F.col("delivery_days")
    rows = fact.filter(d.isNotNull() & F.col("product_category_name").isNotNull())
    return (rows.groupBy(F.col("product_category_name").alias("product_category"))
            .agg(F.count(F.lit(1)).alias("n_lines"), F.avg(d).alias("avg_days"),
                 F.median(d).cast("double").alias("median_days"))
            .orderBy("product_category"))


def freight_share_by_state(fact: DataFrame) -> DataFrame:
    """Per customer state (NULL a group of its own): lines with both price and
    freight, their freight and line totals, and freight as a percentage of the
    line totals (NULL when those sum to 0)."""
    lines = fact.filter(F.col("item_total").isNotNull())
    return (lines.groupBy("customer_state")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.sum("freight_value").cast("decimal(28,2)").alias("freight_total"),
                 F.sum("item_total").cast(REVENUE).alias("items_total"))
            .withColumn("freight_share_pct", percentage("freight_total", "items_total"))
            .orderBy("customer_state"))


# ---------------------------------------------------------------- jobs

def run_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return monthly_revenue(ShopTables(spark, root).fact_order_items)


def run_monthly_revenue_freight_optional(spark: SparkSession, root: str) -> DataFrame:
    return monthly_revenue_freight_optional(ShopTables(spark, root).fact_order_items)


def run_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    return category_revenue(ShopTables(spark, root).fact_order_items)


def run_top_categories(spark: SparkSession, root: str) -> DataFrame:
    return top_categories(category_revenue(ShopTables(spark, root).fact_order_items))


def run_delivery_metrics(spark: SparkSession, root: str) -> DataFrame:
    return delivery_metrics(ShopTables(spark, root).fact_order_items)


def run_delivery_stats(spark: SparkSession, root: str) -> DataFrame:
    return delivery_stats(ShopTables(spark, root).fact_order_items)


def run_reviews_monthly(spark: SparkSession, root: str) -> DataFrame:
    return reviews_monthly(ShopTables(spark, root).valid_reviews)


def run_cumulative_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return cumulative_monthly_revenue(monthly_revenue(ShopTables(spark, root).fact_order_items))


def run_revenue_growth_mom(spark: SparkSession, root: str) -> DataFrame:
    return revenue_growth_mom(monthly_revenue(ShopTables(spark, root).fact_order_items))


def run_category_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return category_monthly_revenue(ShopTables(spark, root).fact_order_items)


def run_monthly_revenue_by_state(spark: SparkSession, root: str) -> DataFrame:
    return monthly_revenue_by_state(ShopTables(spark, root).fact_order_items)


def run_seller_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return seller_monthly_revenue(ShopTables(spark, root).fact_order_items_left)


def run_category_delivery_days(spark: SparkSession, root: str) -> DataFrame:
    return category_delivery_days(ShopTables(spark, root).fact_order_items)


def run_freight_share_by_state(spark: SparkSession, root: str) -> DataFrame:
    return freight_share_by_state(ShopTables(spark, root).fact_order_items)


# Reference SQL (DuckDB dialect, raw tables as views) for the revenue and delivery metrics.
MONTHLY_REVENUE_SQL = with_tables("fact_order_items") + """
SELECT year_month, coalesce(sum(item_total), 0) AS revenue_total
FROM fact_order_items GROUP BY year_month
"""

MONTHLY_REVENUE_FREIGHT_OPTIONAL_SQL = with_tables("fact_order_items") + """
SELECT year_month, coalesce(sum(price + coalesce(freight_value, 0)), 0) AS revenue_total
FROM fact_order_items GROUP BY year_month
"""

CATEGORY_REVENUE_SQL = with_tables("fact_order_items") + """
SELECT product_category_name AS product_category, coalesce(sum(item_total), 0) AS revenue
FROM fact_order_items WHERE product_category_name IS NOT NULL GROUP BY product_category_name
"""

TOP_CATEGORIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, encode(product_category) ASC) AS INTEGER) AS rank,
       product_category, revenue
FROM (""" + CATEGORY_REVENUE_SQL + """)
QUALIFY rank <= 10
"""

DELIVERY_METRICS_SQL = with_tables("fact_order_items") + """
SELECT year_month, avg(delivery_days) AS avg_delivery_days
FROM fact_order_items WHERE delivery_days IS NOT NULL GROUP BY year_month
"""

REVIEWS_MONTHLY_SQL = with_tables("valid_reviews") + """
SELECT coalesce(strftime(review_creation_date, '%Y-%m'), 'NaT') AS year_month,
       avg(review_score) AS avg_review_score, count(review_score) AS review_count
FROM valid_reviews GROUP BY 1
"""

CUMULATIVE_MONTHLY_REVENUE_SQL = """
SELECT year_month, revenue_total,
       sum(revenue_total) OVER (ORDER BY year_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS cumulative_revenue
FROM (""" + MONTHLY_REVENUE_SQL + """) WHERE year_month <> 'NaT'
"""

CATEGORY_MONTHLY_REVENUE_SQL = with_tables("fact_order_items") + """
SELECT year_month, product_category_name AS product_category, coalesce(sum(item_total), 0) AS revenue
FROM fact_order_items WHERE product_category_name IS NOT NULL GROUP BY 1, 2
"""

MONTHLY_REVENUE_BY_STATE_SQL = with_tables("fact_order_items") + """
SELECT year_month, customer_state, coalesce(sum(item_total), 0) AS revenue
FROM fact_order_items GROUP BY 1, 2
"""


DELIVERY_STATS_SQL = with_tables("fact_order_items") + """
SELECT avg(delivery_days) AS mean_days, quantile_cont(delivery_days, 0.5) AS median_days,
       min(delivery_days) AS min_days, max(delivery_days) AS max_days
FROM fact_order_items WHERE delivery_days IS NOT NULL
"""

REVENUE_GROWTH_MOM_SQL = """
WITH monthly AS (""" + MONTHLY_REVENUE_SQL + """)
SELECT m.year_month, m.revenue_total, p.revenue_total AS prev_revenue,
       CASE WHEN p.revenue_total IS NULL OR p.revenue_total = 0 THEN NULL
            ELSE 100.0 * CAST(m.revenue_total - p.revenue_total AS DOUBLE)
                 / CAST(p.revenue_total AS DOUBLE) END AS growth_pct
FROM monthly m
LEFT JOIN monthly p
  ON p.year_month <> 'NaT'
 AND strftime(CAST(p.year_month || '-01' AS DATE) + INTERVAL 1 MONTH, '%Y-%m') = m.year_month
WHERE m.year_month <> 'NaT'
"""


SELLER_MONTHLY_REVENUE_SQL = with_tables("fact_order_items") + """
SELECT seller_id, year_month, count(*) AS n_lines, count(DISTINCT order_id) AS n_orders,
       coalesce(sum(item_total), 0) AS revenue
FROM fact_order_items WHERE seller_id IS NOT NULL AND order_item_id IS NOT NULL
GROUP BY seller_id, year_month
"""

CATEGORY_DELIVERY_DAYS_SQL = with_tables("fact_order_items") + """
SELECT product_category_name AS product_category, count(*) AS n_lines,
       avg(delivery_days) AS avg_days, quantile_cont(delivery_days, 0.5) AS median_days
FROM fact_order_items
WHERE delivery_days IS NOT NULL AND product_category_name IS NOT NULL
GROUP BY product_category_name
"""


FREIGHT_SHARE_BY_STATE_SQL = with_tables("fact_order_items") + """
SELECT customer_state, count(*) AS n_lines, sum(freight_value) AS freight_total,
       sum(item_total) AS items_total,
       CASE WHEN sum(item_total) = 0 THEN NULL
            ELSE 100.0 * CAST(sum(freight_value) AS DOUBLE) / CAST(sum(item_total) AS DOUBLE) END
         AS freight_share_pct
FROM fact_order_items WHERE item_total IS NOT NULL GROUP BY customer_state
"""
