"""Review analytics over the reviews of existing orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.dates import hours_between, whole_days_between, year_month
from emporium.functions.money import percentage
from emporium.functions.text import words_of
from emporium.operators.cleaning import dedup_rows, drop_export_index, parse_date_columns
from emporium.plans.shop import DATE_COLUMNS, ShopTables
from emporium.plans.cleaned_tables_sql import parsed, with_tables

REVENUE = "decimal(29,2)"


def review_score_distribution(valid: DataFrame) -> DataFrame:
    counts = valid.groupBy("review_score").agg(F.count(F.lit(1)).alias("n_reviews"))
    total = valid.agg(F.count(F.lit(1))).scalar()
    return (counts.withColumn("pct", percentage("n_reviews", total))
            .orderBy(F.col("review_score").asc_nulls_last()))


def review_answer_delay(valid: DataFrame) -> DataFrame:
    """Hours from review creation to answer per creation month; the exact
    median keeps one counter per distinct delay value."""
    both = valid.filter(F.col("review_creation_date").isNotNull()
                        & F.col("review_answer_timestamp").isNotNull())
    h = hours_between("review_creation_date", "review_answer_timestamp")
    return (both.select(year_month("review_creation_date").alias("year_month"), h.alias("h"))
            .groupBy("year_month")
            .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("h").alias("avg_hours"),
                 F.median("h").cast("double").alias("median_hours"),
                 F.max("h").alias("max_hours"))
            .orderBy("year_month"))


def delay_vs_review_score(valid: DataFrame, latest: DataFrame, clip: int = 30) -> DataFrame:
    """Mean score by days early (negative) or late against the estimate."""
    scored = valid.filter(F.col("review_score").isNotNull()).select("order_id", "review_score")
    done = (latest.filter(F.col("order_delivered_customer_date").isNotNull()
                          & F.col("order_estimated_delivery_date").isNotNull())
            .select("order_id", whole_days_between("order_estimated_delivery_date",
                                                   "order_delivered_customer_date").alias("d")))
    days = F.least(F.greatest(F.col("d"), F.lit(-clip)), F.lit(clip)).cast("int")
    return (scored.join(done, "order_id")
            .groupBy(days.alias("days_late"))
            .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("review_score").alias("avg_score"))
            .orderBy("days_late"))


def seller_scorecard(fact: DataFrame, valid: DataFrame) -> DataFrame:
    """Per seller: lines, orders, revenue, mean delivery days, mean score of
    the reviews of its orders (each review row once per seller)."""
    lines = fact.filter(F.col("seller_id").isNotNull() & F.col("order_item_id").isNotNull())
    base = (lines.groupBy("seller_id")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_distinct("order_id").alias("n_orders"),
                 F.coalesce(F.sum("item_total"), F.lit(0)).cast(REVENUE).alias("revenue"),
                 F.avg("delivery_days").alias("avg_delivery_days")))
    seller_orders = (lines.filter(F.col("order_id").isNotNull())
                     .select("seller_id", "order_id").distinct())
    scores = (seller_orders.join(valid.filter(F.col("review_score").isNotNull())
                                 .select("order_id", "review_score"), "order_id")
              .groupBy("seller_id").agg(F.avg("review_score").alias("avg_review_score")))
    return base.join(scores, "seller_id", "left")


# ---------------------------------------------------------------- jobs

def review_text_stats(reviews_with_comments: DataFrame) -> DataFrame:
    """Per review score (NULL a group): reviews, how many carry a title or a
    message, and the exact median and maximum message length in characters.

    Input is the review table with repeats removed but comments kept."""
    length = F.length("review_comment_message")
    return (reviews_with_comments.groupBy("review_score")
            .agg(F.count(F.lit(1)).alias("n_reviews"),
                 F.count("review_comment_title").alias("n_with_title"),
                 F.count("review_comment_message").alias("n_with_message"),
                 F.median(length).cast("double").alias("median_message_chars"),
                 F.max(length).cast("bigint").alias("max_message_chars"))
            .withColumn("message_pct", percentage("n_with_message", "n_reviews"))
            .orderBy("review_score"))


def complaint_words(reviews_with_comments: DataFrame) -> DataFrame:
    """How many low and other reviews hold each word, and the share of low ones among them.

    Input is the review table with repeats removed but comments kept. A review is low with a
    score of at most 2; one without a score doesn't count. It counts once for each word of
    its title and message, in whatever case or Unicode form.
    """
    low = F.col("review_score") <= 2
    words = F.array_distinct(F.concat(*[F.coalesce(words_of(c), F.array().cast("array<string>"))
                                        for c in ("review_comment_title", "review_comment_message")]))
    return (reviews_with_comments.filter("review_score IS NOT NULL").select("review_score", F.explode(words).alias("word"))
            .groupBy("word").agg(F.count_if(low).alias("n_low"), F.count_if(~low).alias("n_other"))
            .withColumn("low_pct", percentage("n_low", F.col("n_low") + F.col("n_other"))))


def run_complaint_words(spark: SparkSession, root: str) -> DataFrame:
    return complaint_words(_with_comments(spark, root))


def run_review_score_distribution(spark: SparkSession, root: str) -> DataFrame:
    return review_score_distribution(ShopTables(spark, root).valid_reviews)


def run_review_answer_delay(spark: SparkSession, root: str) -> DataFrame:
    return review_answer_delay(ShopTables(spark, root).valid_reviews)


def run_delay_vs_review_score(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return delay_vs_review_score(t.valid_reviews, t.latest_order_state)


def run_seller_scorecard(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return seller_scorecard(t.fact_order_items_left, t.valid_reviews)


# Reference SQL (DuckDB dialect, raw tables as views) for the review score shares.
REVIEW_SCORE_DISTRIBUTION_SQL = with_tables("valid_reviews") + """
SELECT review_score, count(*) AS n_reviews, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM valid_reviews GROUP BY review_score
"""


REVIEW_ANSWER_DELAY_SQL = with_tables("valid_reviews") + """
SELECT strftime(review_creation_date, '%Y-%m') AS year_month, count(*) AS n_reviews,
       avg(h) AS avg_hours, quantile_cont(h, 0.5) AS median_hours, max(h) AS max_hours
FROM (SELECT review_creation_date,
             date_diff('microsecond', review_creation_date, review_answer_timestamp) / 3600000000.0 AS h
      FROM valid_reviews
      WHERE review_creation_date IS NOT NULL AND review_answer_timestamp IS NOT NULL)
GROUP BY 1
"""

DELAY_VS_REVIEW_SCORE_SQL = with_tables("valid_reviews", "latest_order_state") + """
SELECT CAST(greatest(-30, least(30, floor(date_diff('microsecond', l.order_estimated_delivery_date,
            l.order_delivered_customer_date) / 86400000000.0))) AS INTEGER) AS days_late,
       count(*) AS n_reviews, avg(r.review_score) AS avg_score
FROM valid_reviews r JOIN latest_order_state l ON r.order_id = l.order_id
WHERE r.review_score IS NOT NULL AND l.order_delivered_customer_date IS NOT NULL
  AND l.order_estimated_delivery_date IS NOT NULL
GROUP BY 1
"""

SELLER_SCORECARD_SQL = with_tables("fact_order_items", "valid_reviews") + """
SELECT s.seller_id, s.n_lines, s.n_orders, s.revenue, s.avg_delivery_days, r.avg_review_score
FROM (SELECT seller_id, count(*) AS n_lines, count(DISTINCT order_id) AS n_orders,
             coalesce(sum(item_total), 0) AS revenue, avg(delivery_days) AS avg_delivery_days
      FROM fact_order_items WHERE seller_id IS NOT NULL AND order_item_id IS NOT NULL
      GROUP BY seller_id) s
LEFT JOIN (SELECT so.seller_id, avg(v.review_score) AS avg_review_score
           FROM (SELECT DISTINCT seller_id, order_id FROM fact_order_items
                 WHERE seller_id IS NOT NULL AND order_item_id IS NOT NULL
                   AND order_id IS NOT NULL) so
           JOIN valid_reviews v ON v.order_id = so.order_id
           GROUP BY so.seller_id) r
  ON r.seller_id = s.seller_id
"""


def _with_comments(spark: SparkSession, root: str) -> DataFrame:
    """The reviews with repeats removed and their comments kept."""
    raw = ShopTables(spark, root).raw("order_reviews")
    return dedup_rows(parse_date_columns(drop_export_index(raw), DATE_COLUMNS["order_reviews"]))


def run_review_text_stats(spark: SparkSession, root: str) -> DataFrame:
    return review_text_stats(_with_comments(spark, root))


REVIEW_TEXT_STATS_SQL = """
WITH reviews AS (SELECT DISTINCT review_id, order_id, review_score, review_comment_title,
                        review_comment_message, """ + parsed("review_creation_date") + """ AS c,
                        """ + parsed("review_answer_timestamp") + """ AS a
                 FROM order_reviews)
SELECT review_score, count(*) AS n_reviews, count(review_comment_title) AS n_with_title,
       count(review_comment_message) AS n_with_message,
       quantile_cont(length(review_comment_message), 0.5) AS median_message_chars,
       max(length(review_comment_message)) AS max_message_chars,
       100.0 * count(review_comment_message) / count(*) AS message_pct
FROM reviews GROUP BY review_score
"""

COMPLAINT_WORDS_SQL = """
WITH reviews AS (SELECT DISTINCT review_id, order_id, review_score, review_comment_title AS title, review_comment_message AS message, """ + parsed(
    "review_creation_date") + " AS c, " + parsed("review_answer_timestamp") + r""" AS a FROM order_reviews),
words AS (SELECT review_score, unnest(list_distinct(list_concat(
              regexp_extract_all(nfc_normalize(lower(nfc_normalize(coalesce(title, '')))), '\p{L}[\p{L}\p{M}]*'),
              regexp_extract_all(nfc_normalize(lower(nfc_normalize(coalesce(message, '')))), '\p{L}[\p{L}\p{M}]*')))) AS word
          FROM reviews WHERE review_score IS NOT NULL)
SELECT word, count(*) FILTER (WHERE review_score <= 2) AS n_low, count(*) FILTER (WHERE review_score > 2) AS n_other,
       100.0 * count(*) FILTER (WHERE review_score <= 2) / count(*) AS low_pct
FROM words GROUP BY word
"""
