"""The streaming jobs.

* ``order_state_upsert``: current state of every order (last snapshot by
  export row number). Each micro-batch stores the last snapshots among its own
  rows; a reader takes the last of all. Now and then one batch stores the
  whole state, so that readers start from there.
* ``daily_order_counts``: per-batch partial counts by (purchase day, order);
  the result aggregates the partials, so late rows still count in their day.
* ``reviews_monthly``: review rows deduplicated across batches by the
  streaming state store, filtered to existing orders, aggregated per month;
  each batch replaces the months it changed in the monthly table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.dates import year_month
from emporium.operators.cleaning import drop_columns, drop_export_index, keep_last_per_key, parse_date_columns
from emporium.plans.orders import upsert_order_state
from emporium.plans.shop import DATE_COLUMNS, REVIEW_COMMENT_COLUMNS
from emporium.sources.files import is_file
from emporium.sources.tables import RAW_SCHEMAS, nan_to_null, table_path
from emporium.streaming.storage import (
    COMMIT_MARK, batch_path, committed_batches, latest_before,
)

STATE_COLUMNS = ("order_id", "customer_id", "order_status", "order_purchase_timestamp",
                 "order_approved_at", "order_delivered_carrier_date",
                 "order_delivered_customer_date", "order_estimated_delivery_date", "source_index")


# Every so many micro-batches one stores the whole state.
WHOLE_EVERY = 50


@dataclass(frozen=True)
class StreamPaths:
    """Folders of one streaming job: its output and its checkpoint."""
    output: str
    checkpoint: str


def read_table_stream(spark: SparkSession, source: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw table (a Parquet file or folder of files) as a stream with its
    declared schema; NaN doubles read as NULL."""
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, source):
        # A file stream watches a folder: watch the file's folder, admitting
        # only files of that name.
        folder, _, file_name = source.rstrip("/").rpartition("/")
        reader = reader.option("pathGlobFilter", file_name)
        source = folder or "/"
    return nan_to_null(reader.parquet(source))


def _source(spark: SparkSession, root: str, name: str) -> str:
    path = table_path(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"raw table {name!r} not found under {root!r}")
    return path


def _run(query_writer, checkpoint: str, available_now: bool = True):
    writer = query_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    q = writer.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


# ------------------------------------------------------------ order state

def order_state_upsert(spark: SparkSession, source: str, paths: StreamPaths,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream order snapshots into the current-state table; return it."""
    stream = read_table_stream(spark, source, "shop_orders", max_files_per_trigger)

    _run(stream.writeStream.foreachBatch(store_snapshots(spark, paths.output)), paths.checkpoint)
    return current_order_state(spark, paths.output)


def store_snapshots(spark: SparkSession, output: str) -> Callable[[DataFrame, int], None]:
    """What a micro-batch of order snapshots does: store the last one of each order.

    The work follows the batch. A batch that runs again replaces its own folder by the same rows.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        last = upsert_order_state(None, batch).select(*STATE_COLUMNS)
        if (batch_id + 1) % WHOLE_EVERY == 0:
            last = keep_last_per_key(current_order_state(spark, output, batch_id).unionByName(last), "order_id", "source_index")
        last.write.mode("overwrite").parquet(batch_path(output, batch_id))

    return store


def current_order_state(spark: SparkSession, output: str, before: int | None = None) -> DataFrame:
    """The current state of every order, after all micro-batches or those ``before`` one."""
    ids = [i for i in committed_batches(spark, output) if before is None or i < before]
    whole = max((i for i in ids if (i + 1) % WHOLE_EVERY == 0), default=0)
    if not ids:
        return spark.createDataFrame([], (
            "order_id string, customer_id string, order_status string, "
            "order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
            "order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
            "order_estimated_delivery_date timestamp_ntz, source_index bigint"))
    stored = spark.read.parquet(*[batch_path(output, i) for i in ids if i >= whole])
    return keep_last_per_key(stored, "order_id", "source_index").select(*STATE_COLUMNS)


# ------------------------------------------------------------ daily counts

def daily_order_counts(spark: SparkSession, source: str, paths: StreamPaths,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream orders into per-batch partial counts; return the day totals."""
    stream = read_table_stream(spark, source, "shop_orders", max_files_per_trigger)
    parsed = parse_date_columns(stream, ("order_purchase_timestamp",))
    days = (parsed.filter(F.col("order_purchase_timestamp").isNotNull())
            .select(F.to_date("order_purchase_timestamp").alias("purchase_date"), "order_id"))

    def write_partials(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("purchase_date", "order_id").agg(F.count(F.lit(1)).alias("n"))
         .write.mode("overwrite").parquet(batch_path(paths.output, batch_id)))

    _run(days.writeStream.foreachBatch(write_partials), paths.checkpoint)
    return daily_totals(spark, paths.output)


def daily_totals(spark: SparkSession, output: str) -> DataFrame:
    ids = committed_batches(spark, output)
    if not ids:
        return spark.createDataFrame([], "purchase_date date, n_orders bigint, n_rows bigint")
    partials = spark.read.parquet(*[batch_path(output, i) for i in ids])
    per_order = partials.groupBy("purchase_date", "order_id").agg(F.sum("n").alias("n"))
    return (per_order.groupBy("purchase_date")
            .agg(F.count(F.lit(1)).alias("n_orders"), F.sum("n").cast("bigint").alias("n_rows"))
            .orderBy("purchase_date"))


# ------------------------------------------------------------ reviews monthly

def reviews_monthly_stream(spark: SparkSession, source: str, orders: DataFrame,
                           paths: StreamPaths, max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the monthly review table from the review stream.

    ``orders`` is the cleaned order table, read whole. Repeated review rows
    are removed across batches by streaming deduplication over all columns
    (comments included, before they are dropped), then reviews of unknown
    orders are left out by a stream-static semi join.
    """
    stream = read_table_stream(spark, source, "order_reviews", max_files_per_trigger)
    cleaned = parse_date_columns(drop_export_index(stream), DATE_COLUMNS["order_reviews"])
    unique = drop_columns(cleaned.dropDuplicates(), REVIEW_COMMENT_COLUMNS)
    keys = orders.select(F.col("order_id").alias("__k")).distinct()
    valid = unique.join(keys, unique["order_id"].eqNullSafe(keys["__k"]), "left_semi")
    monthly = (valid.groupBy(year_month("review_creation_date").alias("year_month"))
               .agg(F.sum("review_score").alias("score_sum"),
                    F.count("review_score").alias("review_count")))

    def replace_months(changed: DataFrame, batch_id: int) -> None:
        prev = latest_before(spark, paths.output, batch_id)
        fresh = changed.select("year_month", "score_sum", "review_count")
        if prev:
            old = spark.read.parquet(prev)
            fresh = old.join(fresh.select("year_month"), "year_month", "left_anti").unionByName(fresh)
        fresh.write.mode("overwrite").parquet(batch_path(paths.output, batch_id))

    _run(monthly.writeStream.outputMode("update").foreachBatch(replace_months), paths.checkpoint)
    return monthly_table(spark, paths.output)


def monthly_table(spark: SparkSession, output: str) -> DataFrame:
    ids = committed_batches(spark, output)
    if not ids:
        return spark.createDataFrame([], "year_month string, avg_review_score double, review_count bigint")
    t = spark.read.parquet(batch_path(output, ids[-1]))
    return (t.select("year_month",
                     F.try_divide(F.col("score_sum").cast("double"),
                                  F.col("review_count").cast("double")).alias("avg_review_score"),
                     F.col("review_count").cast("bigint").alias("review_count"))
            .orderBy("year_month"))


# ------------------------------------------------------------ jobs

def _paths(spark: SparkSession, name: str) -> StreamPaths:
    from emporium.session import scratch_dir
    base = scratch_dir(spark, name)
    return StreamPaths(output=f"{base}/output", checkpoint=f"{base}/checkpoint")


def run_stream_order_state_upsert(spark: SparkSession, root: str) -> DataFrame:
    return order_state_upsert(spark, _source(spark, root, "shop_orders"), _paths(spark, "order-state"))


def run_stream_daily_order_counts(spark: SparkSession, root: str) -> DataFrame:
    return daily_order_counts(spark, _source(spark, root, "shop_orders"), _paths(spark, "daily-orders"))


def run_stream_reviews_monthly(spark: SparkSession, root: str) -> DataFrame:
    from emporium.plans.shop import ShopTables
    orders = ShopTables(spark, root).clean_orders
    return reviews_monthly_stream(spark, _source(spark, root, "order_reviews"), orders,
                                  _paths(spark, "reviews-monthly"))


__all__ = ["StreamPaths", "order_state_upsert", "daily_order_counts", "reviews_monthly_stream",
           "current_order_state", "daily_totals", "monthly_table", "COMMIT_MARK"]
