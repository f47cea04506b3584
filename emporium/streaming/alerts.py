"""Alerts from the live feeds: orders that are stuck in a status, and orders nobody has paid.

The feeds may bring rows late and in any order, and a late row may withdraw an alert. So the
streams keep what the alerts depend on (the last snapshot and the first payment of each order, and
the latest purchase seen), and the alerts are read from that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.dates import parse_timestamp
from emporium.plans.orders import normalized_status
from emporium.streaming.jobs import (
    StreamPaths, _paths, _run, _source, current_order_state, read_table_stream, store_snapshots,
)
from emporium.streaming.storage import batch_path, committed_batches

MAX_DAYS = 30
HOURS_TO_PAY = 48

# The statuses of an order with the date that each begins with; the last date only ends one.
STATUSES = (("created", "order_purchase_timestamp"), ("approved", "order_approved_at"), ("shipped", "order_delivered_carrier_date"),
            (None, "order_delivered_customer_date"))


def stuck_orders(latest: DataFrame, now, max_days: int = MAX_DAYS) -> DataFrame:
    """Statuses that lasted longer than ``max_days``: order_id, status, since and until.

    A status lasts to the next known date, or while it is open (until is NULL) to ``now``.
    Orders that are delivered, canceled or unavailable have no open status.
    """
    over = F.coalesce(normalized_status().isin("delivered", "canceled", "unavailable"), F.lit(False))
    spans = []
    for i, (status, begins) in enumerate(STATUSES[:-1]):
        until = F.coalesce(*[F.col(c) for _, c in STATUSES[i + 1:]])
        spans.append(F.struct(F.lit(status).alias("status"), F.col(begins).alias("since"), until.alias("until")))
    lasted = F.timestamp_diff("MICROSECOND", F.col("since"), F.coalesce("until", F.lit(now).cast("timestamp_ntz")))
    return (latest.filter("order_id IS NOT NULL").select("order_id", over.alias("over"), F.inline(F.array(*spans)))
            .filter((lasted > max_days * 86_400_000_000) & ~(F.col("until").isNull() & F.col("over"))).drop("over"))


def unpaid_orders(latest: DataFrame, first_payments: DataFrame, now, hours: int = HOURS_TO_PAY) -> DataFrame:
    """Orders without a payment within ``hours`` of their purchase, once that time is over at ``now``."""
    deadline = F.col("order_purchase_timestamp") + F.make_dt_interval(hours=F.lit(hours))
    due = (latest.filter("order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL").withColumn("deadline", deadline)
           .filter(F.col("deadline") <= F.lit(now).cast("timestamp_ntz")))
    return (due.join(first_payments, "order_id", "left").filter("paid_at IS NULL OR paid_at > deadline")
            .select("order_id", "customer_id", "order_purchase_timestamp", "deadline"))


def follow_orders(spark: SparkSession, source: str, paths: StreamPaths, max_files_per_trigger: int | None = None) -> tuple[DataFrame, object]:
    """Take in the order feed; returns the current orders and the latest purchase of any row so far."""
    orders, clock = f"{paths.output}/orders", f"{paths.output}/clock"
    store = store_snapshots(spark, orders)

    def take_in(batch: DataFrame, batch_id: int) -> None:
        (batch.agg(F.max(parse_timestamp("order_purchase_timestamp")).alias("latest"))
         .write.mode("overwrite").parquet(batch_path(clock, batch_id)))
        store(batch, batch_id)

    stream = read_table_stream(spark, source, "shop_orders", max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(take_in), f"{paths.checkpoint}/orders")
    seen = [batch_path(clock, i) for i in committed_batches(spark, clock)]
    return current_order_state(spark, orders), spark.read.parquet(*seen).agg(F.max("latest")).first()[0] if seen else None


def follow_payments(spark: SparkSession, source: str, paths: StreamPaths, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in a feed of payments (order_id, paid_at); returns the first payment of each order."""
    output = f"{paths.output}/payments"
    reader = spark.readStream.schema("order_id string, paid_at timestamp_ntz")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))

    def first(payments: DataFrame) -> DataFrame:
        return payments.filter("order_id IS NOT NULL").groupBy("order_id").agg(F.min("paid_at").alias("paid_at"))

    def take_in(batch: DataFrame, batch_id: int) -> None:
        first(batch).write.mode("overwrite").parquet(batch_path(output, batch_id))

    _run(reader.parquet(source).writeStream.foreachBatch(take_in), f"{paths.checkpoint}/payments")
    seen = [batch_path(output, i) for i in committed_batches(spark, output)]
    return first(spark.read.parquet(*seen) if seen else spark.createDataFrame([], "order_id string, paid_at timestamp_ntz"))


def stuck_order_alerts(spark: SparkSession, orders: str, paths: StreamPaths, max_days: int = MAX_DAYS,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Alerts on stuck orders after all that the order feed has brought so far."""
    latest, now = follow_orders(spark, orders, paths, max_files_per_trigger)
    return stuck_orders(latest, now, max_days)


def unpaid_order_alerts(spark: SparkSession, orders: str, payments: str, paths: StreamPaths, hours: int = HOURS_TO_PAY,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Alerts on unpaid orders after all that both feeds have brought so far."""
    latest, now = follow_orders(spark, orders, paths, max_files_per_trigger)
    return unpaid_orders(latest, follow_payments(spark, payments, paths, max_files_per_trigger), now, hours)


def run_stuck_order_alerts(spark: SparkSession, root: str) -> DataFrame:
    return stuck_order_alerts(spark, _source(spark, root, "shop_orders"), _paths(spark, "stuck-orders"))
