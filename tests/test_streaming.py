"""Streaming jobs against their batch counterparts.

The raw order and review tables are split into several Parquet files and
streamed one file per trigger; the results must equal the batch jobs over the
whole tables, and a rerun over the same checkpoint must change nothing.
"""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from emporium.plans import metrics
from emporium.plans.shop import ShopTables
from emporium.sources.tables import read_raw_table
from emporium.streaming.jobs import (
    StreamPaths,
    daily_order_counts,
    order_state_upsert,
    reviews_monthly_stream,
)
from frames import normalized


def _split(spark, root, name, folder, parts=3):
    """Write a raw table as ``parts`` files by ranges of the export row number."""
    raw = read_raw_table(spark, root, name)
    bounds = raw.agg(F.min("index"), F.max("index")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    os.makedirs(folder, exist_ok=True)
    for i in range(parts):
        start, stop = lo + i * step, lo + (i + 1) * step
        (raw.filter((F.col("index") >= start) & (F.col("index") < stop)).coalesce(1)
         .write.parquet(os.path.join(folder, f"part{i}")))
    files = []
    for i in range(parts):
        sub = os.path.join(folder, f"part{i}")
        files += [os.path.join(sub, f) for f in sorted(os.listdir(sub)) if f.endswith(".parquet")]
    flat = os.path.join(folder, "flat")
    os.makedirs(flat)
    for n, f in enumerate(files):
        shutil.copyfile(f, os.path.join(flat, f"{n:04d}.parquet"))
    return flat


@pytest.fixture(scope="module")
def order_files(spark, sf_small, tmp_path_factory):
    return _split(spark, sf_small, "shop_orders", str(tmp_path_factory.mktemp("orders")))


@pytest.fixture(scope="module")
def review_files(spark, sf_small, tmp_path_factory):
    return _split(spark, sf_small, "order_reviews", str(tmp_path_factory.mktemp("reviews")))


def test_order_state_upsert_equals_batch_and_rerun_changes_nothing(spark, sf_small, order_files,
                                                                   tmp_path):
    paths = StreamPaths(str(tmp_path / "out"), str(tmp_path / "ckpt"))
    streamed = order_state_upsert(spark, order_files, paths, max_files_per_trigger=1)
    batch = ShopTables(spark, sf_small).latest_order_state
    first = normalized(streamed.collect())
    assert first == normalized(batch.collect())
    again = order_state_upsert(spark, order_files, paths, max_files_per_trigger=1)
    assert normalized(again.collect()) == first


def test_daily_order_counts_include_late_rows(spark, sf_small, order_files, tmp_path):
    paths = StreamPaths(str(tmp_path / "out"), str(tmp_path / "ckpt"))
    streamed = daily_order_counts(spark, order_files, paths, max_files_per_trigger=1)
    orders = ShopTables(spark, sf_small).raw("shop_orders")
    from emporium.functions.dates import parse_timestamp
    day = F.to_date(parse_timestamp("order_purchase_timestamp"))
    want = (orders.filter(day.isNotNull()).groupBy(day.alias("purchase_date"))
            .agg(F.count_distinct("order_id").alias("n_orders"),
                 F.count(F.lit(1)).alias("n_rows")))
    got = streamed.select("purchase_date", "n_orders", "n_rows")
    assert normalized(got.collect()) == normalized(want.collect())


def test_reviews_monthly_stream_equals_batch(spark, sf_small, review_files, tmp_path):
    paths = StreamPaths(str(tmp_path / "out"), str(tmp_path / "ckpt"))
    t = ShopTables(spark, sf_small)
    streamed = reviews_monthly_stream(spark, review_files, t.clean_orders, paths,
                                      max_files_per_trigger=1)
    batch = metrics.reviews_monthly(t.valid_reviews)
    assert normalized(streamed.collect()) == normalized(batch.collect())
