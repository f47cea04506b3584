"""Alerts from streams whose files arrive in any order, against the same rules over whole tables."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from emporium.functions.dates import parse_timestamp
from emporium.plans.shop import ShopTables
from emporium.streaming import jobs
from emporium.streaming.alerts import stuck_order_alerts, unpaid_order_alerts
from emporium.streaming.jobs import StreamPaths, order_state_upsert
from frames import normalized


def add_files(df, folder, spare, parts):
    """Adds ``df`` to a watched folder as one file for each number of the column part, in this order."""
    os.makedirs(folder, exist_ok=True)
    for i in parts:
        df.filter(F.col("part") == i).drop("part").coalesce(1).write.parquet(f"{spare}/{i}")
        written = next(f for f in os.listdir(f"{spare}/{i}") if f.endswith(".parquet"))
        path = f"{folder}/{len(os.listdir(folder)):03d}.parquet"
        shutil.copyfile(f"{spare}/{i}/{written}", path)
        os.utime(path, (1e9 + len(os.listdir(folder)),) * 2)


@pytest.fixture
def orders(spark, sf_small):
    """The raw orders in four parts by export row number."""
    raw = ShopTables(spark, sf_small).raw("shop_orders")
    last = raw.agg(F.max("index")).first()[0]
    return raw.withColumn("part", F.least(F.floor(F.col("index") * 4 / (last + 1)), F.lit(3)).cast("int"))


def stuck_by_hand(rows, now, days=30):
    found = set()
    for r in rows:
        ends = [r.order_purchase_timestamp, r.order_approved_at, r.order_delivered_carrier_date, r.order_delivered_customer_date]
        for i, status in enumerate(("created", "approved", "shipped")):
            until = next((e for e in ends[i + 1:] if e), None)
            over = (r.order_status or "").strip().lower() in ("delivered", "canceled", "unavailable")
            if ends[i] and (until or not over) and (until or now) - ends[i] > dt.timedelta(days=days):
                found.add((r.order_id, status, ends[i], until))
    return found


def test_newest_rows_first_and_a_stop_between(spark, sf_small, orders, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "WHOLE_EVERY", 3)
    folder, paths = str(tmp_path / "orders"), StreamPaths(str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    add_files(orders, folder, str(tmp_path / "spare"), [3, 1])
    order_state_upsert(spark, folder, paths, max_files_per_trigger=1)
    add_files(orders, folder, str(tmp_path / "spare"), [2, 0])
    got = order_state_upsert(spark, folder, paths, max_files_per_trigger=1)
    assert normalized(got.collect()) == normalized(ShopTables(spark, sf_small).latest_order_state.collect())
    # The first batch stored its own orders only.
    assert spark.read.parquet(f"{paths.output}/batch={0:012d}").count() <= orders.filter("part = 3").count()


def test_stuck_orders(spark, sf_small, orders, tmp_path):
    folder, paths = str(tmp_path / "orders"), StreamPaths(str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    add_files(orders, folder, str(tmp_path / "spare"), [3, 1])
    stuck_order_alerts(spark, folder, paths, max_files_per_trigger=1)
    add_files(orders, folder, str(tmp_path / "spare"), [2, 0])
    got = [tuple(r) for r in stuck_order_alerts(spark, folder, paths, max_files_per_trigger=1).collect()]
    now = orders.agg(F.max(parse_timestamp("order_purchase_timestamp"))).first()[0]
    latest = ShopTables(spark, sf_small).latest_order_state.filter("order_id IS NOT NULL").collect()
    assert len(got) == len(set(got)) and set(got) == stuck_by_hand(latest, now) and got


def test_unpaid_orders(spark, sf_small, orders, tmp_path):
    t = ShopTables(spark, sf_small)
    latest = [r for r in t.latest_order_state.collect() if r.order_id and r.order_purchase_timestamp]
    # Made up for the test: payments at the deadline, just after it, far too late and for unknown orders.
    waits = [0, 48, 48.001, 900]
    payments = [(r.order_id, r.order_purchase_timestamp + dt.timedelta(hours=waits[i % 4]), i % 2) for i, r in enumerate(latest) if i % 5]
    payments += [(None, dt.datetime(2023, 1, 1), 0), ("unknown", dt.datetime(2023, 1, 1), 1), *payments[:30]]
    frame = spark.createDataFrame(payments, "order_id string, paid_at timestamp_ntz, part int")
    paths = StreamPaths(str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    add_files(orders, str(tmp_path / "orders"), str(tmp_path / "spare"), [2, 0])
    add_files(frame, str(tmp_path / "paid"), str(tmp_path / "spare-paid"), [1])
    unpaid_order_alerts(spark, str(tmp_path / "orders"), str(tmp_path / "paid"), paths)
    add_files(orders, str(tmp_path / "orders"), str(tmp_path / "spare"), [3, 1])
    add_files(frame, str(tmp_path / "paid"), str(tmp_path / "spare-paid"), [0])
    got = [r.order_id for r in unpaid_order_alerts(spark, str(tmp_path / "orders"), str(tmp_path / "paid"), paths).collect()]
    now = orders.agg(F.max(parse_timestamp("order_purchase_timestamp"))).first()[0]
    in_time = {order for order, at, _ in payments for r in latest
               if r.order_id == order and at <= r.order_purchase_timestamp + dt.timedelta(hours=48)}
    want = {r.order_id for r in latest if r.order_purchase_timestamp + dt.timedelta(hours=48) <= now} - in_time
    assert len(got) == len(set(got)) and set(got) == want and want
