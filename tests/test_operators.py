"""Operators and column functions on small hand-built tables with odd rows:
NULL keys, repeated rows, repeated keys, junk date texts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.functions.dates import parse_timestamp, whole_days_between, year_month
from emporium.functions.money import line_total, percentage
from emporium.functions.text import normalize_text
from emporium.operators.cleaning import (
    dedup_rows,
    drop_export_index,
    drop_incomplete_rows,
    fill_missing,
    keep_first_per_key,
    keep_last_per_key,
)
from emporium.operators.joins import anti_join, merge, merge_counts, semi_join


def test_parse_timestamp_accepts_two_layouts_and_rejects_the_rest(spark):
    texts = [
        ("2023-01-05 10:11:12", dt.datetime(2023, 1, 5, 10, 11, 12)),
        ("  2023-01-05 10:11:12 ", dt.datetime(2023, 1, 5, 10, 11, 12)),
        ("2023-01-05", dt.datetime(2023, 1, 5)),
        ("2023-02-30 00:00:00", None),
        ("0000-00-00 00:00:00", None),
        ("05/01/2023 10:11:12", None),
        ("n/d", None),
        ("", None),
        ("2023-01-05T10:11:12", None),
        ("2023-01-05 24:00:00", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    got = [r[0] for r in df.select(parse_timestamp("t")).collect()]
    assert got == [want for _, want in texts]
    assert df.select(parse_timestamp("t")).schema[0].dataType == T.TimestampNTZType()


def test_whole_days_round_down_and_allow_negative(spark):
    rows = [
        (dt.datetime(2023, 1, 1, 23, 0), dt.datetime(2023, 1, 2, 1, 0), 0),
        (dt.datetime(2023, 1, 1, 1, 0), dt.datetime(2023, 1, 1, 0, 0), -1),
        (dt.datetime(2023, 1, 1, 0, 0), dt.datetime(2023, 1, 3, 0, 0), 2),
        (dt.datetime(2023, 1, 1, 0, 0), None, None),
    ]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz, want bigint")
    out = df.select(whole_days_between("a", "b").alias("d"), "want").collect()
    assert [r["d"] for r in out] == [r["want"] for r in out]


def test_year_month_labels_missing_dates(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 8, 31, 23, 59),), (None,)], "ts timestamp_ntz")
    assert [r[0] for r in df.select(year_month("ts")).collect()] == ["2024-08", "NaT"]


def test_line_total_voids_missing_parts_unless_freight_is_optional(spark):
    df = spark.createDataFrame(
        [(Decimal("10.00"), Decimal("2.50")), (Decimal("10.00"), None), (None, Decimal("1.00"))],
        "price decimal(18,2), freight decimal(18,2)")
    strict = [r[0] for r in df.select(line_total("price", "freight")).collect()]
    loose = [r[0] for r in df.select(line_total("price", "freight", freight_optional=True)).collect()]
    assert strict == [Decimal("12.50"), None, None]
    assert loose == [Decimal("12.50"), Decimal("10.00"), None]


def test_percentage_is_null_for_zero_whole(spark):
    df = spark.createDataFrame([(1, 4), (1, 0)], "a int, b int")
    assert [r[0] for r in df.select(percentage("a", "b")).collect()] == [25.0, None]


def test_normalize_text_folds_case_accents_and_blanks(spark):
    # Made-up city spellings for the test.
    df = spark.createDataFrame([("  São  Paulo ",), ("SAO PAULO",), (None,)], "c string")
    assert [r[0] for r in df.select(normalize_text("c")).collect()] == ["sao paulo", "sao paulo", None]


def test_dedup_rows_treats_nulls_as_equal_and_drop_index_first(spark):
    df = spark.createDataFrame(
        [(1, "a", None), (2, "a", None), (3, "A", None), (4, "a ", 1)],
        "index long, k string, v int")
    out = dedup_rows(drop_export_index(df))
    assert out.columns == ["k", "v"]
    assert sorted(out.collect(), key=str) == sorted(
        [("a", None), ("A", None), ("a ", 1)], key=str)


def test_drop_export_index_is_case_sensitive(spark):
    df = spark.createDataFrame([(1, 2)], "Index long, x int")
    assert drop_export_index(df).columns == ["Index", "x"]


def test_keep_first_and_last_per_key_by_order_column_with_null_key(spark):
    rows = [(5, "z1", "e"), (2, "z1", "b"), (9, None, "n2"), (3, None, "n1"), (7, "z2", "c")]
    df = spark.createDataFrame(rows, "index long, zip string, v string").repartition(3)
    first = {r["zip"]: (r["index"], r["v"]) for r in keep_first_per_key(df, "zip", "index").collect()}
    last = {r["zip"]: (r["index"], r["v"]) for r in keep_last_per_key(df, "zip", "index").collect()}
    assert first == {"z1": (2, "b"), None: (3, "n1"), "z2": (7, "c")}
    assert last == {"z1": (5, "e"), None: (9, "n2"), "z2": (7, "c")}


def test_fill_then_drop_incomplete(spark):
    df = spark.createDataFrame(
        [("p1", None, None, 1), ("p2", "cat", 3, None), ("p3", None, None, None)],
        "id string, cat string, n int, w int")
    filled = fill_missing(df, {"cat": "Inconnu", "n": 0, "absent": 1})
    assert sorted(drop_incomplete_rows(filled).collect()) == [("p1", "Inconnu", 0, 1)]


def test_full_merge_matches_null_keys_multiplies_repeats_and_tags(spark):
    left = spark.createDataFrame([("a", 1), ("a", 2), (None, 3), ("x", 4)], "k string, l int")
    right = spark.createDataFrame([("a", 10), ("a", 20), (None, 30), ("y", 40)], "k string, r int")
    out = merge(left, right, "k", how="full")
    assert out.columns == ["k", "l", "r", "_merge"]
    rows = sorted(out.collect(), key=str)
    want = sorted([("a", 1, 10, "both"), ("a", 1, 20, "both"), ("a", 2, 10, "both"),
                   ("a", 2, 20, "both"), (None, 3, 30, "both"), ("x", 4, None, "left_only"),
                   ("y", None, 40, "right_only")], key=str)
    assert rows == want
    counts = {r["_merge"]: r["n_rows"] for r in merge_counts(out).collect()}
    assert counts == {"both": 5, "left_only": 1, "right_only": 1}


def test_left_merge_with_different_key_names_keeps_both_keys(spark):
    left = spark.createDataFrame([(1, "c1"), (None, "c2"), (3, "c3")], "zip int, c string")
    right = spark.createDataFrame([(1, 0.5), (None, 0.7)], "gzip int, lat double")
    out = merge(left, right, left_on="zip", right_on="gzip", how="left")
    assert out.columns == ["zip", "c", "gzip", "lat", "_merge"]
    assert sorted(out.collect(), key=str) == sorted(
        [(1, "c1", 1, 0.5, "both"), (None, "c2", None, 0.7, "both"),
         (3, "c3", None, None, "left_only")], key=str)


def test_merge_counts_reports_zero_tags(spark):
    df = spark.createDataFrame([("both",)], "_merge string")
    assert {r[0]: r[1] for r in merge_counts(df).collect()} == {
        "both": 1, "left_only": 0, "right_only": 0}


def test_semi_and_anti_join_match_null_and_never_duplicate(spark):
    df = spark.createDataFrame([("a",), (None,), ("b",)], "k string")
    other = spark.createDataFrame([("a",), ("a",), (None,)], "k string")
    assert sorted(semi_join(df, other, "k").collect(), key=str) == sorted([("a",), (None,)], key=str)
    assert anti_join(df, other, "k").collect() == [("b",)]


@pytest.fixture
def large_tables(spark):
    """Small tables are joined as if they were too large to be sent to every task."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def run_plan(df):
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan[:plan.index("Initial Plan")]


@pytest.mark.parametrize("indicator", [True, False])
def test_full_merge_shuffles_the_right_table_once(spark, sf_small, large_tables, indicator):
    orders, customers = (spark.read.parquet(f"{sf_small}/{t}.parquet").drop("index") for t in ("shop_orders", "customers"))
    plan = run_plan(merge(orders, customers, "customer_id", indicator=indicator))
    assert plan.count("ReusedExchange") == 1
    assert plan.count("- Exchange hashpartitioning") == 3  # orders, customers and the distinct keys of orders


def test_semi_and_anti_join_shuffle_distinct_keys_once(spark, sf_small, large_tables):
    orders, items = (spark.read.parquet(f"{sf_small}/{t}.parquet") for t in ("shop_orders", "order_items"))
    for join in (semi_join, anti_join):
        assert run_plan(join(items, orders, "order_id")).count("- Exchange hashpartitioning") == 2


def test_joins_tell_empty_text_from_null_and_take_keys_of_other_types(spark):
    for kind, values in (("string", ("", "a")), ("int", (0, 1)), ("date", (dt.date(1970, 1, 1), dt.date(2020, 1, 1)))):
        left = spark.createDataFrame([(values[0],), (values[1],)], f"k {kind}")
        right = spark.createDataFrame([(None, 1), (values[1], 2)], f"k {kind}, v int")
        assert {(r.k, r.v, r._merge) for r in merge(left, right, "k").collect()} == {
            (values[0], None, "left_only"), (values[1], 2, "both"), (None, 1, "right_only")}
        assert [r.k for r in semi_join(left, right, "k").collect()] == [values[1]]
        assert [r.v for r in anti_join(right, left, "k").collect()] == [1]


def test_merge_suffixes_clashing_columns(spark):
    left = spark.createDataFrame([("a", 1)], "k string, v int")
    right = spark.createDataFrame([("a", 2)], "k string, v int")
    out = merge(left, right, "k", how="left", indicator=False)
    assert out.columns == ["k", "v_x", "v_y"]
    assert out.collect() == [("a", 1, 2)]


def test_merge_plan_keeps_null_safe_equi_join(spark):
    left = spark.range(10).select(F.col("id").cast("string").alias("k"))
    right = spark.range(5).select(F.col("id").cast("string").alias("k"), F.lit(1).alias("v"))
    plan = merge(left, right, "k", how="full")._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
