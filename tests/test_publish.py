"""Publishing: CSV folders that read back equal, tables replaced whole, both
copies of every output agreeing, and the export stopping on empty keys."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from emporium.plans.publish import (
    MANIFEST,
    ExportBlocked,
    PublishTarget,
    check_export_ready,
    etl_full_run,
    export_report,
    manifest_outputs,
    publish_delivered,
    publish_outputs,
    read_back_counts,
    reconcile_exports,
    run_table_export,
    stored_outputs,
)
from emporium.plans.shop import ShopTables
from emporium.sources.csv import read_csv_exact, write_csv
from emporium.sources.sql_tables import count_query, count_table, read_table, sink_compatible, write_table
from frames import normalized

SCHEMA = "id int, message string, at timestamp_ntz, value decimal(18,2), ratio double"

# Made-up review texts for the test: separators, quotes, line breaks, carriage
# returns, emoji, blanks, empty text and NULL.
ROWS = [
    (1, 'He said "great", then left', dt.datetime(2023, 1, 2, 3, 4, 5), Decimal("1.50"), 0.25),
    (2, "line one\nline two\r\nline three", None, Decimal("-2.00"), None),
    (3, "emoji 😀 and accents àéîõü", dt.datetime(2024, 2, 29), None, 1e-9),
    (4, "  padded  ", dt.datetime(2022, 12, 31, 23, 59, 59), Decimal("0.00"), -3.5),
    (5, "", dt.datetime(2023, 6, 1), Decimal("10.10"), 0.0),
    (6, None, None, None, None),
    (7, 'a,b;c\t"d"', dt.datetime(2023, 1, 1), Decimal("99.99"), 2.0),
]


def test_csv_round_trip_is_exact_and_replaces_old_files(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = str(tmp_path / "out")
    write_csv(spark.createDataFrame(ROWS[:2], SCHEMA), path)
    write_csv(df, path)
    back = read_csv_exact(spark, path, df.schema)
    assert back.columns == df.columns
    assert normalized(back.collect()) == normalized(df.collect())


def test_table_sink_replaces_and_counts(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    location = str(tmp_path / "t")
    write_table(df.limit(2), "publish_test_table", location=location)
    write_table(df, "publish_test_table", location=location)
    assert normalized(read_table(spark, "publish_test_table").collect()) == normalized(df.collect())
    assert count_table(spark, "publish_test_table").collect()[0]["n_rows"] == len(ROWS)


def test_export_stops_when_a_key_column_is_empty(spark):
    empty_keys = spark.createDataFrame([(None, 1.0)], "year_month string, avg_review_score double")
    with pytest.raises(ExportBlocked):
        check_export_ready(export_report({"reviews_monthly": empty_keys}))


def test_full_run_publishes_ten_outputs_whose_copies_agree(spark, sf_small, tmp_path):
    target = PublishTarget(str(tmp_path / "publish"))
    report = {r["output_name"]: r["n_rows"] for r in etl_full_run(spark, sf_small, target).collect()}
    assert list(report) == list(MANIFEST)
    direct = manifest_outputs(ShopTables(spark, sf_small))
    for name in ("fact_order_items", "monthly_revenue", "dim_products", "orders_payments"):
        assert report[name] == direct[name].count()
    for row in reconcile_exports(spark, MANIFEST, target).collect():
        assert row["header_match"], row
        assert row["csv_only"] == 0 and row["table_only"] == 0, row


def test_metrics_from_written_fact_equal_metrics_from_plan(spark, sf_small, tmp_path):
    target = PublishTarget(str(tmp_path / "publish"))
    etl_full_run(spark, sf_small, target)
    written = read_table(spark, "monthly_revenue")
    from emporium.plans import metrics
    planned = metrics.monthly_revenue(ShopTables(spark, sf_small).fact_order_items)
    assert normalized(written.collect()) == normalized(planned.collect())
    assert written.agg(F.sum("revenue_total")).first()[0] == planned.agg(
        F.sum("revenue_total")).first()[0]


def test_publishing_again_replaces_both_copies(spark, tmp_path):
    target = PublishTarget(str(tmp_path / "publish"), database="publish_test")
    df = spark.createDataFrame(ROWS, SCHEMA)
    for part in (df, df.limit(3), df.limit(3)):
        publish_outputs(spark, {"notes": part}, target)
        want = part.count()
        assert {(r["sink"], r["n_rows"]) for r in read_back_counts(spark, ["notes"], target).collect()} == {
            ("csv", want), ("table", want)}


def test_reconciliation_counts_surplus_rows_and_shuffles_only_digests(spark, tmp_path):
    target = PublishTarget(str(tmp_path / "publish"), database="reconcile_test")
    df = spark.createDataFrame(ROWS, SCHEMA)
    publish_outputs(spark, {"notes": df}, target)
    write_csv(df.filter("id > 2").union(df.filter("id = 6")), target.csv_path("notes"))
    report = reconcile_exports(spark, ["notes"], target)
    assert [tuple(r) for r in report.collect()] == [("notes", True, 1, 2)]
    plan = report._jdf.queryExecution().toString()
    assert "hashpartitioning(row" in plan and "hashpartitioning(id" not in plan


def test_outputs_start_from_cleaned_tables_computed_once(spark, sf_small):
    t = ShopTables(spark, sf_small)
    stored_outputs(t, ("orders_customers", "orders_payments"))
    for table in (t.clean_orders, t.dim_customers):
        assert "Aggregate" not in table._jdf.queryExecution().optimizedPlan().toString()


def test_table_export_leaves_published_tables_and_skips_absent_input(spark, sf_small, tmp_path):
    published = spark.createDataFrame([("2020-01", 1.0, 7)], "year_month string, avg_review_score double, review_count long")
    publish_outputs(spark, {"reviews_monthly": published}, PublishTarget(str(tmp_path / "publish")))
    assert run_table_export(spark, sf_small).count() > 1
    assert [tuple(r) for r in read_table(spark, "reviews_monthly").collect()] == [("2020-01", 1.0, 7)]
    assert run_table_export(spark, f"file://{tmp_path}/nothing").collect() == []


def test_partial_delivery_skips_outputs_without_their_tables(spark, sf_small, tmp_path):
    target = PublishTarget(str(tmp_path / "publish"), database="partial_test")
    earlier = spark.createDataFrame([("2020-01", 1.0, 7)], "year_month string, avg_review_score double, review_count long")
    publish_outputs(spark, {"reviews_monthly": earlier}, target)
    report = {r.output_name: (r.published, r.n_rows) for r in publish_delivered(
        spark, sf_small, target, absent=("order_reviews", "order_items")).collect()}
    assert list(report) == list(MANIFEST)
    assert [n for n, (done, _) in report.items() if done] == [
        "dim_customers", "dim_sellers", "dim_products", "orders_customers", "orders_payments"]
    assert report["reviews_monthly"] == (False, None)
    assert report["dim_sellers"] == (True, ShopTables(spark, sf_small).dim_sellers.count())
    assert [tuple(r) for r in read_table(spark, "partial_test.reviews_monthly").collect()] == [("2020-01", 1.0, 7)]


def test_a_database_gets_types_it_can_store_and_counts_its_own_rows(spark, monkeypatch):
    """No database is needed: what would be sent to it is looked at instead."""
    df = spark.sql("SELECT 1 AS id, TIMESTAMP_NTZ'2024-01-02 03:04:05' AS at, INTERVAL '1' DAY AS wait, 1.50BD AS price")
    assert [f.dataType.simpleString() for f in sink_compatible(df, jdbc=True).schema.fields] == ["int", "timestamp", "string", "decimal(3,2)"]
    assert sink_compatible(df).schema["at"].dataType == df.schema["at"].dataType
    con = duckdb.connect()
    con.execute("CREATE TABLE orders AS SELECT * FROM range(7)")
    assert con.execute(f"SELECT * FROM {count_query('orders')}").fetchall() == [(7,)]
    asked = []

    def read(spark_, query, url, properties):
        asked.append((query, url))
        return spark.sql("SELECT CAST(7 AS DECIMAL(20,0)) AS N_ROWS")

    monkeypatch.setattr("emporium.sources.sql_tables.read_table", read)
    counted = count_table(spark, "orders", "jdbc:some:database")
    assert [tuple(r) for r in counted.collect()] == [("orders", 7)] and asked == [(count_query("orders"), "jdbc:some:database")]
