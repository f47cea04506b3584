"""Source checks and reports that need no scan, or whose input lacks tables."""

from __future__ import annotations

import os
import shutil

import pytest

from emporium.plans import profiles, publish, steps
from emporium.plans.shop import ShopTables
from emporium.sources.tables import RAW_SCHEMAS, RAW_TABLES


@pytest.fixture()
def partial_root(sf_small, tmp_path):
    """A copy of the smallest tables without the reviews and the locations."""
    root = tmp_path / "partial"
    root.mkdir()
    for name in RAW_TABLES:
        if name not in ("order_reviews", "geoloc"):
            src = os.path.join(sf_small, f"{name}.parquet")
            if os.path.isdir(src):
                shutil.copytree(src, root / f"{name}.parquet")
            else:
                shutil.copyfile(src, root / f"{name}.parquet")
    return str(root)


def test_extract_sources_fails_when_a_table_is_missing(spark, partial_root):
    with pytest.raises(FileNotFoundError):
        profiles.run_extract_sources(spark, partial_root).collect()


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_required_inputs_mark_missing_tables_and_stages_skip(spark, partial_root, scheme):
    partial_root = scheme + partial_root
    report = profiles.run_required_inputs(spark, partial_root).collect()
    missing = {r["table_name"] for r in report if not r["present"]}
    assert missing == {"order_reviews", "geoloc"}
    ready = profiles.stages_ready(profiles.available_tables(spark, partial_root))
    assert ready["fact"] and not ready["reviews"] and not ready["geo"]


def test_transform_catalog_skips_stages_without_inputs(spark, partial_root):
    names = {r["table_name"] for r in
             publish.transform_catalog(ShopTables(spark, partial_root)).collect()}
    assert "fact_order_items" in names and "monthly_revenue" in names
    assert "reviews_monthly" not in names and "fact_customers_geoloc" not in names


def test_table_schemas_follow_declared_types_without_index(spark, sf_small):
    got = {(r["table_name"], r["column_name"]): (r["position"], r["data_type"])
           for r in profiles.run_table_schemas(spark, sf_small).collect()}
    want = {}
    for t in RAW_TABLES:
        fields = [f for f in RAW_SCHEMAS[t].fields if f.name != "index"]
        for i, f in enumerate(fields, start=1):
            want[(t, f.name)] = (i, f.dataType.simpleString())
    assert got == want


def test_sink_type_coercion_turns_intervals_into_text(spark, sf_small):
    df = steps.run_sink_type_coercion(spark, sf_small)
    assert dict(df.dtypes)["delivery_time"] == "string"
    rows = [r for r in df.collect() if r["order_delivered_customer_date"] is not None
            and r["order_purchase_timestamp"] is not None]
    assert rows and all(r["delivery_time"].startswith("INTERVAL") for r in rows)


def test_validate_before_export_flags_only_empty_columns(spark, sf_small):
    report = publish.run_validate_before_export(spark, sf_small).collect()
    outputs = {r["output_name"] for r in report}
    assert outputs == set(publish.MANIFEST)
    for r in report:
        assert r["empty"] == (r["n_rows"] == 0 or r["n_null"] == r["n_rows"])
