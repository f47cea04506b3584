"""Profiles of the raw tables: shapes, schemas, nulls, date parsing, repeats.

Reports over several tables are unions of one aggregation per table, so each
table is scanned once per report. Schema reports read no rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.functions.dates import parse_timestamp
from emporium.functions.money import percentage
from emporium.operators.cleaning import dedup_rows, drop_export_index, parse_date_columns
from emporium.operators.profiling import (
    SCHEMA_ROW_TYPE, column_profile, duplicate_report, first_rows, is_missing,
    key_duplicate_report, null_counts, null_ratio, present_requirements, schema_rows,
    table_shape,
)
from emporium.plans.shop import DATE_COLUMNS, GEO_ZIP, PRODUCT_FILL, ShopTables
from emporium.sources.tables import EXPORT_INDEX, RAW_TABLES
from emporium.plans.cleaned_tables_sql import is_nan, parsed
from emporium.sources.tables import RAW_SCHEMAS


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, n_rows, n_columns) per table, ``index`` not counted."""
    return _union([table_shape(drop_export_index(df), n) for n, df in tables.items()])


def table_schemas(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    rows = [r for n, df in tables.items() for r in schema_rows(drop_export_index(df), n)]
    return spark.createDataFrame(rows, SCHEMA_ROW_TYPE)


def inspect_tables(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([column_profile(drop_export_index(df), n) for n, df in tables.items()])


def null_count_report(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([null_counts(drop_export_index(df), n) for n, df in tables.items()])


def null_ratio_report(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([null_ratio(drop_export_index(df), n) for n, df in tables.items()])


def products_fill_report(raw_products: DataFrame) -> DataFrame:
    """Null cells of the deduplicated products before and after the fill.

    One pass: the fill replaces exactly the NULLs of the filled columns, so
    the cells left NULL afterwards are the NULL cells minus those.
    """
    deduped = dedup_rows(drop_export_index(raw_products))
    n_cols = len(deduped.columns)
    filled_cols = [c for c in PRODUCT_FILL if c in deduped.columns]
    null_cells = reduce(lambda a, b: a + b,
                        [F.count_if(is_missing(deduped, c)) for c in deduped.columns])
    filled_cells = reduce(lambda a, b: a + b,
                          [F.count_if(F.col(c).isNull()) for c in filled_cols], F.lit(0))
    cat = "product_category_name"
    stats = deduped.agg(
        F.count(F.lit(1)).alias("n_rows"),
        null_cells.alias("n_null_before"),
        (null_cells - filled_cells).alias("n_null_after"),
        (F.count_if(F.col(cat).isNull()) if cat in deduped.columns else F.lit(0)).alias("n_filled"))
    rows = F.array(
        F.struct(F.lit("before").alias("stage"), F.col("n_null_before").alias("n_null")),
        F.struct(F.lit("after").alias("stage"), F.col("n_null_after").alias("n_null")))
    return (stats.select("n_rows", "n_filled", F.inline(rows))
            .select("stage", "n_rows", F.col("n_null").cast("bigint").alias("n_null"),
                    percentage("n_null", F.col("n_rows") * F.lit(n_cols)).alias("null_pct"),
                    F.col("n_filled").cast("bigint").alias("n_filled_category")))


def date_parse_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per known date column: nulls before, parse success among present
    values (0 when none), nulls after; over all rows before deduplication."""
    parts = []
    for table, columns in DATE_COLUMNS.items():
        if table not in tables:
            continue
        df = tables[table]
        present = [c for c in columns if c in df.columns]
        if not present:
            continue
        aggs = [F.count(F.lit(1)).alias("n_rows")]
        for i, c in enumerate(present):
            aggs += [F.count_if(F.col(c).isNull()).alias(f"b{i}"),
                     F.count(parse_timestamp(c)).alias(f"p{i}")]
        rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"b{i}").alias("nb"),
                                  F.col(f"p{i}").alias("np")) for i, c in enumerate(present)])
        parts.append(df.agg(*aggs).select(F.lit(table).alias("table_name"), "n_rows",
                                          F.inline(rows)))
    out = _union(parts)
    present_values = F.col("n_rows") - F.col("nb")
    return out.select(
        "table_name", "column_name", "n_rows", F.col("nb").alias("n_null_before"),
        percentage("nb", "n_rows").alias("null_pct"), F.col("np").alias("n_parsed"),
        F.when(present_values == 0, F.lit(0.0))
         .otherwise(percentage("np", present_values)).alias("success_pct"),
        (F.col("n_rows") - F.col("np")).alias("n_null_after"))


def parse_named_date_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Every text column whose name contains ``date`` or ``time`` (any case),
    in every table: rows, present values, values that parse, failures."""
    parts = []
    for table, df in tables.items():
        picked = [f.name for f in df.schema.fields
                  if isinstance(f.dataType, T.StringType)
                  and ("date" in f.name.lower() or "time" in f.name.lower())]
        if not picked:
            continue
        aggs = [F.count(F.lit(1)).alias("n_rows")]
        for i, c in enumerate(picked):
            aggs += [F.count(F.col(f"`{c}`")).alias(f"t{i}"),
                     F.count(parse_timestamp(F.col(f"`{c}`"))).alias(f"p{i}")]
        rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"t{i}").alias("n_text"),
                                  F.col(f"p{i}").alias("n_parsed")) for i, c in enumerate(picked)])
        parts.append(df.agg(*aggs).select(F.lit(table).alias("table_name"), "n_rows",
                                          F.inline(rows)))
    return _union(parts).select("table_name", "column_name", "n_rows", "n_text", "n_parsed",
                                (F.col("n_text") - F.col("n_parsed")).alias("n_failed"))


def duplicate_reports(tables: dict[str, DataFrame]) -> DataFrame:
    """Surplus copies of whole rows per table except geoloc, as cleaning sees
    them: index dropped and known date columns parsed first."""
    parts = []
    for name, df in tables.items():
        if name == "geoloc":
            continue
        prepared = parse_date_columns(drop_export_index(df), DATE_COLUMNS.get(name, ()))
        parts.append(duplicate_report(prepared, name))
    return _union(parts)


def geoloc_zip_duplicate_report(raw_geoloc: DataFrame) -> DataFrame:
    rep = key_duplicate_report(drop_export_index(raw_geoloc), GEO_ZIP)
    return rep.select("n_rows", F.col("n_keys").alias("n_zips"), "n_duplicates",
                      "pct_of_cells", "pct_of_rows",
                      F.col("top_key").cast("int").alias("top_zip"),
                      F.col("top_key_rows").cast("bigint").alias("top_zip_rows"))


# Tables and columns each transform stage needs; column None means the table.
STAGE_REQUIREMENTS: tuple[tuple[str, str, str | None], ...] = (
    ("fact", "order_items", None), ("fact", "shop_orders", None), ("fact", "customers", None),
    ("fact", "sellers", None), ("fact", "products", None),
    ("fact", "order_items", "order_id"), ("fact", "shop_orders", "order_id"),
    ("fact", "shop_orders", "customer_id"), ("fact", "customers", "customer_id"),
    ("fact", "order_items", "seller_id"), ("fact", "sellers", "seller_id"),
    ("fact", "order_items", "product_id"), ("fact", "products", "product_id"),
    ("fact", "order_items", "price"), ("fact", "order_items", "freight_value"),
    ("fact", "shop_orders", "order_purchase_timestamp"),
    ("delivery", "shop_orders", "order_delivered_customer_date"),
    ("geo", "customers", "customer_zip_code_prefix"),
    ("geo", "geoloc", "geolocation_zip_code_prefix"),
    ("reviews", "order_reviews", "order_id"), ("reviews", "order_reviews", "review_creation_date"),
    ("reviews", "order_reviews", "review_score"), ("reviews", "shop_orders", "order_id"),
)


def required_inputs(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    columns = {n: list(df.columns) for n, df in tables.items()}
    return present_requirements(spark, columns, STAGE_REQUIREMENTS)


def stages_ready(tables: dict[str, DataFrame]) -> dict[str, bool]:
    """Stage name -> whether all its inputs are present (no scan)."""
    ready: dict[str, bool] = {}
    for stage, table, column in STAGE_REQUIREMENTS:
        ok = table in tables and (column is None or column in tables[table].columns)
        ready[stage] = ready.get(stage, True) and ok
    return ready


def available_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The raw tables that exist under ``root`` (absent ones are skipped)."""
    t = ShopTables(spark, root)
    out = {}
    for name in RAW_TABLES:
        try:
            out[name] = t.raw(name)
        except FileNotFoundError:
            continue
    return out


# ---------------------------------------------------------------- jobs

def run_extract_sources(spark: SparkSession, root: str) -> DataFrame:
    """Shapes of the nine raw tables; a missing table is an error."""
    return table_shapes(ShopTables(spark, root).all_raw())


def run_table_shapes(spark: SparkSession, root: str) -> DataFrame:
    return table_shapes(ShopTables(spark, root).all_raw())


def run_table_schemas(spark: SparkSession, root: str) -> DataFrame:
    return table_schemas(spark, ShopTables(spark, root).all_raw())


def run_inspect_tables(spark: SparkSession, root: str) -> DataFrame:
    return inspect_tables(ShopTables(spark, root).all_raw())


def run_null_counts(spark: SparkSession, root: str) -> DataFrame:
    return null_count_report(ShopTables(spark, root).all_raw())


def run_null_ratio(spark: SparkSession, root: str) -> DataFrame:
    return null_ratio_report(ShopTables(spark, root).all_raw())


def run_products_fill_report(spark: SparkSession, root: str) -> DataFrame:
    return products_fill_report(ShopTables(spark, root).raw("products"))


def run_date_parse_report(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return date_parse_report({n: t.raw(n) for n in DATE_COLUMNS})


def run_parse_named_date_columns(spark: SparkSession, root: str) -> DataFrame:
    return parse_named_date_columns(ShopTables(spark, root).all_raw())


def run_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_reports(ShopTables(spark, root).all_raw())


def run_geoloc_zip_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    return geoloc_zip_duplicate_report(ShopTables(spark, root).raw("geoloc"))


def run_required_inputs(spark: SparkSession, root: str) -> DataFrame:
    return required_inputs(spark, available_tables(spark, root))


def run_preview_rows(spark: SparkSession, root: str) -> DataFrame:
    return first_rows(ShopTables(spark, root).raw("shop_orders"), EXPORT_INDEX, 5)


# Reference SQL (DuckDB dialect, raw tables as views) for the profiling reports.
def _columns(table: str) -> list[tuple[str, bool]]:
    """(column, is_double) of a raw table, the export row number left out."""
    return [(f.name, isinstance(f.dataType, T.DoubleType))
            for f in RAW_SCHEMAS[table].fields if f.name != EXPORT_INDEX]


def _null_sql(col: str, is_double: bool) -> str:
    cond = f"{col} IS NULL" + (f" OR {is_nan(col)}" if is_double else "")
    return f"count(*) FILTER (WHERE {cond})"


TABLE_SHAPES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows, CAST({len(_columns(t))} AS INTEGER) "
    f"AS n_columns FROM {t}" for t in RAW_TABLES)

NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {_null_sql(c, d)} AS n_null FROM {t}"
    for t in RAW_TABLES for c, d in _columns(t))

NULL_RATIO_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, n_null, n_cells, "
    f"CASE WHEN n_cells = 0 THEN NULL ELSE 100.0 * n_null / n_cells END AS null_pct "
    f"FROM (SELECT " + " + ".join(_null_sql(c, d) for c, d in _columns(t))
    + f" AS n_null, count(*) * {len(_columns(t))} AS n_cells FROM {t})"
    for t in RAW_TABLES)


def _distinct_rows_sql(table: str) -> str:
    dates = DATE_COLUMNS.get(table, ())
    cols = ", ".join(parsed(c) if c in dates else c for c, _ in _columns(table))
    return f"SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {table})"


DUPLICATE_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, n_rows, n_rows - n_distinct AS n_duplicates, "
    f"CASE WHEN n_rows = 0 THEN NULL ELSE 100.0 * (n_rows - n_distinct) / "
    f"(n_rows * {len(_columns(t))}) END AS pct_of_cells, "
    f"CASE WHEN n_rows = 0 THEN NULL ELSE 100.0 * (n_rows - n_distinct) / n_rows END "
    f"AS pct_of_rows FROM (SELECT (SELECT count(*) FROM {t}) AS n_rows, "
    f"({_distinct_rows_sql(t)}) AS n_distinct)"
    for t in RAW_TABLES if t != "geoloc")

GEOLOC_ZIP_DUPLICATE_REPORT_SQL = """
SELECT n_rows, n_zips, n_rows - n_zips AS n_duplicates,
       CASE WHEN n_rows = 0 THEN NULL ELSE 100.0 * (n_rows - n_zips) / (n_rows * 5) END AS pct_of_cells,
       CASE WHEN n_rows = 0 THEN NULL ELSE 100.0 * (n_rows - n_zips) / n_rows END AS pct_of_rows,
       top_zip, top_zip_rows
FROM (SELECT count(*) AS n_rows FROM geoloc),
     (SELECT count(*) AS n_zips FROM (SELECT DISTINCT geolocation_zip_code_prefix FROM geoloc)),
     (SELECT geolocation_zip_code_prefix AS top_zip, count(*) AS top_zip_rows FROM geoloc
      GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 1)
"""


EXTRACT_SOURCES_SQL = TABLE_SHAPES_SQL

INSPECT_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({i} AS INTEGER) AS position, "
    f"'{RAW_SCHEMAS[t][c].dataType.simpleString()}' AS data_type, count(*) AS n_rows, "
    f"{_null_sql(c, d)} AS n_null FROM {t}"
    for t in RAW_TABLES for i, (c, d) in enumerate(_columns(t), start=1))

_DATE_REPORT_COLUMNS = (("order_items", "shipping_limit_date"),) + tuple(
    ("shop_orders", c) for c in DATE_COLUMNS["shop_orders"]) + tuple(
    ("order_reviews", c) for c in DATE_COLUMNS["order_reviews"])

DATE_PARSE_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, n_rows, n_null_before, "
    "CASE WHEN n_rows = 0 THEN NULL ELSE 100.0 * n_null_before / n_rows END AS null_pct, "
    "n_parsed, CASE WHEN n_rows - n_null_before = 0 THEN 0.0 "
    "ELSE 100.0 * n_parsed / (n_rows - n_null_before) END AS success_pct, "
    "n_rows - n_parsed AS n_null_after "
    f"FROM (SELECT count(*) AS n_rows, count(*) - count({c}) AS n_null_before, "
    f"count({parsed(c)}) AS n_parsed FROM {t})"
    for t, c in _DATE_REPORT_COLUMNS)

PARSE_NAMED_DATE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, count(*) AS n_rows, "
    f"count({f.name}) AS n_text, count({parsed(f.name)}) AS n_parsed, "
    f"count({f.name}) - count({parsed(f.name)}) AS n_failed FROM {t}"
    for t in RAW_TABLES for f in RAW_SCHEMAS[t].fields
    if isinstance(f.dataType, T.StringType)
    and ("date" in f.name.lower() or "time" in f.name.lower()))

_PRODUCT_COLUMNS = [c for c, _ in _columns("products")]

PRODUCTS_FILL_REPORT_SQL = """
WITH deduped AS (SELECT DISTINCT * EXCLUDE ("index") FROM products),
filled AS (SELECT * REPLACE (coalesce(product_category_name, 'Inconnu') AS product_category_name,
                             coalesce(product_description_lenght, 0) AS product_description_lenght,
                             coalesce(product_photos_qty, 0) AS product_photos_qty) FROM deduped),
n_fill AS (SELECT count(*) - count(product_category_name) AS n FROM deduped)
""" + "\nUNION ALL\n".join(
    f"SELECT '{stage}' AS stage, count(*) AS n_rows, "
    + "(" + " + ".join(f"(count(*) - count({c}))" for c in _PRODUCT_COLUMNS) + ") AS n_null, "
    + "CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * ("
    + " + ".join(f"(count(*) - count({c}))" for c in _PRODUCT_COLUMNS)
    + f") / (count(*) * {len(_PRODUCT_COLUMNS)}) END AS null_pct, "
    f"(SELECT n FROM n_fill) AS n_filled_category FROM {source}"
    for stage, source in (("before", "deduped"), ("after", "filled")))

PREVIEW_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY "index") AS INTEGER) AS row_number, *
FROM shop_orders ORDER BY "index" LIMIT 5
"""
