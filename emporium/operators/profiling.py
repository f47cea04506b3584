"""Profiling operators: shapes, schemas, null counts and duplicate counts.

Each report is one aggregation over its table (a single scan), returned as a
small DataFrame; schema-only reports read no rows at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.functions.money import percentage
from emporium.sources.tables import simple_type_name


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def is_missing(df: DataFrame, name: str) -> Column:
    """NULL test for a column; NaN also counts as missing in float columns."""
    c = _q(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def table_shape(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, n_rows, n_columns)."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(table_name).alias("table_name"), "n_rows",
        F.lit(len(df.columns)).cast("int").alias("n_columns"))


def schema_rows(df: DataFrame, table_name: str) -> list[tuple]:
    """(table_name, column_name, position, data_type) tuples, 1-based positions."""
    return [(table_name, f.name, i + 1, simple_type_name(f.dataType))
            for i, f in enumerate(df.schema.fields)]


SCHEMA_ROW_TYPE = "table_name string, column_name string, position int, data_type string"


def table_schema(spark: SparkSession, df: DataFrame, table_name: str) -> DataFrame:
    """Column names and types in order, read from the schema without a scan."""
    return spark.createDataFrame(schema_rows(df, table_name), SCHEMA_ROW_TYPE)


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: position, type, the table's row count and the column's nulls.

    One aggregation computes every count; the single result row is exploded
    into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("__n")]
    aggs += [F.count_if(is_missing(df, c)).alias(f"__m{i}") for i, c in enumerate(df.columns)]
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.lit(simple_type_name(df.schema[c].dataType)).alias("data_type"),
                 F.col(f"__m{i}").alias("n_null"))
        for i, c in enumerate(df.columns)
    ]
    if not rows:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, position int, data_type string, "
                "n_rows bigint, n_null bigint")
    return (df.agg(*aggs)
            .select(F.col("__n").alias("n_rows"), F.inline(F.array(*rows)))
            .select(F.lit(table_name).alias("table_name"), "column_name",
                    F.col("position").cast("int"), "data_type", "n_rows",
                    F.col("n_null").cast("bigint")))


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, n_null) for every column."""
    return column_profile(df, table_name).select("table_name", "column_name", "n_null")


def null_ratio(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, n_null, n_cells, null_pct) over all cells of the table."""
    n_cols = len(df.columns)
    missing = [F.count_if(is_missing(df, c)) for c in df.columns]
    total_null = sum(missing[1:], missing[0]) if missing else F.lit(0).cast("bigint")
    return (df.agg(F.count(F.lit(1)).alias("n_rows"), total_null.alias("n_null"))
            .select(F.lit(table_name).alias("table_name"),
                    F.col("n_null").cast("bigint").alias("n_null"),
                    (F.col("n_rows") * F.lit(n_cols)).cast("bigint").alias("n_cells"))
            .withColumn("null_pct", percentage("n_null", "n_cells")))


def duplicate_report(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, n_rows, n_duplicates, pct_of_cells, pct_of_rows).

    n_duplicates counts rows beyond the first of each set of equal rows, i.e.
    what :func:`~emporium.operators.cleaning.dedup_rows` removes. One grouping
    gives both the row count (sum of group sizes) and the distinct count.
    """
    n_cols = len(df.columns)
    groups = df.groupBy(*[_q(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("__g"))
    return (groups.agg(F.coalesce(F.sum("__g"), F.lit(0)).cast("bigint").alias("n_rows"),
                       F.count(F.lit(1)).alias("n_distinct"))
            .select(F.lit(table_name).alias("table_name"), "n_rows",
                    (F.col("n_rows") - F.col("n_distinct")).alias("n_duplicates"))
            .withColumn("pct_of_cells",
                        percentage("n_duplicates", F.col("n_rows") * F.lit(n_cols)))
            .withColumn("pct_of_rows", percentage("n_duplicates", "n_rows")))


def key_duplicate_report(df: DataFrame, key: str) -> DataFrame:
    """Rows beyond the first per key value (NULL is one value), and the top key.

    (n_rows, n_keys, n_duplicates, pct_of_cells, pct_of_rows, top_key,
    top_key_rows); the top key has most rows, ties to the smallest non-NULL key.
    """
    n_cols = len(df.columns)
    per_key = df.groupBy(_q(key)).agg(F.count(F.lit(1)).alias("__g"))
    top = F.min(F.struct((-F.col("__g")).alias("neg"), _q(key).isNull().alias("isnull"),
                         _q(key).alias("k")))
    return (per_key.agg(F.coalesce(F.sum("__g"), F.lit(0)).cast("bigint").alias("n_rows"),
                        F.count(F.lit(1)).alias("n_keys"), top.alias("__top"))
            .select("n_rows", "n_keys",
                    (F.col("n_rows") - F.col("n_keys")).alias("n_duplicates"),
                    F.col("__top.k").alias("top_key"),
                    (-F.col("__top.neg")).alias("top_key_rows"))
            .withColumn("pct_of_cells", percentage("n_duplicates", F.col("n_rows") * F.lit(n_cols)))
            .withColumn("pct_of_rows", percentage("n_duplicates", "n_rows"))
            .select("n_rows", "n_keys", "n_duplicates", "pct_of_cells", "pct_of_rows",
                    "top_key", "top_key_rows"))


def first_rows(df: DataFrame, order_col: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest ``order_col``, numbered 1..n.

    A distributed top-n (TakeOrderedAndProject); the numbering window then
    runs over at most ``n`` rows.
    """
    from pyspark.sql import Window
    top = df.orderBy(_q(order_col).asc_nulls_last()).limit(n)
    w = Window.orderBy(_q(order_col).asc_nulls_last())
    return top.select(F.row_number().over(w).cast("int").alias("row_number"), *[_q(c) for c in df.columns])


def present_requirements(spark: SparkSession, tables: dict[str, Sequence[str]],
                         requirements: Sequence[tuple[str, str, str | None]]) -> DataFrame:
    """(stage, table_name, column_name, present) for each requirement.

    ``tables`` maps table names to their column names; a requirement with
    column None asks only for the table. No rows are scanned.
    """
    rows = []
    for stage, table, column in requirements:
        present = table in tables and (column is None or column in tables[table])
        rows.append((stage, table, column, present))
    return spark.createDataFrame(
        rows, "stage string, table_name string, column_name string, present boolean")
