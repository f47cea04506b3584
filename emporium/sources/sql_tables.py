"""SQL-table sink: one catalog table per output, replaced whole on each write.

Tables go to the session catalog; given ``location`` they are external tables
stored there as Parquet (the caller's output folder), otherwise managed tables
in the warehouse. Given a JDBC URL the table is written to that database
instead. Types a sink cannot store are turned into text first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def sink_compatible(df: DataFrame, jdbc: bool = False) -> DataFrame:
    """Cast interval-typed columns to text (and, for JDBC, timestamps without
    zone to plain timestamps, which every JDBC dialect stores)."""
    casts = {}
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DayTimeIntervalType, T.YearMonthIntervalType,
                                   T.CalendarIntervalType)):
            casts[f.name] = F.col(f.name).cast("string")
        elif jdbc and isinstance(f.dataType, T.TimestampNTZType):
            casts[f.name] = F.col(f.name).cast("timestamp")
    return df.withColumns(casts) if casts else df


def write_table(df: DataFrame, name: str, location: str | None = None,
                jdbc_url: str | None = None, jdbc_properties: dict | None = None) -> None:
    """Replace table ``name`` with the rows of ``df``."""
    if jdbc_url:
        sink_compatible(df, jdbc=True).write.jdbc(
            jdbc_url, name, mode="overwrite", properties=jdbc_properties or {})
        return
    writer = sink_compatible(df).write.mode("overwrite").format("parquet").option("compression", "zstd")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(name)


def read_table(spark: SparkSession, name: str, jdbc_url: str | None = None,
               jdbc_properties: dict | None = None) -> DataFrame:
    """Read a table written by :func:`write_table`."""
    if jdbc_url:
        return spark.read.jdbc(jdbc_url, name, properties=jdbc_properties or {})
    return spark.table(name)


def count_query(name: str) -> str:
    """A derived table with the number of rows of ``name``, for a database to count itself."""
    return f"(SELECT COUNT(*) AS n_rows FROM {name}) counted"


def count_table(spark: SparkSession, name: str, jdbc_url: str | None = None,
                jdbc_properties: dict | None = None) -> DataFrame:
    """One row (table_name, n_rows); a database counts its own table, and only the count is read."""
    if jdbc_url:
        counted = read_table(spark, count_query(name), jdbc_url, jdbc_properties)
        return counted.select(F.lit(name).alias("table_name"), F.col(counted.columns[0]).cast("bigint").alias("n_rows"))
    return (read_table(spark, name)
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(name).alias("table_name"), "n_rows"))
