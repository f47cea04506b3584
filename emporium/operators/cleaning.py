"""Cleaning operators: index removal, date parsing, deduplication, null policy."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions.dates import parse_timestamp
from emporium.sources.tables import EXPORT_INDEX


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def drop_export_index(df: DataFrame, name: str = EXPORT_INDEX) -> DataFrame:
    """Drop the column named exactly ``name`` (case matters), if present."""
    return df.drop(name) if name in df.columns else df


def parse_date_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse the listed text columns that are present into ``timestamp_ntz``."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: parse_timestamp(_q(c)) for c in present}) if present else df


def dedup_rows(df: DataFrame) -> DataFrame:
    """Remove rows equal in every column (NULL equals NULL).

    Runs as a grouping on all columns with map-side partial aggregation, so a
    group of many copies shrinks to one row per input partition before the
    shuffle.
    """
    return df.distinct()


def _pick_per_key(df: DataFrame, keys: Sequence[str], order_col: str, agg) -> DataFrame:
    rest = [c for c in df.columns if c not in keys and c != order_col]
    packed = F.struct(_q(order_col).alias("__order"),
                      *[_q(c).alias(f"__c{i}") for i, c in enumerate(rest)])
    picked = df.groupBy(*[_q(k) for k in keys]).agg(agg(packed).alias("__pick"))
    mapping = {order_col: F.col("__pick.__order")}
    mapping.update({c: F.col(f"__pick.__c{i}") for i, c in enumerate(rest)})
    return picked.select(*[(_q(c) if c in keys else mapping[c]).alias(c) for c in df.columns])


def keep_first_per_key(df: DataFrame, keys: str | Sequence[str], order_col: str) -> DataFrame:
    """Keep, per key value (NULL is one value), the row with the smallest
    ``order_col``.

    A grouped ``min`` over a struct led by the ordering column: exact, free of
    storage order and partitioning, and aggregated partially before the
    shuffle, so a key holding a large share of rows costs one row per map
    task rather than one oversized window partition.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return _pick_per_key(df, keys, order_col, F.min)


def keep_last_per_key(df: DataFrame, keys: str | Sequence[str], order_col: str) -> DataFrame:
    """Keep, per key value, the row with the largest ``order_col``."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return _pick_per_key(df, keys, order_col, F.max)


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop the listed columns that are present."""
    present = [c for c in columns if c in df.columns]
    return df.drop(*present) if present else df


def fill_missing(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULL by the given value in each listed column that is present."""
    present = {c: v for c, v in values.items() if c in df.columns}
    if not present:
        return df
    return df.withColumns({
        c: F.coalesce(_q(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in present.items()
    })


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop every row holding a NULL in any column."""
    return df.na.drop(how="any")
