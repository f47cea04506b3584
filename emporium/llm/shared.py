"""What several of the text operators need: words, files, prefix sums."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.session import saved

# Rows without a match are told by a hash of this many bits, one bit for each value.
MARK_BITS = 25

# Upper-case ASCII letters become lower case; every other ASCII character that is
# neither a letter nor a digit becomes a blank; all bytes above 127 stay, so words
# in any script survive.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256))


def folded_bytes(text: str) -> bytes:
    """The text as UTF-8 with only words and blanks, ASCII letters in lower case."""
    return text.encode("utf-8", "replace").translate(_FOLD)


def folded_words(text: str | None) -> list[bytes]:
    """The words of a text; none for NULL."""
    return folded_bytes(text).split() if text else []


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``uri`` and the path in it; local files are memory-mapped."""
    system, path = fs.FileSystem.from_uri(uri)
    return (fs.LocalFileSystem(use_mmap=True) if isinstance(system, fs.LocalFileSystem) else system), path


def sent_if_small(df: DataFrame, name: str, most_rows: int = 500_000) -> DataFrame:
    """``df`` stored, and marked to be sent to every task if it has no more rows than this.

    For narrow tables that are to meet wide ones; a larger one meets them in a shuffle.
    """
    stored = saved(df, name)
    return F.broadcast(stored) if stored.count() <= most_rows else stored


def likely_matches(df: DataFrame, others: DataFrame, *keys: str) -> DataFrame:
    """The rows of ``df`` whose keys occur in ``others``, and few of the rest, without a shuffle of ``df``.

    For wide rows of which a later join keeps a small part. The keys in ``others`` are marked
    in a table of bits, which is sent to every task. Its size is fixed: with very many keys more of
    the other rows stay, but no match is lost. Keys must not be NULL.
    """
    place = F.xxhash64(*keys)
    cell, bit = F.shiftrightunsigned(place, 64 - MARK_BITS + 6), place.bitwiseAND(F.lit(63)).cast("int")
    marks = (others.groupBy(cell.alias("_cell"))
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_marks")))
    return (df.withColumn("_cell", cell).join(F.broadcast(marks), "_cell")
            .filter(F.getbit("_marks", bit) == 1).select(df.columns))


def with_running_total(df: DataFrame, name: str, value: str, group: list[str], block: Column,
                       order: list[str]) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the rows before this one in its group.

    Rows are ordered by ``block``, then by ``order``. Only the rows of one
    block meet in a task, then one row per block; a group may therefore hold
    any share of the table, as long as ``block`` cuts it into small parts.
    """
    blocks = df.withColumn("_block", block)
    inner = Window.partitionBy(*group, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    outer = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    totals = (blocks.groupBy(*group, "_block").agg(F.sum(value).alias("_total"))
              .withColumn("_before", F.coalesce(F.sum("_total").over(outer), F.lit(0))).drop("_total"))
    return (blocks.withColumn("_inside", F.coalesce(F.sum(value).over(inner), F.lit(0)))
            .join(totals, [*group, "_block"])
            .withColumn(name, F.col("_before") + F.col("_inside"))
            .drop("_before", "_inside", "_block"))
