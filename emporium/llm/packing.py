"""Documents packed into training sequences of a fixed length, as few as possible.

How a document fits depends on its length alone, and there are no more lengths than a
sequence has tokens. So the whole packing is planned on the number of documents of each
length, and documents then find their places by their rank among those of their length.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.llm.token_files import GROUP_TEXTS, text_encoder
from emporium.session import saved

CAPACITY = 2048
# Rows of the table of ranks up to which it is sent to every task (24 bytes each).
BROADCAST_ROWS = 500_000


def packing_plan(counts: Sequence[int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go; ``counts[n]`` of them have n tokens.

    A sequence holds at most two pieces of over a third of its capacity. Those are matched
    first: the longest one with the longest other that still fits beside it. Then the
    shorter pieces, longest first, each fill the smallest gap that takes them, or a new
    sequence. Sequences that are filled alike are handled together, so the work depends on
    the capacity and not on the number of pieces.

    Returns rows of (length, rank, sequence, each, offset): from this rank on, the pieces of
    this length fill sequences from this number on, ``each`` of them side by side from
    ``offset``, until the rank of the next row.
    """
    left = np.array(counts, np.int64)
    ranks = np.zeros_like(left)
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap -> (first sequence, how many)
    plan: list[tuple[int, int, int, int, int]] = []
    n_sequences = 0

    def put(length: int, each: int, first: int, many: int, gap: int) -> int:
        """Fills ``many`` sequences that have this gap; returns the gap that stays."""
        plan.append((length, int(ranks[length]), first, each, capacity - gap))
        ranks[length] += each * many
        left[length] -= each * many
        return gap - each * length

    large = capacity // 3 + 1
    for length in range(capacity, large - 1, -1):
        while left[length]:
            fitting = np.flatnonzero(left[large:min(length, capacity - length) + 1]) + large
            if len(fitting) and fitting[-1] == length and left[length] == 1:
                fitting = fitting[:-1]
            many = int(left[length])
            if not len(fitting):
                gaps[put(length, 1, n_sequences, many, capacity)].append((n_sequences, many))
            elif fitting[-1] == length:
                many //= 2
                gaps[put(length, 2, n_sequences, many, capacity)].append((n_sequences, many))
            else:
                other = int(fitting[-1])
                many = min(many, int(left[other]))
                gap = put(length, 1, n_sequences, many, capacity)
                gaps[put(other, 1, n_sequences, many, gap)].append((n_sequences, many))
            n_sequences += many

    for length in range(large - 1, 0, -1):
        while left[length]:
            gap = min((g for g, alike in gaps.items() if g >= length and alike), default=capacity)
            each = min(gap // length, int(left[length]))
            many = int(left[length]) // each
            if gaps[gap]:
                first, alike = gaps[gap].pop()
                many = min(many, alike)
                if alike > many:
                    gaps[gap].append((first + many, alike - many))
            else:
                first = n_sequences
                n_sequences += many
            gaps[put(length, each, first, many, gap)].append((first, many))
    return plan


def cut_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """The token ids of each document, then ``end_id``, in pieces of at most ``capacity``.

    ``docs`` has doc_id and text; a NULL text counts as empty. Only the first piece of a
    document may be shorter than the capacity.

    Returns doc_id, piece (from 0), start (ids of the document before it), length, ids
    (little-endian unsigned 32-bit integers), and for :func:`pack_pieces` task and nth (the
    piece's place among those of its length in the task).
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    schema = T.StructType([
        rows.schema["doc_id"], T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType()), T.StructField("task", T.IntegerType()),
        T.StructField("nth", T.LongType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = text_encoder(tokenizer_file), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for whole in batches:
            for at in range(0, whole.num_rows, GROUP_TEXTS):
                batch = whole.slice(at, GROUP_TEXTS)
                ids, bounds = encode(batch.column(1))
                flat = np.insert(ids, bounds[1:], end_id).astype("<u4")
                sizes = np.diff(bounds) + 1
                pieces = -(-sizes // capacity)
                doc = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(doc)) - np.repeat(pieces.cumsum() - pieces, pieces)
                first = (sizes - (pieces - 1) * capacity)[doc]
                length = np.where(piece == 0, first, capacity)
                # The rank of each piece among those of its length, in order of length.
                order = np.argsort(length, kind="stable")
                nth = np.empty_like(order)
                nth[order] = np.arange(len(order)) - np.searchsorted(length[order], length[order])
                nth += seen[length]
                seen += np.bincount(length, minlength=capacity + 1)
                ends = np.concatenate([[0], length.cumsum() * 4]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(doc)), pa.array(piece.astype(np.int32)),
                     pa.array(np.where(piece == 0, 0, first + (piece - 1) * capacity)), pa.array(length),
                     pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(ends), pa.py_buffer(flat)]),
                     pa.array(np.full(len(doc), task, np.int32)), pa.array(nth)], names=schema.names)

    return rows.mapInArrow(cut, schema)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Gives each piece its sequence_id and its offset there.

    ``pieces`` is a stored table from :func:`cut_documents`. Only the number of pieces of
    each length reaches the driver; the ids are not moved.
    """
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counted = saved(pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
                    .withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))), "piece-counts")
    totals = counted.groupBy("length").agg(F.sum("n").alias("n"), F.count("*").alias("rows")).collect()
    counts = np.zeros(capacity + 1, np.int64)
    for r in totals:
        counts[r.length] = r.n
    plan = np.array(sorted(packing_plan(counts, capacity)), np.int64).reshape(-1, 5)
    base = int(counts.max()) + 1
    keys = plan[:, 0] * base + plan[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        row = plan[np.searchsorted(keys, length.to_numpy() * base + rank.to_numpy(), side="right") - 1]
        nth = rank.to_numpy() - row[:, 1]
        return pd.DataFrame({"sequence_id": row[:, 2] + nth // row[:, 3], "offset": row[:, 4] + nth % row[:, 3] * row[:, 0]})

    ranks = counted.select("length", "task", "before")
    ranks = F.broadcast(ranks) if sum(r.rows for r in totals) <= BROADCAST_ROWS else ranks
    return (pieces.join(ranks, ["length", "task"])
            .withColumn("place", place("length", F.col("before") + F.col("nth")))
            .select("doc_id", "piece", "start", "length", "ids", "place.*"))


def packed_sequences(packed: DataFrame) -> DataFrame:
    """The sequences themselves: sequence_id, ids, and where in them each piece starts (offsets)."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return (packed.groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.aggregate("parts.ids", F.lit(b""), lambda all_, own: F.concat(all_, own)).alias("ids"),
                    F.col("parts.offset").alias("offsets")))


def run_packing(spark: SparkSession, root: str) -> DataFrame:
    """Pack every document under ``root`` into sequences; returns where each piece went and a digest of its ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = saved(cut_documents(spark.read.parquet(f"{root}/documents.parquet"), tokenizer), "document-pieces")
    return pack_pieces(pieces).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                                      "sequence_id", "offset")
