"""Groups of near-duplicate embeddings by cosine similarity.

Vectors are turned by a random rotation and stored as short codes: the signs of their
components, with a correction factor that tells how well the signs alone describe the
vector. Codes meet in buckets. From two of them an unbiased estimate of the cosine follows,
with a bound on its error; only where it may lie above the threshold do the vectors
themselves meet and are worked out exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.llm.links import linked_groups
from emporium.session import saved

SIMILARITY = 0.95
# Share of the pairs exactly at the threshold that meet in a bucket; closer pairs do more often.
RECALL = 0.9999
# Unrelated vectors to expect in a bucket.
BUCKET_ROWS = 64
# Standard errors that an estimate may be off.
CONFIDENCE = 4.0


@lru_cache(maxsize=8)
def rotation(size: int) -> np.ndarray:
    """A random rotation of vectors of this size, the same in every process."""
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


@lru_cache(maxsize=8)
def directions(size: int, count: int) -> np.ndarray:
    """Random directions, as columns, the same in every process."""
    return np.random.default_rng([size, 1]).standard_normal((size, count))


def bucket_plan(rows: int, similarity: float, recall: float = RECALL) -> tuple[int, int]:
    """Bits of a bucket's number, and tables of buckets, for so many vectors.

    Two vectors at the threshold differ in the sign of a random direction with a
    known chance; more rows need more bits, and these more tables for the same recall.
    """
    bits = max(2, math.ceil(math.log2(max(rows, 1) / BUCKET_ROWS + 1)))
    meet = (1 - math.acos(similarity) / math.pi) ** bits
    return bits, max(1, math.ceil(math.log(1 - recall) / math.log(1 - meet)))


def unit_vector(values: list | None) -> np.ndarray | None:
    """The vector scaled by a power of two, or None if it has no direction."""
    vector = np.array([np.nan if v is None else v for v in values or ()], np.float64)
    most = np.abs(vector).max(initial=0)
    if not (np.isfinite(vector).all() and most > 0):
        return None
    return np.ldexp(vector, -int(np.frexp(most)[1]))


def vector_code(vector: np.ndarray) -> bytes:
    """A short code of a vector: a correction factor, a step, and the rotated vector in steps, one byte for each number.

    The signs of these bytes are the binary code: the corner of a cube that points most nearly
    the same way. The factor is the cosine between the two.
    """
    turned = vector @ rotation(len(vector)) / np.linalg.norm(vector)
    factor = np.abs(turned).sum() / math.sqrt(len(vector))
    step = np.abs(turned).max() / 127.5
    # Halfway marks, so that no byte loses its sign.
    steps = np.where(turned >= 0, np.minimum(turned // step, 127), np.maximum(turned // step, -128)).astype(np.int8)
    return np.array([factor, step], "<f4").tobytes() + steps.tobytes()


def likely_pairs(codes: list[bytes], similarity: float = SIMILARITY) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs whose cosine may reach ``similarity``, by their codes.

    The product of one vector's signs with the other vector, divided by the correction
    factor, is an unbiased estimate of their cosine; the factor also bounds its error.
    """
    stored = np.frombuffer(b"".join(codes), np.uint8).reshape(len(codes), -1)
    factor, step = stored[:, :8].copy().view("<f4").astype(np.float64).T
    steps = stored[:, 8:].view(np.int8)
    size = steps.shape[1]
    scale = (1 / (factor * math.sqrt(size))).astype(np.float32)[:, None]
    estimate = np.where(steps >= 0, scale, -scale) @ ((steps + np.float32(0.5)) * step.astype(np.float32)[:, None]).T
    # What chance, the steps and single precision may take away.
    error = CONFIDENCE * np.sqrt(np.maximum(1 - factor ** 2, 0)) / factor / math.sqrt(max(size - 1, 1))
    error += math.sqrt(size) / 2 * step.max() / factor + 1e-4
    first, second = np.divmod(np.flatnonzero(estimate >= (similarity - error).astype(np.float32)[:, None]), len(codes))
    # Either vector's signs may speak for a pair.
    pairs = np.unique(np.minimum(first, second) * len(codes) + np.maximum(first, second))
    first, second = np.divmod(pairs, len(codes))
    return first[first != second], second[first != second]


def similar_vectors(items: list[bytes], similarity: float = SIMILARITY) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs with at least this cosine, in double precision."""
    vectors = np.frombuffer(b"".join(items), np.float64).reshape(len(items), -1)
    length = np.linalg.norm(vectors, axis=1)
    # The product of all pairs may round differently than that of one; those near the limit are worked out again.
    cosine = vectors @ vectors.T / np.outer(length, length)
    first, second = np.nonzero(np.triu(cosine >= similarity - 1e-9, 1))
    near = cosine[first, second] >= similarity + 1e-9
    for at in np.array_split(np.flatnonzero(~near), max(1, len(near) // 10_000)):
        a, b = first[at], second[at]
        near[at] = (vectors[a] * vectors[b]).sum(axis=1) / (length[a] * length[b]) >= similarity
    return first[near], second[near]


def group_near_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Marks near-duplicate vectors and one vector of each group to keep.

    ``vectors`` has vec_id and embedding (an array of numbers). Vectors of equal size
    are linked when their cosine, in double precision, is at least ``similarity``. A
    vector that is NULL, empty or zero, or holds a NULL or non-finite component, is
    linked with nothing, not even with its own copies.

    Returns the columns of ``vectors`` as a struct ``record``, and n_links, group_id
    and kept as :func:`emporium.llm.links.linked_groups` defines them.
    """
    bits, tables = bucket_plan(vectors.count(), similarity)
    rows = vectors.select(F.struct("*").alias("record"), F.monotonically_increasing_id().alias("row"))
    schema = T.StructType([*rows.schema.fields, T.StructField("copy", T.BinaryType()),
                           T.StructField("buckets", T.ArrayType(T.LongType())), T.StructField("item", T.BinaryType()),
                           T.StructField("sketch", T.BinaryType())])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            copies, buckets, items, sketches = [], [], [], []
            for values in batch.column(0).field("embedding").to_pylist():
                vector = unit_vector(values)
                if vector is None:
                    copies.append(None), buckets.append(None), items.append(None), sketches.append(None)
                    continue
                side = np.packbits((vector @ directions(len(vector), tables * bits) >= 0).reshape(tables, bits), axis=1)
                buckets.append([xxhash.xxh3_64_intdigest(side[t].tobytes(), seed=t * 100_003 + len(vector)) - (1 << 63) or 1
                                for t in range(tables)])
                items.append(vector.tobytes())
                sketches.append(vector_code(vector))
                copies.append(xxhash.xxh3_128_digest(vector.tobytes()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(copies, pa.binary()), pa.array(buckets, pa.list_(pa.int64())),
                 pa.array(items, pa.binary()), pa.array(sketches, pa.binary())], names=schema.names)

    signed = saved(rows.mapInArrow(sign, schema), "signed-vectors")
    return linked_groups(signed, lambda items: similar_vectors(items, similarity), F.col("item"), "vec_id",
                         lambda codes: likely_pairs(codes, similarity))


def run_near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every embedding under ``root``."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")
    return group_near_vectors(vectors).select(
        "record.vec_id", "n_links", F.col("group_id").alias("component_id"), "kept")
