"""Groups of near-duplicate texts: a join of documents on the Jaccard similarity of word n-grams.

An LSH forest finds the pairs: each document gets several signatures of MinHash values,
and each signature is a path in a prefix tree of its own. Documents below one node of a tree
are compared by their exact sets of n-grams. The shorter the prefixes, the fewer trees find
the wanted share of the pairs, but the more unrelated documents meet. So each document's
prefixes are as short as its company allows: long ones only where many share the short ones.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.llm.links import bucket_sizes, different_buckets, linked_groups, wanted_by_node
from emporium.llm.shared import folded_words, likely_matches
from emporium.session import saved

WORDS = 5
SIMILARITY = 0.8
TREES = 16
DEPTH = 8
# Share of the pairs exactly at the wanted similarity that meet below a node; closer pairs do more often.
RECALL = 0.998
# Texts below a node from which on longer prefixes are worth their trees.
CROWD = 16

_ODD = np.uint64(0x9E3779B97F4A7C15)


def prefix_length(similarity: float, trees: int = TREES, depth: int = DEPTH, recall: float = RECALL) -> int:
    """The longest prefix that still finds ``recall`` of the pairs at ``similarity``.

    It starts at the full depth of the trees and is shortened until two documents
    of that similarity share it in at least one tree often enough.
    """
    length = depth
    while length > 1 and 1 - (1 - similarity ** length) ** trees < recall:
        length -= 1
    return length


def forest_steps(similarity: float, recall: float = RECALL) -> list[tuple[int, int]]:
    """Lengths of prefixes, from short to long, each with the trees it needs to find ``recall`` of the pairs."""
    longest = prefix_length(similarity, recall=recall)
    return [(length, math.ceil(math.log(1 - recall) / math.log(1 - similarity ** length)) if similarity < 1 else 1)
            for length in sorted({min(2, longest), (longest + 2) // 2, longest})]


def _shingles(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams of non-empty word lists, and where each list's begin.

    Lists shorter than an n-gram are filled up with empty words.
    """
    padded = [w if len(w) >= WORDS else w + [b""] * (WORDS - len(w)) for w in texts]
    sizes = np.array([len(w) for w in padded])
    hashes = np.fromiter((h for w in padded for h in map(xxhash.xxh3_64_intdigest, w)), np.uint64, sizes.sum())
    mixed = np.zeros(len(hashes) - WORDS + 1, np.uint64)
    for i in range(WORDS):
        mixed = (mixed ^ hashes[i:i + len(mixed)]) * _ODD
        mixed ^= mixed >> np.uint64(29)
    ends = sizes.cumsum()
    inside = np.ones(len(hashes), bool)
    for i in range(1, WORDS):
        inside[ends - i] = False
    return mixed[inside[:len(mixed)]], np.concatenate([[0], (sizes - WORDS + 1).cumsum()[:-1]])


def _paths(texts: list[list[bytes]], steps: list[tuple[int, int]]) -> np.ndarray:
    """The nodes of each document: for each step, one number for each of its trees."""
    shingles, starts = _shingles(texts)
    factors = np.random.default_rng(1).integers(0, 1 << 63, (TREES, DEPTH), np.uint64) * np.uint64(2) + np.uint64(1)
    nodes = {}
    for tree in range(max(trees for _, trees in steps)):
        path = np.full(len(texts), tree + 1, np.uint64)
        for length in range(1, 1 + max(length for length, trees in steps if trees > tree)):
            path = (path ^ np.minimum.reduceat(shingles * factors[tree, length - 1], starts)) * _ODD
            path ^= path >> np.uint64(31)
            nodes[length, tree] = path
    return np.stack([nodes[length, tree] for length, trees in steps for tree in range(trees)], axis=1).view(np.int64)


def forest_nodes(documents: DataFrame, steps: list[tuple[int, int]]) -> DataFrame:
    """For each document the nodes of the trees below which it has to be compared with others.

    ``documents`` has node (the document's number) and buckets (its tree nodes, as ``steps``
    lists them). A prefix may be shortened for as long as no more than ``CROWD`` texts share it.
    The groups only grow on the way, so the shortest prefixes are looked at first, and
    only documents with a crowded one among them go on to longer ones. The longest
    still find the wanted share of the pairs, and are taken however many share them.

    Two documents meet at the step where the first of them stops: all its groups there are
    compared. Returns node and wanted, as :func:`emporium.llm.links.shared_buckets` does.
    """
    found, first = [], 1
    for step, (_, trees) in enumerate(steps, 1):
        members = documents.select("node", F.explode(F.slice("buckets", first, trees)).alias("bucket"))
        first += trees
        if step == len(steps):
            found.append(members.join(different_buckets(bucket_sizes(members)), "bucket"))
            break
        sizes = saved(bucket_sizes(members), "tree-nodes")
        # Most documents are alone below their nodes; those rows need not be shuffled.
        members = likely_matches(members, sizes, "bucket")
        found.append(members.join(different_buckets(sizes.filter(F.col("n") <= CROWD)), "bucket"))
        crowded = saved(members.join(sizes.filter(F.col("n") > CROWD).select("bucket"), "bucket")
                        .select("node").distinct(), "crowded-nodes")
        documents = saved(likely_matches(documents, crowded, "node").join(crowded, "node", "left_semi"), "crowded-texts")
        if documents.isEmpty():
            break
    return wanted_by_node(reduce(DataFrame.unionByName, found))


@F.arrow_udf(T.BinaryType())
def packed_words(texts: pa.Array) -> pa.Array:
    """The words of each text, compressed: what is left to shuffle of a text that is to be compared."""
    return pa.array([zlib.compress(b" ".join(folded_words(t)), 4) for t in texts.to_pylist()], pa.binary())


def similar_texts(texts: list[str], similarity: float = SIMILARITY) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs whose sets of n-grams have at least this Jaccard similarity."""
    return _similar([folded_words(t) for t in texts], similarity)


def _similar(texts: list[list[bytes]], similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """:func:`similar_texts` for texts cut into words."""
    shingles, starts = _shingles(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff([*starts, len(shingles)]))
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    once = np.ones(len(shingles), bool)
    once[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    shingles, owner = shingles[once], owner[once]
    sizes = np.bincount(owner, minlength=len(texts)).astype(np.float64)
    _, code, count = np.unique(shingles, return_inverse=True, return_counts=True)
    common = count[code] > 1
    code, owner = np.unique(code[common], return_inverse=True)[1], owner[common]
    order = np.argsort(code, kind="stable")
    code, owner = code[order], owner[order]
    both = np.zeros((len(texts), len(texts)))
    width = 4096  # n-grams counted at a time
    for first in range(0, int(code[-1]) + 1 if len(code) else 0, width):
        a, b = np.searchsorted(code, [first, first + width])
        has = np.zeros((len(texts), width), np.float32)
        has[owner[a:b], code[a:b] - first] = 1
        both += has @ has.T
    return np.nonzero(np.triu(both >= similarity * (sizes[:, None] + sizes - both) - 1e-9, 1))


def group_near_texts(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Marks near-duplicate documents and one document of each group to keep.

    ``docs`` has doc_id and text. Two documents are linked when the sets of their
    five-word n-grams have a Jaccard similarity of at least ``similarity``; groups
    are what links join. Shorter texts have one n-gram; texts without words, NULL
    among them, are linked with nothing. Copies of a text are compared once.

    Returns the columns of ``docs`` as a struct ``record``, and n_links (other
    documents linked directly), group_id (smallest doc_id of the group, NULL only
    if no document in it has one) and kept (true for one document of each group:
    that of the smallest doc_id).
    """
    steps = forest_steps(similarity)
    rows = docs.select(F.struct("*").alias("record"), F.monotonically_increasing_id().alias("row"))
    schema = T.StructType([*rows.schema.fields, T.StructField("copy", T.BinaryType()),
                           T.StructField("buckets", T.ArrayType(T.LongType()))])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                words = [folded_words(t) for t in batch.column(0).field("text").to_pylist()]
                full = [i for i, w in enumerate(words) if w]
                buckets: list[np.ndarray | None] = [None] * len(words)
                if full:
                    for i, paths in zip(full, _paths([words[i] for i in full], steps)):
                        buckets[i] = paths
                copies = [xxhash.xxh3_128_digest(b" ".join(w)) if w else None for w in words]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(copies, pa.binary()), pa.array(buckets, pa.list_(pa.int64()))],
                    names=schema.names)

    signed = saved(rows.mapInArrow(sign, schema), "signed-texts")
    return linked_groups(signed, lambda packed: _similar([zlib.decompress(p).split() for p in packed], similarity),
                         packed_words("record.text"), "doc_id",
                         choose=lambda documents: forest_nodes(documents, steps))


def without_near_texts(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each group of near duplicates."""
    return group_near_texts(docs, similarity).filter("kept").select("record.*")


def run_near_texts(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return group_near_texts(docs).select("record.doc_id", "n_links", "group_id", "kept")
