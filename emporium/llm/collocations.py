"""Phrases whose words keep company more often than their frequencies explain.

Phrases are counted from short to long, and a longer one only where both phrases that it
extends have proved frequent. Most of them are still rare, so they are first counted by
hashes, packed into few bytes. Only phrases whose hash is frequent are then counted as text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.llm.shared import likely_matches
from emporium.session import saved, scratch_dir

LEAST = 100
LONGEST = 5
MOST = 2000
SHARDS = 2
# Share of a phrase's occurrences that lie in one longer phrase, in percent, from which it is part of that.
ABSORBED = 100
# Text that is cut into words at a time.
BLOCK_BYTES = 8_000_000
# Frequent phrases are looked up by a hash of this many bits, one bit for each value. Should
# two share a value, more is counted than need be, but nothing is missed.
SLOT_BITS = 27
# Phrases of one task whose hashes are counted together.
OPEN_PLACES = 4_000_000
# Different phrases of one task whose texts are summed up together.
OPEN_PHRASES = 1_000_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
# Upper-case ASCII letters become lower case, and what ends a piece a byte that no UTF-8 text has.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else 0xFF if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256))


def _coded_words(docs: DataFrame, shards: int) -> DataFrame:
    """The words of all documents: blocks of one lang and shard, each with its own list of words.

    ``codes`` are places in that list as 32-bit integers, -1 between pieces.
    """
    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            for which, lang in enumerate(langs.dictionary.to_pylist()):
                texts = batch.column(1).filter(pc.equal(langs.indices, which))
                block = pc.floor(pc.divide(pc.cast(pc.cumulative_sum(pc.cast(pc.binary_length(texts), pa.int64())), pa.float64()),
                                           BLOCK_BYTES)).to_numpy()
                borders = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(texts)]
                for a, b in zip(borders, borders[1:]):
                    joined = "\n".join(texts[a:b].to_pylist()).encode("utf-8", "replace").translate(_FOLD)
                    words = pa.array(joined.replace(b"\xff", b" \xff ").split(), pa.binary()).dictionary_encode()
                    codes, known = words.indices.to_numpy(), words.dictionary
                    end = pc.index(known, pa.scalar(b"\xff", pa.binary())).as_py()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang]), pa.array([shard % shards], pa.int32()), pa.array([known.to_pylist()], pa.list_(pa.binary())),
                         pa.array([np.where(codes == end, -1, codes).astype("<i4").tobytes()])],
                        names=["lang", "shard", "words", "codes"])
                    shard += 1

    path = scratch_dir(docs.sparkSession, "coded-words")
    rows.mapInArrow(code, "lang string, shard int, words array<binary>, codes binary").write.partitionBy("shard").parquet(path, compression="zstd")
    return docs.sparkSession.read.schema("lang string, words array<binary>, codes binary, shard int").parquet(path)


def _alike(codes: np.ndarray, at: np.ndarray, length: int, n_words: int) -> np.ndarray:
    """A number for each place that is equal just where the phrases of this length are."""
    number, width = codes[at].astype(np.int64), n_words
    for i in range(1, length):
        if width * n_words >= 1 << 62:
            known, number = np.unique(number, return_inverse=True)
            width = len(known)
        number = number * n_words + codes[at + i]
        width *= n_words
    return number


def _marked(slots: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the slot of each hash is marked in ``slots``, eight to a byte."""
    slot = hashes >> np.uint64(62 - len(slots).bit_length())
    return (slots[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).view(bool)


def _hashed_phrases(batches: Iterator[pa.RecordBatch], sent: Broadcast,
                    longest: int) -> Iterator[tuple[str, pa.Array, np.ndarray, int, np.ndarray, np.ndarray, np.ndarray]]:
    """The phrases of each block that are worth counting, by length, from the shortest to the longest.

    Yields lang, the block's list of words, its codes, the length, the places from which on both parts
    of a phrase (without its last and without its first word) may be frequent, the hashes of the phrases
    there, and the slots that ``sent`` holds.
    """
    frequent = np.frombuffer(zlib.decompress(sent.value), np.uint8)
    for batch in batches:
        for lang, words, codes in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
            known, codes = words.values, np.frombuffer(codes.as_py(), "<i4")
            seed = xxhash.xxh32_intdigest(lang)
            own = np.fromiter(map(partial(xxhash.xxh3_64_intdigest, seed=seed), known.to_pylist()), np.uint64, len(known))
            at = np.flatnonzero(codes >= 0)
            mixed = own[codes[at]]
            for length in range(1, longest + 1):
                if length > 1:
                    kept = _marked(frequent, mixed)
                    at, mixed = at[kept], mixed[kept]
                    follows = np.flatnonzero(at[1:] == at[:-1] + 1)
                    at = at[follows]
                    mixed = (mixed[follows] ^ own[codes[at + length - 1]] * _MIX) * _MIX + np.uint64(length)
                yield lang, known, codes, length, at, mixed, frequent


def _sent_slots(blocks: DataFrame, frequent: np.ndarray) -> Broadcast:
    return blocks.sparkSession.sparkContext.broadcast(zlib.compress(frequent.tobytes(), 1))


def _frequent_slots(blocks: DataFrame, frequent: np.ndarray, length: int, least: int, part_bits: int) -> np.ndarray:
    """The slots of the phrases of this length that occur ``least`` times or more.

    ``frequent`` has those of all shorter ones. Phrases are counted by hashes of 32 bits more than
    ``part_bits``: the first bits tell the part in which the counts of a hash are summed up.
    """
    sent = _sent_slots(blocks, frequent)

    def dealt(hashes: list[np.ndarray]) -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(hashes), return_counts=True)
        cuts = np.searchsorted(found >> np.uint64(32), np.arange((1 << part_bits) + 1, dtype=np.uint64))
        filled = np.flatnonzero(np.diff(cuts))
        found, n = found.astype("<u4"), n.astype("<u4")
        return pa.RecordBatch.from_arrays(
            [pa.array(filled, pa.int64()), *[pa.array([values[cuts[i]:cuts[i + 1]].tobytes() for i in filled], pa.binary())
                                             for values in (found, n)]], names=["part", "hashes", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes: list[np.ndarray] = []
        for _, _, _, now, _, mixed, _ in _hashed_phrases(batches, sent, length):
            if now == length:
                hashes.append(mixed >> np.uint64(32 - part_bits))
                if sum(map(len, hashes)) >= OPEN_PLACES:
                    yield dealt(hashes)
                    hashes = []
        if hashes:
            yield dealt(hashes)

    def sum_up(part: pa.Table) -> pa.Table:
        hashes, n = (np.frombuffer(b"".join(part.column(c).to_pylist()), "<u4") for c in ("hashes", "counts"))
        found, at = np.unique(hashes, return_inverse=True)
        found = found[np.bincount(at, n) >= least].astype(np.int64) + (part.column("part")[0].as_py() << 32)
        return pa.table({"slots": pa.array([np.unique(found >> (32 + part_bits - SLOT_BITS)).astype("<i4").tobytes()], pa.binary())})

    rows = (blocks.select("lang", "words", "codes").mapInArrow(count, "part long, hashes binary, counts binary")
            .groupBy("part").applyInArrow(sum_up, "slots binary").collect())
    sent.destroy()
    found = np.zeros(1 << SLOT_BITS - 3, np.uint8)
    for r in rows:
        slots = np.frombuffer(r.slots, "<i4")
        np.bitwise_or.at(found, slots >> 3, (1 << (slots & 7)).astype(np.uint8))
    return found


def _phrase_counts(blocks: DataFrame, sent: Broadcast, longest: int, part_bits: int) -> DataFrame:
    """lang, phrase and n of all phrases in the slots that ``sent`` holds: the frequent ones, and few others.

    Each task sums up the phrases of its blocks and deals them out to the parts as lists.
    """
    def dealt(found: list[pa.Table]) -> pa.RecordBatch:
        summed = pa.concat_tables(found).group_by(["part", "lang", "phrase"]).aggregate([("n", "sum")]).sort_by("part")
        part = summed.column("part").to_numpy()
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        offsets = pa.array(np.append(starts, len(part)), pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, summed.column(c).combine_chunks()) for c in ("lang", "phrase", "n_sum")]
        return pa.RecordBatch.from_arrays([pa.array(part[starts]), *lists], names=["part", "lang", "phrase", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[pa.Table] = []
        for lang, known, codes, length, at, mixed, frequent in _hashed_phrases(batches, sent, longest):
            kept = _marked(frequent, mixed)
            at, mixed = at[kept], mixed[kept]
            if len(at):
                _, first, n = np.unique(_alike(codes, at, length, len(known)), return_index=True, return_counts=True)
                at = at[first]
                phrase = [known.take(pa.array(codes[at + i])) for i in range(length)]
                found.append(pa.table({
                    "part": (mixed[first] >> np.uint64(64 - part_bits)).astype(np.int64), "lang": pa.array([lang] * len(at), pa.string()),
                    "phrase": pc.binary_join_element_wise(*phrase, b" ").cast(pa.string()), "n": n.astype(np.int64)}))
                if sum(t.num_rows for t in found) >= OPEN_PHRASES:
                    yield dealt(found)
                    found = []
        if found:
            yield dealt(found)

    def sum_up(part: pa.Table) -> pa.Table:
        flat = pa.table({c: pc.list_flatten(part.column(c)) for c in ("lang", "phrase", "n")})
        summed = flat.group_by(["lang", "phrase"]).aggregate([("n", "sum")])
        return summed.select(["lang", "phrase", "n_sum"]).rename_columns(["lang", "phrase", "n"])

    return (blocks.select("lang", "words", "codes")
            .mapInArrow(count, "part long, lang array<string>, phrase array<string>, n array<long>")
            .groupBy("part").applyInArrow(sum_up, "lang string, phrase string, n long"))


def _likely_counts(steps: list[DataFrame], least: int, shards: int) -> DataFrame:
    """The counts of these steps without most phrases that occur less than ``least`` times over all of them.

    A phrase is counted in no more than ``shards`` steps, so a frequent one has its fair share of
    occurrences in one of them. Counts of phrases that never have it are left out.
    """
    counts = reduce(DataFrame.unionByName, steps)
    return likely_matches(counts, counts.filter(F.col("n") * shards >= least), "lang", "phrase")


def frequent_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, shards: int = SHARDS) -> DataFrame:
    """All phrases of up to ``longest`` words that occur ``least`` times or more in a lang.

    ``docs`` has text and lang. Letters A to Z are taken in lower case. A text is cut into
    pieces at ``. , ; : ! ?`` and line breaks, and these into words at blanks and tabs; phrases
    lie within pieces, and every place counts. A NULL lang is ``und``.

    Returns lang, length, phrase (its words with a blank between) and n; a stored table.
    """
    blocks = _coded_words(docs, shards)
    part_bits = max(5, (blocks.count() // 4).bit_length())
    frequent = np.zeros(1 << SLOT_BITS - 3, np.uint8)
    for length in range(1, longest + 1):
        found = _frequent_slots(blocks, frequent, length, least, part_bits)
        if not found.any():
            break
        frequent |= found
    sent = _sent_slots(blocks, frequent)
    steps = [saved(_phrase_counts(blocks.filter(F.col("shard") == shard), sent, longest, part_bits), "phrase-counts")
             for shard in range(shards)]
    sent.destroy()
    return saved(_likely_counts(steps, least, shards).groupBy("lang", "phrase").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
                 .select("lang", F.size(F.split("phrase", " ")).alias("length"), "phrase", "n"), "frequent-phrases")


def find_collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, most: int = MOST,
                      absorbed: int = ABSORBED) -> DataFrame:
    """The phrases of each lang that tell most, at most ``most``.

    Candidates are the :func:`frequent_phrases` of two words or more. A phrase scores by how
    much more often it occurs than its parts would meet by chance, in thousandths and rounded
    down; of all ways to cut it in two, the one with the lowest score counts (the first in a
    tie). A phrase is left out if a longer candidate holds ``absorbed`` percent of its
    occurrences or more.

    Returns lang, rank (by score, then count, then phrase), phrase, count, left_count and
    right_count of the two parts, n_words (of the lang) and score.
    """
    frequent = frequent_phrases(docs, least, longest)
    # Every word counts for the total, however rare.
    totals = (docs.select(F.coalesce("lang", F.lit("und")).alias("lang"),
                          F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D.,;:!?]+")).cast("long").alias("n"))
              .groupBy("lang").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_words")))
    words = F.split("phrase", " ")
    candidates = frequent.filter("length > 1").select("lang", "length", "phrase", F.col("n").alias("count"))
    cuts = candidates.select("lang", "phrase", "count", words.alias("words"),
                             F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut"))

    def part(name: str) -> DataFrame:
        return frequent.select("lang", F.col("phrase").alias(name), F.col("n").alias(f"{name}_count"))

    exact = {c: F.col(c).cast("decimal(20,0)") for c in ("count", "n_words", "left_count", "right_count")}
    score = F.call_function("div", exact["count"] * exact["n_words"] * 1000, exact["left_count"] * exact["right_count"])
    scored = (cuts.withColumn("left", F.array_join(F.slice("words", 1, F.col("cut")), " "))
              .withColumn("right", F.array_join(F.slice("words", F.col("cut") + 1, longest), " "))
              .join(part("left"), ["lang", "left"]).join(part("right"), ["lang", "right"]).join(totals, "lang")
              .groupBy("lang", "phrase", "count", "n_words")
              .agg(F.min(F.struct(score.alias("score"), "cut", "left_count", "right_count")).alias("best")))
    inner = candidates.filter("length > 2").select("lang", "count", words.alias("words"), "length").select(
        "lang", "length", "count", "words", F.explode(F.sequence(F.lit(2), F.col("length") - 1)).alias("size"))
    longer = (inner.withColumn("at", F.explode(F.sequence(F.lit(1), F.col("length") - F.col("size") + 1)))
              .groupBy("lang", F.array_join(F.slice("words", F.col("at"), F.col("size")), " ").alias("phrase"))
              .agg(F.max("count").alias("longer")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("count"), "phrase")
    return (scored.join(longer, ["lang", "phrase"], "left")
            .filter(F.coalesce(100 * F.col("longer") < absorbed * F.col("count"), F.lit(True)))
            .select("lang", "phrase", "count", "best.left_count", "best.right_count", "n_words", "best.score")
            .withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= most)
            .select("lang", "rank", "phrase", "count", "left_count", "right_count", "n_words", "score"))


def run_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The collocations of every language among the documents under ``root``."""
    return find_collocations(spark.read.parquet(f"{root}/documents.parquet")).select(
        "lang", "rank", "phrase", F.col("count").alias("a"), F.col("left_count").alias("l"), F.col("right_count").alias("r"),
        F.col("n_words").alias("n"), "score")
