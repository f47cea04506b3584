"""The language of a text, by the rank order of its most frequent letter n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROFILE_GRAMS = 300
# Different texts of each language that its profile is learned from, about; they are picked by a hash.
PROFILE_TEXTS = 2_000
UNKNOWN = "und"

_NO_LETTERS = regex.compile(r"\P{L}+")


def ranked_grams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of one to three letters of a text and their counts.

    Words are in lower case and have a blank at either end, which counts as a letter
    of longer n-grams. An n-gram is a number: 21 bits for each character.
    """
    words = _NO_LETTERS.sub(" ", text.lower()).strip() if text else ""
    if not words:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    a = np.frombuffer(f" {words} ".encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    pairs = a[:-1] << 21 | a[1:]
    triples = (pairs[:-1] << 21 | a[2:])[a[1:-1] != 32]
    return np.unique(np.concatenate([a[a != 32], pairs, triples]), return_counts=True)


def language_profiles(docs: DataFrame) -> DataFrame:
    """The most frequent n-grams of each language: lang, gram and rank (from 0).

    ``docs`` has text and lang; rows without a lang are not used, and copies
    of a text count once.
    """
    labelled = docs.select("lang", "text").filter("lang IS NOT NULL AND text IS NOT NULL")
    sizes = labelled.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("n"))
    # One number for each language, as few as the profiles themselves; only the texts picked are moved.
    sample = (labelled.join(F.broadcast(sizes), "lang").filter(F.pmod(F.xxhash64("text"), "n") < PROFILE_TEXTS)
              .select("lang", "text").distinct())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            texts = batch.column(1)
            for lang in set(langs):
                counted = [ranked_grams(texts[i].as_py()) for i in np.flatnonzero(langs == lang)]
                grams, place = np.unique(np.concatenate([g for g, _ in counted]), return_inverse=True)
                total = np.bincount(place, np.concatenate([n for _, n in counted]), len(grams)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(total)], names=["lang", "gram", "n"])

    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return (sample.mapInArrow(count, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
            .withColumn("rank", F.row_number().over(order) - 1).filter(F.col("rank") < PROFILE_GRAMS)
            .select("lang", "gram", "rank"))


def identify_language(docs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Adds lang_pred and score to ``docs``, from the column text alone.

    The n-grams of a text, most frequent first, are compared with each profile: an
    n-gram is as far out of place as its two ranks differ, and by the length of a
    profile where it has none. The language of the least total distance wins (the first
    by name in a tie); score is 1 less that distance over the largest possible one.
    A text without letters, NULL among them, is ``und`` with score 0, as is any text if
    there are no profiles. Columns of these names in ``docs`` are replaced.

    Profiles go to every task: a few hundred numbers for each language.
    """
    rows = profiles.collect()
    langs = sorted({r.lang for r in rows})
    grams = np.array(sorted({r.gram for r in rows}), np.int64)
    ranks = np.full((len(grams) + 1, len(langs)), -1, np.int64)
    for r in rows:
        ranks[np.searchsorted(grams, r.gram), langs.index(r.lang)] = r.rank
    added = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    docs = docs.drop("lang_pred", "score")

    def predict(text: str | None) -> tuple[str, float]:
        own, counts = ranked_grams(text)
        if not len(own) or not langs:
            return UNKNOWN, 0.0
        own = own[np.lexsort((own, -counts))[:PROFILE_GRAMS]]
        place = np.searchsorted(grams, own)
        known = ranks[np.where(grams[np.minimum(place, len(grams) - 1)] == own, place, len(grams))]
        distance = np.where(known < 0, PROFILE_GRAMS, np.abs(known - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(distance.argmin())
        return langs[best], 1 - float(distance[best]) / (PROFILE_GRAMS * len(own))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [predict(t.as_py()) for t in batch.column(batch.schema.names.index("text"))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                names=[*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(identify, T.StructType([*docs.schema.fields, *added]))


def run_language(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document under ``root``; a fifth of them is held out from learning."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    docs = spark.read.parquet(f"{root}/documents.parquet")
    profiles = language_profiles(docs.filter(~held_out))
    return (identify_language(docs.select("doc_id", held_out.alias("held_out"), "text"), profiles)
            .select("doc_id", "held_out", "lang_pred", "score"))
