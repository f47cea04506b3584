"""Toxic passages in documents, and how likely a document is toxic.

Each word has a score: the logarithm of how much more often toxic documents use it. A
passage is a stretch of words whose scores sum up higher than those of any stretch in or
around it. Clean texts hold such stretches by chance, the longer the more, in numbers that
follow an extreme-value distribution; what exceeds it is evidence.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.llm.shared import folded_words
from emporium.session import saved

# Weight of the prior, in documents, shared by both labels according to their sizes.
PRIOR = 2.0
# Standard errors by which a word must differ between the labels to have its own score.
SIGNIFICANT = 3.5
THRESHOLD = 0.3
# Labelled documents to learn from, at most.
LABELLED = 50_000


def word_scores(labelled: DataFrame) -> tuple[dict[bytes, float], float]:
    """Log-odds of words between toxic and other documents, and that of any other word.

    ``labelled`` has text and toxic (0 or 1). A document counts a word once. Words whose
    use differs clearly have a score of their own. They go to every task; the labelled
    documents, of which :func:`with_labels` takes a bounded number, bound them.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter(), Counter()
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts[toxic].update(set(folded_words(text)))
            words = list(counts[0].keys() | counts[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.binary()), *[pa.array([c[w] for w in words], pa.int64()) for c in counts]],
                names=["word", "clean", "toxic"])

    counted = saved(labelled.select("text", F.col("toxic").cast("int")).filter("toxic IN (0, 1)")
                    .mapInArrow(count, "word binary, clean long, toxic long")
                    .groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")), "word-counts")
    clean, toxic = counted.agg(F.sum("clean"), F.sum("toxic")).first()
    if not clean or not toxic:
        return {}, -1e-3
    share = toxic / (clean + toxic)
    a, b = F.col("toxic") + PRIOR * share, F.col("clean") + PRIOR * (1 - share)
    odds = F.log(a / (toxic + PRIOR * share - a + 1)) - F.log(b / (clean + PRIOR * (1 - share) - b + 1))
    rows = (counted.withColumn("odds", odds).withColumn("z", F.abs(odds) / F.sqrt(1 / a + 1 / b))
            .filter(F.col("z") >= SIGNIFICANT).collect())
    rest = log((1 - sum(r.toxic for r in rows) / toxic + 1e-6) / (1 - sum(r.clean for r in rows) / clean + 1e-6))
    return {bytes(r.word): r.odds for r in rows}, min(rest, -1e-3)


def passages(words: list[bytes], scores: dict[bytes, float], rest: float) -> list[tuple[int, int, float]]:
    """All maximal scoring stretches: (first word, word after the last, score), in order.

    One pass: each word with a positive score opens a stretch, which takes in earlier
    ones for as long as that makes the sum larger. Words between scored ones are
    taken together. Each stretch knows the last one before it that starts at a lower sum,
    so no stretch is passed over twice.
    """
    found: list[tuple[int, int, float, float, int]] = []  # with the sums before and after it, and that earlier one
    total, at = 0.0, 0
    for i in [i for i, w in enumerate(words) if w in scores]:
        total += rest * (i - at)
        at = i + 1
        score = scores[words[i]]
        first, low = i, total
        total += score
        if score <= 0:
            continue
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= low:
                k = found[k][4]
            if k < 0 or found[k][3] >= total:
                break
            first, low = found[k][0], found[k][2]
            del found[k:]
        found.append((first, i + 1, low, total, k))
    return [(first, last, high - low) for first, last, low, high, _ in found]


@dataclass(frozen=True)
class ToxicityModel:
    """What :func:`learn_toxicity` learns: word scores, the chance rate, and the evidence's weight."""
    scores: dict[bytes, float]
    rest: float
    rate: float
    base: float
    slope: float


def _scanned(docs: DataFrame, scores: dict[bytes, float], rest: float) -> DataFrame:
    """``docs`` with n_words and passages; the text is read in full."""
    added = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("passages", T.ArrayType(T.StructType([
        T.StructField("first", T.LongType()), T.StructField("last", T.LongType()), T.StructField("score", T.DoubleType())])))])
    docs = docs.drop(*added.names)
    telling = {w for w, s in scores.items() if s > 0}
    kind = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("score", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for text in batch.column(batch.schema.names.index("text")):
                words = folded_words(text.as_py())
                sizes.append(len(words))
                found.append([] if telling.isdisjoint(words) else
                             [dict(zip(("first", "last", "score"), p)) for p in passages(words, scores, rest)])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sizes, pa.int64()), pa.array(found, kind)],
                                             names=[*batch.schema.names, *added.names])

    return docs.mapInArrow(scan, T.StructType([*docs.schema.fields, *added.fields]))


def _by_chance(rate: float) -> Column:
    """The score that the best stretch of a clean text of this length reaches by chance."""
    return F.greatest(F.log(F.greatest(F.col("n_words"), F.lit(1)) * rate), F.lit(0.0))


def _evidence(rate: float) -> Column:
    return F.aggregate("passages", F.lit(0.0), lambda total, p: total + F.greatest(p["score"] - _by_chance(rate), F.lit(0.0)))


def learn_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Learns from all rows of ``labelled`` (text and toxic: 0 or 1; other rows are not used).

    Sums over the rows are all that reaches the driver, besides the scored words.
    """
    scores, rest = word_scores(labelled)
    known = saved(_scanned(labelled.select("text", F.col("toxic").cast("int")).filter("toxic IN (0, 1)"), scores, rest)
                  .drop("text"), "scanned-labels")
    best = F.coalesce(F.array_max("passages.score"), F.lit(0.0))
    # For clean texts, length times exp(-best score) is exponentially distributed.
    mean = known.filter("toxic = 0 AND n_words > 0").agg(F.avg(F.col("n_words") * F.exp(-best))).first()[0]
    rate = 1 / max(mean or 1.0, 1e-9)
    level = F.least(F.round(_evidence(rate) * 4), F.lit(200)) / 4
    bins = known.groupBy(level.alias("x")).agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).collect()
    base, slope = _logistic([(r.x, r.n, r.toxic) for r in bins])
    return ToxicityModel(scores, rest, rate, base, slope)


def _logistic(bins: list[tuple[float, int, int]]) -> tuple[float, float]:
    """Base and slope of the log-odds of being toxic, from (evidence, rows, toxic rows).

    Without rows nothing counts as toxic.
    """
    if not bins:
        return -20.0, 0.0
    x, n, toxic = (np.array(c, float) for c in zip(*bins))
    inputs = np.stack([np.ones_like(x), x])
    weights = np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(weights @ inputs, -30, 30)))
        slope = inputs @ (toxic - n * p) - 0.1 * weights
        step = np.linalg.solve((inputs * (n * p * (1 - p))) @ inputs.T + 0.1 * np.eye(2), slope)
        weights += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-9:
            break
    return float(weights[0]), max(float(weights[1]), 0.0)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Adds score (0 to 1: how likely the document is toxic) and passages to ``docs``.

    Only the column text is used. ``passages`` are those that score above what chance
    gives in a text of this length: first word, word after the last, score. A text
    without words, NULL among them, has none and the score of a text without evidence.
    Columns of these names, and n_words, in ``docs`` are replaced.
    """
    likely = 1 / (1 + F.exp(-(model.base + model.slope * _evidence(model.rate))))
    return (_scanned(docs.drop("score"), model.scores, model.rest).withColumn("score", likely)
            .withColumn("passages", F.filter("passages", lambda p: p["score"] > _by_chance(model.rate))))


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the documents that score ``threshold`` or more."""
    return score_toxicity(docs.select(F.struct("*").alias("record"), "text"), model).filter(
        F.col("score") < threshold).select("record.*")


def with_labels(docs: DataFrame, labels: DataFrame, most: int = LABELLED) -> DataFrame:
    """text and toxic of up to ``most`` labelled documents, picked by a hash of their doc_id.

    Of several labels of a document the highest counts. As the picked labels are few
    enough to go to every task, no text is moved to meet its label.
    """
    picked = (labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").drop("doc_id")


def run_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document under ``root``; a quarter of them is held out from learning."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", held_out.alias("held_out"), "text")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    model = learn_toxicity(with_labels(docs.filter("NOT held_out"), labels))
    return score_toxicity(docs, model).select(
        "doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
