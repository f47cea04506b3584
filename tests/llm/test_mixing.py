"""The mix against targets shared out step by step, and its text against the documents."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from emporium.llm.mixing import mixed_texts, shuffled, source_targets, words_taken


def by_hand(sizes):
    """Shares out by weight, and again what a source can't give, until all can."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (1, 2, 3)[i % 3] for i, s in enumerate(order)}
    target, open_, left = {}, set(order), sum(sizes.values())
    while open_:
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if level * weight[s] > 3 * sizes[s]}
        if not over:
            target |= {s: level * weight[s] for s in open_}
            break
        target |= {s: 3 * sizes[s] for s in over}
        left -= sum(3 * sizes[s] for s in over)
        open_ -= over
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100}, {"a": 10_000, "b": 10, "c": 1, None: 5}, {"a": 5, "b": 0, "é": 900, "Z": 70, "": 3},
    {None: 4}, {"a": 0}, {str(i): i * i for i in range(40)}])
def test_targets(spark, sizes):
    frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    assert {r.source: r.target for r in source_targets(frame).collect()} == pytest.approx(by_hand(sizes))


def test_shuffled_is_an_order_of_all_indexes(spark):
    for size in (1, 2, 3, 10, 1000):
        got = [r[0] for r in spark.range(size).select(shuffled(F.col("id"), F.lit(size), F.lit(5))).collect()]
        assert sorted(got) == list(range(size))
        assert size < 1000 or got != sorted(got)


def made_up():
    generator = random.Random(2)
    blanks = [" ", "\n", "\t ", "  "]
    rows = []
    for i in range(400):
        source = generator.choice(["hot"] * 10 + ["a", "b", "é", None])
        rows.append((i, "".join(f"w{i}.{k}{generator.choice(blanks)}" for k in range(generator.choice([0, 1, 30, 200, 700]))), source))
    return [*rows, (1000, None, "a"), (1001, "", "a"), (1002, " \n", None), (1003, None, "only nulls"), (1004, " lead", "a"),
            (7, "repeated id", "hot"), (7, "repeated id", "hot"), (None, "no id", "a")]


def test_words_taken_and_text(spark):
    rows = made_up()
    frame = spark.createDataFrame([(*r, 5, "x") for r in rows], "doc_id long, text string, source string, n_chars int, block string")
    got = words_taken(frame.repartition(4)).collect()
    assert Counter((r.doc_id, r["size"]) for r in got) == Counter((d, len((t or "").split())) for d, t, _ in rows)
    assert all(0 <= r.taken <= 3 * r["size"] for r in got)
    of = {d: s for d, _, s in rows}
    taken, target = defaultdict(int), {}
    for r in got:
        taken[of[r.doc_id]] += r.taken
        target[of[r.doc_id]] = r.target
    assert all(abs(taken[s] - target[s]) <= 128 for s in target)
    assert sorted(map(str, words_taken(frame.repartition(7)).collect())) == sorted(map(str, got))

    mixed = mixed_texts(frame.repartition(3))
    assert mixed.columns == frame.columns
    texts = defaultdict(set)
    for d, t, _ in rows:
        texts[d].add(t)
    words = Counter()
    for r in mixed.collect():
        assert any(t and r.text in t for t in texts[r.doc_id]) and r.n_chars == len(r.text) and r.block == "x"
        words[r.doc_id] += len(r.text.split())
    want = Counter()
    for r in got:
        want[r.doc_id] += r.taken
    assert +words == +want


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    assert words_taken(none).count() == 0 and mixed_texts(none).count() == 0


@pytest.mark.parametrize("sizes", [
    {"a": 5_000, "b": 10, "c": 70, "d": 10_000, "e": 1, "f": 130}, {"a": 60, "b": 70, "c": 100, "d": 140}, {"a": 300, "b": 90, "c": 65},
    {str(i): 12 for i in range(30)}])
def test_small_sources_come_near_their_targets(spark, sizes):
    rows = [(f"{s}{part}", " ".join(f"{s}.{i}" for i in range(part, n, 2)), s) for s, n in sizes.items() for part in (0, 1)]
    frame = spark.createDataFrame(rows, "doc_id string, text string, source string")
    target, taken, words = by_hand(sizes), Counter(), Counter()
    for r in words_taken(frame).collect():
        taken[r.doc_id[:-1]] += r.taken
    for r in mixed_texts(frame).collect():
        words[r.source] += len(r.text.split())
    assert words == taken == pytest.approx(target, rel=0.15, abs=0.5)
