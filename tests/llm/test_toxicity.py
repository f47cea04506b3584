"""Toxic passages against a search of all stretches, and scores of held-out documents."""

from __future__ import annotations

import random

import pytest

from emporium.llm.toxicity import learn_toxicity, passages, score_toxicity, without_toxic


def by_hand(values, first, last):
    """The best stretch, then the best on either side of it."""
    best = max(((sum(values[a:b]), a - b, -a, a, b) for a in range(first, last) for b in range(a + 1, last + 1)), default=(0,))
    if best[0] <= 1e-9:
        return []
    a, b = best[3:]
    return [*by_hand(values, first, a), (a, b, best[0]), *by_hand(values, b, last)]


def test_passages_are_all_maximal_stretches():
    generator = random.Random(6)
    scores = {b"bad": 3.1, b"worse": 5.03, b"good": -2.17}
    for _ in range(300):
        words = generator.choices([b"bad", b"worse", b"good", b"x"], [2, 1, 3, 6], k=generator.randrange(25))
        got = passages(words, scores, -0.71)
        want = by_hand([scores.get(w, -0.71) for w in words], 0, len(words))
        assert [p[:2] for p in got] == [p[:2] for p in want]
        assert [p[2] for p in got] == pytest.approx([p[2] for p in want])


def test_long_texts_take_one_pass():
    """Ever lower starts and no merges: going back over all earlier stretches would take minutes."""
    words = [b"bad", b"good", b"good"] * 200_000
    assert len(passages(words, {b"bad": 1.0, b"good": -1.0}, -1.0)) == 200_000
    words = [b"bad", b"good"] * 200_000
    assert len(passages(words, {b"bad": 1.0, b"good": -1.0}, -1.0)) == 200_000


def made_up(n):
    """Random texts; one in six has some of the words that stand for insults."""
    generator = random.Random(n)
    for i in range(n):
        toxic = i % 6 == 0
        words = ["w%d" % (generator.paretovariate(0.6) % 5000) for _ in range(generator.choice([20, 200, 200, 4000]))]
        for _ in range(generator.randrange(2, 9) * toxic):
            words.insert(generator.randrange(len(words)), generator.choice(["Rude1", "rude2", "RUDE3!"]))
        yield i, " ".join(words), int(toxic)


def test_held_out_documents(spark):
    columns = "doc_id long, text string, toxic int"
    model = learn_toxicity(spark.createDataFrame([*made_up(600), (0, "rude1", None), (0, None, 1), (0, "", 0)], columns))
    asked = spark.createDataFrame([*made_up(301), (-1, None, 0), (-2, "", 0), (-3, "?!", 0)], columns)
    got = score_toxicity(asked.withColumnRenamed("doc_id", "score"), model).collect()
    assert len(got) == 304 and all(0 <= r.score <= 1 for r in got)
    assert sum((r.score >= 0.3) == bool(r.toxic) for r in got) >= 298
    for r in got:
        words = r.text.split() if r.passages else []
        assert all("rude" in words[p.first].lower() for p in r.passages)
    kept = without_toxic(asked, model)
    assert kept.columns == asked.columns and 240 <= kept.count() <= 260
    assert without_toxic(asked.limit(0), model).count() == 0


def test_without_labels_nothing_is_toxic(spark):
    none = learn_toxicity(spark.createDataFrame([], "text string, toxic int"))
    clean = learn_toxicity(spark.createDataFrame([("a b", 0)] * 20, "text string, toxic int"))
    docs = spark.createDataFrame([("a b",), (None,)], "text string")
    assert all(len({r.score for r in score_toxicity(docs, m).collect()}) == 1 for m in (none, clean))
    assert without_toxic(docs, clean).count() == without_toxic(docs, none).count() == 2
