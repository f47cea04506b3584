"""Collocations against a count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from emporium.llm import collocations
from emporium.llm.collocations import find_collocations, frequent_phrases


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def by_hand(docs, least, longest=5, most=2000):
    f, n = Counter(), Counter()
    for text, lang in docs:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", fold(text)):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    frequent = {p: c for p, c in f.items() if c >= least}
    candidates = {p: c for p, c in frequent.items() if len(p) > 2}
    longer = Counter()
    for (lang, *words), c in candidates.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                part = (lang, *words[i:i + k])
                longer[part] = max(longer[part], c)
    rows = []
    for (lang, *words), a in candidates.items():
        if longer[(lang, *words)] >= a:
            continue
        cuts = [(f[(lang, *words[:k])], f[(lang, *words[k:])]) for k in range(1, len(words))]
        score, _, left, right = min((1000 * a * n[lang] // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
        rows.append((lang, -score, -a, " ".join(words).encode(), left, right))
    rows.sort()
    ranked, place = [], Counter()
    for lang, score, a, phrase, left, right in rows:
        place[lang] += 1
        if place[lang] <= most:
            ranked.append((lang, place[lang], phrase.decode(), -a, left, right, n[lang], -score))
    return frequent, ranked


def made_up():
    """Random words with fixed phrases strewn in; odd blanks, other scripts, missing texts and languages."""
    generator = random.Random(8)
    words = ["Alpha", "beta", "ÉTÉ", "été", "日本", "x\x00y", "d e", "-", "b's"] + [f"w{i}" for i in range(40)]
    fixed = ["New York City", "one two three four five six", "as well as", "日本 語 と", "go go go go"]
    docs = []
    for _ in range(400):
        parts = [generator.choice(fixed) if generator.random() < 0.15 else generator.choice(words) for _ in range(generator.randrange(40))]
        docs.append(("".join(p + generator.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n"]) for p in parts),
                     generator.choice(["en", "en", "en", "fr", None, "und"])))
    return docs + [(None, "en"), ("", None), ("?!", "xx"), ("alone", "yy"), ("a b c d e f g " * 300, "en")]


@pytest.mark.parametrize("least, shards, bits", [(5, 3, 24), (8, 2, 6)])
def test_phrases_match_a_full_count(spark, monkeypatch, least, shards, bits):
    monkeypatch.setattr(collocations, "SLOT_BITS", bits)
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 3000)
    docs = made_up()
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "text string, lang string, n int, phrase string").repartition(3)
    got = {(r.lang, *r.phrase.split(" ")): r.n for r in frequent_phrases(frame, least, shards=shards).collect()}
    assert got == by_hand(docs, least)[0]


@pytest.mark.parametrize("least, most", [(5, 2000), (9, 7)])
def test_ranking_matches_a_full_count(spark, least, most):
    docs = made_up()
    frame = spark.createDataFrame(docs, "text string, lang string").repartition(3)
    got = find_collocations(frame, least, most=most).collect()
    assert sorted(map(tuple, got)) == sorted(by_hand(docs, least, most=most)[1])


def test_rare_phrases_are_left_out_before_counts_are_summed_up(spark):
    rare = spark.range(20_000).selectExpr("'en' lang", "concat('rare ', id) phrase", "CAST(id % 4 AS BIGINT) n")
    steps = [rare.union(spark.createDataFrame([("en", "often", 4), ("fr", "once more", n)], rare.schema)) for n in (1, 9)]
    left = collocations._likely_counts(steps, 10, 2)
    assert left.columns == rare.columns and left.count() < 200
    assert sorted(tuple(r) for r in left.filter("phrase NOT LIKE 'rare%'").collect()) == [("fr", "once more", 1), ("fr", "once more", 9)]


def test_rare_phrases_are_told_before_they_are_counted_as_text(spark):
    docs = spark.range(3000).selectExpr("concat('both often met x', id, ' apart') text", "'en' lang")
    blocks = collocations._coded_words(docs, 1)
    slots = np.zeros(1 << collocations.SLOT_BITS - 3, np.uint8)
    for length in (1, 2, 3):
        slots |= collocations._frequent_slots(blocks, slots, length, 100, 5)
    counts = collocations._phrase_counts(blocks, collocations._sent_slots(blocks, slots), 3, 5)
    assert {r.phrase: r.n for r in counts.collect()} == dict.fromkeys(
        ["both", "often", "met", "apart", "both often", "often met", "both often met"], 3000)


def test_no_documents(spark):
    assert find_collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
