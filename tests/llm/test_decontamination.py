"""Benchmark passages against a search of every window in every document."""

from __future__ import annotations

import random
import re

import pytest

from emporium.llm import decontamination
from emporium.llm.decontamination import find_leaks, remove_leaks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(text, items, window):
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        w = words(passage)
        size = min(window, len(w))
        for i in range(len(w) - size + 1 if size else 0):
            for j in range(len(own) - size + 1):
                if own[j:j + size] == w[i:i + size]:
                    hit.update(range(j, j + size))
                    found.add(str(item))
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("automaton_words, piece_words", [(100_000, 5_000), (40, 7)])
def test_leaks_match_a_search_by_hand(spark, monkeypatch, automaton_words, piece_words):
    monkeypatch.setattr(decontamination, "AUTOMATON_WORDS", automaton_words)
    monkeypatch.setattr(decontamination, "PIECE_WORDS", piece_words)
    generator = random.Random(5)
    text = lambda n, k=3: " ".join(generator.choice("abcdefgh"[:k]) for _ in range(n))
    # Made up for the test: few distinct words, so that passages overlap and repeat.
    items = [(i, text(n)) for i, n in enumerate([12, 3, 2, 6, 30, 5, 4, 9, 5])]
    items += [(20, None), (21, ""), (22, "?!"), (23, items[0][1]), (24, "É-À ü")]
    docs = [(i, text(generator.randrange(60), 5)) for i in range(60)]
    docs += [(100, None), (101, ""), (102, "x É, à... É À Ü ü é"), (103, "A B\tC. " * 30), (104, items[4][1].upper())]
    got = find_leaks(spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, n_hit string"),
                     spark.createDataFrame(items, "item_id long, text string"), window=5).collect()
    assert len(got) == len(docs)
    for r in got:
        assert (r.n_words, r.n_hit, r.leaked_items) == by_hand(r.text, items, 5), r.text


def test_passages_are_cut_and_covered_documents_go(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    docs = [(1, f"Before it, {passage.title()}! After it there are more words than in the passage itself.", 7),
            (2, passage, 7), (3, "nothing to see", 7), (4, None, 7), (5, "", 7)]
    got = remove_leaks(spark.createDataFrame(docs, "doc_id long, text string, n_chars int"),
                       spark.createDataFrame([(1, passage)], "item_id long, text string"))
    assert got.columns == ["doc_id", "text", "n_chars"]
    cut = "Before it, ! After it there are more words than in the passage itself."
    assert sorted(map(tuple, got.collect())) == [(1, cut, len(cut)), (3, "nothing to see", 7), (4, None, 7), (5, "", 7)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in find_leaks(docs, none).collect()] == [0]
    assert find_leaks(docs.limit(0), none).count() == 0
