"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import zlib

import pytest

from emporium.llm import links, near_texts
from emporium.llm.near_texts import group_near_texts, packed_words, prefix_length, similar_texts, without_near_texts
from emporium.llm.shared import folded_words, likely_matches


def grams(text):
    w = folded_words(text)
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()


def by_hand(docs):
    sets = {d: grams(t) for d, t in docs}
    linked = {d: {e for e, b in sets.items() if e != d and a and b and len(a & b) >= 0.8 * len(a | b)}
              for d, a in sets.items()}
    group = {d: d for d in sets}
    for _ in sets:
        group = {d: min([group[d], *(group[e] for e in linked[d])]) for d in sets}
    return {d: (len(linked[d]), group[d], group[d] == d) for d in sets}


def made_up(n_groups=25, hot=0):
    """Random texts, some with copies in which a few words differ."""
    generator = random.Random(3)
    word = lambda: "".join(generator.choices("abcdefghij", k=4))
    docs = []
    for g in range(n_groups):
        base = [word() for _ in range(generator.randrange(30, 400))]
        for _ in range(hot if g == 0 and hot else generator.choice([1, 1, 2, 3, 6])):
            copy = list(base)
            for _ in range(generator.randrange(0, 1 + len(base) // 60)):
                copy[generator.randrange(len(copy))] = word()
            docs.append(" ".join(copy))
    docs += [docs[0], docs[0].upper(), None, None, "", "?!", "?!", "two words", "Two, words.", "two word"]
    generator.shuffle(docs)
    return list(enumerate(docs))


@pytest.mark.parametrize("part_rows, hot", [(500, 0), (7, 60)])
def test_groups_match_all_pairs(spark, monkeypatch, part_rows, hot):
    monkeypatch.setattr(links, "PART_ROWS", part_rows)
    docs = made_up(hot=hot)
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, row int, copy string")
    got = group_near_texts(frame.repartition(4)).collect()
    want = by_hand(docs)
    assert len(got) == len(docs)
    same = sum((r.n_links, r.group_id, r.kept) == want[r.record.doc_id] for r in got)
    assert same >= 0.98 * len(docs)  # the search may miss a pair just above the threshold


def test_similar_texts_is_exact():
    texts = [t for _, t in made_up() if folded_words(t)]
    got = set(zip(*map(list, similar_texts(texts))))
    sets = [grams(t) for t in texts]
    assert got == {(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets)
                   if i < j and len(a & b) >= 0.8 * len(a | b)}


def test_only_compressed_words_are_shuffled_for_the_comparison(spark, monkeypatch):
    docs, seen = made_up(5), []
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    for text, packed in frame.filter("text IS NOT NULL").select("text", packed_words("text")).collect():
        assert zlib.decompress(packed).split() == folded_words(text)
        assert len(text) < 200 or len(packed) < 0.8 * len(text)
    compare = links.links_in_buckets
    monkeypatch.setattr(links, "links_in_buckets", lambda nodes, similar: seen.append(nodes.schema["item"].dataType.typeName()) or compare(nodes, similar))
    group_near_texts(frame)
    assert seen == ["binary"]


def test_trees_are_searched_in_a_stored_table(spark, monkeypatch):
    """Every step reads the tree nodes again; none of them may have to join, and shuffle, them first."""
    plans, search = [], near_texts.forest_nodes
    monkeypatch.setattr(near_texts, "forest_nodes", lambda documents, steps: plans.append(
        documents._jdf.queryExecution().optimizedPlan().toString()) or search(documents, steps))
    group_near_texts(spark.createDataFrame(made_up(5), "doc_id long, text string"))
    assert len(plans) == 1 and "Join" not in plans[0] and "Aggregate" not in plans[0]


def test_repeated_and_missing_ids(spark):
    text = "a text of more than five words here"
    rows = [(None, text), (4, text), (4, text), (None, "alone with some other words in it"), (9, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.record.doc_id or 0, r.n_links, r.group_id or 0) for r in group_near_texts(frame).collect()))
    assert got == [(0, 0, 0), (0, 2, 4), (4, 2, 4), (4, 2, 4), (9, 0, 9)]
    assert without_near_texts(frame).count() == 3
    assert group_near_texts(frame.limit(0)).count() == 0


def test_prefixes_shorten_until_the_recall_is_met():
    assert [prefix_length(s) for s in (0.5, 0.8, 0.95)] == [1, 5, 8]


def test_most_rows_without_a_match_are_left_out_before_a_join(spark):
    rows = spark.range(20_000).selectExpr("id node", "concat('text ', id) text")
    left = likely_matches(rows, rows.filter("node % 1000 = 0"), "node")
    assert left.columns == rows.columns and left.count() < 40
    assert left.filter("node % 1000 = 0").count() == 20
