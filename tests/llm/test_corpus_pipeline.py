"""The stages of the corpus pipeline over small tables made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, words string"


def made_up():
    generator = random.Random(1)
    word = lambda: "".join(generator.choices("abcdefghij", k=5))
    rows = []
    for i in range(240):
        words = [word() for _ in range(generator.choice([12, 60, 200]))]
        if i % 8 == 0:
            words[3:3] = ["vile1", "vile2", "vile3", "vile1"]
        rows.append((i, " ".join(words), "en", "ab"[i % 2]))
    item = " ".join(word() for _ in range(14))
    rows += [(300, f"{rows[1][1]} {item} {rows[2][1]}", "en", "a"), (301, rows[3][1], "en", "b"), (302, rows[3][1].upper(), "en", None),
             (303, None, None, "a"), (304, "", "en", "a"), (305, "?!", "en", "b"), (3, rows[3][1], "en", "b"), (None, "a text without an id, short", "en", "b")]
    return [(*r, len(r[1] or ""), "x") for r in rows], item


@pytest.fixture
def folder(spark, tmp_path):
    rows, item = made_up()
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(0, 240)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("item", item), ("none", None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_does_its_part(spark, folder):
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")]
        kept.append(docs.collect())
    clean, single, cut, mixed = kept
    assert not [r for r in clean if "vile" in (r.text or "")] and len(clean) == 248 - 30
    assert sum((r.text or "").lower() == made_up()[0][3][1] for r in single) == 1 and {303, 304, 305, None} <= {r.doc_id for r in single}
    item = made_up()[1]
    assert [r.doc_id for r in single if item in (r.text or "")] == [300] and not [r for r in cut if item in (r.text or "")]
    assert len(cut) == len(single) and {r.words for r in mixed} == {"x"} and all(r.text for r in mixed)


def test_whole_run_and_tables_without_rows(spark, folder, tmp_path):
    placed = corpus_pipeline.run(spark, folder).orderBy("start").collect()
    assert placed[0].start == 0 and all(a.start + a.n_tokens == b.start for a, b in zip(placed, placed[1:]))
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/none/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
