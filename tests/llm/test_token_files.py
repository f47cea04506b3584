"""Token files against the tokenizer itself, and document counts against the files' text."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from emporium.llm.token_counts import count_document_tokens
from emporium.llm.token_files import END_OF_TEXT, read_token_files, token_digests, token_id, write_token_files
from emporium.session import scratch_dir

# Made up for the test: blanks of every kind, special-token names, other scripts.
TEXTS = [
    "", None, "plain words, and more.", "  two  blanks   three \n\n  mixed\t tabs ", " no-break 　wide  ",
    "a\0b \0 c", "<|endoftext|> is text here", "a <|endoftext|> b", "don't we'll I'M 123 4five", "日本語 と English 混ぜ", " ", "\n",
    "trailing blank ", "é è ü", "x" * 5000, "word " * 3000, "emoji 🙂🙂 👩‍👩‍👧 end", "\x1c \x1d\x85 odd", "plain words, and more.",
    "a\n\nb", "a\r\n\r\nb", "a \nb", "a\nb\nc", "\nb", "end.\n\n\nNext  \n one\n\n 2\n\n3",
]


@pytest.mark.parametrize("special_names", [True, False])
def test_files_hold_what_the_tokenizer_gives(spark, tokenizer_file, special_names):
    rows = [(i, t, "extra", 1) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string, shard int").repartition(3)
    folder = scratch_dir(spark, "test-tokens")
    write_token_files(docs, folder, tokenizer_file, special_names=special_names)
    got = {r.doc_id: r for r in read_token_files(spark, folder).collect()}
    crc = {r.doc_id: r.ids_crc32 for r in token_digests(spark, folder).collect()}
    library = Tokenizer.from_file(tokenizer_file)
    library.encode_special_tokens = not special_names
    start = 0
    for i, text in enumerate(TEXTS):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert bytes(got[i].ids) == ids.tobytes(), text
        assert (got[i].start, got[i].n_tokens, crc[i]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_missing_and_repeated_ids_are_kept(spark, tokenizer_file):
    docs = spark.createDataFrame([(None, "b"), (2, "b c"), (2, "a"), (None, None)], "doc_id long, text string")
    folder = scratch_dir(spark, "test-tokens")
    write_token_files(docs, folder, tokenizer_file)
    got = sorted(((r.start, r.doc_id, r.n_tokens) for r in read_token_files(spark, folder, False).collect()))
    assert got == [(0, None, 1), (1, None, 2), (3, 2, 2), (5, 2, 3)]


def test_no_documents(spark, tokenizer_file):
    folder = scratch_dir(spark, "test-tokens")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), folder, tokenizer_file)
    assert read_token_files(spark, folder).count() == 0


def test_document_lengths_over_block_borders(spark, tmp_path):
    generator = np.random.default_rng(1)
    want = []
    for name, ends in (("a", True), ("b", False)):
        ids = generator.integers(1, 60_000, 500).astype("<u2")
        ids[[3, 4, 120, 121, 340]] = 0
        ids[-1] = 0 if ends else 7
        ids.tofile(tmp_path / f"{name}.bin")
        starts = [0, *(np.flatnonzero(ids == 0) + 1)]
        stops = [*starts[1:], len(ids)]
        want += [(name, i, a, b - a, b < len(ids) or ends) for i, (a, b) in enumerate(zip(starts, stops)) if b > a]
    (tmp_path / "empty.bin").touch()
    for block in (1, 7, 100, 10_000):
        got = count_document_tokens(spark, f"{tmp_path}/*.bin", end_id=0, block_ids=block).collect()
        assert sorted((r.file[-5], r.slot, r.start, r.n_tokens, r.ended) for r in got) == sorted(want)


def test_document_lengths_of_written_texts(spark, tokenizer_file):
    """No text can hold the end mark, not even one that names it or is a lone exclamation mark."""
    texts = ["Hi! yes", "plain words", "!", "", None, "! ! !", "a <|endoftext|> b", "last one"]
    folder = scratch_dir(spark, "test-tokens")
    end_id = token_id(tokenizer_file, END_OF_TEXT)
    write_token_files(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), folder,
                      tokenizer_file, end_id, ordered=False, special_names=False)
    library = Tokenizer.from_file(tokenizer_file)
    library.encode_special_tokens = True
    got = sorted((r.slot, r.n_tokens) for r in count_document_tokens(spark, f"{folder}/ids-*.bin", end_id).collect())
    assert got == [(i, len(library.encode(t or "", add_special_tokens=False).ids) + 1) for i, t in enumerate(texts)]
