"""Packed sequences against the tokenizer, and their number against the best possible."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from emporium.llm.packing import cut_documents, pack_pieces, packed_sequences, packing_plan
from emporium.session import saved


def filled(counts, capacity):
    """The pieces of each sequence as (offset, length), following the plan rank by rank."""
    rows = sorted(packing_plan(counts, capacity))
    sequences = {}
    for row, after in zip(rows, [*rows[1:], None]):
        length, rank, first, each, offset = row
        end = after[1] if after and after[0] == length else counts[length]
        for i in range(end - rank):
            sequences.setdefault(first + i // each, []).append((offset + i % each * length, length))
    return sequences


@pytest.mark.parametrize("capacity", [1, 2, 3, 10, 64])
def test_plan_places_every_piece_without_gaps(capacity):
    generator = random.Random(capacity)
    for _ in range(60):
        counts = [0] + [generator.choice([0, 0, 1, 2, 7, 50]) for _ in range(capacity)]
        sequences = filled(counts, capacity)
        assert sum(len(s) for s in sequences.values()) == sum(counts)
        assert sorted(sequences) == list(range(len(sequences)))
        for pieces in sequences.values():
            at = 0
            for offset, length in sorted(pieces):
                assert offset == at
                at += length
            assert at <= capacity


def fewest(items, capacity):
    """The least number of sequences, by trying all ways."""
    best = len(items)

    def place(i, gaps):
        nonlocal best
        if len(gaps) >= best:
            return
        if i == len(items):
            best = len(gaps)
            return
        for g in {g for g in gaps if g >= items[i]}:
            rest = list(gaps)
            rest.remove(g)
            place(i + 1, [*rest, g - items[i]])
        place(i + 1, [*gaps, capacity - items[i]])

    place(0, [])
    return best


def test_plan_is_close_to_the_fewest_sequences():
    generator = random.Random(5)
    extra = 0
    for _ in range(150):
        items = sorted((generator.randint(1, 20) for _ in range(generator.randint(0, 9))), reverse=True)
        counts = [items.count(n) for n in range(21)]
        more = len(filled(counts, 20)) - fewest(items, 20)
        assert 0 <= more <= 1
        extra += more
    assert extra <= 5
    # Pieces of over a third of a sequence alone are matched as well as can be.
    for _ in range(150):
        items = sorted((generator.randint(7, 20) for _ in range(generator.randint(0, 9))), reverse=True)
        assert len(filled([items.count(n) for n in range(21)], 20)) == fewest(items, 20)


def test_short_pieces_leave_no_room():
    counts = [0, *np.random.default_rng(1).integers(0, 20, 900).tolist(), *[0] * 1148]
    tokens = sum(n * length for length, n in enumerate(counts))
    assert len(filled(counts, 2048)) <= -(-tokens // 2048) + 1


def test_sequences_hold_the_documents(spark, tokenizer_file):
    generator = random.Random(3)
    # Made up for the test: empty, missing, repeated and very long texts, and a special token's name.
    texts = [None, "", "!", "a <|endoftext|> b", "same", "same", "long " * 700, "x y " * 5000,
             *(" ".join("word" for _ in range(generator.randint(1, 90))) for _ in range(300))]
    frame = spark.createDataFrame([(i if i != 5 else None, t, 1, "x") for i, t in enumerate(texts)],
                                  "doc_id long, text string, piece int, task string").repartition(5)
    packed = pack_pieces(saved(cut_documents(frame, tokenizer_file, 64), "test-pieces"), 64)
    rows = packed.collect()
    library = Tokenizer.from_file(tokenizer_file)
    sequences = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in packed_sequences(packed).collect()}
    read = {}
    for r in sorted(rows, key=lambda r: r.piece):
        part = sequences[r.sequence_id][r.offset:r.offset + r.length]
        assert bytes(r.ids) == part.tobytes() and r.start == len(read.get(r.doc_id, []))
        assert r.length == 64 or r.piece == 0
        read[r.doc_id] = [*read.get(r.doc_id, []), *part.tolist()]
    want = {i if i != 5 else None: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    assert read == want
    tokens = sum(map(len, want.values()))
    assert sum(map(len, sequences.values())) == tokens and len(sequences) <= -(-tokens // 64) + 1


def test_no_documents(spark, tokenizer_file):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert pack_pieces(saved(cut_documents(none, tokenizer_file), "test-pieces")).count() == 0
