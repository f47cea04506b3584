"""Repaired conversations against a search through all edits."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from emporium.llm import repair
from emporium.llm.repair import cheapest_edits, connect_parts, part_costs, repair_conversations, repair_digests


def by_search(symbols):
    """(cost, letters) of the cheapest edits, found by trying all of them in order of cost and letters."""
    queue = [(0, "", 0, "")]
    seen = set()
    while queue:
        cost, letters, at, roles = heapq.heappop(queue)
        if at == len(symbols) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters
        if (at, roles[-1:], len(roles) > 0) in seen or len(roles) > len(symbols) + 3:
            continue
        seen.add((at, roles[-1:], len(roles) > 0))
        steps = [(5, "I", 0, r) for r in "ua"]
        if at < len(symbols):
            steps.append((2, "D", 1, ""))
            if symbols[at] != "x":
                extra = 5 * symbols[at].isupper()
                steps += [(extra, "K", 1, symbols[at].lower()), *((1 + extra, "R", 1, r) for r in "ua")]
        for more, letter, taken, role in steps:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(queue, (cost + more, letters + letter, at + taken, roles + role))


def made_up():
    generator = random.Random(4)
    for i in range(400):
        yield "".join(generator.choices("suaoxSUA"[:generator.choice([3, 5, 8])], k=generator.randrange(0, 9)))
    yield from ("u" * 9, "ua" * 5, "x" * 12, "a" * 7 + "u", "s" * 3, "U", "sU", "Ua", "aU")


def test_edits_are_the_cheapest():
    for symbols in made_up():
        letters, state, cost = cheapest_edits(symbols)
        assert (cost, letters + repair._CLOSING[state]) == by_search(symbols), symbols


def test_parts_connect_to_the_same_edits():
    import pandas as pd
    for symbols in made_up():
        for size in (1, 2, 5):
            parts = [symbols[i:i + size] for i in range(0, len(symbols), size)]
            if not parts:
                continue
            got = connect_parts(pd.DataFrame({"part": range(len(parts)), "costs": [part_costs(p) for p in parts]}))
            letters = "".join(cheapest_edits(p, a, repair._only(b))[0] for p, a, b in zip(parts, got.first_state, got.last_state))
            assert letters + repair._CLOSING[got.last_state.iloc[-1]] == by_search(symbols)[1], symbols


def test_long_runs_take_few_steps():
    letters, _, cost = cheapest_edits("u" * 1_000_000)
    assert cost == 500_000 and letters == "KR" * 500_000


def by_hand(rows):
    """The digest of one conversation from its rows (turn, role, text)."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults, symbols = set(), [], ""
    for _, role, text in rows:
        shown = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen else
                      "truncated" if shown[-1] not in ".!?" else None)
        seen.add((role, text))
        initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
        symbols += "x" if faults[-1] in ("blank", "duplicate") else initial.upper() if faults[-1] else initial
    cost, letters = by_search(symbols)
    roles, lines, rest = "", [], iter(rows)
    n_kept = sum(c != "D" for c in letters)
    for letter in letters:
        role, text = next(rest)[1:] if letter != "I" else (None, "")
        if letter == "D":
            continue
        if letter != "K":
            role = "assistant" if (n_kept - len(lines)) % 2 else "user"
        lines.append(f"{role}:{text}")
    initials = [r[1][:1] for r in rows]
    turns = {r[0] for r in rows} - {None}
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, letters,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("batch", [10_000, 3])
def test_conversations(spark, batch):
    generator = random.Random(6)
    # Made up for the test: turns with faults, without a number, with odd roles, and repeated.
    texts = ["Yes.", "No!", "Why?", "cut off", "", "  \n", None, "end. \t\n", "Yes. ", "A long answer. " * 30 + "é"]
    rows = [(conv, generator.choice([None, *range(12)]), generator.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""]),
             generator.choice(texts)) for conv in [None, *range(60)] for _ in range(generator.randrange(1, 14))]
    rows += [(7, 3, "user", "Yes.")] * 5 + [(99, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(150)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        frame = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, fault string")
        edits = repair_conversations(frame.repartition(4))
        got = {r.conv_id: tuple(r)[1:] for r in repair_digests(edits).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == {conv: by_hand([r[1:] for r in rows if r[0] == conv]) for conv in {r[0] for r in rows}}


def test_no_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_digests(repair_conversations(none)).count() == 0
