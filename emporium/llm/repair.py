"""Conversations brought into the order that training needs, with the fewest edits.

A repaired conversation has an optional system turn, then a user and an assistant turn in
alternation, and ends with the assistant. Each turn is kept (K), deleted (D) or given
another role (R), and empty turns may be inserted (I).

Turns matter only by their role and fault, so a conversation is a string of few symbols.
What a turn costs from each state to each other is a small matrix whose products add costs
and take the least; equal turns in a row are passed by powers of it. Long conversations are
worked on in parts, side by side, which the same matrices connect.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from emporium.llm.shared import sent_if_small
from emporium.session import saved

DELETE, REROLE, INSERT, TRUNCATED = 2, 1, 5, 5
# More than any difference between two states.
FAR = 1 << 30
BLANKS = " \t\n\x0b\x0c\r"

# States: nothing yet, after the system, after a user, after an assistant.
_NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
# The role that an inserted or changed turn gets in each state.
_WANTED = "uuau"
_NAMES = {"u": "user", "a": "assistant"}
# What completes a conversation that ends in each state.
_CLOSING = ("", "II", "I", "")
_END = tuple(INSERT * len(letters) for letters in _CLOSING)

Costs = tuple[int, int, int, int]


def _ways(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """What may happen to a turn: letter, cost and next state.

    The symbol is the initial of its role, in upper case if the text is truncated, or x
    if the turn has to go.
    """
    yield "D", DELETE, state
    if symbol != "x":
        extra = TRUNCATED * symbol.isupper()
        if (state, symbol.lower()) in _NEXT:
            yield "K", extra, _NEXT[state, symbol.lower()]
        yield "R", REROLE + extra, _NEXT[state, _WANTED[state]]


@lru_cache(maxsize=None)
def _power(symbol: str, k: int) -> tuple[Costs, ...]:
    """The least costs from each state to each other over 2 ** k turns with this symbol."""
    if k:
        half = _power(symbol, k - 1)
        return tuple(tuple(min(FAR, *(a + half[m][to] for m, a in enumerate(row))) for to in range(4)) for row in half)
    rows = []
    for state in range(4):
        best = [FAR] * 4
        for inserted in range(3):
            for _, cost, to in _ways(symbol, state):
                best[to] = min(best[to], INSERT * inserted + cost)
            state = _NEXT[state, _WANTED[state]]
        rows.append(tuple(best))
    return tuple(rows)


@lru_cache(maxsize=100_000)
def _before(symbol: str, n: int, after: Costs) -> tuple[Costs, int]:
    """The costs to the end from before a run of n turns, given those after it.

    The least of them is returned apart, so that few different ones occur.
    """
    for k in range(n.bit_length()):
        if n >> k & 1:
            after = tuple(min(a + b for a, b in zip(row, after)) for row in _power(symbol, k))
    least = min(after)
    return tuple(min(c - least, FAR) if c < FAR // 2 else FAR for c in after), least


@lru_cache(maxsize=100_000)
def _unrolled(symbol: str, n: int, state: int, after: Costs) -> tuple[str, int]:
    """The cheapest edits of a run of n turns, ties to the least letters, and the state after it."""
    if n > 1:
        half = 1 << (n - 1).bit_length() - 1
        first, state = _unrolled(symbol, n - half, state, _before(symbol, half, after)[0])
        second, state = _unrolled(symbol, half, state, after)
        return first + second, state
    letters = ""
    costs = [min(a + b for a, b in zip(row, after)) for row in _power(symbol, 0)]
    while True:
        inserted = _NEXT[state, _WANTED[state]]
        ways = [("I", INSERT + costs[inserted], inserted),
                *((letter, cost + after[to], to) for letter, cost, to in _ways(symbol, state))]
        letter, _, state = min(way for way in ways if way[1] == costs[state])
        letters += letter
        if letter != "I":
            return letters, state


def cheapest_edits(symbols: str, state: int = 0, after: Costs = _END) -> tuple[str, int, int]:
    """The letters of the cheapest edits from a state on, the state after them, and their cost.

    ``after`` is what it costs to go on from each state. Ties go to the least letters.
    """
    runs = [(symbol, len(list(same))) for symbol, same in groupby(symbols)]
    costs, total = [after], 0
    for symbol, n in reversed(runs):
        before, least = _before(symbol, n, costs[-1])
        costs.append(before)
        total += least
    total += costs[-1][state]
    if costs[-1][state] > FAR // 2:
        return "", state, FAR  # there is no way
    parts = []
    for (symbol, n), own in zip(runs, costs[-2::-1]):
        part, state = _unrolled(symbol, n, state, own)
        parts.append(part)
    return "".join(parts), state, total


def _only(state: int) -> Costs:
    return tuple(0 if s == state else FAR for s in range(4))


def part_costs(symbols: str) -> list[int]:
    """For a part of a conversation the cost from each state to each other; -1 where there is no way.

    The two lowest bits order, among the ways from one state, those of equal cost by their letters.
    """
    costs = []
    for start in range(4):
        ways = [cheapest_edits(symbols, start, _only(end)) for end in range(4)]
        order = sorted(range(4), key=lambda end: ways[end][0])
        costs += [ways[end][2] * 4 + order.index(end) if ways[end][2] < FAR // 2 else -1 for end in range(4)]
    return costs


def connect_parts(parts: pd.DataFrame) -> pd.DataFrame:
    """The state in which each part of one conversation starts and ends, from their costs."""
    parts = parts.sort_values("part")
    after, choices = _END, []
    for costs in reversed(parts["costs"].tolist()):
        best = [min((costs[4 * start + end] // 4 + after[end], costs[4 * start + end] % 4, end)
                    for end in range(4) if costs[4 * start + end] >= 0) for start in range(4)]
        choices.append([end for _, _, end in best])
        after = tuple(cost for cost, _, _ in best)
    states = [0]
    for ends in reversed(choices):
        states.append(ends[states[-1]])
    return pd.DataFrame({"part": parts["part"], "first_state": states[:-1], "last_state": states[1:],
                         "closes": np.arange(len(parts)) == len(parts) - 1})


def _applied(letters: str, symbols: str, state: int) -> Iterator[tuple[str, int | None, str | None]]:
    """For each edit its letter, the turn it takes (None if it inserts one) and the role it gives."""
    turn = 0
    for letter in letters:
        role = None
        if letter == "K":
            state = _NEXT[state, symbols[turn].lower()]
        elif letter != "D":
            role = _NAMES[_WANTED[state]]
            state = _NEXT[state, _WANTED[state]]
        yield letter, None if letter == "I" else turn, role
        turn += letter != "I"


def _faulty_turns(turns: DataFrame) -> DataFrame:
    """The turns with their first fault; equal turns of the same number are not yet told apart."""
    shown = F.rtrim("text", F.lit(BLANKS))
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    said = F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text"))
    rows = rows.withColumn("conv", F.struct("conv_id")).withColumn("said", said)
    repeated = (rows.groupBy("conv", "said").agg(F.count("*").alias("n"), F.min(F.struct("turn")).alias("first"))
                .filter("n > 1").drop("n"))
    return (rows.join(sent_if_small(repeated, "repeated-turns"), ["conv", "said"], "left")
            .select("conv_id", "turn", "role", "text", F.col("first").isNotNull().alias("repeated"),
                    F.when(shown == "", "blank").when(F.struct("turn") > F.col("first"), "duplicate")
                    .when(~F.substring(shown, -1, 1).isin(".", "!", "?"), "truncated").alias("fault")))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that bring every conversation into order.

    ``turns`` has conv_id, turn, role and text; the rows of a conversation are ordered by
    turn (NULL first), then role and text. A NULL role or text counts as empty. A turn is
    blank (no visible character), a duplicate (an earlier one has the same role and text)
    or truncated (it does not end in ``.``, ``!`` or ``?``); the first that holds is its
    fault. Blank and duplicate turns must go. Keeping costs nothing, another role 1, a
    deletion 2, an empty turn put in 5, and a truncated turn that stays 5. Roles are told by
    their initials; of several cheapest ways the one whose letters come first counts.

    Returns a row for each edit: conv_id, place (ascending in the conversation, with gaps),
    edit (K, D, R or I), turn, fault, given_role, role (NULL if deleted) and text. What an
    inserted turn was given is NULL.
    """
    rows = (_faulty_turns(turns).repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(16)))
            .sortWithinPartitions("conv_id", "turn", "role", "text"))
    given = T.StructType([rows.schema["turn"], *[T.StructField(c, T.StringType()) for c in ("role", "text", "fault")]])
    schema = T.StructType([rows.schema["conv_id"], T.StructField("part", T.LongType()), T.StructField("whole", T.BooleanType()),
                           T.StructField("symbols", T.StringType()), T.StructField("given", T.ArrayType(given))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each conversation in a batch; its first and last one may go on in the next."""
        at, last = TaskContext.get().partitionId() << 40, None
        for batch in batches:
            if not batch.num_rows:
                continue
            conv, turn, role, text, repeated, fault = batch.columns
            faults, roles = fault.to_pylist(), role.to_pylist()
            for i in np.flatnonzero(repeated.to_numpy(zero_copy_only=False)):
                own = tuple(c[i].as_py() for c in (conv, turn, role, text))
                if own == last and faults[i] != "blank":
                    faults[i] = "duplicate"
                last = own
            symbols = ["x" if f in ("blank", "duplicate") else s.upper() if f else s
                       for f, s in zip(faults, (r[0] if r[:1] in ("s", "u", "a") else "o" for r in roles))]
            code = conv.dictionary_encode(null_encoding="encode").indices.to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], code[1:] != code[:-1]]))
            borders = np.append(starts, len(code))
            whole = np.ones(len(starts), bool)
            whole[[0, -1]] = False
            turns = pa.StructArray.from_arrays([turn, role, text, pa.array(faults, pa.string())], names=given.names)
            yield pa.RecordBatch.from_arrays(
                [conv.take(pa.array(starts)), pa.array(at + 8 * starts), pa.array(whole),
                 pa.array(["".join(symbols[a:b]) for a, b in zip(borders, borders[1:])]),
                 pa.ListArray.from_arrays(pa.array(borders.astype(np.int32)), turns)], names=schema.names)
            at += 8 * batch.num_rows

    parts = saved(rows.mapInArrow(cut, schema), "conversation-parts")

    @F.pandas_udf("array<long>")
    def costs(symbols: pd.Series) -> pd.Series:
        return symbols.map(part_costs)

    # A few numbers for each part of a conversation that a batch may have cut.
    states = (parts.filter("NOT whole").select("conv_id", "part", costs("symbols").alias("costs")).groupBy("conv_id")
              .applyInPandas(connect_parts, "part long, first_state int, last_state int, closes boolean"))
    edits = T.StructType([
        rows.schema["conv_id"], T.StructField("place", T.LongType()), T.StructField("edit", T.StringType()), rows.schema["turn"],
        *[T.StructField(c, T.StringType()) for c in ("fault", "given_role", "role", "text")]])

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            conv, part, symbols, turns, first, last, closes = batch.columns
            rows, owners, places, letters, roles = [], [], [], [], []
            starts = turns.offsets.to_numpy() - turns.offsets[0].as_py()
            for i, (at, own, state, end, close) in enumerate(zip(*(c.to_pylist() for c in (part, symbols, first, last, closes)))):
                chosen, end, _ = cheapest_edits(own, state or 0, _END if end is None else _only(end))
                chosen += _CLOSING[end] if close is not False else ""
                for place, (letter, turn, role) in enumerate(_applied(chosen, own, state or 0), at):
                    rows.append(None if turn is None else int(starts[i]) + turn)
                    owners.append(i), places.append(place), letters.append(letter), roles.append(role)
            given_turns = turns.flatten().take(pa.array(rows, pa.int64()))
            turn, role, text, fault = (pc.struct_field(given_turns, n) for n in given.names)
            kept = pc.equal(pa.array(letters, pa.string()), "K")
            yield pa.RecordBatch.from_arrays(
                [conv.take(pa.array(owners, pa.int64())), pa.array(places, pa.int64()), pa.array(letters, pa.string()), turn, fault,
                 role, pc.if_else(kept, role, pa.array(roles, pa.string())), text], names=edits.names)

    routed = parts.join(sent_if_small(states, "part-states"), "part", "left")
    return routed.select("conv_id", "part", "symbols", "given", "first_state", "last_state", "closes").mapInArrow(edit, edits)


def repair_digests(edits: DataFrame) -> DataFrame:
    """What :func:`repair_conversations` found and did, for each conversation.

    Returns conv_id; gaps (numbers missing between the first and the last turn); blank,
    duplicate and truncated turns; illegal (pairs of neighbours that no repaired conversation
    has); cost; audit (the letters of the edits); and repaired_sha256 of the lines
    ``role:text`` of the repaired conversation. Each conversation is read in order and never
    held whole.
    """
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    schema = T.StructType([edits.schema["conv_id"], *[T.StructField(n, T.LongType()) for n in names[1:7]],
                           *[T.StructField(n, T.StringType()) for n in names[7:]]])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one: _Digest | None = None
        for batch in batches:
            done = []
            for conv, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if one is None or one.conv != conv:
                    done += [one.row()] if one else []
                    one = _Digest(conv)
                one.add(*row)
            if done:
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in done], to_arrow_schema(schema))
        if one:
            yield pa.RecordBatch.from_pylist([dict(zip(names, one.row()))], to_arrow_schema(schema))

    return (edits.select("conv_id", "place", "edit", "turn", "fault", "given_role", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "place").drop("place").mapInArrow(digest, schema))


class _Digest:
    """The running digest of one conversation."""

    def __init__(self, conv: object):
        self.conv = conv
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal = self.cost = self.n_turns = 0
        self.first = self.last = self.role = None
        self.letters: list[str] = []
        self.sha, self.separator = hashlib.sha256(), b""

    def add(self, edit: str, turn: int | None, fault: str | None, given_role: str | None, role: str | None, text: str | None) -> None:
        self.letters.append(edit)
        self.cost += {"D": DELETE, "R": REROLE, "I": INSERT}.get(edit, 0) + TRUNCATED * (edit != "D" and fault == "truncated")
        if edit != "I":
            if fault:
                self.faults[fault] += 1
            if self.role is not None and self.role + given_role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.role = given_role[:1]
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.n_turns = turn, self.n_turns + 1
        if edit != "D":
            self.sha.update(self.separator + f"{role}:{text or ''}".encode("utf-8", "replace"))
            self.separator = b"\n"

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.n_turns if self.n_turns else 0
        return (self.conv, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.letters), self.sha.hexdigest())
