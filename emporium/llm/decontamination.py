"""Removal of benchmark passages from training text.

The words of the benchmark items form a suffix automaton; the words of a document
stream through it and, at each word, it knows the longest run of words ending there
that some item contains. A run as long as a window is a leak.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.llm.shared import file_system, folded_bytes, folded_words
from emporium.session import scratch_dir

WINDOW = 10
# Words of benchmark text in one automaton (about 80 MB). More text makes more
# automata, which each batch of documents passes one after another; a Python process keeps a few.
AUTOMATON_WORDS = 100_000
PIECE_WORDS = 5_000


class WindowAutomaton:
    """A suffix automaton of several word lists that also knows their windows.

    ``follow[s]`` maps a word to the next state, ``shorter[s]`` is the state of the
    longest suffix with other continuations, ``longest[s]`` the length of the
    longest run of words that ends in state s.
    """

    def __init__(self, items: list[tuple[str, list[bytes], bool]], window: int):
        """``items``: id, words, and whether these words are a whole item."""
        self.follow: list[dict[int, int]] = [{}]
        self.shorter, self.longest = [-1], [0]
        self.words: dict[bytes, int] = {}
        coded = [(item, [self.words.setdefault(w, len(self.words)) for w in words], whole)
                 for item, words, whole in items]
        for _, codes, _ in coded:
            state = 0
            for code in codes:
                state = self._append(state, code)
        # Windows by the state in which they end: length -> ids of the items.
        self.windows: dict[int, dict[int, set[str]]] = defaultdict(lambda: defaultdict(set))
        self.least = window
        for item, codes, whole in coded:
            length = min(window, len(codes)) if whole else window
            self.least = min(self.least, length)
            state = 0
            for i, code in enumerate(codes, 1):
                state = self.follow[state][code]
                if i >= length:
                    end = state
                    while self.longest[self.shorter[end]] >= length:
                        end = self.shorter[end]
                    self.windows[end][length].add(item)
        # For each state, itself or the nearest shorter suffix in which a window ends.
        self.ending = [0] * len(self.longest)
        for s in sorted(range(1, len(self.longest)), key=self.longest.__getitem__):
            self.ending[s] = s if s in self.windows else self.ending[self.shorter[s]]

    def _state(self, length: int, follow: dict[int, int], shorter: int) -> int:
        self.longest.append(length)
        self.follow.append(follow)
        self.shorter.append(shorter)
        return len(self.longest) - 1

    def _own_state(self, s: int, code: int) -> int:
        """The state after ``code`` from s whose longest run is that of s and the code."""
        old = self.follow[s][code]
        if self.longest[old] == self.longest[s] + 1:
            return old
        new = self._state(self.longest[s] + 1, dict(self.follow[old]), self.shorter[old])
        self.shorter[old] = new
        while s >= 0 and self.follow[s].get(code) == old:
            self.follow[s][code] = new
            s = self.shorter[s]
        return new

    def _append(self, s: int, code: int) -> int:
        if code in self.follow[s]:
            return self._own_state(s, code)
        new = self._state(self.longest[s] + 1, {}, 0)
        while s >= 0 and code not in self.follow[s]:
            self.follow[s][code] = new
            s = self.shorter[s]
        if s >= 0:
            self.shorter[new] = self._own_state(s, code)
        return new

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int, set[str]]]:
        """(first word, word after the last, item ids) of every window in ``words``.

        Only runs of known words that could hold a window enter the automaton.
        """
        codes = np.fromiter(map(self.words.get, words, repeat(-1)), np.int32, len(words))
        breaks = np.concatenate([[-1], np.flatnonzero(codes < 0), [len(codes)]])
        for i in np.flatnonzero(np.diff(breaks) > self.least):
            state = length = 0
            first = int(breaks[i]) + 1
            for at, code in enumerate(codes[first:breaks[i + 1]].tolist(), first + 1):
                while state and code not in self.follow[state]:
                    state = self.shorter[state]
                    length = self.longest[state]
                state = self.follow[state][code]
                length += 1
                end = self.ending[state]
                while end:
                    for size, items in self.windows[end].items():
                        if size <= length:
                            yield at - size, at, items
                    end = self.ending[self.shorter[end]]


@lru_cache(maxsize=4)
def _automaton(folder: str, part: int, window: int) -> WindowAutomaton:
    system, path = file_system(folder)
    rows = ds.dataset(f"{path}/part={part}", filesystem=system, format="parquet").to_table().to_pylist()
    return WindowAutomaton([(r["item"], r["words"].split(), r["whole"]) for r in rows], window)


def _stored_windows(benchmark: DataFrame, window: int) -> tuple[str, int]:
    """The benchmark's words in a shared folder, in parts of bounded size; how many parts."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = folded_words(text)
                # Pieces overlap by one word less than a window, so each window is in one.
                for at in range(0, max(len(words) - window + 1, min(1, len(words))), PIECE_WORDS):
                    piece = words[at:at + PIECE_WORDS + window - 1]
                    rows.append((item, b" ".join(piece), len(piece) == len(words), len(piece)))
            columns = zip(*rows) if rows else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), t) for c, t in zip(columns, (pa.string(), pa.binary(), pa.bool_(), pa.int64()))],
                names=["item", "words", "whole", "n"])

    pieces = (benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text")
              .mapInArrow(cut, "item string, words binary, whole boolean, n long"))
    parts = -(-(pieces.agg(F.sum("n")).first()[0] or 0) // AUTOMATON_WORDS)
    folder = scratch_dir(benchmark.sparkSession, "benchmark-words")
    if parts:
        (pieces.withColumn("part", F.pmod(F.xxhash64("item", "words"), F.lit(parts)))
         .repartition("part").write.partitionBy("part").parquet(folder))
    return folder, parts


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if merged and first <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(last, merged[-1][1])
        else:
            merged.append((first, last))
    return merged


def _without(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without these spans of words; what stands between words stays."""
    places = [m.span() for m in re.finditer(rb"[^ ]+", folded_bytes(text))]
    raw, kept, at = text.encode("utf-8", "replace"), [], 0
    for first, last in spans:
        kept.append(raw[at:places[first][0]])
        at = places[last - 1][1]
    return b"".join([*kept, raw[at:]]).decode()


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Marks the words of each document that lie in a passage of the benchmark.

    ``benchmark`` has item_id and text. Words are runs of letters, digits and
    non-ASCII characters, ASCII letters in lower case. A passage is ``window``
    words in a row of one item, or all words of a shorter item; items without words
    have none. An item without an id counts under the empty id.

    Returns the columns of ``docs`` and n_words, n_hit (words inside passages),
    leaked_items (ids of the items, sorted as text) and clean_text: the text without
    those words, NULL where nothing was found. Columns of these names in ``docs``
    are replaced. A NULL text has no words.
    """
    added = T.StructType([
        T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
        T.StructField("leaked_items", T.ArrayType(T.StringType())), T.StructField("clean_text", T.StringType())])
    docs = docs.drop(*added.names)
    folder, parts = _stored_windows(benchmark, window)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.names.index("text")).to_pylist()
            words = [folded_words(text) for text in texts]
            spans: list[list[tuple[int, int]]] = [[] for _ in texts]
            items: list[set[str]] = [set() for _ in texts]
            for part in range(parts):
                automaton = _automaton(folder, part, window)
                for i, own in enumerate(words):
                    for first, last, leaked in automaton.matches(own):
                        spans[i].append((first, last))
                        items[i] |= leaked
            spans = [_merged(s) for s in spans]
            columns = [
                pa.array([len(w) for w in words], pa.int64()),
                pa.array([sum(b - a for a, b in s) for s in spans], pa.int64()),
                pa.array([sorted(i) for i in items], pa.list_(pa.string())),
                pa.array([_without(t, s) if s else None for t, s in zip(texts, spans)], pa.string())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, *added.names])

    return docs.mapInArrow(scan, T.StructType([*docs.schema.fields, *added.fields]))


def remove_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                 max_coverage: float = 0.5) -> DataFrame:
    """``docs`` without benchmark passages, in the same columns.

    Passages are cut out of the texts; a document of which more than
    ``max_coverage`` of the words are in passages is dropped whole. Others are
    returned as they are. n_chars, where there is such a column, follows the text.
    """
    found = find_leaks(docs, benchmark, window).filter(F.col("n_hit") <= max_coverage * F.col("n_words"))
    changed = F.col("clean_text").isNotNull()
    values = {"text": F.coalesce("clean_text", "text")}
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        values["n_chars"] = F.when(changed, F.length("clean_text").cast(kind)).otherwise(F.col("n_chars"))
    return found.select(*[values.get(c, F.col(f"`{c}`")).alias(c) for c in docs.columns])


def run_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Which documents under ``root`` hold passages of the benchmark, and how much of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return find_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet")).select(
        "doc_id", "n_words", "n_hit", F.size("leaked_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaked_items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
