"""Token ids as flat files of unsigned integers, read back by memory mapping.

A folder written here holds, for each shard (one per Spark partition):

* ``ids-<shard>.bin``: the ids of its documents one after another, as little-endian
  unsigned integers of 2 bytes (4 where the vocabulary has more than 65,536 ids);
* ``offsets-<shard>.bin``: where each document starts in it, and last where the
  final one ends, as little-endian unsigned 64-bit integers;

and two Parquet tables: ``documents`` (doc_id, shard, slot: its place in the shard)
and ``shards`` (shard, n_tokens, base: the ids in all shards before it).
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.llm.shared import file_system

# Pieces of text whose ids each Python process remembers; 85 MB in all.
REMEMBERED_PIECES = 400_000
# Texts that are encoded together.
GROUP_TEXTS = 2_000
# The special token by which the tokenizer's own vocabulary ends a document.
END_OF_TEXT = "<|endoftext|>"

# Places where a byte-level tokenizer always starts a new word: before a blank that a
# visible character follows, after a run of letters, and on both sides of a line break
# that a letter follows: of several blanks before a letter, the last is a word of its own.
# Texts are cut there, and each distinct piece is encoded once.
_CUTS = ((r"( [^\s\x0b\x1c-\x1f\x{85}\pZ])", r"%s\1"), (r"(\pL)([^\pL\x20%s])", r"\1%s\2"), (r"%s?\n(\pL)", "%s\n%s\\1"))


class _Remembered(dict):
    """Maps a piece of text to its ids, which are worked out when first asked for."""

    def __init__(self, ids_of: Callable[[str], bytes]):
        super().__init__()
        self.ids_of = ids_of

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        ids = self[piece] = self.ids_of(piece)
        return ids


def token_id(tokenizer_file: str, token: str) -> int:
    """The id of a token of the vocabulary, such as :data:`END_OF_TEXT`."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file).token_to_id(token)


@lru_cache(maxsize=2)
def text_encoder(tokenizer_file: str, special_names: bool = True) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """A function from texts to their ids in one array, and where each text's begin and end.

    The ids are those of the tokenizers library for each whole text without added
    special tokens. A text may hold the name of a special token, such as ``<|endoftext|>``:
    the library's default reads it as that token; without ``special_names`` it is plain text,
    so that no text can give the token's id.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = not special_names
    names = [t.content for t in tokenizer.get_added_tokens_decoder().values()] if special_names else []
    kind = np.dtype("<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
    splitter, model = tokenizer.pre_tokenizer, tokenizer.model

    def joined(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // kind.itemsize
        return np.frombuffer(b"".join(parts), kind), np.concatenate([[0], sizes.cumsum()])

    def one_by_one(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return joined([np.array(tokenizer.encode(t, add_special_tokens=False).ids, kind).tobytes()
                       for t in texts.to_pylist()])

    if (tokenizer.normalizer is not None or not isinstance(splitter, pre_tokenizers.ByteLevel)
            or splitter.add_prefix_space):
        return one_by_one

    def piece_ids(piece: str) -> bytes:
        word = piece.removeprefix(" ")
        # Plain letters stand for themselves in a byte-level vocabulary, and Ġ for the blank.
        words = ([piece.replace(" ", "Ġ")] if word.isascii() and word.isalpha()
                 else [w for w, _ in splitter.pre_tokenize_str(piece)])
        return np.array([t.id for w in words for t in model.tokenize(w)], kind).tobytes()

    pieces = _Remembered(piece_ids)

    def by_piece(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        unused = (chr(c) for c in chain(range(9), range(0xE000, 0xF900)))
        mark = next(m for m in unused if not pc.any(pc.match_substring(texts, m)).as_py())
        for place, marked in _CUTS:
            texts = pc.replace_substring_regex(texts, place.replace("%s", mark), marked.replace("%s", mark))
        cut = pc.split_pattern(texts, mark)
        coded = cut.flatten().dictionary_encode()
        ids, bounds = joined([pieces[p] for p in coded.dictionary.to_pylist()])
        code = coded.indices.to_numpy()
        sizes = np.diff(bounds)[code]
        ends = np.concatenate([[0], sizes.cumsum()])
        # Each piece's ids, in the order in which the texts have the pieces.
        flat = ids[np.repeat(bounds[:-1][code] - ends[:-1], sizes) + np.arange(ends[-1])]
        return flat, ends[cut.offsets.to_numpy() - cut.offsets[0].as_py()]

    def apart(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Texts that name a special token are encoded whole."""
        named = np.zeros(len(texts), bool)
        for name in names:
            named |= pc.match_substring(texts, name).to_numpy(zero_copy_only=False)
        if not named.any():
            return by_piece(texts)
        parts: list[bytes] = [b""] * len(texts)
        for which, encode in ((named, one_by_one), (~named, by_piece)):
            if which.any():
                ids, ends = encode(texts.filter(pa.array(which)))
                for i, a, b in zip(np.flatnonzero(which), ends, ends[1:]):
                    parts[i] = ids[a:b].tobytes()
        return joined(parts)

    return apart


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0,
                      ordered: bool = True, special_names: bool = True) -> None:
    """Encode ``docs`` (doc_id, text; other columns are not read) into ``folder``.

    Each document is its text's ids, as :func:`text_encoder` gives them, then ``end_id``. The
    offsets tell documents apart whatever this id is; files that are to be read without them
    need one that no text gives, that of :data:`END_OF_TEXT` without ``special_names``. With ``ordered``, shards
    and the documents in them ascend by doc_id (NULL first; equal ids by text);
    without, documents stay where they are read, and nothing is shuffled. A NULL
    text counts as empty. No documents give no shards. ``folder`` is an address
    that all executors can write to; a task that runs again replaces its files
    by the same ones.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    if ordered:
        rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    schema = T.StructType([rows.schema["doc_id"], T.StructField("shard", T.IntegerType()),
                           T.StructField("slot", T.LongType()), T.StructField("n_tokens", T.LongType())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        shard = context.partitionId()
        encode = text_encoder(tokenizer_file, special_names)
        system, path = file_system(folder)
        system.create_dir(path, recursive=True)
        draft = f"{path}/_{shard}-{context.taskAttemptId()}"
        sizes: list[np.ndarray] = []
        slot = 0
        with system.open_output_stream(f"{draft}.ids") as out:
            for whole in batches:
                for at in range(0, whole.num_rows, GROUP_TEXTS):
                    batch = whole.slice(at, GROUP_TEXTS)
                    ids, bounds = encode(batch.column(1))
                    out.write(np.insert(ids, bounds[1:], end_id).tobytes())
                    sizes.append(np.diff(bounds) + 1)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0), pa.array(np.full(batch.num_rows, shard, np.int32)),
                         pa.array(np.arange(slot, slot + batch.num_rows)), pa.array(sizes[-1])], names=schema.names)
                    slot += batch.num_rows
        with system.open_output_stream(f"{draft}.offsets") as out:
            out.write(np.concatenate([[0], *sizes]).cumsum().astype("<u8").tobytes())
        system.move(f"{draft}.ids", f"{path}/ids-{shard:06d}.bin")
        system.move(f"{draft}.offsets", f"{path}/offsets-{shard:06d}.bin")

    rows.mapInArrow(write, schema).write.parquet(f"{folder}/documents")
    # One row per shard, however many documents there are.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    (docs.sparkSession.read.parquet(f"{folder}/documents")
     .groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
     .withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
     .write.parquet(f"{folder}/shards"))


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """The documents of a folder, read from its memory-mapped files.

    Returns doc_id, start (ids of all documents before it), n_tokens (with the
    end id) and, if asked for, ids (little-endian unsigned 32-bit integers).
    """
    documents = spark.read.parquet(f"{folder}/documents").select("doc_id", "shard", "slot")
    bases = spark.read.parquet(f"{folder}/shards").select("shard", "base")
    placed = documents.join(bases, "shard").select("doc_id", "shard", "slot", "base")
    schema = T.StructType([placed.schema["doc_id"], T.StructField("start", T.LongType()),
                           T.StructField("n_tokens", T.LongType()),
                           *[T.StructField("ids", T.BinaryType())] * with_ids])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = file_system(folder)
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                shards, slots, bases = (batch.column(i).to_numpy() for i in (1, 2, 3))
                starts, ends = np.zeros((2, batch.num_rows), np.int64)
                ids: list[bytes] = [b""] * batch.num_rows
                for shard in np.unique(shards):
                    mine = np.flatnonzero(shards == shard)
                    low, high = int(slots[mine].min()), int(slots[mine].max())
                    with system.open_input_file(f"{path}/offsets-{shard:06d}.bin") as file:
                        offsets = np.frombuffer(file.read_at(8 * (high - low + 2), 8 * low), "<u8").astype(np.int64)
                        total = int(np.frombuffer(file.read_at(8, file.size() - 8), "<u8")[0])
                    starts[mine], ends[mine] = offsets[slots[mine] - low], offsets[slots[mine] - low + 1]
                    if with_ids:
                        with system.open_input_file(f"{path}/ids-{shard:06d}.bin") as file:
                            size = file.size() // total
                            for i in mine:
                                part = file.read_at(int(size * (ends[i] - starts[i])), int(size * starts[i]))
                                ids[i] = np.frombuffer(part, f"<u{size}").astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(starts + bases), pa.array(ends - starts),
                     *[pa.array(ids, pa.binary())] * with_ids], names=schema.names)

    return placed.mapInArrow(read, schema)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of a folder: doc_id, start, n_tokens and the CRC-32 of its ids."""
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def run_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document under ``root`` into token files, and check them by reading back."""
    from emporium.session import scratch_dir

    folder = scratch_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{root}/documents.parquet"), folder,
                      os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_digests(spark, folder)
