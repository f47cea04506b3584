"""A training mix that takes each source's text in proportion to a target weight."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.llm.shared import with_running_total
from emporium.session import saved

# Weights of the sources in the order of their names, repeating.
WEIGHTS = (1, 2, 3)
# How often the mix may take any text.
MOST_REPEATS = 3
# Words in a block; fewer where a source's target would not fill TARGET_BLOCKS of them.
BLOCK_WORDS = 64
TARGET_BLOCKS = 8
SHARD_BLOCKS = 16_384
# Places of the mix that one task works out.
TASK_SLOTS = 50_000
# Parts of a source whose sizes are summed up on their own.
SUM_PARTS = 1024
ROUNDS = 12

_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_REPEATS) -> DataFrame:
    """How many words the mix takes from each source.

    ``sizes`` has source and source_size. Sources in the order of their code points,
    NULL last, take the weights in turn, and share as many words as all have. None gives
    more than ``most`` times its size; what it can't give, the others share by weight.
    Sorted by size over weight, the sources that reach this limit come first, so running
    sums find them. Adds source_no (from 0) and target; one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    numbered = sizes.withColumn("source_no", F.row_number().over(by_name) - 1)
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("source_no") % len(weights))
    by_limit = Window.orderBy(F.col("source_size") / F.col("weight"), "source_no")
    before, rest = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    level = left / F.sum("weight").over(rest)
    # The words per weight, were this source and all after it to share what is left; the
    # first that stays below its limit sets it for all that follow.
    return (numbered.withColumn("weight", weight).withColumn("level", level)
            .withColumn("open", F.col("level") * F.col("weight") <= most * F.col("source_size"))
            .withColumn("level", F.first(F.when(F.col("open"), F.col("level")), ignorenulls=True).over(
                by_limit.rowsBetween(Window.unboundedPreceding, 0)))
            .select("source", "source_size", "source_no", F.coalesce(
                F.least(F.col("level") * F.col("weight"), most * F.col("source_size")),
                F.lit(most) * F.col("source_size")).cast("double").alias("target")))


def shuffled(index: Column, size: Column, key: Column, back: bool = False) -> Column:
    """The place of ``index`` in a pseudorandom order of 0 .. size - 1, one for each key.

    With ``back``, the index that has this place: the same swaps in reverse.

    Every round pairs the indexes up and swaps a pair or not, by a hash of its larger
    member, so no two indexes ever meet, whatever the size is.
    """
    def swap(x: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, turn), size) - x, size)
        return F.when(F.xxhash64(key, turn, F.greatest(x, partner)).bitwiseAND(1) == 1, partner).otherwise(x)

    turns = reversed(range(ROUNDS)) if back else range(ROUNDS)
    return F.aggregate(F.array(*[F.lit(i) for i in turns]), index.cast("long"), swap)


def block_words(size: Column, target: Column) -> Column:
    """How many words each block of a source has; the last may have fewer.

    Small sources have smaller blocks, of about the same size, so that whole blocks come
    near their targets too. A source that gives all it may is met by any, and keeps large ones.
    """
    most = F.when(target >= MOST_REPEATS * size, BLOCK_WORDS).otherwise(
        F.least(F.lit(BLOCK_WORDS), F.ceil(target / TARGET_BLOCKS)))
    return F.ceil(size / F.ceil(size / most)).cast("int")


def _slot_counts(sources: DataFrame) -> DataFrame:
    """For each source its blocks, its slots in the mix, the slots before them, and all slots.

    Slots are counted by the words that a source's blocks hold on average, and none that has
    words goes without.
    """
    in_order = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    return (sources.filter("source_size > 0")
            .withColumn("blocks", F.ceil(F.col("source_size") / block_words(F.col("source_size"), F.col("target"))))
            .withColumn("slots", F.greatest(F.lit(1), F.least(
                F.round(F.col("target") * F.col("blocks") / F.col("source_size")).cast("long"), MOST_REPEATS * F.col("blocks"))))
            .withColumn("first", F.coalesce(F.sum("slots").over(in_order), F.lit(0)))
            .withColumn("all", F.sum("slots").over(Window.partitionBy())))


def mix_plan(sources: DataFrame) -> DataFrame:
    """Which block of which source stands where in the mix.

    ``sources`` comes from :func:`source_targets`. Every source fills as many blocks of
    the mix as come nearest to its target. A pseudorandom order of all of them deals them
    out to shards, which gives each shard multinomial counts of the sources, drawn
    so that their sums over all shards are met. The blocks that a source gives are taken
    through pseudorandom orders of its own, a new one for each time it has given all.

    Returns shard, slot (place in the shard), source_no and block. The same sources give
    the same plan. It grows with the sizes of the sources, while Spark takes it for as small
    as ``sources``: join it with a merge hint, or it is broadcast.
    """
    counted = _slot_counts(sources)
    tasks = -(-(counted.agg(F.sum("slots")).first()[0] or 1) // TASK_SLOTS)
    step = 4096
    slots = (counted.withColumn("from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1, F.lit(step).cast("long"))))
             .repartition(tasks, "source_no", "from")
             .withColumn("i", F.explode(F.sequence("from", F.least(F.col("from") + step, F.col("slots")) - 1))))
    place = shuffled(F.col("first") + F.col("i"), F.col("all"), F.lit(-1))
    turn = F.floor(F.col("i") / F.col("blocks"))
    return (slots.withColumn("place", place)
            .select(F.floor(F.col("place") / SHARD_BLOCKS).alias("shard"), (F.col("place") % SHARD_BLOCKS).alias("slot"),
                    "source_no", shuffled(F.col("i") % F.col("blocks"), F.col("blocks"),
                                          F.xxhash64("source_no", turn)).alias("block")))


def packed(docs: DataFrame, weights: Sequence[float] = WEIGHTS) -> tuple[DataFrame, DataFrame]:
    """The documents with their places in the blocks of their sources, and the sources.

    ``docs`` has size and the columns source and doc_id. The words of a source stand in
    one row, in an order that depends on doc_id only; ``start`` counts those before a
    document. Returns the documents with source_no, start, source_size and target.
    """
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = saved(source_targets(sizes, weights), "sources")
    named = (docs.join(sources.withColumnRenamed("source", "its_source"), F.col("source").eqNullSafe(F.col("its_source")))
             .drop("its_source"))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(SUM_PARTS))
    return with_running_total(named, "start", "size", ["source_no"], part, ["doc_id", "size"]), sources


def words_taken(docs: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """How many words the mix takes from each document.

    ``docs`` has doc_id, source and text; words are what blanks (ASCII) separate, none in
    a NULL text. Returns doc_id, size, source_size, target and taken, repeats counted;
    rows with the same doc_id, source and size are told apart by their place.
    """
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long").alias("size"))
    placed, sources = packed(saved(sized, "document-sizes"), weights)
    uses = mix_plan(sources).groupBy("source_no", "block").agg(F.count("*").alias("uses"))
    width = block_words(F.col("source_size"), F.col("target"))
    first, last = F.floor(F.col("start") / width), F.floor((F.col("start") + F.col("size") - 1) / width)
    inside = (F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * width)
              - F.greatest("start", F.col("block") * width))
    own = ["doc_id", "size", "source_size", "target"]
    taken = (placed.filter("size > 0").withColumn("block", F.explode(F.sequence(first, last)))
             .join(uses.hint("merge"), ["source_no", "block"], "left")
             .groupBy(*own, "source_no", "start").agg(F.sum(inside * F.coalesce("uses", F.lit(0))).alias("taken")))
    return taken.select(*own, "taken").unionByName(
        placed.filter("size = 0").select(*own, F.lit(0).cast("long").alias("taken")))


def mixed_texts(docs: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """The mix itself: the stretches of documents that its blocks hold, in the columns of ``docs``.

    A document gives a row for each of its stretches that the mix takes, as often as it
    takes it; blanks between words stay. Rows are sorted within their shards, one shard
    to a task. Texts without words are in no block. n_chars, where there is such a
    column, follows the text.
    """
    record = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("record")
    sized = docs.select("doc_id", "source", "text", record,
                        F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long").alias("size"))
    placed, sources = packed(sized, weights)
    # Words before the document in its first block are stood in for, so that every
    # stretch of the pattern ends where a block does.
    width = block_words(F.col("source_size"), F.col("target"))
    skipped = (F.col("start") % width).cast("int")
    blank = r"[\x20\x09-\x0D]"
    pattern = F.concat(F.lit(rf"{blank}*+(?:{_WORD}+{blank}*+){{1,"), width, F.lit("}+"))
    stretches = F.regexp_extract_all(F.concat(F.repeat(F.lit("x "), skipped), "text"), pattern, F.lit(0))
    counts = ["blocks", "slots", "first", "all"]
    pieces = (placed.filter("size > 0").withColumn("width", width).withColumn("skipped", skipped)
              .join(_slot_counts(sources).select("source_no", *counts), "source_no")
              .select("record", "source_no", *counts, "start", "width", "skipped", F.posexplode(stretches).alias("n", "text"))
              .select("record", "source_no", *counts, "start", (F.floor(F.col("start") / F.col("width")) + F.col("n")).alias("block"),
                      F.when(F.col("n") == 0, F.substring("text", 2 * F.col("skipped") + 1, F.length("text")))
                      .otherwise(F.col("text")).alias("text")))
    # The plan's orders, followed back from a block to its slots, so that texts need no join with it.
    last_turn = F.floor((F.col("slots") - 1) / F.col("blocks"))
    slot = F.col("turn") * F.col("blocks") + shuffled(
        F.col("block"), F.col("blocks"), F.xxhash64("source_no", "turn"), back=True)
    dealt = (pieces.withColumn("turn", F.explode(F.sequence(F.lit(0).cast("long"), last_turn)))
             .withColumn("i", slot).filter("i < slots")
             .withColumn("place", shuffled(F.col("first") + F.col("i"), F.col("all"), F.lit(-1)))
             .select("record", "text", "start", F.floor(F.col("place") / SHARD_BLOCKS).alias("shard"),
                     (F.col("place") % SHARD_BLOCKS).alias("slot")))
    values = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        values["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return (dealt.repartition("shard").sortWithinPartitions("shard", "slot", "start")
            .select(*[values.get(c, F.col("record").getField(c)).alias(c) for c in docs.columns]))


def run_mixing(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of the documents under ``root`` takes from each of them."""
    return words_taken(spark.read.parquet(f"{root}/documents.parquet"))
