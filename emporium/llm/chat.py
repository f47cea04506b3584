r"""Conversations formatted as training windows, with a mask for the text to learn.

A turn is written as::

    <turn assistant>
    its text</turn>

``<turn`` and ``</turn`` inside a text get a backslash after the ``<`` (and one more
where there are some already), so a text can never open or close a turn and is read
back unchanged. Roles are percent-encoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.shared import with_running_total

BUDGET = 2048
HISTORY = 256
# Turns of a conversation that are summed up in one task.
BLOCK_TURNS = 256
# Tokens that a turn's marks take.
MARKS = 8


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)(/?turn)", r"<\\$1$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)(/?turn)", "<$1$2")


def format_chats(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Cuts conversations into windows of whole turns within a budget of tokens.

    ``turns`` has conv_id, turn, role and text; rows of a conversation are ordered by
    turn (NULL first), then role and text. A NULL role or text counts as empty. Tokens
    are estimated as a quarter of the UTF-8 bytes, and 8 for the marks.

    Every turn is new in one window. Prefix sums of the tokens choose which: a
    conversation is cut at equal distances, and a turn goes to the part in which it
    starts, unless it is too long to end within the budget; then it has a window of its
    own, which alone may exceed the budget. Later windows repeat the opening system
    turn, and before the new turns those that start within the last ``history``
    tokens. With a system turn of over half the budget, windows grow to twice its length,
    so that repeats never outweigh the new text.

    Returns a row for each window: conv_id, window (ascending, with gaps), n_turns,
    n_repeated (turns at its start that earlier windows have), text, and
    loss_spans: start (from 0) and length, in characters of ``text``, of each new
    assistant text.
    """
    rows = turns.select(F.struct("conv_id").alias("conv"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "tokens", F.ceil(F.octet_length("text") / 4) + MARKS)
    block = F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-(1 << 60)))
    placed = with_running_total(rows, "start", "tokens", ["conv"], block, ["turn", "role", "text"])
    opening = (F.col("start") == 0) & (F.col("role") == "system")
    system = placed.filter(opening).select("conv", F.col("text").alias("system"), F.col("tokens").alias("system_tokens"))

    own = F.coalesce("system_tokens", F.lit(0))
    room = F.greatest(F.lit(budget - history) - own, own, F.lit(4))
    part = F.floor(F.col("start") / F.col("stride"))
    fits = ((F.col("tokens") <= F.col("room") - F.col("stride"))
            | (part == F.floor((F.col("start") + F.col("tokens") - 1) / F.col("stride"))))
    new = (placed.join(system.select("conv", "system_tokens"), "conv", "left")
           .withColumn("room", room).withColumn("stride", F.ceil(F.col("room") * 3 / 4))
           .select("conv", F.when(fits, 2 * part).otherwise(2 * part + 1).alias("window"), "start", "role", "text",
                   F.lit(True).alias("new")))

    firsts = new.groupBy("conv", "window").agg(F.min("start").alias("first"))
    slot = F.floor(F.col("start") / history)
    recent = (new.filter(~opening).select("conv", "start", "role", "text", F.explode(F.array(slot, slot + 1)).alias("slot"))
              .join(firsts.withColumn("slot", F.floor(F.col("first") / history)), ["conv", "slot"])
              .filter((F.col("first") > F.col("start")) & (F.col("first") - F.col("start") <= history)))
    retained = firsts.filter("first > 0").join(system, "conv").select(
        "conv", "window", F.lit(0).alias("start"), F.lit("system").alias("role"), F.col("system").alias("text"))
    repeated = recent.select("conv", "window", "start", "role", "text").unionByName(retained)

    in_window = Window.partitionBy("conv", "window").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    marked = (new.unionByName(repeated.withColumn("new", F.lit(False)))
              .withColumn("head", F.concat(F.lit("<turn "), F.url_encode("role"), F.lit(">\n")))
              .withColumn("body", escaped(F.col("text")))
              .withColumn("written", F.concat("head", "body", F.lit("</turn>\n")))
              .withColumn("at", F.coalesce(F.sum(F.length("written")).over(in_window), F.lit(0)) + F.length("head")))
    learned = F.when(F.col("new") & (F.col("role") == "assistant"),
                     F.struct(F.col("at").alias("start"), F.length("body").alias("length")))
    return (marked.groupBy("conv", "window")
            .agg(F.count("*").alias("n_turns"), F.count_if(~F.col("new")).alias("n_repeated"),
                 F.sort_array(F.collect_list(F.struct("start", "written"))).alias("turns"),
                 F.sort_array(F.collect_list(learned)).alias("loss_spans"))
            .select("conv.conv_id", "window", "n_turns", "n_repeated",
                    F.array_join("turns.written", "").alias("text"), "loss_spans"))


def new_turns(windows: DataFrame) -> Column:
    """From a window's text, its new turns as an array of (role, text)."""
    written = F.slice(F.split(windows["text"], "</turn>\n"), windows["n_repeated"].cast("int") + 1,
                      (windows["n_turns"] - windows["n_repeated"]).cast("int"))

    def read(turn: Column) -> Column:
        head = F.substring_index(turn, ">\n", 1)
        return F.struct(F.url_decode(F.substring(head, 7, 1 << 30)).alias("role"),
                        unescaped(F.substring(turn, F.length(head) + 3, F.length(turn))).alias("text"))

    return F.transform(written, read)


def chat_digests(windows: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from the windows.

    Per conv_id: n_turns, turns_sha256 (of role, line break, text, line break for
    each turn), loss_chars and loss_sha256 (of all text to learn) and formatted_chars.
    """
    turns = F.transform(new_turns(windows), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.transform("loss_spans", lambda s: unescaped(F.substring(windows["text"], s["start"] + 1, s["length"])))
    parts = windows.select(
        "conv_id", F.length("text").alias("chars"), (F.col("n_turns") - F.col("n_repeated")).alias("n"),
        F.struct("window", F.array_join(turns, "").alias("turns"), F.array_join(learned, "").alias("learned")).alias("part"))
    return (parts.groupBy("conv_id")
            .agg(F.sum("n").alias("n_turns"), F.sort_array(F.collect_list("part")).alias("parts"),
                 F.sum("chars").alias("formatted_chars"))
            .select("conv_id", "n_turns", F.sha2(F.array_join("parts.turns", ""), 256).alias("turns_sha256"),
                    F.length(F.array_join("parts.learned", "")).cast("long").alias("loss_chars"),
                    F.sha2(F.array_join("parts.learned", ""), 256).alias("loss_sha256"), "formatted_chars"))
