"""Conversations as training text: windows of whole turns within a budget.

Running totals of turn tokens cut a conversation into spans of whole turns.
Each window opens with the conversation's system turn and a limited stretch of
the turns before it, then brings its new turns. Only new assistant turns are
training targets; the loss mask leaves out whatever a window repeats.

A turn is written ``### role: text</turn>`` and a line end. Texts that contain
these marks are escaped, so a window can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "### ", "</turn>"
# What texts and roles may not contain, and what stands for it. The backslash
# comes first, so that every backslash in an escaped text begins an escape.
ESCAPES = (("\\", "\\b"), ("###", "\\h"), (CLOSE, "\\t"), (": ", "\\c"))
OPENING, HISTORY, NEW = 0, 1, 2


def escape(text: Column) -> Column:
    for plain, escaped in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    for plain, escaped in reversed(ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def turn_tokens(text: Column) -> Column:
    """Estimate: a token for every four characters, and two for the marks."""
    return F.ceil(F.length(text) / 4) + 2


def chat_windows(conversations: DataFrame, budget: int = 2048, history: int = 512,
                 target_role: str = "assistant") -> DataFrame:
    """One row per window: conv_id, window, text, repeated and loss.

    ``conversations`` has conv_id, turn, role and text; other columns are
    ignored. Turns are taken in order of turn, null first; equal turns by role
    and text, and repeated rows stay. A null text or role is empty. ``loss`` lists start
    and length, in code points of ``text``, of every target; ``repeated`` counts
    the leading turns that an earlier window has brought already.

    New turns begin within ``budget - history`` tokens, so only a window's last
    turn can exceed the budget; no turn is cut or left out.
    """
    turns = conversations.select(
        "conv_id", "turn", F.coalesce(F.col("role"), F.lit("")).alias("role"),
        F.coalesce(F.col("text"), F.lit("")).alias("said"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "said")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    turns = (turns.withColumn("position", F.row_number().over(order))
             .withColumn("at", F.coalesce(F.sum(turn_tokens(F.col("said"))).over(before), F.lit(0)))
             .withColumn("window", F.floor(F.col("at") / (budget - history)))
             .withColumn("first_role", F.first("role").over(order))
             .withColumn("opening", F.coalesce(F.lag("window").over(order) < F.col("window"),
                                               F.lit(False))))
    # Where the next window starts: later windows come first in this order.
    later = Window.partitionBy("conv_id").orderBy(F.desc("window")).rangeBetween(
        Window.unboundedPreceding, -1)
    following = F.min(F.struct("window", "at")).over(later)
    led = F.col("first_role") == "system"
    turns = (turns.withColumn("next", following)
             .withColumn("system", F.when(F.col("opening") & led, F.first("said").over(order))))

    def placed(window: Column, kind: int, role: Column, said: Column) -> Column:
        return F.struct(window.alias("window"), F.lit(kind).alias("kind"), role.alias("role"),
                        said.alias("said"))

    again = (F.col("next.at") - F.col("at") <= history) & ~(led & (F.col("position") == 1))
    role, said = F.col("role"), F.col("said")
    places = F.array_compact(F.array(
        placed(F.col("window"), NEW, role, said),
        F.when(F.col("system").isNotNull(),
               placed(F.col("window"), OPENING, F.lit("system"), F.col("system"))),
        F.when(again, placed(F.col("next.window"), HISTORY, role, said))))
    parts = (turns.select("conv_id", "position", F.explode(places).alias("p"))
             .select("conv_id", "position", "p.*")
             .withColumn("head", F.concat(F.lit(OPEN), escape(F.col("role")), F.lit(": ")))
             .withColumn("body", escape(F.col("said")))
             .withColumn("part", F.concat("head", "body", F.lit(CLOSE + "\n"))))
    in_window = Window.partitionBy("conv_id", "window").orderBy("kind", "position").rowsBetween(
        Window.unboundedPreceding, -1)
    parts = parts.withColumn("start", F.coalesce(F.sum(F.length("part")).over(in_window), F.lit(0))
                             + F.length("head"))
    target = (F.col("kind") == NEW) & (F.col("role") == target_role)
    span = F.when(target, F.struct("start", F.length("body").cast("bigint").alias("length")))
    return parts.groupBy("conv_id", "window").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("kind", "position", "part"))),
                                 lambda x: x["part"]), "").alias("text"),
        F.count_if(F.col("kind") < NEW).alias("repeated"),
        F.sort_array(F.collect_list(span)).alias("loss"))


def read_windows(windows: DataFrame) -> DataFrame:
    """One row per conversation, read back from its windows: conv_id, turns
    (role and text, without repeats), targets (the texts under the loss mask)
    and formatted_chars."""
    pieces = F.split("text", CLOSE + "\n")
    new = F.slice(pieces, F.col("repeated").cast("int") + 1,
                  F.size(pieces) - 1 - F.col("repeated").cast("int"))

    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, ": ", 1)
        return F.struct(unescape(F.substring(head, len(OPEN) + 1, 1 << 30)).alias("role"),
                        unescape(F.substring(piece, F.length(head) + 3, F.length(piece))).alias("text"))

    masked = F.transform("loss", lambda s: unescape(
        F.substring("text", s["start"].cast("int") + 1, s["length"].cast("int"))))
    read = windows.select("conv_id", "window", F.transform(new, turn).alias("turns"),
                          masked.alias("targets"), F.length("text").alias("chars"))
    gathered = read.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("window", "turns", "targets"))).alias("w"),
        F.sum("chars").alias("formatted_chars"))
    return gathered.select("conv_id", F.flatten(F.col("w.turns")).alias("turns"),
                           F.flatten(F.col("w.targets")).alias("targets"), "formatted_chars")
