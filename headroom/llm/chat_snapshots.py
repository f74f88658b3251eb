"""Collapse cumulative chat logs to their longest versions and render them for training.

Chat systems often log a conversation again after every turn, so the log holds
each conversation many times, as ever longer prefixes.  A running hash over the
turns gives every prefix of every conversation a signature; conversations whose
full signature occurs as another's proper prefix are dropped by an anti-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headroom.session import written

PART_TURNS = 256
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"

SIGNATURE = ["n", "a", "b"]


def _turn_hash(seed: int) -> Column:
    """Hash of a turn in which null and empty differ."""
    parts = [x for c in ("turn", "role", "text") for x in (F.col(c).isNull(), F.col(c))]
    return F.xxhash64(F.lit(seed), *parts)


def _numbered(conversations: DataFrame, part_turns: int) -> DataFrame:
    """Turns with two hashes and the part of their conversation that holds them.

    Parts bound what one task must hold of a very long conversation.  Turns
    without a number have no order; they follow the others, in parts by hash.
    """
    t = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text")
    t = t.withColumn("a", _turn_hash(1)).withColumn("b", _turn_hash(2))
    return t.withColumn("part", F.when(F.col("turn").isNull(), -1 - F.shiftrightunsigned("a", 56))
                        .otherwise(F.floor(F.col("turn") / part_turns) + 1))


def prefix_signatures(turns: DataFrame) -> DataFrame:
    """For every turn, the count and combined hashes of its conversation up to it, and the full count."""
    rows = turns.select("conv_id", "part", "turn", "a", "b").distinct()
    inside = Window.partitionBy("conv_id", "part").orderBy("turn", "a", "b").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.select("conv_id", "part", F.count(F.lit(1)).over(inside).alias("n"),
                       F.bit_xor("a").over(inside).alias("a"), F.bit_xor("b").over(inside).alias("b"))
    parts = turns.select("conv_id", "part", "turn", "a", "b").distinct().groupBy("conv_id", "part").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    order = [F.col("part") < 0, F.col("part")]
    earlier = Window.partitionBy("conv_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("conv_id")
    offsets = parts.select(
        F.col("conv_id").alias("c"), F.col("part").alias("p"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n0"),
        F.coalesce(F.bit_xor("a").over(earlier), F.lit(0)).alias("a0"),
        F.coalesce(F.bit_xor("b").over(earlier), F.lit(0)).alias("b0"), F.sum("n").over(whole).alias("n_turns"))
    same = F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("part") == F.col("p"))
    return rows.join(offsets, same).select(
        "conv_id", (F.col("n") + F.col("n0")).alias("n"), F.col("a").bitwiseXOR(F.col("a0")).alias("a"),
        F.col("b").bitwiseXOR(F.col("b0")).alias("b"), "n_turns")


def longest_conversations(conversations: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Ids of the conversations that are no prefix of another, with ``n_turns`` and ``n_logs``.

    Turns are compared by number, role and text.  Rows logged twice count
    once.  Of equal conversations the smallest id stays; ``n_logs`` counts
    them.  Rows without ``conv_id`` form one conversation with a null id.
    """
    prefixes = written(prefix_signatures(_numbered(conversations, part_turns)), "chat-prefixes")
    shorter = prefixes.where("n < n_turns").select(SIGNATURE).distinct()
    full = prefixes.where("n = n_turns").groupBy(SIGNATURE).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_logs"))
    return full.join(shorter, SIGNATURE, "left_anti").select("conv_id", F.col("n").alias("n_turns"), "n_logs")


def render_conversations(conversations: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Chat-formatted text of every longest conversation: ``conv_id, part, n_turns, n_logs, text``.

    A conversation has one row for each ``part_turns`` turn numbers, so that no
    row grows without bound; nearly all have one, with ``part`` 1.  Turns without
    a number come last, in negative parts.  A missing role reads ``unknown``, a
    missing text is empty, and template markers inside a text are broken up, so
    that a text can't open a turn of its own.  No turns, no row.
    """
    kept = longest_conversations(conversations, part_turns).select(
        F.col("conv_id").alias("c"), F.col("n_turns"), F.col("n_logs"))
    turns = _numbered(conversations, part_turns).join(kept, F.col("conv_id").eqNullSafe(F.col("c")))
    rendered = F.concat(F.lit(OPEN), F.coalesce("role", F.lit("unknown")), F.lit("\n"),
                        F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |")), F.lit(CLOSE + "\n"))
    parts = turns.groupBy("conv_id", "part", "n_turns", "n_logs").agg(
        F.sort_array(F.collect_set(F.struct("turn", "a", "b", rendered.alias("text")))).alias("turns"))
    return parts.select("conv_id", "part", "n_turns", "n_logs",
                        F.array_join(F.transform("turns", lambda t: t["text"]), "").alias("text"))
