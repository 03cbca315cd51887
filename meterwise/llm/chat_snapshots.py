"""Render chats for training, after dropping logs that are the beginning of longer ones.

A chat that is logged after every turn leaves a snapshot per turn. Each turn gets
the fingerprint of everything up to it: the exclusive-or, over the turns so far, of
a hash of place, role and text. Of conversations with equal contents the one with
the smallest id stays, and a conversation whose last fingerprint is that of an
earlier turn elsewhere is a snapshot of a longer one and goes.

Turns count by their order, whatever their numbers; turns of equal number are
ordered by role and text, and exact copies of a turn count once. A null text or role is
a value of its own and is rendered empty. Each turn without a conversation id is a
conversation of its own, so it goes if another one begins with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwise.llm.staging import Staging
from meterwise.tables import read_table

START, END = "<|{role}|>\n", "<|end|>\n"


def _fingerprints(rows: DataFrame) -> DataFrame:
    """``rows`` with two hashes of place, role and text, so that chance meetings stay out at any size."""
    # Null flags keep null apart from what hashes alike.
    content = ["place", F.col("role").isNull(), "role", F.col("text").isNull(), "text"]
    return rows.withColumns({"_a": F.xxhash64(*content), "_b": F.xxhash64(F.lit(1), *content)})


def with_prefixes(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with their ``place`` from 1 and the ``prefix`` fingerprints up to them."""
    rows = turns.select("conv_id", "turn", "role", "text").distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = _fingerprints(rows.withColumn("place", F.row_number().over(order)))
    return rows.withColumn("prefix", F.struct(F.bit_xor("_a").over(so_far).alias("a"), F.bit_xor("_b").over(so_far).alias("b"))).drop("_a", "_b")


def maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """``conv_id`` and ``n_turns`` of the conversations that no other one repeats or continues."""
    lengths = prefixes.groupBy("conv_id").agg(F.max(F.struct("place", "prefix")).alias("last"))
    whole = lengths.select("conv_id", F.col("last.place").alias("n_turns"), F.col("last.prefix").alias("prefix"))
    first = whole.groupBy("prefix", "n_turns").agg(F.min("conv_id").alias("conv_id"))
    ends = whole.select(F.col("conv_id").alias("_conv"), F.col("n_turns").alias("_turns"))
    inner = prefixes.join(ends, F.col("conv_id").eqNullSafe(F.col("_conv"))).where("place < _turns").select("prefix", F.col("place").alias("n_turns")).distinct()
    return first.join(inner, ["prefix", "n_turns"], "left_anti").select("conv_id", "n_turns")


def _line(start: str, end: str) -> Column:
    before, after = start.split("{role}")
    return F.concat(F.lit(before), F.coalesce("role", F.lit("")), F.lit(after), F.coalesce("text", F.lit("")), F.lit(end))


def single_turns(turns: DataFrame, prefixes: DataFrame, start: str = START, end: str = END) -> DataFrame:
    """``conv_id`` (null), ``n_turns`` and ``chat`` of the turns without an id that no conversation in ``prefixes`` begins with."""
    alone = _fingerprints(turns.where("conv_id is null").select("conv_id", "role", "text").distinct().withColumn("place", F.lit(1)))
    alone = alone.withColumn("prefix", F.struct(F.col("_a").alias("a"), F.col("_b").alias("b")))
    begun = prefixes.where("place = 1").select("prefix").distinct()
    return alone.join(begun, "prefix", "left_anti").select("conv_id", F.col("place").alias("n_turns"), _line(start, end).alias("chat"))


def render(turns: DataFrame, start: str = START, end: str = END) -> DataFrame:
    """``conv_id`` and ``chat``: turns in order, each between ``start`` (with the role put in) and ``end``."""
    chats = turns.select("conv_id", F.struct("place", _line(start, end).alias("line")).alias("line")).groupBy("conv_id").agg(F.sort_array(F.collect_list("line")).alias("lines"))
    return chats.select("conv_id", F.array_join("lines.line", "").alias("chat"))


def collapse_and_render(turns: DataFrame, **template: str) -> DataFrame:
    """``conv_id``, ``n_turns`` and ``chat`` of every maximal conversation."""
    stage = Staging(turns.sparkSession, "chats")
    prefixes = stage.keep(with_prefixes(turns.where("conv_id is not null")), "prefixes")
    kept = stage.keep(maximal_conversations(prefixes), "kept").select(F.col("conv_id").alias("_conv"), "n_turns")
    same = F.col("conv_id").eqNullSafe(F.col("_conv"))
    chats = render(prefixes.join(kept.select("_conv"), same, "left_semi"), **template)
    return chats.join(kept, same).select("conv_id", "n_turns", "chat").unionByName(single_turns(turns, prefixes, **template))


def maximal_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged conversation that isn't part of another one, ready for training."""
    return collapse_and_render(read_table(spark, folder, "conversations"))
