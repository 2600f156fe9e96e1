"""Chat logs as training text, each conversation once and at its full length.

Services log a conversation again after every turn, so most logged conversations are
the beginning of a longer one.  A rolling hash over the turns identifies every beginning
of every conversation; whole conversations whose hash is a beginning of another one are
removed by an anti-join.  Only what is left is rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.tables import keep, read
from sensorlake.operators.sequence import with_running_total

# Longer conversations are rendered in parts, so no task gathers an unbounded one.
TURNS_PER_PART = 200


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, prefix): a hash of the conversation up to and including each turn.

    Turns count from the conversation's first one.  Repeated rows count once; different
    texts at one turn belong to it together.  A null turn comes before all others.
    """
    first = turns.groupBy(F.col("conv_id").alias("started")).agg(F.min("turn").alias("first"))
    placed = turns.join(first, F.col("conv_id").eqNullSafe(F.col("started"))).select(
        "conv_id", "turn", F.xxhash64(F.col("turn") - F.col("first"), "role", F.col("role").isNull(), "text",
                                             F.col("text").isNull()).cast("decimal(20,0)").alias("hash"))
    hashed = placed.groupBy("conv_id", "turn").agg(F.sum("hash").alias("hash"))
    return with_running_total(hashed, ["conv_id"], "turn", None, "hash", "prefix").select("conv_id", "turn", "prefix")


def maximal(turns: DataFrame) -> DataFrame:
    """Ids of the conversations that do not begin a longer one; of equal ones the least."""
    prefixes = keep(prefix_hashes(turns), "prefixes")
    ends = prefixes.groupBy("conv_id").agg(F.max("turn").alias("turn"), F.max_by("prefix", "turn").alias("prefix"))
    whole = ends.groupBy("prefix").agg(F.min("conv_id").alias("conv_id"))
    last = ends.select(F.col("conv_id").alias("ended"), F.col("turn").alias("last"))
    beginnings = prefixes.join(last, F.col("conv_id").eqNullSafe(F.col("ended")) & (F.col("turn") < F.col("last")))
    return whole.join(beginnings.select("prefix").distinct(), "prefix", "left_anti").select("conv_id")


def rendered(role: Column, text: Column) -> Column:
    return F.concat(F.lit("<|im_start|>"), F.coalesce(role, F.lit("user")), F.lit("\n"), F.coalesce(text, F.lit("")),
                    F.lit("<|im_end|>\n"))


def collapse_and_render(conversations: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """(conv_id, part, n_turns, text) of the maximal conversations, in parts of
    ``turns_per_part`` turns; most have one part."""
    turns = conversations.select("conv_id", F.coalesce("turn", F.lit(-1)).cast("long").alias("turn"), "role", "text").distinct()
    kept = maximal(turns).withColumnRenamed("conv_id", "kept")
    line = F.struct("turn", "role", "text")
    return turns.join(kept, F.col("conv_id").eqNullSafe(F.col("kept")), "left_semi").groupBy(
        "conv_id", F.floor(F.col("turn") / turns_per_part).alias("part")).agg(
        F.array_sort(F.collect_list(line)).alias("lines")).select(
        "conv_id", "part", F.size("lines").alias("n_turns"),
        F.array_join(F.transform("lines", lambda t: rendered(t["role"], t["text"])), "").alias("text"))


def format_conversations(spark: SparkSession, root: str) -> DataFrame:
    """All logged conversations as chat text, without those that others continue."""
    return collapse_and_render(read(spark, root, "conversations"))
