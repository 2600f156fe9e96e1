"""Groups of similar rows: from shared keys over checked links to connected groups."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.tables import keep


# Nodes under one key are compared in blocks of about this size, so that many tasks share a
# crowded key.
BLOCK = 200


def beside(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """The pairs (a, b) with the nodes' rows, as ``one`` and ``other``."""
    # Rows grow with the corpus, so they are never broadcast; both joins share one shuffle.
    placed = rows.repartition("node")
    ends = [placed.select(F.col("node").alias(node), F.struct("*").alias(row)) for node, row in (("a", "one"), ("b", "other"))]
    return pairs.join(ends[0].hint("merge"), "a").join(ends[1].hint("merge"), "b")


def together(placed: DataFrame, possible: Callable[[Column, Column], Column] = lambda one, other: F.lit(True)) -> DataFrame:
    """The pairs (a, b) of unconnected nodes in one place whose traits make them possible."""
    one, other = (placed.select("key", "i", "j", *[F.col(c).alias(f"{c}_{end}") for c in ("node", "group", "block", "traits")])
                  for end in "ab")
    return one.join(other.hint("merge"), ["key", "i", "j"]).where(
        F.expr("node_a < node_b AND group_a != group_b AND (i = j OR block_a != block_b)")
        & possible(F.col("traits_a"), F.col("traits_b"))).select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))


def linked(nodes: DataFrame, sketches: int, similar: Callable[[DataFrame], DataFrame],
           traits: Callable[[DataFrame], DataFrame] = lambda some: some.withColumn("traits", F.lit(True)),
           possible: Callable[[DataFrame], DataFrame] = together) -> DataFrame:
    """Links (a, b) that connect all similar ones of the nodes (node, sketches) that share
    one of that many sketches.  Nodes may be repeated.

    Every node is first compared with the least one under each of its keys, which joins
    large groups of similar nodes at little cost.  Then all pairs under a key are looked at
    that are not connected yet, however many they are.  ``traits`` gives (node, traits) for
    the nodes in question, from which ``possible`` finds the pairs that can be similar at all.
    Only those are compared.  ``similar`` keeps the similar ones of the pairs (a, b).
    """
    keys = nodes.select("node", F.explode(F.slice("sketches", 1, sketches)).alias("key")).repartition("key")
    least = keys.groupBy("key").agg(F.min("node").alias("a"), F.max("node").alias("most")).where("a != most")
    # Most keys have one node alone, so the others are looked up without sorting all keys.
    members = keep(keys.join(least.hint("shuffle_hash"), "key").select("key", "node", "a").distinct(), "members")
    pairs = members.where("node != a").select("a", F.col("node").alias("b")).distinct()
    links = keep(similar(pairs).select("a", "b"), "links")

    grouped = members.select("key", "node").join(connected(links), "node", "left").withColumn(
        "group", F.coalesce("group", "node"))
    unsettled = grouped.groupBy("key").agg(
        F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.min("group").alias("least"), F.max("group").alias("most"))
    rest = keep(grouped.join(unsettled.where("least != most").drop("least", "most"), "key"), "rest")
    # Blocks i and j of a key meet in one place, for each i up to j.
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = rest.join(traits(rest.select("node").distinct()).hint("merge"), "node").select(
        "key", "node", "group", "traits", block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with"))
    placed = placed.select("key", F.least("block", "with").alias("i"), F.greatest("block", "with").alias("j"),
                           "node", "group", "block", "traits").repartition("key", "i", "j")
    left = keep(possible(placed).distinct(), "pairs")
    return links.unionByName(keep(similar(left).select("a", "b"), "links"))


def connected(links: DataFrame) -> DataFrame:
    """(node, group) for every linked node; the group is its least node.

    Each round hangs the larger neighbours of every node on its least neighbour, and then
    the smaller ones.  Long chains shrink to stars in a few rounds, and no row ever holds
    more than one link.
    """
    links = keep(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(),
                 "groups")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("link"))
        after = keep(smaller.select("link.*").where("a != b").distinct(), "groups")
        # Equal numbers and digests of the links mean that nothing changed.
        state = after.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return after.select(F.col("a").alias("node"), F.col("b").alias("group")).unionByName(
                after.select(F.col("b").alias("node"), F.col("b").alias("group")).distinct())
        links, before = after, state
