"""Connected components of a link table that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custvalue.plans.workspace import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``a``, ``b`` links.

    Every round hangs each node's neighbours on the smallest of them, first the larger ones, then
    the smaller ones, so that components shrink to stars in a number of rounds that grows with
    the logarithm of their size.  Each round is written to the shared folder.  Nodes without links
    are not returned.
    """
    pairs = links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct()
    pairs, seen = materialize(pairs, "links"), None
    while (state := _state(pairs)) != seen:
        seen = state
        pairs = materialize(_hang_smaller(_hang_larger(pairs)), "links")
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)


def _state(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _hang_larger(pairs: DataFrame) -> DataFrame:
    both = pairs.unionAll(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("lowest"))
    return (
        both.where("b > a").join(lowest, "a")
        .select(F.col("b").alias("a"), F.col("lowest").alias("b")).distinct()
    )


def _hang_smaller(pairs: DataFrame) -> DataFrame:
    lowest = pairs.groupBy("a").agg(F.min("b").alias("lowest"))
    moved = pairs.join(lowest, "a").where("b <> lowest").select(
        F.col("b").alias("a"), F.col("lowest").alias("b")
    )
    return moved.unionAll(lowest.select("a", F.col("lowest").alias("b"))).distinct()
