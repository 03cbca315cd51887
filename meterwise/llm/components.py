"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.llm.staging import Staging


def connected_components(edges: DataFrame, stage: Staging, name: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``edges`` (a, b).

    Edges are turned again and again towards the smallest neighbour, of the larger
    neighbours first and then of the smaller ones, until every component is a star.
    The number of turns grows with the logarithm of the longest path; each one is
    written out, so that a lost executor costs one turn at most.
    """
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs, turn, seen = stage.keep(pairs, f"{name}-0"), 0, None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        turned = stage.keep(smaller.select("e.*").where("a <> b").distinct(), f"{name}-{turn + 1}")
        state = turned.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        stage.drop(f"{name}-{turn}")
        pairs, turn = turned, turn + 1
        if state == seen:
            break
        seen = state
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
