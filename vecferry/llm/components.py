"""Connected components of an edge list, for groups of linked rows of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecferry.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (a, b); root is the smallest node of its component.

    Each pass re-points larger neighbours of a node, then smaller ones, at the smallest node in
    reach, until only stars are left.  The number of passes grows with the logarithm of the longest
    chain, and no pass holds more edges than the input.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = stored(edges, "links"), None
    while (now := _fingerprint(edges)) != before:
        before = now
        both = edges.unionAll(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        outer = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
        outer = stored(outer, "links")
        least = outer.groupBy("a").agg(F.min("b").alias("m"))
        inner = outer.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = stored(inner.select("e.a", "e.b").where("a <> b").distinct(), "links")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(roots)


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
