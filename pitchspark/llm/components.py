"""Connected components of a graph of links, found by Spark alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchspark.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that links reach, for each node of ``links`` that isn't the smallest itself.

    ``links`` has the columns ``a`` and ``b``.

    Each round ties every node's larger neighbours, then its smaller ones, to
    the smallest of them, until each component is a star. The number of rounds
    grows with the logarithm of a component's size.
    """
    edges = cut_lineage(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = fingerprint(edges)
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        tied = larger.join(larger.groupBy("a").agg(F.min("b").alias("least")), "a")
        smaller = tied.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = cut_lineage(smaller.where("a != b").distinct())
        before, state = state, fingerprint(edges)
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())
