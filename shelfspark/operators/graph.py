"""Connected components of an edge list, as Spark joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.session import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (columns a, b), where
    component is the least node that its links reach.

    Alternates two rewirings until the edge set stops changing. The large star
    links each node's greater neighbours to its least neighbour; the small star
    does so for its lesser ones. Both keep components intact and shorten paths
    by a constant factor, so the rounds grow with the logarithm of the longest
    chain. Each round is written to the shared work folder, which cuts the
    lineage. Rows with a null end or equal ends add nothing.
    """
    flat = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    links = stage(flat.filter("a is not null and b is not null and a <> b").distinct(), "links")
    state = _state(links)
    while True:
        links = stage(_small_star(_large_star(links)), "links")
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _state(links: DataFrame) -> tuple:
    """Count and order-free hash of the edge set."""
    h = F.xxhash64("u", "v")
    return tuple(links.agg(F.count("*"), F.sum(h.cast("decimal(38,0)")), F.bit_xor(h)).first())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()
