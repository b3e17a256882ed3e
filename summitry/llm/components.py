"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from summitry.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); ``component`` is the smallest node of its component.

    Alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond",
    2014): each replaces edges by edges to a smaller neighbour, until every node hangs on its component's smallest.
    A node's smallest neighbour is aggregated before the shuffle, so a node with very many edges is no burden.
    """
    links = cut_lineage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a <> b").distinct())
    state, before = _state(links), None
    while state != before:
        both = links.union(links.select("b", "a"))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        down = large.where("a > b").distinct()
        lowest = down.groupBy("a").agg(F.min("b").alias("low"))
        small = down.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a > b")
        links = cut_lineage(small.union(lowest).distinct())
        before, state = state, _state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
