"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


EDGES_PER_PART = 100_000


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: (node, component).

    `links` has long columns a and b.  Every round hangs each node's neighbours
    under the smallest of them, first the larger ones, then the rest (Kiveris et
    al., 2014), so long chains shrink quickly and no task holds a component.
    The number of tasks follows the number of edges, so that rounds over a small
    graph don't leave thousands of small files.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    parts, before = 1 + edges.count() // EDGES_PER_PART, None
    while True:
        edges = edges.coalesce(parts)
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).coalesce(parts)
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")).coalesce(parts)
        edges = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).coalesce(parts)
        lowest = edges.groupBy("a").agg(F.min("b").alias("low")).coalesce(parts)
        moved = edges.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = moved.unionAll(lowest.select("a", F.col("low").alias("b"))).coalesce(parts).distinct().coalesce(parts).checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(edges.select("b", "b").distinct())
        before = state
