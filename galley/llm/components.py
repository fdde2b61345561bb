"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galley.llm.storage import written


def _toward_least(edges: DataFrame, only_larger: bool) -> DataFrame:
    """Link the neighbours of each node to the least node among them and itself."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    moved = edges.join(least, "a")
    if only_larger:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """Every linked node with the least node reachable from it.

    ``edges`` has columns ``a`` and ``b`` of one ordered type; direction,
    repeats and self-links don't matter, and an edge with a null end is
    ignored.  Returns ``node`` and ``root``, one row per node that has a link
    to another node; an empty graph gives no rows.

    Each round links larger neighbours, then smaller ones, to the least node
    around them, which takes a number of rounds that grows with the logarithm
    of the longest chain.  A node with very many links is reduced to its least
    neighbour before the shuffle, and its join can be split.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges, before = written(edges, "links"), None
    while True:
        size = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if size == before or size[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b"), F.col("b"))
            ).distinct()
        before = size
        both = edges.union(edges.select("b", "a"))
        larger = _toward_least(both, only_larger=True).where("a <> b").distinct()
        smaller = _toward_least(larger, only_larger=False).where("a <> b").distinct()
        edges = written(smaller, "links")
