"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenloom.llm.tables import stored


def _hook(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Point the neighbours of each node at the smallest of them.

    With ``larger_only`` the neighbours above the node move, and both
    directions of an edge count; else the node and its neighbours below it.
    """
    if larger_only:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        moved = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        moved = moved.union(least)
    return moved.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b): component
    is the smallest node that it is connected with, itself included.

    Rounds of two steps turn each component into a star around its smallest
    node; a chain of n nodes takes about log n rounds.  Each round's table is
    stored, so a lost executor costs one round at most.  Edges with a null end
    and loops connect nothing.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a > b").distinct(), "edges")
    while not edges.select("b").join(edges.select(F.col("a").alias("b")), "b", "left_semi").isEmpty() \
            or not edges.groupBy("a").count().where("count > 1").isEmpty():
        edges = stored(_hook(_hook(edges, True), False), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
