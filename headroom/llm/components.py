"""Connected components of a graph given as a table of edges, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headroom.session import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component`` for every end of an edge between two nodes; ``component`` is the smallest id in reach.

    ``edges`` has two long columns ``a`` and ``b``; direction, repeats and loops
    don't matter.  In each round every node moves to its smallest neighbour, and
    only edges between different nodes remain, so the table shrinks quickly.  Only
    minima and edges are shuffled, never a node's neighbours together.
    """
    edges = written(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    found = None
    while found is None or not edges.isEmpty():
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves = written(both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("to")), "moves")
        edges = (edges.join(moves, "a").select("b", F.col("to").alias("x"))
                 .join(moves.select(F.col("a").alias("b"), "to"), "b")
                 .where("x <> to").select(F.greatest("x", "to").alias("a"), F.least("x", "to").alias("b")).distinct())
        edges = written(edges, "edges")
        if found is None:
            found = moves.select(F.col("a").alias("id"), F.col("to").alias("component"))
        else:
            found = found.join(moves, F.col("component") == F.col("a"), "left").select(
                "id", F.coalesce("to", "component").alias("component"))
    return written(found, "components")
