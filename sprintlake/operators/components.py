"""Connected components of an edge list, in a number of rounds that grows with the logarithm of its longest chain.

Each round rewrites the edges twice. First every node hands its larger
neighbours to its smallest neighbour; then every node and its smaller
neighbours attach to the smallest of them. Both steps keep the components as
they are and roughly halve the longest path, until every component is a star
around its smallest node. Neighbours are only ever compared through a partial
``min`` aggregate and a join, so a node with very many edges is never gathered
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprintlake.sources.workspace import written_table


def _to_smallest_neighbour(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u"))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.filter("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _to_smallest_of_smaller(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(smallest, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(smallest.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node that has an edge to another; component is the smallest node reachable.

    ``left`` and ``right`` name two columns of one orderable type. Edges with
    a null end and edges from a node to itself are ignored, so a node that has
    no others isn't returned.
    """
    ends = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).filter("a <> b")
    stars = written_table(ends.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "components")
    seen = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        stars = written_table(_to_smallest_of_smaller(_to_smallest_neighbour(stars)), "components")
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
