"""Connected components of large graphs, and of the product codes that share sales lines.

Two steps alternate until nothing moves. The first links every node's larger
neighbours to its smallest neighbour, the second does the same with the node and
its smaller neighbours. Paths shorten by about half each time, so even a long
chain takes few rounds, and the result is a star around the smallest node of
each component. The edges of each round are written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.storage import saved


def _linked_to_smallest(edges: DataFrame) -> DataFrame:
    """Edges (node, other) turned into (other or node, smallest other of that node)."""
    least = edges.groupBy("node").agg(F.min("other").alias("least"))
    moved = edges.join(least, "node")
    return moved.select(F.col("other").alias("node"), F.col("least").alias("other")).where("node != other").unionByName(
        least.select("node", F.col("least").alias("other")))


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node with an edge to another; the component is its smallest node.

    ``left`` and ``right`` have the same type. Edges with a null end and loops are ignored.
    """
    real = edges.where(F.col(left) != F.col(right))  # leaves out null ends too
    edges = saved(real.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("other")).distinct(), "edges")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        # Larger neighbours go to the smallest of the node and its neighbours.
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        larger = edges.select(F.col("other").alias("hub"), F.col("node").alias("far"))
        edges = larger.join(least.withColumnRenamed("node", "hub"), "hub").select(
            F.col("far").alias("node"), F.least("hub", "least").alias("other")).where("node != other").distinct()
        edges = saved(_linked_to_smallest(edges).distinct(), "edges")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.groupBy("node").agg(F.min("other").alias("component")).unionByName(
                edges.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct())
        state = now


def code_components(df: DataFrame, left: str = "Unknown_1", right: str = "Unknown_2") -> DataFrame:
    """(column, value, component, size) for every code on a line holding both codes.

    The component is named by its smallest code of column ``right``.
    """
    # The prefix keeps the two columns' codes apart, those of ``right`` first.
    edges = df.select(F.concat(F.lit("1"), left).alias("a"), F.concat(F.lit("0"), right).alias("b"))
    nodes = connected_components(edges, "a", "b").select(
        F.when(F.col("node").startswith("1"), left).otherwise(right).alias("column"),
        F.expr("substr(node, 2)").alias("value"), F.expr("substr(component, 2)").alias("component"))
    sizes = nodes.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return nodes.join(sizes, "component").select("column", "value", "component", "size")
