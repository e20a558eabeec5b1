"""Connected components of an edge table, in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageflow.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    Each round links every node's larger neighbours to its smallest one, then its
    smaller neighbours likewise, until all nodes hang on their component's smallest
    node. The rounds grow with the logarithm of the longest path; the edges never
    become more than they were.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _linked(both, larger=True)
        edges = stored(_linked(edges, larger=False), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(edges.select("b", "b").distinct())
        state = now


def _linked(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each ``a`` and its larger, or smaller, neighbours ``b`` to the smallest of them all."""
    smallest = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root")).withColumnRenamed("a", "of")
    # Joined with a stored table, the edges of a node that has very many can be split over several tasks.
    smallest = stored(smallest, "smallest-neighbours")
    met = edges.join(smallest, F.col("a") == F.col("of"))
    if larger:
        linked = met.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        linked = met.select(F.col("b").alias("a"), F.col("root").alias("b")).unionAll(
            smallest.select(F.col("of").alias("a"), F.col("root").alias("b"))
        )
    return linked.where("a <> b").distinct()
