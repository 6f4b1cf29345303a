"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (a, b) can reach: columns node, component.

    Alternates two steps until every node is linked to the smallest alone: nodes hand the smallest neighbour they
    know to their larger neighbours, then to their smaller ones. Each step is a join and
    an aggregation, and long chains take a number of rounds that grows with the logarithm
    of their length.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not _settled(edges):
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        edges = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").distinct()
        nearest = edges.groupBy("a").agg(F.min("b").alias("least"))
        pairs = edges.join(nearest, "a")
        pairs = pairs.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(pairs.select("a", F.col("least").alias("b")))
        edges = stored(pairs.where("a != b").distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _settled(edges: DataFrame) -> bool:
    """Whether each node has a single link to a smaller one, which has none itself."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.unionAll(edges.select("b", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.where("up > 1 or (up > 0 and down > 0)").isEmpty()
