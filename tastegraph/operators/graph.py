"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component_id)`` for every end of ``links(a, b)``; the component id is its smallest id.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger ones, then to its smaller ones.  The number of
    steps grows with the logarithm of the graph, and no step gathers a node's
    neighbours in one place.  Links with a null end or between a node and
    itself do not count.
    """
    edges = stored(_distinct(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                             .where("a is not null and b is not null")))
    state = None
    while True:
        new = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % (1 << 31))).first()
        if new == state:
            return (edges.groupBy(F.col("u").alias("id")).agg(F.min("v").alias("component_id"))
                    .unionByName(edges.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct()))
        state = new
        # Larger neighbours move to the smallest one.
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = stored(both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m")))
        edges = _distinct(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))
        # Smaller neighbours, and the node itself, move to the smallest one.
        edges = stored(edges)
        least = stored(edges.groupBy("u").agg(F.min("v").alias("m")))
        edges = stored(_distinct(edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                                 .unionByName(least.select("u", F.col("m").alias("v")))))


def _distinct(edges: DataFrame) -> DataFrame:
    return edges.where("u <> v").distinct()
