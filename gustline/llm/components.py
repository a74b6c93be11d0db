"""Connected components of a graph given as links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.llm.lineage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Group nodes that ``links`` (columns ``a`` and ``b`` of one orderable type) join.

    Returns ``node`` and ``root``, the smallest node of its component, for
    every node that is linked to another; roots themselves are left out. Each
    pass joins links to one aggregated row a node, so no task holds all
    neighbours of a well-connected node, and the number of passes grows with
    the logarithm of the longest chain.
    """
    stars = saved(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                  .distinct())
    while True:
        stars = saved(_to_smaller(_to_larger(stars)))
        chained = stars.select(F.col("root").alias("node")).join(stars, "node", "left_semi")
        if chained.isEmpty():
            return stars


def _to_larger(stars: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = stars.select("node", F.col("root").alias("other")).union(
        stars.select(F.col("root").alias("node"), F.col("node").alias("other")))
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (both.join(least, "node").where("other > node")
            .select(F.col("other").alias("node"), F.least("node", "least").alias("root")).distinct())


def _to_smaller(stars: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = stars.groupBy("node").agg(F.min("root").alias("least"))
    others = (stars.join(least, "node").where("root <> least")
              .select(F.col("root").alias("node"), F.col("least").alias("root")))
    return least.withColumnRenamed("least", "root").union(others).distinct()
