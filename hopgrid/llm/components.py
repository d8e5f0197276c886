"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgrid.llm.common import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every end of ``links`` (``a``, ``b``: long); the component is its smallest node.

    Alternates two steps until every node hangs from its component's smallest
    node: first all larger neighbours of a node are linked to its smallest
    neighbour, then a node and its smaller neighbours are.  Rounds grow with
    the logarithm of the longest chain.  Both steps are a minimum per node,
    combined before the shuffle, and a join of two plain tables, whose skewed
    partitions Spark can split, so a node with very many links is no obstacle.
    """
    links = staged(
        links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(),
        "links",
    )
    while not _are_stars(links):
        both = links.union(links.select("low", "high"))  # by position: each end once in front
        least = _smallest(both)
        links = staged(_moved(links.select(F.col("low").alias("node"), F.col("high").alias("other")), least), "links")
        least = _smallest(links)
        own = least.select(F.col("node").alias("high"), F.col("least").alias("low"))
        links = staged(
            _moved(links.select(F.col("high").alias("node"), F.col("low").alias("other")), least).union(own).distinct(), "links"
        )
    top = links.select(F.col("low").alias("node")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        top.select("node", F.col("node").alias("component"))
    )


def _are_stars(links: DataFrame) -> bool:
    """Whether each node has one lower neighbour, which has none itself."""
    ends = links.select(F.col("high").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("low", F.lit(0), F.lit(1))
    )
    seen = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return seen.where("up > 1 or (up = 1 and down = 1)").isEmpty()


def _smallest(neighbours: DataFrame) -> DataFrame:
    """``node, least``: the smallest of each first column's node and its neighbours in the second."""
    node, other = neighbours.columns
    least = neighbours.groupBy(F.col(node).alias("node")).agg(F.min(other).alias("least"))
    return staged(least.select("node", F.least("node", "least").alias("least")), "least")


def _moved(neighbours: DataFrame, least: DataFrame) -> DataFrame:
    """Link each ``other`` to the smallest neighbour of its ``node``."""
    moved = neighbours.join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))
    return moved.where("high <> low").distinct()
