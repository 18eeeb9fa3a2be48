"""Connected groups of a link table, found by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.llm.tables import stored, unsent


def _hung_on_least(links: DataFrame, both_ways: bool) -> DataFrame:
    """Move the neighbours of every node to its least neighbour.

    With ``both_ways`` the larger neighbours move, otherwise the smaller ones
    and the node itself. A node's neighbours are never gathered in one place:
    the least is a partial aggregate that is joined back.
    """
    if both_ways:
        sides = links.select(F.col("a").alias("node"), F.col("b").alias("near")).union(
            links.select(F.col("b").alias("node"), F.col("a").alias("near"))
        )
        least = sides.groupBy("node").agg(F.least(F.min("near"), F.first("node")).alias("least"))
        moved = sides.filter("near > node").join(unsent(least), "node").select(F.col("near").alias("b"), F.col("least").alias("a"))
    else:
        least = links.groupBy("b").agg(F.min("a").alias("least"))
        joined = links.join(unsent(least), "b")
        moved = joined.select(F.col("a").alias("b"), F.col("least").alias("a")).union(
            least.select("b", F.col("least").alias("a"))
        )
    return moved.filter("a < b").distinct()


def _are_stars(links: DataFrame) -> bool:
    """Whether every node hangs on one other at most, and on none that hangs itself."""
    ends = links.select(F.col("b").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")).union(
        links.select("a", F.lit(0), F.lit(1))
    )
    return ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds")).filter("hangs + holds > 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``; a component is named by its least node.

    Links may repeat, point either way or join a node with itself; links with a
    null end are ignored. Large-star and small-star steps alternate until only
    stars around least nodes are left, which takes a number of rounds that grows
    with the logarithm of the number of nodes.
    """
    links = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a < b").distinct()
    links = stored(links, "links")
    while not _are_stars(links):
        links = stored(_hung_on_least(_hung_on_least(links, True), False), "links")
    return links.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
        links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    )
