"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _towards_least(links: DataFrame, both_ways: bool) -> DataFrame:
    """One star step: link the neighbours of every node ``a`` to the least of them and ``a``.

    ``both_ways`` looks at all neighbours and moves the larger ones; otherwise
    only at smaller ones, and moves ``a`` too. The least neighbour is found by
    an aggregate that combines within tasks first, so a hub's links never have
    to meet in one place.
    """
    turned = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    if both_ways:
        turned = turned.union(turned.select("b", "a"))
    least = turned.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    if both_ways:
        moved = turned.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = turned.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        moved = moved.union(least.select("a", F.col("least").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Rows ``(id, component)`` for every id in ``links``' columns ``a`` and ``b``.

    ``component`` is the smallest id that can be reached. Alternating large and
    small star steps turn each component into a star around it, in a number of
    rounds that grows with the logarithm of the graph. Ids that are only linked
    to themselves are left out.
    """
    links = links.where("a != b").select("a", "b").distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        links = _towards_least(_towards_least(links, True), False).checkpoint()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )
