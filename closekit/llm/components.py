"""Connected components of a link table, computed without gathering it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closekit.sources.staging import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (``a``, ``b``) with their component's smallest node.

    Returns ``node``, ``component`` for every linked node that is not itself the
    smallest of its component. Rows with a NULL end or equal ends link nothing.

    Every round points each node at the smallest node seen next to it, first over
    its larger neighbours, then over its smaller ones, until nothing changes. The
    rounds grow with the logarithm of the longest chain. Each is made of joins and
    minima, so a node with very many links is split like any other skewed join.
    """
    stars = checkpointed(
        links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .where((F.col("a").isNotNull()) & (F.col("b").isNotNull()) & (F.col("hi") != F.col("lo")))
        .distinct()
    )
    before = None
    while True:
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if now[0] == 0 or now == before:
            return stars.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
        before = now
        stars = checkpointed(_to_smaller(_to_larger(stars)))


def _to_larger(stars: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    around = stars.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        stars.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    smallest = around.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return around.join(smallest, "u").where("v > u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()


def _to_smaller(stars: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = stars.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = stars.join(smallest, "hi").where("lo > m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return moved.unionByName(smallest.select("hi", F.col("m").alias("lo"))).distinct()
