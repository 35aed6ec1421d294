"""Connected components of a link table by alternating large-star and small-star steps.

Each step links every node to the smallest node it knows: large-star moves the larger
neighbours of a node, small-star the smaller ones. The rounds grow with the logarithm of
the number of nodes, not with the length of a chain, and every step is a grouped minimum
and an equality join, so a node with very many links is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotativa.sources.scratch import stored


def _towards_smallest(links: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Per row (a, b) of ``neighbours``: b linked to the smallest node that a knows."""
    smallest = links.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return neighbours.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _towards_smallest(both, both.where("b > a")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("a").agg(F.min("b").alias("b"))
    return _towards_smallest(links, links).where("a != b").unionByName(smallest).distinct()


def _state(links: DataFrame):
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); the component is its smallest node.

    Nodes can have any type with an order. Links with a null end, self-links and repeats
    add nothing.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"),
                         (F.col("a").isNull() | F.col("b").isNull()).alias("open"))
    links = stored(links.where("not open and a != b").select("a", "b").distinct(), "links")
    before, now = None, _state(links)
    while now != before:
        links = stored(_large_star(links), "large-star")
        links = stored(_small_star(links), "small-star")
        before, now = now, _state(links)
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
