"""Connected components of a graph that is only ever held as a distributed table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root) for every node of links (a, b): root is the smallest node that it is connected to.

    Rounds alternate two steps: each node hands its larger neighbours, then its smaller ones, to the smallest node it
    sees. They end when a round changes nothing, which takes about the logarithm of the longest chain. Smallest
    neighbours are found by partial aggregation and joined back, so a node with very many links is no single task.
    Each round is checkpointed, and nothing is collected but one count and checksum.
    """
    checkpoint_root(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = links.distinct().checkpoint(), None
    while (now := _state(links)) != before:
        before = now
        links = _to_smallest(_to_smallest(links, larger=True), larger=False).checkpoint()
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(links.select("b", "b")).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _to_smallest(links: DataFrame, *, larger: bool) -> DataFrame:
    """Links (larger node, smaller node) after one step over each node's larger or smaller neighbours."""
    around = links.union(links.select("b", "a")) if larger else links
    least = around.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    near = around.join(least, "a")
    moved = near.where("b > a" if larger else "b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        moved = moved.union(least.select("a", "least"))
    return moved.where("a <> b").distinct()
