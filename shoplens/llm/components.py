"""Connected components of a graph given as a table of links.

Links are turned into stars round by round: every node's larger neighbours are
linked to its smallest neighbour, then its smaller ones are. When nothing changes,
every node is linked to the smallest node it can reach. The number of rounds grows
with the logarithm of the graph's size, and no task holds a component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """One row (node, root) per node of ``links`` (a, b); root is the smallest node
    of its component. Links from a node to itself are passed over."""
    high, low = F.greatest("a", "b"), F.least("a", "b")
    links = cut_lineage(links.where("a != b").select(high.alias("a"), low.alias("b")).distinct())
    state = _state(links)
    while True:
        links = cut_lineage(_small_star(_large_star(links)).distinct())
        before, state = state, _state(links)
        if state == before:
            break
    return (links.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()))


def _state(links: DataFrame) -> tuple:
    """The number of links and a sum of their hashes, which tell whether they changed."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the least of the node and its neighbours."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # Written out, so that the join can split a node with very many neighbours.
    least = cut_lineage(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m")))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the least of them."""
    links = cut_lineage(links.distinct())
    least = cut_lineage(links.groupBy("a").agg(F.min("b").alias("m")))
    moved = links.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b")))
