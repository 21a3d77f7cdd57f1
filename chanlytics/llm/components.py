"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlytics.llm.scratch import Scratch


def connected_components(links: DataFrame, one: str, other: str) -> DataFrame:
    """The smallest reachable node of every linked node, as (node, component).

    Alternates the large-star and small-star steps of distributed union-find:
    every node's neighbours are tied to the smallest of them, until each
    component is a star around its smallest node.  Minima are taken before the
    shuffle and joined back, so a node with very many links is never gathered.
    Components' smallest nodes are left out, as are nodes without links.
    """
    scratch = Scratch(links.sparkSession, "components")
    edges = links.select(F.greatest(one, other).alias("node"), F.least(one, other).alias("low"))
    edges = scratch.store(edges.where("node > low").distinct())
    before = None
    while (now := _fingerprint(edges)) != before:
        before = now
        edges = scratch.store(_small_star(_large_star(edges)))
        scratch.drop(scratch.count - 1)
    return edges.withColumnRenamed("low", "component")


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low") % (1 << 31))).first()
    return tuple(row)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("low", "node"))
    least = both.groupBy("node").agg(F.min("low").alias("least"))
    larger = both.where("low > node").join(least, "node")
    return larger.select(F.col("low").alias("node"), F.least("node", "least").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("low").alias("least"))
    moved = edges.join(least, "node").where("low > least").select(F.col("low").alias("node"), F.col("least").alias("low"))
    return moved.union(least.select("node", "least")).distinct()
