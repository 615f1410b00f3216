"""Connected components of a large graph by alternating star contractions, without gathering any component in a task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.session import cut_lineage


def _least_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the node's least neighbour."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    joined = both.join(_least_neighbour(both), "u").where("v > u")
    return joined.select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the least of them; edges run from larger to smaller ids."""
    least = _least_neighbour(edges)
    hung = edges.join(least, "u").where("v <> least").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return hung.unionByName(least.select("u", F.col("least").alias("v"))).distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """The least node reachable from every node that has a link: ``node, component``.

    Null ends and loops are ignored, repeated links count once, and no links give no rows. Each round shuffles at most
    the links that are left and cuts its lineage in the checkpoint folder; rounds go on until nothing changes.
    """
    ends = F.greatest(a, b).alias("u"), F.least(a, b).alias("v")
    links = cut_lineage(edges.where(F.col(a) != F.col(b)).select(*ends).distinct())
    state = None
    while True:
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == state or not now[0]:
            break
        state = now
        links = cut_lineage(_small_star(_large_star(links)))
    nodes = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
