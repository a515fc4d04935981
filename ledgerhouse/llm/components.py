"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.llm.common import stage


def connected_components(links: DataFrame) -> DataFrame:
    """node and root, the smallest node of its component, for every node of the links (a, b).

    Alternates two steps until nothing changes. Every node first links its larger neighbours, then its smaller ones
    and itself, to the smallest node in its neighbourhood. Chains shorten by a constant factor each time. Minima are
    taken before the shuffle and the joins back are plain ones, so a node with very many links is split by Spark.
    """
    edges = stage(links.select("a", "b").where("a <> b"), "links")
    before = None
    while True:
        both = edges.select("a", "b").union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("least").alias("a"), "b")
        larger = larger.where("a <> b").distinct()
        # Now from each node's smaller neighbours.
        down = larger.select(F.col("b").alias("a"), F.col("a").alias("b"))
        least = down.groupBy("a").agg(F.min("b").alias("least"))
        smaller = down.join(least, "a").select(F.col("least").alias("a"), "b").union(
            least.select(F.col("least").alias("a"), F.col("a").alias("b")))
        edges = stage(smaller.where("a <> b").distinct(), "links")
        now = edges.agg(F.count("*"), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.lit(0))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("b").alias("node"), F.col("a").alias("root")).union(
        edges.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct())
