"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.tables import staged


def _nearest(edges: DataFrame) -> DataFrame:
    """Each node with the smallest node among itself and its neighbours."""
    return edges.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))


def components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component``, the smallest node reachable, for each node with an edge.

    ``edges`` has two long columns ``a`` and ``b``. Rounds alternate two steps until nothing changes:
    every node links its larger neighbours to the smallest one, then its smaller ones. Each component
    shrinks to a star around its smallest node. Only pre-aggregated minima meet per node, so a node of
    any degree is no burden; links stay distributed and are written to shared storage between rounds.

    Null ends and loops are ignored; repeated edges count once; no edges give no rows.
    """
    ordered = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = staged(ordered.distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        larger = (both.join(_nearest(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                  .filter("a != b").distinct())
        low = _nearest(larger)
        smaller = (larger.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a != b")
                   .union(low.select("a", F.col("low").alias("b"))).distinct())
        links = staged(smaller, "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
