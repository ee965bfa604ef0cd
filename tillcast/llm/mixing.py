"""Mixing a corpus to target weights over a tree of domains, languages and sources.

Weights divide a token budget from the root down. A node that cannot use its part, even when its texts
are repeated, leaves the rest to its siblings; only what they cannot use either passes to the level
above. Each source then yields whole epochs and the beginning of one more, in an order seeded per epoch.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tillcast.llm.tables import packed, staged

WORD = r"[^\x20\x09-\x0D]+"
#: Parts of an epoch whose token sums are added up before single documents are.
PARTS = 4096
_JOIN = "\x1f"


def _path(levels: int) -> Column:
    return F.concat_ws(_JOIN, *[f"level{i}" for i in range(levels)])


def _weight(depth: int, weights: Mapping[tuple[str, ...], float]) -> Column:
    """Weight of a row's node at ``depth`` among its siblings."""
    known = [F.lit(x) for path, weight in weights.items() if len(path) == depth for x in (_JOIN.join(path), float(weight))]
    return F.coalesce(F.create_map(*known)[_path(depth)], F.lit(1.0)) if known else F.lit(1.0)


def divided(nodes: DataFrame, depth: int, weights: Mapping[tuple[str, ...], float]) -> DataFrame:
    """Give each node at ``depth`` its part of its parent's ``budget``; ``most`` is what it can use.

    Siblings get parts by weight. Taken in the order of what they can use per weight, those that are
    short come first; the largest rate found along the way is the one at which the others share.
    """
    siblings = W.partitionBy(*[f"level{i}" for i in range(depth - 1)])
    order = siblings.orderBy(F.col("most") / F.col("weight"), f"level{depth - 1}")
    left = F.col("budget") - F.coalesce(F.sum("most").over(order.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    rate = left / F.sum("weight").over(order.rowsBetween(0, W.unboundedFollowing))
    return (nodes.withColumn("weight", _weight(depth, weights)).withColumn("rate", rate)
            .withColumn("budget", F.least("most", F.col("weight") * F.max("rate").over(siblings)))
            .drop("weight", "rate", "most"))


def budgets(leaves: DataFrame, depth: int, weights: Mapping[tuple[str, ...], float], total: float | None,
            max_epochs: int) -> DataFrame:
    """Token budget of every leaf, from its ``tokens``; ``total`` is all available tokens by default.

    Leaves below a weight of 0 are left out first, so that no node gets a budget for texts it may not use.
    """
    if total is None:
        total = leaves.agg(F.sum("tokens")).first()[0] or 0
    for level in range(1, depth + 1):
        leaves = leaves.filter(_weight(level, weights) > 0)
    leaves, found = leaves.withColumn("most", F.col("tokens") * F.lit(float(max_epochs))), None
    for level in range(1, depth + 1):
        names = [f"level{i}" for i in range(level)]
        nodes = leaves.groupBy(*names).agg(F.sum("most").alias("most"))
        parents = nodes.join(found, names[:-1]) if found else nodes.withColumn("budget", F.lit(float(total)))
        found = divided(parents, level, weights)
    return leaves.drop("most").join(found, [f"level{i}" for i in range(depth)])


def mix(docs: DataFrame, levels: list[Column], weights: Mapping[tuple[str, ...], float], total: float | None = None,
        max_epochs: int = 4, seed: int = 42, carry: list[str] | None = None) -> DataFrame:
    """Documents in target proportions; returns ``doc`` (a struct of ``carry``, by default all columns) and ``epoch``.

    ``levels`` name a document's node at each level of the tree, from the top. ``weights`` maps paths of
    names to weights among siblings; paths that are not named weigh 1, those that weigh 0 are left out.
    ``total`` tokens (white-space separated words of ``text``) are asked for. A source gives at most
    ``max_epochs`` copies of a document. The document that reaches a source's budget is its last.

    Null levels count as a node named "unknown". Null and empty texts have no tokens, and come with the
    documents around them. Documents with equal ids stay together in the order. An empty table, or one
    without any token, gives an empty result.
    """
    names = [f"level{i}" for i in range(len(levels))]
    named = [F.coalesce(x.cast("string"), F.lit("unknown")).alias(n) for x, n in zip(levels, names)]
    counted = staged(docs.select(*named, F.xxhash64("doc_id").alias("id"),
                                 F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("tokens")),
                     "mixture-tokens")
    leaves = staged(counted.groupBy(*names).agg(F.sum("tokens").alias("tokens")).filter("tokens > 0"), "mixture-leaves")
    plan = staged(budgets(leaves, len(levels), weights, total, max_epochs).select(
        *names, F.floor(F.col("budget") / F.col("tokens")).alias("epochs"),
        (F.col("budget") - F.floor(F.col("budget") / F.col("tokens")) * F.col("tokens")).alias("rest")), "mixture-plan")

    place = F.xxhash64(F.lit(seed), "epochs", "id")
    last = counted.join(plan, names).filter("rest > 0").select(*names, "rest", place.alias("place"), "tokens")
    last = last.withColumn("part", F.floor(F.col("place") / F.lit(2.0 ** 64 / PARTS)))
    leaf = W.partitionBy(*names)

    def reaching(rows: DataFrame, by: str) -> DataFrame:
        """The rows that begin below the rest of the budget, with what is left for them."""
        before = F.coalesce(F.sum("tokens").over(leaf.orderBy(by).rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
        return rows.withColumn("rest", F.col("rest") - before).filter("rest > 0")

    parts = reaching(last.groupBy(*names, "part").agg(F.first("rest").alias("rest"), F.sum("tokens").alias("tokens")), "part")
    final = staged(parts.groupBy(*names).agg(F.max("part").alias("part"), F.min("rest").alias("rest")),
                   "mixture-parts")
    single = last.drop("rest").join(final, [*names, "part"]).groupBy(*names, "place").agg(
        F.first("rest").alias("rest"), F.sum("tokens").alias("tokens"))
    cuts = staged(plan.join(reaching(single, "place").groupBy(*names).agg(F.max("place").alias("cut")), names, "left"),
                  "mixture-cuts")

    source = docs.select(*[F.col(f"`{c}`") for c in (carry or docs.columns)])
    rows = docs.select(packed(source), *named, F.xxhash64("doc_id").alias("id")).join(cuts, names)
    copies = F.col("epochs") + F.when(place <= F.col("cut"), 1).otherwise(0)
    return (rows.withColumn("copies", copies).filter("copies > 0")
            .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("epoch")))
