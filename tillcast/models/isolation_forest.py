"""One global isolation forest over the sales rows (Liu, Ting and Zhou, 2008).

Sampling is by hash, so it depends on the seed and row ids only: each tree takes the ``m`` rows of
the whole table with the lowest hash of (seed, tree, id). Trees are grown in parallel tasks,
collected (at most 100 trees of 511 nodes) and broadcast, and every row is scored in Arrow batches.
The flag threshold is the 95th percentile of all scores with linear interpolation.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, StructField,
                               StructType)

from tillcast.session import spread

N_TREES = 100
MAX_SAMPLES = 256
CONTAMINATION = 0.05
FEATURES = ["total_quantity", "avg_price", "lag_1", "lag_7", "rolling_mean_7"]

_EULER = 0.5772156649015329


def average_path(n: np.ndarray | float) -> np.ndarray:
    """c(n): mean path length of an unsuccessful search in a binary search tree of n points."""
    n = np.asarray(n, dtype=np.float64)
    out = np.zeros_like(n)
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + _EULER) - 2.0 * (n[big] - 1.0) / n[big]
    out[n == 2] = 1.0
    return out


def grow_tree(x: np.ndarray, rng: np.random.Generator, depth_limit: int) -> dict[str, np.ndarray]:
    """Random splits on non-constant features until a node is pure, single or at the depth limit."""
    feature, threshold, left, right, size, depth = [], [], [], [], [], []
    stack = [(np.arange(len(x)), 0, None, False)]
    while stack:
        idx, d, parent, is_right = stack.pop()
        node = len(feature)
        feature.append(-1)
        threshold.append(0.0)
        left.append(-1)
        right.append(-1)
        size.append(len(idx))
        depth.append(d)
        if parent is not None:
            (right if is_right else left)[parent] = node
        if d >= depth_limit or len(idx) <= 1:
            continue
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if not len(usable):
            continue
        f = int(rng.choice(usable))
        t = float(rng.uniform(lo[f], hi[f]))
        goes_left = sub[:, f] < t
        feature[node], threshold[node] = f, t
        stack.append((idx[~goes_left], d + 1, node, True))
        stack.append((idx[goes_left], d + 1, node, False))
    return {"feature": np.array(feature, np.int32), "threshold": np.array(threshold),
            "left": np.array(left, np.int32), "right": np.array(right, np.int32),
            "size": np.array(size, np.int32), "depth": np.array(depth, np.int32)}


def path_lengths(tree: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """Depth of the leaf each row reaches plus c(leaf size), vectorised over rows."""
    node = np.zeros(len(x), dtype=np.int64)
    rows = np.arange(len(x))
    for _ in range(int(tree["depth"].max()) + 1):
        f = tree["feature"][node]
        inner = f >= 0
        if not inner.any():
            break
        go_left = x[rows, np.maximum(f, 0)] < tree["threshold"][node]
        nxt = np.where(go_left, tree["left"][node], tree["right"][node])
        node = np.where(inner, nxt, node)
    return tree["depth"][node] + average_path(tree["size"][node])


_TREE_SCHEMA = StructType([
    StructField("tree", IntegerType()), StructField("feature", ArrayType(IntegerType())),
    StructField("threshold", ArrayType(DoubleType())), StructField("left", ArrayType(IntegerType())),
    StructField("right", ArrayType(IntegerType())), StructField("size", ArrayType(IntegerType())),
    StructField("depth", ArrayType(IntegerType())),
])


def tree_samples(rows: DataFrame, n: int, n_trees: int, m: int, seed: int) -> DataFrame:
    """The ``m`` rows of each tree: those of the whole table with the lowest hash of (seed, tree, id).

    A row first joins the trees whose hash is below a cut that leaves a few more than ``m`` rows, so
    only these reach the exact choice, whatever the table's size.
    """
    share = min(1.0, (m + 8 * math.sqrt(m) + 8) / max(n, 1))
    place = F.xxhash64(F.lit(seed), F.col("tree"), F.col("id"))
    cut = F.lit(int(-2 ** 63 + share * (2 ** 64 - 1)) if share < 1 else 2 ** 63 - 1)
    trees = F.filter(F.sequence(F.lit(0), F.lit(n_trees - 1)), lambda t: F.xxhash64(F.lit(seed), t, F.col("id")) <= cut)
    return (rows.withColumn("tree", F.explode(trees)).withColumn("place", place)
            .withColumn("n", F.row_number().over(W.partitionBy("tree").orderBy("place", "id")))
            .filter(F.col("n") <= m).drop("n"))


def fit_forest(rows: DataFrame, features: list[str] = FEATURES, n_trees: int = N_TREES,
               max_samples: int = MAX_SAMPLES, seed: int = 42) -> dict:
    """Grow the forest on executors; returns the trees and the sample size m (model-sized).

    Every tree has its own sample of the whole table and is grown where its sample is.
    """
    n = rows.count()
    m = min(max_samples, n)
    depth_limit = int(math.ceil(math.log2(m))) if m > 1 else 0

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["place", "id"])
        tree = int(pdf["tree"].iloc[0])
        grown = grow_tree(pdf[features].to_numpy(dtype=np.float64), np.random.default_rng([seed, tree]), depth_limit)
        return pd.DataFrame([{"tree": tree, **grown}])

    samples = tree_samples(rows.select("id", *features), n, n_trees, m, seed)
    trees = samples.groupBy("tree").applyInPandas(grow, _TREE_SCHEMA).collect()
    forest = [{k: np.asarray(r[k]) for k in ("feature", "threshold", "left", "right", "size", "depth")}
              for r in sorted(trees, key=lambda r: r["tree"])]
    return {"trees": forest, "m": m}


def exact_quantile(values: DataFrame, column: str, q: float, most: int = 10_000) -> float | None:
    """The linearly interpolated quantile of a column; null for an empty table.

    Rows are counted per distinct value, so ties cost nothing. Counts below a few cut points then tell which
    range holds the quantile's place, again and again until at most ``most`` distinct values are left. Only
    these reach the driver.
    """
    counted = values.select(F.col(column).alias("x")).dropna().groupBy("x").agg(F.count("*").alias("n")).checkpoint()
    distinct, total = counted.agg(F.count("*"), F.sum("n")).first()
    if not distinct:
        return None
    at = q * (total - 1)
    place, below, inside = math.floor(at), 0, counted
    while distinct > most:
        cuts = inside.agg(F.percentile_approx("x", [i / 64 for i in range(1, 64)], 10_000)).first()[0]
        cuts = sorted({*cuts, inside.agg(F.max("x")).first()[0]})
        up_to = inside.agg(*[F.sum(F.when(F.col("x") <= c, F.col("n"))) for c in cuts]).first()
        range_at = next(i for i, n in enumerate(up_to) if below + n > place)
        inside = inside.filter(F.col("x") <= cuts[range_at])
        if range_at:
            inside, below = inside.filter(F.col("x") > cuts[range_at - 1]), below + up_to[range_at - 1]
        distinct = inside.count()
    for value, n in inside.orderBy("x").collect():
        below += n
        if below > place:
            break
    if at == place or below > place + 1:
        return value
    return value + (at - place) * (counted.filter(F.col("x") > value).agg(F.min("x")).first()[0] - value)


def scorer(spark: SparkSession, forest: dict, features: list[str] = FEATURES) -> Column:
    """A row's anomaly score 2^(-E[h] / c(m)), from its feature columns."""
    shared = spark.sparkContext.broadcast(forest)

    @F.pandas_udf(DoubleType())
    def score(*columns: pd.Series) -> pd.Series:
        trees, x = shared.value["trees"], np.column_stack(columns)
        depth = sum((path_lengths(tree, x) for tree in trees), np.zeros(len(x))) / max(len(trees), 1)
        norm = float(average_path(np.array([shared.value["m"]]))[0]) or 1.0
        return pd.Series(np.power(2.0, -depth / norm))
    return score(*[number(c) for c in features])


def number(feature: str) -> Column:
    """A feature as the forest reads it: a double, null as 0."""
    return F.coalesce(F.col(feature).cast("double"), F.lit(0.0))


def isolation_forest(spark: SparkSession, rows: DataFrame, features: list[str] = FEATURES,
                     n_trees: int = N_TREES, max_samples: int = MAX_SAMPLES, seed: int = 42,
                     contamination: float = CONTAMINATION) -> DataFrame:
    """All columns with ``score`` and ``forest_flag``, set if the score is strictly above the (1 - contamination) quantile."""
    rows = spread(rows, spark).checkpoint()
    forest = fit_forest(rows.select("id", *[number(c).alias(c) for c in features]), features, n_trees, max_samples, seed)
    scored = rows.withColumn("score", scorer(spark, forest, features)).checkpoint()
    threshold = exact_quantile(scored, "score", 1.0 - contamination)
    above = F.lit(False) if threshold is None else F.col("score") > threshold
    return scored.withColumn("forest_flag", above)
