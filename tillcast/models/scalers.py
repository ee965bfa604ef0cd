"""Train/validation split and standardisation of sequence samples, all inside Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.schemas import FEATURE_NAMES

SERIES = ["product_id", "store_id"]


def train_validation_split(samples: DataFrame, train_fraction: float = 0.8) -> DataFrame:
    """First floor(0.8 N) samples in (product, store, date, id) order train; the rest validate.

    Positions are computed per series, then offset by the cumulative sizes of the
    series before it; only the per-series counts (one row per series) pass through
    an unpartitioned window.
    """
    counts = samples.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(*SERIES).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*SERIES, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
                            F.sum("_n").over(Window.partitionBy()).alias("_total"))
    within = Window.partitionBy(*SERIES).orderBy("target_date", "target_id")
    pos = samples.withColumn("_pos", F.row_number().over(within))
    joined = pos.join(offsets, SERIES)
    cut = F.floor(F.col("_total") * F.lit(train_fraction))
    return (joined.withColumn("split", F.when(F.col("_offset") + F.col("_pos") <= cut, "train")
                              .otherwise("validation"))
            .drop("_pos", "_offset", "_total"))


def fit_scalers(train: DataFrame) -> DataFrame:
    """Mean and population deviation per feature over every (sample, step), and of the target.

    A deviation of 0 becomes a scale of 1. One aggregation pass; the result has 9 rows.
    """
    steps = train.select(F.posexplode("x").alias("t", "r"), "y")
    aggs = []
    for i, _ in enumerate(FEATURE_NAMES):
        v = F.col("r")[i].cast("double")
        aggs += [F.avg(v).alias(f"m{i}"), F.stddev_pop(v).alias(f"s{i}")]
    # The target counts once per sample: only at its first step.
    y = F.when(F.col("t") == 0, F.col("y").cast("double"))
    aggs += [F.avg(y).alias("mt"), F.stddev_pop(y).alias("st")]
    feature_stats = steps.agg(*aggs)
    rows = [F.struct(F.lit(name).alias("name"), F.lit(i).alias("position"), F.col(f"m{i}").alias("mean"),
                     F.col(f"s{i}").alias("sd")) for i, name in enumerate(FEATURE_NAMES)]
    rows.append(F.struct(F.lit("target").alias("name"), F.lit(len(FEATURE_NAMES)).alias("position"),
                         F.col("mt").alias("mean"), F.col("st").alias("sd")))
    stats = feature_stats.select(F.explode(F.array(*rows)).alias("s")).select("s.*")
    return stats.select("name", F.col("position").cast("int"), "mean",
                        F.when((F.col("sd") == 0) | F.col("sd").isNull(), 1.0).otherwise(F.col("sd")).alias("scale"))


def scaler_arrays(stats_rows) -> tuple[list[float], list[float], float, float]:
    """(feature means, feature scales, target mean, target scale) from the 9 collected rows."""
    by_pos = sorted(stats_rows, key=lambda r: r["position"])
    feats = by_pos[:len(FEATURE_NAMES)]
    target = by_pos[len(FEATURE_NAMES)]
    return ([float(r["mean"]) for r in feats], [float(r["scale"]) for r in feats],
            float(target["mean"]), float(target["scale"]))


def apply_scalers(samples: DataFrame, means: list[float], scales: list[float],
                  target_mean: float, target_scale: float) -> DataFrame:
    """Standardise every step of every sequence and the target with the training statistics."""
    m = F.array(*[F.lit(float(v)) for v in means])
    s = F.array(*[F.lit(float(v)) for v in scales])
    x_scaled = F.transform("x", lambda row: F.transform(
        row, lambda v, i: ((v.cast("double") - F.element_at(m, i + 1)) / F.element_at(s, i + 1)).cast("float")))
    y_scaled = ((F.col("y").cast("double") - F.lit(target_mean)) / F.lit(target_scale)).cast("float")
    return samples.select("*", x_scaled.alias("x_scaled"), y_scaled.alias("y_scaled"))
