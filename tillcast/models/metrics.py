"""Forecast error metrics on the original scale, in one aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def forecast_metrics(pairs: DataFrame, actual: str = "y", predicted: str = "p") -> DataFrame:
    """n, RMSE, MAE and a zero-safe MAPE (the denominator is 1 where the actual is 0)."""
    y = F.col(actual).cast("double")
    p = F.col(predicted).cast("double")
    err = y - p
    d = F.when(y == 0, F.lit(1.0)).otherwise(y)
    return pairs.filter(y.isNotNull() & p.isNotNull()).agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        (F.lit(100.0) * F.avg(F.abs(err / d))).alias("mape"))
