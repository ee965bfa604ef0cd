"""Replaying past weeks with both forecasters, to see which one suits each series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.models import lstm
from tillcast.models.recursive import recursive_forecast
from tillcast.models.seasonal import seasonal_forecast
from tillcast.operators.features import SERIES
from tillcast.operators.recent import latest_sequence
from tillcast.plans.training_run import train_sequence_model

DAYS = 7
RUN = [*SERIES, "cutoff"]


def known_at(sales: DataFrame, cutoffs: list[dt.date]) -> DataFrame:
    """The rows dated up to each cutoff, so that every series and cutoff is forecast like a series of its own."""
    dates = F.array(*[F.lit(c) for c in cutoffs])
    return sales.withColumn("cutoff", F.explode(F.filter(dates, lambda c: c >= F.col("sale_date"))))


def both_forecasts(past: DataFrame, model) -> DataFrame:
    """Seven days after each series' latest row, by the seasonal and by the sequence model."""
    seasonal = seasonal_forecast(past, DAYS, RUN).withColumn("method", F.lit("seasonal"))
    sequence = recursive_forecast(latest_sequence(past, RUN), model, DAYS, RUN).select(
        *RUN, F.col("date").alias("ds"), F.col("prediction").alias("yhat"), F.lit("sequence").alias("method"))
    return seasonal.unionByName(sequence, allowMissingColumns=True)


def forecast_backtest(spark: SparkSession, sales: DataFrame, cutoffs: list[dt.date], seed: int = 42, max_epochs: int = 50,
                      hidden: int = lstm.HIDDEN) -> DataFrame:
    """Every forecast of a day with a known quantity, with that quantity and whether its method is preferred for the series.

    The sequence model is trained once, on rows up to the first cutoff. The method with the lower mean absolute error
    over the days that both forecast is preferred; the seasonal one on a tie, or where it is alone.
    """
    model = train_sequence_model(spark, sales.filter(F.col("sale_date") <= min(cutoffs)), seed=seed, max_epochs=max_epochs, hidden=hidden)
    actual = (sales.filter(F.col("sale_date") > min(cutoffs)).groupBy(*SERIES, F.col("sale_date").alias("ds"))
              .agg(F.max_by("total_quantity", "id").alias("y")).filter("y is not null"))
    made = both_forecasts(known_at(sales, cutoffs), model).join(actual, [*SERIES, "ds"]).checkpoint()
    miss = lambda method: F.max(F.when(F.col("method") == method, F.abs(F.col("y") - F.col("yhat"))))
    days = made.groupBy(*RUN, "ds").agg(miss("seasonal").alias("seasonal"), miss("sequence").alias("sequence"))
    better = (days.filter("seasonal is not null and sequence is not null").groupBy(*SERIES)
              .agg((F.avg("sequence") < F.avg("seasonal")).alias("sequence_better")))
    chosen = F.when(F.coalesce("sequence_better", F.lit(False)), "sequence").otherwise("seasonal")
    return made.join(better, SERIES, "left").select(
        *RUN, "method", "ds", "y", "yhat", "yhat_lower", "yhat_upper", (F.col("method") == chosen).alias("preferred"))


def method_errors(backtest: DataFrame) -> DataFrame:
    """Per method: forecasts, mean absolute error, and the share of quantities within the interval, if it has one."""
    miss = F.abs(F.col("y") - F.col("yhat"))
    return backtest.groupBy("method").agg(
        F.count("*").alias("n"), F.avg(miss).alias("mae"),
        F.avg(F.col("y").between(F.col("yhat_lower"), F.col("yhat_upper")).cast("double")).alias("coverage"))
