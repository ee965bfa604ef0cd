"""Forecast horizons: future calendars, 7- and 30-day block summaries, bands and charts.

A daily forecast is a DataFrame with the group keys, ``day`` (1-based step),
``date`` and ``predicted_demand``. Block numbers are ``(day - 1) // size + 1``, so
a 90-day horizon has twelve full weeks and a 6-day thirteenth, and three
30-day blocks whatever the calendar months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numeric import round_double

BAND_GROWTH = 0.002
BAND_UPPER = 1.15
BAND_LOWER = 0.85


def steps(days: int) -> F.Column:
    return F.explode(F.sequence(F.lit(0), F.lit(days - 1)))


def horizon_columns(origin: F.Column, i: F.Column) -> list[F.Column]:
    return [F.date_add(origin, i + 1).alias("date"), (i + 1).cast("int").alias("day"),
            (F.floor(i / 7) + 1).cast("int").alias("week"), (F.floor(i / 30) + 1).cast("int").alias("month")]


def forecast_calendar(sales: DataFrame, days: int, keys: list[str] = ["store_id"]) -> DataFrame:
    """Each group's future dates after its latest sale date, with day, week and 30-day block."""
    origins = sales.groupBy(*keys).agg(F.max("sale_date").alias("_origin"))
    stepped = origins.select(*keys, "_origin", steps(days).alias("_i"))
    return stepped.select(*keys, *horizon_columns(F.col("_origin"), F.col("_i")))


def forecast_blocks(daily: DataFrame, size: int, name: str, keys: list[str] = ["store_id"]) -> DataFrame:
    """Per group and block of ``size`` days: first and last date, mean and total demand.

    Daily values are rounded to 2 places first, then the block total and mean again.
    """
    v = round_double(F.col("predicted_demand"), 2)
    block = (F.floor((F.col("day") - 1) / size) + 1).cast("int")
    return (daily.withColumn(name, block).withColumn("_v", v)
            .groupBy(*keys, name)
            .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"),
                 round_double(F.avg("_v"), 2).alias("avg_demand"),
                 round_double(F.sum("_v"), 2).alias("total_demand")))


def forecast_weekly(daily: DataFrame, keys: list[str] = ["store_id"]) -> DataFrame:
    return forecast_blocks(daily, 7, "week", keys)


def forecast_monthly(daily: DataFrame, keys: list[str] = ["store_id"]) -> DataFrame:
    return forecast_blocks(daily, 30, "month", keys)


def forecast_band(daily: DataFrame, keys: list[str] = ["store_id"]) -> DataFrame:
    """A heuristic band widening by 0.2% a day; it is not a statistical interval."""
    v = F.col("predicted_demand").cast("double")
    i = (F.col("day") - 1).cast("double")
    return daily.select(*keys, "day", v.alias("predicted_demand"),
                        (v * (1 - BAND_GROWTH * i) * BAND_LOWER).alias("lower"),
                        (v * (1 + BAND_GROWTH * i) * BAND_UPPER).alias("upper"))


def actual_vs_forecast(sales: DataFrame, daily: DataFrame, start_date: dt.date, end_date: dt.date,
                       keys: list[str] = ["store_id"]) -> DataFrame:
    """Recent actuals and the forecast on one date axis, told apart by ``kind``."""
    actual = (sales.filter(F.col("sale_date").between(F.lit(start_date), F.lit(end_date)))
              .select(*keys, F.lit("actual").alias("kind"), F.col("sale_date").alias("date"),
                      F.col("total_quantity").cast("double").alias("value")))
    forecast = daily.select(*keys, F.lit("forecast").alias("kind"), "date",
                            F.col("predicted_demand").cast("double").alias("value"))
    return actual.unionByName(forecast)


FORECAST_CALENDAR_SQL = """
WITH o AS (SELECT store_id, max(sale_date) AS origin FROM daily_sales GROUP BY store_id)
SELECT store_id, (origin + (i + 1) * INTERVAL 1 DAY)::DATE AS date, (i + 1)::INT AS day,
       (i // 7 + 1)::INT AS week, (i // 30 + 1)::INT AS month
FROM o, range(0, {days}) t(i)
"""
