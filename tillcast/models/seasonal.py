"""Per-series trend plus weekly seasonality forecasts, one model per series in one job.

The fit is an additive model in the manner of Taylor and Letham ("Forecasting at
Scale", 2018): a piecewise-linear trend with up to 25 changepoints spread over
the first 80% of the history, plus weekly Fourier terms of order 3, with no
daily or yearly terms. It is solved as penalised least squares (a ridge on the
changepoint deltas and the seasonal terms keeps it solvable with two rows or
missing weekdays). The 80% interval is calibrated on each series' own latest days:
a first fit without them shows how far its forecasts miss. Each series is one ``applyInPandas`` group; a daily
series holds one row per day, so a group always fits in memory.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from tillcast.operators.features import SERIES
from tillcast.session import spread

N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
FOURIER_ORDER = 3
INTERVAL = 0.8
INTERVAL_Z = 1.2815515655446004  # two-sided 80% normal interval
HELD_OUT, LEAST_HELD_OUT = 60, 10
DELTA_PENALTY = 10.0
SEASON_PENALTY = 1e-4
BASE_PENALTY = 1e-9

FORECAST_SCHEMA = StructType([
    StructField("product_id", LongType()), StructField("store_id", LongType()), StructField("ds", DateType()),
    StructField("yhat", DoubleType()), StructField("yhat_lower", DoubleType()),
    StructField("yhat_upper", DoubleType()),
])


def _weekly(day_numbers: np.ndarray) -> np.ndarray:
    cols = []
    for k in range(1, FOURIER_ORDER + 1):
        angle = 2.0 * np.pi * k * day_numbers / 7.0
        cols += [np.sin(angle), np.cos(angle)]
    return np.column_stack(cols)


def _changepoints(t: np.ndarray) -> np.ndarray:
    hist = int(np.floor(len(t) * CHANGEPOINT_RANGE))
    n_cp = min(N_CHANGEPOINTS, max(hist - 1, 0))
    if n_cp <= 0:
        return np.zeros(0)
    idx = np.round(np.linspace(0, hist - 1, n_cp + 1)).astype(int)[1:]
    return t[idx]


def _design(t: np.ndarray, cps: np.ndarray, day_numbers: np.ndarray) -> np.ndarray:
    hinge = np.maximum(t[:, None] - cps[None, :], 0.0) if len(cps) else np.zeros((len(t), 0))
    return np.column_stack([np.ones_like(t), t, hinge, _weekly(day_numbers)])


def _fit(days: np.ndarray, ys: np.ndarray):
    """The fitted curve and its standard error for a single new value, as functions of day numbers."""
    start, span = days[0], max(days[-1] - days[0], 1.0)
    t = (days - start) / span
    cps = _changepoints(t)
    a = _design(t, cps, days)
    penalty = np.concatenate([[BASE_PENALTY, BASE_PENALTY], np.full(len(cps), DELTA_PENALTY),
                              np.full(2 * FOURIER_ORDER, SEASON_PENALTY)])
    inverse = np.linalg.inv(a.T @ a + np.diag(penalty))
    beta = inverse @ (a.T @ ys)
    resid = ys - a @ beta
    spent = float((a @ inverse * a).sum())  # degrees of freedom that the penalised fit uses up
    sigma = float(np.sqrt(resid @ resid / max(len(ys) - spent, 1)))
    design = lambda at: _design((at - start) / span, cps, at)
    spread_at = lambda x: sigma * np.sqrt(1 + (x @ inverse * x).sum(axis=1))
    return (lambda at: design(at) @ beta), (lambda at: spread_at(design(at)))


def interval_factor(days: np.ndarray, ys: np.ndarray) -> float:
    """How many standard errors hold INTERVAL of the forecasts' misses.

    The last tenth of the history, up to HELD_OUT rows, is forecast week by week from the rows before it. With
    under LEAST_HELD_OUT such rows, misses are taken to be normal.
    """
    held = min(len(days) // 10, HELD_OUT)
    if held < LEAST_HELD_OUT:
        return INTERVAL_Z
    misses, at = [], len(days) - held
    while at < len(days):
        until = int(np.searchsorted(days, days[at - 1] + 7, side="right"))
        until = max(until, at + 1)
        curve, error = _fit(days[:at], ys[:at])
        misses.append(np.abs(ys[at:until] - curve(days[at:until])) / np.maximum(error(days[at:until]), 1e-12))
        at = until
    misses = np.sort(np.concatenate(misses))
    return float(misses[min(int(np.ceil(INTERVAL * (len(misses) + 1))), len(misses)) - 1])


def fit_and_forecast(dates: np.ndarray, y: np.ndarray, periods: int,
                     last: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(future day numbers, yhat, lower, upper) for one series of at least 2 observations.

    The forecast starts after day ``last``, by default the last observed one.
    """
    order = np.argsort(dates, kind="stable")
    days = dates[order].astype(np.float64)
    y = y[order].astype(np.float64)
    scale = max(np.abs(y).max(), 1e-12)
    ys = y / scale
    curve, error = _fit(days, ys)
    future = (days[-1] if last is None else last) + np.arange(1, periods + 1, dtype=np.float64)
    yhat = curve(future)
    half = interval_factor(days, ys) * error(future)
    return future.astype(np.int64), yhat * scale, (yhat - half) * scale, (yhat + half) * scale


_EPOCH = dt.date(1970, 1, 1)


def seasonal_forecast(sales: DataFrame, periods: int = 7, keys: list[str] = ["product_id", "store_id"]) -> DataFrame:
    """Forecast ``periods`` days after each series' last sale date; series with under 2 quantities give none."""
    history = sales.select(
        *keys, F.unix_date("sale_date").alias("day"), F.col("total_quantity").cast("double").alias("y"))
    schema = StructType([history.schema[k] for k in keys] + [f for f in FORECAST_SCHEMA if f.name not in SERIES])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        last = pdf["day"].max()
        pdf = pdf.dropna(subset=["y"])
        if len(pdf) < 2:
            return pd.DataFrame({c: [] for c in schema.names})
        future, yhat, lower, upper = fit_and_forecast(pdf["day"].to_numpy(), pdf["y"].to_numpy(), periods, last)
        return pd.DataFrame({
            **{k: np.repeat(pdf[k].iloc[0], periods) for k in keys},
            "ds": [_EPOCH + dt.timedelta(days=int(d)) for d in future],
            "yhat": yhat, "yhat_lower": np.minimum(lower, yhat), "yhat_upper": np.maximum(upper, yhat)})
    return spread(history, sales.sparkSession, *keys).groupBy(*keys).applyInPandas(run, schema)


# Integer hash that Spark and SQL engines can both repeat exactly (2^31 - 1 is prime).
_PRIME = 2147483647


def jitter(seed: F.Column, product_id: F.Column, store_id: F.Column, ds: F.Column) -> F.Column:
    """A repeatable number in [0.8, 1.2) from the seed, the series and the date."""
    h = F.pmod(seed.cast("bigint"), F.lit(_PRIME))
    for part in (product_id, store_id, F.unix_date(ds)):
        h = F.pmod(h * F.lit(1000003) + F.pmod(part.cast("bigint"), F.lit(_PRIME)), F.lit(_PRIME))
    h = F.pmod(h * F.lit(48271), F.lit(_PRIME))
    return F.lit(0.8) + F.lit(0.4) * h.cast("double") / F.lit(float(_PRIME))


def short_history_forecast(requests: DataFrame, sales: DataFrame, run_date: dt.date, periods: int = 7,
                           seed: int = 42, default_base: float = 10.0) -> DataFrame:
    """Fallback for requested series with fewer than 2 observations: jittered mean, fixed-ratio bounds."""
    series = (requests.filter((F.col("product_id") > 0) & (F.col("store_id") > 0))
              .select("product_id", "store_id").distinct())
    stats = (sales.filter(F.col("total_quantity").isNotNull())
             .groupBy("product_id", "store_id")
             .agg(F.count(F.lit(1)).alias("_n"), F.avg(F.col("total_quantity").cast("double")).alias("_mean")))
    short = (series.join(stats, ["product_id", "store_id"], "left")
             .filter(F.coalesce(F.col("_n"), F.lit(0)) < 2)
             .withColumn("base", F.coalesce(F.col("_mean"), F.lit(default_base))))
    dated = short.select("product_id", "store_id", "base",
                         F.explode(F.sequence(F.lit(0), F.lit(periods - 1))).alias("_i"))
    ds = F.date_add(F.lit(run_date), F.col("_i"))
    return dated.select(
        "product_id", "store_id", ds.alias("ds"),
        (F.col("base") * jitter(F.lit(seed), F.col("product_id"), F.col("store_id"), ds)).alias("yhat"),
        (F.lit(0.6) * F.col("base")).alias("yhat_lower"), (F.lit(1.4) * F.col("base")).alias("yhat_upper"))


def forecast_with_fallback(sales: DataFrame, series: DataFrame, run_date: dt.date, periods: int = 7,
                           seed: int = 42) -> DataFrame:
    """Model forecasts for series with 2+ values and the fallback for the rest, with a method column."""
    keys = ["product_id", "store_id"]
    wanted = series.select(*keys).distinct()
    history = sales.join(wanted, keys, "left_semi")
    modelled = seasonal_forecast(history, periods).withColumn("method", F.lit("model"))
    fallback = short_history_forecast(wanted, history, run_date, periods, seed).withColumn("method", F.lit("fallback"))
    return modelled.unionByName(fallback)


SHORT_HISTORY_FORECAST_SQL = """
WITH series AS (
  SELECT DISTINCT product_id, store_id FROM forecast_requests WHERE product_id > 0 AND store_id > 0
), stats AS (
  SELECT product_id, store_id, count(*) AS n, avg(total_quantity::DOUBLE) AS m
  FROM daily_sales WHERE total_quantity IS NOT NULL GROUP BY product_id, store_id
), short AS (
  SELECT s.product_id, s.store_id, coalesce(m, 10.0) AS base
  FROM series s LEFT JOIN stats USING (product_id, store_id) WHERE coalesce(n, 0) < 2
), dated AS (
  SELECT product_id, store_id, base, (DATE '{run_date}' + i * INTERVAL 1 DAY)::DATE AS ds
  FROM short, range(0, {periods}) t(i)
), hashed AS (
  SELECT *, ((((({seed} % 2147483647) * 1000003 + product_id % 2147483647) % 2147483647 * 1000003
              + store_id % 2147483647) % 2147483647 * 1000003
              + (ds - DATE '1970-01-01') % 2147483647) % 2147483647 * 48271) % 2147483647 AS h
  FROM dated
)
SELECT product_id, store_id, ds, base * (0.8 + 0.4 * h::DOUBLE / 2147483647.0) AS yhat,
       0.6 * base AS yhat_lower, 1.4 * base AS yhat_upper
FROM hashed
"""
