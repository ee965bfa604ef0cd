"""Saved forecasts against what was sold later, and stock levels that follow from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.operators.inventory import LEAD_TIME_DAYS, SAFETY_FACTOR

SERIES = ["product_id", "store_id"]


def forecast_accuracy(forecasts: DataFrame, sales: DataFrame) -> DataFrame:
    """Error of saved forecasts per store and day of the horizon.

    A run is every forecast of a series saved at one time; its first date is day 1. The actual value is
    the latest entry for the same product, store and date. Forecasts without one are left out.
    """
    run = Window.partitionBy(*SERIES, "created_at")
    day = F.date_diff("predicted_date", F.min("predicted_date").over(run)) + 1
    dated = forecasts.filter("store_id is not null").select(
        *SERIES, F.col("predicted_date").alias("sale_date"), F.col("predicted_demand").cast("double").alias("p"),
        day.alias("horizon_day"))
    actual = sales.groupBy(*SERIES, "sale_date").agg(F.max_by("total_quantity", "id").cast("double").alias("y"))
    error = F.col("y") - F.col("p")
    return (dated.join(actual, [*SERIES, "sale_date"]).dropna(subset=["p", "y"]).groupBy("store_id", "horizon_day").agg(
        F.count("*").alias("n"), F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(F.abs(error)).alias("mae"),
        (100 * F.avg(F.abs(error / F.when(F.col("y") == 0, 1.0).otherwise(F.col("y"))))).alias("mape")))


def reorder_plan(forecasts: DataFrame, sales: DataFrame, safety_factor: float = SAFETY_FACTOR,
                 lead_time: int = LEAD_TIME_DAYS) -> DataFrame:
    """Safety stock and reorder point per series, from its latest forecast run and its last seven sales rows."""
    demand = forecasts.filter("store_id is not null").groupBy(*SERIES, "created_at").agg(
        F.avg(F.col("predicted_demand").cast("double")).alias("demand"))
    latest = demand.groupBy(*SERIES).agg(
        F.max_by("demand", F.struct(F.col("created_at").isNotNull(), "created_at")).alias("forecast_demand")).dropna()
    newest = Window.partitionBy(*SERIES).orderBy(F.desc("sale_date"), F.desc("id"))
    recent = (sales.select(*SERIES, "total_quantity", F.row_number().over(newest).alias("n")).filter("n <= 7")
              .groupBy(*SERIES).agg(F.avg("total_quantity").alias("recent")))
    mean = F.when(F.coalesce("recent", F.lit(0.0)) == 0, F.col("forecast_demand")).otherwise(F.col("recent"))
    safety = safety_factor * F.col("rolling_mean")
    return latest.join(recent, SERIES, "left").withColumn("rolling_mean", mean).select(
        *SERIES, "forecast_demand", "rolling_mean", safety.alias("safety_stock"),
        (lead_time * F.col("forecast_demand") + safety).alias("reorder_point"))


def requested_series(requests: DataFrame, sales: DataFrame) -> DataFrame:
    """Dated quantities of every series that a valid forecast request names, each row once."""
    named = requests.filter("product_id > 0 and store_id > 0").select(
        *[F.col(c).cast("long").alias(c) for c in SERIES]).distinct()
    return sales.join(named, SERIES, "left_semi").select(
        "id", *SERIES, F.col("sale_date").alias("ds"), F.col("total_quantity").alias("y"))


FORECAST_ACCURACY_SQL = """
WITH f AS (SELECT *, predicted_date - min(predicted_date) OVER (PARTITION BY product_id, store_id, created_at) + 1 AS horizon_day
           FROM demand_forecasts WHERE store_id IS NOT NULL),
s AS (SELECT * FROM recent_sales QUALIFY row_number() OVER (PARTITION BY product_id, store_id, sale_date ORDER BY id DESC) = 1),
pairs AS (SELECT f.store_id, f.horizon_day, s.total_quantity::DOUBLE AS y, f.predicted_demand::DOUBLE AS p
          FROM f JOIN s ON f.product_id = s.product_id AND f.store_id = s.store_id AND f.predicted_date = s.sale_date
          WHERE s.total_quantity IS NOT NULL AND f.predicted_demand IS NOT NULL)
SELECT store_id, horizon_day, count(*) AS n, sqrt(avg((y - p) ** 2)) AS rmse, avg(abs(y - p)) AS mae,
       100 * avg(abs((y - p) / CASE WHEN y = 0 THEN 1 ELSE y END)) AS mape
FROM pairs GROUP BY ALL
"""

REORDER_PLAN_SQL = """
WITH ranked AS (SELECT *, rank() OVER (PARTITION BY product_id, store_id ORDER BY created_at DESC NULLS LAST) AS r
                FROM demand_forecasts WHERE store_id IS NOT NULL),
f AS (SELECT product_id, store_id, avg(predicted_demand::DOUBLE) AS forecast_demand FROM ranked WHERE r = 1
      GROUP BY ALL HAVING forecast_demand IS NOT NULL),
last7 AS (SELECT * FROM daily_sales
          QUALIFY row_number() OVER (PARTITION BY product_id, store_id ORDER BY sale_date DESC, id DESC) <= 7),
m AS (SELECT product_id, store_id, avg(total_quantity) AS recent FROM last7 GROUP BY ALL),
j AS (SELECT f.*, CASE WHEN coalesce(recent, 0) = 0 THEN forecast_demand ELSE recent END AS rolling_mean
      FROM f LEFT JOIN m USING (product_id, store_id))
SELECT product_id, store_id, forecast_demand, rolling_mean, 0.2 * rolling_mean AS safety_stock,
       3 * forecast_demand + 0.2 * rolling_mean AS reorder_point FROM j
"""

REQUESTED_SERIES_SQL = """
SELECT id, product_id, store_id, sale_date AS ds, total_quantity AS y FROM daily_sales
WHERE (product_id, store_id) IN (SELECT (product_id, store_id) FROM forecast_requests WHERE product_id > 0 AND store_id > 0)
"""
