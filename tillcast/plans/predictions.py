"""Saving forecasts to the predictions table without repeating keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.ids import assign_ids, max_id
from tillcast.functions.numeric import half_up
from tillcast.schemas import PREDICTIONS

KEY = ["product_id", "store_id", "predicted_date"]


def save_predictions(spark: SparkSession, forecasts: DataFrame, path: str, created_at: dt.datetime,
                     value_col: str = "yhat", date_col: str = "ds") -> int:
    """Append forecasts whose (product, store, date) is not saved yet; returns rows appended.

    Existing rows with a null store match nothing, as an equi-join on null never matches.
    """
    existing = spark.read.parquet(path)
    new = forecasts.select(F.col("product_id").cast("bigint").alias("product_id"),
                           F.col("store_id").cast("bigint").alias("store_id"),
                           F.col(date_col).alias("predicted_date"),
                           half_up(F.col(value_col), 2).alias("predicted_demand"))
    fresh = new.join(existing.select(*KEY), KEY, "left_anti").dropDuplicates(KEY).checkpoint()
    rows = assign_ids(fresh, KEY, max_id(existing))
    out = rows.select(*[F.col(c) for c in PREDICTIONS.names if c != "created_at"],
                      F.lit(created_at).cast("timestamp_ntz").alias("created_at"))
    out.write.mode("append").parquet(path)
    return fresh.count()
