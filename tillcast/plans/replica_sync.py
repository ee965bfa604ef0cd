"""Copying the sales table and the top stored anomalies to a second store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, LongType, StructField, StructType, TimestampNTZType

from tillcast.schemas import SALES, ZSCORE
from tillcast.sources.replica import (ensure_table, read_table, replace_table, replica_sales_rows,
                                      top_flagged_anomalies)

REPLICA_SALES = StructType([f for name in
                            ["sale_date", "store_id", "product_id", "total_quantity", "total_revenue", "lag_1",
                             "lag_7", "rolling_mean_7", "avg_price", "promo_flag", "day_of_week"]
                            for f in SALES.fields if f.name == name])

REPLICA_ANOMALIES = StructType([
    StructField("source_id", LongType()), StructField("store_id", LongType()),
    StructField("product_id", LongType()), StructField("anomaly_flag", BooleanType()),
    StructField("z_score", ZSCORE), StructField("detected_at", TimestampNTZType()),
])

SALES_BATCH = 1000
ANOMALY_BATCH = 1000
TOP_N = 50_000


def replicate_sales(spark: SparkSession, sales: DataFrame, fmt: str, options: dict,
                    batch_size: int = SALES_BATCH) -> DataFrame:
    ensure_table(spark, REPLICA_SALES, fmt, options)
    replace_table(replica_sales_rows(sales, REPLICA_SALES), fmt, options, batch_size)
    return read_table(spark, fmt, options, REPLICA_SALES)


def replicate_top_anomalies(spark: SparkSession, log: DataFrame, fmt: str, options: dict,
                            copied_at: dt.datetime, n: int = TOP_N,
                            batch_size: int = ANOMALY_BATCH) -> DataFrame:
    ensure_table(spark, REPLICA_ANOMALIES, fmt, options)
    replace_table(top_flagged_anomalies(log, n, copied_at), fmt, options, batch_size)
    return read_table(spark, fmt, options, REPLICA_ANOMALIES)


def replica_sync(spark: SparkSession, sales: DataFrame, log: DataFrame, fmt: str, sales_options: dict,
                 anomaly_options: dict, copied_at: dt.datetime, n: int = TOP_N) -> DataFrame:
    """Create replica tables if absent, replace both, and return the copied anomalies."""
    replicate_sales(spark, sales, fmt, sales_options)
    return replicate_top_anomalies(spark, log, fmt, anomaly_options, copied_at, n)
