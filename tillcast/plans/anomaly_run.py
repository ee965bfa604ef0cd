"""The anomaly detection run: z-score and isolation forest over every sales row."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.numeric import half_up
from tillcast.models.isolation_forest import isolation_forest
from tillcast.operators.anomalies import (anomaly_counts, anomaly_records, fill_feature_nulls,
                                          most_anomalous_stores, top_anomalies_detail, with_zscore)
from tillcast.operators.features import refresh_features
from tillcast.schemas import ANOMALIES

log = logging.getLogger(__name__)


def score_sales(spark: SparkSession, sales: DataFrame, seed: int = 42) -> DataFrame:
    """Every row of a non-constant store with z, both flags and the detector inputs."""
    return isolation_forest(spark, detector_inputs(sales), seed=seed)


def detector_inputs(sales: DataFrame) -> DataFrame:
    """Forest features and z-score of every row of a non-constant store.

    Stores leave whole, so the features, which look back within a store's series, do not change.
    """
    return fill_feature_nulls(refresh_features(with_zscore(sales)), "z_score", "zscore_flag")


def save_anomalies(spark: SparkSession, flagged: DataFrame, path: str, detected_at: dt.datetime) -> int:
    """Replace the anomalies table with ``flagged`` rows (z at 4 places) and return the saved count."""
    records = anomaly_records(flagged, detected_at).select(*ANOMALIES.names)
    records.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).count()


def anomaly_detection_run(spark: SparkSession, sales: DataFrame, anomalies_path: str,
                          detected_at: dt.datetime, seed: int = 42):
    """Score, save the rows either detector flags, and return (flagged rows, reports)."""
    scored = score_sales(spark, sales, seed)
    flagged = scored.filter(F.col("zscore_flag") | F.col("forest_flag"))
    saved = save_anomalies(spark, flagged, anomalies_path, detected_at)
    result = flagged.select(
        "id", "store_id", "product_id", "sale_date", "total_quantity",
        half_up(F.col("z_score"), 4).alias("z_score"), "zscore_flag", "forest_flag",
        F.lit(True).alias("anomaly_flag"), F.lit(detected_at).cast("timestamp_ntz").alias("detected_at"))
    counts = anomaly_counts(scored).first().asDict()
    reports = {"saved": saved, "counts": counts,
               "top": [r.asDict() for r in top_anomalies_detail(scored).collect()],
               "stores": [r.asDict() for r in most_anomalous_stores(scored).collect()]}
    log.info("anomaly run: %d rows saved; flagged by z %d, by forest %d, by either %d", saved,
             counts["zscore_count"], counts["forest_count"], counts["either_count"])
    log.info("ten highest z: %s", [(r["id"], r["z_score"]) for r in reports["top"]])
    log.info("stores with most flags: %s", [(r["store_id"], r["n_flagged"]) for r in reports["stores"]])
    return result, reports
