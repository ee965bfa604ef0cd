"""Anomaly scoring by store z-score, flag combination and the anomaly reports.

The z-score takes per-store statistics with one partial aggregation (map-side
combine, so a hot store costs no more than any other) and joins them back; AQE
broadcasts the statistics when they are small and splits skewed partitions
when they are not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.labels import product_label, severity, store_label
from tillcast.functions.numeric import half_up

ZSCORE_THRESHOLD = 2.0


def with_zscore(sales: DataFrame, threshold: float = ZSCORE_THRESHOLD) -> DataFrame:
    """All columns with z of each row against its store's whole history, products pooled.

    Stores whose sample deviation is exactly 0 are dropped; stores with fewer than
    two values keep their rows with a null z.
    """
    q = F.col("total_quantity")
    stats = (sales.groupBy("store_id")
             .agg(F.avg(q).alias("_mean"), F.stddev_samp(q).alias("_sd"))
             .filter(F.col("_sd").isNull() | (F.col("_sd") != 0)))
    z = F.when(F.col("_sd").isNotNull(), (q - F.col("_mean")) / F.col("_sd"))
    return (sales.join(stats, "store_id")
            .select(*[sales[c] for c in sales.columns], z.alias("z_score"),
                    F.coalesce(F.abs(z) > threshold, F.lit(False)).alias("zscore_flag")))


def store_zscore(sales: DataFrame, threshold: float = ZSCORE_THRESHOLD) -> DataFrame:
    """The z-score and its flag for every row of a store that is not constant."""
    return with_zscore(sales, threshold).select("id", "store_id", "product_id", "sale_date", "total_quantity",
                                                "z_score", "zscore_flag")


def combine_anomaly_flags(scored: DataFrame) -> DataFrame:
    """Rows flagged by either detector, once each, with both flags."""
    return (scored.filter(F.col("zscore_flag") | F.col("forest_flag"))
            .select("id", "store_id", "product_id", "sale_date", "z_score", "zscore_flag", "forest_flag"))


def anomaly_counts(scored: DataFrame) -> DataFrame:
    return scored.agg(
        F.count_if("zscore_flag").alias("zscore_count"),
        F.count_if("forest_flag").alias("forest_count"),
        F.count_if(F.col("zscore_flag") | F.col("forest_flag")).alias("either_count"))


def _top(df: DataFrame, order, n: int) -> DataFrame:
    """First ``n`` rows in ``order`` with a 1-based rank.

    ``row_number() <= n`` is planned as a per-partition group limit before the
    single-partition exchange, so only n rows per task move.
    """
    w = Window.orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)


def top_anomalies_detail(scored: DataFrame, n: int = 10) -> DataFrame:
    flagged = scored.filter((F.col("zscore_flag") | F.col("forest_flag")) & F.col("z_score").isNotNull())
    return _top(flagged, [F.col("z_score").desc(), F.col("id").asc()], n).select(
        "rank", "id", "store_id", "product_id", "total_quantity", "z_score", "zscore_flag", "forest_flag")


def most_anomalous_stores(scored: DataFrame, n: int = 10) -> DataFrame:
    per_store = (scored.groupBy("store_id")
                 .agg(F.count_if(F.col("zscore_flag") | F.col("forest_flag")).alias("n_flagged"))
                 .filter(F.col("n_flagged") > 0))
    return _top(per_store, [F.col("n_flagged").desc(), F.col("store_id").asc()], n).select(
        "rank", "store_id", "n_flagged")


def check_limit(n: int, low: int = 1, high: int = 100) -> int:
    if isinstance(n, bool) or not isinstance(n, int) or not low <= n <= high:
        raise ValueError(f"limit must be an integer from {low} to {high}, got {n!r}")
    return n


def top_anomalies(log: DataFrame, n: int = 10) -> DataFrame:
    """Stored anomalies by signed z descending (nulls last, ties by id), first ``n``."""
    check_limit(n)
    flagged = log.filter(F.col("anomaly_flag"))
    return _top(flagged, [F.col("z_score").desc_nulls_last(), F.col("id").asc()], n).select(
        "rank", "id", "store_id", "product_id", "sale_date", "anomaly_flag", "z_score", "detected_at")


def anomaly_severity(log: DataFrame) -> DataFrame:
    z = F.col("z_score")
    return log.select("id", "z_score", F.abs(z).cast("decimal(10,4)").alias("abs_z"),
                      severity(z).alias("severity"))


def anomaly_map(top: DataFrame) -> DataFrame:
    z = F.col("z_score")
    return top.select("id", store_label(F.col("store_id")).alias("store_label"),
                      product_label(F.col("product_id")).alias("product_label"),
                      "z_score", F.abs(z).cast("decimal(10,4)").alias("abs_z"),
                      severity(z).alias("severity"))


def anomaly_alerts(top: DataFrame, review_above: int = 5) -> DataFrame:
    a = F.abs(F.col("z_score"))
    return (top.agg(F.count_if(a > 3).alias("critical_count"),
                    F.count_if((a > 2) & (a <= 3)).alias("high_count"),
                    F.count_if(F.col("z_score").isNull()).alias("unknown_count"),
                    F.count(F.lit(1)).alias("total"))
            .withColumn("review", F.col("total") > review_above))


def anomaly_store_summary(top: DataFrame) -> DataFrame:
    z = F.col("z_score")
    return (top.groupBy("store_id")
            .agg(F.count(z).alias("anomaly_count"),
                 half_up(F.avg(z), 3, 18).cast("double").alias("avg_z_score"),
                 half_up(F.max(z), 3, 18).cast("double").alias("max_z_score"))
            .select("store_id", store_label(F.col("store_id")).alias("store_label"),
                    "anomaly_count", "avg_z_score", "max_z_score"))


def anomaly_records(flagged: DataFrame, detected_at) -> DataFrame:
    """Rows of the anomalies table: z at 4 places, the sale date kept, one detection time."""
    return flagged.select(
        "id", "store_id", "product_id", "sale_date", F.lit(True).alias("anomaly_flag"),
        half_up(F.col("z_score"), 4).alias("z_score"),
        F.lit(detected_at).cast("timestamp_ntz").alias("detected_at"))


STORE_ZSCORE_SQL = """
WITH stats AS (
  SELECT store_id, avg(total_quantity) AS m, stddev_samp(total_quantity) AS sd
  FROM daily_sales GROUP BY store_id
  HAVING stddev_samp(total_quantity) IS NULL OR stddev_samp(total_quantity) <> 0
)
SELECT id, s.store_id, product_id, sale_date, total_quantity,
       CASE WHEN sd IS NOT NULL THEN (total_quantity - m) / sd END AS z_score,
       coalesce(abs(CASE WHEN sd IS NOT NULL THEN (total_quantity - m) / sd END) > 2, false) AS zscore_flag
FROM daily_sales s JOIN stats USING (store_id)
"""

TOP_ANOMALIES_SQL = """
SELECT row_number() OVER (ORDER BY z_score DESC NULLS LAST, id)::INT AS rank,
       id, store_id, product_id, sale_date, anomaly_flag, z_score, detected_at
FROM anomaly_log WHERE anomaly_flag
ORDER BY z_score DESC NULLS LAST, id LIMIT {n}
"""

ANOMALY_SEVERITY_SQL = """
SELECT id, z_score, abs(z_score)::DECIMAL(10,4) AS abs_z,
       CASE WHEN z_score IS NULL THEN 'Unknown' WHEN abs(z_score) > 3 THEN 'Critical'
            WHEN abs(z_score) > 2 THEN 'High' ELSE 'Medium' END AS severity
FROM anomaly_log
"""

ANOMALY_MAP_SQL = """
WITH top AS (""" + TOP_ANOMALIES_SQL.replace("{n}", "100") + """)
SELECT id, 'Store ' || store_id AS store_label, 'Product ' || product_id AS product_label,
       z_score, abs(z_score)::DECIMAL(10,4) AS abs_z,
       CASE WHEN z_score IS NULL THEN 'Unknown' WHEN abs(z_score) > 3 THEN 'Critical'
            WHEN abs(z_score) > 2 THEN 'High' ELSE 'Medium' END AS severity
FROM top
"""

ANOMALY_ALERTS_SQL = """
WITH top AS (""" + TOP_ANOMALIES_SQL.replace("{n}", "100") + """)
SELECT count_if(abs(z_score) > 3) AS critical_count,
       count_if(abs(z_score) > 2 AND abs(z_score) <= 3) AS high_count,
       count_if(z_score IS NULL) AS unknown_count, count(*) AS total, count(*) > 5 AS review
FROM top
"""

ANOMALY_STORE_SUMMARY_SQL = """
WITH top AS (""" + TOP_ANOMALIES_SQL.replace("{n}", "100") + """)
SELECT store_id, 'Store ' || store_id AS store_label, count(z_score) AS anomaly_count,
       round(CAST(sum(z_score) AS DECIMAL(38,4)) / nullif(count(z_score), 0), 3)::DOUBLE AS avg_z_score,
       round(max(z_score), 3)::DOUBLE AS max_z_score
FROM top GROUP BY store_id
"""


def fill_feature_nulls(sales: DataFrame, *more: str) -> DataFrame:
    """Detector inputs: missing price and stored features read as 0; quantity and columns in ``more`` stay as they are."""
    zero = F.lit(0).cast("decimal(10,2)")
    return sales.select("id", "store_id", "product_id", "sale_date", "total_quantity",
                        *[F.coalesce(F.col(c).cast("decimal(10,2)"), zero).alias(c)
                          for c in ("avg_price", "lag_1", "lag_7", "rolling_mean_7")], *more)


FILL_FEATURE_NULLS_SQL = """
WITH last_of_day AS (
  SELECT product_id, store_id, sale_date, arg_max_null(total_quantity, id) AS q
  FROM daily_sales GROUP BY product_id, store_id, sale_date
), f AS (
  SELECT s.*, a.q AS lag_1, b.q AS lag_7,
         CASE WHEN count(total_quantity) OVER w > 0 THEN
           round(CAST(sum(total_quantity) OVER w AS DECIMAL(38,6)) / count(total_quantity) OVER w, 2) END AS rm
  FROM daily_sales s
  LEFT JOIN last_of_day a ON a.product_id = s.product_id AND a.store_id = s.store_id
       AND a.sale_date = s.sale_date - INTERVAL 1 DAY
  LEFT JOIN last_of_day b ON b.product_id = s.product_id AND b.store_id = s.store_id
       AND b.sale_date = s.sale_date - INTERVAL 7 DAY
  WINDOW w AS (PARTITION BY s.product_id, s.store_id ORDER BY s.sale_date, s.id
               ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT id, store_id, product_id, sale_date, total_quantity,
       coalesce(avg_price, 0)::DECIMAL(10,2) AS avg_price, coalesce(lag_1, 0)::DECIMAL(10,2) AS lag_1,
       coalesce(lag_7, 0)::DECIMAL(10,2) AS lag_7, coalesce(rm, 0)::DECIMAL(10,2) AS rolling_mean_7
FROM f
"""
