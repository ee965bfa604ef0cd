"""Series features of the daily sales table.

Two feature families share names but differ, exactly as the stored table and
the sequence model use them:

* stored features (``calendar_lags``, ``rolling_mean_7``): lags are calendar
  days back, the rolling mean includes the row and counts partial frames;
* model features (``row_lags``, ``prior_rolling_stats``, ``feature_table``):
  lags are rows back and the rolling statistics cover the 7 rows before,
  needing all 7.

A series is ``(product_id, store_id)`` ordered by ``sale_date`` then ``id``. Every
window is partitioned by the series key, so each one is a single hash
exchange on that key followed by a sort inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.calendar import is_weekend, month, weekday0
from tillcast.functions.numeric import exact_mean, half_up
from tillcast.schemas import FEATURE_NAMES

SERIES = ["product_id", "store_id"]
KEY_COLS = ["id", "product_id", "store_id", "sale_date"]


def series_window(keys: list[str] = SERIES) -> Window:
    return Window.partitionBy(*keys).orderBy("sale_date", "id")


def row_lags(sales: DataFrame) -> DataFrame:
    """Quantity 1 and 7 rows earlier in the series, whatever the dates."""
    w = series_window()
    q = F.col("total_quantity")
    return sales.select(*KEY_COLS, F.lag(q, 1).over(w).alias("lag_1"), F.lag(q, 7).over(w).alias("lag_7"))


def rolling_mean_7_col() -> Column:
    """Mean of the non-null quantities of the row and its 6 preceding rows, half-up at 2 places."""
    w = series_window().rowsBetween(-6, 0)
    q = F.col("total_quantity")
    return exact_mean(F.sum(q).over(w), F.count(q).over(w), 2)


def rolling_mean_7(sales: DataFrame) -> DataFrame:
    return sales.select(*KEY_COLS, rolling_mean_7_col().alias("rolling_mean_7"))


def calendar_lag_col(days: int) -> Column:
    """Quantity of the series' row dated exactly ``days`` earlier (largest id if several).

    A range frame over the day number does the work of a self-join: it reads
    only the series' own sorted partition and never bridges gaps.
    """
    w = (Window.partitionBy(*SERIES).orderBy(F.unix_date("sale_date"))
         .rangeBetween(-days, -days))
    return F.max_by("total_quantity", "id").over(w)


def calendar_lags(sales: DataFrame) -> DataFrame:
    return sales.select(*KEY_COLS, calendar_lag_col(1).alias("lag_1"), calendar_lag_col(7).alias("lag_7"))


def refresh_features(sales: DataFrame) -> DataFrame:
    """Every sales row with calendar lags and the 7-row rolling mean rewritten."""
    cols = [c for c in sales.columns if c not in ("lag_1", "lag_7", "rolling_mean_7")]
    return sales.select(
        *cols,
        half_up(calendar_lag_col(1), 2).alias("lag_1"),
        half_up(calendar_lag_col(7), 2).alias("lag_7"),
        rolling_mean_7_col().alias("rolling_mean_7"),
    )


def _prior_stats(w: Window) -> tuple[Column, Column]:
    frame = w.rowsBetween(-7, -1)
    q = F.col("total_quantity")
    full = F.count(q).over(frame) == 7
    return (F.when(full, F.avg(q).over(frame)),
            F.when(full, F.stddev_samp(q).over(frame)))


def prior_rolling_stats(sales: DataFrame) -> DataFrame:
    """Mean and sample deviation of the 7 rows before each row; null unless all 7 are present."""
    mean, std = _prior_stats(series_window())
    return sales.select(*KEY_COLS, mean.alias("rolling_7"), std.alias("rolling_std"))


def calendar_features(sales: DataFrame) -> DataFrame:
    """Weekday (Monday 0), weekend flag and month recomputed from the date."""
    d = F.col("sale_date")
    return sales.select("id", "sale_date", weekday0(d).alias("day_of_week"),
                        is_weekend(d).alias("is_weekend"), month(d).alias("month"))


def model_features(sales: DataFrame) -> DataFrame:
    """Row lags, prior rolling statistics and calendar fields for every row (nothing dropped)."""
    w = series_window()
    q = F.col("total_quantity")
    mean, std = _prior_stats(w)
    d = F.col("sale_date")
    return sales.select(
        *KEY_COLS, "total_quantity",
        F.lag(q, 1).over(w).alias("lag_1"), F.lag(q, 7).over(w).alias("lag_7"),
        mean.alias("rolling_7"), std.alias("rolling_std"), "avg_price",
        weekday0(d).alias("day_of_week"), is_weekend(d).alias("is_weekend"), month(d).alias("month"),
    )


MODEL_INPUTS = ["total_quantity", "avg_price", "lag_1", "lag_7", "rolling_7", "rolling_std"]


def complete_rows(features: DataFrame) -> DataFrame:
    return features.dropna(subset=MODEL_INPUTS)


def feature_table(sales: DataFrame) -> DataFrame:
    """Model features without incomplete rows (each series loses its 7 warm-up rows)."""
    return complete_rows(model_features(sales))


def drop_incomplete_features(sales: DataFrame) -> DataFrame:
    return feature_table(sales).select(*KEY_COLS)


def feature_vector() -> Column:
    return F.array(*[F.col(c).cast("float") for c in FEATURE_NAMES])


def training_sequences(features: DataFrame, seq_len: int = 14) -> DataFrame:
    """Every run of ``seq_len`` kept feature rows with the next row's quantity as target."""
    w = series_window().rowsBetween(-seq_len, -1)
    return (features
            .select("product_id", "store_id", F.col("id").alias("target_id"),
                    F.col("sale_date").alias("target_date"),
                    F.collect_list(feature_vector()).over(w).alias("x"),
                    F.col("total_quantity").cast("float").alias("y"))
            .filter(F.size("x") == seq_len))


ROW_LAGS_SQL = """
SELECT id, product_id, store_id, sale_date,
       lag(total_quantity, 1) OVER w AS lag_1, lag(total_quantity, 7) OVER w AS lag_7
FROM daily_sales
WINDOW w AS (PARTITION BY product_id, store_id ORDER BY sale_date, id)
"""

ROLLING_MEAN_7_SQL = """
SELECT id, product_id, store_id, sale_date,
       CASE WHEN count(total_quantity) OVER w > 0 THEN
         round(CAST(sum(total_quantity) OVER w AS DECIMAL(38,6)) / count(total_quantity) OVER w, 2)
       END::DECIMAL(10,2) AS rolling_mean_7
FROM daily_sales
WINDOW w AS (PARTITION BY product_id, store_id ORDER BY sale_date, id
             ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

CALENDAR_LAGS_SQL = """
WITH last_of_day AS (
  SELECT product_id, store_id, sale_date, arg_max_null(total_quantity, id) AS q
  FROM daily_sales GROUP BY product_id, store_id, sale_date
)
SELECT s.id, s.product_id, s.store_id, s.sale_date, a.q AS lag_1, b.q AS lag_7
FROM daily_sales s
LEFT JOIN last_of_day a ON a.product_id = s.product_id AND a.store_id = s.store_id
     AND a.sale_date = s.sale_date - INTERVAL 1 DAY
LEFT JOIN last_of_day b ON b.product_id = s.product_id AND b.store_id = s.store_id
     AND b.sale_date = s.sale_date - INTERVAL 7 DAY
"""

PRIOR_ROLLING_STATS_SQL = """
SELECT id, product_id, store_id, sale_date,
       CASE WHEN count(total_quantity) OVER w = 7 THEN avg(total_quantity) OVER w END AS rolling_7,
       CASE WHEN count(total_quantity) OVER w = 7 THEN stddev_samp(total_quantity) OVER w END AS rolling_std
FROM daily_sales
WINDOW w AS (PARTITION BY product_id, store_id ORDER BY sale_date, id
             ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
"""

CALENDAR_FEATURES_SQL = """
SELECT id, sale_date, (isodow(sale_date) - 1)::INT AS day_of_week,
       (isodow(sale_date) IN (6, 7))::INT AS is_weekend, month(sale_date)::INT AS month
FROM daily_sales
"""

FEATURE_TABLE_SQL = """
WITH f AS (
  SELECT id, product_id, store_id, sale_date, total_quantity,
         lag(total_quantity, 1) OVER w AS lag_1, lag(total_quantity, 7) OVER w AS lag_7,
         CASE WHEN count(total_quantity) OVER w7 = 7 THEN avg(total_quantity) OVER w7 END AS rolling_7,
         CASE WHEN count(total_quantity) OVER w7 = 7 THEN stddev_samp(total_quantity) OVER w7 END AS rolling_std,
         avg_price, (isodow(sale_date) - 1)::INT AS day_of_week,
         (isodow(sale_date) IN (6, 7))::INT AS is_weekend, month(sale_date)::INT AS month
  FROM daily_sales
  WINDOW w AS (PARTITION BY product_id, store_id ORDER BY sale_date, id),
         w7 AS (PARTITION BY product_id, store_id ORDER BY sale_date, id
                ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT * FROM f
WHERE total_quantity IS NOT NULL AND avg_price IS NOT NULL AND lag_1 IS NOT NULL
  AND lag_7 IS NOT NULL AND rolling_7 IS NOT NULL AND rolling_std IS NOT NULL
"""

DROP_INCOMPLETE_FEATURES_SQL = (
    "SELECT id, product_id, store_id, sale_date FROM (" + FEATURE_TABLE_SQL + ")"
)
