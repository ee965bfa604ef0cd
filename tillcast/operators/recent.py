"""Each store's latest rows: eligibility for scoring and the 14x8 scoring input.

Products are pooled per store and rows ordered by ``sale_date``, ``product_id``,
``id``. The latest 21 rows are cut with ``row_number() <= 21``, which Spark plans
as a ``WindowGroupLimit`` on both sides of the exchange, so even a store holding
a third of all rows sends only 21 rows per map task through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.calendar import is_weekend, month, weekday0
from tillcast.schemas import FEATURE_NAMES

DEPTH = 21
SEQ_LEN = 14


def recent_rows(sales: DataFrame, keys: list[str] = ["store_id"], depth: int = DEPTH) -> DataFrame:
    """The latest ``depth`` rows per group with row-based features computed within them."""
    newest_first = Window.partitionBy(*keys).orderBy(
        F.col("sale_date").desc(), F.col("product_id").desc(), F.col("id").desc())
    cols = list(dict.fromkeys(keys + ["id", "product_id", "sale_date", "total_quantity", "avg_price"]))
    recent = (sales.select(*cols, F.row_number().over(newest_first).alias("recency"))
              .filter(F.col("recency") <= depth))
    w = Window.partitionBy(*keys).orderBy(F.col("recency").desc())
    prior = w.rowsBetween(-7, -1)
    q = F.col("total_quantity")
    d = F.col("sale_date")
    feats = recent.select(
        *cols, "recency",
        F.lag(q, 1).over(w).alias("lag_1"), F.lag(q, 7).over(w).alias("lag_7"),
        F.when(F.count(q).over(prior) == 7, F.avg(q).over(prior)).alias("rolling_7"),
        weekday0(d).alias("day_of_week"), is_weekend(d).alias("is_weekend"), month(d).alias("month"))
    clean = F.lit(True)
    for c in ["total_quantity", "avg_price", "lag_1", "lag_7", "rolling_7"]:
        clean = clean & F.col(c).isNotNull()
    return feats.withColumn("clean", clean)


def _status(n_rows, n_clean):
    return (F.when(n_rows == 0, "no_data")
            .when(n_rows < SEQ_LEN, "too_short")
            .when(n_clean < SEQ_LEN, "too_few_clean")
            .otherwise("ok"))


def forecast_eligibility(sales: DataFrame, requests: DataFrame | None = None) -> DataFrame:
    """Per store: rows taken (at most 21), clean rows among them and the scoring status."""
    stats = (recent_rows(sales).groupBy("store_id")
             .agg(F.count(F.lit(1)).cast("int").alias("n_rows"),
                  F.count_if("clean").cast("int").alias("n_clean")))
    stores = sales.select("store_id").filter(F.col("store_id").isNotNull())
    if requests is not None:
        stores = stores.unionByName(requests.select("store_id").filter(F.col("store_id") > 0))
    out = (stores.distinct().join(stats, "store_id", "left")
           .fillna(0, ["n_rows", "n_clean"]))
    return out.select("store_id", "n_rows", "n_clean", _status(F.col("n_rows"), F.col("n_clean")).alias("status"))


def latest_sequence(sales: DataFrame, keys: list[str] = ["store_id"]) -> DataFrame:
    """The last 14 clean rows of every usable group as a 14x8 float matrix, oldest first."""
    feats = recent_rows(sales, keys)
    vec = F.array(*[F.col(c).cast("float") for c in FEATURE_NAMES])
    grouped = feats.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if("clean").alias("n_clean"),
        F.max(F.when(F.col("clean"), F.col("sale_date"))).alias("last_date"),
        F.array_sort(F.collect_list(F.when(F.col("clean"), F.struct(
            (-F.col("recency")).alias("pos"), vec.alias("v"))))).alias("rows"))
    ok = grouped.filter((F.col("n_rows") >= SEQ_LEN) & (F.col("n_clean") >= SEQ_LEN))
    return ok.select(*keys, "last_date",
                     F.slice(F.transform("rows", lambda r: r["v"]), -SEQ_LEN, SEQ_LEN).alias("x"))


FORECAST_ELIGIBILITY_SQL = """
WITH ranked AS (
  SELECT store_id, id, product_id, sale_date, total_quantity, avg_price,
         row_number() OVER (PARTITION BY store_id ORDER BY sale_date DESC, product_id DESC, id DESC) AS recency
  FROM daily_sales
), recent AS (SELECT * FROM ranked WHERE recency <= 21),
f AS (
  SELECT store_id, total_quantity, avg_price,
         lag(total_quantity, 1) OVER w AS lag_1, lag(total_quantity, 7) OVER w AS lag_7,
         CASE WHEN count(total_quantity) OVER w7 = 7 THEN avg(total_quantity) OVER w7 END AS rolling_7
  FROM recent
  WINDOW w AS (PARTITION BY store_id ORDER BY recency DESC),
         w7 AS (PARTITION BY store_id ORDER BY recency DESC ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
), stats AS (
  SELECT store_id, count(*)::INT AS n_rows,
         count_if(total_quantity IS NOT NULL AND avg_price IS NOT NULL AND lag_1 IS NOT NULL
                  AND lag_7 IS NOT NULL AND rolling_7 IS NOT NULL)::INT AS n_clean
  FROM f GROUP BY store_id
), stores AS (
  SELECT store_id FROM daily_sales WHERE store_id IS NOT NULL
  UNION SELECT store_id FROM forecast_requests WHERE store_id > 0
)
SELECT s.store_id, coalesce(n_rows, 0)::INT AS n_rows, coalesce(n_clean, 0)::INT AS n_clean,
       CASE WHEN coalesce(n_rows, 0) = 0 THEN 'no_data' WHEN n_rows < 14 THEN 'too_short'
            WHEN n_clean < 14 THEN 'too_few_clean' ELSE 'ok' END AS status
FROM stores s LEFT JOIN stats USING (store_id)
"""
