"""Summary reports over the daily sales table and the history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.numeric import exact_mean
from tillcast.functions.labels import product_label, store_label, thousands


def sales_summary(sales: DataFrame) -> DataFrame:
    """Exactly one row, also for an empty table."""
    return sales.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.coalesce(F.sum("total_quantity"), F.lit(0)).cast("bigint").alias("total_units"),
        F.max("sale_date").alias("latest_date"),
        F.countDistinct("store_id").alias("total_stores"),
        F.countDistinct("product_id").alias("total_products"))


def _profile(df: DataFrame, source: str, product: str, store: str, date: str) -> DataFrame:
    return df.agg(F.lit(source).alias("source"), F.count(F.lit(1)).alias("n_rows"),
                  F.countDistinct(product).alias("n_products"), F.countDistinct(store).alias("n_stores"),
                  F.min(date).alias("first_date"), F.max(date).alias("last_date"))


def dataset_profile(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Rows, distinct products and stores, and date range of the sales table and the history."""
    return _profile(sales, "daily_sales", "product_id", "store_id", "sale_date").unionByName(
        _profile(history, "store_days", "Store", "Store", "Date"))


def last_sale_date(sales: DataFrame, keys: list[str] = ["store_id"]) -> DataFrame:
    return sales.groupBy(*keys).agg(F.max("sale_date").alias("last_sale_date"))


def sales_trend(sales: DataFrame, start_date: dt.date | None = None, end_date: dt.date | None = None,
                store_id: int | None = None) -> DataFrame:
    """Units per store and day across products, of all dates or in an inclusive range (pushed to the scan)."""
    rows = sales
    if start_date is not None:
        rows = rows.filter(F.col("sale_date") >= F.lit(start_date))
    if end_date is not None:
        rows = rows.filter(F.col("sale_date") <= F.lit(end_date))
    if store_id is not None:
        rows = rows.filter(F.col("store_id") == store_id)
    return (rows.groupBy("store_id", "sale_date")
            .agg(F.sum("total_quantity").cast("bigint").alias("total_sales")))


def top_stores(sales: DataFrame, n: int = 5) -> DataFrame:
    q = F.col("total_quantity")
    per_store = sales.groupBy("store_id").agg(
        F.sum(q).cast("bigint").alias("total_sales"), F.avg(q).alias("avg_daily_sales"),
        F.count(F.lit(1)).alias("total_days"))
    w = Window.orderBy(F.col("total_sales").desc_nulls_first(), F.col("store_id").asc())
    return (per_store.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= n)
            .select("rank", "store_id", store_label(F.col("store_id")).alias("store_label"),
                    "total_sales", "avg_daily_sales", "total_days"))


def series_slice(sales: DataFrame, store_id: int, product_id: int | None = None,
                 start_date: dt.date | None = None, end_date: dt.date | None = None) -> DataFrame:
    """One series as (ds, y), or one store's rows within an inclusive date range."""
    rows = sales.filter(F.col("store_id") == store_id)
    if product_id is not None:
        rows = rows.filter(F.col("product_id") == product_id)
    if start_date is not None:
        rows = rows.filter(F.col("sale_date") >= F.lit(start_date))
    if end_date is not None:
        rows = rows.filter(F.col("sale_date") <= F.lit(end_date))
    return rows.select("id", F.col("sale_date").alias("ds"), F.col("total_quantity").alias("y")) \
        .orderBy("ds", "id")


def report_labels(sales: DataFrame) -> DataFrame:
    q = F.col("total_quantity")
    per_pair = sales.groupBy("store_id", "product_id").agg(
        F.coalesce(F.sum(q), F.lit(0)).cast("bigint").alias("total_units"),
        exact_mean(F.sum(q), F.count(q), 1, 20).alias("_avg"))
    return per_pair.select(
        "store_id", "product_id", store_label(F.col("store_id")).alias("store_label"),
        product_label(F.col("product_id")).alias("product_label"), "total_units",
        thousands(F.col("total_units"), 0).alias("total_units_text"),
        thousands(F.col("_avg"), 1).alias("avg_units_text"))


SALES_SUMMARY_SQL = """
SELECT count(*) AS total_records, coalesce(sum(total_quantity), 0)::BIGINT AS total_units,
       max(sale_date) AS latest_date, count(DISTINCT store_id) AS total_stores,
       count(DISTINCT product_id) AS total_products
FROM daily_sales
"""

DATASET_PROFILE_SQL = """
SELECT 'daily_sales' AS source, count(*) AS n_rows, count(DISTINCT product_id) AS n_products,
       count(DISTINCT store_id) AS n_stores, min(sale_date) AS first_date, max(sale_date) AS last_date
FROM daily_sales
UNION ALL
SELECT 'store_days', count(*), count(DISTINCT "Store"), count(DISTINCT "Store"), min("Date"), max("Date")
FROM store_days
"""

LAST_SALE_DATE_SQL = "SELECT store_id, max(sale_date) AS last_sale_date FROM daily_sales GROUP BY store_id"

SALES_TREND_SQL = """
SELECT store_id, sale_date, sum(total_quantity)::BIGINT AS total_sales
FROM daily_sales WHERE sale_date BETWEEN DATE '{start}' AND DATE '{end}'
GROUP BY store_id, sale_date
"""

TOP_STORES_SQL = """
WITH s AS (
  SELECT store_id, sum(total_quantity)::BIGINT AS total_sales, avg(total_quantity) AS avg_daily_sales,
         count(*) AS total_days
  FROM daily_sales GROUP BY store_id
)
SELECT row_number() OVER (ORDER BY total_sales DESC NULLS FIRST, store_id)::INT AS rank, store_id,
       'Store ' || store_id AS store_label, total_sales, avg_daily_sales, total_days
FROM s ORDER BY total_sales DESC NULLS FIRST, store_id LIMIT {n}
"""

SERIES_SLICE_SQL = """
SELECT id, sale_date AS ds, total_quantity AS y FROM daily_sales
WHERE store_id = {store_id} AND sale_date BETWEEN DATE '{start}' AND DATE '{end}'
"""

REPORT_LABELS_SQL = """
WITH p AS (
  SELECT store_id, product_id, coalesce(sum(total_quantity), 0)::BIGINT AS total_units,
         sum(total_quantity) AS s, count(total_quantity) AS c
  FROM daily_sales GROUP BY store_id, product_id
)
SELECT store_id, product_id, 'Store ' || store_id AS store_label, 'Product ' || product_id AS product_label,
       total_units, format('{:,}', total_units) AS total_units_text,
       CASE WHEN c > 0 THEN printf('%,.1f',
         (sign(s) * floor((abs(s)::HUGEINT * 20 + c) / (2 * c)) / 10)::DOUBLE) END AS avg_units_text
FROM p
"""
