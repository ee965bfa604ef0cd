"""Daily store history: trading-day filter, normalisation and store attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numeric import exact_ratio


def filter_trading_days(history: DataFrame) -> DataFrame:
    """Keep lines of open stores with positive sales; a null in either drops the line."""
    return history.filter((F.col("Open") == 1) & (F.col("Sales") > 0))


def product_code(store: F.Column) -> F.Column:
    """'P' and the store number padded to at least 3 digits (never cut, unlike lpad)."""
    return F.format_string("P%03d", store)


def normalize_history(history: DataFrame) -> DataFrame:
    """History lines in the sales table's names; avg_price = Sales / Customers, 0 customers as 1."""
    customers = F.when(F.col("Customers") == 0, F.lit(1)).otherwise(F.col("Customers"))
    return history.select(
        F.col("Store").cast("bigint").alias("store_id"),
        product_code(F.col("Store")).alias("product_code"),
        F.col("Date").alias("sale_date"),
        F.col("Sales").cast("bigint").alias("total_quantity"),
        exact_ratio(F.col("Sales"), customers, 2).alias("avg_price"),
        F.col("Promo").cast("int").alias("promo_flag"),
        F.col("DayOfWeek").cast("int").alias("day_of_week"))


def join_store_attributes(history: DataFrame, stores: DataFrame) -> DataFrame:
    """Left equi-join on Store; lines without attributes keep nulls.

    The attribute table has one row per store; AQE turns this into a broadcast
    join at run time when its measured size is below the threshold.
    """
    return history.join(stores, "Store", "left")


def history_rows(history: DataFrame, stores: DataFrame | None = None) -> DataFrame:
    """Trading days of the history normalised to the sales table, product_id = store_id."""
    if stores is not None:
        history = join_store_attributes(history, stores.select("Store"))
    norm = normalize_history(filter_trading_days(history))
    return norm.select("store_id", F.col("store_id").alias("product_id"), "product_code", "sale_date",
                       "total_quantity", F.lit(None).cast("decimal(18,2)").alias("total_revenue"),
                       "avg_price", "promo_flag", "day_of_week")


FILTER_TRADING_DAYS_SQL = 'SELECT * FROM store_days WHERE "Open" = 1 AND "Sales" > 0'

NORMALIZE_HISTORY_SQL = """
SELECT "Store" AS store_id, 'P' || lpad("Store"::VARCHAR, greatest(3, length("Store"::VARCHAR))::INTEGER, '0') AS product_code,
       "Date" AS sale_date, "Sales"::BIGINT AS total_quantity,
       (("Sales"::HUGEINT * 200 + CASE WHEN "Customers" = 0 THEN 1 ELSE "Customers" END)
        // (2 * CASE WHEN "Customers" = 0 THEN 1 ELSE "Customers" END) / 100)::DECIMAL(10,2) AS avg_price,
       "Promo" AS promo_flag, "DayOfWeek" AS day_of_week
FROM store_days
"""

HISTORY_LOAD_SQL = """
SELECT "Store" AS store_id, "Store" AS product_id,
       'P' || lpad("Store"::VARCHAR, greatest(3, length("Store"::VARCHAR))::INTEGER, '0') AS product_code,
       "Date" AS sale_date, "Sales"::BIGINT AS total_quantity, NULL::DECIMAL(18,2) AS total_revenue,
       (("Sales"::HUGEINT * 200 + CASE WHEN "Customers" = 0 THEN 1 ELSE "Customers" END)
        // (2 * CASE WHEN "Customers" = 0 THEN 1 ELSE "Customers" END) / 100)::DECIMAL(10,2) AS avg_price,
       "Promo" AS promo_flag, "DayOfWeek" AS day_of_week
FROM store_days WHERE "Open" = 1 AND "Sales" > 0
"""

JOIN_STORE_ATTRIBUTES_SQL = 'SELECT * FROM store_days LEFT JOIN store_info USING ("Store")'
