"""Daily rollup of stored sale lines into the sales table.

One partial-then-final hash aggregation on (product_id, store_id, sale_date):
the map-side combine collapses a hot store's lines before the shuffle, so the
exchange carries at most one row per key per map task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.ids import assign_ids, max_id
from tillcast.functions.numeric import exact_ratio

ROLLUP_KEY = ["product_id", "store_id", "sale_date"]


def days_filter(ts: F.Column, first: dt.date, last: dt.date) -> F.Column:
    """Lines from ``first`` to ``last`` as a range on the raw timestamp, so the scan can prune on it."""
    start = F.lit(dt.datetime.combine(first, dt.time())).cast("timestamp_ntz")
    end = F.lit(dt.datetime.combine(last + dt.timedelta(days=1), dt.time())).cast("timestamp_ntz")
    return (ts >= start) & (ts < end)


def rollup_lines(lines: DataFrame, *more: F.Column) -> DataFrame:
    """Sum quantity and exact revenue per product, store and calendar date; ``more`` adds named aggregates."""
    q = F.col("quantity")
    agg = (lines.groupBy("product_id", "store_id", F.to_date("timestamp").alias("sale_date"))
           .agg(F.sum(q).cast("bigint").alias("total_quantity"),
                F.sum(q.cast("decimal(10,0)") * F.col("price")).cast("decimal(18,2)").alias("total_revenue"), *more))
    return agg.select(F.col("product_id").cast("int").alias("product_id"),
                      F.col("store_id").cast("bigint").alias("store_id"), "sale_date", "total_quantity",
                      "total_revenue",
                      exact_ratio(F.col("total_revenue"), F.col("total_quantity"), 2).alias("avg_price"), *agg.columns[5:])


def daily_rollup(transactions: DataFrame, run_date: dt.date | None = None) -> DataFrame:
    """Rollup of ``run_date``'s lines, or of every date when it is None. Replays all count."""
    lines = transactions if run_date is None else transactions.filter(days_filter(F.col("timestamp"), run_date, run_date))
    return rollup_lines(lines)


def on_days(ts: F.Column, days: list[dt.date]) -> F.Column:
    """Whether a timestamp lies on one of ``days``, as one raw range per run of neighbouring days."""
    days, found = sorted(days), F.lit(False)
    start = 0
    for i in range(1, len(days) + 1):
        if i == len(days) or days[i] - days[i - 1] > dt.timedelta(days=1):
            found |= days_filter(ts, days[start], days[i - 1])
            start = i
    return found


def late_row_rollup(transactions: DataFrame, since_id: int) -> DataFrame:
    """Re-roll every date touched by lines with ``transaction_id > since_id``, old lines included.

    The touched dates, one value per calendar day, reach the driver, so that the scan prunes on them.
    """
    late = transactions.filter(F.col("transaction_id") > since_id)
    days = [r[0] for r in late.select(F.to_date("timestamp").alias("day")).distinct().dropna().collect()]
    return rollup_lines(transactions.filter(on_days(F.col("timestamp"), days)))


#: Ids that the rollup gives start afresh every month, this far apart.
MONTH_IDS = 2 ** 40


def first_id(day: F.Column) -> F.Column:
    """The id before the first one of a date's month; ids below MONTH_IDS are left to other feeds."""
    return F.lit(MONTH_IDS) * F.coalesce(12 * F.year(day) + F.month(day), F.lit(1))


def upsert_rollup(sales: DataFrame, rollup: DataFrame) -> DataFrame:
    """The sales rows with rollup keys replaced: other rows unchanged, one new row per key.

    ``sales`` holds all rows of the rollup's months. New ids follow the largest id that the rollup
    gave to a row that stays in these months, so no other month needs reading, and a rerun over the
    same data writes the same ids.
    """
    same = [F.col(f"s.{k}").eqNullSafe(F.col(f"r.{k}")) for k in ROLLUP_KEY]
    kept = sales.alias("s").join(rollup.select(*ROLLUP_KEY).alias("r"), same, "left_anti")
    given = max_id(kept.select((F.col("id") - first_id(F.col("sale_date"))).alias("id")).filter("id > 0"))
    new_rows = assign_ids(rollup, ROLLUP_KEY, given).select(
        (F.col("id") + first_id(F.col("sale_date"))).alias("id"), F.col("product_id").cast("bigint").alias("product_id"),
        "store_id", "sale_date", "total_quantity", "total_revenue", "avg_price",
        F.lit(None).cast("int").alias("promo_flag"), F.lit(None).cast("int").alias("day_of_week"))
    return kept.unionByName(new_rows, allowMissingColumns=True)


DAILY_ROLLUP_SQL = """
WITH a AS (
  SELECT product_id, store_id, CAST("timestamp" AS DATE) AS sale_date, sum(quantity)::BIGINT AS total_quantity,
         sum(quantity::DECIMAL(10,0) * price)::DECIMAL(18,2) AS total_revenue,
         sum(quantity::HUGEINT * (price * 100)::HUGEINT) AS cents
  FROM pos_transactions GROUP BY ALL
)
SELECT product_id, store_id, sale_date, total_quantity, total_revenue,
       CASE WHEN total_quantity <> 0 THEN
         (sign(cents) * sign(total_quantity) *
          ((abs(cents) * 2 + abs(total_quantity)) // (2 * abs(total_quantity))) / 100)::DECIMAL(10,2)
       END AS avg_price
FROM a
"""
