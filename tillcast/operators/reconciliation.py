"""Checks between stored sale lines and the sales table: days that disagree, and lines stored twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.operators.rollup import ROLLUP_KEY, rollup_lines

#: Lines that agree in these columns are one sale.
SALE = ["product_id", "store_id", "quantity", "price", "timestamp"]


def sales_reconciliation(transactions: DataFrame, sales: DataFrame) -> DataFrame:
    """Keys at which the sales table disagrees with the rollup of all sale lines, with the first issue found.

    Only rows with a revenue count as held, since other feeds store none. Both sides meet in one
    aggregation, where null keys match each other and repeated rows are combined before the shuffle.
    """
    totals = F.struct("total_quantity", "total_revenue")
    key = [F.col(k).cast("bigint") if k != "sale_date" else F.col(k) for k in ROLLUP_KEY]
    expected = rollup_lines(transactions).select(*key, totals.alias("expected"))
    held = sales.filter("total_revenue is not null").select(
        *key, F.struct("id", "total_quantity", "total_revenue").alias("held"))
    both = expected.unionByName(held, allowMissingColumns=True).groupBy(*ROLLUP_KEY).agg(
        F.max("expected").alias("e"), F.count("held").alias("held_rows"), F.max("held").alias("h"))
    same = F.col("e.total_quantity").eqNullSafe(F.col("h.total_quantity")) & (
        F.col("e.total_revenue").eqNullSafe(F.col("h.total_revenue")))
    issue = (F.when(F.col("held_rows") == 0, "missing").when(F.col("e").isNull(), "orphan")
             .when(F.col("held_rows") > 1, "repeated").when(~same, "different"))
    return both.withColumn("issue", issue).filter("issue is not null").select(
        *ROLLUP_KEY, "issue", "held_rows", F.col("e.total_quantity").alias("expected_quantity"),
        F.col("h.total_quantity").alias("held_quantity"), F.col("e.total_revenue").alias("expected_revenue"),
        F.col("h.total_revenue").alias("held_revenue"))


def distinct_sales(transactions: DataFrame) -> DataFrame:
    """One line per sale, that with the lowest id, as struct ``line``, and the number of its ``replays``."""
    line = F.struct(*[F.col(f"`{c}`") for c in transactions.columns])
    first = F.min_by(line, F.struct(F.col("transaction_id").isNull(), "transaction_id"))
    return transactions.groupBy(*SALE).agg(first.alias("line"), (F.count("*") - 1).alias("replays"))


def replayed_days(kept: DataFrame) -> DataFrame:
    """Rollup of the ``kept`` lines at each key that had replays, from the result of ``distinct_sales``."""
    rolled = rollup_lines(kept.select("line.*", "replays"), F.sum("replays").alias("replays"))
    return rolled.filter("replays > 0").select(
        *ROLLUP_KEY, "replays", "total_quantity", "total_revenue", "avg_price")


SALES_RECONCILIATION_SQL = """
WITH e AS (
  SELECT product_id, store_id, CAST("timestamp" AS DATE) AS sale_date, sum(quantity)::BIGINT AS q,
         sum(quantity::DECIMAL(10,0) * price)::DECIMAL(18,2) AS r FROM pos_transactions GROUP BY ALL
), h AS (
  SELECT *, count(*) OVER k AS n, row_number() OVER (PARTITION BY product_id, store_id, sale_date ORDER BY id DESC) AS newest
  FROM daily_sales WHERE total_revenue IS NOT NULL
  WINDOW k AS (PARTITION BY product_id, store_id, sale_date)
), j AS (
  SELECT coalesce(e.product_id, h.product_id) AS product_id, coalesce(e.store_id, h.store_id) AS store_id,
         coalesce(e.sale_date, h.sale_date) AS sale_date,
         CASE WHEN h.newest IS NULL THEN 'missing' WHEN e.r IS NULL THEN 'orphan' WHEN h.n > 1 THEN 'repeated'
              WHEN e.q IS DISTINCT FROM h.total_quantity OR e.r <> h.total_revenue THEN 'different' END AS issue,
         coalesce(h.n, 0) AS held_rows, e.q AS expected_quantity, h.total_quantity AS held_quantity,
         e.r AS expected_revenue, h.total_revenue AS held_revenue
  FROM e FULL JOIN (SELECT * FROM h WHERE newest = 1) h
    ON e.product_id = h.product_id AND e.store_id = h.store_id AND e.sale_date = h.sale_date
)
SELECT * FROM j WHERE issue IS NOT NULL
"""

REPLAY_CLEANUP_SQL = """
WITH kept AS (
  SELECT product_id, store_id, quantity, price, "timestamp", count(*) - 1 AS replays FROM pos_transactions GROUP BY ALL
), a AS (
  SELECT product_id, store_id, CAST("timestamp" AS DATE) AS sale_date, sum(replays)::BIGINT AS replays,
         sum(quantity)::BIGINT AS total_quantity, sum(quantity::DECIMAL(10,0) * price)::DECIMAL(18,2) AS total_revenue,
         sum(quantity::HUGEINT * (price * 100)::HUGEINT) AS cents
  FROM kept GROUP BY ALL HAVING sum(replays) > 0
)
SELECT product_id, store_id, sale_date, replays, total_quantity, total_revenue,
       CASE WHEN total_quantity <> 0 THEN
         (sign(cents) * sign(total_quantity) *
          ((abs(cents) * 2 + abs(total_quantity)) // (2 * abs(total_quantity))) / 100)::DECIMAL(10,2)
       END AS avg_price
FROM a
"""
