"""The training subset: the stores with the most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_longest_stores(sales: DataFrame, n: int = 50) -> DataFrame:
    """Every row of the ``n`` stores with the most rows (not units), ties by lower store id."""
    counts = sales.groupBy("store_id").agg(F.count(F.lit(1)).alias("_rows"))
    w = Window.orderBy(F.col("_rows").desc(), F.col("store_id").asc())
    top = counts.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= n).select("store_id")
    return sales.join(top, "store_id", "left_semi")


KEEP_LONGEST_STORES_SQL = """
WITH top AS (
  SELECT store_id FROM daily_sales GROUP BY store_id ORDER BY count(*) DESC, store_id LIMIT {n}
)
SELECT id, product_id, store_id, sale_date, total_quantity, avg_price
FROM daily_sales WHERE store_id IN (SELECT store_id FROM top)
"""
