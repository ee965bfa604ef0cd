"""Safety stock, reorder point and reorder status over each store's latest rows.

The rolling mean of the latest 20 rows reaches 6 rows further back, so only the
latest 26 rows per store are ever sorted: ``row_number() <= 26`` becomes a group
limit on both sides of the shuffle and a hot store stays as cheap as any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.numeric import round_double

SAFETY_FACTOR = 0.2
LEAD_TIME_DAYS = 3
DEPTH = 20
WINDOW_ROWS = 7
LOW_DEMAND_RATIO = 0.75


def inventory_recommendations(sales: DataFrame, keys: list[str] = ["store_id"],
                              safety_factor: float = SAFETY_FACTOR, lead_time: int = LEAD_TIME_DAYS,
                              depth: int = DEPTH) -> DataFrame:
    newest_first = Window.partitionBy(*keys).orderBy(
        F.col("sale_date").desc(), F.col("product_id").desc(), F.col("id").desc())
    cols = list(dict.fromkeys(keys + ["sale_date", "product_id", "id", "total_quantity"]))
    recent = (sales.select(*cols, F.row_number().over(newest_first).alias("rank"))
              .filter(F.col("rank") <= depth + WINDOW_ROWS - 1))
    older = Window.partitionBy(*keys).orderBy("rank").rowsBetween(0, WINDOW_ROWS - 1)
    demand = F.coalesce(F.col("total_quantity"), F.lit(0)).cast("double")
    rolling = F.avg("total_quantity").over(older)
    rows = (recent.select(*cols, "rank", demand.alias("demand"), rolling.alias("rolling"))
            .filter(F.col("rank") <= depth))
    kept = Window.partitionBy(*keys)
    base = F.when(F.col("rolling").isNull() | (F.col("rolling") == 0), F.col("demand")).otherwise(F.col("rolling"))
    safety = F.lit(safety_factor) * base
    status = F.when(F.col("demand") < F.lit(LOW_DEMAND_RATIO) * F.avg("demand").over(kept),
                    "Reorder Soon").otherwise("OK")
    return rows.select(
        *keys, F.col("rank").cast("int").alias("rank"), "sale_date", "product_id",
        round_double(F.col("demand"), 2).alias("current_demand"),
        round_double(base, 2).alias("rolling_mean"),
        round_double(safety, 2).alias("safety_stock"),
        round_double(F.lit(lead_time) * base + safety, 2).alias("reorder_point"),
        status.alias("status"))


def inventory_kpis(recommendations: DataFrame, keys: list[str] = ["store_id"]) -> DataFrame:
    return (recommendations.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("days"),
                 F.count_if(F.col("status") == "Reorder Soon").alias("reorder_days"),
                 F.avg("current_demand").alias("avg_demand"),
                 F.avg("safety_stock").alias("avg_safety_stock"))
            .withColumn("needs_action", F.col("reorder_days") > 0))


INVENTORY_RECOMMENDATIONS_SQL = """
WITH ranked AS (
  SELECT store_id, sale_date, product_id, id, total_quantity,
         row_number() OVER (PARTITION BY store_id ORDER BY sale_date DESC, product_id DESC, id DESC) AS rank
  FROM daily_sales
), r AS (
  SELECT *, coalesce(total_quantity, 0)::DOUBLE AS demand,
         avg(total_quantity) OVER (PARTITION BY store_id ORDER BY rank ROWS BETWEEN CURRENT ROW AND 6 FOLLOWING) AS rolling
  FROM ranked WHERE rank <= 26
), k AS (
  SELECT *, CASE WHEN rolling IS NULL OR rolling = 0 THEN demand ELSE rolling END AS base,
         avg(demand) OVER (PARTITION BY store_id) AS m
  FROM r WHERE rank <= 20
)
SELECT store_id, rank::INT AS rank, sale_date, product_id, round(demand, 2) AS current_demand,
       round(base, 2) AS rolling_mean, round(0.2 * base, 2) AS safety_stock,
       round(3 * base + 0.2 * base, 2) AS reorder_point,
       CASE WHEN demand < 0.75 * m THEN 'Reorder Soon' ELSE 'OK' END AS status
FROM k
"""

INVENTORY_KPIS_SQL = """
WITH rec AS (""" + INVENTORY_RECOMMENDATIONS_SQL + """)
SELECT store_id, count(*) AS days, count_if(status = 'Reorder Soon') AS reorder_days,
       avg(current_demand) AS avg_demand, avg(safety_stock) AS avg_safety_stock,
       count_if(status = 'Reorder Soon') > 0 AS needs_action
FROM rec GROUP BY store_id
"""
