"""Merging a newer export of the store history into the sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.ids import assign_ids, max_id
from tillcast.operators.history import history_rows
from tillcast.operators.rollup import MONTH_IDS
from tillcast.sources.copies import replace_copy
from tillcast.sources.sales_table import conform, months_of, note_changes, read_sales, replace_months

DAY = ["store_id", "sale_date"]
COMPARED = ["total_quantity", "avg_price", "promo_flag", "day_of_week"]


def is_history():
    """Rows of the store history, not of a rollup of sale lines."""
    return (F.col("product_id") == F.col("store_id")) & F.col("total_revenue").isNull()


def history_changes(export: DataFrame, sales: DataFrame) -> DataFrame:
    """Store days at which normalised history lines and the stored history rows differ, with the first reason that applies.

    ``conflict``: the export has different lines for the day. ``added``: no history row is stored yet. ``changed``: there
    are several, or one that differs. Equal lines count once and nulls are equal. ``line`` holds the exported values.
    """
    values = F.struct(*[F.col(c).cast(t).alias(c) for c, t in sales.select(*COMPARED).dtypes]).alias("values")
    sides = export.select(*DAY, values, F.lit(None).cast("long").alias("id")).withColumn("exported", F.lit(True)).unionByName(
        sales.filter(is_history()).select(*DAY, values, "id").withColumn("exported", F.lit(False)))
    new, old = F.when(F.col("exported"), F.col("values")), F.when(~F.col("exported"), F.col("values"))
    days = sides.groupBy(*DAY).agg(
        F.min(new).alias("line"), F.max(new).alias("other_line"), F.min(old).alias("row"),
        F.count_if(~F.col("exported")).alias("rows"), F.max_by(F.col("values.total_quantity"), F.col("id")).alias("old_quantity"))
    change = (F.when(~F.col("line").eqNullSafe(F.col("other_line")), "conflict").when(F.col("rows") == 0, "added")
              .when((F.col("rows") > 1) | ~F.col("line").eqNullSafe(F.col("row")), "changed"))
    return days.filter("line is not null").withColumn("change", change).filter("change is not null").select(
        *DAY, "change", "old_quantity", F.when(F.col("change") != "conflict", F.col("line.total_quantity")).alias("new_quantity"), "line")


def history_update(spark: SparkSession, history: DataFrame, table_path: str, conflicts_path: str) -> DataFrame:
    """Add and correct the days of a newer history export in the sales table; returns what changed.

    Only months with an added or changed day are written again. Lines that contradict each other are kept at
    ``conflicts_path`` and change nothing. All other rows stay: days the export lacks, and rolled-up sales.
    A second run finds only the conflicts.
    """
    export = history_rows(history)
    stored = read_sales(spark, table_path, months_of(export))
    changes = history_changes(export, conform(stored)).checkpoint()
    replace_copy(export.join(changes.filter("change = 'conflict'").select(*DAY), DAY, "left_semi"), conflicts_path)
    written = changes.filter("change != 'conflict'")
    months = months_of(written)
    if months:
        lines = written.select(*DAY, F.col("store_id").alias("product_id"), "line.*")
        given = max_id(read_sales(spark, table_path).filter(F.col("id") < MONTH_IDS))  # larger ones belong to rollups
        lines = assign_ids(lines, DAY, given)
        touched = conform(read_sales(spark, table_path, months))
        replaced = touched.filter(is_history()).join(written.select(*DAY), DAY, "left_anti").select(touched.columns)
        others = touched.filter(~F.coalesce(is_history(), F.lit(False)))
        note_changes(spark, table_path, months)
        replace_months(spark, others.unionByName(replaced).unionByName(conform(lines)), table_path)
    return changes.drop("line")


HISTORY_UPDATE_SQL = """
WITH export AS (
  SELECT DISTINCT "Store" AS store_id, "Date" AS sale_date, "Sales"::BIGINT AS q,
         (("Sales"::HUGEINT * 200 + CASE WHEN "Customers" = 0 THEN 1 ELSE "Customers" END)
          // (2 * CASE WHEN "Customers" = 0 THEN 1 ELSE "Customers" END) / 100)::DECIMAL(10,2) AS price,
         "Promo" AS promo, "DayOfWeek" AS dow
  FROM store_days WHERE "Open" = 1 AND "Sales" > 0
), lines AS (
  SELECT *, count(*) OVER (PARTITION BY store_id, sale_date) AS versions FROM export
), stored AS (
  SELECT store_id, sale_date, count(*) AS n, arg_max_null(total_quantity, id) AS q, arg_max_null(avg_price, id) AS price,
         arg_max_null(promo_flag, id) AS promo, arg_max_null(day_of_week, id) AS dow
  FROM daily_sales WHERE product_id = store_id AND total_revenue IS NULL GROUP BY ALL
), judged AS (
  SELECT DISTINCT l.store_id, l.sale_date,
         CASE WHEN versions > 1 THEN 'conflict' WHEN s.n IS NULL THEN 'added'
              WHEN s.n > 1 OR l.q IS DISTINCT FROM s.q OR l.price IS DISTINCT FROM s.price
                OR l.promo IS DISTINCT FROM s.promo OR l.dow IS DISTINCT FROM s.dow THEN 'changed' END AS change,
         s.q AS old_quantity, CASE WHEN versions = 1 THEN l.q END AS new_quantity
  FROM lines l LEFT JOIN stored s ON l.store_id = s.store_id AND l.sale_date = s.sale_date
)
SELECT * FROM judged WHERE change IS NOT NULL
"""
