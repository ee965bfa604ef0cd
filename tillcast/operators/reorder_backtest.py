"""How well the reorder point would have covered past demand."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.operators.features import SERIES
from tillcast.operators.inventory import LEAD_TIME_DAYS, SAFETY_FACTOR, WINDOW_ROWS


def reorder_backtest(sales: DataFrame, safety_factor: float = SAFETY_FACTOR, lead_time: int = LEAD_TIME_DAYS) -> DataFrame:
    """Per series: days tested, days whose reorder point the following ``lead_time`` days exceeded, and by how much.

    Of several rows on one date, the one with the largest id counts. A day is tested if the series has a row within
    the lead time and one at or after its end. The reorder point is compared as a ratio of whole numbers, so
    demand that equals it is covered.
    """
    factor = lead_time + Fraction(str(safety_factor))
    day, series = F.unix_date("sale_date"), Window.partitionBy(*SERIES)
    days = sales.groupBy(*SERIES, "sale_date").agg(F.max_by("total_quantity", "id").alias("units"))
    recent = series.orderBy("sale_date").rowsBetween(1 - WINDOW_ROWS, 0)
    ahead = series.orderBy(day).rangeBetween(1, lead_time)
    rows = days.select(
        *SERIES, "units", F.sum("units").over(recent).alias("total"), F.count("units").over(recent).alias("filled"),
        F.coalesce(F.sum("units").over(ahead), F.lit(0)).alias("need"), F.count("*").over(ahead).alias("rows_ahead"),
        (F.max(day).over(series) >= day + lead_time).alias("covered"))
    # The rolling mean is total / filled; where it is null or 0, the day's own quantity stands in.
    own = F.coalesce("total", F.lit(0)) == 0
    total = F.when(own, F.coalesce("units", F.lit(0))).otherwise(F.col("total"))
    filled = F.when(own, F.lit(1)).otherwise(F.col("filled")) * factor.denominator
    excess = F.col("need") * filled - total * factor.numerator
    tested = rows.filter("rows_ahead > 0 and covered").select(*SERIES, excess.alias("excess"), filled.alias("parts"))
    short = F.col("excess") > 0
    return (tested.groupBy(*SERIES)
            .agg(F.count("*").alias("tested_days"), F.count_if(short).alias("short_days"),
                 F.coalesce(F.max(F.when(short, F.col("excess") / F.col("parts"))), F.lit(0.0)).alias("max_shortfall"))
            .select(*SERIES, "tested_days", "short_days",
                    (1 - F.col("short_days") / F.col("tested_days")).alias("service_level"), "max_shortfall"))


REORDER_BACKTEST_SQL = """
WITH days AS (
  SELECT product_id, store_id, sale_date, total_quantity AS q FROM daily_sales
  QUALIFY row_number() OVER (PARTITION BY product_id, store_id, sale_date ORDER BY id DESC) = 1
), r AS (
  SELECT *, sum(q) OVER w7 AS total, count(q) OVER w7 AS n FROM days
  WINDOW w7 AS (PARTITION BY product_id, store_id ORDER BY sale_date ROWS 6 PRECEDING)
), p AS (
  SELECT *, CASE WHEN coalesce(total, 0) = 0 THEN coalesce(q, 0) ELSE total END AS t,
         CASE WHEN coalesce(total, 0) = 0 THEN 1 ELSE n END AS k
  FROM r
), tested AS (
  SELECT p.product_id, p.store_id, p.sale_date, t, k, coalesce(sum(l.q), 0) AS need
  FROM p JOIN days l ON l.product_id = p.product_id AND l.store_id = p.store_id
                    AND l.sale_date BETWEEN p.sale_date + 1 AND p.sale_date + 3
  WHERE EXISTS (SELECT 1 FROM days e WHERE e.product_id = p.product_id AND e.store_id = p.store_id
                                       AND e.sale_date >= p.sale_date + 3)
  GROUP BY ALL
)
SELECT product_id, store_id, count(*) AS tested_days, count_if(5 * need * k > 16 * t) AS short_days,
       1 - count_if(5 * need * k > 16 * t) / count(*) AS service_level,
       greatest(max(need - 3.2::DOUBLE * t / k), 0)
         * (count_if(5 * need * k > 16 * t) > 0)::INT AS max_shortfall
FROM tested GROUP BY ALL
"""
