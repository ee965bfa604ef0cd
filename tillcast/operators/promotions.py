"""What promotions add to the sales of each series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.operators.features import SERIES


def promotion_effect(sales: DataFrame) -> DataFrame:
    """Units sold on promotion days against the mean of the same weekdays without promotion, per series.

    Rows without a promotion flag or quantity do not count, nor do promotion days on a weekday that has no
    day without promotion. Every row is summed up per series and weekday first, so one shuffle of at most seven
    rows per series and task does for both sides, and no join is needed.
    """
    promoted, units = F.col("promo_flag") == 1, F.col("total_quantity")
    weekdays = (sales.filter(F.col("promo_flag").isin(0, 1) & units.isNotNull())
                .groupBy(*SERIES, F.weekday("sale_date").alias("weekday"))
                .agg(F.count_if(promoted).alias("days"), F.sum(F.when(promoted, units)).alias("units"),
                     F.avg(F.when(~promoted, units)).alias("usual"))
                .filter("days > 0 and usual is not null"))
    expected = F.col("expected_units")
    return (weekdays.groupBy(*SERIES)
            .agg(F.sum("days").alias("promo_days"), F.sum("units").alias("promo_units"),
                 F.sum(F.col("days") * F.col("usual")).alias("expected_units"))
            .withColumn("uplift", F.when(expected != 0, F.col("promo_units") / expected - 1)))


PROMOTION_EFFECT_SQL = """
WITH usual AS (
  SELECT product_id, store_id, isodow(sale_date) AS weekday, avg(total_quantity) AS expected
  FROM daily_sales WHERE promo_flag = 0 AND total_quantity IS NOT NULL GROUP BY ALL
), effect AS (
  SELECT s.product_id, s.store_id, count(*) AS promo_days, sum(total_quantity)::BIGINT AS promo_units,
         sum(expected) AS expected_units
  FROM daily_sales s JOIN usual u
    ON s.product_id = u.product_id AND s.store_id = u.store_id AND isodow(s.sale_date) = u.weekday
  WHERE promo_flag = 1 AND total_quantity IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN expected_units <> 0 THEN promo_units / expected_units - 1 END AS uplift FROM effect
"""
