"""CSV exports of the sales, forecast, anomaly and inventory reports of every store."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.labels import severity
from tillcast.models.sequence_model import SequenceModel
from tillcast.operators.horizon import forecast_monthly, forecast_weekly
from tillcast.operators.inventory import inventory_recommendations
from tillcast.operators.reports import sales_trend
from tillcast.plans.forecasting import forecast_days
from tillcast.sources.csv_files import read_csv, write_csv

#: The column of each report that counts units.
UNITS = {"sales_trend": "total_sales", "forecast": "predicted_demand", "forecast_weekly": "total_demand",
         "forecast_monthly": "total_demand", "inventory": "current_demand", "anomalies": None}


def report_export(spark: SparkSession, sales: DataFrame, log: DataFrame, model: SequenceModel, folder: str) -> DataFrame:
    """Write each report to its own CSV folder below ``folder``, and count what the files hold per store.

    A rerun replaces the files. The forecast is computed once: its summaries read the exported rows.
    """
    def export(name: str, report: DataFrame) -> DataFrame:
        write_csv(report, f"{folder}/{name}")
        return read_csv(spark, f"{folder}/{name}", report.schema)

    daily = export("forecast", forecast_days(sales, model, 90))
    written = {
        "forecast": daily,
        "forecast_weekly": export("forecast_weekly", forecast_weekly(daily)),
        "forecast_monthly": export("forecast_monthly", forecast_monthly(daily)),
        "sales_trend": export("sales_trend", sales_trend(sales)),
        "inventory": export("inventory", inventory_recommendations(sales)),
        "anomalies": export("anomalies", log.filter("anomaly_flag").withColumn("severity", severity(F.col("z_score")))),
    }

    def counted(name: str, rows: DataFrame) -> DataFrame:
        units = F.col(UNITS[name]) if UNITS[name] else F.lit(None)
        return rows.groupBy(F.lit(name).alias("report"), "store_id").agg(
            F.count("*").alias("n_rows"), F.sum(units.cast("decimal(28,2)")).alias("units"))
    return reduce(DataFrame.unionByName, [counted(name, rows) for name, rows in written.items()])
