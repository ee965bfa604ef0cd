"""Next-day and multi-day forecasts for every store from its latest 14-day sequence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numeric import half_up
from tillcast.models.recursive import daily_forecast, recursive_forecast
from tillcast.models.sequence_model import SequenceModel, predict_sequences
from tillcast.operators.horizon import forecast_monthly, forecast_weekly
from tillcast.operators.recent import forecast_eligibility, latest_sequence

HORIZONS = (1, 7, 90)
DETAILS = {"no_data": "no data", "too_short": "under 14 rows", "too_few_clean": "under 14 clean rows"}


def predict_next_day(sales: DataFrame, model: SequenceModel, requests: DataFrame | None = None) -> DataFrame:
    """Per store: eligibility status and, when 'ok', the next-day prediction at 2 places."""
    status = forecast_eligibility(sales, requests)
    scored = predict_sequences(latest_sequence(sales).select("store_id", "x"), model)
    return (status.join(scored, "store_id", "left")
            .select("store_id", "status",
                    F.when(F.col("status") == "ok", half_up(F.col("prediction"), 2)).alias("predicted_demand")))


def predict_batch(requests: DataFrame, sales: DataFrame, model: SequenceModel) -> DataFrame:
    """One answer per request item; a batch with any missing or non-positive id is invalid whole."""
    bad_item = (F.col("product_id").isNull() | F.col("store_id").isNull()
                | (F.col("product_id") <= 0) | (F.col("store_id") <= 0))
    batches = requests.groupBy("batch_id").agg(F.max(bad_item.cast("int")).alias("_invalid"))
    per_store = predict_next_day(sales, model, requests)
    joined = (requests.join(batches, "batch_id")
              .join(per_store, "store_id", "left"))
    detail = F.coalesce(*[F.when(F.col("status") == k, F.lit(v)) for k, v in DETAILS.items()])
    invalid = F.col("_invalid") == 1
    return joined.select(
        "request_id", "batch_id", "item_no", "product_id", "store_id",
        F.when(invalid, "invalid").when(F.col("status") == "ok", "ok").otherwise("error").alias("status"),
        F.when(invalid, F.lit("invalid batch: missing or non-positive id"))
         .when(F.col("status") != "ok", detail).alias("detail"),
        F.when(~invalid & (F.col("status") == "ok"), F.col("predicted_demand")).alias("predicted_demand"))


def forecast_days(sales: DataFrame, model: SequenceModel, days: int) -> DataFrame:
    """Daily forecast rows for every usable store: date, day, week, month, predicted_demand."""
    return daily_forecast(recursive_forecast(latest_sequence(sales), model, days))


def serve_forecasts(requests: DataFrame, sales: DataFrame, model: SequenceModel) -> DataFrame:
    """Answer each request for 1, 7 or 90 days with one row per day, or with one row that says why not.

    Each store is forecast once. Its days travel as one array, so a store that many requests name
    is joined once per request, not once per request and day.
    """
    valid = ((F.col("product_id") > 0) & (F.col("store_id") > 0) & F.col("horizon_days").isin(*HORIZONS))
    asked = requests.select("request_id", "product_id", "store_id", "horizon_days",
                            F.coalesce(valid, F.lit(False)).alias("valid"))
    stores = asked.filter("valid").select("store_id").distinct()
    known = sales.join(stores, "store_id", "left_semi")
    days = forecast_days(known, model, max(HORIZONS)).groupBy("store_id").agg(
        F.array_sort(F.collect_list(F.struct("day", "date", "predicted_demand"))).alias("days"))
    status = forecast_eligibility(known, asked.filter("valid")).select("store_id", F.col("status").alias("found"))
    answers = asked.join(status.join(days, "store_id", "left"), "store_id", "left")
    ok = F.col("valid") & (F.col("found") == "ok")
    none = F.array(F.struct(F.lit(0).alias("day"), F.lit(None).cast("date").alias("date"),
                            F.lit(None).cast("decimal(10,2)").alias("predicted_demand")))
    return answers.select(
        "request_id", "product_id", "store_id", F.when(F.col("valid"), F.col("found")).otherwise("invalid").alias("status"),
        F.explode(F.when(ok, F.slice("days", 1, F.col("horizon_days"))).otherwise(none)).alias("d")).select(
        "request_id", "product_id", "store_id", "status", "d.*")


def forecast_90_days(sales: DataFrame, model: SequenceModel, path: str) -> DataFrame:
    """Write the daily 90-day forecast below ``path``, then its weekly and monthly summaries from what was written."""
    forecast = forecast_days(sales, model, 90)
    forecast.write.parquet(f"{path}/daily")
    daily = sales.sparkSession.read.schema(forecast.schema).parquet(f"{path}/daily")
    forecast_weekly(daily).write.parquet(f"{path}/weekly")
    forecast_monthly(daily).write.parquet(f"{path}/monthly")
    return daily
