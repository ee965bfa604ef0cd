"""Jobs over a folder of tables, one per report or pipeline step.

Each job takes ``(spark, root)``, where ``root`` holds ``<table>.parquet`` files,
reads the whole tables and returns its result as a DataFrame. Jobs that write
(topic drains, exports, replicas, model artefacts) write below the session's
shared ``spark.checkpoint.dir`` in a folder of their own.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.models.artefacts import compare_artefacts, load_model, save_model
from tillcast.models.isolation_forest import isolation_forest as forest_flags
from tillcast.models.recursive import recursive_forecast
from tillcast.models.scalers import apply_scalers, fit_scalers, scaler_arrays
from tillcast.models.seasonal import seasonal_forecast, short_history_forecast
from tillcast.models.sequence_model import SequenceModel, predict_sequences
from tillcast.operators import forecast_accuracy as accuracy
from tillcast.operators import anomalies, features, history, inventory, promotions, recent, reconciliation, reorder_backtest as backtest, reports
from tillcast.operators.horizon import forecast_calendar
from tillcast.operators.subsets import keep_longest_stores
from tillcast.plans import anomaly_run, forecast_backtest as backtests, forecasting, replica_sync as replicas, report_export as exports, stream_rollup, training_run
from tillcast.plans.catalog import Tables
from tillcast.schemas import MESSAGES
from tillcast.session import fresh_path, is_folder, shared_root
from tillcast.sources.copies import current_copy
from tillcast.sources.csv_files import read_csv, write_csv
from tillcast.sources.tables import read_parquet, table_scan
from tillcast.streaming import alerts, decode, publish, sink, source

log = logging.getLogger(__name__)

# Fixed run parameters, so that reruns over the same tables give the same rows.
RUN_DATE = dt.date(2016, 2, 6)
RUN_TIME = dt.datetime(2016, 2, 6, 2, 0, 0)
ACTUAL_START = dt.date(2015, 5, 1)
ACTUAL_END = dt.date(2015, 7, 31)
SLICE_STORE = 1
SEED = 42
BACKTEST_CUTOFFS = [dt.date(2015, 7, day) for day in (3, 10, 17, 24)]


def _tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def _dated_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales from the table's first date to its last."""
    return _tables(spark, root).daily_sales.filter("sale_date is not null")


# Sales table reports

def sales_summary(spark, root):
    return reports.sales_summary(_tables(spark, root).daily_sales)


def dataset_profile(spark, root):
    t = _tables(spark, root)
    return reports.dataset_profile(t.daily_sales, t.store_days)


def last_sale_date(spark, root):
    return reports.last_sale_date(_tables(spark, root).daily_sales)


def sales_trend(spark, root):
    return reports.sales_trend(_dated_sales(spark, root))


def top_stores(spark, root):
    return reports.top_stores(_tables(spark, root).daily_sales, 5)


def series_slice(spark, root):
    return reports.series_slice(_dated_sales(spark, root), SLICE_STORE)


def report_labels(spark, root):
    return reports.report_labels(_tables(spark, root).daily_sales)


def table_scan_job(spark, root):
    return table_scan(_tables(spark, root).daily_sales)


def csv_export(spark, root):
    """Export the sales trend as header CSV and read it back typed."""
    trend = reports.sales_trend(_dated_sales(spark, root))
    out = fresh_path(spark, "trend-csv")
    write_csv(trend, out)
    return read_csv(spark, out, trend.schema)


# Features

def row_lags(spark, root):
    return features.row_lags(_tables(spark, root).daily_sales)


def rolling_mean_7(spark, root):
    return features.rolling_mean_7(_tables(spark, root).daily_sales)


def calendar_lags(spark, root):
    return features.calendar_lags(_tables(spark, root).daily_sales)


def prior_rolling_stats(spark, root):
    return features.prior_rolling_stats(_tables(spark, root).daily_sales)


def calendar_features(spark, root):
    return features.calendar_features(_tables(spark, root).daily_sales)


def feature_table(spark, root):
    return features.feature_table(_tables(spark, root).daily_sales)


def drop_incomplete_features(spark, root):
    return features.drop_incomplete_features(_tables(spark, root).daily_sales)


def training_sequences(spark, root):
    return features.training_sequences(features.feature_table(_tables(spark, root).daily_sales))


def fill_feature_nulls(spark, root):
    return anomalies.fill_feature_nulls(features.refresh_features(_tables(spark, root).daily_sales))


def keep_longest_stores_job(spark, root):
    return keep_longest_stores(_tables(spark, root).daily_sales, 50).select(
        "id", "product_id", "store_id", "sale_date", "total_quantity", "avg_price")


def forecast_eligibility(spark, root):
    t = _tables(spark, root)
    return recent.forecast_eligibility(t.daily_sales, t.forecast_requests)


def latest_sequence(spark, root):
    return recent.latest_sequence(_tables(spark, root).daily_sales)


def forecast_calendar_job(spark, root):
    return forecast_calendar(_tables(spark, root).daily_sales, 90)


def inventory_recommendations(spark, root):
    return inventory.inventory_recommendations(_tables(spark, root).daily_sales)


def inventory_kpis(spark, root):
    return inventory.inventory_kpis(inventory.inventory_recommendations(_tables(spark, root).daily_sales))


def reorder_backtest(spark, root):
    return backtest.reorder_backtest(_tables(spark, root).daily_sales)


def promotion_effect(spark, root):
    return promotions.promotion_effect(_tables(spark, root).daily_sales)


# History

def filter_trading_days(spark, root):
    return history.filter_trading_days(_tables(spark, root).store_days)


def normalize_history(spark, root):
    return history.normalize_history(_tables(spark, root).store_days)


def join_store_attributes(spark, root):
    t = _tables(spark, root)
    return history.join_store_attributes(t.store_days, t.store_info)


# Anomalies

def store_zscore(spark, root):
    return anomalies.store_zscore(_tables(spark, root).daily_sales)


def top_anomalies(spark, root):
    return anomalies.top_anomalies(_tables(spark, root).anomaly_log, 10)


def anomaly_severity(spark, root):
    return anomalies.anomaly_severity(_tables(spark, root).anomaly_log)


def anomaly_map(spark, root):
    return anomalies.anomaly_map(anomalies.top_anomalies(_tables(spark, root).anomaly_log, 100))


def anomaly_alerts(spark, root):
    return anomalies.anomaly_alerts(anomalies.top_anomalies(_tables(spark, root).anomaly_log, 100))


def anomaly_store_summary(spark, root):
    return anomalies.anomaly_store_summary(anomalies.top_anomalies(_tables(spark, root).anomaly_log, 100))


def isolation_forest(spark, root):
    """Forest flags over the detector inputs of every row of a non-constant store."""
    inputs = anomaly_run.detector_inputs(_tables(spark, root).daily_sales)
    return forest_flags(spark, inputs, seed=SEED).select("id", "score", "forest_flag")


def anomaly_detection_run(spark, root):
    result, _ = anomaly_run.anomaly_detection_run(spark, _tables(spark, root).daily_sales,
                                                  fresh_path(spark, "anomalies"), RUN_TIME, SEED)
    return result


# Replicas

def replicate_sales(spark, root):
    return replicas.replicate_sales(spark, _tables(spark, root).daily_sales, "parquet",
                                    {"path": fresh_path(spark, "replica-sales")})


def replicate_top_anomalies(spark, root):
    return replicas.replicate_top_anomalies(spark, _tables(spark, root).anomaly_log, "parquet",
                                            {"path": fresh_path(spark, "replica-anomalies")}, RUN_TIME)


def replica_sync(spark, root):
    t = _tables(spark, root)
    return replicas.replica_sync(spark, t.daily_sales, t.anomaly_log, "parquet",
                                 {"path": fresh_path(spark, "replica-sales")},
                                 {"path": fresh_path(spark, "replica-anomalies")}, RUN_TIME)


# Topic

def _topic_stream(spark, root):
    """The landed topic records from the earliest on, be they one file, a folder of files or what a path pattern names."""
    path = _tables(spark, root).path("pos_messages")
    if is_folder(spark, path):
        return source.stream_source(spark, "parquet", path=path)
    read_parquet(spark, path, MESSAGES)  # fails where there is no topic; the stream would just be empty
    # Spark streams a single file only if its path is a pattern.
    return source.stream_source(spark, "parquet", path=f"{path[:-1]}[{path[-1]}]")


def stream_source(spark, root):
    """Drain the topic from its earliest record and read back what the stream saw."""
    out = fresh_path(spark, "topic-records")
    source.drain_to_table(_topic_stream(spark, root), out, fresh_path(spark, "topic-checkpoint"))
    return spark.read.schema(MESSAGES).parquet(out)


def decode_transactions(spark, root):
    return decode.decode_transactions(_tables(spark, root).pos_messages)


def rejected_messages(spark, root):
    return decode.rejected_messages(_tables(spark, root).pos_messages)


def stream_append(spark, root):
    table = fresh_path(spark, "transactions")
    sink.stream_append(_topic_stream(spark, root), table, fresh_path(spark, "rejects"),
                       fresh_path(spark, "ingest-checkpoint"))
    return sink.read_appended(spark, table)


def stream_daily_rollup(spark, root):
    """Drain the topic through the stream rollup into a new sales table and return its days."""
    sales = fresh_path(spark, "stream-sales")
    stream_rollup.stream_daily_rollup(_topic_stream(spark, root), fresh_path(spark, "stream-lines"),
                                      fresh_path(spark, "stream-rejects"), sales,
                                      fresh_path(spark, "stream-rollup-checkpoint"))
    return stream_rollup.rolled_days(spark, sales)


def stream_sale_alerts(spark, root):
    """Drain the topic and return the alerts raised."""
    path = fresh_path(spark, "sale-alerts")
    alerts.stream_sale_alerts(_topic_stream(spark, root), _tables(spark, root).pos_transactions, path,
                              fresh_path(spark, "alerts-checkpoint"))
    return alerts.read_alerts(spark, path)


def publish_transactions(spark, root):
    encoded = publish.encode_transactions(_tables(spark, root).pos_transactions)
    out = fresh_path(spark, "published")
    publish.publish_transactions(encoded, "parquet", {"path": out})
    return spark.read.parquet(out)


# Sequence model

def model_path(spark: SparkSession, root: str) -> str:
    """Where the model in use for this folder is kept, whatever its tables hold by now."""
    return f"{shared_root(spark)}/tillcast/models/{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}"


def trained_model(spark: SparkSession, root: str) -> SequenceModel:
    """The model in use for this folder; only if there is none yet, it is trained first.

    New sales change nothing about it: training jobs replace it.
    """
    path = model_path(spark, root)
    if current_copy(spark, path) is None:
        save_model(spark, training_run.train_sequence_model(spark, _tables(spark, root).daily_sales, seed=SEED), path)
    return load_model(spark, path)


def train_validation_split(spark, root):
    return training_run.split_samples(_tables(spark, root).daily_sales).select(
        "target_id", "product_id", "store_id", "target_date", "split")


def fit_scalers_job(spark, root):
    split = training_run.split_samples(_tables(spark, root).daily_sales)
    return fit_scalers(split.filter(F.col("split") == "train"))


def apply_scalers_job(spark, root):
    split = training_run.split_samples(_tables(spark, root).daily_sales).checkpoint()
    means, scales, t_mean, t_scale = scaler_arrays(fit_scalers(split.filter(F.col("split") == "train")).collect())
    return apply_scalers(split, means, scales, t_mean, t_scale).select("target_id", "split", "x_scaled", "y_scaled")


def lstm_train(spark, root):
    """Train, validate and save the model of the sales table; returns the history of its epochs.

    Later scoring jobs over the same folder load the saved model.
    """
    sales = _tables(spark, root).daily_sales
    epochs, metrics, _ = training_run.lstm_training_run(spark, sales, model_path(spark, root), seed=SEED)
    log.info("validation metrics: %s", metrics.asDict())
    return epochs


def model_validation(spark, root):
    """Errors of the saved model on the samples its training held out; without a saved model, one is made first."""
    sales = _tables(spark, root).daily_sales
    trained_model(spark, root)
    return training_run.saved_model_report(spark, sales, model_path(spark, root))


def lstm_training_run(spark, root):
    return lstm_train(spark, root)


def lstm_predict(spark, root):
    samples = features.training_sequences(features.feature_table(_tables(spark, root).daily_sales))
    return predict_sequences(samples.select("target_id", "x"), trained_model(spark, root))


def model_save_load(spark, root):
    model = trained_model(spark, root)
    path = fresh_path(spark, "model")
    save_model(spark, model, path)
    return compare_artefacts(spark, model, load_model(spark, path))


def predict_next_day(spark, root):
    return forecasting.predict_next_day(_tables(spark, root).daily_sales, trained_model(spark, root))


def predict_batch(spark, root):
    t = _tables(spark, root)
    return forecasting.predict_batch(t.forecast_requests, t.daily_sales, trained_model(spark, root))


def recursive_forecast_job(spark, root):
    sales = _tables(spark, root).daily_sales
    return recursive_forecast(recent.latest_sequence(sales), trained_model(spark, root), 7)


def forecast_7_days(spark, root):
    return forecasting.forecast_days(_tables(spark, root).daily_sales, trained_model(spark, root), 7)


def serve_forecasts(spark, root):
    """Answers to all forecast requests from the saved model; without a saved model, one is made first."""
    t = _tables(spark, root)
    return forecasting.serve_forecasts(t.forecast_requests, t.daily_sales, trained_model(spark, root))


def report_export(spark, root):
    """Export all reports as CSV files below the shared folder and return what they hold per store."""
    t = _tables(spark, root)
    return exports.report_export(spark, t.daily_sales, t.anomaly_log, trained_model(spark, root), fresh_path(spark, "reports"))


def sales_reconciliation(spark, root):
    t = _tables(spark, root)
    return reconciliation.sales_reconciliation(t.pos_transactions, t.daily_sales)


def forecast_accuracy(spark, root):
    t = _tables(spark, root)
    return accuracy.forecast_accuracy(t.demand_forecasts, t.recent_sales)


def reorder_plan(spark, root):
    t = _tables(spark, root)
    return accuracy.reorder_plan(t.demand_forecasts, t.daily_sales)


def requested_series(spark, root):
    t = _tables(spark, root)
    return accuracy.requested_series(t.forecast_requests, t.daily_sales)


def forecast_90_days(spark, root):
    """The daily 90-day forecast; its weekly and monthly summaries are written beside it."""
    path = fresh_path(spark, "forecast-90-days")
    daily = forecasting.forecast_90_days(_tables(spark, root).daily_sales, trained_model(spark, root), path)
    log.info("forecast summaries written to %s", path)
    return daily


def forecast_backtest(spark, root):
    """Forecasts of four past weeks beside what was sold; logs the errors of both methods."""
    rows = backtests.forecast_backtest(spark, _tables(spark, root).daily_sales, BACKTEST_CUTOFFS, seed=SEED)
    log.info("backtest: %s", [r.asDict() for r in backtests.method_errors(rows).collect()])
    return rows


# Seasonal model

def seasonal_forecast_job(spark, root):
    return seasonal_forecast(_tables(spark, root).daily_sales, 7)


def short_history_forecast_job(spark, root):
    t = _tables(spark, root)
    return short_history_forecast(t.forecast_requests, t.daily_sales, RUN_DATE, 7, SEED)
