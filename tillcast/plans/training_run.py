"""Training the sequence model end to end, and everything that scores with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.models import lstm
from tillcast.models.artefacts import load_model, save_model
from tillcast.models.metrics import forecast_metrics
from tillcast.models.scalers import apply_scalers, fit_scalers, scaler_arrays, train_validation_split
from tillcast.models.sequence_model import SequenceModel, history_frame, predict_sequences, train_lstm
from tillcast.operators.features import feature_table, training_sequences
from tillcast.operators.subsets import keep_longest_stores

N_STORES = 50


def split_samples(sales: DataFrame, n_stores: int = N_STORES) -> DataFrame:
    """Sequences of the longest stores, split 80/20 in series order."""
    return train_validation_split(training_sequences(feature_table(keep_longest_stores(sales, n_stores))))


def scaled_samples(split: DataFrame):
    stats = fit_scalers(split.filter(F.col("split") == "train")).collect()
    means, scales, t_mean, t_scale = scaler_arrays(stats)
    return apply_scalers(split, means, scales, t_mean, t_scale), (means, scales, t_mean, t_scale)


def train_sequence_model(spark: SparkSession, sales: DataFrame, n_stores: int = N_STORES, seed: int = 42,
                         max_epochs: int = 50, hidden: int = lstm.HIDDEN) -> SequenceModel:
    return _trained(spark, split_samples(sales, n_stores).checkpoint(), seed, max_epochs, hidden)


def _trained(spark: SparkSession, split: DataFrame, seed: int, max_epochs: int, hidden: int = lstm.HIDDEN) -> SequenceModel:
    scaled, (means, scales, t_mean, t_scale) = scaled_samples(split)
    return train_lstm(spark, scaled, means, scales, t_mean, t_scale, seed=seed, max_epochs=max_epochs,
                      hidden=hidden)


def validation_metrics(spark: SparkSession, sales: DataFrame, model: SequenceModel,
                       n_stores: int = N_STORES) -> DataFrame:
    """RMSE, MAE and MAPE of the model on the validation samples, on the original scale."""
    val = split_samples(sales, n_stores).filter(F.col("split") == "validation")
    scored = predict_sequences(val.select("target_id", "y", "x"), model)
    return forecast_metrics(scored, "y", "prediction")


def saved_model_report(spark: SparkSession, sales: DataFrame, artefact_path: str, n_stores: int = N_STORES) -> DataFrame:
    """Sample counts and validation errors of the model saved at ``artefact_path``; trains nothing."""
    split = split_samples(sales, n_stores).checkpoint()
    counts = split.agg(F.count_if(F.col("split") == "train"), F.count_if(F.col("split") == "validation")).first()
    scored = predict_sequences(split.filter(F.col("split") == "validation").select("target_id", "y", "x"),
                               load_model(spark, artefact_path))
    return forecast_metrics(scored, "y", "prediction").select(
        F.lit(counts[0]).alias("n_train"), F.lit(counts[1]).alias("n_validation"), "rmse", "mae", "mape")


def lstm_training_run(spark: SparkSession, sales: DataFrame, artefact_path: str, seed: int = 42,
                      max_epochs: int = 50):
    """Features, sequences, split, scaling, training, metrics and saved artefacts.

    Returns (epoch history, validation metrics, model). The metrics are one row, also written
    beside the artefacts, in the folder ``<artefact_path>-metrics``.
    """
    model = train_sequence_model(spark, sales, seed=seed, max_epochs=max_epochs)
    save_model(spark, model, artefact_path)
    metrics = f"{artefact_path}-metrics"
    validation_metrics(spark, sales, model).write.mode("overwrite").parquet(metrics)
    return history_frame(spark, model), spark.read.parquet(metrics).first(), model


def model_refresh(spark: SparkSession, sales: DataFrame, artefact_path: str, seed: int = 42, max_epochs: int = 50,
                  hidden: int = lstm.HIDDEN) -> DataFrame:
    """Train a new model and put it in use at ``artefact_path`` if it predicts held-out samples better than the one there.

    Returns one row per model, ``current`` and ``new``, with its errors on the same validation samples. On a tie, or without
    such samples, the current model stays, and its file is not written again.
    """
    models, errors = {"current": load_model(spark, artefact_path)}, {}
    split = split_samples(sales).checkpoint()
    held_out = split.filter(F.col("split") == "validation").select("target_id", "y", "x")
    models["new"] = models["current"] if held_out.isEmpty() else _trained(spark, split, seed, max_epochs, hidden)
    for name, model in models.items():
        errors[name] = forecast_metrics(predict_sequences(held_out, model), "y", "prediction").first()
    better = errors["new"].n > 0 and errors["new"].rmse < errors["current"].rmse
    if better:
        save_model(spark, models["new"], artefact_path)
    return spark.createDataFrame([(name, *e, (name == "new") == better) for name, e in errors.items()],
                                 "model string, n long, rmse double, mae double, mape double, active boolean")
