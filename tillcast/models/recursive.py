"""Multi-day forecasts that feed each prediction back into the next input sequence.

Groups are scored in Arrow batches by ``mapInPandas``: the horizon loop runs
inside the task, vectorised across every group of the batch, so 90 steps for
thousands of stores cost 90 batched forward passes per task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, StructField, StructType

from tillcast.models.sequence_model import flat_to_matrix
from tillcast.operators.horizon import horizon_columns
from tillcast.functions.numeric import half_up


def roll_forward(x: np.ndarray, predict, days: int) -> np.ndarray:
    """(B, days) predictions. Each step appends a copy of the last row with slot 0 set to the
    prediction and slot 1 to the previous slot 0; the other slots stay frozen."""
    seq = np.array(x, dtype=np.float64, copy=True)
    out = np.empty((len(seq), days))
    for i in range(days):
        pred = np.asarray(predict(seq), dtype=np.float64)
        out[:, i] = pred
        new = seq[:, -1, :].copy()
        new[:, 1] = seq[:, -1, 0]
        new[:, 0] = pred
        seq = np.concatenate([seq[:, 1:, :], new[:, None, :]], axis=1)
    return out


def recursive_forecast(sequences: DataFrame, model, days: int, keys: list[str] = ["store_id"]) -> DataFrame:
    """One row per group and 0-based step: date = last_date + step + 1, unrounded prediction."""
    key_fields = [f for f in sequences.schema.fields if f.name in keys]
    schema = StructType(key_fields + [StructField("last_date", DateType()), StructField("step", IntegerType()), StructField("prediction", DoubleType())])

    def run(batches):
        for pdf in batches:
            if not len(pdf):
                continue
            preds = roll_forward(flat_to_matrix(pdf["x_flat"]), model.predict_raw, days)
            out = pdf[[*keys, "last_date"]].loc[pdf.index.repeat(days)].reset_index(drop=True)
            out["step"] = np.tile(np.arange(days, dtype=np.int32), len(pdf))
            out["prediction"] = preds.ravel()
            yield out
    stepped = sequences.select(*keys, "last_date", F.flatten("x").alias("x_flat")).mapInPandas(run, schema)
    return stepped.select(*keys, "step", F.date_add("last_date", F.col("step") + 1).alias("date"), "prediction")


def daily_forecast(recursive: DataFrame, keys: list[str] = ["store_id"]) -> DataFrame:
    """Rows with day, week and 30-day block numbers and the prediction half-up at 2 places."""
    i = F.col("step")
    cols = horizon_columns(F.date_sub("date", i + 1), i)
    return recursive.select(*keys, *cols, half_up(F.col("prediction"), 2).alias("predicted_demand"))
