"""Distributed full-batch training and batched scoring of the LSTM regressor.

Training keeps the samples in Spark, decoded once into blocks of float32 values on
the shared storage. Each epoch broadcasts the weights, lets
every task compute the summed squared error and gradient of its samples
(``mapInPandas``), adds the per-task gradients chunk by chunk inside the JVM,
and brings only the 52,289 summed values to the driver for one Adam step. The
step therefore equals a single-machine full-batch step up to float rounding,
whatever the partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, IntegerType, LongType, StructField,
                               StructType)

from tillcast.models import lstm
from tillcast.session import spread

# Gradient values per reduce group: each group merges one array of this size per task.
CHUNK = 512
MAX_EPOCHS = 50
PATIENCE = 7
LEARNING_RATE = 1e-3
# Samples per NumPy call: few enough that the gates of all 14 steps stay in a core's cache.
TASK_BATCH = 256


@dataclass
class SequenceModel:
    """Weights (float32) and the scaling statistics the model was trained with."""
    weights: np.ndarray
    feature_means: list[float]
    feature_scales: list[float]
    target_mean: float
    target_scale: float
    input_size: int = lstm.INPUT_SIZE
    hidden: int = lstm.HIDDEN
    history: list[dict] = field(default_factory=list)

    def predict_raw(self, x: np.ndarray) -> np.ndarray:
        """Original-scale predictions for raw (B, 14, 8) inputs; dropout off."""
        xs = (np.asarray(x, dtype=np.float64) - np.asarray(self.feature_means)) / np.asarray(self.feature_scales)
        out = np.empty(len(xs))
        w = self.weights.astype(np.float64)
        for start in range(0, len(xs), TASK_BATCH):
            pred, _ = lstm.forward(w, xs[start:start + TASK_BATCH], None, lstm.DROPOUT,
                                   self.input_size, self.hidden)
            out[start:start + TASK_BATCH] = pred
        return out * self.target_scale + self.target_mean


def flat_to_matrix(cells, t_len: int = lstm.SEQ_LEN) -> np.ndarray:
    """A pandas column of flattened sequences (one array of T*F values each) as (B, T, F)."""
    if not len(cells):
        return np.zeros((0, t_len, lstm.INPUT_SIZE), dtype=np.float32)
    flat = np.stack(cells.to_numpy())
    return flat.reshape(len(flat), t_len, -1)


_GRAD_SCHEMA = StructType([
    StructField("chunk", IntegerType()), StructField("grad", ArrayType(DoubleType())),
    StructField("train_sse", DoubleType()), StructField("train_n", LongType()),
    StructField("val_sse", DoubleType()), StructField("val_n", LongType()),
])


def _sample_blocks(batches):
    """Training and validation samples in blocks of up to ``TASK_BATCH``, as the bytes of their arrays."""
    for pdf in batches:
        is_train = (pdf["split"] == "train").to_numpy()
        for train in (True, False):
            rows = pdf[is_train == train]
            parts = [rows.iloc[start:start + TASK_BATCH] for start in range(0, len(rows), TASK_BATCH)]
            yield pd.DataFrame({
                "train": [train] * len(parts),
                "ids": [part["target_id"].to_numpy(dtype=np.int64).tobytes() for part in parts],
                "x": [flat_to_matrix(part["x_flat"]).astype(np.float32).tobytes() for part in parts],
                "y": [part["y_scaled"].to_numpy(dtype=np.float32).tobytes() for part in parts],
            })


def _epoch_kernel(params_bc, seed: int, epoch: int, input_size: int, hidden: int):
    def run(batches):
        # Training math runs in float32, the precision of the stored weights; sums stay float64.
        flat = params_bc.value.astype(np.float32)
        grad = np.zeros(len(flat), dtype=np.float64)
        tr_sse = va_sse = 0.0
        tr_n = va_n = 0
        for pdf in batches:
            for train, ids, x, y in zip(pdf["train"], pdf["ids"], pdf["x"], pdf["y"]):
                ids, y = np.frombuffer(ids, np.int64), np.frombuffer(y, np.float32)
                x = np.frombuffer(x, np.float32).reshape(len(ids), lstm.SEQ_LEN, -1)
                if train:
                    keep = lstm.dropout_keep(seed, epoch, ids, x.shape[1], hidden)
                    s, g = lstm.sse_and_grad(flat, x, y, keep, lstm.DROPOUT, input_size, hidden)
                    grad += g
                    tr_sse += s
                    tr_n += len(ids)
                else:
                    pred, _ = lstm.forward(flat, x, None, lstm.DROPOUT, input_size, hidden)
                    err = (pred - y).astype(np.float64)
                    va_sse += float(err @ err)
                    va_n += len(ids)
        n_chunks = (len(flat) + CHUNK - 1) // CHUNK
        yield pd.DataFrame({
            "chunk": np.arange(n_chunks, dtype=np.int32),
            "grad": [grad[i * CHUNK:(i + 1) * CHUNK] for i in range(n_chunks)],
            "train_sse": [tr_sse] + [0.0] * (n_chunks - 1), "train_n": [tr_n] + [0] * (n_chunks - 1),
            "val_sse": [va_sse] + [0.0] * (n_chunks - 1), "val_n": [va_n] + [0] * (n_chunks - 1),
        })
    return run


def _sum_arrays(col: str):
    """Element-wise sum of the arrays of a group, evaluated in the JVM."""
    first = F.element_at(F.collect_list(col), 1)
    return F.aggregate(F.collect_list(col), F.transform(first, lambda _: F.lit(0.0)),
                       lambda acc, x: F.zip_with(acc, x, lambda a, b: a + b))


def train_lstm(spark: SparkSession, samples: DataFrame, means, scales, target_mean, target_scale,
               seed: int = 42, max_epochs: int = MAX_EPOCHS, patience: int = PATIENCE,
               lr: float = LEARNING_RATE, input_size: int = lstm.INPUT_SIZE,
               hidden: int = lstm.HIDDEN) -> SequenceModel:
    """Full-batch Adam on scaled samples (``split``, ``x_scaled``, ``y_scaled``, ``target_id``).

    Stops after ``patience`` epochs without a strictly lower validation loss and
    restores the best epoch's weights.
    """
    # Gradient work is CPU-bound: spread the samples over every core explicitly, since
    # adaptive execution would otherwise coalesce a small sample table into one task.
    data = spread(samples.select("target_id", "split", F.flatten("x_scaled").alias("x_flat"), "y_scaled"),
                  spark, "target_id").mapInPandas(_sample_blocks, "train boolean, ids binary, x binary, y binary").checkpoint()
    params = lstm.init_params(seed, input_size, hidden)
    opt = lstm.Adam(len(params), lr)
    best_loss, best_params, best_epoch, stale = np.inf, params.copy(), 0, 0
    history: list[dict] = []
    pending = None
    epoch = 0
    while True:
        # One pass gives this epoch's training loss and gradient at the current weights,
        # and the validation loss of the weights the previous epoch's step produced.
        train_loss, grad, val_loss = _full_batch_pass(spark, data, params, seed, epoch + 1, input_size, hidden)
        if pending is not None:
            done_epoch, done_train_loss = pending
            monitored = val_loss if not np.isnan(val_loss) else done_train_loss
            history.append({"epoch": done_epoch, "train_loss": done_train_loss, "val_loss": val_loss})
            if monitored < best_loss:
                best_loss, best_epoch, best_params, stale = monitored, done_epoch, params.copy(), 0
            else:
                stale += 1
            if stale >= patience or done_epoch >= max_epochs:
                break
        epoch += 1
        params = opt.step(params, grad)
        pending = (epoch, train_loss)
    for h in history:
        h["best"] = h["epoch"] == best_epoch
    return SequenceModel(best_params.astype(np.float32), list(map(float, means)), list(map(float, scales)),
                         float(target_mean), float(target_scale), input_size, hidden, history)


def _full_batch_pass(spark, data, params, seed, epoch, input_size, hidden):
    """(mean training loss, mean gradient, mean validation loss) at ``params``."""
    bc = spark.sparkContext.broadcast(params)
    parts = data.mapInPandas(_epoch_kernel(bc, seed, epoch, input_size, hidden), _GRAD_SCHEMA)
    reduced = (parts.groupBy("chunk")
               .agg(_sum_arrays("grad").alias("grad"), F.sum("train_sse").alias("train_sse"),
                    F.sum("train_n").alias("train_n"), F.sum("val_sse").alias("val_sse"),
                    F.sum("val_n").alias("val_n"))
               .orderBy("chunk").collect())
    bc.unpersist()
    grad = np.concatenate([np.asarray(r["grad"], dtype=np.float64) for r in reduced])
    train_n = sum(r["train_n"] for r in reduced)
    val_n = sum(r["val_n"] for r in reduced)
    train_loss = sum(r["train_sse"] for r in reduced) / max(train_n, 1)
    val_loss = sum(r["val_sse"] for r in reduced) / val_n if val_n else float("nan")
    return float(train_loss), grad / max(train_n, 1), float(val_loss)


HISTORY_SCHEMA = StructType([
    StructField("epoch", IntegerType()), StructField("train_loss", DoubleType()),
    StructField("val_loss", DoubleType()), StructField("best", BooleanType()),
])


def history_frame(spark: SparkSession, model: SequenceModel) -> DataFrame:
    return spark.createDataFrame([(h["epoch"], h["train_loss"], h["val_loss"], h["best"]) for h in model.history],
                                 HISTORY_SCHEMA)


def predict_sequences(df: DataFrame, model: SequenceModel, x_col: str = "x",
                      keep: list[str] | None = None) -> DataFrame:
    """Add ``prediction`` for every row's raw 14x8 sequence, in Arrow batches on executors."""
    keep = keep or [c for c in df.columns if c != x_col]
    schema = StructType([f for f in df.select(*keep).schema.fields] + [StructField("prediction", DoubleType())])

    def run(batches):
        for pdf in batches:
            out = pdf[keep].copy()
            out["prediction"] = model.predict_raw(flat_to_matrix(pdf["x_flat"])) if len(pdf) else []
            yield out
    return df.select(*keep, F.flatten(x_col).alias("x_flat")).mapInPandas(run, schema)
