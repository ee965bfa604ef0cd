"""Saving and restoring the sequence model as a small Parquet table of three artefacts.

Rows are (artefact, shape, values): 'weights' with every parameter in layout
order, 'feature_scaler' with 8 means then 8 scales, and 'target_scaler' with the
target mean and scale. Values are stored as doubles, which hold the float32
weights exactly, so a restore is bit for bit.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from tillcast.models.sequence_model import SequenceModel
from tillcast.sources.copies import read_copy, replace_copy

ARTEFACT_SCHEMA = StructType([
    StructField("artefact", StringType()), StructField("shape", ArrayType(IntegerType())),
    StructField("values", ArrayType(DoubleType())),
])


def artefact_rows(model: SequenceModel) -> list[tuple]:
    return [
        ("weights", [model.input_size, model.hidden], [float(v) for v in model.weights.astype(np.float32)]),
        ("feature_scaler", [2, len(model.feature_means)], list(model.feature_means) + list(model.feature_scales)),
        ("target_scaler", [2], [model.target_mean, model.target_scale]),
    ]


def save_model(spark: SparkSession, model: SequenceModel, path: str) -> None:
    """Make ``model`` the one kept at ``path``; jobs that load it meanwhile get the earlier one whole."""
    replace_copy(spark.createDataFrame(artefact_rows(model), ARTEFACT_SCHEMA).coalesce(1), path)


def load_model(spark: SparkSession, path: str) -> SequenceModel:
    """The model kept at ``path``."""
    rows = {r["artefact"]: r for r in read_copy(spark, path, ARTEFACT_SCHEMA).collect()}
    if not rows:
        raise FileNotFoundError(f"no model is kept at {path}")
    w = rows["weights"]
    input_size, hidden = w["shape"]
    fs = rows["feature_scaler"]["values"]
    half = len(fs) // 2
    ts = rows["target_scaler"]["values"]
    return SequenceModel(np.asarray(w["values"], dtype=np.float32), list(fs[:half]), list(fs[half:]),
                         float(ts[0]), float(ts[1]), int(input_size), int(hidden))


def compare_artefacts(spark: SparkSession, saved: SequenceModel, restored: SequenceModel) -> DataFrame:
    """One row per artefact: value count and whether every restored value is bit-identical."""
    out = []
    for (name, _, a), (_, _, b) in zip(artefact_rows(saved), artefact_rows(restored)):
        equal = len(a) == len(b) and np.array_equal(np.asarray(a, np.float64).view(np.int64),
                                                     np.asarray(b, np.float64).view(np.int64))
        out.append((name, len(a), bool(equal)))
    return spark.createDataFrame(out, "artefact string, n_values bigint, values_equal boolean")
