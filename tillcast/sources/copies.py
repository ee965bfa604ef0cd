"""File tables that are replaced whole, so that readers see the old content or the new, never a part.

A table's folder holds two copies and a small file that names the current one. New content
goes to the other copy, and the name changes once that copy is complete. A write that fails on the
way leaves the current copy as it was, and new content may be computed from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillcast.session import path_exists, read_small_file, write_small_file

POINTER = "_current"


def current_copy(spark: SparkSession, path: str) -> str | None:
    """The name of the table's current copy; None while there is no table."""
    named = read_small_file(spark, f"{path}/{POINTER}")
    # The first copy is complete whenever the name is being written, so it serves if that was cut short.
    return named or ("a" if path_exists(spark, f"{path}/a/_SUCCESS") else None)


def next_copy(spark: SparkSession, path: str) -> str:
    """The name of the copy that new content goes to."""
    return "b" if current_copy(spark, path) == "a" else "a"


def switch_copy(spark: SparkSession, path: str, name: str) -> None:
    """Make a complete copy the current one."""
    write_small_file(spark, f"{path}/{POINTER}", name)


def replace_copy(df: DataFrame, path: str) -> None:
    """Make ``df`` the table's content; it may read from the table."""
    name = next_copy(df.sparkSession, path)
    df.write.mode("overwrite").parquet(f"{path}/{name}")
    switch_copy(df.sparkSession, path, name)


def read_copy(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table's current content; empty while there is no table."""
    name = current_copy(spark, path)
    return spark.read.schema(schema).parquet(f"{path}/{name}") if name else spark.createDataFrame([], schema)
