"""Session helpers: the shared folder for job state, and scratch paths under it."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and staged tables.

    It is read from ``spark.checkpoint.dir`` so that staged data lands on storage
    every executor can reach, never on a machine-local disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; it must name a shared folder")
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root."""
    return f"{shared_root(spark)}/tillcast/{name}-{uuid.uuid4().hex[:12]}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def has_parquet_files(spark: SparkSession, path: str) -> bool:
    """Whether any Parquet file lies below ``path``; stops at the first one listed, reads no data."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return False
    files = fs.listFiles(jpath, True)
    while files.hasNext():
        if files.next().getPath().getName().endswith(".parquet"):
            return True
    return False


def read_small_file(spark: SparkSession, path: str) -> str | None:
    """The text of a small file beside a table; None if there is none."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write or replace a small file beside a table."""
    fs, jpath = _fs_and_path(spark, path)
    stream = fs.create(jpath, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def python_parallelism(spark: SparkSession) -> int:
    """Task slots to spread CPU-bound Python work over."""
    return max(spark.sparkContext.defaultParallelism, 1)


def spread(df, spark: SparkSession, *cols, rows_per_task: int = 200_000):
    """Repartition ``df`` so Python-heavy work uses every slot.

    Adaptive execution coalesces small shuffles into very few partitions, which is
    right for JVM operators but serialises NumPy kernels. An explicit repartition is
    never coalesced. With key columns the rows are counted and hash-spread by those keys
    over every slot, or over more tasks where each would get over ``rows_per_task``; without them, inputs that already have enough partitions are left
    alone, so large tables keep their scan partitioning.
    """
    slots = python_parallelism(spark)
    if cols:
        return df.repartition(max(slots, -(-df.count() // rows_per_task)), *cols)
    return df if df.rdd.getNumPartitions() >= slots else df.repartition(slots)
