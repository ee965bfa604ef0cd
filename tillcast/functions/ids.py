"""Distributed assignment of new, dense and repeatable row ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def assign_ids(df: DataFrame, order_cols: list[str], base: int, name: str = "id") -> DataFrame:
    """Give the rows ids ``base + 1 .. base + n`` in ascending order of ``order_cols``.

    The rows are range-partitioned and sorted, numbered inside each partition, and
    materialised once with a reliable checkpoint so the numbering and the
    per-partition counts come from the same data. Each partition is then offset by
    the sizes of the partitions before it; only those counts (one row per
    partition) pass through an unpartitioned window and a broadcast. No step puts
    all rows in one task.
    """
    cols = [F.col(c).asc_nulls_first() for c in order_cols]
    numbered = (df.repartitionByRange(*cols).sortWithinPartitions(*cols)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_mono", F.monotonically_increasing_id())
                .checkpoint())
    parts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.lit(base) + F.col("_offset") + F.col("_mono") - F.col("_first") + 1).cast("bigint"))
            .drop("_part", "_mono", "_first", "_offset"))


def max_id(df: DataFrame, col: str = "id") -> int:
    """Largest existing id, 0 for an empty table (a single scalar reaches the driver)."""
    value = df.agg(F.max(col)).first()[0]
    return int(value) if value is not None else 0
