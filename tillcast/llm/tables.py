"""Staged tables, row packing and joins with large groups, shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.session import fresh_path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder on the shared storage and read it back.

    This cuts the lineage in a way that survives lost executors, and gives the planner the
    table's true size, so it broadcasts a small table and shuffles a large one.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(df: DataFrame, name: str = "doc"):
    """All columns of ``df`` as one struct, so that columns added beside it cannot clash."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias(name)


def with_group(rows: DataFrame, groups: DataFrame, keys: list[str], frequent: int = 1000) -> DataFrame:
    """Add the columns of its group to every row, by null-safe equality of ``keys``.

    ``groups`` has one row per group, with its number of rows in ``group_size``. Groups that hold more
    than one in ``frequent`` of all rows are fewer than ``frequent``, so they are broadcast, and their rows
    stay where they are. Only rows of smaller groups are shuffled, and no task gets a large group.
    """
    total = groups.agg(F.sum("group_size")).first()[0] or 0
    large = F.col("group_size") * frequent > total
    renamed = groups.select(*[F.col(k).alias(f"group {k}") for k in keys], *[c for c in groups.columns if c not in keys])
    same = [F.col(k).eqNullSafe(F.col(f"group {k}")) for k in keys]
    few = F.broadcast(renamed.filter(large))
    rest = rows.join(few, same, "left_anti").join(renamed.filter(~large), same)
    return rows.join(few, same).union(rest).drop(*[f"group {k}" for k in keys])
