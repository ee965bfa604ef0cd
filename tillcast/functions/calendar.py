"""Calendar fields of a date as the sequence model reads them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def weekday0(d: Column) -> Column:
    """Day of week with Monday 0 .. Sunday 6 (Spark's ``dayofweek`` has Sunday 1)."""
    return F.weekday(d).cast("int")


def is_weekend(d: Column) -> Column:
    return F.when(F.weekday(d).isin(5, 6), 1).otherwise(0).cast("int")


def month(d: Column) -> Column:
    return F.month(d).cast("int")
