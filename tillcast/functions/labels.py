"""Readable labels and severity classes used by the dashboard reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def store_label(store_id: Column) -> Column:
    return F.concat(F.lit("Store "), store_id.cast("string"))


def product_label(product_id: Column) -> Column:
    return F.concat(F.lit("Product "), product_id.cast("string"))


def thousands(value: Column, decimals: int = 0) -> Column:
    """Number text with a comma every three digits, rounded half-up first."""
    return F.format_number(F.round(value.cast("decimal(38,6)"), decimals), decimals)


def severity(z: Column) -> Column:
    """Unknown for a missing score, Critical above 3, High above 2, else Medium."""
    a = F.abs(z)
    return (F.when(z.isNull(), "Unknown")
            .when(a > 3, "Critical")
            .when(a > 2, "High")
            .otherwise("Medium"))
