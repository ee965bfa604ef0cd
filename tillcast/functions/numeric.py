"""Exact decimal arithmetic with half-up rounding, kept inside Spark expressions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up(col: Column, places: int, precision: int = 10) -> Column:
    """Round half away from zero to ``places`` and type the result as a decimal.

    Spark's ``round`` on a decimal is HALF_UP, so ties such as 0.125 go to 0.13.
    """
    return F.round(col, places).cast(f"decimal({precision},{places})")


def exact_ratio(num: Column, den: Column, places: int, precision: int = 10) -> Column:
    """num / den rounded half away from zero, once; null when den is 0 or null.

    Whole-number division of doubled terms finds the rounded units directly, so no quotient with a
    limited number of places is ever rounded a second time.
    """
    def scaled(value: int) -> Column:
        return F.lit(value).cast(f"decimal({len(str(value))},0)")

    size = F.abs(den.cast("decimal(19,0)"))
    units = F.call_function("div", F.abs(num.cast("decimal(24,4)")) * scaled(2 * 10 ** places) + size, size * scaled(2))
    signed = F.when((num < 0) != (den < 0), -units).otherwise(units)
    step = F.lit(Decimal(1).scaleb(-places)).cast(f"decimal({places + 1},{places})")
    return F.when(den != 0, (signed.cast("decimal(19,0)") * step).cast(f"decimal({precision},{places})"))


def exact_mean(total: Column, count: Column, places: int, precision: int = 10) -> Column:
    """Mean from an integer sum and a count, rounded once; null for an empty frame."""
    return F.when(count > 0, exact_ratio(total, count, places, precision))


def round_double(col: Column, places: int) -> Column:
    """Half-up rounding of a double at ``places`` (Spark rounds the decimal text of the value)."""
    return F.round(col.cast("double"), places)
