"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_even(c: Column, digits: int) -> Column:
    """Half-even rounding (0.8125 -> 0.812 at 3 digits), as published figures use."""
    return F.bround(c.cast("double"), digits)


def rate(c: Column, value: str) -> Column:
    """Aggregate: share of rows equal to value; nulls count as not equal."""
    return F.avg(F.when(c == value, F.lit(1.0)).otherwise(F.lit(0.0)))


def count_where(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))
