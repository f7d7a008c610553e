"""Numeric building blocks of the quality and scoring formulas."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clamp01(c: Column) -> Column:
    """Clamp to [0, 1]; null stays null (greatest/least alone would skip it)."""
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(0.0)), F.lit(1.0)))


def log_weight(c: Column) -> Column:
    """ln(1 + x) with null counted as 0."""
    return F.log1p(F.coalesce(c, F.lit(0)).cast("double"))


def sigmoid(c: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-c))


def guarded_ratio(num: Column, den: Column, min_den: float, fallback: float) -> Column:
    """num / den when den exceeds min_den, else the fallback value."""
    return F.when(den > F.lit(min_den), num / den).otherwise(F.lit(fallback))


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def round_half_up(c: Column, digits: int) -> Column:
    """Round half up on the shortest decimal form of the double (Spark's round)."""
    return F.round(c, digits)
