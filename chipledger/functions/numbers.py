"""Numeric helpers shared by the models."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp a non-null value to the range [`lower`, `upper`]."""
    return F.least(F.greatest(value, F.lit(lower)), F.lit(upper))


def stable_sum(value: Column) -> Column:
    """Sum to ten decimal places. Unlike a sum of doubles, this is independent of row order."""
    return F.sum(value.cast("decimal(28,10)")).cast("double")
