"""Numeric helpers that keep results exact where tiers and audits need it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """Double quotient that is NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def round_half_up(c: Column, digits: int = 1) -> Column:
    """Round to ``digits`` decimals with halves away from zero, in decimal."""
    return F.round(c.cast("decimal(38,12)"), digits).cast("double")
