"""Calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(c: str | Column) -> Column:
    """Integer key yyyymmdd of a date."""
    d = F.col(c) if isinstance(c, str) else c
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")
