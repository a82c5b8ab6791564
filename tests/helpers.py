"""Small raw feeds built inside tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loxlake.schemas import FEEDS, string_schema


def raw_feeds(spark: SparkSession, **rows: list[tuple]) -> dict[str, DataFrame]:
    """Raw string feeds keyed by logical name; feeds not given are empty."""
    return {name: spark.createDataFrame(rows.get(name, []), string_schema(cols))
            for name, (_, cols) in FEEDS.items()}
