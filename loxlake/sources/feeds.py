"""Readers for the six raw supply-chain feeds.

The exports arrive as tab-separated ISO-8859-1 text with a header row, or as
stored copies with the same string columns. Either way every column is bound
by position to a fixed all-string layout, so nothing is inferred.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loxlake.schemas import FEEDS, MAINTENANCE_CALENDAR, string_schema


def read_delimited(spark: SparkSession, path: str, columns: list[str],
                   sep: str = "\t", encoding: str = "ISO-8859-1") -> DataFrame:
    """Scan a delimited text export; the header is skipped, columns bound by position."""
    return (spark.read.schema(string_schema(columns))
            .option("header", "true").option("sep", sep).option("encoding", encoding)
            .option("mode", "PERMISSIVE").option("enforceSchema", "true")
            .csv(path))


def read_feed_table(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Scan a stored copy of a feed and bind its columns by position as strings."""
    df = spark.read.parquet(path)
    if len(df.columns) != len(columns):
        raise ValueError(f"{path}: expected {len(columns)} columns, found {len(df.columns)}")
    return df.select([F.col(f"`{src}`").cast("string").alias(dst) for src, dst in zip(df.columns, columns)])


class FeedFolder(Mapping):
    """The six feeds of one folder, keyed by logical name, each scanned on first use.

    ``fmt`` is ``parquet`` for stored copies (``<table>.parquet``) or
    ``delimited`` for text exports (``<table>.csv``); ``names`` maps a logical
    feed name to a file name when the exports are named differently.
    """

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet",
                 names: dict[str, str] | None = None):
        if fmt not in ("parquet", "delimited"):
            raise ValueError(f"unknown feed format {fmt!r}")
        self.spark, self.folder, self.fmt, self.names = spark, folder.rstrip("/"), fmt, names or {}
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, logical: str) -> DataFrame:
        if logical not in self._frames:
            table, columns = FEEDS[logical]
            suffix = "parquet" if self.fmt == "parquet" else "csv"
            path = f"{self.folder}/{self.names.get(logical, f'{table}.{suffix}')}"
            reader = read_feed_table if self.fmt == "parquet" else read_delimited
            self._frames[logical] = reader(self.spark, path, columns)
        return self._frames[logical]

    def __iter__(self):
        return iter(FEEDS)

    def __len__(self) -> int:
        return len(FEEDS)


def read_feeds(spark: SparkSession, folder: str, fmt: str = "parquet",
               names: dict[str, str] | None = None) -> FeedFolder:
    """All six feeds of one folder, keyed by logical name (see ``FeedFolder``)."""
    return FeedFolder(spark, folder, fmt, names)


def stamp_lineage(df: DataFrame, source: str, batch_id: str,
                  ingested_at: datetime) -> DataFrame:
    """Add the lineage columns carried by every Bronze row."""
    return df.withColumns({
        "_ingested_at": F.lit(ingested_at).cast("timestamp"),
        "_source_file": F.lit(source),
        "_batch_id": F.lit(batch_id),
    })


def batch_id_for(ingested_at: datetime) -> str:
    """Batch identifier of a run: its UTC start time as yyyyMMddHHmmss."""
    return ingested_at.strftime("%Y%m%d%H%M%S")


def read_calendar(spark: SparkSession, path: str) -> DataFrame:
    """Scan the maintenance calendar with its typed columns."""
    df = spark.read.parquet(path)
    return df.select([F.col(f.name).cast(f.dataType) for f in MAINTENANCE_CALENDAR.fields])
