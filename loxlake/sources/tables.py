"""Stored tables: replace, read back and count."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows in one file of a flat table. Feed text packs so well that a scan by
# bytes alone would give millions of rows to one task.
ROWS_PER_FILE = 1_000_000
# Parts in which the rows of one partition value reach the tasks that write them.
SHARES = 16


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] | list[str] = ()) -> None:
    """Replace a Parquet table, flat or partitioned.

    The folders of a partitioned table are named by copies of the partition
    columns (``<column>_part``). The columns themselves stay in the files, so
    empty text, NULL and digits keep their value and type. A rebalance hint
    lets adaptive execution split hot partition values (one city may hold a
    third of the rows) across tasks and merge small ones, instead of one task
    per value. It can't split what one task sent for one value, so each value
    is dealt out in ``SHARES`` by a hash of the row.
    """
    cols = list(partition_by)
    if not cols:
        df.write.mode("overwrite").option("maxRecordsPerFile", ROWS_PER_FILE).parquet(path)
        return
    parts = {f"{c}_part": F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols}
    share = F.pmod(F.xxhash64(*df.columns), F.lit(SHARES))
    (df.withColumns({**parts, "_share": share}).hint("rebalance", *parts, "_share").drop("_share")
     .write.mode("overwrite").partitionBy(*parts).parquet(path))


def read_back(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Scan a table written by ``write_table`` with the columns and types of ``like``; it may be empty."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def read_table(spark: SparkSession, root: str, name: str, missing_ok: bool = False,
               schema: T.StructType | None = None) -> DataFrame:
    """Scan a stored table by name; a missing table reads as empty when allowed."""
    path = f"{root.rstrip('/')}/{name}"
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if missing_ok and schema is not None and "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def table_counts(tables: dict[str, DataFrame], **labels: str) -> DataFrame:
    """Row count per table as one lazy frame (table_name, row_count).

    Extra keyword arguments become constant leading columns, such as the
    layer of a lakehouse refresh.
    """
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
             .select(*[F.lit(v).alias(k) for k, v in labels.items()],
                     F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)
