"""Columns that the text operators work on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loxlake.session import fresh_folder

#: Rows handed to Python at once. Texts can be long, and a worker holds a whole batch in several forms.
BATCH_ROWS = 1000
#: Bytes handed to Python at once, however long the texts are; a longer row goes alone.
BATCH_BYTES = 8 << 20


def use_small_batches(spark: SparkSession) -> None:
    """Hand rows to Python in batches of at most ``BATCH_ROWS`` and ``BATCH_BYTES`` from now on."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def text_rows(table: DataFrame, **columns: str) -> DataFrame:
    """Only the given columns, under the given names, ready to go to Python in small batches."""
    use_small_batches(table.sparkSession)
    return table.select(*(F.col(source).alias(name) for name, source in columns.items()))


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Write the rows to a new folder that all executors share, and read them from there.

    What follows then neither repeats the work before it nor depends on the executors that did it.
    """
    place = fresh_folder(rows.sparkSession, purpose)
    rows.write.parquet(place)
    return rows.sparkSession.read.schema(rows.schema).parquet(place)
