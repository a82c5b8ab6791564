"""Sources of raw sensor messages.

A deployed job subscribes to the broker; a stored topic table (the same
envelope columns) can be replayed as a stream or read as a batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loxlake.schemas import MESSAGE_ENVELOPE

_ENVELOPE = [f.name for f in MESSAGE_ENVELOPE.fields]


def read_telemetry(spark: SparkSession, topic: str, bootstrap_servers: str,
                   starting_offsets: str = "latest") -> DataFrame:
    """Subscribe to one broker topic as a stream of message envelopes.

    Starts from the latest offsets and tolerates data loss, as a monitoring
    feed should; the value arrives as UTF-8 text.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .option("failOnDataLoss", "false")
           .load())
    return raw.select(
        F.col("topic"),
        F.col("partition").cast("int").alias("partition_id"),
        F.col("offset").cast("bigint").alias("msg_offset"),
        F.col("timestamp").alias("ingest_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )


def read_messages(spark: SparkSession, path: str, streaming: bool = False,
                  max_files_per_trigger: int | None = None, spread: bool = False) -> DataFrame:
    """Read stored message envelopes from a Parquet file or folder.

    As a stream, every new file dropped into the folder becomes input; a
    single stored file is watched through its folder with a name filter.
    ``spread`` round-robins each micro-batch over the cores before decoding,
    for replays of a few large files (a broker topic is already split by its
    partitions).
    """
    if not streaming:
        return spark.read.parquet(path).select(
            [F.col(f.name).cast(f.dataType) for f in MESSAGE_ENVELOPE.fields])
    reader = spark.readStream.schema(MESSAGE_ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = path.rstrip("/")
    if os.path.isfile(path):
        folder, name = os.path.split(path)
        reader = reader.option("pathGlobFilter", name)
        path = folder
    stream = reader.parquet(path).select(*_ENVELOPE)
    if spread:
        stream = stream.repartition(spark.sparkContext.defaultParallelism)
    return stream
