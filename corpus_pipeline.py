"""Prepare a collection of documents for training a language model.

Junk goes first, then copies and near copies, then credentials inside the texts; what is left is packed
into token sequences. Each stage's result is stored and read again by the next one, so that a lost executor
or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loxlake.llm.exact_duplicates import exact_duplicates
from loxlake.llm.near_duplicates import near_duplicate_groups
from loxlake.llm.packing import pack_documents
from loxlake.llm.quality import drop_junk, train_quality_model
from loxlake.llm.queries import LABEL_GRADE
from loxlake.llm.secrets import redact_secrets
from loxlake.session import fresh_folder


def keep_readable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier grades as junk."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return drop_junk(docs, train_quality_model(docs, labels, F.expr(LABEL_GRADE)))


def _with_row_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a ``row_key`` that no other row has.

    That is the id, unless ids repeat or are missing; then the rows are numbered and stored, so that numbers stay.
    """
    if not docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").limit(1).count():
        return docs.withColumn("row_key", F.col("doc_id"))
    place = fresh_folder(spark, "corpus-pipeline")
    docs.withColumn("row_key", F.monotonically_increasing_id()).write.parquet(place)
    return spark.read.parquet(place)


def _first_of_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """The row with the smallest id of each group (``row_key``, ``group``); rows without an id come last."""
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    first = (rows.select("row_key", "doc_id").join(groups, "row_key").groupBy("group").agg(F.min(place).alias("first"))
             .select("first.row_key"))
    return rows.join(first, "row_key", "left_semi")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of those with equal text, that with the smallest id; ids may repeat or be null."""
    rows = _with_row_keys(spark, docs)
    groups = exact_duplicates(rows, id_col="row_key").select(F.col("doc_id").alias("row_key"), F.col("keep_id").alias("group"))
    return _first_of_groups(rows, groups).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, that with the smallest id; ids may repeat or be null."""
    rows = _with_row_keys(spark, docs)
    groups = near_duplicate_groups(rows, id_col="row_key").select(F.col("doc_id").alias("row_key"), F.col("component_id").alias("group"))
    return _first_of_groups(rows, groups).select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark; all documents stay."""
    redacted = redact_secrets(docs)
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return redacted.select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of the documents, each from one document and a power of two long."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_readable),
    ("exact dedup", drop_copies),
    ("n-gram jaccard join", drop_near_copies),
    ("secret scans", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; returns the stored result of the last."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        place = fresh_folder(spark, "corpus-pipeline")
        stage(spark, docs, sf_dir).write.parquet(place)
        docs = spark.read.parquet(place)
    return docs
