"""Exact duplicates by content hash, with a byte comparison inside each hash group."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def exact_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "smallest") -> DataFrame:
    """One row per document: which equal document stays, and how many are equal.

    Texts are equal when they are identical after lower-casing A-Z; a null text equals an empty
    one. Of equal texts the ``smallest`` or the ``largest`` id stays. Returns ``doc_id``,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of the lower-cased text. Rows that
    repeat both id and text count singly and are kept or dropped together; null ids stay only if
    no equal text has an id. Other columns are ignored.

    Documents are grouped by a 128-bit hash and, inside it, by the text's bytes, so a hash
    collision can't join different texts. Equal texts meet before the shuffle, and a text that
    fills a third of the table reaches the join as one row that Spark can pair with split parts.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be smallest or largest, not {keep!r}")
    text = lower_ascii(F.coalesce(F.col(text_col), F.lit("")))
    rows = documents.select(F.col(id_col).alias("doc_id"), text.alias("text"))
    rows = rows.withColumn("hash", F.unhex(F.md5("text")))
    chosen = F.min("doc_id") if keep == "smallest" else F.max("doc_id")
    groups = (rows.groupBy("hash", "text").agg(chosen.alias("keep_id"), F.count("*").alias("group_size"))
              .select("hash", F.unhex(F.sha2("text", 256)).alias("digest"), "keep_id", "group_size"))
    marked = rows.select("doc_id", "hash", F.unhex(F.sha2("text", 256)).alias("digest"))
    return marked.join(groups, ["hash", "digest"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
