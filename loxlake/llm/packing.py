"""Pack documents into training sequences without mixing documents or padding.

A document's tokens are cut into pieces whose lengths are powers of two, the longest first.
Every piece is a sequence of its own; sequences of one length form a bucket, from which
batches of equal shape can be drawn.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loxlake.llm.bpe import BytePairCodec
from loxlake.llm.pretokens import PATTERN, read_ranks
from loxlake.llm.tables import text_rows

END_OF_DOCUMENT = 1
#: White space that the tokenizer library could run out of stack on.
_LONG_GAP = re.compile(r"\s{10000}")


class TextEncoder:
    """Token ids of whole texts; the tokenizer is built on first use in each worker."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.encoding: tiktoken.Encoding | None = None
        self.codec: BytePairCodec | None = None

    def encode(self, text: str | None) -> bytes:
        """Little-endian unsigned 32-bit ids; a null text has none."""
        if not text:
            return b""
        if _LONG_GAP.search(text):
            self.codec = self.codec or BytePairCodec(self.ranks)
            return b"".join(self.codec.encode([text]))
        if self.encoding is None:
            self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN.pattern, mergeable_ranks=self.ranks, special_tokens={})
        return array("I", self.encoding.encode_ordinary(text)).tobytes()


def binary_pieces(tokens: int, longest: int) -> Iterator[tuple[int, int]]:
    """(start, length) of the pieces of a document: full sequences, then descending powers of two."""
    start = 0
    while start < tokens:
        length = min(longest, 1 << (tokens - start).bit_length() - 1)
        yield start, length
        start += length


def pack_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", longest: int = 2048,
                   ranks_path: str | None = None, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """One row per sequence, each a piece of one document.

    Returns ``doc_id``, ``start`` (the document's tokens before it), ``length``, ``ids`` (packed
    little-endian unsigned 32-bit integers), ``doc_tokens`` and ``sequence_id``. Each document ends with
    ``end_id``, so a null or empty text gives one sequence of length 1. ``longest`` must be a power
    of two. ``ranks_path`` is a file of base64 tokens and merge ranks, ``byte_bpe_50k.tiktoken`` in
    ``$TOKENIZER_DIR`` by default; special tokens are ordinary text. Other columns are
    ignored; repeated rows are packed again. Sequence ids are unique but have gaps.
    """
    if longest < 1 or longest & longest - 1:
        raise ValueError(f"longest must be a power of two, not {longest}")
    encoder = documents.sparkSession.sparkContext.broadcast(TextEncoder(read_ranks(ranks_path)))
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = encoder.value.encode(text) + end
                tokens = len(ids) // 4
                rows += [(doc, start, length, ids[4 * start:4 * (start + length)], tokens)
                         for start, length in binary_pieces(tokens, longest)]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens"])

    rows = text_rows(documents, doc_id=id_col, text=text_col)
    kind = rows.schema["doc_id"].dataType.simpleString()
    packed = rows.mapInPandas(pack, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long")
    return packed.withColumn("sequence_id", F.monotonically_increasing_id())


def write_buckets(packed: DataFrame, path: str) -> None:
    """Write the sequences to a new folder, one subfolder per length."""
    packed.hint("rebalance", "length").write.partitionBy("length").parquet(path)
