"""Compare documents by the mid-frequency terms they hold.

Terms too common or too rare over the corpus say little about a document's content. Those in
between form the lexicon. A fingerprint hashes the distinct lexicon terms of a text once as a
whole, and once for each of several random subsets of the lexicon; texts that share a subset's
terms share its hash. Subsets come in several densities, as a short text needs dense ones, and
in a long text only sparse ones have a chance to stay unchanged by an edit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loxlake.llm.hashing import mix, word_hashes
from loxlake.llm.tables import text_rows, use_small_batches

#: Shares of documents between which a term's frequency must lie.
BAND = (5e-4, 2e-2)
SUBSETS = 32
#: A subset of density k holds a term with chance 4 ** -k.
DENSITIES = 5
#: A text with fewer lexicon terms is fingerprinted by all its terms.
LEAST_TERMS = 8

_SEEDS = np.arange(1, SUBSETS + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)


def build_lexicon(documents: DataFrame, text_col: str = "text", band: tuple[float, float] = BAND) -> np.ndarray:
    """Sorted hashes of the terms that the given shares of all documents hold.

    At most (mean number of distinct terms per document) / ``band[0]`` terms can reach the lower
    share, so the lexicon's size doesn't grow with the number of documents.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms, counts = np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
        for batch in batches:
            found = [np.unique(x) for x in word_hashes(batch["text"])]
            merged, place = np.unique(np.concatenate([terms, *found]), return_inverse=True)
            weight = np.concatenate([counts, np.ones(len(place) - len(counts), dtype=np.int64)])
            terms, counts = merged, np.bincount(place, weight, len(merged)).astype(np.int64)
        for start in range(0, len(terms), 100_000):
            yield pd.DataFrame({"term": terms[start:start + 100_000].astype(np.int64), "documents": counts[start:start + 100_000]})

    total = documents.count()
    low, high = (share * total for share in band)
    counts = (text_rows(documents, text=text_col).mapInPandas(count, "term long, documents int")
              .groupBy("term").agg(F.sum("documents").alias("documents")))
    chosen = counts.where(F.col("documents").between(low, high)).select("term").toPandas()["term"]
    return np.sort(chosen.to_numpy(dtype=np.int64).astype(np.uint64))


def fingerprint(words: np.ndarray, lexicon: np.ndarray) -> str:
    """Hexadecimal fingerprint of a text's word hashes: the whole, then one byte per subset, 0 if empty."""
    terms = np.unique(words)
    if len(lexicon) and len(terms):
        inside = terms[lexicon[np.minimum(np.searchsorted(lexicon, terms), len(lexicon) - 1)] == terms]
        terms = inside if len(inside) >= LEAST_TERMS else terms
    whole = mix(np.bitwise_xor.reduce(mix(terms), keepdims=True) + np.uint64(len(terms)))
    drawn = mix(terms[:, None] + _SEEDS[None, :])
    out = [whole.tobytes() if len(terms) else bytes(8)]
    subset, value = np.arange(drawn.size) % SUBSETS, drawn.ravel()
    for density in range(1, DENSITIES + 1):
        held = value & np.uint64(4**density - 1) == 0  # sparser subsets are parts of denser ones
        subset, value = subset[held], value[held]
        total, used = np.zeros(SUBSETS, dtype=np.uint64), np.zeros(SUBSETS, dtype=bool)
        np.bitwise_xor.at(total, subset, value)
        used[subset] = True
        out.append(np.where(used, mix(total) % np.uint64(255) + np.uint64(1), np.uint64(0)).astype(np.uint8).tobytes())
    return b"".join(out).hex()


def likeness(a: str, b: str) -> float:
    """Share, from 0 to 1, of subsets with equal terms among those that either text has terms of.

    The densest subsets that are mostly, but not nearly all, in use decide with all sparser ones.
    Equal fingerprints have a likeness of 1.
    """
    if a == b:
        return 1.0
    x, y = (np.frombuffer(bytes.fromhex(z), dtype=np.uint8)[8:].reshape(DENSITIES, SUBSETS) for z in (a, b))
    used = (x > 0) | (y > 0)
    dense = int(np.argmax(used.mean(axis=1) <= 0.75)) if (used.mean(axis=1) <= 0.75).any() else DENSITIES - 1
    total = used[dense:].sum()
    return float(((x == y) & used)[dense:].sum() / total) if total else 0.0


def add_fingerprints(documents: DataFrame, lexicon: np.ndarray, columns: dict[str, str]) -> DataFrame:
    """Add a fingerprint column for each text column; ``columns`` maps new names to text columns.

    Equal texts have equal fingerprints, and so have texts that differ in the case of A-Z or in white
    space only. Null texts and those without words share the fingerprint of zeros.
    """
    use_small_batches(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(lexicon)

    @F.pandas_udf("string")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(words, shared.value) for words in word_hashes(texts)], dtype=object)

    return documents.withColumns({name: fingerprints(F.col(text)) for name, text in columns.items()})


def fingerprint_likeness(a: str, b: str) -> Column:
    """Likeness of two fingerprint columns; 0 where one is null."""
    @F.pandas_udf("double")
    def compared(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([likeness(p, q) if p and q else 0.0 for p, q in zip(x, y, strict=True)], dtype=float)

    return compared(a, b)
