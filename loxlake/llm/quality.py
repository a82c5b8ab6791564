"""Grade documents by ordinal regression on hashed text.

Ratings are graded: 0 is junk, 1 readable but unfit, 2 good. One set of weights over hashed
words and style marks gives a document's score; ordered thresholds turn it into the chance of
each grade or better. Selection can use a tail probability or the expected grade.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loxlake.llm.hashing import mix, word_hashes
from loxlake.llm.tables import text_rows, use_small_batches

BUCKETS = 1 << 18
GRADES = 3
#: Rated documents that training reads at most, chosen by a hash of their ids.
TRAINING_ROWS = 12_000

_KINDS = np.zeros((256, 4))  # upper case, lower case, digits, other printable ASCII
_KINDS[65:91, 0] = _KINDS[97:123, 1] = _KINDS[48:58, 2] = 1
_KINDS[33:127, 3] = 1 - _KINDS[33:127, :3].sum(axis=1)


class QualityModel(NamedTuple):
    """``weights`` of the feature buckets, and the ascending ``thresholds`` between grades."""

    weights: np.ndarray
    thresholds: np.ndarray


def features(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """Distinct feature buckets of each text: its words, and steps of some style measures."""
    texts = list(texts)
    for text, words in zip(texts, word_hashes(texts), strict=True):
        distinct = np.unique(words)
        counts = np.bincount(np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8), minlength=256)
        shares = counts @ _KINDS / max(counts.sum(), 1)
        measures = np.array([*np.minimum(shares * [10, 10, 20, 20], 9), 10 * len(distinct) / max(len(words), 1),
                             min(counts.sum() / max(len(words), 1), 20), np.log2(len(words) + 1)]).astype(np.uint64)
        marks = mix(measures + np.arange(1, len(measures) + 1, dtype=np.uint64) * np.uint64(1 << 32))
        yield np.unique((np.concatenate([distinct, marks]) & np.uint64(BUCKETS - 1)).astype(np.int64))


def _tails(score: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Chance of each grade from 1 on, or better."""
    return 1 / (1 + np.exp(np.clip(thresholds[None, :] - score[:, None], -50, 50)))


def fit_quality_model(found: list[np.ndarray], grades: np.ndarray, rounds: int = 200, rate: float = 0.1,
                      sparsity: float = 2e-4) -> QualityModel:
    """Fit shared weights and thresholds to the cumulative chances of the grades.

    Grades weigh alike however rare they are; an L1 penalty keeps words without meaning at zero.
    """
    weights, thresholds = np.zeros(BUCKETS), np.linspace(-1, 1, GRADES - 1)
    if not len(found):
        return QualityModel(weights, thresholds - 10)
    owner, bucket = np.repeat(np.arange(len(found)), [len(x) for x in found]), np.concatenate(found)
    share = np.bincount(grades, minlength=GRADES)
    weight = (1 / np.maximum(share, 1))[grades]
    weight /= weight.sum()
    target = grades[:, None] > np.arange(GRADES - 1)[None, :]
    squares, edge_squares = np.full(BUCKETS, 1e-10), np.full(GRADES - 1, 1e-10)
    for _ in range(rounds):
        error = (_tails(np.bincount(owner, weights[bucket], len(found)), thresholds) - target) * weight[:, None]
        slope = np.bincount(bucket, error.sum(axis=1)[owner], BUCKETS)
        squares += slope**2
        step = rate / np.sqrt(squares)
        weights -= step * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * sparsity, 0)
        edge_squares += error.sum(axis=0) ** 2
        thresholds = np.sort(thresholds + rate * error.sum(axis=0) / np.sqrt(edge_squares))
    return QualityModel(weights, thresholds)


def train_quality_model(documents: DataFrame, ratings: DataFrame, grade: Column, id_col: str = "doc_id",
                        text_col: str = "text", rows: int = TRAINING_ROWS) -> QualityModel:
    """Train from rated documents; ``grade`` is an expression over ``ratings`` that gives 0, 1 or 2.

    At most ``rows`` ratings are used, chosen by a hash of the id; ratings without a grade or a
    document are left out. Without any, the model accepts every document.
    """
    rated = (ratings.select(F.col(id_col).alias("rated_id"), grade.cast("int").alias("grade")).dropna()
             .orderBy(F.xxhash64("rated_id"), "rated_id").limit(rows))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"grade": batch["grade"], "found": [x.astype(np.int32) for x in features(batch["text"])]})

    texts = text_rows(documents, rated_id=id_col, text=text_col)
    sample = (texts.join(F.broadcast(rated), "rated_id").select("text", "grade")
              .mapInPandas(extract, "grade int, found array<int>").collect())
    return fit_quality_model([np.array(x.found, dtype=np.int64) for x in sample], np.array([x.grade for x in sample], dtype=np.int64))


def grade_documents(documents: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text",
                    least_grade: int = 1, least_chance: float = 0.5) -> DataFrame:
    """Grade every whole text.

    Returns ``doc_id``, ``expected_grade`` (0 to 2), ``fit_chance`` and ``good_chance`` (chances of
    grade 1 and of grade 2, or better) and ``kept``: whether the chance of ``least_grade`` or better
    reaches ``least_chance``. By default junk goes, and readable documents stay.
    Null texts count as empty. Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights, thresholds = shared.value
        for batch in batches:
            tails = _tails(np.array([weights[x].sum() for x in features(batch["text"])]), thresholds)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "expected_grade": tails.sum(axis=1), "fit_chance": tails[:, 0],
                                "good_chance": tails[:, -1], "kept": tails[:, least_grade - 1] >= least_chance})

    rows = text_rows(documents, doc_id=id_col, text=text_col)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(judge, f"doc_id {kind}, expected_grade double, fit_chance double, good_chance double, kept boolean")


def drop_junk(documents: DataFrame, model: QualityModel, text_col: str = "text", least_grade: int = 1,
              least_chance: float = 0.5) -> DataFrame:
    """The rows, with all their columns, that ``grade_documents`` would keep."""
    use_small_batches(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("boolean")
    def fit(texts: pd.Series) -> pd.Series:
        weights, thresholds = shared.value
        tails = _tails(np.array([weights[x].sum() for x in features(texts)]), thresholds)
        return pd.Series(tails[:, least_grade - 1] >= least_chance)

    return documents.where(fit(F.col(text_col)))
