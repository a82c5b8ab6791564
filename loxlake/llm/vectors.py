"""Vectors of whole numbers, whose sums and distances are exact whatever the order of the rows."""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loxlake.llm.tables import use_small_batches

#: Components stay within this bound, so that squared distances of up to 127 components fit 64 bits.
LARGEST = 1 << 27


def whole_vectors(table: DataFrame, components: int, scale: int, **columns: str) -> DataFrame:
    """Rows whose ``vector`` has exactly ``components`` finite components x, each made floor(scale * x).

    ``columns`` names the source of each column to keep, ``vector`` among them. Values beyond ``LARGEST`` count
    as that bound.
    """
    use_small_batches(table.sparkSession)
    kept = table.select(*(F.col(source).alias(name) for name, source in columns.items()))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is above infinity

    def whole(x: Column) -> Column:
        return F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * scale))).cast("int")

    return kept.where((F.size("vector") == components) & finite).withColumn("vector", F.transform("vector", whole))


def as_matrix(batch: pa.RecordBatch, column: str = "vector") -> np.ndarray:
    """The vectors of a batch, one in each row."""
    return np.array(batch.column(column).flatten()).reshape(batch.num_rows, -1).astype(np.int64)


def nearest_candidate(points: np.ndarray, entries: np.ndarray, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of each point's candidates (a row of booleans, one at least), and its squared distance.

    Of equally near entries the first is taken.
    """
    point, entry = np.nonzero(candidates)
    distance = ((points[point] - entries[entry]) ** 2).sum(axis=1)
    starts = np.flatnonzero(np.diff(point, prepend=-1))
    least = np.minimum.reduceat(distance, starts) if len(starts) else distance
    best = np.flatnonzero(distance == least[point])
    first = best[np.diff(point[best], prepend=-1) > 0]
    return entry[first], least


def add_up(points: np.ndarray, nearest: np.ndarray, sums: np.ndarray) -> None:
    """Add each point, and 1 in a last column, to the sums of its nearest entry."""
    np.add.at(sums, nearest, np.concatenate([points, np.ones((len(points), 1), dtype=np.int64)], axis=1))


def total_sums(partial: DataFrame, keys: list[str], width: int) -> list[tuple]:
    """Keys and summed ``sums`` (arrays of ``width`` whole numbers); few keys only, as the driver gets them all."""
    wide = [F.sum(F.get("sums", F.lit(i)).cast("decimal(38,0)")) for i in range(width)]
    return [tuple(r) for r in partial.groupBy(*keys).agg(*wide).collect()]


def mean_of(sums: Iterable[Decimal]) -> list[int]:
    """Whole-number mean, rounded down, from components' sums followed by their count."""
    *parts, count = map(int, sums)
    return [x // count for x in parts]
