"""Compress vectors to one byte for each of their parts, by codebooks fitted to all of them.

Finding the nearest of a codebook's entries is a slice along each coordinate: entries are sorted by it, and for
every place in that order a bit mask tells which entries come before. A first radius, the distance to the best of a
few entries, bounds the range that the nearest one can lie in. The masks of all coordinates' ranges are ANDed, and
only entries that remain are measured exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loxlake.llm.vectors import add_up, as_matrix, mean_of, nearest_candidate, total_sums, whole_vectors

PARTS, ENTRIES, ROUNDS, COMPONENTS, SCALE = 4, 256, 4, 64, 1024
#: Entries that are measured first to get a radius; their number only affects speed.
PROBES = 16


class SlicedCodebook:
    """Entries of one codebook, with prefix masks in the order of each coordinate."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        count, width = entries.shape
        order = np.argsort(entries, axis=0, kind="stable")
        self.places = np.take_along_axis(entries, order, axis=0)
        bits = np.zeros((count, -(-count // 64)), dtype=np.uint64)
        bits[np.arange(count), np.arange(count) // 64] = np.uint64(1) << (np.arange(count) % 64).astype(np.uint64)
        self.before = np.zeros((width, count + 1, bits.shape[1]), dtype=np.uint64)
        for i in range(width):
            self.before[i, 1:] = np.bitwise_or.accumulate(bits[order[:, i]], axis=0)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry of each point, the first if several are, and its squared distance."""
        probes = self.entries[::-(-len(self.entries) // PROBES)]
        near = np.min([((points - x) ** 2).sum(axis=1) for x in probes], axis=0)
        radius = np.sqrt(near).astype(np.int64) + 1  # one more than needed covers the root's rounding
        found = np.full((len(points), self.before.shape[2]), ~np.uint64(0))
        for i in range(points.shape[1]):
            low = np.searchsorted(self.places[:, i], points[:, i] - radius, side="left")
            high = np.searchsorted(self.places[:, i], points[:, i] + radius, side="right")
            found &= self.before[i, high] & ~self.before[i, low]
        inside = np.unpackbits(found.astype("<u8").view(np.uint8), axis=1, count=len(self.entries), bitorder="little")
        return nearest_candidate(points, self.entries, inside)


def _assigned(codebooks: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Each batch with, for every part, its points, their nearest entries and squared distances."""
    books = [SlicedCodebook(x) for x in codebooks]
    for batch in batches:
        if batch.num_rows:
            parts = np.split(as_matrix(batch), len(books), axis=1)
            yield batch, [(x, *book.nearest(x)) for x, book in zip(parts, books)]


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) for vectors of whole numbers (``vec_id``, ``vector``).

    They start as the parts of the vectors with the smallest ids. Each round moves every entry to the mean of the
    parts nearest to it, rounded down; entries that no part is nearest to stay. Only sums by entry reach the driver.
    Fewer vectors than entries give smaller codebooks; without any, they are empty.
    """
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    if not first:
        return np.zeros((parts, 0, 0), dtype=np.int64)
    codebooks = np.stack(np.split(np.array([r.vector for r in first], dtype=np.int64), parts, axis=1))
    width = codebooks.shape[2] + 1

    for _ in range(rounds):
        def sums(batches: Iterator[pa.RecordBatch], now: np.ndarray = codebooks) -> Iterator[pa.RecordBatch]:
            total = np.zeros((*now.shape[:2], width), dtype=np.int64)
            for _, found in _assigned(now, batches):
                for (points, nearest, _), own in zip(found, total):
                    add_up(points, nearest, own)
            part, entry = np.nonzero(total[:, :, -1])
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(entry, pa.int32()),
                                              pa.array(list(total[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "sums"])

        codebooks = codebooks.copy()
        partial = vectors.select("vector").mapInArrow(sums, "part int, entry int, sums array<long>")
        for part, entry, *found in total_sums(partial, ["part", "entry"], width):
            codebooks[part, entry] = mean_of(found)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """The given vectors as ``code`` (one byte for each part) and ``error``, the squared distance to what it stands for.

    Other columns stay, ``vector`` goes.
    """
    others = [x for x in vectors.schema.fields if x.name not in ("vector", "code", "error")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in _assigned(codebooks, batches):
            codes = np.stack([nearest for _, nearest, _ in found], axis=1).astype(np.uint8)
            error = np.sum([distance for *_, distance in found], axis=0)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(x.name) for x in others), pa.array([x.tobytes() for x in codes], pa.binary()), pa.array(error, pa.int64())],
                [*(x.name for x in others), "code", "error"])

    kinds = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in others)
    return vectors.select(*(x.name for x in others), "vector").mapInArrow(encode, f"{kinds}, code binary, error long")


def compress_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                     components: int = COMPONENTS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors (``vec_id``, ``label``, ``code``, ``error``), and the codebooks that decode them.

    Components become whole numbers, floor(scale * x). Vectors that are null, have another number of components, or
    hold null or non-finite ones are left out. Repeated rows and null ids are coded like others.
    """
    vectors = whole_vectors(table, components, scale, vec_id=id_col, label=label_col, vector=vector_col)
    codebooks = fit_codebooks(vectors)
    return encode_vectors(vectors, codebooks), codebooks
