"""Byte-level byte-pair encoding and decoding of whole texts.

Merges are chosen by a queue with one bucket per merge rank, which holds positions in a linked
list of tokens. A hierarchical bitmap marks the buckets in use, so the next rank is found by a few
find-first-set steps however many ranks there are. All new pre-tokens of a block of texts stand in
one list, a gap between them, and a bucket's merges happen at once; so a pre-token of a million
bytes costs no more per byte than a word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loxlake.llm.pretokens import PretokenEncoder, read_ranks
from loxlake.llm.tables import text_rows


class RankQueue:
    """Positions by merge rank; ``pop`` takes the whole bucket of the lowest rank."""

    def __init__(self, ranks: int):
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.levels = [[0] * (-(-ranks // 64) or 1)]
        while len(self.levels[-1]) > 1:
            self.levels.append([0] * -(-len(self.levels[-1]) // 64))

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add positions to the buckets of their ranks."""
        if not len(ranks):
            return
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        for rank, start, end in zip(ranks[[0, *cuts]].tolist(), [0, *cuts.tolist()], [*cuts.tolist(), len(ranks)]):
            if rank in self.buckets:
                self.buckets[rank].append(positions[start:end])
                continue
            self.buckets[rank] = [positions[start:end]]
            for level in self.levels:
                rank, bit = divmod(rank, 64)
                level[rank] |= 1 << bit

    def pop(self) -> tuple[int, np.ndarray] | None:
        """The lowest rank and its positions in ascending order; None when all buckets are empty."""
        rank = 0
        for level in reversed(self.levels):
            word = level[rank]
            if not word:
                return None
            rank = rank * 64 + (word & -word).bit_length() - 1
        at = rank
        for level in self.levels:
            at, bit = divmod(at, 64)
            level[at] ^= 1 << bit
            if level[at]:
                break
        parts = self.buckets.pop(rank)
        return rank, parts[0] if len(parts) == 1 else np.unique(np.concatenate(parts))


class BytePairCodec(PretokenEncoder):
    """Encodes texts to token ids and back; ``ranks`` maps every token's bytes to its id."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.queue = RankQueue(max(ranks.values()) + 1)
        self.tokens = [b""] * (max(ranks.values()) + 1)
        pairs = []
        for token, rank in ranks.items():
            self.tokens[rank] = token
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs.append((left << 32 | right, rank))
        self.pairs, self.merged = np.array(sorted(pairs), dtype=np.int64).reshape(-1, 2).T.copy()
        self.bytes = np.array([ranks[bytes([x])] for x in range(256)], dtype=np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of neighbouring tokens, -1 if they don't merge."""
        if not len(self.pairs):
            return np.full(len(left), -1)
        key = np.where((left >= 0) & (right >= 0), left << 32 | right, -1)
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.merged[at], -1)

    def merge(self, pieces: Sequence[bytes]) -> Iterator[bytes]:
        """Packed ids of each pre-token: neighbours merge by lowest rank, the leftmost first."""
        if not pieces:
            return
        lengths = np.array([len(x) for x in pieces])
        gaps = np.cumsum(lengths + 1)  # a gap of -1 stands before the first and after every piece
        tokens = np.full(gaps[-1] + 1, -1)
        inside = np.ones(len(tokens), dtype=bool)
        inside[0] = inside[gaps] = False
        tokens[inside] = self.bytes[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        after, before = np.arange(1, len(tokens) + 1), np.arange(-1, len(tokens) - 1)
        pair = np.append(self._rank(tokens[:-1], tokens[1:]), -1)
        start = np.flatnonzero(pair >= 0)
        self.queue.push(pair[start], start)
        while (entry := self.queue.pop()) is not None:
            rank, at = entry
            at = at[pair[at] == rank]  # others are stale: one of their tokens has merged since
            if len(at) > 1 and (chained := np.flatnonzero(after[at[:-1]] == at[1:])).size:
                place = np.arange(len(at))  # of pairs that overlap, every second one merges
                head = np.ones(len(at), dtype=bool)
                head[chained + 1] = False
                at = at[(place - np.maximum.accumulate(np.where(head, place, 0))) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            beyond = after[gone]
            tokens[at], inside[gone], pair[gone] = rank, False, -1
            after[at], before[beyond] = beyond, at
            changed = np.concatenate((at, before[at]))
            pair[changed] = ranks = self._rank(tokens[changed], tokens[after[changed]])
            self.queue.push(ranks[ranks >= 0], changed[ranks >= 0])
        ids = tokens[inside].astype("<u4").tobytes()
        ends = 4 * np.cumsum(inside)[gaps]
        for first, last in zip([0, *ends[:-1].tolist()], ends.tolist()):
            yield ids[first:last]

    def encode_pieces(self, pieces: list[str]) -> Iterator[bytes]:
        data = [piece.encode() for piece in pieces]
        merged = self.merge([x for x in data if x not in self.ranks])
        for x in data:
            yield self.ranks[x].to_bytes(4, "little") if x in self.ranks else next(merged)

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the token ids stand for."""
        return b"".join([self.tokens[i] for i in np.frombuffer(ids, dtype="<u4").tolist()])


def encode_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     ranks_path: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of every whole text as packed 32-bit integers.

    ``ids`` is binary, little-endian and unsigned; a null or empty text has none. No special
    tokens are added or recognised. Other columns are ignored.
    """
    codec = documents.sparkSession.sparkContext.broadcast(BytePairCodec(read_ranks(ranks_path)))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": list(codec.value.encode(batch["text"]))})

    rows = text_rows(documents, doc_id=id_col, text=text_col)
    return rows.mapInPandas(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode_documents(encoded: DataFrame, ids_col: str = "ids", ranks_path: str | None = None) -> DataFrame:
    """Add ``decoded``, the bytes of the text that the packed ids stand for; null ids stay null."""
    codec = encoded.sparkSession.sparkContext.broadcast(BytePairCodec(read_ranks(ranks_path)))

    @F.pandas_udf("binary")
    def decoded(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: None if x is None else codec.value.decode(x))

    return encoded.withColumn("decoded", decoded(F.col(ids_col)))
