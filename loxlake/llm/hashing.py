"""Vectorised 64-bit hashes of the words and word shingles of many texts at once.

A word is a run of bytes other than the ASCII white space (space, tab, line feed, vertical
tab, form feed, carriage return); the letters A-Z count as a-z. Nothing else is folded.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

SHINGLE_WORDS = 5
#: Bytes hashed at once; the temporary arrays take some 40 times as much memory.
BLOCK_BYTES = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _ODD, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(256)


def _hash_words(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word in an array of lower-cased bytes."""
    inside = np.flatnonzero(~_SPACE[block])
    if not len(inside):
        return inside, np.empty(0, dtype=np.uint64)
    first = np.empty(len(inside), dtype=bool)
    first[0] = True
    np.not_equal(inside[1:], inside[:-1] + 1, out=first[1:])
    starts = np.flatnonzero(first)
    lengths = np.diff(starts, append=len(inside))
    place = np.arange(len(inside)) - np.repeat(starts, lengths)
    longest = int(lengths.max())
    powers = _POWERS if longest <= len(_POWERS) else _powers(longest)
    sums = np.add.reduceat(_BYTE[block[inside]] * powers[place], starts)
    return inside[starts], mix(sums + lengths.astype(np.uint64))


def _pieces(data: bytes) -> Iterator[bytes]:
    """Cut a long text between words; a word longer than a block stays whole."""
    start = 0
    while start < len(data):
        end = start + BLOCK_BYTES
        while end < len(data) and not _SPACE[data[end]]:
            end += 1
        yield data[start:end]
        start = end


def word_hashes(texts: Sequence[str | None]) -> Iterator[np.ndarray]:
    """The word hashes of each text in order; a null text has none."""
    waiting: list[bytes] = []
    size = 0

    def flush() -> Iterator[np.ndarray]:
        if not waiting:
            return
        block = _LOWER[np.frombuffer(b"\n".join(waiting) + b"\n", dtype=np.uint8)]
        starts, hashes = _hash_words(block)
        ends = np.cumsum([len(x) + 1 for x in waiting])
        yield from np.split(hashes, np.searchsorted(starts, ends[:-1]))
        waiting.clear()

    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        if size + len(data) > BLOCK_BYTES:
            yield from flush()
            size = 0
        if len(data) > BLOCK_BYTES:
            yield np.concatenate([_hash_words(_LOWER[np.frombuffer(x, dtype=np.uint8)])[1] for x in _pieces(data)])
        else:
            waiting.append(data)
            size += len(data)
    yield from flush()


def shingle_set(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words.

    A text with fewer words has its whole sequence as the only member; one without words has none.
    """
    if not len(words):
        return words
    span = min(size, len(words))
    powers = _POWERS[1:span + 1]
    runs = len(words) - span + 1
    total = np.full(runs, span, dtype=np.uint64)
    for k in range(span):
        total += words[k:k + runs] * powers[k]
    return np.unique(mix(total))
