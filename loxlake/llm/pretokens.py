"""Split texts into the pre-tokens that byte-level vocabularies are applied to."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator
from itertools import islice

import regex

#: The published split pattern of the vocabulary files.
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The same pattern spelled out for texts of ASCII and the accented letters of Latin-1, which it splits faster.
_LETTER, _SPACE = "A-Za-zÀ-ÖØ-öø-ÿ", " \t\n\v\f\r"
_LATIN = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTER}]+| ?[0-9]+| ?[^{_SPACE}{_LETTER}0-9]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_BEYOND_LATIN = re.compile(rf"[^\x00-\x1b\x20-\x7e{_LETTER}]")
#: A longer text is split in steps, so that its pre-tokens are never all in memory.
LONG_TEXT = 1 << 20
#: Characters of text whose new pre-tokens are encoded together.
BLOCK = 1 << 22
#: Pre-tokens whose ids an encoder remembers.
REMEMBERED = 1_000_000


def pretokens(text: str) -> Iterator[list[str]]:
    """The pre-tokens of a text in order, in one list, or several for a long text."""
    pattern = PATTERN if _BEYOND_LATIN.search(text) else _LATIN
    if len(text) <= LONG_TEXT:
        yield pattern.findall(text)
        return
    found = pattern.finditer(text)
    while part := [m[0] for m in islice(found, LONG_TEXT // 8)]:
        yield part


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Byte sequences and their merge ranks from a file of base64 tokens and ranks.

    Without a path, the file ``byte_bpe_50k.tiktoken`` in the folder ``$TOKENIZER_DIR`` is read.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class PretokenEncoder:
    """Encodes texts through their distinct pre-tokens, whose ids it remembers between texts."""

    def __init__(self) -> None:
        self.known: dict[str, bytes] = {}

    def encode_pieces(self, pieces: list[str]) -> Iterator[bytes]:
        """Token ids of each pre-token as little-endian unsigned 32-bit integers."""
        raise NotImplementedError

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Packed token ids of each text; a null text has none."""
        waiting: list[list[list[str]]] = []
        size = 0
        for text in texts:
            waiting.append(list(pretokens(text or "")))
            size += len(text or "")
            if size >= BLOCK:
                yield from self._encode(waiting)
                waiting, size = [], 0
        yield from self._encode(waiting)

    def _encode(self, split: list[list[list[str]]]) -> Iterator[bytes]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known = self.known
        new = list(set().union(*(pieces for parts in split for pieces in parts)).difference(known))
        if new:
            known.update(zip(new, self.encode_pieces(new), strict=True))
        for parts in split:
            yield b"".join([known[piece] for pieces in parts for piece in pieces])
