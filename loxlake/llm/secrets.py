"""Find credentials in texts: fixed formats, and strings that look random to character models.

Two first-order Markov models of characters, one of random strings and one of ordinary
identifiers, are trained from labelled samples. A long token whose log-likelihood ratio favours
the random model is reported besides the matches of the fixed formats.
"""

from __future__ import annotations

import random
import re
import string
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loxlake.llm.tables import text_rows, use_small_batches

#: Kinds of findings in the order in which findings of one start are listed.
KINDS = ("assign", "access", "hex", "random")
SPANS = "array<struct<kind: string, start: int, end: int>>"

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

_ALPHABET = string.ascii_letters + string.digits + "+/_=-"
_INDEX = np.full(256, len(_ALPHABET), dtype=np.int64)
_INDEX[np.frombuffer(_ALPHABET.encode(), dtype=np.uint8)] = np.arange(len(_ALPHABET))

#: Parts of ordinary identifiers, slugs and file names.
_PARTS = """account action active address admin amount api archive array article async backup balance base batch
begin block buffer build button cache callback category channel check class client cloud code collection color column
command comment config connection container content context control counter country create current customer data
database date default delete delivery detail device directory display document download element email error event
export factory feature field file filter first folder format function gateway group handler header history image
import index input instance integer interface internal invoice item job key label language last layout length level
library link list local location log main manager map market member memory message method model module monitor name
network node number object option order output package page parameter parent parser password path payment plugin
policy position process product profile project property provider public query queue random range reader record
region register release remote report request resource response result role root rule sample schedule schema script
search section security select server service session setting shared source stack start state status storage stream
string style summary support system table target task template test text thread ticket time title token total
transaction type update upload user utility value vector version video view warehouse window worker""".split()


def sample_strings(count: int = 4000, seed: int = 11) -> Iterator[tuple[str, bool]]:
    """Labelled strings: random ones over the usual credential alphabets, and ordinary identifiers."""
    rng = random.Random(seed)
    alphabets = (string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/",
                 string.ascii_letters + string.digits + "-_", string.ascii_uppercase + "234567", "0123456789abcdef")
    for _ in range(count):
        yield "".join(rng.choices(rng.choice(alphabets), k=rng.randint(20, 64))), True
        parts = rng.choices(_PARTS, k=rng.randint(2, 6))
        if rng.random() < 0.3:
            parts.append(str(rng.choice((rng.randint(0, 99), rng.randint(1990, 2030), rng.randint(10**4, 10**8)))))
        style = rng.randrange(5)
        if style == 0:
            yield parts[0] + "".join(x.title() for x in parts[1:]), False
        elif style == 1:
            yield "_".join(parts).upper(), False
        else:
            yield "_-/"[style - 2].join(parts), False


def train_random_string_model(samples: Iterable[tuple[str, bool]] | None = None, smoothing: float = 0.5) -> np.ndarray:
    """Log-likelihood ratio of each character pair, random against ordinary, from labelled strings.

    The labelled strings are few and fit the memory of one process. The extra last row and
    column stand for the edge of a string and characters outside the alphabet.
    """
    counts = np.full((2, len(_ALPHABET) + 1, len(_ALPHABET) + 1), smoothing)
    for text, is_random in samples if samples is not None else sample_strings():
        codes = _codes(text)
        np.add.at(counts[int(is_random)], (codes[:-1], codes[1:]), 1)
    chances = np.log(counts / counts.sum(axis=2, keepdims=True))
    return chances[1] - chances[0]


def _codes(text: str) -> np.ndarray:
    inner = _INDEX[np.frombuffer(text.encode("latin-1", "replace"), dtype=np.uint8)]
    return np.concatenate(([len(_ALPHABET)], inner, [len(_ALPHABET)]))


def randomness(text: str, model: np.ndarray) -> float:
    """Log-likelihood ratio of a string: above 0 it looks random rather than ordinary."""
    codes = _codes(text)
    return float(model[codes[:-1], codes[1:]].sum())


def secret_spans(text: str, model: np.ndarray, threshold: float) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each finding, by start, then kind; characters are code points."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    taken = sorted((start, end) for _, start, end in found)
    starts, furthest = [start for start, _ in taken], list(accumulate((end for _, end in taken), max))
    for m in _TOKEN.finditer(text):
        before = bisect_left(starts, m.end())  # findings that start before the token ends
        if not (before and furthest[before - 1] > m.start()) and randomness(m[0], model) > threshold:
            found.append(("random", *m.span()))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def find_secrets(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 model: np.ndarray | None = None, threshold: float = 15.0) -> DataFrame:
    """The credentials in every whole text: ``doc_id`` and ``spans``, one row per input row.

    ``assign`` is a value of 12 or more characters given to a name such as ``password``,
    ``access`` an access key id, ``hex`` a run of 16 or more hexadecimal digits, and ``random``
    a token of 20 or more characters outside the others that the model finds at least
    ``exp(threshold)`` times as likely to be random. Null and empty texts have no spans; other
    columns are ignored.
    """
    ratios = train_random_string_model() if model is None else model

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), x, strict=True)) for x in secret_spans(text or "", ratios, threshold)]
                     for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": pd.Series(spans, index=batch.index, dtype=object)})

    rows = text_rows(documents, doc_id=id_col, text=text_col)
    return rows.mapInPandas(scan, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, spans {SPANS}")


def redact_secrets(documents: DataFrame, text_col: str = "text", mark: str = "[secret]",
                   model: np.ndarray | None = None, threshold: float = 15.0) -> DataFrame:
    """The same rows and columns with every finding in ``text_col`` replaced by ``mark``.

    Overlapping findings become one mark. Null texts stay null.
    """
    ratios = train_random_string_model() if model is None else model

    def clean(text: str | None) -> str | None:
        if text is None:
            return None
        out, place = [], 0
        for _, start, end in secret_spans(text, ratios, threshold):
            if start >= place:
                out += [text[place:start], mark]
            place = max(place, end)
        return "".join(out) + text[place:]

    use_small_batches(documents.sparkSession)

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        return texts.map(clean)

    return documents.withColumn(text_col, redacted(F.col(text_col)))
