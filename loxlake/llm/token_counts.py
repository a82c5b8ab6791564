"""Count the unigram tokens of texts, with dynamic programming shared between words.

The most likely split of a word into vocabulary entries follows from forward scores, one for
each of its prefixes. Distinct pre-tokens form a trie; each node's score is computed once, for all
words below it. Sorted words visit the trie depth-first, so that only the path to the current
node is kept, and the terminal node of each word leaves its token count.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loxlake.llm.pretokens import pretokens, read_ranks
from loxlake.llm.tables import text_rows

#: Pre-tokens whose counts a worker remembers.
REMEMBERED = 800_000


def rank_scores(ranks: dict[bytes, int]) -> dict[bytes, float]:
    """Log-probabilities by Zipf's law over the ranks, for a vocabulary that comes without them."""
    total = math.log(sum(1 / (rank + 1) for rank in ranks.values()))
    return {token: -math.log(rank + 1) - total for token, rank in ranks.items()}


class UnigramCounter:
    """Token counts of the best split; ``scores`` must hold every single byte."""

    def __init__(self, scores: dict[bytes, float]):
        #: Also holds every ending of a vocabulary entry, without a score where it isn't one itself.
        self.endings: dict[bytes, float | None] = {token[cut:]: None for token in scores for cut in range(1, len(token))}
        self.endings.update(scores)
        self.known: dict[str, int] = {}

    def terminal_counts(self, words: Iterable[bytes]) -> Iterator[tuple[bytes, int]]:
        """Each distinct word with the number of tokens of its best split; of equal ones that with the longest last token."""
        endings = self.endings
        forward, tokens = [0.0], [0]  # of each prefix of the word: best score, and tokens of that split
        last = b""
        for word in sorted(words):
            shared = 0
            for a, b in zip(last, word):
                if a != b:
                    break
                shared += 1
            del forward[shared + 1:], tokens[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                best, cut = -math.inf, 0
                for start in range(end - 1, -1, -1):
                    part = word[start:end]
                    if part not in endings:
                        break  # no longer part can be an entry either
                    score = endings[part]
                    if score is not None and score + forward[start] >= best:
                        best, cut = score + forward[start], start
                forward.append(best)
                tokens.append(tokens[cut] + 1)
            last = word
            yield word, tokens[-1]

    def count(self, text: str) -> tuple[int, int]:
        """Numbers of pre-tokens and of tokens."""
        words = tokens = 0
        for pieces in pretokens(text):
            if len(self.known) > REMEMBERED:
                self.known.clear()
            new = {piece.encode(): piece for piece in set(pieces).difference(self.known)}
            self.known.update((new[word], n) for word, n in self.terminal_counts(new))
            words += len(pieces)
            tokens += sum([self.known[piece] for piece in pieces])
        return words, tokens


def count_tokens(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 scores: dict[bytes, float] | None = None) -> DataFrame:
    """``doc_id``, ``n_pretokens`` and ``n_tokens`` of every whole text, one row per input row.

    Without ``scores``, the ranks of the vocabulary in ``$TOKENIZER_DIR`` give them. Null and empty
    texts have no tokens; other columns are ignored.
    """
    counter = documents.sparkSession.sparkContext.broadcast(UnigramCounter(scores or rank_scores(read_ranks())))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = [counter.value.count(x or "") for x in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_pretokens": [x[0] for x in counts],
                                "n_tokens": [x[1] for x in counts]})

    rows = text_rows(documents, doc_id=id_col, text=text_col)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(count, f"doc_id {kind}, n_pretokens long, n_tokens long")
