import itertools
import math
import random

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from loxlake.llm.bpe import BytePairCodec, RankQueue, decode_documents, encode_documents
from loxlake.llm.pretokens import PATTERN, read_ranks
from loxlake.llm.token_counts import UnigramCounter, count_tokens

RANKS = read_ranks()
CODEC = BytePairCodec(RANKS)
PEER = tiktoken.Encoding("peer", pat_str=PATTERN.pattern, mergeable_ranks=RANKS, special_tokens={})


def _ids(text):
    return np.frombuffer(next(CODEC.encode([text])), dtype="<u4").tolist()


@settings(max_examples=1500, deadline=None)
@given(st.one_of(st.text(max_size=80), st.text("ab cdE\n'", max_size=200),
                 st.text("aé ß×÷2²_'s\x1c\x7f\x85\xa0\t.,", max_size=60), st.text("aÉs 1'.\n\v\x00", max_size=60)))
def test_encoding_equals_the_public_library(text):
    assert _ids(text) == PEER.encode_ordinary(text)
    assert CODEC.decode(next(CODEC.encode([text]))) == text.encode()


def test_long_pretokens_and_texts():
    rng = random.Random(2)
    for text in ("a" * 5000, "".join(rng.choices("thean", k=30_000)), "=" * 4001, " " * 3000 + "x", "word " * 250_000):
        assert _ids(text) == PEER.encode_ordinary(text)


def test_rank_queue_pops_in_order():
    rng = random.Random(4)
    queue, entries = RankQueue(70_000), [(rng.randrange(70_000), rng.randrange(50)) for _ in range(500)]
    for part in (entries[:300], entries[300:]):
        queue.push(*np.array(part).T)
    popped = []
    while (entry := queue.pop()) is not None:
        popped += [(entry[0], position) for position in entry[1].tolist()]
    assert sorted(set(entries)) == sorted(set(popped)) and [x[0] for x in popped] == sorted(x[0] for x in popped)


def test_documents_round_trip(spark):
    texts = ["Hello world, it's 2024!", None, "", "ñandú\t\n  é", "<|endoftext|>"]
    rows = spark.createDataFrame([(i, x, b"old") for i, x in enumerate(texts)], "doc_id long, text string, ids binary")
    got = {r.doc_id: r for r in decode_documents(encode_documents(rows)).collect()}
    for i, text in enumerate(texts):
        assert bytes(got[i].decoded) == (text or "").encode()
        assert np.frombuffer(bytes(got[i].ids), "<u4").tolist() == PEER.encode_ordinary(text or "")
    assert encode_documents(rows.limit(0)).collect() == []


def test_best_split_equals_brute_force():
    rng = random.Random(6)
    scores = {bytes([x]): -5.0 - x * 0.0137 for x in range(256)}
    scores |= {"".join(rng.choices("abc", k=rng.randint(2, 4))).encode(): -rng.uniform(2, 9) for _ in range(25)}
    words = {"".join(rng.choices("abc", k=rng.randint(1, 9))).encode() for _ in range(200)}
    for word, count in UnigramCounter(scores).terminal_counts(words):
        best = (-math.inf, 0)
        for cuts in itertools.product((False, True), repeat=len(word) - 1):
            places = [0, *(i + 1 for i, cut in enumerate(cuts) if cut), len(word)]
            parts = [word[a:b] for a, b in itertools.pairwise(places)]
            if all(x in scores for x in parts):
                best = max(best, (round(sum(scores[x] for x in parts), 9), -len(parts)))
        assert count == -best[1]


def test_count_tokens(spark):
    rows = spark.createDataFrame([(1, "the cat", 5), (2, None, 6), (3, "", 7), (3, "", 7)], "doc_id long, text string, n_tokens int")
    got = sorted(map(tuple, count_tokens(rows).collect()))
    assert got == [(1, 2, 2), (2, 0, 0), (3, 0, 0), (3, 0, 0)]
    assert count_tokens(rows.limit(0)).collect() == []
