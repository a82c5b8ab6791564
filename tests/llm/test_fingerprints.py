import random
from collections import Counter

import numpy as np

from loxlake.llm.fingerprints import add_fingerprints, build_lexicon, fingerprint, fingerprint_likeness, likeness
from loxlake.llm.hashing import word_hashes


def test_lexicon_equals_counting_in_python(spark):
    rng = random.Random(8)
    texts = [" ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(60)) for _ in range(200)] + [None, ""]
    table = spark.createDataFrame([(x,) for x in texts], "text string").repartition(5)
    counts = Counter(word for text in texts for word in set((text or "").split()))
    expected = [word for word, n in counts.items() if 0.02 * len(texts) <= n <= 0.3 * len(texts)]
    assert build_lexicon(table, band=(0.02, 0.3)).tolist() == sorted(int(next(word_hashes([x]))[0]) for x in expected)
    assert len(build_lexicon(table.limit(0))) == 0


def test_likeness_separates_edited_from_other_texts():
    rng = random.Random(9)
    words = [f"w{i}" for i in range(20_000)]
    near, far = [], []
    for size in (40, 200, 1000, 5000):
        for _ in range(15):
            text, other = rng.choices(words, k=size), rng.choices(words, k=size)
            edited = text[:-size // 4] + other[:size // 4]
            a, b, c = (fingerprint(x, np.empty(0, np.uint64)) for x in word_hashes(map(" ".join, (text, edited, other))))
            near.append(likeness(a, b))
            far.append(likeness(a, c))
    assert np.mean(near) > 0.4 and np.mean(far) < 0.08 and np.mean([x > y for x, y in zip(near, far)]) > 0.97


def test_equal_and_odd_texts(spark):
    rows = spark.createDataFrame([(1, "A b c", "x"), (2, "a  b C\n", "x"), (3, None, "x"), (4, " ", "x"), (5, "d", "x")],
                                 "doc_id long, text string, term string")
    got = {r.doc_id: r.f for r in add_fingerprints(rows, np.empty(0, np.uint64), {"f": "text"}).collect()}
    assert got[1] == got[2] and got[3] == got[4] == "0" * len(got[1]) and len(set(got.values())) == 3
    pairs = spark.createDataFrame([(got[1], got[2]), (got[1], got[5]), (got[1], None)], "a string, b string")
    assert [r[0] for r in pairs.select(fingerprint_likeness("a", "b")).collect()] == [1.0, 0.0, 0.0]
