import itertools
import random
import re

from loxlake.llm.graph import connected_components
from loxlake.llm import near_duplicates
from loxlake.llm.near_duplicates import near_duplicate_groups, near_duplicate_links


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def _brute_force(rows):
    sets = {doc: _shingles(text) for doc, text in rows}
    parent = {doc: doc for doc in sets}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in itertools.combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((top(a), top(b)))
            parent[high] = low
    return {doc: (len(sets[doc]), top(doc)) for doc in sets}


def test_groups_equal_brute_force(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]
    shared = rng.choices(vocabulary, k=40)
    rows = []
    for _ in range(40):
        base = rng.choices(vocabulary, k=rng.randint(3, 150))
        rows.append(base)
        for _ in range(rng.choice([0, 0, 1, 6])):
            edited = list(rng.choice(rows))
            for _ in range(rng.randint(0, 1 + len(edited) // 40)):
                edited[rng.randrange(len(edited))] = rng.choice(vocabulary)
            rows.append(edited + rng.choice([[], ["more"], rng.choices(vocabulary, k=len(edited) // 8)]))
        if rng.random() < 0.4:
            rows.append(rng.choices(vocabulary, k=20) + shared + rng.choices(vocabulary, k=20))
    texts = [" ".join(x) for x in rows] + [None, "", " \t ", "ONE two", "one  TWO\n", "É a b c d", "é a b c d"]
    table = [(7 * i + 1, text) for i, text in enumerate(texts)]
    got = near_duplicate_groups(spark.createDataFrame(table, "doc_id long, text string").repartition(5))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == _brute_force(table)


def test_every_link_counts(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 4)
    rng = random.Random(4)
    base = [f"w{i}" for i in range(60)]
    texts = [" ".join(base[:i] + [f"x{i}"] + base[i + 1:]) for i in range(0, 60, 4)]  # many links inside one group
    texts += [" ".join(base[:40 + i]) for i in range(0, 20, 3)] + texts[:3] + texts[:1] + ["a b c d e f", "A b c d e f", "other", "", None]
    table = [(3 * i + 1, text) for i, text in enumerate(texts)]
    rng.shuffle(table)
    sets = {doc: _shingles(text) for doc, text in table}
    expected = {a: sum(a != b and bool(x) and 100 * len(x & y) >= 80 * len(x | y) for b, y in sets.items()) for a, x in sets.items()}
    got = near_duplicate_links(spark.createDataFrame(table, "doc_id long, text string").repartition(3)).collect()
    assert {r.doc_id: r.n_links for r in got} == expected
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == _brute_force(table)


def test_empty_table_clashing_columns_and_null_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(empty).collect() == []
    rows = [(1, "a b c d e f", 5, "x"), (None, "a b c d e f", 6, "y"), (2, "other", 7, "z"), (2, "other", 7, "z")]
    odd = spark.createDataFrame(rows, "doc_id long, text string, component_id int, node string")
    got = near_duplicate_groups(odd).collect()
    assert sorted(map(tuple, got), key=str) == [(1, 2, 1), (2, 1, 2), (2, 1, 2), (None, 2, 1)]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(5, 5), (200, 200)]
    random.Random(1).shuffle(links)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}}
