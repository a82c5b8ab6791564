"""Source mixing: targets by hand, and rates against the optimum that they promise."""

import math
import random

import pytest

from loxlake.llm.mixing import mix_sources

SCHEMA = "doc_id long, text string, source string, size string, copies int, part int"


def _table(spark, rows):
    return spark.createDataFrame([(*x, "other", 7, 8) for x in rows], SCHEMA).repartition(3)


def _targets(sizes, weights=(3, 1, 2), share=1.5, most=2):
    """Share out by weight again and again until no source is above its limit."""
    names = sorted((x for x in sizes if x is not None)) + [x for x in sizes if x is None]
    weight = {x: weights[i % len(weights)] for i, x in enumerate(names)}
    target, left, open_ = {}, share * sum(sizes.values()), set(sizes)
    while open_:
        level = left / sum(weight[x] for x in open_)
        above = {x for x in open_ if weight[x] * level > most * sizes[x]}
        if not above:
            return target | {x: weight[x] * level for x in open_}
        for x in above:
            target[x] = most * sizes[x]
            left -= target[x]
        open_ -= above
    return target


def test_sources_reach_their_targets_and_reruns_agree(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(["w"] * int(rng.lognormvariate(4, 1))), rng.choice(["b", "b", "b", "a", "Z", "é", None])) for i in range(600)]
    rows += [(600 + i, "same \t text\n", "b") for i in range(300)]
    found = mix_sources(_table(spark, rows)).collect()
    size = {i: len(text.split()) for i, text, _ in rows}
    assert {r.doc_id: r.size for r in found} == size
    sizes = {}
    for i, _, source in rows:
        sizes[source] = sizes.get(source, 0) + size[i]
    targets = _targets(sizes)
    for source, target in targets.items():
        own = [r for r in found if r.source == source]
        assert {r.source_size for r in own} == {sizes[source]}
        assert {round(r.target, 3) for r in own} == {round(target, 3)}
        assert abs(sum(r.taken for r in own) - target) <= 5
    assert all(r.taken == r.copies * r.size and 0 <= r.copies <= 2 for r in found)
    again = mix_sources(_table(spark, rows[::-1]).repartition(7)).collect()
    assert sorted(found) == sorted(again)


def test_rates_are_exponentially_tilted(spark):
    # One source is cut to about 0.8 of its words: documents of n words stay at the rate exp(multiplier * n).
    rows = [(i, " ".join(["w"] * (10 * (1 + i % 3))), "a") for i in range(3000)]
    found = mix_sources(_table(spark, rows), weights=(1,), share=0.8).collect()
    rate = {n: sum(r.copies for r in found if r.size == n) / 1000 for n in (10, 20, 30)}
    assert math.log(rate[20]) == pytest.approx(2 * math.log(rate[10]), abs=0.01)
    assert math.log(rate[30]) == pytest.approx(3 * math.log(rate[10]), abs=0.01)


def test_empty_tables_and_texts_null_ids_and_repeated_rows(spark):
    assert mix_sources(_table(spark, [])).collect() == []
    nothing = mix_sources(_table(spark, [(1, None, None), (2, " ", "a"), (2, " ", "a")])).collect()
    assert sorted((r.doc_id, r.size, r.taken, r.copies, r.target) for r in nothing) == [(1, 0, 0, 1, 0), (2, 0, 0, 1, 0), (2, 0, 0, 1, 0)]
    odd = mix_sources(_table(spark, [(None, "a b", "a"), (None, "a b", "a"), (3, "a b", "a"), (3, "a b", "a")])).collect()
    assert sum(r.taken for r in odd) == 12 and len(odd) == 4


def test_runs_in_the_jvm_only(spark):
    plan = mix_sources(_table(spark, [(1, "a b", "a")]))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan and "Arrow" not in plan
