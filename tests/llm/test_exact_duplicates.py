import hashlib

import pytest

from loxlake.llm.exact_duplicates import exact_duplicates

ROWS = [(5, "Same Text"), (2, "same text"), (9, "SAME TEXT"), (4, "Ä"), (3, "ä"), (8, None), (7, ""), (6, "ÄB"), (1, "Äb")]


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_matches_grouping_in_python(spark, keep):
    table = spark.createDataFrame([(*x, "extra") for x in ROWS], "doc_id long, text string, keep_id string").repartition(3)
    lower = {doc: "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "") for doc, text in ROWS}
    expected = set()
    for doc, text in lower.items():
        equal = [other for other in lower if lower[other] == text]
        best = min(equal) if keep == "smallest" else max(equal)
        expected.add((doc, best, len(equal), doc == best, hashlib.sha256(text.encode()).hexdigest()))
    got = exact_duplicates(table, keep=keep)
    assert {tuple(r) for r in got.collect()} == expected
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan


def test_empty_null_ids_and_repeated_rows(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    odd = spark.createDataFrame([(None, "a"), (None, "b"), (1, "a"), (2, "c"), (2, "c")], "doc_id long, text string")
    got = sorted((tuple(r)[:4] for r in exact_duplicates(odd).collect()), key=str)
    assert got == [(1, 1, 2, True), (2, 2, 2, True), (2, 2, 2, True), (None, 1, 2, False), (None, None, 1, True)]
    with pytest.raises(ValueError):
        exact_duplicates(odd, keep="first")
