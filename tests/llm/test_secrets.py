"""All credentials in these tests are made up."""

import random
import re
import time

from loxlake.llm.secrets import find_secrets, randomness, redact_secrets, sample_strings, secret_spans, train_random_string_model


def _spans(spark, *texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: [tuple(x) for x in r.spans] for r in find_secrets(rows).collect()}


def test_fixed_formats(spark):
    got = _spans(spark, "é Password : 'abcdefgh1234' x", "token=short secret=" + "z" * 12, "AKIA" + "Q1" * 7 + " AKIAQ1",
                 "0123456789abcdef 0123456789abcde", None, "", 'token="secret"="abcdefghijklmn"')
    assert got == {0: [("assign", 2, 26)], 1: [("assign", 12, 31)], 2: [("access", 0, 18)], 3: [("hex", 0, 16)],
                   4: [], 5: [], 6: []}


def test_random_strings_are_found_beside_fixed_formats(spark):
    got = _spans(spark, "key Zq3vT9xLk2Pw8RmYb5Nc7JdH4 and updateCustomerAccountBalance", "secret=Zq3vT9xLk2Pw8RmYb5Nc7JdH4",
                 "the internationalization_of_telecommunications_2024", "reonouhatheofhethndhaanyeron" * 3)
    assert got == {0: [("random", 4, 29)], 1: [("assign", 0, 32)], 2: [], 3: []}


def test_held_out_accuracy():
    model = train_random_string_model()
    held_out = list(sample_strings(1000, seed=99))
    assert sum((randomness(text, model) > 15) == label for text, label in held_out) / len(held_out) > 0.97
    assert not any(randomness(text, model) > 15 for text, label in held_out if not label)


def test_redaction_keeps_other_text_and_columns(spark):
    rng = random.Random(1)
    value = "".join(rng.choices("abcdef0123456789", k=40))
    rows = spark.createDataFrame([(1, f"a token = \"{value}\" b", 3), (2, None, 4), (3, "plain", 5)], "doc_id long, text string, spans int")
    assert [tuple(r) for r in redact_secrets(rows).orderBy("doc_id").collect()] == [
        (1, 'a [secret]" b', 3), (2, None, 4), (3, "plain", 5)]
    assert find_secrets(rows.limit(0)).collect() == []


def test_random_tokens_equal_a_comparison_with_every_finding():
    model, rng = train_random_string_model(), random.Random(5)
    pieces = ["password=", "AKIA", "token: ", " ", "\n", "é", "=", "/", "0123456789abcdef", "Zq3vT9xLk2Pw8RmYb5Nc7JdH4", "QWERTY12345678", "word"]
    beside = 0
    for _ in range(500):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 30)))
        found = secret_spans(text, model, 15.0)
        fixed = [x for x in found if x[0] != "random"]
        wanted = [("random", *m.span()) for m in re.finditer("[A-Za-z0-9+/_=-]{20,}", text)
                  if randomness(m[0], model) > 15 and all(m.end() <= start or end <= m.start() for _, start, end in fixed)]
        assert [x for x in found if x[0] == "random"] == wanted
        beside += bool(fixed and wanted)
    assert beside > 20


def test_time_grows_with_the_number_of_findings():
    model, rng = train_random_string_model(), random.Random(6)
    text = " ".join("secret=" + "".join(rng.choices("ghijkmnpqrXYZ", k=24)) for _ in range(40_000))
    start = time.process_time()
    assert len(secret_spans(text, model, 15.0)) == 40_000
    assert time.process_time() - start < 10  # comparing each token with every finding takes minutes


def test_repeated_rows_stay(spark):
    value = "password=abcdefgh1234"
    rows = spark.createDataFrame([(1, value), (1, value), (None, value)], "doc_id long, text string")
    assert sorted(str(r.doc_id) for r in find_secrets(rows).collect() if len(r.spans) == 1) == ["1", "1", "None"]
