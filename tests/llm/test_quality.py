import random

from pyspark.sql import functions as F

from loxlake.llm.quality import grade_documents, train_quality_model


def _documents(count, seed):
    """Made-up documents: junk repeats few words or shouts, unfit ones hold one of some bad words."""
    rng = random.Random(seed)
    words = [f"{a}{b}" for a in ("ba", "ke", "lo", "mi", "nu") for b in ("ran", "sel", "tin", "vor", "wum", "zy")]
    for i in range(count):
        grade, text = rng.randrange(3), rng.choices(words, k=rng.randint(30, 300))
        if grade == 0:
            text = [f"{x.upper()}!!" for x in text] if rng.random() < 0.5 else text[:2] * 40
        elif grade == 1:
            text[rng.randrange(len(text))] = rng.choice(("vile1", "vile2", "vile3"))
        yield i, " ".join(text), grade


def test_held_out_accuracy(spark):
    train, held_out = (spark.createDataFrame(list(_documents(n, s)), "doc_id long, text string, rating int")
                       for n, s in ((1500, 1), (600, 2)))
    model = train_quality_model(train.select("doc_id", "text"), train.select("doc_id", "rating"), F.col("rating"))
    got = grade_documents(held_out, model).join(held_out, "doc_id").collect()
    assert sum((r.fit_chance >= 0.5) == (r.rating >= 1) == r.kept for r in got) / len(got) > 0.98
    assert sum((r.good_chance >= 0.5) == (r.rating == 2) for r in got) / len(got) > 0.95
    assert all(abs(r.expected_grade - r.fit_chance - r.good_chance) < 1e-9 and r.good_chance <= r.fit_chance for r in got)


def test_no_ratings_and_odd_rows(spark):
    rows = spark.createDataFrame([(1, None, 1), (2, "", 1), (2, "", 1), (3, "word " * 50_000, 1)], "doc_id long, text string, kept int")
    ratings = spark.createDataFrame([(1, None), (None, 2), (9, 1)], "doc_id long, rating int")
    model = train_quality_model(rows, ratings, F.col("rating"))
    assert [(r.doc_id, r.kept) for r in grade_documents(rows, model).orderBy("doc_id").collect()] == [
        (1, True), (2, True), (2, True), (3, True)]
    assert grade_documents(rows.limit(0), model).collect() == []
