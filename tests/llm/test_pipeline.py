"""The credential in this test is made up."""

import os

import corpus_pipeline
from tests.conftest import data_dir


def test_stages_keep_columns_and_clean_documents(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    first = docs.orderBy("doc_id").first()
    extra = spark.createDataFrame([(10**9, first.text, "en", "s", first.n_chars), (10**9 + 1, first.text + " token=abcdef0123456789", "en", "s", 1)], docs.schema)
    good = {r.doc_id for r in labels.where("quality = 1").collect()}
    docs, before = docs.unionByName(extra), None
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        kept = kept.checkpoint()
        ids = {r.doc_id for r in kept.select("doc_id").collect()}
        if before is None:
            assert len(good - ids) <= 0.05 * len(good)
        before, docs = ids, kept
    assert 10**9 not in before
    assert not docs.where("text rlike 'token=[a-f0-9]{16}'").count()
    assert {r.doc_id for r in corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()} == before


def test_whole_run(spark):
    packed = corpus_pipeline.run(spark, os.path.join(data_dir(), "sf0.001"))
    assert packed.count() and "ids" in packed.columns


def test_repeated_rows_and_ids_and_null_ids(spark):
    one, two, three = ("".join(f"{word}{i} " for i in range(30)) for word in "abc")
    rows = [(5, one), (5, one), (5, two), (None, two), (None, three), (None, three), (3, one), (None, one + "more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_copies(spark, docs, "").checkpoint()
    expected = [(3, one), (5, two), (None, three)]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([*expected, (None, one + "more")], key=str)
    assert sorted(map(tuple, corpus_pipeline.drop_near_copies(spark, kept, "").collect()), key=str) == sorted(expected, key=str)
