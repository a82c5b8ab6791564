"""Surrogate keys follow the order of names, however alike these begin."""

from pyspark.sql import functions as F

from loxlake.operators.star import number_in_order


def test_names_that_begin_alike_spread_and_keep_their_order(spark):
    names = sorted(f"Hospital General {i}" for i in range(10_000))
    rows = spark.createDataFrame([(x, "b") for x in names] + [("Hospital General 1", "a")], "name string, city string")
    got = number_in_order(rows.repartition(5), ["name", "city"], "key")
    expected = sorted([(x, "b") for x in names] + [("Hospital General 1", "a")])
    assert [(r.name, r.city) for r in sorted(got.collect(), key=lambda r: r.key)] == expected
    assert sorted(r.key for r in got.collect()) == list(range(len(expected)))


def test_ranges_stay_small(spark, monkeypatch):
    from loxlake.operators import star
    seen = []
    window = star.Window.partitionBy
    monkeypatch.setattr(star.Window, "partitionBy", lambda *cols: seen.append(cols) or window(*cols))
    rows = spark.range(10_000).select(F.format_string("Hospital %05d", "id").alias("name"))
    star.number_in_order(rows, ["name"], "key").collect()
    assert seen == [("_range",)]


def test_empty_table(spark):
    assert number_in_order(spark.createDataFrame([], "name string"), ["name"], "key").collect() == []
