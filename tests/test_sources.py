"""Text exports and stored tables. The plants and hospitals are made up for the tests."""

import pytest
from pyspark.errors import AnalysisException

from loxlake.schemas import HOSPITAL_FEED, string_schema
from loxlake.sources import read_delimited, read_feeds, read_table, write_table

EXPORT = ("City\tHospitl\tTank\tMin\tPrice\n"
          "São Paulo\tSanta Fé\t1.234,5\t30%\t900\n"
          "Rio\t\"Quoted\tname\"\t007\t\t\n"
          "Short\trow\n")
ROWS = [("São Paulo", "Santa Fé", "1.234,5", "30%", "900"), ("Rio", "Quoted\tname", "007", None, None),
        ("Short", "row", None, None, None)]


def test_text_exports_bind_columns_by_position(spark, scratch):
    path = f"{scratch}/hospitals.csv"
    with open(path, "w", encoding="iso-8859-1") as out:
        out.write(EXPORT)
    direct = read_delimited(spark, path, HOSPITAL_FEED)
    assert direct.schema == string_schema(HOSPITAL_FEED)
    assert sorted(map(tuple, direct.collect()), key=str) == sorted(ROWS, key=str)
    named = read_feeds(spark, scratch, "delimited", names={"hospitals": "hospitals.csv"})["hospitals"]
    assert sorted(map(tuple, named.collect()), key=str) == sorted(ROWS, key=str)


def test_stored_tables_read_back_and_missing_ones_are_empty_if_allowed(spark, scratch):
    rows = spark.createDataFrame([(1, "a"), (2, None)], "id long, name string")
    write_table(rows, f"{scratch}/names")
    assert sorted(map(tuple, read_table(spark, scratch, "names").collect())) == [(1, "a"), (2, None)]
    missing = read_table(spark, scratch, "absent", missing_ok=True, schema=rows.schema)
    assert missing.schema == rows.schema and missing.collect() == []
    with pytest.raises(AnalysisException):
        read_table(spark, scratch, "absent")
