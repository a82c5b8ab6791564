"""Locale numbers, percentages, day-first dates and names."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from loxlake.functions import clean_name, day_first_timestamp, locale_number, percent_fraction, strip_blanks


def _one(spark, expr, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_locale_numbers(spark):
    got = _one(spark, locale_number, ["1.234,56", "0,02662", "4.1", "n/a", "", None, " 12 ", "-", "-3,5", "\t7\t"])
    assert got == [Decimal("1234.56"), Decimal("0.02662"), Decimal("41"), None, None, None,
                   Decimal("12"), None, Decimal("-3.5"), Decimal("7")]


def test_percentages(spark):
    got = _one(spark, percent_fraction, ["12%", "74,50%", "12,5%", "99%", "n/a%", None])
    assert got == [Decimal("0.12"), Decimal("0.745"), Decimal("0.125"), Decimal("0.99"), None, None]


def test_day_first_dates(spark):
    got = _one(spark, day_first_timestamp, [
        "01/01/2024  13:030:00", "1/1/2024 9:05", "31/02/2024 10:00", "  17/11/2024 ", "28/3/2024",
        "01/07/2024  09:030:00", "2024-01-05", "", None, "1/1/24", "11/05/2024  19:049:00"])
    assert got == [dt.datetime(2024, 1, 1, 13, 30), dt.datetime(2024, 1, 1, 9, 5), None,
                   dt.datetime(2024, 11, 17), dt.datetime(2024, 3, 28), dt.datetime(2024, 7, 1, 9, 30),
                   None, None, None, None, dt.datetime(2024, 5, 11, 19, 49)]


def test_names(spark):
    got = _one(spark, clean_name, ["  DOCE de octubre ", "gómez-ulla", "Hospital\tGeneral  Norte",
                                   "GÜEELVAL", "", None])
    assert got == ["Doce De Octubre", "Gómez-ulla", "Hospital General Norte", "Güeelval", "", None]


def test_truck_names_keep_case(spark):
    assert _one(spark, strip_blanks, ["\t Olal 00000 ", "olal  00001"]) == ["Olal 00000", "olal  00001"]


def test_plain_dates_and_even_names_are_read_like_others(spark):
    dates = _one(spark, day_first_timestamp, ["1/2/2024", "1/2/2024\n", " 1/2/2024", "31/2/2024", "1/2/2024 0:00"])
    day = dt.datetime(2024, 2, 1)
    assert dates == [day, day, day, None, day]
    assert _one(spark, clean_name, ["gómez-ulla B", " gómez-ulla B ", "gómez-ulla\tB", "gómez-ulla  B\n", " ", None]) == ["Gómez-ulla B"] * 4 + ["", None]
