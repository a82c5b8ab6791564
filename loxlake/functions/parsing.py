"""Parsing of the feeds' locale-formatted text into typed columns.

All helpers are native Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Precision and scale of every parsed quantity, price and ratio.
AMOUNT_TYPE = "decimal(18,6)"

# A signed decimal number after the locale marks are rewritten.
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Day-first date with an optional time of day: d/M/yyyy[ H:mm[:ss]].
_DAY_FIRST = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?$"
_DAY_FIRST_PATTERN = "d/M/yyyy[ H:mm[:ss]]"
_PLAIN_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: str | Column) -> Column:
    """Remove leading and trailing spaces and tabs, keeping case and inner text."""
    return F.btrim(_col(c), F.lit(" \t"))


_BLANKS = " \t\n\r\f\u000b"


def _squeeze(c: str | Column) -> Column:
    """Collapse whitespace runs to one space and trim the ends."""
    return F.btrim(F.regexp_replace(_col(c), r"\s+", " "), F.lit(" "))


def clean_name(c: str | Column) -> Column:
    """Normalise a plant, city or hospital name so that variants join.

    Whitespace is trimmed and collapsed, then each space-separated word gets
    an upper-case first letter and lower-case rest ('gómez-ulla' stays
    'Gómez-ulla' because the hyphen does not start a word).
    """
    text = _col(c)
    # Few names have anything but single spaces, and looking for it costs far less than a regular expression.
    uneven = reduce(lambda a, b: a | b, [F.contains(text, F.lit(x)) for x in ("  ", *_BLANKS[1:])])
    return F.initcap(F.when(uneven, _squeeze(text)).otherwise(F.btrim(text, F.lit(" "))))


def locale_number(c: str | Column) -> Column:
    """Read a number written with '.' thousands marks and a ',' decimal mark.

    Every '.' is deleted and ',' becomes the decimal point, so '1.234,56' is
    1234.56 and '4.1' is 41. Anything that is then not a signed decimal number
    (including empty text and 'n/a') is NULL.
    """
    text = F.replace(F.replace(F.btrim(_col(c), F.lit(_BLANKS)), F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    return F.when(text.rlike(_NUMBER), text.try_cast(AMOUNT_TYPE))


def percent_fraction(c: str | Column) -> Column:
    """Read a percentage such as '74,50%' as the fraction 0.745."""
    value = locale_number(F.translate(_col(c), "%", ""))
    return (value / F.lit(100)).cast(AMOUNT_TYPE)


def day_first_timestamp(c: str | Column) -> Column:
    """Parse 'd/M/yyyy[ H:mm[:ss]]' text into a timestamp; junk becomes NULL.

    Whitespace runs collapse to one space, and a three-digit minute or second
    with a leading zero loses it ('09:030:00' is 09:30), a known export glitch.
    Impossible dates such as 31 February are NULL.
    """
    text = _squeeze(c)
    text = F.regexp_replace(text, r":0([0-9]{2})(?=:|$)", ":$1")
    # Most feeds have plain dates, which need no repair.
    return (F.when(_col(c).rlike(_PLAIN_DATE), F.try_to_timestamp(_col(c), F.lit("d/M/yyyy")))
            .when(text.rlike(_DAY_FIRST), F.try_to_timestamp(text, F.lit(_DAY_FIRST_PATTERN))))
