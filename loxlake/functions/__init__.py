"""Column expressions shared by the operators: parsing, calendar and rounding."""

from loxlake.functions.parsing import (
    clean_name, day_first_timestamp, locale_number, percent_fraction, strip_blanks,
)
from loxlake.functions.calendar import date_key
from loxlake.functions.numeric import round_half_up, ratio

__all__ = ["clean_name", "day_first_timestamp", "locale_number", "percent_fraction",
           "strip_blanks", "date_key", "round_half_up", "ratio"]
