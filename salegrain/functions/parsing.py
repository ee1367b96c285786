"""Lenient text-to-type conversions used by staging.

Every function maps a text column to a typed column and yields NULL for any
value it cannot read; none of them ever fails a row. All are built-in Spark
expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal numeral: optional sign, digits, optional point and fraction.
# No exponent, no thousands separator, no blanks, no line break after it.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"

# A date written year, month, day, with '-' or '/' between the parts.
DATE_PATTERN = r"^[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c: Column | str) -> Column:
    """Text with a decimal point only, as a double; anything else is NULL."""
    text = _col(c)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_price(c: Column | str) -> Column:
    """A price that may use a decimal comma: every ',' becomes '.' first."""
    return parse_decimal(F.replace(_col(c), F.lit(","), F.lit(".")))


def parse_integer(c: Column | str) -> Column:
    """An integer; a decimal numeral such as '3.0' rounds to the nearest one."""
    return F.round(parse_decimal(c)).try_cast("int")


def parse_date(c: Column | str) -> Column:
    """A valid calendar date written y-m-d or y/m/d; impossible days are NULL."""
    text = _col(c)
    return F.when(text.rlike(DATE_PATTERN), F.translate(text, "/", "-").try_cast("date"))
