"""Numeric text: validating, parsing and rendering prices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A price is plain decimal text with an optional sign and exponent, or NaN.
# Infinity, thousands separators, blanks and type suffixes are rejected.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$|^NaN$"


def is_decimal_text(text: Column) -> Column:
    """True when ``text`` is a well-formed number; false for null or malformed text."""
    return F.coalesce(text.rlike(DECIMAL_TEXT), F.lit(False))


def strict_double(text: Column) -> Column:
    """The number in ``text`` as a double, or null when the text is not a number."""
    return F.when(is_decimal_text(text), text.try_cast("double"))


def java_double_text(value: Column) -> Column:
    """A double as Java prints it: '30.0', '1.0E7', '1.0E-4', 'NaN', 'Infinity'."""
    return value.cast("double").cast("string")


def profit_text(value: Column) -> Column:
    """Four fractional digits, half-even, no leading zero: '.0000', '-.0500', '1263.4100'.

    Decimals are formatted exactly; doubles by their exact binary value.
    """
    return F.call_function("format_number", value, F.lit("#.0000"))
