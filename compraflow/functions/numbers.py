"""Exact decimal reading of amount and quantity texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with an optional point and fraction (or a point and a
# fraction), and an optional exponent, with white space around it; group 1 is the number.
DECIMAL_TEXT = r"(?U)^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"

AMOUNT_TYPE = "decimal(24,4)"
MILLIONS_TYPE = "decimal(31,10)"


def parse_decimal(text: Column, data_type: str = AMOUNT_TYPE) -> Column:
    """Read a number written as text; null when it is not a plain decimal number.

    Surrounding white space is ignored and exponents are allowed (2.5E6). Digits
    beyond the scale are rounded half away from zero; values that do not fit the
    type (10^20 and beyond for DECIMAL(24,4)) give null, as do NaN, Infinity,
    grouped digits and any other text.
    """
    number = F.regexp_extract(text, DECIMAL_TEXT, 1)
    return F.nullif(number, F.lit("")).try_cast(data_type)


def decimal_or_zero(text: Column, data_type: str = AMOUNT_TYPE) -> Column:
    """As parse_decimal, with 0 for missing or invalid text."""
    return F.coalesce(parse_decimal(text, data_type), F.lit(0).cast(data_type))


def to_millions(amount: Column) -> Column:
    """An amount in millions, exactly: amount times the decimal 0.000001."""
    return (amount * F.expr("0.000001")).cast(MILLIONS_TYPE)
