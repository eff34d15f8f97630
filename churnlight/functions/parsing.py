"""Strict string parsing. Invalid values become null instead of raising an error.

Spark's built-in casts are too lenient for raw input: they parse ``12f`` as 12, ``inf`` as a
number and ``2017`` as a date. Strings are therefore validated against a regex first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FractionalType,
    IntegralType,
    StringType,
)

from churnlight.functions.missing import finite

INTEGER_PATTERN = r"\A *[+-]?[0-9]++ *\z"
DECIMAL_PATTERN = r"\A *[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *\z"
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_number(text: Column) -> Column:
    """Parse a finite double from ASCII digits with an optional sign, decimal point and exponent."""
    return parse_as(text, DoubleType())


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string column as ``data_type``, returning null for invalid values."""
    if isinstance(data_type, StringType):
        return text
    parsed = F.trim(text).try_cast(data_type)
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(INTEGER_PATTERN), parsed)
    if isinstance(data_type, FractionalType):
        return F.when(text.rlike(DECIMAL_PATTERN), finite(parsed))
    if isinstance(data_type, DateType):
        return F.when(text.rlike(DATE_PATTERN), parsed)
    return parsed


def is_parse_failure(text: Column, parsed: Column) -> Column:
    """Return whether a non-blank string was parsed to null."""
    return parsed.isNull() & (F.coalesce(F.trim(text), F.lit("")) != "")
