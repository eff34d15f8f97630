"""Missing value detection and fill values.

A number is missing if it is null, NaN or infinite. A string is missing only if it is null.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC_FILL = -99999.0
"""Fill value for missing numbers in model input."""

MISSING_CATEGORY = "NaN"
"""Fill value for missing strings in model input."""

UNKNOWN_CATEGORY = "UNKNOWN"
"""Placeholder for missing strings in reports."""


def is_finite(number: Column) -> Column:
    """Return whether a number is neither infinite nor NaN (which Spark orders above infinity)."""
    return F.abs(number.cast("double")) < math.inf


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(number), number)


def finite_sql(number: str) -> str:
    """Return :func:`finite` as a SQL string, much faster to build for hundreds of columns."""
    return f"if(abs(double({number})) < double('inf'), {number}, null)"
