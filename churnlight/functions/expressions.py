"""Helpers for generating expressions from schemas and models."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its exact name. Unlike ``F.col``, this treats dots literally."""
    return F.expr(quoted(name))


def double_sql(value: float) -> str:
    """Format a double as a SQL literal that round-trips exactly."""
    value = float(value)
    return f"{value!r}D" if math.isfinite(value) else f"double('{value}')"


def array_sql(expressions: Iterable[str], element_type: str) -> str:
    """Build SQL for an array of expressions, correctly typed even when empty."""
    return f"cast(array({', '.join(expressions)}) AS array<{element_type}>)"


def isolate_codegen(expression: Column) -> Column:
    """Exclude an expression from whole-stage code generation without changing its value.

    Whole-stage code generation fuses a long expression into one Java method, and the JIT compiler
    skips methods over 8,000 bytes, which then run about five times slower. A higher-order
    function anywhere in a projection makes Spark split that projection into short methods instead.
    """
    return F.when(F.expr("exists(array(true), holds -> holds)"), expression)


def decimal_literal(fraction: float) -> Column:
    """Convert a fraction to a decimal literal, so 1% of 700 rows is 7, not 7.000000000000001."""
    return F.lit(Decimal(str(fraction)))


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal, passing the values to the JVM in one call, not one per element."""
    return F.from_json(
        F.lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )
