"""Numeric helpers for deterministic comparisons across runs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Products of edge counts overflow a bigint.
EXACT_INTEGER = "DECIMAL(38, 0)"

# Scores are compared at this many significant digits so that floating-point summation order cannot break a tie.
SIGNIFICANT_DIGITS = 10

# Nudges a score off a rounding midpoint so that floating-point error cannot change the rounding direction.
ROUNDING_TIE_FACTOR = 1 + 1e-13


def finite(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.expr(f"IF(abs(`{column}`) < double('Infinity'), `{column}`, NULL)")


def significant(column: str, digits: int = SIGNIFICANT_DIGITS) -> Column:
    """Round a numeric column to ``digits`` significant digits."""
    value_sql = f"(`{column}` * {ROUNDING_TIE_FACTOR!r}D)"
    scale_sql = f"pow(10, {digits - 1} - coalesce(floor(log10(abs({value_sql}))), 0))"
    return F.expr(f"rint({value_sql} * {scale_sql}) / {scale_sql}")
