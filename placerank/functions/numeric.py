"""Numeric column expressions shared by the scoring and climate jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column | str, places: int) -> Column:
    """Round a double half-to-even at ``places`` decimals on the scaled value.

    ``rint(x * 10^n) / 10^n`` reproduces the usual NumPy/pandas rounding of
    doubles, which ``bround`` (decimal based) and ``round`` (half-up) do not.
    """
    scale = float(10 ** places)
    c = F.col(c) if isinstance(c, str) else c
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def sum_skipping_nulls(cols: list[Column]) -> Column:
    """Left-to-right sum where a NULL term adds nothing; 0.0 when all are NULL."""
    total = F.lit(0.0)
    for c in cols:
        total = total + F.coalesce(c, F.lit(0.0))
    return total
