"""Meteorological seasons: three-month buckets starting 1 Dec, 1 Mar, 1 Jun, 1 Sep."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Season name by the month a season starts in.
SEASON_BY_START_MONTH = {12: "Winter", 3: "Spring", 6: "Summer", 9: "Fall"}


def season_start(day: Column | str) -> Column:
    """First day of the season holding ``day``.

    Shifting by one month turns the December-based seasons into calendar
    quarters, so ``trunc(..., 'quarter')`` finds the bucket; shifting back
    gives its first day.  2010-02-28 -> 2009-12-01, 2010-12-01 -> 2010-12-01.
    """
    d = F.col(day) if isinstance(day, str) else day
    return F.add_months(F.trunc(F.add_months(d, 1), "quarter"), -1)


def season_name(start: Column | str) -> Column:
    """Season name from the month of its first day."""
    s = F.col(start) if isinstance(start, str) else start
    m = F.month(s)
    expr = None
    for month, name in SEASON_BY_START_MONTH.items():
        expr = F.when(m == month, F.lit(name)) if expr is None else expr.when(m == month, F.lit(name))
    return expr
