"""Expressions that type feed text and the housing tokens of result pages, all JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ----------------------------------------------------------------------------
# Typing feed text
# ----------------------------------------------------------------------------

_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
_DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_value(text: Column | str) -> Column:
    """Integer value of digit text (leading zeros ignored); NULL if not one."""
    t = _c(text)
    return F.when(t.rlike(_INTEGER_TEXT), F.trim(t).try_cast("bigint"))


def integer_fails(text: Column | str) -> Column:
    """True where the text is present but does not read as an integer."""
    t = _c(text)
    return t.isNotNull() & integer_value(t).isNull()


def price_text(text: Column | str) -> Column:
    """Price text with its first character dropped, whatever it is, and
    thousands separators removed: ``$1,250`` -> ``1250``, ``950`` -> ``50``."""
    t = _c(text)
    return F.regexp_replace(F.substring(t, 2, 1 << 30), ",", "")


def price_value(text: Column | str) -> Column:
    """Numeric price read from feed text; NULL when absent or unreadable."""
    rest = price_text(text)
    return F.when(rest.rlike(_DECIMAL_TEXT), F.trim(rest).try_cast("double"))


def price_fails(text: Column | str) -> Column:
    t = _c(text)
    return t.isNotNull() & price_value(t).isNull()


def geotag_part(geotag: Column | str, index: int) -> Column:
    """Latitude (index 0) or longitude (index 1) of a geotag; 0.0 when absent."""
    g = _c(geotag)
    return F.when(g.isNull(), F.lit(0.0)).otherwise(F.get(g, index))


def failed_columns(checks: list[tuple[str, Column]]) -> Column:
    """Array of the names whose check is true, in the order given."""
    return F.array_compact(F.array(*[F.when(ok, F.lit(name)) for name, ok in checks]))


# ----------------------------------------------------------------------------
# Housing tokens of a result block
# ----------------------------------------------------------------------------

def bedrooms_token(tokens: Column) -> Column:
    """First character of the first token containing ``br`` (``10br`` -> ``1``)."""
    first = F.get(F.filter(tokens, lambda t: t.contains("br")), 0)
    return F.substring(first, 1, 1)


def square_feet_token(tokens: Column) -> Column:
    """First token containing ``ft2`` but not ``br``, less its last three characters."""
    first = F.get(F.filter(tokens, lambda t: t.contains("ft2") & ~t.contains("br")), 0)
    return first.substr(F.lit(1), F.length(first) - F.lit(3))
