"""Text cleaning and strict number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space, Unicode-aware (spaces, tabs, newlines,
# no-break spaces). ``trim`` only removes the ASCII space.
_EDGE_WS = r"(?U)^\s+|\s+$"
# A base-10 integer, optionally signed. Anything else (``12.3K``, ``1,234``,
# ``N/A``, ``''``) is not a count.
INT_PATTERN = r"^[+-]?[0-9]+$"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(c, _EDGE_WS, "")


def blank_to_null(c: Column) -> Column:
    """``''`` becomes NULL; other values pass through."""
    return F.when(c != F.lit(""), c)


def after_last(c: Column, sep: str = "=") -> Column:
    """Text after the last ``sep``; the whole text when there is none."""
    return F.substring_index(c, sep, -1)


def parse_int_strict(c: Column) -> Column:
    """A long when ``c`` is a base-10 integer that fits, else NULL."""
    return F.when(c.rlike(INT_PATTERN), c.try_cast("long"))


def counter_or_zero(c: Column, blank_is_zero: bool = False) -> tuple[Column, Column]:
    """Parse an API counter sent as text.

    Returns ``(value, bad)``: an absent (NULL) counter gives 0; with
    ``blank_is_zero`` so does ``''``. ``bad`` is true when a present counter is
    not a base-10 integer, which rejects the whole item.
    """
    absent = c.isNull()
    if blank_is_zero:
        absent = absent | (c == F.lit(""))
    parsed = parse_int_strict(c)
    value = F.when(absent, F.lit(0).cast("long")).otherwise(parsed)
    bad = (~absent) & parsed.isNull()
    return value, bad
