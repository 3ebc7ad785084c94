"""Strict recognisers for numeric text, as column expressions.

Spark's casts are more forgiving than the declared formats (a string cast to
BIGINT accepts a fraction in legacy mode, a cast to DOUBLE accepts ``1.5d``
and hex floats), so each value is matched against its exact grammar first
and only then cast with ``try_cast``, which also turns overflow into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed base-10 integer: optional sign, ASCII digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# A decimal number: optional sign, plain or exponent form, or NaN / Infinity.
DECIMAL_PATTERN = (
    r"^[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity)\z"
)

_EDGE_SPACE = r"^\s+|\s+\z"


def strip_space(c: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def parse_long(c: Column) -> Column:
    """Text holding exactly a signed 64-bit integer as BIGINT, else NULL."""
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def parse_double(c: Column) -> Column:
    """Text holding exactly a decimal number as DOUBLE, else NULL."""
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def double_text(c: Column) -> Column:
    """Shortest text that reads back to the same double.

    Always carries a decimal point (``150.0``), and spells non-finite values
    ``NaN``, ``Infinity`` and ``-Infinity``.  NULL stays NULL.
    """
    return c.cast("string")
