"""Console line formats of the printed streams.

A retract stream prints as ``label> (is_add,(f1,f2,...))`` and a tuple
stream as ``(f1,f2)``.  Values are printed verbatim, NULL as ``null``,
doubles in shortest form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyflow.functions.encode import value_text


def printed(c: Column, dtype: str = "string") -> Column:
    return F.coalesce(value_text(c, dtype), F.lit("null"))


def tuple_text(fields: list[tuple[Column, str]]) -> Column:
    """``(f1,f2,...)`` with each field printed."""
    return F.concat(F.lit("("), F.concat_ws(",", *[printed(c, t) for c, t in fields]), F.lit(")"))


def retract_line(label: str | None, is_add: Column, fields: list[tuple[Column, str]]) -> Column:
    """``label> (true,(f1,f2,...))``; without a label the prefix is left out."""
    body = F.concat(F.lit("("), printed(is_add, "boolean"), F.lit(","), tuple_text(fields), F.lit(")"))
    return F.concat(F.lit(f"{label}> "), body) if label else body
