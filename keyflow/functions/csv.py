"""CSV fields as column expressions: splitting, lenient and strict decoding.

A record is split into fields with one JVM regular expression, so decoding
stays inside whole-stage code generation.  A field is either a quoted field
(``"..."`` with ``""`` standing for one quote, followed by a comma or the end)
or any run of characters without a comma.  Quotes elsewhere are ordinary
characters, as in RFC 4180.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.numbers import parse_double, parse_long, strip_space
from keyflow.operators.rows import keep_rows

# One field per match over the record with a comma put in front, so every
# match starts with its separator and none is empty (an empty match would
# make the matcher skip a character).  Group 1 is the raw field, quotes kept.
# The repetition is possessive, so that a long field needs no stack.
FIELD_PATTERN = r',("(?:[^"]|"")*+"(?=,|\z)|[^,]*)'
QUOTED_FIELD = r'^"(?:[^"]|"")*+"\z'
BLANK_PATTERN = r"^\s*\z"


def drop_trailing_cr(line: Column) -> Column:
    """Remove one carriage return at the very end of a line."""
    return F.regexp_replace(line, r"\r\z", "")


def split_fields(text: Column) -> Column:
    """Raw CSV fields of a record, as ARRAY<STRING>; quotes are kept.

    Records without a double quote (nearly all) take a plain split on the
    comma, which the JVM does without a regular expression engine.
    """
    quoted = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), F.lit(1))
    return F.when(F.instr(text, '"') > 0, quoted).otherwise(F.split(text, ",", -1))


def unquote(field: Column) -> Column:
    """Field value: a quoted field loses its quotes and ``""`` becomes ``"``."""
    inner = F.regexp_replace(F.substring(field, 2, 2**31 - 1), r'"\z', "")
    return F.when(field.rlike(QUOTED_FIELD), F.regexp_replace(inner, '""', '"')).otherwise(field)


def field(fields: Column, i: int) -> Column:
    """Unquoted field ``i`` (1-based), NULL when the record is shorter."""
    return unquote(F.try_element_at(fields, F.lit(i)))


def empty_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def is_blank(text: Column) -> Column:
    return text.rlike(BLANK_PATTERN)


@dataclass(frozen=True)
class FieldSpec:
    """One declared column of a CSV record: its name and type."""

    name: str
    kind: str  # "string" (verbatim, empty is NULL) | "long" | "double"


SENSOR_SCHEMA = (FieldSpec("id", "string"), FieldSpec("ts", "long"), FieldSpec("temp", "double"))
PERSON_SCHEMA = (
    FieldSpec("user_id", "string"),
    FieldSpec("user_name", "string"),
    FieldSpec("ts", "long"),
)


def typed_field(fields: Column, i: int, spec: FieldSpec) -> Column:
    raw = field(fields, i)
    if spec.kind == "string":
        return empty_to_null(raw)
    trimmed = strip_space(raw)
    if spec.kind == "long":
        return parse_long(trimmed)
    if spec.kind == "double":
        return parse_double(trimmed)
    raise ValueError(f"unknown field kind {spec.kind!r}")


def lenient_columns(text: Column, schema: tuple[FieldSpec, ...]) -> list[Column]:
    """Typed columns of a record decoded leniently: bad values become NULL."""
    fields = split_fields(text)
    return [typed_field(fields, i + 1, spec).alias(spec.name) for i, spec in enumerate(schema)]


def decode_staged(df: DataFrame, text_col: str, schema: tuple[FieldSpec, ...], keep: list[str]) -> DataFrame:
    """Lenient decoding in stages, each costly expression evaluated once per row.

    The record is split once into an array column, the raw fields are taken
    out of it once, and only then trimmed and parsed; Catalyst keeps the
    stages apart because an expensive expression used several times is not
    inlined.  Keeps the records lenient decoding keeps.
    """
    width = len(schema)
    split = df.select(*keep, F.col(text_col).alias("_text"), split_fields(F.col(text_col)).alias("_f"))
    # Guarded so the optimizer keeps the split array as one column instead
    # of inlining the split into this condition (see keep_rows).
    kept = keep_rows(split, (~is_blank(F.col("_text"))) & (F.size("_f") <= width))
    raw = kept.select(*keep, *[field(F.col("_f"), i + 1).alias(f"_r{i}") for i in range(width)])
    stripped = raw.select(
        *keep,
        *[
            (F.col(f"_r{i}") if spec.kind == "string" else strip_space(F.col(f"_r{i}"))).alias(f"_r{i}")
            for i, spec in enumerate(schema)
        ],
    )
    typed = []
    for i, spec in enumerate(schema):
        c = F.col(f"_r{i}")
        if spec.kind == "string":
            typed.append(empty_to_null(c).alias(spec.name))
        elif spec.kind == "long":
            typed.append(parse_long(c).alias(spec.name))
        else:
            typed.append(parse_double(c).alias(spec.name))
    return stripped.select(*keep, *typed)


def lenient_keep(text: Column, width: int) -> Column:
    """Whether lenient decoding keeps a record: not blank and not too wide."""
    return (~is_blank(text)) & (F.size(split_fields(text)) <= width)


def lenient_drop_reason(text: Column, width: int, comments: bool = False) -> Column:
    """Why lenient decoding drops a record, or NULL when it is kept.

    Reasons, first match wins: ``null_value``, ``comment`` (only when comment
    skipping is on), ``blank`` and ``too_many_fields``.
    """
    reason = F.when(text.isNull(), F.lit("null_value"))
    if comments:
        reason = reason.when(text.startswith("#"), F.lit("comment"))
    return (
        reason.when(is_blank(text), F.lit("blank"))
        .when(F.size(split_fields(text)) > width, F.lit("too_many_fields"))
    )


def strict_line_ok(text: Column) -> Column:
    """A sensor record that a strict CSV reader accepts.

    Exactly three fields, field 2 a signed 64-bit integer and field 3 a
    decimal number, with no surrounding white space in either.
    """
    fields = split_fields(text)
    ts = field(fields, 2)
    temp = field(fields, 3)
    return (
        (F.size(fields) == 3)
        & F.coalesce(parse_long(ts).isNotNull(), F.lit(False))
        & F.coalesce(parse_double(temp).isNotNull(), F.lit(False))
    )
