"""Record decoding: landed lines and topic messages to typed rows.

Lenient decoding never fails: a record that is blank or has too many fields
is dropped, and a value that does not parse becomes NULL.  Each decode has a
companion that lists the dropped records with their reason, so nothing
disappears unseen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.functions import csv
from keyflow.functions.numbers import parse_double, parse_long, strip_space
from keyflow.operators.rows import keep_rows
from keyflow.sources.topic import distinct_messages, utf8_text


def decode_lines(lines: DataFrame, schema=csv.SENSOR_SCHEMA, keep=("path", "line_no")) -> DataFrame:
    """Landed lines (path, line_no, line) to readings, leniently."""
    text = csv.drop_trailing_cr(F.col("line"))
    return csv.decode_staged(lines.select(*keep, text.alias("_line")), "_line", schema, list(keep))


def message_text(messages: DataFrame, keep=("partition", "offset"), dedupe: bool = True, verbatim: bool = False) -> DataFrame:
    """One row per message with its value read as UTF-8 text.

    With ``dedupe`` exported copies collapse to one message here; streams
    pass False and know copies by the offsets they have taken.  A trailing
    carriage return is dropped unless the text is wanted ``verbatim``.
    """
    text = utf8_text(F.col("value"))
    source = distinct_messages(messages) if dedupe else messages
    return source.select(
        *keep, F.col("timestamp").alias("msg_time"), (text if verbatim else csv.drop_trailing_cr(text)).alias("_text")
    )


def decode_messages(
    messages: DataFrame,
    schema=csv.SENSOR_SCHEMA,
    comments: bool = False,
    with_time: bool = False,
    dedupe: bool = True,
    verbatim: bool = False,
) -> DataFrame:
    """Topic messages to typed rows, once per message, leniently.

    NULL values (tombstones) are dropped; with ``comments`` so are messages
    starting with ``#``.
    """
    texts = message_text(messages, dedupe=dedupe, verbatim=verbatim).where(F.col("_text").isNotNull())
    if comments:
        texts = texts.where(~F.col("_text").startswith("#"))
    extra = ["msg_time"] if with_time else []
    return csv.decode_staged(texts, "_text", schema, ["partition", "offset", *extra]).select(
        "partition", "offset", *[spec.name for spec in schema], *extra
    )


def message_rejects(messages: DataFrame, width: int = 3, comments: bool = False, verbatim: bool = False) -> DataFrame:
    """Messages that lenient decoding drops: partition, offset, reason, value."""
    texts = message_text(messages, verbatim=verbatim)
    reason = csv.lenient_drop_reason(F.col("_text"), width, comments)
    tagged = texts.select("partition", "offset", reason.alias("reason"), F.col("_text").alias("value"))
    return keep_rows(tagged, F.col("reason").isNotNull())


def line_reasons(lines: DataFrame, keep: list[str]) -> DataFrame:
    """Lines with ``reason``, their first data-quality finding under lenient rules.

    'blank', 'too_many_fields', 'missing_fields', 'null_id', 'bad_ts',
    'bad_temp' or 'ok'.  The line is split once (see ``decode_staged``).
    """
    text = csv.drop_trailing_cr(F.col("line"))
    split = lines.select(*keep, text.alias("_text")).select(
        *keep, "_text", csv.split_fields(F.col("_text")).alias("_f")
    )
    fields = split.select(
        *keep,
        csv.is_blank(F.col("_text")).alias("_blank"),
        F.size("_f").alias("_n"),
        csv.field(F.col("_f"), 1).alias("_id"),
        strip_space(csv.field(F.col("_f"), 2)).alias("_ts"),
        strip_space(csv.field(F.col("_f"), 3)).alias("_temp"),
    )
    reason = (
        F.when(F.col("_blank"), F.lit("blank"))
        .when(F.col("_n") > 3, F.lit("too_many_fields"))
        .when(F.col("_n") < 3, F.lit("missing_fields"))
        .when(F.col("_id") == "", F.lit("null_id"))
        .when(parse_long(F.col("_ts")).isNull(), F.lit("bad_ts"))
        .when(parse_double(F.col("_temp")).isNull(), F.lit("bad_temp"))
        .otherwise(F.lit("ok"))
    )
    return fields.select(*keep, reason.alias("reason"))


# --- Plain comma split, as the processing-time job parses lines -------------

def plain_fields(text: F.Column) -> F.Column:
    return F.split(text, ",", -1)


def plain_reason(text: F.Column) -> F.Column:
    """Why a line cannot be split into a typed reading, or NULL when it can.

    Field 2 must be an integer with no surrounding white space; field 3 a
    decimal number, surrounding white space allowed; extra fields are ignored.
    """
    parts = plain_fields(text)
    ts = F.try_element_at(parts, F.lit(2))
    temp = strip_space(F.try_element_at(parts, F.lit(3)))
    return (
        F.when(F.size(parts) < 3, F.lit("too_few_fields"))
        .when(~F.coalesce(parse_long(ts).isNotNull(), F.lit(False)), F.lit("bad_timestamp"))
        .when(~F.coalesce(parse_double(temp).isNotNull(), F.lit(False)), F.lit("bad_temperature"))
    )


def plain_columns(text: F.Column) -> list[F.Column]:
    parts = plain_fields(text)
    return [
        F.try_element_at(parts, F.lit(1)).alias("id"),
        parse_double(strip_space(F.try_element_at(parts, F.lit(3)))).alias("temperature"),
        parse_long(F.try_element_at(parts, F.lit(2))).alias("timestamp"),
    ]
