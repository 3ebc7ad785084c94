"""Message encoders as column expressions: CSV text, JSON documents, Avro bytes.

All of them run in the JVM.  Avro bytes are produced as upper-case hex so
that they can be compared and carried in text sinks; ``unhex`` turns them
back into binary for a topic writer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyflow.functions.numbers import double_text

_NEEDS_QUOTES = r'[,"\r\n]'


def csv_field(c: Column) -> Column:
    """One CSV field: quoted when it holds a comma, quote or line break.

    Inner quotes are doubled; spaces are kept and do not cause quoting; a
    NULL becomes an empty field.
    """
    quoted = F.concat(F.lit('"'), F.regexp_replace(c, '"', '""'), F.lit('"'))
    return F.coalesce(F.when(c.rlike(_NEEDS_QUOTES), quoted).otherwise(c), F.lit(""))


def csv_value(*cols: Column) -> Column:
    """A CSV record of the given fields, comma-separated with no spaces."""
    return F.concat_ws(",", *[csv_field(c) for c in cols])


def value_text(c: Column, dtype: str) -> Column:
    """Text of a value as the encoders write it: doubles in shortest form."""
    if dtype == "double":
        return double_text(c)
    if dtype == "boolean":
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    return c.cast("string")


def json_doc(*cols: Column) -> Column:
    """A JSON object of the given named columns.

    NULL is written as ``null``; NaN and infinities as the strings ``"NaN"``,
    ``"Infinity"`` and ``"-Infinity"``.
    """
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


# --- Avro binary encoding -------------------------------------------------

def _byte_hex(b: Column) -> Column:
    return F.lpad(F.hex(b), 2, "0")


def avro_long_hex(n: Column) -> Column:
    """Avro ``long``: zigzag, then little-endian base-128 groups of 7 bits."""
    zz = F.shiftleft(n, 1).bitwiseXOR(F.shiftright(n, 63))
    groups = []
    for i in range(10):
        rest = F.shiftrightunsigned(zz, 7 * i)
        # Shifts of 64 or more wrap around in the JVM: the tenth group is last.
        more = (F.shiftrightunsigned(zz, 7 * (i + 1)) != 0) if 7 * (i + 1) < 64 else F.lit(False)
        byte = (rest.bitwiseAND(F.lit(0x7F))).bitwiseOR(F.when(more, F.lit(0x80)).otherwise(F.lit(0)))
        present = F.lit(True) if i == 0 else (rest != 0)
        groups.append(F.when(present, _byte_hex(byte)).otherwise(F.lit("")))
    return F.concat(*groups)


def avro_string_hex(s: Column) -> Column:
    """Avro ``string``: UTF-8 byte length as an Avro long, then the bytes."""
    raw = F.encode(s, "UTF-8")
    return F.concat(avro_long_hex(F.octet_length(raw).cast("bigint")), F.hex(raw))


def avro_double_hex(x: Column) -> Column:
    """Avro ``double``: the 8 bytes of IEEE 754, little-endian."""
    bits = F.call_function("reflect", F.lit("java.lang.Double"), F.lit("doubleToLongBits"), x)
    big = F.lpad(F.hex(bits.cast("bigint")), 16, "0")
    return F.concat(*[F.substring(big, 15 - 2 * i, 2) for i in range(8)])


def avro_union_hex(branch_hex: Column, value: Column) -> Column:
    """Avro ``["null", T]`` union: index 0 for NULL, else index 1 then T."""
    return F.when(value.isNull(), F.lit("00")).otherwise(F.concat(F.lit("02"), branch_hex))
