"""Encoders: Avro bytes, CSV quoting, JSON documents, printed lines."""

import json
import math
import struct

from pyspark.sql import functions as F

from keyflow.functions.encode import avro_double_hex, avro_long_hex, avro_string_hex, csv_value, json_doc, value_text
from keyflow.functions.lines import retract_line


def _zigzag_hex(n):
    z = (n << 1) ^ (n >> 63)
    z &= (1 << 64) - 1
    out = bytearray()
    while True:
        b = z & 0x7F
        z >>= 7
        if z:
            out.append(b | 0x80)
        else:
            out.append(b)
            return out.hex().upper()


def test_avro_long_and_string(spark):
    nums = [0, 1, -1, 3, 63, 64, -65, 300, 2**31, -(2**40), 2**63 - 1, -(2**63)]
    df = spark.createDataFrame([(n,) for n in nums], "n bigint")
    got = [r[0] for r in df.select(avro_long_hex(F.col("n"))).collect()]
    assert got == [_zigzag_hex(n) for n in nums]
    s = spark.createDataFrame([("uid_1",), ("é",), ("",)], "s string")
    assert [r[0] for r in s.select(avro_string_hex(F.col("s"))).collect()] == ["0A7569645F31", "04C3A9", "00"]


def test_avro_double(spark):
    vals = [150.0, -18.89, 0.0, float("nan"), float("inf"), -0.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(avro_double_hex(F.col("x"))).collect()]
    assert got == [struct.pack("<d", v).hex().upper() for v in vals]


def test_csv_value_quoting(spark):
    df = spark.createDataFrame([("a,b", 1, 2.5), ('q"x', 2, None), (" sp ", 3, float("nan"))], "id string, c bigint, m double")
    got = [r[0] for r in df.select(csv_value(F.col("id"), value_text(F.col("c"), "bigint"), value_text(F.col("m"), "double"))).collect()]
    assert got == ['"a,b",1,2.5', '"q""x",2,', " sp ,3,NaN"]


def test_json_doc_non_finite(spark):
    df = spark.createDataFrame([("a", 1, float("nan")), ("b", 2, None), ("c", 3, float("-inf"))], "id string, cnt bigint, m double")
    got = [json.loads(r[0]) for r in df.select(json_doc(F.col("id"), F.col("cnt"), F.col("m").alias("max_tmp"))).collect()]
    assert got == [
        {"id": "a", "cnt": 1, "max_tmp": "NaN"},
        {"id": "b", "cnt": 2, "max_tmp": None},
        {"id": "c", "cnt": 3, "max_tmp": "-Infinity"},
    ]


def test_retract_line(spark):
    df = spark.createDataFrame([(True, "sn1", 1, 11.11), (False, None, 0, None), (True, "x", 2, 150.0)], "a boolean, id string, c bigint, m double")
    line = retract_line("res", F.col("a"), [(F.col("id"), "string"), (F.col("c"), "bigint"), (F.col("m"), "double")])
    assert [r[0] for r in df.select(line).collect()] == [
        "res> (true,(sn1,1,11.11))",
        "res> (false,(null,0,null))",
        "res> (true,(x,2,150.0))",
    ]
    assert math.isnan(float("nan"))
