"""Lenient, strict and plain decoding of CSV records."""

import math

from pyspark.sql import functions as F

from keyflow.functions import csv
from keyflow.operators.decode import decode_lines, line_reasons, plain_columns, plain_reason


def _decode(spark, lines):
    rows = [("f.csv", i + 1, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "path string, line_no bigint, line string")
    return {r["line_no"]: (r["id"], r["ts"], r["temp"]) for r in decode_lines(df).collect()}


def test_lenient_cases(spark):
    lines = [
        "s1,1,1.5",
        '"a,b",7,7.5',
        ",6,6.5",
        "s1,x,2.5",
        "s1,3",
        "s1,4,4.5,extra",
        "s1, 8 , 8.5",
        "",
        "#c,5,5.5",
        "   ",
        'q"x,1,NaN',
        '"say ""hi""",2,Infinity',
        "s2,+9,-1e2\r",
        "s3,99999999999999999999,1.5d",
        "SN1 ,1,+21.40",
        "id,ts,temp",
    ]
    got = _decode(spark, lines)
    assert got[1] == ("s1", 1, 1.5)
    assert got[2] == ("a,b", 7, 7.5)
    assert got[3] == (None, 6, 6.5)
    assert got[4] == ("s1", None, 2.5)
    assert got[5] == ("s1", 3, None)
    assert 6 not in got and 8 not in got and 10 not in got
    assert got[7] == ("s1", 8, 8.5)
    assert got[9] == ("#c", 5, 5.5)
    assert got[11][0] == 'q"x' and math.isnan(got[11][2])
    assert got[12] == ('say "hi"', 2, math.inf)
    assert got[13] == ("s2", 9, -100.0)
    assert got[14] == ("s3", None, None)
    assert got[15] == ("SN1 ", 1, 21.4)
    assert got[16] == ("id", None, None)


def test_field_split_keeps_empty_fields(spark):
    df = spark.createDataFrame([(",,",), (",a",), ("a,",), ("",)], "t string")
    got = [r[0] for r in df.select(csv.split_fields(F.col("t"))).collect()]
    assert got == [["", "", ""], ["", "a"], ["a", ""], [""]]


def test_line_reasons(spark):
    df = spark.createDataFrame(
        [(i, t) for i, t in enumerate([" ", "a,1,2,3", "a,1", ",1,2", "a,x,2", "a,1,x", "a,1,2"])], "n int, line string"
    )
    got = [r["reason"] for r in sorted(line_reasons(df, ["n"]).collect())]
    assert got == ["blank", "too_many_fields", "missing_fields", "null_id", "bad_ts", "bad_temp", "ok"]


def test_plain_split(spark):
    df = spark.createDataFrame(
        [("s1,5,1.5,extra",), ("s1, 5,1.5",), ("s1,5, 1.5 ",), ("s1,5",), ("",), ('"a,b",5,1',)], "t string"
    )
    got = df.select(plain_reason(F.col("t")).alias("r"), *plain_columns(F.col("t"))).collect()
    assert got[0]["r"] is None and got[0]["temperature"] == 1.5 and got[0]["timestamp"] == 5
    assert got[1]["r"] == "bad_timestamp"
    assert got[2]["r"] is None and got[2]["temperature"] == 1.5
    assert got[3]["r"] == "too_few_fields"
    assert got[4]["r"] == "too_few_fields"
    assert got[5]["r"] == "bad_timestamp"


def test_strict_line(spark):
    df = spark.createDataFrame([("a,1,2.5",), ("a, 1,2.5",), ("a,1,2.5,",), ('"a,b",1,NaN',)], "t string")
    got = [r[0] for r in df.select(csv.strict_line_ok(F.col("t"))).collect()]
    assert got == [True, False, False, True]
