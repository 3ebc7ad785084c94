"""Word tokenizing on single spaces."""

from pyspark.sql import functions as F

from keyflow.functions.text import tokens


def test_tokens(spark):
    cases = {
        "a b": ["a", "b"],
        "a  b": ["a", "", "b"],
        " a": ["", "a"],
        "": [""],
        "a b  ": ["a", "b"],
        " ": [],
        "a\tb c\r": ["a\tb", "c\r"],
        "Hé, x": ["Hé,", "x"],
    }
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    got = {r["line"]: r["t"] for r in df.select("line", tokens(F.col("line")).alias("t")).collect()}
    assert got == cases
