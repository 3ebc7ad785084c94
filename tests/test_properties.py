"""Property tests: column expressions against plain-Python definitions."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyflow.functions import csv
from keyflow.functions.encode import avro_long_hex
from keyflow.functions.text import tokens

LINES = st.lists(st.text(alphabet=" a\tb\r,é.", max_size=12), min_size=1, max_size=40)
RECORDS = st.lists(st.text(alphabet='a," ', max_size=10), min_size=1, max_size=40)


def py_tokens(line):
    if line == "":
        return [""]
    body = line.rstrip(" ")
    return [] if body == "" else body.split(" ")


def py_fields(record):
    """CSV fields: a field that starts with a quote and closes before a comma or
    the end is quoted ("" is one quote); any other field is taken as it is."""
    out, i, n = [], 0, len(record)
    while True:
        if i < n and record[i] == '"':
            j, buf = i + 1, []
            while j < n:
                if record[j] == '"' and j + 1 < n and record[j + 1] == '"':
                    buf.append('"')
                    j += 2
                elif record[j] == '"':
                    break
                else:
                    buf.append(record[j])
                    j += 1
            if j < n and (j + 1 == n or record[j + 1] == ","):
                out.append("".join(buf))
                i = j + 1
                if i == n:
                    return out
                i += 1
                continue
        k = record.find(",", i)
        if k < 0:
            out.append(record[i:])
            return out
        out.append(record[i:k])
        i = k + 1


def py_zigzag_hex(v):
    z = ((v << 1) ^ (v >> 63)) & ((1 << 64) - 1)
    out = bytearray()
    while True:
        b, z = z & 0x7F, z >> 7
        out.append(b | (0x80 if z else 0))
        if not z:
            return out.hex().upper()


@settings(max_examples=15, deadline=None)
@given(LINES)
def test_tokens_match_the_split_rule(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r["i"]: r["t"] for r in df.select("i", tokens(F.col("line")).alias("t")).collect()}
    assert [got[i] for i in range(len(lines))] == [py_tokens(s) for s in lines]


@settings(max_examples=15, deadline=None)
@given(RECORDS)
def test_fields_match_the_csv_rule(spark, records):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(records)], "i int, rec string")
    fields = csv.split_fields(F.col("rec"))
    values = F.transform(fields, lambda f: csv.unquote(f))
    got = {r["i"]: r["v"] for r in df.select("i", values.alias("v")).collect()}
    assert [got[i] for i in range(len(records))] == [py_fields(s) for s in records]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(min_value=-(2**63), max_value=2**63 - 1), min_size=1, max_size=50))
def test_avro_long_matches_zigzag_varint(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v bigint")
    got = {r["i"]: r["h"] for r in df.select("i", avro_long_hex(F.col("v")).alias("h")).collect()}
    assert [got[i] for i in range(len(values))] == [py_zigzag_hex(v) for v in values]


def test_misra_gries_candidates_hold_every_heavy_item(spark):
    import random

    from keyflow.operators.sketches import heavy_hitters

    rnd = random.Random(1)
    # A skewed made-up stream: a few very common items and a long tail.
    items = [f"w{min(int(rnd.paretovariate(1.1)), 5000)}" for _ in range(60000)]
    df = spark.createDataFrame([(w,) for w in items], "word string").repartition(7)
    got = {r["word"]: r["count"] for r in heavy_hitters(df, "word", 0.001).collect()}
    exact = {}
    for w in items:
        exact[w] = exact.get(w, 0) + 1
    assert got == {w: c for w, c in exact.items() if c >= 0.001 * len(items)}
