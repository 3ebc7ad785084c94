"""Strict file scan and topic message decoding on small built inputs."""

from keyflow.operators.decode import decode_messages, message_rejects
from keyflow.functions import csv
from keyflow.plans.sensor_files import strict_rejected_files, strict_scan

LINES = "path string, line_no bigint, line string"
MESSAGES = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


def test_strict_scan_keeps_clean_files_only(spark):
    rows = [
        ("a.csv", 1, "s1,1,1.5\r"),
        ("a.csv", 2, ""),
        ("a.csv", 3, '"x,y",2,NaN'),
        ("b.csv", 1, "s1,1,1.5"),
        ("b.csv", 2, "s1, 2,1.5"),
        ("b.csv", 3, "s1,3"),
        ("c.csv", 1, ",5,-2e1"),
    ]
    df = spark.createDataFrame(rows, LINES)
    got = sorted(tuple("NaN" if x != x else x for x in r) for r in strict_scan(df).collect())
    assert got == [("a.csv", 1, "s1", 1, 1.5), ("a.csv", 3, "x,y", 2, "NaN"), ("c.csv", 1, None, 5, -20.0)]
    assert [tuple(r) for r in strict_rejected_files(df).collect()] == [("b.csv", 2, 2, 3)]


def test_topic_decode_and_rejects(spark):
    import datetime

    t = datetime.datetime(2026, 3, 2)
    # Made-up messages: an invalid UTF-8 byte, a comment, a tombstone, a copy.
    msgs = [
        (None, b"uid_1,Ann\xff,5", "p", 0, 10, t, 0),
        (None, b"#note,x,1", "p", 0, 11, t, 0),
        (None, None, "p", 0, 12, t, 0),
        (None, b"uid_2,Bo,7", "p", 1, 3, t, 0),
        (None, b"uid_2,Bo,7", "p", 1, 3, t, 0),
        (None, b"   ", "p", 1, 4, t, 0),
        (None, b"a,b,1,extra", "p", 1, 5, t, 0),
    ]
    df = spark.createDataFrame(msgs, MESSAGES)
    got = sorted(tuple(r) for r in decode_messages(df, csv.PERSON_SCHEMA, comments=True).collect())
    assert got == [(0, 10, "uid_1", "Ann�", 5), (1, 3, "uid_2", "Bo", 7)]
    reasons = sorted((r["offset"], r["reason"]) for r in message_rejects(df, 3, comments=True).collect())
    assert reasons == [(4, "blank"), (5, "too_many_fields"), (11, "comment"), (12, "null_value")]
