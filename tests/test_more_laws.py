"""More laws and small cases: both sources together, lateness, topic records."""

import math

from pyspark.sql import functions as F

from keyflow.plans.sensor_files import late_readings, sensor_stats_files
from keyflow.plans.sensor_topic import sensor_stats_all_sources, sensor_stats_topic
from keyflow.sinks.console import topic_records
from keyflow.sources.topic import KafkaTopic


def _max(a, b):
    if a is None or b is None:
        return b if a is None else a
    return float("nan") if (a != a or b != b) else max(a, b)


def test_all_sources_adds_up(spark, data_dir):
    base = f"{data_dir}/odd"
    files = {r["id"]: (r["cnt"], r["max_temp"]) for r in sensor_stats_files(spark, base).collect()}
    topic = {r["id"]: (r["cnt"], r["max_temp"]) for r in sensor_stats_topic(spark, base).collect()}
    for r in sensor_stats_all_sources(spark, base).collect():
        f, t = files.get(r["id"], (0, None)), topic.get(r["id"], (0, None))
        assert (r["file_cnt"], r["topic_cnt"], r["cnt"]) == (f[0], t[0], f[0] + t[0])
        want = _max(f[1], t[1])
        assert (want is None and r["max_temp"] is None) or (
            want is not None and (r["max_temp"] == want or (math.isnan(want) and math.isnan(r["max_temp"])))
        )


def test_late_readings_on_built_rows(spark):
    rows = [
        ("a.csv", 1, "s1", 100, 1.0), ("a.csv", 2, "s1", 90, 1.0), ("a.csv", 3, "s1", 100, 1.0),
        ("b.csv", 1, "s1", 40, 1.0), ("b.csv", 2, "s2", 5, 1.0), ("b.csv", 3, None, 1, 1.0),
        ("b.csv", 4, "s2", None, 1.0),
    ]
    df = spark.createDataFrame(rows, "path string, line_no bigint, id string, ts bigint, temp double")
    got = {r["id"]: tuple(r)[1:] for r in late_readings(df).collect()}
    assert got == {"s1": (4, 2, 60, 40, 100), "s2": (1, 0, None, 5, 5)}


def test_topic_records_and_reader_options(spark):
    opts = KafkaTopic(["b1:9092", "b2:9092"], "hg-input-topic", "hg-group1").options()
    assert opts["kafka.bootstrap.servers"] == "b1:9092,b2:9092" and opts["startingOffsets"] == "earliest"
    assert opts["kafka.group.id"] == "hg-group1"
    df = spark.createDataFrame([("s1", "true,s1,1,1.5", 0, 7)], "k string, v string, p int, o bigint")
    rec = topic_records(df, F.col("k"), F.col("v"), {"offset": F.col("o").cast("string")}).first()
    assert bytes(rec["key"]) == b"s1" and bytes(rec["value"]) == b"true,s1,1,1.5"
    assert [(h["key"], bytes(h["value"])) for h in rec["headers"]] == [("offset", b"7")]


def test_console_stream_prints_lines(spark):
    import tempfile

    from keyflow.sinks.console import start_console

    folder = tempfile.mkdtemp(prefix="console-src-")
    spark.createDataFrame([("res> (true,(s1,1,1.5))",)], "line string").write.mode("overwrite").parquet(folder + "/in")
    stream = spark.readStream.schema("line string").parquet(folder + "/in")
    query = start_console(stream, tempfile.mkdtemp(prefix="console-ckpt-"))
    try:
        query.processAllAvailable()
        assert query.lastProgress["numInputRows"] == 1
    finally:
        query.stop()


def test_hours_do_not_depend_on_the_session_time_zone(spark, data_dir):
    from keyflow.plans.persons import approx_hourly_users

    base = f"{data_dir}/sf0.001"
    before = spark.conf.get("spark.sql.session.timeZone")
    seen = []
    try:
        for tz in ["UTC", "America/New_York"]:
            spark.conf.set("spark.sql.session.timeZone", tz)
            seen.append(sorted((r["hour"].timestamp(), r["events"]) for r in approx_hourly_users(spark, base).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert seen[0] == seen[1]
    assert all(t % 3600 == 0 for t, _ in seen[0])
