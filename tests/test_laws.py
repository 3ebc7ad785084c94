"""Laws that tie the queries to each other, on the given tables."""

import math

import pytest
from pyspark.sql import functions as F

from keyflow.plans import persons, sensor_files, sensor_topic, words
from keyflow.sources import tables

FOLDERS = ["sf0.001", "odd"]


def _norm(rows):
    return sorted((tuple("NaN" if isinstance(x, float) and math.isnan(x) else x for x in r) for r in rows), key=repr)


@pytest.fixture(params=FOLDERS)
def base(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_proctime_rows_and_quarantine_cover_every_line(spark, base):
    kept = {(r[0], r[1]) for r in sensor_files.sensor_readings_proctime(spark, base).select("path", "line_no").collect()}
    bad = {(r[0], r[1]) for r in sensor_files.sensor_proctime_quarantine(spark, base).select("path", "line_no").collect()}
    every = {(r[0], r[1]) for r in tables.sensor_files(spark, base).select("path", "line_no").collect()}
    assert not kept & bad
    assert kept | bad == every


def test_strict_scan_and_rejected_files_cover_every_file(spark, base):
    scanned = {r[0] for r in sensor_files.sensor_csv_strict_scan(spark, base).select("path").distinct().collect()}
    rejected = sensor_files.sensor_strict_rejected_files(spark, base).collect()
    lines = tables.sensor_files(spark, base)
    every = {r[0] for r in lines.select("path").distinct().collect()}
    # A file of only empty lines has neither a row nor a malformed line.
    blank_only = {
        r[0]
        for r in lines.groupBy("path").agg(F.max(F.regexp_replace("line", "\r$", "") != "").alias("any")).collect()
        if not r[1]
    }
    assert not scanned & {r["path"] for r in rejected}
    assert all(r["first_bad_line"] >= 1 and 1 <= r["bad_lines"] <= r["lines"] for r in rejected)
    assert scanned | {r["path"] for r in rejected} | blank_only == every


@pytest.mark.parametrize(
    "decode,rejects,table",
    [
        (sensor_topic.sensor_topic_decode, sensor_topic.sensor_topic_rejects, "sensor_topic"),
        (persons.person_topic_decode, persons.person_decode_rejects, "person_topic"),
    ],
)
def test_decoded_and_rejected_messages_partition_the_topic(spark, base, decode, rejects, table):
    kept = {(r[0], r[1]) for r in decode(spark, base).select("partition", "offset").collect()}
    dropped = rejects(spark, base).select("partition", "offset").collect()
    every = {(r[0], r[1]) for r in tables.read_table(spark, base, table).select("partition", "offset").distinct().collect()}
    assert len(dropped) == len({(r[0], r[1]) for r in dropped})
    assert not kept & {(r[0], r[1]) for r in dropped}
    assert kept | {(r[0], r[1]) for r in dropped} == every


def test_file_table_reads_back_the_accepted_readings(spark, base):
    back = sensor_files.sensor_file_table(spark, base)
    assert back.where(F.col("pt").isNull()).count() == 0
    readings = sensor_files.sensor_csv_decode(spark, base)
    accepted = readings.where(F.col("id").isNotNull() & (F.char_length("id") <= 20))
    assert _norm(back.select("id", "ts", "temperature").collect()) == _norm(accepted.select("id", "ts", "temp").collect())


def test_jdbc_rejects_and_merge_cover_the_stats(spark, base):
    stats = {r["id"] for r in sensor_files.sensor_stats_files(spark, base).collect()}
    rejected = {r["id"] for r in sensor_files.sensor_jdbc_rejects(spark, base).collect()}
    merged = {r["id"]: (r["cnt"], r["max_temp"]) for r in sensor_files.sensor_jdbc_upsert(spark, base).collect()}
    stored = {r["id"]: (r["cnt"], r["max_temp"]) for r in tables.sensor_stats_db(spark, base).collect()}
    accepted = stats - rejected
    assert not rejected & accepted
    assert set(merged) == set(stored) | accepted
    # Stored rows without an accepted stats row stay exactly as stored.
    for key in set(stored) - accepted:
        assert _norm([merged[key]]) == _norm([stored[key]])


def test_csv_roundtrip_gives_back_the_stats(spark, base):
    stats = sensor_files.sensor_stats_files(spark, base).where(F.col("id").isNotNull())
    assert _norm(sensor_files.sensor_csv_roundtrip(spark, base).collect()) == _norm(stats.collect())


def test_upsert_log_is_the_adds_of_the_retract_log(spark, base):
    adds = persons.person_stats_retract(spark, base).where("is_add").drop("is_add")
    assert _norm(persons.person_upsert_log(spark, base).collect()) == _norm(adds.collect())
    last = {r["user_id"]: r["cnt"] for r in persons.person_stats_final(spark, base).collect()}
    named = {r["user_id"]: r["ct"] for r in persons.person_name_counts(spark, base).collect()}
    assert named == last


def test_estimates_within_allowance(spark, base):
    row = words.approx_distinct_words(spark, base).first()
    exact = words.word_count_totals(spark, base).count()
    assert row["tokens"] == words.text_tokens(spark, base).count()
    assert abs(row["distinct_words"] - exact) <= 0.05 * exact
    events = persons.person_events(tables.person_topic(spark, base), with_time=True).where(F.col("user_id").isNotNull())
    exact_hours = {
        r["hour"]: (r["e"], r["u"])
        for r in events.groupBy(F.date_trunc("hour", "msg_time").alias("hour"))
        .agg(F.count("*").alias("e"), F.countDistinct("user_id").alias("u"))
        .collect()
    }
    for r in persons.approx_hourly_users(spark, base).collect():
        e, u = exact_hours[r["hour"]]
        assert r["events"] == e and abs(r["users_est"] - u) <= 0.05 * u


def test_heavy_hitters_bounds(spark, base):
    totals = {r["word"]: r["cnt"] for r in words.word_count_totals(spark, base).collect()}
    n = sum(totals.values())
    got = {r["word"]: r["cnt_est"] for r in words.word_heavy_hitters(spark, base).collect()}
    assert {w for w, c in totals.items() if c >= 0.001 * n} <= set(got)
    assert all(totals[w] >= 0.0005 * n and totals[w] <= c <= totals[w] + 0.0005 * n for w, c in got.items())


def test_uid_avro_value_example(spark):
    counts = spark.createDataFrame([("uid_1", 3)], "user_id string, ct bigint")
    row = persons.uid_avro_values(counts).first()
    assert row["key_hex"] == "0A7569645F31" and row["value_hex"] == "0A7569645F310206"
