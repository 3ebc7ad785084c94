"""Event-time results against plain definitions: name history, hourly windows, newest readings."""

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from keyflow.operators import runs
from keyflow.plans.persons import name_history, person_events
from keyflow.plans.sensor_files import hourly_windows, merge_windows, window_temperatures
from keyflow.plans.sensor_topic import latest_readings
from keyflow.sources.topic import MESSAGE_SCHEMA


@pytest.mark.parametrize("shift", [1, 16])
def test_name_history(spark, monkeypatch, shift):
    """One made-up user has most events; small chunks spread it over many windows."""
    monkeypatch.setattr(runs, "CHUNK_SHIFT", shift)
    draw = random.Random(5)
    events = [
        (p, o, draw.choice(["u", "u", "u", "U", "u ", None]), draw.choice(["Ann", "Ann", "ann", "Bo", None]), draw.choice([None, *range(-90, 90)]))
        for p in range(2) for o in range(200)
    ] + [(3, 0, "far", "x", -(2**62)), (3, 1, "far", "x", 2**62), (3, 2, "far", "y", 2**62 + 1)]
    newest = {}
    for p, o, user, name, ts in sorted(events, key=lambda e: e[:2]):
        if None not in (user, name, ts):
            newest[user, ts] = name
    want = set()
    for user in {u for u, _ in newest}:
        named = sorted((ts, name) for (u, ts), name in newest.items() if u == user)
        periods = [(name, [ts for ts, _ in run]) for name, run in itertools.groupby(named, key=lambda e: e[1])]
        for (name, times), after in zip(periods, [*periods[1:], None]):
            want.add((user, name, times[0], after and after[1][0], len(times)))
    got = name_history(spark.createDataFrame(events, "partition int, offset bigint, user_id string, user_name string, ts bigint")).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_hourly_windows_merge_in_any_split(spark):
    hour, nan = 3_600_000, float("nan")
    rows = [
        ("a", 0, 1.0), ("a", hour - 1, 4.0), ("a", -1, 2.5), ("a", -hour, None), ("a", -hour - 1, nan), ("a", -hour - 2, 7.0),
        ("b", hour, nan), ("b", hour, nan), ("B", hour, None), (None, 0, 1.0), ("a", None, 1.0), ("a", 5, 4.0), ("c", -(2**63), 1.0),
    ]
    readings = spark.createDataFrame(rows, "id string, ts bigint, temp double")
    want = {}
    for sensor, ts, temp in rows:
        if sensor and ts is not None:
            want.setdefault((sensor, ts // hour), []).append(temp)
    number = lambda x: "NaN" if x is not None and math.isnan(x) else x
    for key, temps in want.items():
        known = sorted((t for t in temps if t is not None), key=lambda t: (math.isnan(t), t))
        want[key] = (len(temps), *map(number, [known[0], known[-1], sum(known) / len(known)] if known else [None] * 3))
    parts = [readings.where(F.col("temp").isNull() | (F.col("temp") <= 2)), readings.where("temp > 2")]
    for windows in (hourly_windows(readings), merge_windows(hourly_windows(parts[0]).union(hourly_windows(parts[1])))):
        got = {(r[0], r[1]): (r[2], *map(number, r[3:])) for r in window_temperatures(windows).collect()}
        assert got == want


def test_latest_reading_does_not_depend_on_order(spark):
    rows = [("a", 5, 1.0, 0, 9), ("a", 5, None, 1, 2), ("a", 5, 3.0, 1, 1), ("a", 4, 9.0, 3, 3), ("b", None, 1.0, 0, 1), (None, 1, 1.0, 0, 2), ("B", -3, None, 0, 3)]
    schema = "id string, ts bigint, temp double, partition int, offset bigint"
    timed = lambda some: spark.createDataFrame(some, schema).withColumn("msg_time", F.timestamp_millis("offset"))
    for cut in range(1, len(rows)):
        halves = latest_readings(timed(rows[cut:])).union(latest_readings(timed(rows[:cut])))
        got = {tuple(r)[:5] for r in latest_readings(halves).collect()}
        assert got == {("a", 5, None, 1, 2), ("B", -3, None, 0, 3)}


def test_person_fields_keep_a_trailing_carriage_return(spark):
    """Made-up messages; sensor messages lose that character, person messages don't."""
    rows = [(None, value.encode(), "t", 0, i, None, 0) for i, value in enumerate(["u,Ann\r", "u,Ann,5\r", "#x\r", "\r"])]
    events = person_events(spark.createDataFrame(rows, MESSAGE_SCHEMA)).orderBy("offset").collect()
    assert [tuple(r)[2:] for r in events] == [("u", "Ann\r", None), ("u", "Ann", 5)]
