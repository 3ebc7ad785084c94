"""Sessions, jump alerts, the history of readings and recalled files, against plain definitions."""

import math
import random
import tempfile

from keyflow.plans.persons import SESSIONS_SCHEMA, session_changes, sessions
from keyflow.plans.sensor_files import recall_messages
from keyflow.plans.sensor_topic import ALERTS_SCHEMA, READINGS_SCHEMA, alert_changes, jump_alerts
from keyflow.streaming.history import ReadingHistory
from keyflow.streaming.keyed_table import KeyedTable


def _sessions(events, gap):
    found = []
    for user, ts in sorted(e for e in events if None not in e):
        if found and found[-1][0] == user and ts - found[-1][2] <= gap:
            found[-1][2:] = [ts, found[-1][3] + 1]
        else:
            found.append([user, ts, ts, 1])
    return sorted(map(tuple, found))


def test_sessions_whatever_order_events_arrive_in(spark):
    """Made-up users, one with most events; a pause of exactly the gap doesn't split."""
    draw, schema = random.Random(3), "user_id string, ts bigint"
    events = [(draw.choice(["u", "u", "u", "U", "u ", None]), draw.choice([None, *range(-900, 900, 5)])) for _ in range(150)]
    events += [("far", -(2**63)), ("far", 2**63 - 1), ("edge", -10), ("edge", 0), ("edge", 10), ("edge", 21)]
    assert sorted(map(tuple, sessions(spark.createDataFrame(events, schema), 10).collect())) == _sessions(events, 10)
    draw.shuffle(events)
    table = KeyedTable(tempfile.mkdtemp(prefix="sessions-"), ["user_id", "session_start"], SESSIONS_SCHEMA, whole_every=2)
    for batch in range(3):
        new = spark.createDataFrame(events[batch::3], schema)
        for _ in range(2 if batch == 1 else 1):
            table.upsert(spark, session_changes(table.read(spark, before=batch), new, 10), batch)
    assert sorted(map(tuple, table.read(spark).collect())) == _sessions(events, 10)


def test_jump_alerts_are_corrected_by_late_readings(spark):
    draw, odd = random.Random(4), [None, float("nan"), float("inf")]
    rows = [(p, o, draw.choice(["a", "a", "a", "A", None]), draw.choice([None, *range(-40, 40)]), draw.choice([*odd, 0.0, 5.0, 10.0, 15.5, 30.0])) for p in range(2) for o in range(70)]
    last, want = {}, []
    for p, o, sensor, ts, temp in sorted((r for r in rows if None not in r and math.isfinite(r[4])), key=lambda r: (r[3], r[:2])):
        if sensor in last and abs(temp - last[sensor][1]) > 10:
            want.append((p, o, sensor, ts, temp, *last[sensor], temp - last[sensor][1]))
        last[sensor] = (ts, temp)
    assert sorted(map(tuple, jump_alerts(spark.createDataFrame(rows, READINGS_SCHEMA)).collect())) == sorted(want)

    whole = [r for r in rows if None not in r and math.isfinite(r[4])]
    draw.shuffle(whole)
    standing = {}
    for batch in range(3):
        alerts = spark.createDataFrame([(*k, *v) for k, v in standing.items()], ALERTS_SCHEMA)
        stored, new = [r for i, r in enumerate(whole) if i % 3 < batch], whole[batch::3]
        for p, o, old, now in alert_changes(spark.createDataFrame(stored, READINGS_SCHEMA), spark.createDataFrame(new, READINGS_SCHEMA), alerts).collect():
            assert standing.pop((p, o), None) == (old and tuple(old))
            if now:
                standing[p, o] = tuple(now)
    assert sorted((*k, *v) for k, v in standing.items()) == sorted(want)


def test_history_keeps_each_reading_once(spark):
    day, nan = 86_400_000, float("nan")
    history = ReadingHistory(tempfile.mkdtemp(prefix="history-") + "/table")
    assert history.read(spark).count() == 0
    add = lambda rows, *batch: history.add(spark.createDataFrame(rows, "id string, ts bigint, temp double"), *batch)
    first = [("a", 0, 0.0), ("a", 0, -0.0), ("a", -1, nan), ("a", day, 1.0), (None, 0, 1.0), ("a", None, 1.0), ("a", 0, None)]
    add(first, "files", 0)
    add(first, "files", 0)
    add([("a", day, 1.0), ("A", day, 1.0)], "files", 1)
    add([("a", -1, nan), ("a", day, 2.0)], "topic", 0)
    got = {tuple("NaN" if x != x else x for x in r) for r in history.read(spark).collect()}
    assert got == {(0, "a", 0, 0.0, 2, 0), (-1, "a", -1, "NaN", 1, 1), (1, "a", day, 1.0, 2, 0), (1, "A", day, 1.0, 1, 0), (1, "a", day, 2.0, 0, 1)}


def test_recalled_files_leave_the_stats(spark):
    rows = [("1", "a", 5.0), ("2", "a", 3.0), ("3", "a", None), ("1", "b", 1.0), ("2", "c", 1.0), ("1", None, 1.0), ("1", "d", 2.0), ("3", "d", None)]
    readings = spark.createDataFrame(rows, "path string, id string, temp double")
    recalled = spark.createDataFrame([("1",), ("1",), ("none",)], "path string")
    got = {tuple(r) for r in recall_messages(readings, recalled).collect()}
    assert got == {("a", False, 2, 3.0), ("b", True, None, None), ("d", False, 1, None)}
