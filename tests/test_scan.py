"""Keyed running aggregates against a brute-force fold, with a hot key."""

import math
import random
import re

from pyspark.sql import functions as F

from keyflow.operators.changelog import retract_log, upsert_log
from keyflow.operators.scan import Agg, keyed_scan, shift_levels

AGGS = [Agg("cnt", "count", "k"), Agg("mx", "max", "v")]


def _rows(seed=7, n=3000):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        r = rnd.random()
        # One hot key holds about a third of the rows; NULL keys are a key of their own.
        key = "hot" if r < 0.35 else (None if r < 0.40 else f"k{rnd.randint(0, 40)}")
        u = rnd.random()
        v = None if u < 0.1 else (float("nan") if u < 0.12 else round(rnd.uniform(-50, 50), 2))
        rows.append((rnd.randint(0, 3), i * 3 + 100, key, v))
    return rows


def _nmax(a, b):
    if a is None:
        return b
    if b is None:
        return a
    if math.isnan(a) or math.isnan(b):
        return float("nan")
    return max(a, b)


def _norm(x):
    return "NaN" if isinstance(x, float) and math.isnan(x) else x


def _brute(rows):
    state, out = {}, {}
    for p, o, k, v in sorted(rows, key=lambda r: (r[0], r[1])):
        old = state.get(k)
        new = ((old[0] if old else 0) + (1 if k is not None else 0), _nmax(old[1] if old else None, v))
        out[(p, o)] = (old, new)
        state[k] = new
    return out


def test_scan_matches_fold_across_levels(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "p int, o bigint, k string, v double")
    # Tiny chunks so that every level of the hierarchy carries state.
    levels = shift_levels([F.col("p")], F.col("o"), (4, 7, 10))
    got = keyed_scan(df, ["k"], ["p", "o"], levels, AGGS).collect()
    expect = _brute(rows)
    assert len(got) == len(rows)
    for r in got:
        old, new = expect[(r["p"], r["o"])]
        assert (r["cnt"], _norm(r["mx"])) == (new[0], _norm(new[1]))
        assert r["key_rows_prev"] == (0 if old is None else r["key_rows_prev"])
        if old is not None:
            assert (r["cnt_prev"], _norm(r["mx_prev"])) == (old[0], _norm(old[1]))


def test_retract_and_upsert_logs(spark):
    rows = _rows(seed=11, n=800)
    df = spark.createDataFrame(rows, "p int, o bigint, k string, v double")
    levels = shift_levels([F.col("p")], F.col("o"), (3, 6))
    states = keyed_scan(df, ["k"], ["p", "o"], levels, AGGS)
    log = retract_log(states, ["p", "o"], ["k"], AGGS).collect()
    ups = upsert_log(states, ["p", "o", "k"], AGGS).collect()
    expect = []
    for (p, o), (old, new) in _brute(rows).items():
        k = next(r[2] for r in rows if r[0] == p and r[1] == o)
        if old is None:
            expect.append((p, o, True, k, new[0], _norm(new[1])))
        elif (old[0], _norm(old[1])) != (new[0], _norm(new[1])):
            expect.append((p, o, False, k, old[0], _norm(old[1])))
            expect.append((p, o, True, k, new[0], _norm(new[1])))
    got = sorted(((r["p"], r["o"], r["is_add"], r["k"], r["cnt"], _norm(r["mx"])) for r in log), key=repr)
    assert got == sorted(expect, key=repr)
    assert sorted(((r["p"], r["o"]) for r in ups)) == sorted((e[0], e[1]) for e in expect if e[2])


SAMPLE = [
    ("s1", 1227781766612, 11.11), ("s1", 1227781766642, 15.61), ("s1", 1227781766612, 13.1),
    ("s2", 1227781766612, -18.89), ("s1", 1227781766612, 12.31), ("s1", 1227781766612, 18.11),
    ("s3", 1227781766612, 14.2), ("s1", 1227781766612, 18.1), ("s1", 1227781766632, 16.18),
    ("s1", 1227781766612, 14.91), ("s2", 1227781766692, 18.12), ("s1", 1227781766612, 17.9),
    ("s3", 1227781766612, 10.81), ("s1", 1227781766652, 10.14), ("s1", 1227781766162, 19.31),
]


def test_sensor_sample_changelog(spark):
    rows = [(i + 1, k, ts, t) for i, (k, ts, t) in enumerate(SAMPLE)]
    df = spark.createDataFrame(rows, "seq bigint, id string, ts bigint, temp double")
    aggs = [Agg("cnt", "count", "id"), Agg("max_temp", "max", "temp")]
    states = keyed_scan(df, ["id"], ["seq"], shift_levels([], F.col("seq"), (2, 4)), aggs)
    log = retract_log(states, ["seq"], ["id"], aggs).collect()
    assert len(log) == 27
    assert sum(1 for r in log if r["is_add"]) == 15
    first = sorted(log, key=lambda r: (r["seq"], r["is_add"]))[:3]
    assert [(r["is_add"], r["id"], r["cnt"], r["max_temp"]) for r in first] == [
        (True, "s1", 1, 11.11), (False, "s1", 1, 11.11), (True, "s1", 2, 15.61)
    ]
    last = {r["id"]: (r["cnt"], r["max_temp"]) for r in states.collect() if r["seq"] in (11, 13, 15)}
    assert last == {"s1": (11, 19.31), "s2": (2, 18.12), "s3": (2, 14.2)}


def test_levels_grow_with_the_data(spark):
    from keyflow.operators.scan import FANOUT, file_levels, numeric_levels

    assert len(numeric_levels([], F.col("seq"), span=60_000)) == 1
    assert len(numeric_levels([F.col("p")], F.col("o"), span=2**40, parts=64)) >= 3
    big = numeric_levels([], F.col("seq"), span=2**50, first_shift=10)
    # The top level holds at most FANOUT chunks of the whole range.
    top_shift = 10 + 10 * (len(big) - 1)
    assert (2**50 >> top_shift) + 1 <= FANOUT
    assert len(file_levels(F.col("fid"), F.col("line_no"), n_files=72)) == 1
    assert len(file_levels(F.col("fid"), F.col("line_no"), n_files=600_000_000)) >= 3


def test_rows_are_dealt_with_their_key_only_once(spark):
    rows = spark.createDataFrame([("a", 1, 2.0), (None, 2, 3.0), ("a", 3, 1.0)], "id string, n bigint, temp double")
    aggs = [Agg("cnt", "count", "id"), Agg("top", "max", "temp")]
    states = keyed_scan(rows, ["id"], ["n"], [[F.shiftright("n", 12)]], aggs)
    found = sorted((r["n"], r["id"], r["cnt"], r["top"]) for r in states.collect())
    assert found == [(1, "a", 1, 2.0), (2, None, 0, 3.0), (3, "a", 2, 2.0)]
    plan = states._jdf.queryExecution().optimizedPlan().toString().splitlines()
    dealt = [below for line, below in zip(plan, plan[1:]) if "Window [" in line and "Project [" in below]
    assert dealt and not any(re.search(r"[\[ ]id#\d+[,\]]", line) for line in dealt)


def _chunks(rows, levels):
    return rows.select(*[c.alias(f"c{i}") for i, c in enumerate(levels[0])]).distinct().count()


def test_readings_share_chunks_of_time(spark):
    """Also beside a wrong time far away."""
    from keyflow.plans.sensor_topic import time_levels

    rows = spark.range(2000).selectExpr("IF(id = 0, 1L << 60, id * 1000) AS ts", "0 AS partition", "id AS offset")
    assert 16 <= _chunks(rows, time_levels(rows)) <= 40


def test_chunks_grow_with_the_topic(spark):
    from keyflow.plans.sensor_topic import topic_levels

    rows = spark.range(1 << 18).selectExpr("0 AS partition", "id AS offset")
    assert _chunks(rows, topic_levels(rows)) <= 32


def test_chunks_grow_with_the_lines_of_words(spark, monkeypatch):
    from keyflow.plans import words

    used, scan = [], words.keyed_scan
    monkeypatch.setattr(words, "keyed_scan", lambda rows, keys, order, levels, *rest: used.append(levels) or scan(rows, keys, order, levels, *rest))
    rows = spark.range(1 << 16).selectExpr("id AS seq", "0 AS pos", "'made up' AS word")
    words.running_counts(rows, rows)
    assert _chunks(rows, used[0]) <= 32
