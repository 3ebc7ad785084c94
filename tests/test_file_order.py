"""Arrival order over many files: file numbering and runs of files as levels."""

import random

import keyflow.operators.scan as scan
from keyflow.plans.sensor_files import sensor_states, stats_per_file


def _rows(seed=3, files=23, per_file=40):
    rnd = random.Random(seed)
    rows = []
    for f in range(files):
        for line in range(1, per_file + 1):
            key = "hot" if rnd.random() < 0.4 else rnd.choice(["a", "b", None])
            temp = rnd.choice([None, float("nan"), round(rnd.uniform(-5, 5), 2)])
            rows.append((f"landing/f-{f:04d}.csv", line, key, temp))
    return rows


def _nan(x):
    return "NaN" if x is not None and x != x else x


def _max(a, b):
    """Largest non-NULL value, NaN above every number."""
    if a is None or b is None:
        return b if a is None else a
    if a != a or b != b:
        return float("nan")
    return max(a, b)


def _brute(rows):
    state, out = {}, {}
    for path, line, key, temp in sorted(rows, key=lambda r: (r[0], r[1])):
        cnt, mx = state.get(key, (0, None))
        state[key] = (cnt + (key is not None), _max(mx, temp))
        out[(path, line)] = (state[key][0], _nan(state[key][1]))
    return out, state


def test_numbered_files_match_the_fold(spark, monkeypatch):
    # A fan-out of 2 makes the job number its files and add a level of file runs.
    monkeypatch.setattr(scan, "FANOUT", 2)
    rows = _rows()
    df = spark.createDataFrame(rows, "path string, line_no bigint, id string, temp double")
    got = sensor_states(df).select("path", "line_no", "cnt", "max_temp").collect()
    expect, final = _brute(rows)
    assert len(got) == len(rows)
    for r in got:
        assert (r["cnt"], _nan(r["max_temp"])) == expect[(r["path"], r["line_no"])]
    last = {}
    for r in sorted(stats_per_file(df).collect(), key=lambda r: r["path"]):
        last[r["id"]] = (r["cnt"], _nan(r["max_temp"]))
    assert last == {k: (v[0], _nan(v[1])) for k, v in final.items()}
