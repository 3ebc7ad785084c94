"""SQL-table sink: constraint rejects, conforming and the merged table."""

import math

from keyflow.sinks import jdbc

SCHEMA = "id string, cnt bigint, max_temp double"


def test_rejects_conform_and_merge(spark):
    stats = spark.createDataFrame(
        [
            ("a", 3, 2.675),
            ("b", 1, -2.675),
            ("c", 2, float("nan")),
            ("d", 4, float("inf")),
            (None, 0, 1.0),
            ("x" * 21, 1, 1.0),
            ("é" * 20, 1, None),
        ],
        SCHEMA,
    )
    accepted, rejected = jdbc.split_rejects(stats)
    assert sorted((r["id"] is None, r["reason"]) for r in rejected.collect()) == [(False, "id_too_long"), (True, "null_id")]
    rows = {r["id"]: r["max_temp"] for r in jdbc.conform(accepted).collect()}
    assert rows["a"] == 2.68 and rows["b"] == -2.68 and math.isnan(rows["c"]) and rows["d"] == math.inf
    assert rows["é" * 20] is None
    stored = spark.createDataFrame([("a", 9, 9.0), ("old", 5, None)], SCHEMA)
    merged = {r["id"]: (r["cnt"], r["max_temp"]) for r in jdbc.merged_table(stored, jdbc.conform(accepted)).collect()}
    assert merged["a"] == (3, 2.68) and merged["old"] == (5, None) and len(merged) == 6
