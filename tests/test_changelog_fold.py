"""Folding a retract log back into a table, with repeated deliveries."""

from pyspark.sql import functions as F

from keyflow.operators.changelog import fold_retract, retract_log
from keyflow.operators.scan import Agg, keyed_scan, shift_levels


def test_fold_equals_final_state(spark):
    rows = [(0, i, k, float(v)) for i, (k, v) in enumerate([("a", 1), ("b", 5), ("a", 3), (None, 2), ("a", 2), ("b", 9), ("c", 1)])]
    df = spark.createDataFrame(rows, "p int, o bigint, id string, temp double")
    aggs = [Agg("cnt", "count", "id"), Agg("max_temp", "max", "temp")]
    states = keyed_scan(df, ["id"], ["p", "o"], shift_levels([F.col("p")], F.col("o"), (1, 2)), aggs)
    log = retract_log(states, ["p", "o"], ["id"], aggs)
    # Deliver every message of offset 2 twice, as an at-least-once sink may.
    doubled = log.unionByName(log.where(F.col("o") == 2))
    folded = {r["id"]: (r["cnt"], r["max_temp"]) for r in fold_retract(doubled, ["id"], ["p", "o"], ["cnt", "max_temp"]).collect()}
    assert folded == {"a": (3, 3.0), "b": (2, 9.0), None: (0, 2.0), "c": (1, 1.0)}


def test_fold_removes_retracted_row(spark):
    msgs = spark.createDataFrame(
        [(0, 1, True, "a", 1, 1.0), (0, 2, False, "a", 1, 1.0), (0, 3, True, "b", 1, 2.0)],
        "p int, o bigint, is_add boolean, id string, cnt bigint, max_temp double",
    )
    folded = {r["id"] for r in fold_retract(msgs, ["id"], ["p", "o"], ["cnt", "max_temp"]).collect()}
    assert folded == {"b"}


def test_fold_edge_cases(spark):
    msgs = spark.createDataFrame(
        [
            # a: retraction of another state leaves the add in place.
            (0, 1, True, "a", 1, 1.0), (0, 2, False, "a", 9, 9.0),
            # b: the add is retracted twice (a repeat at another position).
            (0, 3, True, "b", 1, 2.0), (0, 4, False, "b", 1, 2.0), (0, 5, False, "b", 1, 2.0),
            # c: retracted, then the same state added again.
            (0, 6, True, "c", 1, 3.0), (0, 7, False, "c", 1, 3.0), (0, 8, True, "c", 1, 3.0),
            # NULL key and NULL value are ordinary.
            (0, 9, True, None, 0, None),
        ],
        "p int, o bigint, is_add boolean, id string, cnt bigint, max_temp double",
    )
    folded = {r["id"]: (r["cnt"], r["max_temp"]) for r in fold_retract(msgs, ["id"], ["p", "o"], ["cnt", "max_temp"]).collect()}
    assert folded == {"a": (1, 1.0), "c": (1, 3.0), None: (0, None)}
