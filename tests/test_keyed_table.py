"""Keyed table: upserts by key, replays change nothing, a batch writes only its rows."""

import tempfile

from keyflow.streaming.keyed_table import KeyedTable

SCHEMA = "id string, cnt bigint, max_temp double"


def test_upsert_and_replay(spark):
    table = KeyedTable(tempfile.mkdtemp(prefix="keyed-"), ["id"], SCHEMA)
    table.seed(spark.createDataFrame([("a", 1, 1.0), ("old", 9, None), (None, 0, 2.0)], SCHEMA))
    b0 = spark.createDataFrame([("a", 2, 3.0), ("b", 1, 1.5)], SCHEMA)
    b1 = spark.createDataFrame([("b", 2, 4.0), (None, 0, 5.0)], SCHEMA)
    table.upsert(spark, b0, 0)
    table.upsert(spark, b0, 0)
    table.upsert(spark, b1, 1)
    table.upsert(spark, b1, 1)
    got = {r["id"]: (r["cnt"], r["max_temp"]) for r in table.read(spark).collect()}
    assert got == {"a": (2, 3.0), "b": (2, 4.0), "old": (9, None), None: (0, 5.0)}
    assert spark.read.parquet(f"{table.folder}/batch=1").count() == 2
    assert {r["id"]: r["cnt"] for r in table.read(spark, before=1).collect()} == {"a": 2, "b": 1, "old": 9, None: 0}


def test_whole_batches_keep_the_rows_and_the_state_before_a_replayed_batch(spark):
    table = KeyedTable(tempfile.mkdtemp(prefix="keyed-"), ["id"], SCHEMA, whole_every=3)
    for batch in range(8):
        rows = spark.createDataFrame([("all", batch, None), (f"k{batch}", batch, 1.0)], SCHEMA)
        for _ in range(2):
            table.upsert(spark, rows, batch)
            got = {r["id"]: r["cnt"] for r in table.read(spark).collect()}
            assert got == {"all": batch} | {f"k{i}": i for i in range(batch + 1)}
            earlier = {r["id"]: r["cnt"] for r in table.read(spark, before=batch).collect()}
            assert earlier == ({"all": batch - 1} if batch else {}) | {f"k{i}": i for i in range(batch)}
    assert spark.read.parquet(f"{table.folder}/batch=6").count() == 8
    assert spark.read.parquet(f"{table.folder}/batch=7").count() == 2
