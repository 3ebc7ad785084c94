"""Stream jobs: any source, repeating triggers, messages per batch, frequent words, state."""

import os
import tempfile
import time

from keyflow.plans.words import line_tokens, running_counts
from keyflow.sources.topic import read_exported_stream
from keyflow.streaming import jobs
from keyflow.streaming.keyed_table import KeyedTable


def _messages(spark, rows):
    return spark.createDataFrame(
        [(None, bytearray(value.encode()), "persons", 0, offset, None, 0) for offset, value in rows],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int",
    ).coalesce(1)


def _wait(query, done):
    deadline = time.time() + 60
    while not done() and time.time() < deadline:
        assert query.exception() is None
        time.sleep(0.2)
    assert done()


def test_running_job_publishes_one_message_per_changed_key_and_batch(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    source, published = f"{work}/source", []
    _messages(spark, [(0, "uid_1,a,10"), (1, "uid_1,b,11"), (2, "uid_2,a,12"), (3, "other,a,13")]).write.parquet(source)

    def publish(messages, batch_id):
        published.append(sorted((r["user_id"], r["value"]) for r in messages.collect()))

    query = jobs.uid_upsert_stream(read_exported_stream(spark, source), publish, f"{work}/ckpt", {"processingTime": "1 second"})
    try:
        _wait(query, lambda: len(published) >= 1)
        assert query.isActive
        _messages(spark, [(4, "uid_2,c,14")]).write.mode("append").parquet(source)
        _wait(query, lambda: any(len(p) for p in published[1:]))
    finally:
        query.stop()
    assert [p for p in published if p] == [[("uid_1", "uid_1,2"), ("uid_2", "uid_2,1")], [("uid_2", "uid_2,2")]]


def test_word_counts_go_on_from_earlier_batches(spark):
    lines = spark.createDataFrame([(i, "the the cat" if i % 5 else "the dog") for i in range(5000)], "seq bigint, line string")
    want = {(r["seq"], r["pos"]): (r["word"], r["cnt"]) for r in running_counts(line_tokens(lines), lines).collect()}
    table, got = KeyedTable(tempfile.mkdtemp(prefix="words-"), ["word"], "word string, cnt bigint"), {}
    for batch, part in enumerate([lines.where("seq < 3000"), lines.where("seq >= 3000")]):
        running = running_counts(line_tokens(part), part, table.read(spark, before=batch))
        got |= {(r["seq"], r["pos"]): (r["word"], r["cnt"]) for r in running.collect()}
        table.upsert(spark, running.groupBy("word").agg({"cnt": "max"}).withColumnRenamed("max(cnt)", "cnt"), batch)
    assert got == want
