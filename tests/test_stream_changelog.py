"""Changelogs of a topic stream: restarts, copies, exports in any order, frequent sensors."""

import tempfile

from pyspark.sql import functions as F

from keyflow.operators.changelog import retract_log
from keyflow.operators.scan import Agg, keyed_scan, shift_levels, totals_after
from keyflow.plans.sensor_files import SENSOR_AGGS, sensor_stats
from keyflow.plans.sensor_topic import TOPIC_ORDER, consumed_stats, topic_readings, topic_states
from keyflow.sources.topic import MESSAGE_SCHEMA, read_exported_stream
from keyflow.streaming import jobs


def _messages(spark):
    """Made-up readings: a frequent sensor, a NULL id, missing and NaN temperatures, and two messages exported twice."""
    ids, temps = ["hot", "a", "", "hot", "b"], ["1.0", "", "3.0", "NaN", "2.0", "0.5"]
    rows = [(None, f"{ids[i % 5]},{i},{temps[i % 6]}".encode(), "t", i % 2, 32_700 + i, None, 0) for i in range(90)]
    return spark.createDataFrame([*rows, rows[7], rows[31]], MESSAGE_SCHEMA)


def _norm(df):
    return sorted((tuple("NaN" if isinstance(x, float) and x != x else x for x in r) for r in df.collect()), key=repr)


def _run(spark, exports, job, sink):
    work = tempfile.mkdtemp(prefix="stream-")
    for export in exports:
        export.write.mode("append").parquet(f"{work}/source")
        job(read_exported_stream(spark, f"{work}/source", None), jobs.folder_sink(f"{work}/{sink}"), f"{work}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{work}/{sink}")


def test_stream_retract_equals_batch(spark):
    messages = _messages(spark)
    exports = [messages.where("partition = 0 AND offset < 32750"), messages.where("partition = 0 AND offset >= 32740"), messages.where("partition = 1")]
    log = _run(spark, exports, jobs.topic_retract_stream, "log")
    want = retract_log(topic_states(topic_readings(messages), messages), TOPIC_ORDER, ["id"], SENSOR_AGGS)
    assert _norm(log.select(want.columns)) == _norm(want)


def test_no_message_is_lost_or_counted_twice_in_any_order(spark):
    messages = _messages(spark)
    exports = [messages.where(F.pmod(F.xxhash64("offset"), F.lit(4)) >= k) for k in (3, 1, 2, 0)]
    records = _run(spark, exports, jobs.topic_to_topic_stream, "topic")
    held = consumed_stats(records.union(records.where("batch = 1")))
    stats = sensor_stats(topic_readings(messages))
    assert _norm(held.select("id", "cnt", "max_temp")) == _norm(stats)
    assert held.where("retractions <> adds - 1 OR adds <> cnt AND id IS NOT NULL").count() == 0


def test_a_frequent_key_goes_on_from_its_totals_in_several_tasks(spark):
    rows = spark.range(40_000).select(
        F.when(F.col("id") % 50 == 0, None).otherwise("hot").alias("k"), F.col("id").alias("o"),
        F.when(F.col("id") % 7 > 0, F.when(F.col("id") == 30_001, float("nan")).otherwise((F.col("id") * 37 % 1000).cast("double"))).alias("v"),
    )
    aggs = [Agg("cnt", "count", "k"), Agg("top", "max", "v")]
    levels = lambda: shift_levels([], F.col("o"), (12, 14))
    want = keyed_scan(rows, ["k"], ["o"], levels(), aggs)
    first = keyed_scan(rows.where("o < 17000"), ["k"], ["o"], levels(), aggs)
    rest = keyed_scan(rows.where("o >= 17000"), ["k"], ["o"], levels(), aggs, totals_after(first, ["k"], aggs))
    mark = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()
    assert mark(rest) == mark(want.where("o >= 17000")) and mark(first) == mark(want.where("o < 17000"))
    # As for tables too large to broadcast.
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        assert rest.where("k = 'hot'").select(F.spark_partition_id()).distinct().count() > 1
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
