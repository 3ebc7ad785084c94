"""End-to-end batch jobs: sources to every sink of a job, each result computed once.

Each job takes its transports as arguments (a callable that receives a
DataFrame), so the same job writes to a live database or topic in production
and to a folder in a test.  ``jdbc_merge`` and ``topic_publisher`` build the
live transports.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.encode import avro_string_hex, csv_value, value_text
from keyflow.functions.lines import retract_line
from keyflow.operators.changelog import retract_log
from keyflow.plans import persons, sensor_files, sensor_topic
from keyflow.sinks import jdbc
from keyflow.sinks.console import print_lines, topic_records, write_topic
from keyflow.sources import tables
from keyflow.sources.topic import KafkaTopic

Sink = Callable[[DataFrame], None]


def jdbc_merge(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> Sink:
    """A sink that upserts rows (id, cnt, max_temp) into a SQL table by id."""
    return lambda rows: jdbc.write_upsert(spark, rows, url, table, properties)


def topic_publisher(topic: KafkaTopic) -> Sink:
    """A sink that publishes rows (key, value[, headers]) to a topic."""
    return lambda records: write_topic(records, topic)


def run_sensor_jdbc_job(spark: SparkSession, base_dir: str, merge: Sink, rejects: str) -> DataFrame:
    """Per-sensor stats from landed files, aggregated in SQL over a named table.

    Rows breaking the sink's declared constraints are written to ``rejects``
    (a new parquet folder, with the reason); the rest, conformed to the sink's types, go to
    ``merge`` as absolute values.  The stats are computed once for both.
    Returns the rows merged, still persisted; call ``unpersist()`` when done.
    """
    view = "sensor_readings_jdbc_job"
    sensor_files.sensor_csv_decode(spark, base_dir).createOrReplaceTempView(view)
    stats = spark.sql(sensor_files.SENSOR_STATS_SQL.format(view=view)).persist()
    try:
        accepted, rejected = jdbc.split_rejects(stats)
        rejected.write.parquet(rejects)
        rows = jdbc.conform(accepted).persist()
        merge(rows)
        return rows
    finally:
        stats.unpersist()


def run_sensor_topic_job(spark: SparkSession, base_dir: str, publish: Sink) -> DataFrame:
    """Sensor stats over the topic as a retract log: printed, and published.

    Each message is keyed by the sensor id, carries the CSV value with the add
    flag first, and has the causing partition and offset in its headers so a
    consumer can drop repeats.  Returns the published messages, still
    persisted; call ``unpersist()`` when done.
    """
    messages = tables.sensor_topic(spark, base_dir)
    log = retract_log(
        sensor_topic.topic_states(sensor_topic.topic_readings(messages), messages),
        sensor_topic.TOPIC_ORDER,
        ["id"],
        sensor_files.SENSOR_AGGS,
    ).persist()
    print_lines(sensor_topic.retract_print_lines(log))
    out = sensor_topic.retract_messages(log).persist()
    publish(
        topic_records(
            out,
            F.col("key"),
            F.col("value"),
            {"partition": F.col("partition").cast("string"), "offset": F.col("offset").cast("string")},
        )
    )
    log.unpersist()
    return out


def run_uid_upsert_job(spark: SparkSession, base_dir: str, publish: Sink) -> DataFrame:
    """Events of users matching LIKE 'uid_%': an upsert message per change, and the retract log printed.

    The per-event running counts are computed once: every add is an upsert
    message (Avro key, CSV value ``user_id,ct``, absolute count), and adds and
    retractions print with label ``agg``.  A compacted topic keeps the last
    message per key.  Returns the published messages, still persisted; call
    ``unpersist()`` when done.
    """
    log = persons.uid_counts_retract(spark, base_dir).persist()
    line = retract_line("agg", F.col("is_add"), [(F.col("user_id"), "string"), (F.col("ct"), "bigint")])
    print_lines(log.select(line.alias("line")))
    out = log.where("is_add").select(
        "partition",
        "offset",
        "user_id",
        "ct",
        avro_string_hex(F.col("user_id")).alias("key_hex"),
        csv_value(F.col("user_id"), value_text(F.col("ct"), "bigint")).alias("value"),
    ).persist()
    publish(topic_records(out, F.unhex("key_hex"), F.col("value")))
    log.unpersist()
    return out


def run_person_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user stats over the person topic: the retract log printed with label t1.

    The log is computed once; its lines go to the console and the last add per user is the table a consumer holds,
    returned still persisted (call ``unpersist()`` when done).
    """
    log = persons.person_stats_retract(spark, base_dir).persist()
    line = retract_line(
        "t1", F.col("is_add"), [(F.col("user_id"), "string"), (F.col("cnt"), "bigint"), (F.col("max_ts"), "bigint")]
    )
    print_lines(log.select(line.alias("line")))
    last = (
        log.where("is_add")
        .groupBy("user_id")
        .agg(F.max_by(F.struct("cnt", "max_ts"), F.struct("partition", "offset")).alias("_s"))
        .select("user_id", "_s.cnt", "_s.max_ts")
        .persist()
    )
    last.count()
    log.unpersist()
    return last
