"""Streaming jobs: the file, topic and line-stream jobs as Structured Streaming.

Every job takes its source as a streaming DataFrame (a landing folder, a live
topic or an export of one), keeps its progress and state in ``checkpoint``, and
writes through a sink that a replayed batch cannot change: keyed tables and folders
written per batch id, messages with absolute values, or messages numbered per
key.  ``trigger`` holds the arguments of Spark's ``trigger``: by default a job
processes what has arrived and stops, and ``{"processingTime": "10 seconds"}``
keeps it running.  With the same checkpoint it resumes where it stopped.

Changelogs with a message per reading continue from each key's stored totals with
the scan of the batch jobs, which spreads a frequent key over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.functions import csv
from keyflow.functions.lines import retract_line, tuple_text
from keyflow.operators.changelog import retract_log
from keyflow.operators.decode import decode_lines, decode_messages, plain_columns
from keyflow.operators.rows import keep_rows
from keyflow.operators.scan import keyed_scan, totals_after
from keyflow.plans.persons import SESSION_GAP, person_events, person_stats, session_changes, uid_counts, uid_messages
from keyflow.plans.sensor_files import SENSOR_AGGS, hg_test_docs, hourly_windows, merge_windows, sensor_states, sensor_stats
from keyflow.plans.sensor_topic import (
    JUMP, READINGS_SCHEMA, TOPIC_ORDER, alert_changes, latest_readings, measured, retract_records, topic_levels,
)
from keyflow.plans.words import line_tokens, running_counts
from keyflow.sinks import jdbc
from keyflow.sinks.console import print_lines, topic_records, write_topic
from keyflow.sinks.files import processing_time
from keyflow.sinks.index import bulk_bodies, send_bulk
from keyflow.sources.landing import LandedFiles
from keyflow.sources.topic import KafkaTopic, read_topic_stream
from keyflow.streaming.history import ReadingHistory
from keyflow.streaming.keyed_table import KeyedTable, write_batch_folder
from keyflow.streaming.taken import TakenOffsets

SENSOR_STATS_SCHEMA = "id string, cnt bigint, max_temp double"
PERSON_STATS_SCHEMA = "user_id string, cnt bigint, max_ts bigint"
TEXT_LINES_SCHEMA = "seq bigint, received timestamp, line string"

# Where each sensor's changelog left off: readings, then the aggregates.
SENSOR_TOTALS_SCHEMA = "id string, key_rows bigint, cnt bigint, max_temp double"

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _run(stream: DataFrame, writer, checkpoint: str, trigger: dict | None, state_partitions: int | None = None) -> StreamingQuery:
    """Start the writer of ``stream`` with sized state and a scalable store.

    A stateful query fixes its number of state partitions and its state store
    when it first starts.  The partitions come from ``state_partitions``
    (default: twice the cluster's parallelism) rather than from whatever the
    session holds, and state goes to the RocksDB store (off the JVM heap,
    changelog commits) unless the session names another provider.  A restart
    keeps what the checkpoint recorded.  The query captures its settings when
    it starts, so the session settings are put back right after.
    """
    spark = stream.sparkSession
    settings = {"spark.sql.shuffle.partitions": str(state_partitions or 2 * spark.sparkContext.defaultParallelism)}
    provider = "spark.sql.streaming.stateStore.providerClass"
    if "HDFSBackedStateStoreProvider" in (spark.conf.get(provider, "") or "HDFSBackedStateStoreProvider"):
        settings[provider] = ROCKSDB
        settings["spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"] = "true"
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _last_per_key(adds: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """The last row per key of a batch's upsert rows, in arrival order."""
    pick = F.max_by(F.struct(*values), F.struct(*order))
    return adds.groupBy(*keys).agg(pick.alias("_v")).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


# --- Landed files ------------------------------------------------------------

def stats_to_table(
    lines: DataFrame, table: KeyedTable, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Continuous sensor stats; each batch upserts its changed keys into ``table``."""
    stats = sensor_stats(decode_lines(lines, csv.SENSOR_SCHEMA, ["path"]))
    writer = stats.writeStream.outputMode("update").foreachBatch(lambda b, i: table.upsert(b.sparkSession, b, i))
    return _run(lines, writer, checkpoint, trigger)


def stats_updates(
    lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, state_partitions: int | None = None
) -> StreamingQuery:
    """Update-mode output of the continuous sensor stats, batch by batch.

    Rows: batch, path (the newest file of the key in the batch; with one
    file per trigger, the batch's file), id, cnt, max_temp.  Every batch commits
    each of the ``state_partitions``, so small batches are quicker with few.
    """
    readings = decode_lines(lines, csv.SENSOR_SCHEMA, ["path"])
    stats = readings.groupBy("id").agg(
        F.count("id").alias("cnt"), F.max("temp").alias("max_temp"), F.max("path").alias("path")
    )

    def emit(batch: DataFrame, batch_id: int) -> None:
        write_batch_folder(
            batch.select(F.lit(batch_id).cast("bigint").alias("batch"), "path", "id", "cnt", "max_temp"), out, batch_id
        )

    return _run(lines, stats.writeStream.outputMode("update").foreachBatch(emit), checkpoint, trigger, state_partitions)


class JdbcBatchWriter:
    """Merges a batch of changed sensor stats into the SQL table, as absolute values.

    Rows breaking the sink's constraints go to ``rejects`` with their reason.
    Calling it twice with the same batch leaves the same table.
    """

    def __init__(self, table: KeyedTable, rejects: str):
        self.table = table
        self.rejects = rejects

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        accepted, rejected = jdbc.split_rejects(batch)
        write_batch_folder(rejected, self.rejects, batch_id)
        self.table.upsert(batch.sparkSession, jdbc.conform(accepted), batch_id)


def stats_to_jdbc(
    lines: DataFrame, writer: JdbcBatchWriter, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    stats = sensor_stats(decode_lines(lines, csv.SENSOR_SCHEMA, ["path"]))
    return _run(lines, stats.writeStream.outputMode("update").foreachBatch(writer), checkpoint, trigger)


def hourly_windows_stream(
    lines: DataFrame, table: KeyedTable, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Temperatures per sensor and hour of event time in ``table`` (WINDOWS_SCHEMA).

    Each batch's windows are merged with the stored ones, so a late reading
    corrects its window however old that is.
    """

    def emit(batch: DataFrame, batch_id: int) -> None:
        windows = hourly_windows(decode_lines(batch, csv.SENSOR_SCHEMA, ["path"]))
        table.upsert(batch.sparkSession, table.merged(windows, batch_id, merge_windows), batch_id)

    return _run(lines, lines.writeStream.foreachBatch(emit), checkpoint, trigger)


class IndexBatchWriter:
    """Feeds one computed batch of the retract log to both sinks of the index job.

    The retract lines go to the console and to ``log`` (per batch id); the
    last add per sensor becomes its document, upserted into the index by
    ``send``, which gets the body of each bulk request on an executor.
    """

    def __init__(self, log: str, send: Callable[[str], None], actions_per_request: int = 500):
        self.log = log
        self.send = send
        self.actions_per_request = actions_per_request

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            line = retract_line(
                "res", F.col("is_add"), [(F.col("id"), "string"), (F.col("cnt"), "bigint"), (F.col("max_temp"), "double")]
            )
            lines = batch.select("path", "line_no", "is_add", "id", "cnt", "max_temp", line.alias("line"))
            write_batch_folder(lines, self.log, batch_id)
            print_lines(lines)
            adds = batch.where("is_add")
            docs = hg_test_docs(_last_per_key(adds, ["id"], ["path", "line_no"], ["cnt", "max_temp"])).persist()
            send_bulk(bulk_bodies(docs, self.actions_per_request), self.send)
            docs.unpersist()
        finally:
            batch.unpersist()


def index_stream(
    files: LandedFiles, writer: IndexBatchWriter, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """The file-to-index job as a stream: retract log computed once, two sinks."""
    totals = KeyedTable(f"{checkpoint}/totals", ["id"], SENSOR_TOTALS_SCHEMA)

    def emit(names: DataFrame, batch_id: int) -> None:
        # The scan reads its rows several times; the files are read and decoded once.
        readings = decode_lines(files.lines(names), csv.SENSOR_SCHEMA).select("path", "line_no", "id", "temp").persist()
        before = totals.read(names.sparkSession, before=batch_id)
        states = sensor_states(readings, before=before).persist()
        try:
            writer(retract_log(states, ["path", "line_no"], ["id"], SENSOR_AGGS), batch_id)
            totals.upsert(names.sparkSession, totals_after(states, ["id"], SENSOR_AGGS), batch_id)
        finally:
            states.unpersist()
            readings.unpersist()

    return _run(files.names, files.names.writeStream.foreachBatch(emit), checkpoint, trigger)


# --- Topics ------------------------------------------------------------------

BatchSink = Callable[[DataFrame, int], None]


def topic_sink(topic: KafkaTopic) -> BatchSink:
    """Publishes the upsert messages of each batch to ``topic``."""
    return lambda messages, batch_id: write_topic(topic_records(messages, F.unhex("key_hex"), F.col("value")), topic)


def folder_sink(folder: str) -> BatchSink:
    """Keeps the messages of each batch under ``folder``, with the batch's number in column ``batch``."""
    return lambda messages, batch_id: write_batch_folder(messages, folder, batch_id)


def topic_retract_stream(
    messages: DataFrame, publish: BatchSink, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Sensor topic retract changelog: every reading that changes its sensor's state.

    ``publish`` gets the log of each batch (partition, offset, reading, is_add, id,
    cnt, max_temp).  ``reading`` numbers a sensor's readings in the order taken, so
    (id, reading, is_add) names a message however often it is delivered.
    """
    totals = KeyedTable(f"{checkpoint}/totals", ["id"], SENSOR_TOTALS_SCHEMA)
    taken = TakenOffsets(f"{checkpoint}/taken")

    def emit(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = taken.fresh(batch, batch_id).persist()
        readings = decode_messages(fresh, csv.SENSOR_SCHEMA, dedupe=False)
        before = totals.read(spark, before=batch_id)
        states = keyed_scan(readings, ["id"], TOPIC_ORDER, topic_levels(fresh), SENSOR_AGGS, before).persist()
        try:
            numbered = states.withColumn("reading", F.col("key_rows_prev") + 1)
            publish(retract_log(numbered, [*TOPIC_ORDER, "reading"], ["id"], SENSOR_AGGS), batch_id)
            totals.upsert(spark, totals_after(states, ["id"], SENSOR_AGGS), batch_id)
            taken.add(fresh, batch_id)
        finally:
            states.unpersist()
            fresh.unpersist()

    return _run(messages, messages.writeStream.foreachBatch(emit), checkpoint, trigger)


def topic_to_topic_stream(
    messages: DataFrame, publish: BatchSink, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """The topic job run live: sensor messages in, the retract changelog out as messages.

    ``publish`` gets each batch's records (key, value, headers) for the output
    topic, keyed by sensor.  The headers hold the message's origin and its
    number among the sensor's readings, by which a consumer recognises a
    message that it already has (``keyflow.plans.sensor_topic.consumed_stats``).
    """
    return topic_retract_stream(messages, lambda log, batch_id: publish(retract_records(log), batch_id), checkpoint, trigger)


def live_topic_job(
    spark: SparkSession, source: KafkaTopic, target: KafkaTopic, checkpoint: str, every: str = "10 seconds"
) -> StreamingQuery:
    """Start the topic job between two live topics; it runs until it is stopped."""
    publish = lambda records, batch_id: write_topic(records, target)
    return topic_to_topic_stream(read_topic_stream(spark, source), publish, checkpoint, {"processingTime": every})


def _counted_stream(
    messages: DataFrame, stats, combine, table: KeyedTable, publish: BatchSink | None, checkpoint: str, trigger: dict | None
) -> StreamingQuery:
    """Adds ``stats`` of each batch's new messages to ``table`` and publishes the changed rows."""
    taken = TakenOffsets(f"{checkpoint}/taken")

    def emit(batch: DataFrame, batch_id: int) -> None:
        fresh = taken.fresh(batch, batch_id).persist()
        changed = table.merged(stats(person_events(fresh, dedupe=False)), batch_id, combine).persist()
        try:
            if publish:
                publish(changed, batch_id)
            table.upsert(batch.sparkSession, changed, batch_id)
            taken.add(fresh, batch_id)
        finally:
            changed.unpersist()
            fresh.unpersist()

    return _run(messages, messages.writeStream.foreachBatch(emit), checkpoint, trigger)


def person_stats_stream(
    messages: DataFrame, table: KeyedTable, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Per-user stats; each batch upserts its changed users into ``table``."""
    combine = lambda rows: rows.groupBy("user_id").agg(F.sum("cnt").alias("cnt"), F.max("max_ts").alias("max_ts"))
    return _counted_stream(messages, person_stats, combine, table, None, checkpoint, trigger)


def uid_upsert_stream(
    messages: DataFrame, publish: BatchSink, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Per-user counts of uid_% events, one upsert message per changed user per batch.

    ``publish`` gets the messages (user_id, ct, key_hex, value) of each batch; a
    compacted topic keeps the last one of each key, so repeating a batch changes nothing.
    """
    table = KeyedTable(f"{checkpoint}/counts", ["user_id"], "user_id string, ct bigint")
    combine = lambda rows: rows.groupBy("user_id").agg(F.sum("ct").alias("ct"))
    send = lambda changed, batch_id: publish(uid_messages(changed), batch_id)
    return _counted_stream(messages, uid_counts, combine, table, send, checkpoint, trigger)


def latest_readings_stream(
    messages: DataFrame, table: KeyedTable, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keeps each sensor's newest reading by event time in ``table`` (LATEST_SCHEMA).

    The newest of stored and new readings does not depend on the order in which
    they arrive, and a copy of a message changes nothing.
    """

    def emit(batch: DataFrame, batch_id: int) -> None:
        readings = decode_messages(batch, csv.SENSOR_SCHEMA, with_time=True, dedupe=False)
        table.upsert(batch.sparkSession, table.merged(latest_readings(readings), batch_id, latest_readings), batch_id)

    return _run(messages, messages.writeStream.foreachBatch(emit), checkpoint, trigger)


def person_sessions_stream(
    messages: DataFrame, table: KeyedTable, checkpoint: str, trigger: dict | None = None, gap: int = SESSION_GAP
) -> StreamingQuery:
    """Keeps each user's sessions in ``table`` (SESSIONS_SCHEMA, keyed by user and start).

    Late events extend sessions or join them; a joined session leaves the table.
    """
    taken = TakenOffsets(f"{checkpoint}/taken")

    def emit(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = taken.fresh(batch, batch_id).persist()
        try:
            changes = session_changes(table.read(spark, before=batch_id), person_events(fresh, dedupe=False), gap)
            table.upsert(spark, changes, batch_id)
            taken.add(fresh, batch_id)
        finally:
            fresh.unpersist()

    return _run(messages, messages.writeStream.foreachBatch(emit), checkpoint, trigger)


def jump_alerts_stream(
    messages: DataFrame, alerts: KeyedTable, publish: BatchSink, checkpoint: str, trigger: dict | None = None, threshold: float = JUMP
) -> StreamingQuery:
    """Alerts for readings far from the sensor's previous one, corrected by late readings.

    ``alerts`` (ALERTS_SCHEMA, keyed by partition and offset) holds those that stand.
    ``publish`` gets each batch's changes (is_add and the alert's columns): an alert that no
    longer holds is retracted, and one with another previous reading is replaced.
    """
    taken = TakenOffsets(f"{checkpoint}/taken")
    readings = KeyedTable(f"{checkpoint}/readings", TOPIC_ORDER, READINGS_SCHEMA)

    def emit(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = taken.fresh(batch, batch_id).persist()
        new = measured(decode_messages(fresh, csv.SENSOR_SCHEMA, dedupe=False)).persist()
        changes = alert_changes(readings.read(spark, before=batch_id), new, alerts.read(spark, before=batch_id), threshold).persist()
        try:
            log = changes.select(*TOPIC_ORDER, F.explode(F.array(
                F.struct(F.lit(False).alias("is_add"), F.col("old").alias("alert")), F.struct(F.lit(True).alias("is_add"), F.col("new").alias("alert"))
            )).alias("change")).where("change.alert IS NOT NULL")
            publish(log.select(*TOPIC_ORDER, "change.is_add", "change.alert.*"), batch_id)
            alerts.upsert(spark, changes.select(*TOPIC_ORDER, F.coalesce("new", "old").alias("alert"), F.col("new").isNull().alias("is_delete")).select(*TOPIC_ORDER, "alert.*", "is_delete"), batch_id)
            readings.upsert(spark, new, batch_id)
            taken.add(fresh, batch_id)
        finally:
            for held in (changes, new, fresh):
                held.unpersist()

    return _run(messages, messages.writeStream.foreachBatch(emit), checkpoint, trigger)


# --- History of readings -------------------------------------------------------

def files_to_history(lines: DataFrame, history: ReadingHistory, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Adds the readings of newly landed files to ``history``."""
    emit = lambda batch, batch_id: history.add(decode_lines(batch, csv.SENSOR_SCHEMA, ["path"]), "files", batch_id)
    return _run(lines, lines.writeStream.foreachBatch(emit), checkpoint, trigger)


def topic_to_history(messages: DataFrame, history: ReadingHistory, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Adds the readings of new topic messages to ``history``, each message once."""
    taken = TakenOffsets(f"{checkpoint}/taken")

    def emit(batch: DataFrame, batch_id: int) -> None:
        fresh = taken.fresh(batch, batch_id).persist()
        try:
            history.add(decode_messages(fresh, csv.SENSOR_SCHEMA, dedupe=False), "topic", batch_id)
            taken.add(fresh, batch_id)
        finally:
            fresh.unpersist()

    return _run(messages, messages.writeStream.foreachBatch(emit), checkpoint, trigger)


# --- Line stream -------------------------------------------------------------

def read_lines_stream(spark: SparkSession, export: str, files_per_trigger: int | None = 1) -> DataFrame:
    reader = spark.readStream.schema(TEXT_LINES_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(export)


def line_landing_stream(lines: DataFrame, landing: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every line once to the landing table, per batch id."""
    writer = lines.writeStream.outputMode("append").foreachBatch(lambda b, i: write_batch_folder(b, landing, i))
    return _run(lines, writer, checkpoint, trigger)


def word_count_stream(
    lines: DataFrame, counts: KeyedTable, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Stream word count: per-token running counts, printed and kept per batch.

    ``counts`` holds each word's count after the last batch.  A batch continues
    from it with the scan of the batch job, which splits frequent words over tasks.
    """

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        running = running_counts(line_tokens(batch), batch, counts.read(batch.sparkSession, before=batch_id)).persist()
        try:
            write_batch_folder(running, out, batch_id)
            line = tuple_text([(F.col("word"), "string"), (F.col("cnt"), "bigint")])
            print_lines(running.select(line.alias("line")))
            counts.upsert(batch.sparkSession, running.groupBy("word").agg(F.max("cnt").alias("cnt")), batch_id)
        finally:
            running.unpersist()
            batch.unpersist()

    return _run(lines, lines.writeStream.outputMode("append").foreachBatch(emit), checkpoint, trigger)


# --- Processing-time job -------------------------------------------------------

class ProctimeBatchWriter:
    """Appends a batch's typed readings and sets its invalid lines aside.

    Valid lines become (path, line_no, id, temperature, timestamp, pt) with
    one processing time per batch; invalid lines go to ``quarantine`` with the
    first reason.  Both folders are written per batch id, so a replay changes
    nothing; the rows are printed.
    """

    def __init__(self, rows: str, quarantine: str):
        self.rows = rows
        self.quarantine = quarantine

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        from keyflow.plans.sensor_files import proctime_split

        judged = proctime_split(batch).persist()
        try:
            valid = keep_rows(judged, F.col("reason").isNull()).select(
                "path", "line_no", *plain_columns(F.col("_text")), processing_time().alias("pt")
            )
            write_batch_folder(valid, self.rows, batch_id)
            write_batch_folder(
                keep_rows(judged, F.col("reason").isNotNull()).select("path", "line_no", "line", "reason"),
                self.quarantine,
                batch_id,
            )
            print_lines(valid.select(F.concat_ws(",", *[F.col(c).cast("string") for c in valid.columns]).alias("line")))
        finally:
            judged.unpersist()


def proctime_stream(
    files: LandedFiles, writer: ProctimeBatchWriter, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Landed lines split on commas and stamped with processing time, append-only."""
    emit = lambda names, batch_id: writer(files.lines(names), batch_id)
    return _run(files.names, files.names.writeStream.foreachBatch(emit), checkpoint, trigger)
