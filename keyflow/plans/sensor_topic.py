"""Jobs over the sensor topic: decode, stats, changelogs and consumption checks.

Messages are processed in order of partition, then offset; exported copies
of one offset count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions import csv
from keyflow.functions.encode import csv_value, value_text
from keyflow.functions.lines import retract_line
from keyflow.operators.changelog import fold_retract, retract_log, upsert_log
from keyflow.operators.decode import decode_messages, message_rejects
from keyflow.operators.rows import keep_rows
from keyflow.operators.scan import CHUNK_BITS, Agg, chunk_bits, keyed_scan, numeric_levels
from keyflow.plans.sensor_files import SENSOR_AGGS, sensor_csv_decode, sensor_stats
from keyflow.session import checkpoint_root
from keyflow.sinks.console import topic_records
from keyflow.sources import tables

TOPIC_ORDER = ["partition", "offset"]


def topic_levels(messages: DataFrame):
    """Chunk levels of (partition, offset) order, sized from the raw messages."""
    ranges = messages.groupBy("partition").agg((F.max("offset") - F.min("offset")).alias("span"), F.count("*").alias("n"))
    parts, span, n = ranges.agg(F.count("*"), F.max("span"), F.sum("n")).first()
    return numeric_levels([F.col("partition")], F.col("offset"), span or 0, parts or 1, first_shift=chunk_bits(n or 0))


def topic_readings(messages: DataFrame) -> DataFrame:
    """Messages to readings (partition, offset, id, ts, temp, msg_time)."""
    return decode_messages(messages, csv.SENSOR_SCHEMA, comments=False, with_time=True)


def sensor_topic_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct sensor message decoded leniently into a typed reading."""
    return topic_readings(tables.sensor_topic(spark, base_dir))


def sensor_stats_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-sensor count and maximum temperature over the whole topic."""
    return sensor_stats(sensor_topic_decode(spark, base_dir))


def topic_states(readings: DataFrame, messages: DataFrame) -> DataFrame:
    return keyed_scan(readings, ["id"], TOPIC_ORDER, topic_levels(messages), SENSOR_AGGS)


def sensor_topic_retract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retract changelog of sensor stats over the topic, from the earliest offset."""
    messages = tables.sensor_topic(spark, base_dir)
    return retract_log(topic_states(topic_readings(messages), messages), TOPIC_ORDER, ["id"], SENSOR_AGGS)


def sensor_topic_upsert_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-record upsert log: the new state of each reading that changes its sensor."""
    messages = tables.sensor_topic(spark, base_dir)
    return upsert_log(topic_states(topic_readings(messages), messages), TOPIC_ORDER + ["id"], SENSOR_AGGS)


def retract_value() -> F.Column:
    """A retract log row as a CSV value, add flag first."""
    return csv_value(
        value_text(F.col("is_add"), "boolean"),
        F.col("id"),
        value_text(F.col("cnt"), "bigint"),
        value_text(F.col("max_temp"), "double"),
    )


def retract_messages(log: DataFrame) -> DataFrame:
    """Retract log rows as topic messages: key (the id) and CSV value."""
    return log.select("partition", "offset", "is_add", F.col("id").alias("key"), retract_value().alias("value"))


def retract_records(log: DataFrame) -> DataFrame:
    """The messages of a log with ``reading`` as a topic writer takes them, origin and number in the headers."""
    headers = {name: F.col(name).cast("string") for name in [*TOPIC_ORDER, "reading"]}
    return topic_records(log, F.col("id"), retract_value(), headers)


def consumed_stats(records: DataFrame) -> DataFrame:
    """What a consumer of the retract topic holds: (id, cnt, max_temp, adds, retractions).

    A message is known by its sensor, its number among the sensor's readings and its
    add flag, so repeated deliveries count once, in whatever order they come.
    """
    number = F.filter("headers", lambda h: h["key"] == "reading")[0]["value"].cast("string").cast("bigint")
    fields = csv.lenient_columns(F.col("value").cast("string"), RETRACT_VALUE_SCHEMA)
    messages = records.select(F.col("key").cast("string").alias("_key"), number.alias("_reading"), *fields).drop("id")
    once = messages.dropDuplicates(["_key", "_reading", "is_add"])
    is_add = F.col("is_add") == "true"
    return once.groupBy(F.col("_key").alias("id")).agg(
        F.max(F.when(is_add, F.struct("_reading", "cnt", "max_temp"))).alias("last"),
        F.count_if(is_add).alias("adds"), F.count_if(~is_add).alias("retractions"),
    ).select("id", "last.cnt", "last.max_temp", "adds", "retractions")


LATEST_SCHEMA = "id string, ts bigint, temp double, partition int, offset bigint, msg_time timestamp"


def latest_readings(readings: DataFrame) -> DataFrame:
    """Each sensor's reading with the largest ts, then partition, then offset (LATEST_SCHEMA)."""
    timed = keep_rows(readings, F.col("id").isNotNull() & F.col("ts").isNotNull())
    newest = F.max(F.struct("ts", "partition", "offset", "temp", "msg_time")).alias("newest")
    return timed.groupBy("id").agg(newest).select("id", *[f"newest.{c}" for c in ("ts", "temp", "partition", "offset", "msg_time")])


def sensor_retract_topic_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages the retract changelog writes to its output topic."""
    return retract_messages(sensor_topic_retract(spark, base_dir))


RETRACT_VALUE_SCHEMA = (
    csv.FieldSpec("is_add", "string"),
    csv.FieldSpec("id", "string"),
    csv.FieldSpec("cnt", "long"),
    csv.FieldSpec("max_temp", "double"),
)


def fold_retract_messages(messages: DataFrame) -> DataFrame:
    """Fold retract-topic messages (partition, offset, is_add, key, value) to a table."""
    parsed = messages.select(
        "partition", "offset", "is_add", *csv.lenient_columns(F.col("value"), RETRACT_VALUE_SCHEMA)[1:]
    )
    return fold_retract(parsed, ["id"], TOPIC_ORDER, ["cnt", "max_temp"])


def sensor_topic_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sensor messages that lenient decoding drops, with the reason."""
    return message_rejects(tables.sensor_topic(spark, base_dir), 3, comments=False)


def topic_progress(messages: DataFrame) -> DataFrame:
    """Per (topic, partition): offsets read, how many, copies, gaps, NULL values, times.

    Offsets are first reduced to one row each (partial aggregation keeps the
    shuffle small), then summarised per partition.
    """
    per_offset = messages.groupBy("topic", "partition", "offset").agg(
        F.count("*").alias("_rows"),
        F.max(F.col("value").isNull().cast("int")).alias("_null"),
        F.min("timestamp").alias("_t0"),
        F.max("timestamp").alias("_t1"),
    )
    return per_offset.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count("*").alias("messages"),
        (F.sum("_rows") - F.count("*")).alias("copies"),
        (F.max("offset") - F.min("offset") + 1 - F.count("*")).alias("missing"),
        F.sum("_null").cast("bigint").alias("null_values"),
        F.min("_t0").alias("first_time"),
        F.max("_t1").alias("last_time"),
    )


def sensor_topic_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-partition consumption record of the sensor topic."""
    return topic_progress(tables.sensor_topic(spark, base_dir))


# --- Sudden changes --------------------------------------------------------------

READINGS_SCHEMA = "partition int, offset bigint, id string, ts bigint, temp double"
ALERTS_SCHEMA = f"{READINGS_SCHEMA}, prev_ts bigint, prev_temp double, jump double"
JUMP = 10.0  # degrees


def measured(readings: DataFrame) -> DataFrame:
    """Readings with an id, a time and a finite temperature (READINGS_SCHEMA)."""
    known = F.col("id").isNotNull() & F.col("ts").isNotNull() & (F.abs("temp") < float("inf"))
    return keep_rows(readings, known).select("partition", "offset", "id", "ts", "temp")


def time_levels(rows: DataFrame):
    """Chunk levels of (ts, partition, offset) order, sized from the readings themselves."""
    low, high = rows.agg(F.min("ts"), F.max("ts")).first()
    # A few wrong times far away must not put all others into one chunk.
    usual = rows.approxQuantile("ts", [0.05, 0.95], 0.01) or [0, 0]
    shift = max((int(usual[1] - usual[0]) >> 4).bit_length() - 1, 0)
    levels = numeric_levels([], F.col("ts"), 0 if low is None else high - low, first_shift=shift)
    fullest = rows.groupBy(levels[0][0].alias("chunk")).count().agg(F.max("count")).first()[0] or 0
    if fullest >> CHUNK_BITS[1]:
        # Readings of one time are split by their offsets, however many there are.
        levels = [[F.col("ts"), F.col("partition"), F.shiftright("offset", 12)], *levels]
    return levels


def with_previous(readings: DataFrame) -> DataFrame:
    """Adds ``prev_ts``, ``prev_temp`` and ``jump``, the change since the sensor's previous reading.

    Readings are in order of time, then partition, then offset.
    """
    checkpoint_root(readings.sparkSession)
    rows = readings.withColumn("_seen", F.struct("ts", "partition", "offset", "temp")).checkpoint()
    states = keyed_scan(rows, ["id"], ["ts", "partition", "offset"], time_levels(rows), [Agg("last", "max", "_seen")])
    before = F.col("last_prev.temp")
    return states.select(*readings.columns, F.col("last_prev.ts").alias("prev_ts"), before.alias("prev_temp"), (F.col("temp") - before).alias("jump"))


def jump_alerts(readings: DataFrame, threshold: float = JUMP) -> DataFrame:
    """Readings more than ``threshold`` degrees away from the sensor's previous one (ALERTS_SCHEMA)."""
    return with_previous(measured(readings)).where(F.abs("jump") > threshold)


def near_readings(stored: DataFrame, new: DataFrame) -> DataFrame:
    """The ``new`` readings and all ``stored`` ones between and next to them, per sensor.

    ``settled`` marks the reading before the first new one: its own previous
    reading is not among the rows and has not changed.
    """
    seen = F.struct("ts", "partition", "offset", "temp")
    spans = new.groupBy("id").agg(F.min(seen).alias("_low"), F.max(seen).alias("_high"))
    placed = stored.select("*", seen.alias("_seen")).join(spans, "id")
    between = placed.where("_seen BETWEEN _low AND _high").select(*new.columns, F.lit(False).alias("settled"))
    beside = placed.groupBy("id").agg(
        F.max(F.when(F.col("_seen") < F.col("_low"), F.col("_seen"))).alias("before"),
        F.min(F.when(F.col("_seen") > F.col("_high"), F.col("_seen"))).alias("after"),
    )
    edges = [
        beside.where(F.col(side).isNotNull()).select("id", f"{side}.*", F.lit(side == "before").alias("settled"))
        for side in ("before", "after")
    ]
    return new.withColumn("settled", F.lit(False)).unionByName(between).unionByName(edges[0]).unionByName(edges[1])


def alert_changes(stored: DataFrame, new: DataFrame, alerts: DataFrame, threshold: float = JUMP) -> DataFrame:
    """What ``new`` readings change in the standing ``alerts``: (partition, offset, old, new).

    ``old`` and ``new`` are the alert of a reading before and after, NULL where there is none.
    """
    judged = with_previous(near_readings(stored, new)).where("NOT settled")
    values = ["id", "ts", "temp", "prev_ts", "prev_temp", "jump"]
    now = judged.select("partition", "offset", F.when(F.abs("jump") > threshold, F.struct(*values)).alias("new"))
    standing = alerts.select("partition", "offset", F.struct(*values).alias("old"))
    return now.join(standing, ["partition", "offset"], "left").where("NOT (old <=> new)").select("partition", "offset", "old", "new")


def sensor_stats_all_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-sensor stats over landed files and the topic together, with per-source counts."""
    files = sensor_csv_decode(spark, base_dir).select("id", "temp", F.lit(1).alias("_src"))
    topic = sensor_topic_decode(spark, base_dir).select("id", "temp", F.lit(2).alias("_src"))
    both = files.unionByName(topic)
    return both.groupBy("id").agg(
        F.count("id").alias("cnt"),
        F.max("temp").alias("max_temp"),
        F.count(F.when(F.col("_src") == 1, F.col("id"))).alias("file_cnt"),
        F.count(F.when(F.col("_src") == 2, F.col("id"))).alias("topic_cnt"),
    )


def retract_print_lines(log: DataFrame, label: str = "res") -> DataFrame:
    line = retract_line(label, F.col("is_add"), [(F.col("id"), "string"), (F.col("cnt"), "bigint"), (F.col("max_temp"), "double")])
    return log.select("partition", "offset", "is_add", line.alias("line"))


# Reference SQL (DuckDB) of the per-partition consumption record.
TOPIC_PROGRESS_SQL = """
WITH per_offset AS (
  SELECT topic, "partition", "offset", count(*) AS n,
         max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS nul,
         min("timestamp") AS t0, max("timestamp") AS t1
  FROM sensor_topic GROUP BY topic, "partition", "offset"
)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       count(*) AS messages, sum(n) - count(*) AS copies,
       max("offset") - min("offset") + 1 - count(*) AS missing,
       sum(nul) AS null_values, min(t0) AS first_time, max(t1) AS last_time
FROM per_offset GROUP BY topic, "partition"
"""
