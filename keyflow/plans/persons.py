"""Jobs over the person topic: per-user stats, uid counts and their changelogs.

Person events are CSV messages ``user_id,user_name,ts``; messages starting
with ``#`` are comments and are skipped.  User ids are compared verbatim.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions import csv
from keyflow.functions.encode import avro_long_hex, avro_string_hex, csv_value, value_text
from keyflow.functions.lines import retract_line
from keyflow.operators.changelog import retract_log, upsert_log
from keyflow.operators.decode import decode_messages, message_rejects
from keyflow.operators.rows import keep_rows
from keyflow.operators.runs import value_runs
from keyflow.operators.scan import Agg, keyed_scan, numeric_levels
from keyflow.plans.sensor_topic import TOPIC_ORDER, topic_levels
from keyflow.session import checkpoint_root
from keyflow.sources import tables

PERSON_AGGS = [Agg("cnt", "count", "user_name"), Agg("max_ts", "max", "ts")]
UID_AGGS = [Agg("ct", "count", "user_id")]
UID_PATTERN = "uid_%"

# The SQL variant of the person job: named events per user.
PERSON_NAME_COUNTS_SQL = "SELECT user_id, count(user_name) AS ct FROM {view} GROUP BY user_id"


def person_events(messages: DataFrame, with_time: bool = False, dedupe: bool = True) -> DataFrame:
    """Messages to events (partition, offset, user_id, user_name, ts), comments skipped, fields verbatim."""
    return decode_messages(messages, csv.PERSON_SCHEMA, comments=True, with_time=with_time, dedupe=dedupe, verbatim=True)


def person_topic_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct person message, comments skipped, decoded leniently."""
    return person_events(tables.person_topic(spark, base_dir))


def person_decode_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Person messages that comment skipping and lenient decoding drop, with the reason."""
    return message_rejects(tables.person_topic(spark, base_dir), 3, comments=True, verbatim=True)


def person_stats(events: DataFrame) -> DataFrame:
    return events.groupBy("user_id").agg(F.count("user_name").alias("cnt"), F.max("ts").alias("max_ts"))


def person_stats_final(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final per-user count of named events and latest event time."""
    return person_stats(person_topic_decode(spark, base_dir))


def name_history(events: DataFrame) -> DataFrame:
    """The names each user went by: (user_id, user_name, valid_from, valid_to, events).

    Events without user, name or time don't count, and of events at the same time
    only the last message does.  ``valid_to`` is NULL for the current name.
    """
    named = keep_rows(events, F.col("user_id").isNotNull() & F.col("user_name").isNotNull() & F.col("ts").isNotNull())
    once = named.groupBy("user_id", "ts").agg(F.max(F.struct("partition", "offset", "user_name")).alias("last"))
    runs = value_runs(once.select("user_id", "ts", "last.user_name"), ["user_id"], "ts", "user_name")
    return runs.select("user_id", "user_name", F.col("first").alias("valid_from"), F.col("next").alias("valid_to"), F.col("rows").alias("events"))


def person_name_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """History of the names each user went by, with periods of validity in event time."""
    return name_history(person_topic_decode(spark, base_dir))


# --- Sessions ------------------------------------------------------------------

SESSIONS_SCHEMA = "user_id string, session_start bigint, session_end bigint, events bigint"
SESSION_GAP = 1_800_000  # milliseconds


def activity_spans(events: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Events with a user and a time, summed up per user and ``gap`` of time (SESSIONS_SCHEMA).

    Events of one such piece are always of one session, so the many events of a
    busy user shrink before they are shuffled.
    """
    timed = keep_rows(events, F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    # Integer division rounds towards zero, so times before 1970 are pieces of their own.
    pieces = timed.groupBy("user_id", F.col("ts") < 0, F.expr(f"ts div {max(gap, 1)}"))
    spans = pieces.agg(F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count("*").alias("events"))
    return spans.select("user_id", "session_start", "session_end", "events")


def _farther(later: F.Column, earlier: F.Column, gap: int) -> F.Column:
    """Whether two times are more than ``gap`` apart, also where their difference is no long."""
    return later.cast("decimal(20,0)") - earlier.cast("decimal(20,0)") > gap


def _with_session(spans: DataFrame, gap: int) -> DataFrame:
    """Adds ``first``, the start of the session that each span belongs to.

    ``spans`` has one row per user and ``session_start``.  A span opens a session
    if all before it end more than ``gap`` earlier; the latest opening so far is
    its session.  Both are running maxima, so no user is gathered in one task.
    """
    checkpoint_root(spans.sparkSession)
    spans = spans.checkpoint()
    low, high = spans.agg(F.min("session_start"), F.max("session_start")).first()
    shift = min(12 + gap.bit_length(), 62)
    levels = numeric_levels([], F.col("session_start"), 0 if low is None else high - low, first_shift=shift)
    reached = keyed_scan(spans, ["user_id"], ["session_start"], levels, [Agg("reach", "max", "session_end")])
    opens = F.col("reach_prev").isNull() | _farther(F.col("session_start"), F.col("reach_prev"), gap)
    opened = reached.select(*spans.columns, F.when(opens, F.col("session_start")).alias("opening")).checkpoint()
    marked = keyed_scan(opened, ["user_id"], ["session_start"], levels, [Agg("first", "max", "opening")])
    return marked.select(*spans.columns, "first")


def sessions(events: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Each user's sessions, split at pauses of more than ``gap`` milliseconds (SESSIONS_SCHEMA)."""
    marked = _with_session(activity_spans(events, gap), gap)
    return marked.groupBy("user_id", F.col("first").alias("session_start")).agg(
        F.max("session_end").alias("session_end"), F.sum("events").alias("events")
    )


def session_changes(stored: DataFrame, events: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """What new ``events`` change in the ``stored`` sessions (SESSIONS_SCHEMA and ``is_delete``).

    New and longer sessions, and with ``is_delete`` those that were joined to an
    earlier one or now start earlier.
    """
    new = activity_spans(events, gap)
    # Only sessions within a gap of a user's new events can change.
    reach = new.groupBy("user_id").agg(F.min("session_start").alias("_low"), F.max("session_end").alias("_high"))
    apart = _farther(F.col("_low"), F.col("session_end"), gap) | _farther(F.col("session_start"), F.col("_high"), gap)
    near = stored.join(reach, "user_id").where(~apart).drop("_low", "_high")
    both = near.withColumn("_stored", F.lit(True)).unionByName(new.withColumn("_stored", F.lit(False)))
    spans = both.groupBy("user_id", "session_start").agg(
        F.max("session_end").alias("session_end"), F.sum("events").alias("events"),
        F.max("_stored").alias("stored"), F.min("_stored").alias("untouched"),
    )
    marked = _with_session(spans, gap)
    changed = marked.groupBy("user_id", F.col("first").alias("session_start")).agg(
        F.max("session_end").alias("session_end"), F.sum("events").alias("events"), F.min("untouched").alias("untouched")
    )
    joined = marked.where("stored AND session_start <> first").drop("first", "stored", "untouched")
    return changed.where("NOT untouched").drop("untouched").withColumn("is_delete", F.lit(False)).unionByName(
        joined.withColumn("is_delete", F.lit(True))
    )


def person_name_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """SQL variant: named events per user, over the registered event table."""
    view = "person_events_source"
    person_topic_decode(spark, base_dir).createOrReplaceTempView(view)
    return spark.sql(PERSON_NAME_COUNTS_SQL.format(view=view))


def person_states(events: DataFrame, messages: DataFrame) -> DataFrame:
    return keyed_scan(events, ["user_id"], TOPIC_ORDER, topic_levels(messages), PERSON_AGGS)


def person_stats_retract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retract changelog of per-user stats over the person topic."""
    messages = tables.person_topic(spark, base_dir)
    return retract_log(person_states(person_events(messages), messages), TOPIC_ORDER, ["user_id"], PERSON_AGGS)


def person_upsert_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-record upsert log: each event that changes its user's stats."""
    messages = tables.person_topic(spark, base_dir)
    return upsert_log(person_states(person_events(messages), messages), TOPIC_ORDER + ["user_id"], PERSON_AGGS)


def person_retract_print_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Console lines ``t1> (true,(user_id,cnt,max_ts))`` of the person retract log."""
    log = person_stats_retract(spark, base_dir)
    line = retract_line(
        "t1", F.col("is_add"), [(F.col("user_id"), "string"), (F.col("cnt"), "bigint"), (F.col("max_ts"), "bigint")]
    )
    return log.select("partition", "offset", "is_add", line.alias("line"))


# --- uid counts ----------------------------------------------------------------

def uid_events(events: DataFrame) -> DataFrame:
    """Events whose user_id matches LIKE 'uid_%' (case-sensitive; NULL never matches)."""
    return keep_rows(events, F.col("user_id").like(UID_PATTERN))


def uid_counts(events: DataFrame) -> DataFrame:
    return uid_events(events).groupBy("user_id").agg(F.count("user_id").alias("ct"))


def uid_counts_retract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retract changelog of per-user event counts for ids matching LIKE 'uid_%'."""
    messages = tables.person_topic(spark, base_dir)
    events = uid_events(person_events(messages))
    states = keyed_scan(events, ["user_id"], TOPIC_ORDER, topic_levels(messages), UID_AGGS)
    return retract_log(states, TOPIC_ORDER, ["user_id"], UID_AGGS)


def uid_retract_print_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Console lines ``agg> (true,(user_id,ct))`` of the uid retract log."""
    log = uid_counts_retract(spark, base_dir)
    line = retract_line("agg", F.col("is_add"), [(F.col("user_id"), "string"), (F.col("ct"), "bigint")])
    return log.select("partition", "offset", "is_add", line.alias("line"))


def uid_messages(counts: DataFrame) -> DataFrame:
    """Upsert messages: Avro key of the user id and CSV value ``user_id,ct``."""
    return counts.select(
        "user_id",
        "ct",
        avro_string_hex(F.col("user_id")).alias("key_hex"),
        csv_value(F.col("user_id"), value_text(F.col("ct"), "bigint")).alias("value"),
    )


def uid_upsert_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The upsert topic's final message per user: key_hex and CSV value."""
    return uid_messages(uid_counts(person_topic_decode(spark, base_dir)))


def uid_avro_values(counts: DataFrame) -> DataFrame:
    """Avro key and Avro value record (user_id string, ct nullable long)."""
    value = F.concat(avro_string_hex(F.col("user_id")), F.lit("02"), avro_long_hex(F.col("ct")))
    return counts.select(
        "user_id", "ct", avro_string_hex(F.col("user_id")).alias("key_hex"), value.alias("value_hex")
    )


def uid_upsert_avro_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """The uid count upsert messages with both key and value in Avro (hex)."""
    return uid_avro_values(uid_counts(person_topic_decode(spark, base_dir)))


# --- Approximate distinct users per hour -----------------------------------------

def hourly_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per message-time hour: exact event count and estimated distinct users (HLL++)."""
    named = keep_rows(events, F.col("user_id").isNotNull())
    # The UTC hour, whatever the session's time zone: whole hours since the epoch.
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("msg_time") / 3600) * 3600)
    return named.groupBy(hour.alias("hour")).agg(
        F.count("*").alias("events"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users_est"),
    )


def approx_hourly_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC hour of message time: person events and an estimate of distinct users."""
    return hourly_users(person_events(tables.person_topic(spark, base_dir), with_time=True))
