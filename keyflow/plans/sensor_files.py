"""Jobs over landed sensor CSV files.

"Sensor stats" is the shared aggregate of the file jobs:
``SELECT id, count(id) AS cnt, max(temp) AS max_temp ... GROUP BY id``.
NULL ids form one group whose count is 0, since only non-NULL ids count;
NaN ranks above every number, as in Spark SQL.

Every job takes ``(spark, base_dir)`` and reads its tables from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions import csv
from keyflow.functions.encode import (
    avro_double_hex,
    avro_long_hex,
    avro_string_hex,
    avro_union_hex,
    csv_value,
    value_text,
)
from keyflow.functions.lines import retract_line
from keyflow.operators.changelog import retract_log
from keyflow.operators.decode import decode_lines, line_reasons, plain_columns, plain_reason
from keyflow.operators.rows import keep_rows
from keyflow.operators.scan import Agg, keyed_scan
from keyflow.session import scratch_path
from keyflow.sinks import files as file_sink
from keyflow.sinks import jdbc
from keyflow.sinks.index import bulk_bodies, index_docs
from keyflow.sources import tables
from keyflow.sources.landing import file_order

SENSOR_AGGS = [Agg("cnt", "count", "id"), Agg("max_temp", "max", "temp")]

# The stats query in SQL, over a registered view of decoded readings.
SENSOR_STATS_SQL = "SELECT id, count(id) AS cnt, max(temp) AS max_temp FROM {view} GROUP BY id"


# --- Decoding ----------------------------------------------------------------

def readings(lines: DataFrame) -> DataFrame:
    """Landed lines to readings (path, line_no, id, ts, temp), leniently."""
    return decode_lines(lines, csv.SENSOR_SCHEMA)


def sensor_csv_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every kept landed line as a typed reading; never fails."""
    return readings(tables.sensor_files(spark, base_dir))


# --- Aggregates --------------------------------------------------------------

def sensor_stats(rows: DataFrame) -> DataFrame:
    """Per id: cnt (non-NULL ids counted) and max_temp."""
    return rows.groupBy("id").agg(F.count("id").alias("cnt"), F.max("temp").alias("max_temp"))


def sensor_stats_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-sensor reading count and maximum temperature over all landed files."""
    return sensor_stats(sensor_csv_decode(spark, base_dir))


def sensor_states(rows: DataFrame, lines: DataFrame | None = None, before: DataFrame | None = None) -> DataFrame:
    """Readings with their sensor's state before and after, in (path, line_no) order.

    ``lines`` are the landed lines behind the readings, and ``before`` is where
    earlier readings left off (``keyed_scan``).
    """
    ordered, order, levels = file_order(rows, lines)
    return keyed_scan(ordered, ["id"], order, levels, SENSOR_AGGS, before)


def sensor_running_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-record upsert log: each reading's new count and maximum for its sensor."""
    lines = tables.sensor_files(spark, base_dir)
    states = sensor_states(readings(lines), lines)
    return states.select("path", "line_no", "id", "cnt", "max_temp")


def sensor_retract_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retract changelog of sensor stats over landed files."""
    lines = tables.sensor_files(spark, base_dir)
    states = sensor_states(readings(lines), lines)
    return retract_log(states, ["path", "line_no"], ["id"], SENSOR_AGGS)


def sensor_retract_lines(log: DataFrame, label: str = "res") -> DataFrame:
    line = retract_line(label, F.col("is_add"), [(F.col("id"), "string"), (F.col("cnt"), "bigint"), (F.col("max_temp"), "double")])
    return log.select("path", "line_no", "is_add", line.alias("line"))


def sensor_retract_print_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Console lines ``res> (true,(id,cnt,max_temp))`` of the retract changelog."""
    return sensor_retract_lines(sensor_retract_files(spark, base_dir))


def stats_per_file(rows: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """State of each sensor after each file that has its readings, in path order.

    What a continuous aggregate in update mode emits when every micro-batch
    takes one file.  Per (id, path) partials are scanned in file order.
    """
    per_file = rows.groupBy("id", "path").agg(F.count("id").alias("_c"), F.max("temp").alias("_m"))
    ordered, order, levels = file_order(per_file, paths, line_col=None)
    aggs = [Agg("cnt", "sum", "_c"), Agg("max_temp", "max", "_m")]
    return keyed_scan(ordered, ["id"], order, levels, aggs).select("path", "id", "cnt", "max_temp")


def sensor_stats_per_file_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, its state after each landed file that has its readings (path order)."""
    lines = tables.sensor_files(spark, base_dir)
    return stats_per_file(readings(lines), lines.select("path"))


# --- Recalled files --------------------------------------------------------------

def recall_messages(rows: DataFrame, recalled: DataFrame) -> DataFrame:
    """Messages that take the ``recalled`` files (path) out of the sensor stats.

    ``rows`` are all readings with their ``path``, and ``recalled`` names every file
    recalled so far.  Each sensor with a reading in one gets its stats over the other
    files, or with ``is_delete`` no stats if none is left.  The values are absolute,
    so a file may be recalled again.
    """
    named = keep_rows(rows, F.col("id").isNotNull()).select("path", "id", "temp")
    marked = named.join(recalled.select("path", F.lit(True).alias("_out")).distinct(), "path", "left")
    kept = F.col("_out").isNull()
    stats = marked.groupBy("id").agg(
        F.count("_out").alias("_taken"), F.count(F.when(kept, 1)).alias("_left"), F.max(F.when(kept, F.col("temp"))).alias("max_temp")
    )
    left = F.nullif("_left", F.lit(0))
    return stats.where("_taken > 0").select("id", left.isNull().alias("is_delete"), left.alias("cnt"), "max_temp")


# --- Hourly windows ------------------------------------------------------------

WINDOWS_SCHEMA = "id string, hour bigint, readings bigint, temps bigint, min_temp double, max_temp double, sum_temp double"


def hourly_windows(rows: DataFrame) -> DataFrame:
    """Readings with an id and a time, summed up per sensor and hour of event time (WINDOWS_SCHEMA).

    ``hour`` counts whole hours since 1970, rounded down for earlier times too.
    """
    hour = F.expr("ts div 3600000 - CASE WHEN ts % 3600000 < 0 THEN 1 ELSE 0 END").alias("hour")
    timed = keep_rows(rows, F.col("id").isNotNull() & F.col("ts").isNotNull())
    return timed.groupBy("id", hour).agg(
        F.count("*").alias("readings"), F.count("temp").alias("temps"), F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"), F.sum("temp").alias("sum_temp"),
    )


def merge_windows(windows: DataFrame) -> DataFrame:
    """Several sums of a window, over different readings, as one."""
    return windows.groupBy("id", "hour").agg(
        F.sum("readings").alias("readings"), F.sum("temps").alias("temps"), F.min("min_temp").alias("min_temp"),
        F.max("max_temp").alias("max_temp"), F.sum("sum_temp").alias("sum_temp"),
    )


def window_temperatures(windows: DataFrame) -> DataFrame:
    """Windows with their mean temperature: (id, hour, readings, min_temp, max_temp, avg_temp)."""
    mean = F.col("sum_temp") / F.nullif("temps", F.lit(0))
    return windows.select("id", "hour", "readings", "min_temp", "max_temp", mean.alias("avg_temp"))


# --- Encoders ----------------------------------------------------------------

def stats_csv(stats: DataFrame) -> DataFrame:
    """CSV message values ``id,cnt,max_temp`` keyed by id (non-NULL ids)."""
    value = csv_value(F.col("id"), value_text(F.col("cnt"), "bigint"), value_text(F.col("max_temp"), "double"))
    return keep_rows(stats, F.col("id").isNotNull()).select("id", value.alias("value"))


def sensor_stats_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-sensor stats encoded as CSV message values keyed by sensor id."""
    return stats_csv(sensor_stats_files(spark, base_dir))


def decode_stats_csv(values: DataFrame) -> DataFrame:
    """CSV stats messages back to (id, cnt, max_temp), leniently."""
    schema = (csv.FieldSpec("id", "string"), csv.FieldSpec("cnt", "long"), csv.FieldSpec("max_temp", "double"))
    text = F.col("value")
    return values.where(csv.lenient_keep(text, 3)).select(*csv.lenient_columns(text, schema))


def sensor_csv_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stats encoded as CSV messages and decoded back, as a topic consumer reads them."""
    return decode_stats_csv(sensor_stats_csv(spark, base_dir))


def stats_avro(stats: DataFrame) -> DataFrame:
    """Avro key (the id) and value record (id, cnt, nullable max_temp) as hex."""
    key = avro_string_hex(F.col("id"))
    value = F.concat(
        avro_string_hex(F.col("id")),
        avro_long_hex(F.col("cnt")),
        avro_union_hex(avro_double_hex(F.col("max_temp")), F.col("max_temp")),
    )
    return keep_rows(stats, F.col("id").isNotNull()).select(
        "id", "cnt", "max_temp", key.alias("key_hex"), value.alias("value_hex")
    )


def sensor_stats_avro_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-sensor stats as Avro key and value records (hex) for an Avro topic."""
    return stats_avro(sensor_stats_files(spark, base_dir))


# --- Search index sink -------------------------------------------------------

def hg_test_docs(stats: DataFrame) -> DataFrame:
    """Documents of index hg-test, type testType: fields id, cnt, max_tmp."""
    fields = [("id", F.col("id")), ("cnt", F.col("cnt")), ("max_tmp", F.col("max_temp"))]
    return index_docs(stats, "hg-test", "testType", "id", fields)


def sensor_index_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    """One JSON document per sensor for index hg-test, upserted by id."""
    return hg_test_docs(sensor_stats_files(spark, base_dir))


def sensor_index_docs_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """SQL form: the readings registered as a named table and aggregated in SQL."""
    view = "sensor_readings_source"
    sensor_csv_decode(spark, base_dir).createOrReplaceTempView(view)
    stats = spark.sql(SENSOR_STATS_SQL.format(view=view))
    fields = [("id", F.col("id")), ("ct", F.col("cnt")), ("max_temp", F.col("max_temp"))]
    return index_docs(stats, "sensor", "temperature", "id", fields)


def sensor_index_bulk_bodies(spark: SparkSession, base_dir: str, actions_per_request: int = 1) -> DataFrame:
    """Bulk request bodies the index sink sends, ``actions_per_request`` upserts each."""
    return bulk_bodies(sensor_index_docs(spark, base_dir), actions_per_request)


# --- SQL table sink ----------------------------------------------------------

def sensor_jdbc_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stats rows the SQL-table upsert refuses: NULL id or id over 20 characters."""
    _, rejected = jdbc.split_rejects(sensor_stats_files(spark, base_dir))
    return rejected


def sensor_jdbc_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The SQL table after merging per-sensor stats into it, one row per id."""
    view = "sensor_readings_jdbc_source"
    sensor_csv_decode(spark, base_dir).createOrReplaceTempView(view)
    stats = spark.sql(SENSOR_STATS_SQL.format(view=view))
    accepted, _ = jdbc.split_rejects(stats)
    stored = tables.sensor_stats_db(spark, base_dir)
    return jdbc.merged_table(stored, jdbc.conform(accepted))


def _expected_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stats rows that the SQL table should hold, as the upsert writes them."""
    return jdbc.conform(jdbc.split_rejects(sensor_stats_files(spark, base_dir))[0])


def sensor_table_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sensors whose row in the SQL table is missing, outdated or without readings behind it."""
    return jdbc.differences(tables.sensor_stats_db(spark, base_dir), _expected_rows(spark, base_dir))


def sensor_mysql_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    """A MySQL statement per sensor that upserts its stats into the SQL table."""
    return jdbc.mysql_statements(_expected_rows(spark, base_dir))


# --- CSV file table ----------------------------------------------------------

def sensor_file_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings appended to a CSV file table with a 20-character NOT NULL id.

    Rejected readings are written beside the table with their reason; the
    result is the table read back with processing time ``pt``.
    """
    rows = sensor_csv_decode(spark, base_dir).select("id", "ts", F.col("temp").alias("temperature"))
    accepted, rejected = jdbc.split_rejects(rows)
    folder = scratch_path(spark, "sensor_file_table")
    file_sink.write_csv_table(accepted, f"{folder}/table")
    rejected.write.mode("append").parquet(f"{folder}/rejected")
    return file_sink.read_csv_table(spark, f"{folder}/table")


# --- Strict scan -------------------------------------------------------------

def _strict_lines(lines: DataFrame) -> DataFrame:
    text = csv.drop_trailing_cr(F.col("line"))
    return (
        lines.select("path", "line_no", text.alias("_text"))
        .where(F.col("_text") != "")
        .withColumn("_ok", csv.strict_line_ok(F.col("_text")))
    )


def strict_rejected_files(lines: DataFrame) -> DataFrame:
    """Files holding a malformed line: path, first_bad_line, bad_lines, lines."""
    judged = _strict_lines(lines)
    return (
        lines.groupBy("path").agg(F.count("*").alias("lines"))
        .join(
            judged.where(~F.col("_ok")).groupBy("path").agg(
                F.min("line_no").alias("first_bad_line"), F.count("*").alias("bad_lines")
            ),
            "path",
        )
        .select("path", "first_bad_line", "bad_lines", "lines")
    )


def strict_scan(lines: DataFrame) -> DataFrame:
    """Lines of files with no malformed line, decoded strictly.

    Malformed lines are counted per file with a partial (map-side)
    aggregation, and the lines of the files that have any are removed with
    an anti-join on path, so even one very large file is judged by many
    tasks.
    """
    judged = _strict_lines(lines)
    bad_files = keep_rows(judged, ~F.col("_ok")).select("path").distinct()
    fields = csv.split_fields(F.col("_text"))
    return judged.join(bad_files, "path", "left_anti").select(
        "path",
        "line_no",
        csv.empty_to_null(csv.field(fields, 1)).alias("id"),
        csv.field(fields, 2).try_cast("bigint").alias("ts"),
        csv.field(fields, 3).try_cast("double").alias("temp"),
    )


def sensor_csv_strict_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed lines decoded strictly, files holding a malformed line set aside."""
    return strict_scan(tables.sensor_files(spark, base_dir))


def sensor_strict_rejected_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed files the strict scan sets aside, with their first malformed line."""
    return strict_rejected_files(tables.sensor_files(spark, base_dir))


# --- Processing-time job -----------------------------------------------------

def proctime_split(lines: DataFrame) -> DataFrame:
    """Lines with their plain-split reason (NULL when valid)."""
    text = csv.drop_trailing_cr(F.col("line"))
    return lines.select("path", "line_no", "line", text.alias("_text")).withColumn(
        "reason", plain_reason(F.col("_text"))
    )


def readings_proctime(lines: DataFrame) -> DataFrame:
    """Valid lines as (path, line_no, id, temperature, timestamp, pt)."""
    judged = proctime_split(lines)
    return keep_rows(judged, F.col("reason").isNull()).select(
        "path", "line_no", *plain_columns(F.col("_text")), file_sink.processing_time().alias("pt")
    )


def sensor_readings_proctime(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed readings stamped with processing time, append-only."""
    return readings_proctime(tables.sensor_files(spark, base_dir))


def sensor_proctime_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines the processing-time job cannot split, with the first reason."""
    judged = proctime_split(tables.sensor_files(spark, base_dir))
    return keep_rows(judged, F.col("reason").isNotNull()).select("path", "line_no", "line", "reason")


# --- Data quality ------------------------------------------------------------

def decode_error_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed file and reason, how many lines lenient decoding drops or degrades."""
    lines = tables.sensor_files(spark, base_dir)
    return line_reasons(lines, ["path"]).groupBy("path", "reason").agg(F.count("*").alias("lines"))


def late_readings(rows: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Per sensor: readings, late ones, largest lateness, first and last ts.

    A reading is late when its ts is below the largest ts of its sensor
    among earlier readings; the running maximum comes from ``keyed_scan``.
    """
    timed, order, levels = file_order(keep_rows(rows, F.col("id").isNotNull() & F.col("ts").isNotNull()), paths)
    states = keyed_scan(timed, ["id"], order, levels, [Agg("max_ts", "max", "ts")])
    lateness = F.when(F.col("ts") < F.col("max_ts_prev"), F.col("max_ts_prev") - F.col("ts"))
    return states.groupBy("id").agg(
        F.count("*").alias("readings"),
        F.count(lateness).alias("late"),
        F.max(lateness).alias("max_lateness_ms"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def late_reading_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, readings that arrive older than one already seen, and by how much."""
    lines = tables.sensor_files(spark, base_dir)
    return late_readings(readings(lines), lines)


# --- Reference SQL (DuckDB) over the sensor_files table --------------------------

_FIELDS_CTE = r"""
WITH t AS (SELECT path, line_no, regexp_replace(line, '\r$', '') AS txt FROM sensor_files),
f AS (
  SELECT path, line_no, txt,
         [CASE WHEN regexp_full_match(x, '"(?:[^"]|"")*"') THEN replace(x[2:-2], '""', '"') ELSE x END
          FOR x IN regexp_extract_all(',' || txt, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS v
  FROM t
)
"""

_TYPED = r"""
  NULLIF(v[1], '') AS id,
  CASE WHEN regexp_full_match(trim(v[2]), '[+-]?[0-9]+') THEN TRY_CAST(trim(v[2]) AS BIGINT) END AS ts,
  CASE WHEN regexp_full_match(trim(v[3]),
         '[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity)')
       THEN TRY_CAST(trim(v[3]) AS DOUBLE) END AS temp
"""

# Lenient decoding of every landed line.
SENSOR_CSV_DECODE_SQL = _FIELDS_CTE + f"""
SELECT path, line_no, {_TYPED}
FROM f WHERE NOT regexp_full_match(txt, '\\s*') AND len(v) <= 3
"""

# Per-sensor count and maximum temperature over the decoded readings.
SENSOR_STATS_FILES_SQL = f"""
WITH readings AS ({SENSOR_CSV_DECODE_SQL})
SELECT id, count(id) AS cnt, max(temp) AS max_temp FROM readings GROUP BY id
"""

# Lines per landed file and first data-quality finding.
DECODE_ERROR_REPORT_SQL = _FIELDS_CTE + r"""
SELECT path, reason, count(*) AS lines FROM (
  SELECT path,
    CASE WHEN regexp_full_match(txt, '\s*') THEN 'blank'
         WHEN len(v) > 3 THEN 'too_many_fields'
         WHEN len(v) < 3 THEN 'missing_fields'
         WHEN v[1] = '' THEN 'null_id'
         WHEN NOT regexp_full_match(trim(v[2]), '[+-]?[0-9]+') OR TRY_CAST(trim(v[2]) AS BIGINT) IS NULL THEN 'bad_ts'
         WHEN NOT regexp_full_match(trim(v[3]),
                '[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity)') THEN 'bad_temp'
         ELSE 'ok' END AS reason
  FROM f
) GROUP BY path, reason
"""


# --- The file-to-index job, both sinks from one computation ---------------------

def run_sensor_index_job(
    spark: SparkSession,
    base_dir: str,
    send,
    actions_per_request: int = 1,
) -> DataFrame:
    """Upsert per-sensor documents into the index and print the retract log.

    The retract log is computed once and kept for both sinks: its lines go to
    the console, and each sensor's last add is its
    document, sent in bulk requests of ``actions_per_request`` upserts through
    ``send`` (called on the executors with one request body).  Returns the
    documents sent, still persisted; call ``unpersist()`` when done with them.
    """
    from keyflow.sinks.console import print_lines
    from keyflow.sinks.index import send_bulk

    lines = tables.sensor_files(spark, base_dir)
    log = retract_log(sensor_states(readings(lines), lines), ["path", "line_no"], ["id"], SENSOR_AGGS)
    log = log.persist()
    try:
        print_lines(sensor_retract_lines(log))
        adds = log.where("is_add")
        last = adds.groupBy("id").agg(
            F.max_by(F.struct("cnt", "max_temp"), F.struct("path", "line_no")).alias("_s")
        ).select("id", "_s.cnt", "_s.max_temp")
        docs = hg_test_docs(last).persist()
        send_bulk(bulk_bodies(docs, actions_per_request), send)
        return docs
    finally:
        log.unpersist()
