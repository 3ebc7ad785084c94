"""Queries against their reference SQL, run by DuckDB over the same tables."""

import math

import duckdb
import pytest

from keyflow.plans import sensor_files, sensor_topic, words

TABLES = ["sensor_files", "sensor_topic", "person_topic", "text_lines", "sensor_stats_db"]
CASES = [
    (words.text_tokens, words.TEXT_TOKENS_SQL),
    (words.word_count_totals, words.WORD_COUNT_TOTALS_SQL),
    (words.word_count_running, words.WORD_COUNT_RUNNING_SQL),
    (words.word_count_print_lines, words.WORD_COUNT_PRINT_LINES_SQL),
    (words.word_heavy_hitters, words.WORD_HEAVY_HITTERS_SQL),
    (sensor_topic.sensor_topic_progress, sensor_topic.TOPIC_PROGRESS_SQL),
    (sensor_files.sensor_csv_decode, sensor_files.SENSOR_CSV_DECODE_SQL),
    (sensor_files.sensor_stats_files, sensor_files.SENSOR_STATS_FILES_SQL),
    (sensor_files.decode_error_report, sensor_files.DECODE_ERROR_REPORT_SQL),
]


def _norm(row):
    out = []
    for x in row:
        if isinstance(x, float) and math.isnan(x):
            x = "NaN"
        elif hasattr(x, "tzinfo") and x.tzinfo is not None:
            x = x.replace(tzinfo=None)
        out.append(x)
    return tuple(out)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, data_dir, folder, query, sql):
    base = f"{data_dir}/{folder}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base}/{t}.parquet'")
    expect = sorted((_norm(r) for r in con.execute(sql).fetchall()), key=repr)
    got = sorted((_norm(tuple(r)) for r in query(spark, base).collect()), key=repr)
    assert got == expect
