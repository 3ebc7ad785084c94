"""The SQL table held against its readings, and the statements that bring it up to date."""

import os

import pytest
from pyspark.sql import functions as F

from keyflow.plans import sensor_files
from keyflow.sinks import jdbc
from keyflow.sources import tables

SCHEMA = "id string, cnt bigint, max_temp double"
NAN = float("nan")


def test_all_kinds_of_difference(spark):
    stored = [("same", 1, NAN), ("null", 2, None), ("count", 1, 1.0), ("nan", 1, NAN), ("old", None, None), ("Case", 1, 1.0)]
    expected = [("same", 1, NAN), ("null", 2, None), ("count", 2, 1.0), ("nan", 1, None), ("new", 3, None), ("case", 1, 1.0)]
    found = jdbc.differences(spark.createDataFrame(stored, SCHEMA), spark.createDataFrame(expected, SCHEMA)).collect()
    assert {(r["id"], r["status"]) for r in found} == {
        ("count", "outdated"), ("nan", "outdated"), ("old", "unbacked"), ("Case", "unbacked"), ("new", "missing"), ("case", "missing"),
    }
    assert {tuple(r)[2:] for r in found if r["id"] == "count"} == {(2, 1.0, 1, 1.0)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_after_the_upsert_only_unbacked_rows_remain(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    before = sensor_files.sensor_table_audit(spark, base)
    after = jdbc.differences(sensor_files.sensor_jdbc_upsert(spark, base), sensor_files._expected_rows(spark, base))
    assert after.where("status <> 'unbacked'").count() == 0
    unbacked = before.where("status = 'unbacked'")
    assert unbacked.count() == after.count() == after.intersectAll(unbacked).count()
    assert tables.sensor_stats_db(spark, base).join(unbacked, "id", "left_semi").count() == unbacked.count()


@pytest.mark.parametrize("sensor,cnt,top,values", [
    ("s1", 2, -18.9, "'s1', 2, -18.90"), ("it's \\ 'x'", 1, 0.0, "'it''s \\\\ ''x''', 1, 0.00"), ("a", 1, -0.0, "'a', 1, 0.00"),
    ("a", 1, NAN, "'a', 1, NULL"), ("a", 1, float("-inf"), "'a', 1, NULL"), ("a", 1, None, "'a', 1, NULL"),
    ("a", 1, 99_999_999.99, "'a', 1, 99999999.99"), ("a", 1, 100_000_000.0, "'a', 1, NULL"), ("$1 é", 1, 2.68, "'$1 é', 1, 2.68"),
])
def test_mysql_statements(spark, sensor, cnt, top, values):
    row = jdbc.mysql_statements(spark.createDataFrame([(sensor, cnt, top)], SCHEMA)).select(F.col("statement")).first()
    assert row[0] == (
        f"INSERT INTO temp_count (id, cnt, max_temp) VALUES ({values}) "
        "ON DUPLICATE KEY UPDATE cnt = VALUES(cnt), max_temp = VALUES(max_temp);"
    )
