"""Inputs far larger than the usual: long fields, many partitions, many lines."""

import os
import subprocess
import sys

from pyspark.sql import functions as F

from keyflow.functions import csv
from keyflow.operators.scan import FANOUT, line_levels, numeric_levels
from keyflow.sinks.console import PIPE_BYTES, _whole_lines
from keyflow.sinks.jdbc import upsert_statement


def test_long_quoted_fields_decode(spark):
    long = "x" * 200_000
    rows = spark.createDataFrame([(f'"{long}",1,2',), (f'"{long},1,2',), ('"a""b",1,2',)], "line string")
    fields = [r[0] for r in rows.select(csv.split_fields(F.col("line"))).collect()]
    assert fields == [[f'"{long}"', "1", "2"], [f'"{long}', "1", "2"], ['"a""b"', "1", "2"]]


def test_levels_end_and_stay_bounded(spark):
    levels = numeric_levels([F.col("partition")], F.col("offset"), 10_000, 5_000)
    assert len(levels) == 3 and len(levels[-1]) == 1
    for n_files, last_line in [(1, 10**12), (4000, 10**9), (FANOUT, 1)]:
        shift = 12 + 10 * (len(line_levels(F.col("path"), F.col("line_no"), n_files, last_line)) - 1)
        assert n_files * ((last_line >> shift) + 1) <= FANOUT or last_line >> shift == 0


PRINT_JOB = """
from pyspark.sql import SparkSession
from keyflow.sinks.console import print_lines
spark = SparkSession.builder.master("local[8]").config("spark.ui.enabled", "false").getOrCreate()
print_lines(spark.range(100000).selectExpr("concat('line ', id) AS line"))
"""


def test_every_line_is_printed():
    """In a process of its own: executors print to the output they were started with."""
    run = subprocess.run([sys.executable, "-c", PRINT_JOB], capture_output=True, text=True, check=True)
    assert {f"line {i}" for i in range(100_000)} <= set((run.stdout + run.stderr).splitlines())


def test_printed_lines_share_writes_and_stay_whole():
    lines = [f"line {i} é" for i in range(2000)] + ["x" * 3 * PIPE_BYTES, None, ""]
    writes = list(_whole_lines(lines))
    assert "".join(writes) == "".join(f"{line}\n" for line in lines)
    assert len(writes) < 20 and all(text.endswith("\n") for text in writes)
    assert all(len(text.encode()) <= PIPE_BYTES or text.count("\n") == 1 for text in writes)


def test_upsert_statement_follows_the_database():
    assert "ON DUPLICATE KEY UPDATE" in upsert_statement("jdbc:mysql://db/x", "stats", "stats_staging")
    assert upsert_statement("jdbc:postgresql://db/x", "stats", "s").startswith("MERGE INTO stats t USING s s")


def test_shipped_package_exists_with_a_remote_checkpoint_folder():
    from keyflow import session

    added = []

    class Context:
        def addPyFile(self, path):
            added.append(os.path.isfile(path))

        def getCheckpointDir(self):
            return "hdfs://store/checkpoints"

    session.ship_package(type("Session", (), {"sparkContext": Context()})())
    assert added == [True]
