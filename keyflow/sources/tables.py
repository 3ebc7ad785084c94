"""Readers for the tables the jobs consume, by name under a base folder.

``sensor_files`` holds the lines of landed CSV files (path, line_no, line);
``sensor_topic`` and ``person_topic`` hold topic messages with the columns a
topic reader yields; ``text_lines`` is the word-count line stream;
``sensor_stats_db`` is the current content of the SQL table that sensor
stats are merged into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table stored as ``{base_dir}/{name}.parquet``, spread over the cores.

    A table stored as a few unsplittable files (one row group each) would be
    decoded by a few tasks while the rest of the cluster waits; such an input
    is spread over the default parallelism first.  A large table
    already arrives in many splits and is read as it is.
    """
    df = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    return spread(spark, df)


# Stored (compressed) input bytes per task when a table is spread: about
# 25,000 landed lines, a fraction of a second of decoding.
SPREAD_BYTES = 1 << 18


def spread(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Spread ``df`` when it has fewer partitions than its size calls for.

    The target is one partition per ``SPREAD_BYTES`` of input (the optimizer's
    estimate), at most the cluster's cores, so a tiny table stays as it is
    and a large cluster does not get thousands of empty tasks.  Rows are
    hash-partitioned on all their columns: as even as round-robin (only
    identical rows share a target), and deterministic on a retry without the
    per-task sort that round-robin needs for that.
    """
    cores = spark.sparkContext.defaultParallelism
    try:
        size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:  # the estimate is unavailable (no JVM plan): spread to the cores
        size = cores * SPREAD_BYTES
    target = min(cores, max(1, size // SPREAD_BYTES))
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target, *[F.col(c) for c in df.columns])
    return df


def sensor_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sensor_files")


def sensor_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sensor_topic")


def person_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "person_topic")


def text_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "text_lines")


def sensor_stats_db(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sensor_stats_db")
