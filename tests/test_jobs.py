"""End-to-end batch jobs with folder-backed stand-ins for the database and topic."""

import tempfile

from pyspark.sql import functions as F

from keyflow.plans import jobs, persons, sensor_files, sensor_topic


def _folder_sink(folder):
    """Writes what a job hands its transport to a folder, standing in for it."""
    return lambda df: df.write.mode("overwrite").parquet(folder)


def _rows(df):
    return sorted((tuple("NaN" if isinstance(x, float) and x != x else x for x in r) for r in df.collect()), key=repr)


def test_jdbc_job(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    merged, rejects = tempfile.mkdtemp(prefix="merge-"), tempfile.mkdtemp(prefix="rejects-") + "/rejects"
    rows = jobs.run_sensor_jdbc_job(spark, base, _folder_sink(merged), rejects)
    assert _rows(spark.read.parquet(merged)) == _rows(rows)
    assert _rows(spark.read.parquet(rejects)) == _rows(sensor_files.sensor_jdbc_rejects(spark, base))
    assert rows.where(F.col("id").isNull() | (F.char_length("id") > 20)).count() == 0


def test_topic_job_publishes_the_retract_messages(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    folder = tempfile.mkdtemp(prefix="topic-")
    out = jobs.run_sensor_topic_job(spark, base, _folder_sink(folder))
    published = spark.read.parquet(folder)
    assert published.count() == sensor_topic.sensor_retract_topic_messages(spark, base).count()
    values = published.select(F.col("value").cast("string").alias("v")).where(F.col("v").startswith("true,"))
    assert values.count() == out.where("is_add").count()


def test_uid_job_last_message_per_key_is_the_final_count(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    folder = tempfile.mkdtemp(prefix="uid-")
    out = jobs.run_uid_upsert_job(spark, base, _folder_sink(folder))
    last = out.groupBy("user_id").agg(F.max_by(F.struct("ct", "key_hex", "value"), F.struct("partition", "offset")).alias("m"))
    compacted = last.select("user_id", "m.ct", "m.key_hex", "m.value")
    assert _rows(compacted) == _rows(persons.uid_upsert_messages(spark, base))
    assert spark.read.parquet(folder).count() == out.count()


def test_command_line_runs_a_job(spark, data_dir):
    from keyflow.__main__ import JOBS, main

    out = tempfile.mkdtemp(prefix="cli-")
    assert "sensor_stats_files" in JOBS
    assert main(["sensor_stats_files", "--tables", f"{data_dir}/sf0.001", "--out", f"{out}/stats"]) == 0
    assert spark.read.parquet(f"{out}/stats").count() == sensor_files.sensor_stats_files(spark, f"{data_dir}/sf0.001").count()


def test_person_job_ends_in_the_final_table(spark, data_dir):
    base = f"{data_dir}/odd"
    last = jobs.run_person_stats_job(spark, base)
    assert _rows(last) == _rows(persons.person_stats_final(spark, base))
