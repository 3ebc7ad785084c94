"""Run a batch job from the command line and write its result as parquet.

    spark-submit keyflow/__main__.py sensor_stats_files \\
        --tables /data/tables --out /data/out/sensor_stats

    python -m keyflow --list

Or run the sensor changelog between two live topics until it is stopped (needs Spark's Kafka package):

    spark-submit keyflow/__main__.py live-topic --brokers host:9092 \\
        --source sensor-readings --target sensor-changes --checkpoint /data/checkpoints/changes
"""

from __future__ import annotations

import argparse
import sys

from keyflow.plans import persons, sensor_files, sensor_topic, words

JOBS = {
    fn.__name__: fn
    for fn in [
        sensor_files.sensor_csv_decode,
        sensor_files.sensor_stats_files,
        sensor_files.sensor_running_files,
        sensor_files.sensor_retract_files,
        sensor_files.sensor_retract_print_lines,
        sensor_files.sensor_stats_csv,
        sensor_files.sensor_stats_avro_value,
        sensor_files.sensor_index_docs,
        sensor_files.sensor_index_docs_sql,
        sensor_files.sensor_index_bulk_bodies,
        sensor_files.sensor_jdbc_rejects,
        sensor_files.sensor_jdbc_upsert,
        sensor_files.sensor_csv_strict_scan,
        sensor_files.sensor_strict_rejected_files,
        sensor_files.sensor_readings_proctime,
        sensor_files.sensor_proctime_quarantine,
        sensor_files.decode_error_report,
        sensor_files.late_reading_counts,
        sensor_files.sensor_stats_per_file_batch,
        sensor_files.sensor_table_audit,
        sensor_files.sensor_mysql_statements,
        sensor_topic.sensor_topic_decode,
        sensor_topic.sensor_stats_topic,
        sensor_topic.sensor_topic_retract,
        sensor_topic.sensor_topic_upsert_log,
        sensor_topic.sensor_retract_topic_messages,
        sensor_topic.sensor_topic_rejects,
        sensor_topic.sensor_topic_progress,
        sensor_topic.sensor_stats_all_sources,
        persons.person_topic_decode,
        persons.person_decode_rejects,
        persons.person_stats_final,
        persons.person_name_counts,
        persons.person_name_history,
        persons.person_stats_retract,
        persons.person_upsert_log,
        persons.person_retract_print_lines,
        persons.uid_counts_retract,
        persons.uid_retract_print_lines,
        persons.uid_upsert_messages,
        persons.uid_upsert_avro_value,
        persons.approx_hourly_users,
        words.text_tokens,
        words.word_count_totals,
        words.word_count_running,
        words.word_count_print_lines,
        words.approx_distinct_words,
        words.word_heavy_hitters,
    ]
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="keyflow", description="Run a keyflow batch job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--tables", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="folder to write the result to (must not exist)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    live = parser.add_argument_group("live-topic")
    for name in ("brokers", "source", "target", "checkpoint"):
        live.add_argument(f"--{name}")
    args = parser.parse_args(argv)
    if args.list:
        for name, fn in sorted(JOBS.items()):
            summary = (fn.__doc__ or "").strip().splitlines()
            print(f"{name}: {summary[0] if summary else ''}")
        return 0
    if args.job == "live-topic":
        if not (args.brokers and args.source and args.target and args.checkpoint):
            parser.error("live-topic needs --brokers, --source, --target and --checkpoint")
        from pyspark.sql import SparkSession

        from keyflow.session import configure
        from keyflow.sources.topic import KafkaTopic
        from keyflow.streaming.jobs import live_topic_job

        brokers = args.brokers.split(",")
        spark = configure(SparkSession.builder.appName("keyflow-live-topic").getOrCreate())
        live_topic_job(spark, KafkaTopic(brokers, args.source), KafkaTopic(brokers, args.target), args.checkpoint).awaitTermination()
        return 0
    if args.job not in JOBS or not args.tables or not args.out:
        parser.error("give a job from --list, --tables and --out")

    from pyspark.sql import SparkSession

    from keyflow.session import configure

    spark = configure(SparkSession.builder.appName(f"keyflow-{args.job}").getOrCreate())
    JOBS[args.job](spark, args.tables).write.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
