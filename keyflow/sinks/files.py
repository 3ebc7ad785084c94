"""Append-only CSV file table with a declared schema and a computed column.

Rows are written as headerless CSV files; reading the table back applies
the declared schema and adds ``pt``, the processing time of the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.encode import csv_value, value_text

FILE_TABLE_SCHEMA = "id string, ts bigint, temperature double"


def write_csv_table(rows: DataFrame, folder: str) -> None:
    """Append rows (id, ts, temperature) as CSV lines, with CSV quoting.

    Each line is encoded in the JVM and written with the text writer, so
    doubles keep their shortest form and NULL is an empty field.
    """
    line = csv_value(F.col("id"), value_text(F.col("ts"), "bigint"), value_text(F.col("temperature"), "double"))
    rows.select(line.alias("value")).write.mode("append").text(folder)


def read_csv_table(spark: SparkSession, folder: str) -> DataFrame:
    """The table read back against its schema, with ``pt`` added on read."""
    return (
        spark.read.schema(FILE_TABLE_SCHEMA)
        .option("mode", "PERMISSIVE")
        .option("escape", '"')
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(folder)
        .withColumn("pt", processing_time())
    )


def processing_time() -> F.Column:
    """Processing time at millisecond precision, one value per batch."""
    return F.date_trunc("millisecond", F.current_timestamp())
