"""Lasting table of sensor readings, filed by day, that several streams add to.

Each batch of a source writes its distinct readings and how often they came, in
one folder per day, source and batch.  A batch delivered again replaces exactly
those folders.  Readers sum the counts, so one reading is one row wherever it
came from, and a filter on ``day`` reads only the folders of those days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.rows import keep_rows

FOLDERS = ["day", "source", "batch"]
STORED_SCHEMA = "id string, ts bigint, temp double, readings bigint, day bigint, source string, batch bigint"


class ReadingHistory:
    """Readings under ``folder``; the sources are ``files`` and ``topic``."""

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def add(self, readings: DataFrame, source: str, batch_id: int) -> None:
        """File the readings that have an id, a time and a temperature."""
        whole = keep_rows(readings, F.col("id").isNotNull() & F.col("ts").isNotNull() & F.col("temp").isNotNull())
        # Days before 1970 are rounded down too.
        day = F.expr("ts div 86400000 - CASE WHEN ts % 86400000 < 0 THEN 1 ELSE 0 END").alias("day")
        counted = whole.groupBy(day, "id", "ts", "temp").agg(F.count("*").alias("readings"))
        placed = counted.select("id", "ts", "temp", "readings", "day", F.lit(source).alias("source"), F.lit(batch_id).cast("bigint").alias("batch"))
        # Rebalancing brings a day's rows together and still splits a very full day.
        rows = placed.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        rows.partitionBy(*FOLDERS).parquet(self.folder)

    def read(self, spark: SparkSession) -> DataFrame:
        """Each distinct reading: day, id, ts, temp, from_files and from_topic (how many it stands for)."""
        spark.createDataFrame([], STORED_SCHEMA).write.mode("ignore").partitionBy(*FOLDERS).parquet(self.folder)
        number = lambda source: F.coalesce(F.sum(F.when(F.col("source") == source, F.col("readings"))), F.lit(0))
        return spark.read.schema(STORED_SCHEMA).parquet(self.folder).groupBy("day", "id", "ts", "temp").agg(
            number("files").alias("from_files"), number("topic").alias("from_topic")
        )
