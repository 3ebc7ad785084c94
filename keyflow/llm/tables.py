"""Reading the corpus tables, and tables written between the steps of a job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.session import scratch_path


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table stored as ``{base_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read again.

    Later steps then start from files that outlive any executor, and the work
    before them is done once.
    """
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def held_out(key: Column, folds: int, fold: int) -> Column:
    """Whether a row belongs to the held-out fold of its key."""
    return F.coalesce(F.crc32(key.cast("string")) % folds == fold, F.lit(False))
