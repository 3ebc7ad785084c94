"""Results of a stream by key, as plain Parquet that each batch adds to.

A batch writes the rows it changed under its id, and readers take the newest row
of each key.  A batch delivered again rewrites its own rows, and sees the
table as it was before it, so nothing changes.  A row with ``is_delete`` takes its key out
of the table.  Every ``whole_every``-th batch writes all rows, so that a batch never reads
more than that many folders.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_batch_folder(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write a batch's rows to ``folder/batch=<id>``, replacing an earlier try."""
    df.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/batch={batch_id}")


class KeyedTable:
    """Table at ``folder`` with primary key ``keys``, for a stream whose batches all write to it."""

    def __init__(self, folder: str, keys: list[str], schema: str, whole_every: int = 100):
        self.folder = folder.rstrip("/")
        self.keys = keys
        self.schema = schema
        self.fields = T.StructType.fromDDL(schema)
        self.whole_every = whole_every

    def seed(self, rows: DataFrame) -> None:
        """Start the table from existing rows."""
        self._write(rows, -1)

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The newest row of each key (as batch ``before`` found it when given)."""
        reader = spark.read.schema(f"{self.schema}, is_delete boolean, batch bigint").option("basePath", self.folder)
        # An unseeded table starts empty; existing rows stay as they are.
        spark.createDataFrame([], self.fields).write.mode("ignore").parquet(f"{self.folder}/batch=-1")
        folders = [self.folder]
        if before is not None:
            whole = (before - 1) // self.whole_every * self.whole_every
            folders = [f"{self.folder}/batch={i}" for i in range(whole if whole > 0 else -1, before)]
        return self._newest(reader.parquet(*folders)).where("is_delete IS NOT TRUE").select(*self.fields.names)

    def merged(self, rows: DataFrame, batch_id: int, combine: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """The keys of ``rows`` with what ``combine`` makes of their stored and new rows together.

        ``combine`` aggregates rows of the table's schema to one per key.
        """
        stored, touched = self.read(rows.sparkSession, before=batch_id), rows.select(*self.keys).distinct()
        same = reduce(lambda a, b: a & b, [stored[k].eqNullSafe(touched[k]) for k in self.keys])
        return combine(stored.join(touched, same, "left_semi").unionByName(rows))

    def upsert(self, spark: SparkSession, rows: DataFrame, batch_id: int) -> None:
        """Write the rows of batch ``batch_id``, at most one per key; those with ``is_delete`` remove theirs."""
        if "is_delete" not in rows.columns:
            rows = rows.withColumn("is_delete", F.lit(False))
        if batch_id and batch_id % self.whole_every == 0:
            earlier = self.read(spark, before=batch_id).select("*", F.lit(False).alias("is_delete"), F.lit(0).alias("batch"))
            rows = self._newest(earlier.unionByName(rows.select(*self.fields.names, "is_delete", F.lit(1).alias("batch"))))
        self._write(rows, batch_id)

    def _newest(self, rows: DataFrame) -> DataFrame:
        values = [c for c in [*self.fields.names, "is_delete"] if c not in self.keys]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "batch").alias("_newest"))
        return newest.select(*self.keys, *[f"_newest.{c}" for c in values])

    def _write(self, rows: DataFrame, batch_id: int) -> None:
        removed = ["is_delete"] if "is_delete" in rows.columns else []
        write_batch_folder(rows.select(*[F.col(f.name).cast(f.dataType) for f in self.fields], *removed), self.folder, batch_id)
