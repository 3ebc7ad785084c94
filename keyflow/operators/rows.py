"""Row filters that stay where they are written.

Catalyst pushes a filter on a grouping key below the aggregate and rewrites
it in terms of the projections underneath.  When the key is decoded from raw
text, that inlines the whole decoding into the scan's filter, once per
reference.  ``keep_rows`` first projects the task's partition id, a
non-deterministic column, and guards the condition with an always-true test
of it; the optimizer moves no filter below a projection with such a column,
so the condition is evaluated on the rows as they are (after an aggregate,
on one row per key; after a decode, on the decoded columns), with the same
result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_rows(df: DataFrame, condition: Column) -> DataFrame:
    """``df.where(condition)``, evaluated on ``df``'s rows, not pushed below them."""
    guarded = df.withColumn("_keep_guard", F.spark_partition_id())
    anchored = F.when(F.col("_keep_guard") >= 0, condition)
    return guarded.where(F.coalesce(anchored, F.lit(False))).drop("_keep_guard")
