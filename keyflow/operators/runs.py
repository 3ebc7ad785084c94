"""Runs of equal values per key, in order of a number such as a time.

A key may hold a large share of all rows, so no step gathers a key.  The value
of the row before comes from ``keyed_scan`` as a running maximum of (position,
value), and each run finds the start of the next one by the same scan backwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.operators.scan import Agg, keyed_scan, numeric_levels
from keyflow.session import checkpoint_root

# Positions per finest chunk, as a power of two; a key has one row per position.
CHUNK_SHIFT = 16


def value_runs(rows: DataFrame, keys: list[str], at: str, value: str) -> DataFrame:
    """The longest runs of consecutive rows of a key with the same value.

    ``rows`` holds ``keys``, ``at`` (bigint, unique within a key) and ``value``, none NULL.
    Returns the keys, the value, ``first`` (the run's first position), ``next``
    (the next run's, NULL for a key's last run) and ``rows`` (the run's length).
    """
    checkpoint_root(rows.sparkSession)
    rows = rows.select(*keys, at, value).checkpoint()
    low, high = rows.agg(F.min(at), F.max(at)).first()
    span = 0 if low is None else high - low

    seen = rows.withColumn("_seen", F.struct(at, value))
    states = keyed_scan(seen, keys, [at], numeric_levels([], F.col(at), span, first_shift=CHUNK_SHIFT), [Agg("last", "max", "_seen")])
    numbered = states.select(
        *keys, F.lit(1).alias("_run"), F.col(at).alias("first"), value, F.col("key_rows_prev").alias("_index"),
        F.coalesce(F.col(f"last_prev.{value}") != F.col(value), F.lit(True)).alias("_starts"),
    ).checkpoint()
    # Behind a key's last run stands a row with the number of all its rows.
    ends = numbered.groupBy(*keys).agg(F.lit(0).alias("_run"), F.max("first").alias("first"), F.lit(None).cast("string").alias(value), (F.max("_index") + 1).alias("_index"))
    starts = numbered.where("_starts").drop("_starts").unionByName(ends)

    backwards = starts.withColumn("_back", F.bitwise_not("first")).withColumn("_ahead", F.struct("_run", "_back", "_index", "first"))
    levels = numeric_levels([F.col("_run")], F.col("_back"), span, 2, first_shift=CHUNK_SHIFT)
    ahead = keyed_scan(backwards, keys, ["_run", "_back"], levels, [Agg("ahead", "max", "_ahead")]).where("_run = 1")
    return ahead.select(
        *keys, value, "first", F.when(F.col("ahead_prev._run") == 1, F.col("ahead_prev.first")).alias("next"),
        (F.col("ahead_prev._index") - F.col("_index")).alias("rows"),
    )
