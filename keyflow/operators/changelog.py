"""Changelogs of keyed aggregates: upsert logs, retract logs and their folds.

A per-record changelog follows a key's state record by record.  The first
record of a key emits an add of the new state; a later record that changes
the state emits a retraction of the previous state and then an add of the
new one; a record that changes nothing emits nothing.  An upsert log keeps
only the adds.

The states come from ``keyed_scan``, which gives every record its key's
state before and after it without gathering a key in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.operators.scan import Agg


def changed(aggs: list[Agg]) -> Column:
    """True for a key's first row, or when any aggregate moved."""
    moved = F.lit(False)
    for a in aggs:
        moved = moved | ~F.col(a.name).eqNullSafe(F.col(f"{a.name}_prev"))
    return (F.col("key_rows_prev") == 0) | moved


def upsert_log(states: DataFrame, head: list[str], aggs: list[Agg]) -> DataFrame:
    """The new state of every row that changed its key: head columns + aggregates."""
    return states.where(changed(aggs)).select(*head, *[a.name for a in aggs])


def retract_log(states: DataFrame, position: list[str], keys: list[str], aggs: list[Agg]) -> DataFrame:
    """Retract messages: position, is_add, keys, aggregates.

    A changing row gives a retraction of the previous state (unless it is the
    key's first row) followed by an add of the new state.
    """
    names = [a.name for a in aggs]
    add = F.struct(F.lit(True).alias("is_add"), *[F.col(n).alias(n) for n in names])
    retract = F.struct(F.lit(False).alias("is_add"), *[F.col(f"{n}_prev").alias(n) for n in names])
    msgs = F.when(F.col("key_rows_prev") == 0, F.array(add)).otherwise(F.array(retract, add))
    return (
        states.where(changed(aggs))
        .select(*position, *keys, F.explode(msgs).alias("_m"))
        .select(*position, F.col("_m.is_add").alias("is_add"), *keys, *[F.col(f"_m.{n}").alias(n) for n in names])
    )


def fold_retract(messages: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """Fold a retract log back into the table a consumer holds.

    Repeated messages (same position and flag) count once.  Per key, in
    order, an add sets the row and a retraction removes the row when it
    equals the retracted values.  The row left is the key's last add, unless
    a later retraction repeats it.

    One pass over the log: per (key, values) the latest add and the latest
    retraction (partial aggregation; one row per distinct state of a key),
    then per key the state of the latest add, kept when no retraction of
    that same state comes after it.
    """
    msgs = messages.dropDuplicates(order + ["is_add"])
    # A retraction sorts before the add of the same position.
    pos = F.struct(*[F.col(c) for c in order], F.col("is_add").cast("int").alias("_flag"))
    per_state = msgs.groupBy(*keys, F.struct(*[F.col(v) for v in values]).alias("_vals")).agg(
        F.max(F.when(F.col("is_add"), pos)).alias("_add"),
        F.max(F.when(~F.col("is_add"), pos)).alias("_ret"),
    )
    last = per_state.where(F.col("_add").isNotNull()).groupBy(*keys).agg(
        F.max_by(F.struct("_vals", "_add", "_ret"), F.col("_add")).alias("_last")
    )
    kept = last.where(F.col("_last._ret").isNull() | (F.col("_last._ret") < F.col("_last._add")))
    return kept.select(*keys, *[F.col(f"_last._vals.{v}").alias(v) for v in values])
