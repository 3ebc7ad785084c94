"""Frequent items in bounded memory: mergeable Misra-Gries summaries.

Each partition keeps at most ``k`` counters.  A batch of items is counted
(vectorised), added to the summary, and when more than ``k`` counters remain
the (k+1)-th largest count is subtracted from all of them and the
non-positive ones are dropped.  An item with more than n/(k+1) of a
partition's n items keeps a counter, and every counter undercounts by at most
n/(k+1) (Misra and Gries 1982; Agarwal et al., "Mergeable Summaries", 2012).

Summed over partitions, the counters undercount an item by at most N/(k+1).
With k + 1 >= 2/share, every item holding ``share`` of all N items has a
summed counter of at least share*N/2, and at most 2/share items can reach
that, so the candidates form a table of proven size: small enough to
broadcast for an exact recount.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _reduce(counts: pd.Series, k: int) -> pd.Series:
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    kept = counts - cut
    return kept[kept > 0]


def partition_summaries(items: DataFrame, col: str, k: int) -> DataFrame:
    """One Misra-Gries summary of at most ``k`` (item, count) rows per partition."""
    from keyflow.session import ship_package

    ship_package(items.sparkSession)

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch[col].value_counts(dropna=False)
            summary = _reduce(summary.add(counts, fill_value=0).astype("int64"), k)
        yield pd.DataFrame({col: summary.index.astype(object), "count": summary.to_numpy(dtype="int64")})

    return items.select(col).mapInPandas(summarise, f"{col} string, count bigint")


def heavy_hitters(items: DataFrame, col: str, share: float) -> DataFrame:
    """Items making up at least ``share`` of all rows, with their exact counts.

    Memory per task is bounded by the summary size; the only shuffles carry
    summaries and the counts of at most 2/share candidates.
    """
    k = math.ceil(2 / share)
    total = items.count()
    summed = partition_summaries(items, col, k).groupBy(col).agg(F.sum("count").alias("_c"))
    candidates = summed.where(F.col("_c") >= share * total / 2).select(col)
    exact = (
        items.select(col)
        .join(F.broadcast(candidates), col, "left_semi")
        .groupBy(col)
        .agg(F.count("*").alias("count"))
    )
    return exact.where(F.col("count") >= share * total)
