"""How text filters interact: what each removes in every order, and its fair share.

Each document fails a subset of the filters.  Counting documents per subset
gives the removal game: the documents that a coalition of filters removes
together.  Its Hart-Mas-Colell potential, built from small coalitions to large
ones, yields a filter's Shapley value as the grand potential minus the potential
without that filter, and differences between coalitions are the steps of every
order in which the filters can run.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.tables import read, stored

COUNTS = ["docs", "good", "toxic"]
AUDIT_SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def quality_filters(text: Column) -> dict[str, Column]:
    """Failure conditions: A few words, B repetitive, C many capitals, D markup signs."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+", -1), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 2 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def removal_game(fails: dict[int, int], filters: int) -> list[int]:
    """Documents that each coalition removes, from the documents per set of failed filters."""
    return [sum(n for failed, n in fails.items() if failed & coalition) for coalition in range(1 << filters)]


def potentials(removed: list[int]) -> list[int]:
    """The Hart-Mas-Colell potential of each coalition, times the factorial of its size.

    The factor keeps all values whole numbers.
    """
    out = [0] * len(removed)
    for coalition in range(1, len(removed)):
        members = [i for i in range(coalition.bit_length()) if coalition >> i & 1]
        out[coalition] = factorial(len(members) - 1) * removed[coalition] + sum(out[coalition ^ 1 << i] for i in members)
    return out


def audit_part(fails: dict[str, dict[int, int]], letters: str) -> pd.DataFrame:
    """Every step of every order: ``fails`` holds, per count of COUNTS, the documents per
    set of failed filters (bit i: the filter ``letters[i]``)."""
    n = len(letters)
    everyone = (1 << n) - 1
    removed, good, toxic = (removal_game(fails[c], n) for c in COUNTS)
    total = sum(fails["docs"].values())
    potential = potentials(removed)
    rows = []
    for order in permutations(range(n)):
        before = 0
        for step, i in enumerate(order, 1):
            after, rest = before | 1 << i, everyone ^ 1 << i
            gone = removed[after] - removed[before]
            rows.append((
                "".join(letters[k] for k in order), step, total - removed[after], gone, removed[1 << i] - gone,
                removed[everyone] - removed[rest], good[after] - good[before], toxic[after] - toxic[before],
                potential[everyone] - n * potential[rest],
            ))
            before = after
    return pd.DataFrame(rows, columns=[f.split()[0] for f in AUDIT_SCHEMA.split(", ")[1:]])


def audit_filters(docs: DataFrame, labels: DataFrame, filters: dict[str, Column], copies: str) -> DataFrame:
    """Every step of every order of the filters, per ``source`` of ``docs``: AUDIT_SCHEMA.

    ``filters`` maps a letter to a failure condition over column ``text``, and
    the filter ``copies`` fails each text that a smaller doc_id holds too.
    ``shapley`` is summed over all orders.  ``labels`` (doc_id, quality,
    toxic) marks good and toxic documents; without a label a document is
    neither, and with several any mark counts.  A NULL text is empty and a NULL
    source is ''.  Of repeated rows all but one are copies, and a row without
    doc_id is a copy of any row that has one.  No documents give no rows.
    """
    spark = docs.sparkSession
    letters = "".join(filters) + copies
    copy_bit = 1 << len(filters)
    text = F.coalesce("text", F.lit("")).alias("text")
    failed = sum((F.when(c, F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(filters.values())), F.lit(0))
    judged = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text).select(
        "doc_id", "part", F.sha2("text", 256).alias("content"), failed.alias("failed")
    )
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    marked = judged.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    # Short rows from here on; the texts are read once.
    marked = stored(spark, marked.withColumn("docs", F.lit(1)), "judged")
    place = [F.col("doc_id").isNull().alias("last"), "doc_id", "part", "failed", *COUNTS]
    firsts = marked.groupBy("content").agg(F.min(F.struct(*place)).alias("first")).select("first.*")

    def counted(rows: DataFrame) -> DataFrame:
        return rows.groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in COUNTS])

    # Everyone is a copy but the first of each text, which moves to the set without that bit.
    as_copies = counted(marked).withColumn("failed", F.col("failed") + copy_bit)
    first = counted(firsts)
    moved = first.select("part", F.col("failed") + copy_bit, *[-F.col(c) for c in COUNTS])
    sets = as_copies.union(first).union(moved)
    parts = sets.groupBy("part").agg(F.collect_list(F.struct("failed", *COUNTS)).alias("sets"))

    def audit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, rows in zip(batch["part"], batch["sets"]):
                fails = pd.DataFrame([tuple(r[c] for c in ("failed", *COUNTS)) for r in rows], columns=["failed", *COUNTS])
                table = audit_part({c: s.to_dict() for c, s in fails.groupby("failed").sum().items()}, letters)
                table.insert(0, "part", part)
                yield table

    return parts.mapInPandas(audit, AUDIT_SCHEMA)


def document_filter_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The audit of five filters (few words, repetitive, capitals, markup signs, copies) per source."""
    return audit_filters(
        read(spark, base_dir, "documents"), read(spark, base_dir, "labels"), quality_filters(F.col("text")), copies="E"
    )
