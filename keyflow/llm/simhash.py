"""SimHash near duplicates: fingerprints that differ in few bits, found by their bit counts.

A fingerprint is cut into 16 segments of 4 bits and mapped to the number of one
bits in each.  The Manhattan distance between two such count vectors is never
more than the number of differing bits, so a range join on a grid of count
vectors finds every pair within reach, and the fingerprints decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.graph import components
from keyflow.llm.shingles import text_slices
from keyflow.llm.tables import read, stored

SEGMENTS = range(0, 64, 4)  # where each segment starts
EVEN_BITS = 0x5555555555555555
EVEN_PAIRS = 0x3333333333333333
BLOCK = 1 << 16  # hashes whose bits are counted at once


def shingle_hashes(text: bytes, n: int, seed: int) -> np.ndarray:
    """XXH64 of every ``n``-word shingle of an ASCII-lower-cased text, repeats included."""
    data = b" ".join(text.lower().split())
    if not data:
        return np.empty(0, np.uint64)
    gaps = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)
    starts, ends = [0, *(gaps + 1).tolist()], [*gaps.tolist(), len(data)]
    last = min(n, len(ends)) - 1
    digest = xxhash.xxh64_intdigest
    return np.array([digest(data[a:b], seed) for a, b in zip(starts, ends[last:])], np.uint64)


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are those set in more than half of ``hashes``."""
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), BLOCK):
        block = hashes[start : start + BLOCK]
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, n: int = 3, seed: int = 42) -> DataFrame:
    """(doc_id, fingerprint long) of every row; texts without words have fingerprint zero."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.pop("text").tolist()
            for part in text_slices(texts):
                values = [majority_bits(shingle_hashes(t or b"", n, seed)) for t in texts[part]]
                yield batch.iloc[part].assign(fingerprint=np.array(values, np.int64))

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInPandas(sign, "doc_id long, fingerprint long")


def segment_counts(bits: Column) -> Column:
    """The number of one bits in each 4-bit segment, packed into the same segments."""
    shifted = F.shiftrightunsigned(bits, 1)
    pairs = F.shiftleft(bits.bitwiseAND(shifted).bitwiseAND(F.lit(EVEN_BITS)), 1).bitwiseOR(
        bits.bitwiseXOR(shifted).bitwiseAND(F.lit(EVEN_BITS))
    )
    return pairs.bitwiseAND(F.lit(EVEN_PAIRS)) + F.shiftrightunsigned(pairs, 2).bitwiseAND(F.lit(EVEN_PAIRS))


def grid_cells(counts: Column) -> Column:
    """The grid points within distance one of a count vector.

    Two vectors at distance two or less have such a point in common.
    """
    count = {s: F.shiftrightunsigned(counts, s).bitwiseAND(F.lit(15)) for s in SEGMENTS}
    up = [F.when(count[s] < 4, counts + F.lit(1 << s)) for s in SEGMENTS]
    down = [F.when(count[s] > 0, counts - F.lit(1 << s)) for s in SEGMENTS]
    return F.array_compact(F.array(counts, *up, *down))


def near_fingerprints(prints: DataFrame) -> DataFrame:
    """Links (a, b) between the ``node`` values of different fingerprints that differ in one or two bits.

    ``prints`` (node, fingerprint) holds each fingerprint once.
    """
    counted = prints.withColumn("counts", segment_counts(F.col("fingerprint")))
    cells = counted.select("node", "fingerprint", F.explode(grid_cells(F.col("counts"))).alias("cell"))
    left = cells.select("cell", F.col("node").alias("a"), F.col("fingerprint").alias("x"))
    right = cells.select("cell", F.col("node").alias("b"), F.col("fingerprint").alias("y"))
    close = (F.col("x") < F.col("y")) & (F.bit_count(F.col("x").bitwiseXOR(F.col("y"))) <= 2)
    # Up to 33 cells come from one small stored row, so the stored size would wrongly make this a broadcast.
    return left.join(right.hint("merge"), (left["cell"] == right["cell"]) & close).select("a", "b").distinct()


def simhash_components(docs: DataFrame, n: int = 3, seed: int = 42) -> DataFrame:
    """(doc_id, fingerprint long, component_id) of every row of ``docs``.

    Rows whose fingerprints differ in two bits or fewer are linked;
    ``component_id`` is the smallest doc_id that links lead to.  Texts shorter
    than ``n`` words have one shingle, all of their words; NULL, empty and blank texts
    have fingerprint zero and are linked like any other.  A row without doc_id
    joins the component of its fingerprint, but links no others: its
    component is NULL if no row with a doc_id has that fingerprint.
    """
    spark = docs.sparkSession
    signed = stored(spark, fingerprints(docs, n, seed), "simhash")
    prints = stored(spark, signed.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "prints")
    joined = components(spark, near_fingerprints(prints))
    # Stored, so that a fingerprint of very many documents can be split in the last join.
    roots = stored(spark, prints.join(joined, "node", "left").select("fingerprint", F.coalesce("root", "node").alias("component_id")), "roots")
    return signed.join(roots, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def document_simhashes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate component of every document."""
    found = simhash_components(read(spark, base_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
