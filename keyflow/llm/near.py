"""Near-duplicate join: documents whose word shingles have a Jaccard similarity of 0.8 or more.

MinHash banding proposes candidates, and full shingle sets decide.  Documents
with the same shingle set are joined once, whatever the number of copies.
Band collisions link candidates into clusters; a cluster is compared in tiles
of bounded size, each with one matrix product, so links are counted without a
row per pair and a very large cluster is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.graph import components
from keyflow.llm.shingles import WordHashes, gram_sets, mix, text_slices
from keyflow.llm.tables import read, stored

TILE = 256  # different texts of a cluster that meet another TILE in one task
COLUMNS = 4096  # shingles per matrix product


def choose_bands(threshold: float, recall: float, max_hashes: int = 256) -> tuple[int, int]:
    """(bands, rows) with the most rows that still find a pair at ``threshold`` with
    probability ``recall``, within ``max_hashes``; more rows mean fewer false candidates."""
    for rows in range(max_hashes, 0, -1):
        bands = int(np.ceil(np.log(1 - recall) / np.log1p(-(threshold**rows))))
        if bands * rows <= max_hashes:
            return bands, rows
    raise ValueError("no banding reaches this recall; raise max_hashes")


def signatures(docs: DataFrame, bands: int, rows: int, n: int) -> DataFrame:
    """(doc_id, row_key, content, bands): content identifies the shingle set, 0 if it is empty."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordHashes()
        seeds = mix(np.arange(1, bands * rows + 1, dtype=np.uint64))
        for batch in batches:
            texts = batch["text"].tolist()
            for part in text_slices(texts, 1_000_000):
                grams, offsets = gram_sets(texts[part], words, n)
                filled = np.flatnonzero(np.diff(offsets))
                keys = np.zeros((len(filled), bands), np.uint64)
                content = np.zeros(len(offsets) - 1, np.uint64)
                if len(filled):
                    starts = offsets[filled]
                    content[filled] = np.add.reduceat(mix(grams), starts) | np.uint64(1)
                    for k, seed in enumerate(seeds):
                        least = np.minimum.reduceat((grams ^ seed) * (seed | np.uint64(1)), starts)
                        keys[:, k // rows] = mix(keys[:, k // rows] + least + seed)
                lists = [None] * len(content)
                for i, row in zip(filled, keys.view(np.int64)):
                    lists[i] = row
                out = batch.iloc[part][["doc_id", "row_key"]]
                yield out.assign(content=content.view(np.int64), bands=lists)

    rows_in = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    return rows_in.mapInPandas(sign, "doc_id long, row_key long, content long, bands array<long>")


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common elements of every two sets (each sorted and distinct)."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times[column] > 1  # others are in no intersection
    owner, column = owner[common], np.unique(column[common], return_inverse=True)[1]
    out = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        lo, hi = np.searchsorted(column, [start, start + COLUMNS])
        block = np.zeros((len(sets), COLUMNS), np.float32)
        block[owner[lo:hi], column[lo:hi] - start] = 1
        out += block @ block.T
    return out


def link_tile(tile: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links between the texts of one tile: per text the documents it is linked to, and
    the smallest text that it is connected with inside the tile.

    A tile of one block compares all its texts, a tile of two blocks each text
    of one with each of the other.
    """
    tile = tile.drop_duplicates("node").sort_values("node", ignore_index=True)
    sets = [np.frombuffer(g, np.uint64) for g in tile["grams"]]
    sizes = np.array([len(s) for s in sets], np.float64)
    shared = _shared(sets).astype(np.float64)
    linked = shared >= threshold * (sizes[:, None] + sizes - shared) - 1e-9
    np.fill_diagonal(linked, False)
    if tile["lo"][0] != tile["hi"][0]:
        block = tile["block"].to_numpy()
        linked &= block[:, None] != block
    root = np.arange(len(tile))
    while True:
        new = np.minimum(root, np.where(linked, root, len(tile)).min(axis=1))
        if (new == root).all():
            break
        root = new
    nodes = tile["node"].to_numpy()
    out = pd.DataFrame({"node": nodes, "links": linked @ tile["copies"].to_numpy(np.int64), "root": nodes[root]})
    return out[out["links"] > 0]


def near_duplicates(docs: DataFrame, threshold: float = 0.8, n: int = 5, recall: float = 0.999) -> DataFrame:
    """One row per row of ``docs``: (doc_id, row_key, class_id, n_links, kept).

    ``class_id`` is the smallest doc_id among the documents connected by links
    (its own without any), ``n_links`` the number of other documents at
    ``threshold`` or more, exact copies included, and ``kept`` is true for one
    different (doc_id, text) of each class; ``row_key`` is xxhash64(doc_id, text).  Texts of fewer than ``n`` words
    have one shingle; NULL, empty and blank texts are copies of each other.
    Repeated rows count as copies.
    """
    spark = docs.sparkSession
    signed = stored(spark, signatures(docs, *choose_bands(threshold, recall), n), "signatures")
    texts = signed.groupBy("content").agg(
        F.min(F.struct("doc_id", "row_key")).alias("least"), F.count("*").alias("copies"), F.any_value("bands").alias("bands")
    )
    banded = texts.select(F.col("content").alias("node"), F.posexplode("bands").alias("band", "key"))
    hubs = banded.groupBy("band", "key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last")
    edges = banded.join(hubs, ["band", "key"]).where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    clusters = components(spark, edges)
    sizes = clusters.groupBy("root").agg(F.ceil(F.count("*") / TILE).cast("int").alias("blocks"))
    members = (
        clusters.join(sizes, "root").join(texts.select(F.col("content").alias("node"), "least", "copies"), "node")
        .select("root", "node", "blocks", "copies", F.col("least.row_key").alias("row_key"))
    )

    def shingle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordHashes()
        for batch in batches:
            texts = batch.pop("text").tolist()
            for part in text_slices(texts):
                grams, offsets = gram_sets(texts[part], words, n)
                yield batch.iloc[part].assign(grams=[grams[a:b].tobytes() for a, b in zip(offsets, offsets[1:])])

    with_text = docs.select("text", F.xxhash64("doc_id", "text").alias("row_key")).join(members, "row_key")
    shingled = with_text.select("root", "node", "blocks", "copies", "text").mapInPandas(
        shingle, "root long, node long, blocks int, copies long, grams binary"
    )
    tiles = (
        shingled.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("root", F.least("block", "other").alias("lo"), F.greatest("block", "other").alias("hi"), "block", "node", "copies", "grams")
    )
    links = stored(
        spark,
        tiles.groupBy("root", "lo", "hi").applyInPandas(lambda tile: link_tile(tile, threshold), "node long, links long, root long"),
        "links",
    )
    joined = components(spark, links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    classes = (
        texts.select(F.col("content").alias("node"), "least", "copies").join(joined, "node", "left").join(counted, "node", "left")
        .select("node", F.coalesce("root", "node").alias("root"), "least", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    )
    first = classes.groupBy("root").agg(F.min("least").alias("first"))
    return (
        signed.select("doc_id", "row_key", F.col("content").alias("node")).join(classes.join(first, "root"), "node")
        .select(
            "doc_id", "row_key", F.col("first.doc_id").alias("class_id"), "n_links",
            F.struct("doc_id", "row_key").eqNullSafe(F.col("first")).alias("kept"),
        )
    )


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document: (doc_id, class_id, n_links)."""
    return near_duplicates(read(spark, base_dir, "documents")).select("doc_id", "class_id", "n_links")
