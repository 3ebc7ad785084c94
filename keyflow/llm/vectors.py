"""Exact top-k inner products with a ball tree per shard of the vectors.

Vectors are dealt into shards of bounded size.  A first shard gives each query
a k-th score that the final one can only exceed; all other shards start from
it.  In a shard, branch and bound visits the tree's nodes in the order of the
largest inner product that their ball allows, and stops below the k-th score.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.tables import read, stored

SHARD = 8_192  # vectors of a tree
QUERY_BLOCK = 16_384  # queries that meet a shard at once
LEAF = 128


class BallTree:
    """Balls around halves of the vectors, halved again down to ``LEAF`` vectors."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.arange(len(vectors))
        self.children: list[tuple[int, int] | None] = []
        self.ranges: list[tuple[int, int]] = []
        centres, radii = [], []
        todo = [(0, len(vectors), None)]
        while todo:
            start, end, parent = todo.pop()
            node, rows = len(centres), vectors[self.order[start:end]]
            if parent is not None:
                self.children[parent] = (*(self.children[parent] or ()), node)
            centres.append(rows.mean(axis=0))
            radii.append(np.sqrt(((rows - centres[-1]) ** 2).sum(axis=1).max()))
            self.ranges.append((start, end))
            self.children.append(None)
            if end - start > LEAF:
                half = (end - start) // 2
                axis = np.argmax(np.ptp(rows, axis=0))
                self.order[start:end] = self.order[start:end][np.argpartition(rows[:, axis], half)]
                todo += [(start, start + half, node), (start + half, end, node)]
        self.centres, self.radii = np.array(centres), np.array(radii)
        self.vectors = vectors[self.order]

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Largest inner product that each query can have in each node, with room for rounding."""
        lengths = np.sqrt((queries**2).sum(axis=1))[:, None]
        bounds = queries @ self.centres.T + lengths * self.radii
        return bounds + 1e-9 * (1 + lengths * (self.radii + np.sqrt((self.centres**2).sum(axis=1))))


def search(ids: np.ndarray, tree: BallTree, query: int, vector: np.ndarray, bounds: np.ndarray, k: int, floor: float):
    """The shard's ``k`` best (score, id) for one query that are no worse than ``floor``."""
    scores, found = np.zeros(0), np.zeros(0, np.int64)
    heap = [(-bounds[0], 0)]
    while heap and -heap[0][0] >= floor:
        node = heapq.heappop(heap)[1]
        if tree.children[node]:
            for child in tree.children[node]:
                heapq.heappush(heap, (-bounds[child], child))
            continue
        start, end = tree.ranges[node]
        near, score = ids[start:end], tree.vectors[start:end] @ vector
        good = (score >= floor) & (near != query)
        scores, found = np.append(scores, score[good]), np.append(found, near[good])
        if len(scores) > k:
            best = np.lexsort((found, -scores))[:k]
            scores, found = scores[best], found[best]
        if len(scores) == k:
            floor = max(floor, scores.min())
    return scores, found


def _search_shard(vectors: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    rows = []
    if len(vectors) and len(queries):
        tree = BallTree(np.array(vectors["vector"].tolist(), np.float64))
        ids = vectors["vec_id"].to_numpy()[tree.order]
        asked = np.array(queries["asked"].tolist(), np.float64)
        for start in range(0, len(asked), 1024):
            part = asked[start : start + 1024]
            for i, bounds in enumerate(tree.bounds(part), start):
                query, floor = queries["query_id"][i], queries["floor"][i]
                scores, found = search(ids, tree, query, asked[i], bounds, k, floor)
                rows += zip([query] * len(found), found.tolist(), scores.astype(np.int64).tolist())
    return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` largest inner products, ties to smaller ids.

    Both tables are (vec_id long, vector array<long>); a vector is compared
    with the queries of its own length, and not with a query of its own id.
    Rows without an id or with a repeated one count as given.
    """
    spark = vectors.sparkSession
    n_vectors, n_queries = vectors.count(), queries.count()
    shards, blocks = max(1, -(-n_vectors // SHARD)), max(1, -(-n_queries // QUERY_BLOCK))
    dealt = lambda df, n, name: df.where("vec_id IS NOT NULL").withColumn("dims", F.size("vector")).withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(n)))
    sharded, asked = dealt(vectors, shards, "shard"), dealt(queries, blocks, "block")
    asked = asked.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("asked"), F.col("dims").alias("dims"), "block")

    def scores(first: int, last: int, asked: DataFrame) -> DataFrame:
        """Every query against the shards from ``first`` to before ``last``."""
        each = asked.withColumn("shard", F.explode(F.sequence(F.lit(first), F.lit(last - 1)).cast("array<long>")))
        held = sharded.where((F.col("shard") >= first) & (F.col("shard") < last)).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))
        keys = ["dims", "shard", "block"]
        return held.groupBy(keys).cogroup(each.groupBy(keys)).applyInPandas(
            lambda a, b: _search_shard(a, b, k), "query_id long, vec_id long, score long"
        )

    found = stored(spark, scores(0, 1, asked.withColumn("floor", F.lit(float("-inf")))), "scores")
    if shards > 1:
        floors = found.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).cast("double").alias("least"))
        known = asked.join(floors, "query_id", "left")
        known = known.withColumn("floor", F.coalesce("least", F.lit(float("-inf")))).drop("least")
        found = found.union(scores(1, shards, known))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten largest inner products of every hundredth embedding, in steps of 1/1024."""
    table = read(spark, base_dir, "embeddings")
    usable = "embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    whole = table.where(usable).select("vec_id", F.expr("transform(embedding, x -> floor(1024 * double(x)))").alias("vector"))
    return top_k(whole, whole.where("vec_id % 100 = 0"), 10)
