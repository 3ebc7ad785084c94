"""Connected components of an edge table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.tables import stored


def _contract(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step over edges (a, b) with a > b.

    Each step links a node's neighbours to the smallest of them, so that a
    component shrinks towards a star around its smallest node.
    """
    both = edges.union(edges.select("b", "a")).toDF("u", "v")
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    large = both.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(least, "a")
    return small.where("b <> m").select("b", "m").union(least.select("a", "m")).toDF("a", "b").distinct()


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b long): root is the component's smallest node.

    Every step is written to the shared folder, which keeps plans short and
    work safe when executors are lost.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    mark = None
    while True:
        edges = stored(spark, edges, "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark, edges = now, _contract(edges)
    return edges.union(edges.select("b", "b").distinct()).toDF("node", "root")
