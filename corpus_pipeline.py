"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder of the tables) and returns a DataFrame that
is written as Parquet and read again as the next stage's documents.  All but the
last return the columns of their input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm import near, packing, pii, quality, repeats
from keyflow.llm.tables import read, stored
from keyflow.llm.tokens import Vocabulary


def _with_text(docs: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """``docs`` with another text, and ``n_chars``, where there is one, counted anew."""
    docs = docs.withColumn("text", text)
    return (docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in columns else docs).select(columns)


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = quality.learnable_labels(read(spark, base_dir, "labels"))
    return quality.score_quality(docs, labels, column="_keyflow_score").where("_keyflow_score >= 0.7").drop("_keyflow_score")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each class of near duplicates, the one with the smallest doc_id."""
    rest = near.near_duplicates(docs).where("NOT kept").select(F.col("row_key").alias("_keyflow_row"))
    keyed = docs.withColumn("_keyflow_row", F.xxhash64("doc_id", "text"))
    return keyed.join(rest, "_keyflow_row", "left_anti").dropDuplicates(["_keyflow_row"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Texts without the passages of 100 bytes or more that an earlier text has."""
    doc_id, tag = repeats.text_key()
    cut = repeats.cut_repeats(docs).select(F.struct("doc_id", "tag").alias("_keyflow_key"), F.col("text").alias("_keyflow_cut"))
    joined = docs.withColumn("_keyflow_key", F.struct(doc_id, tag)).join(cut, "_keyflow_key", "left")
    return _with_text(joined, F.coalesce("_keyflow_cut", "text"), docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Texts with surrogates for personal data."""
    return _with_text(pii.pseudonymize(docs, pii.surrogate_key(spark)), F.col("text"), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The pieces of the documents in sequences of at most 1,024 tokens."""
    return packing.pack_documents(docs, Vocabulary.read())


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeated_passages),
    ("personal data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The packed sequences of the documents under ``base_dir``."""
    docs = read(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
