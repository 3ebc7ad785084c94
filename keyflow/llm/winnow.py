"""Winnowing fingerprints of texts, with DataFrame functions only.

Every ``GRAM`` consecutive characters are hashed; of every ``WINDOW`` consecutive
hashes the smallest is kept, the rightmost of equals, with its position.  Two
texts that share GRAM + WINDOW - 1 characters in a row therefore share a kept hash,
also where a script has no spaces between words.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.columns import let
from keyflow.llm.tables import read

GRAM, WINDOW = 8, 8
PIECE = 32  # hashes taken from one piece of a text: finding a character takes time in proportion to what is before it
POSITION_BITS = 24  # a kept number is the hash's upper 40 bits and its position from the end of the range
NO_ID = -(1 << 63)  # a NULL doc_id: after all others


def _plain(text: Column) -> Column:
    """The text as it is hashed.  What a character becomes does not depend on later ones, so
    texts that begin alike begin alike here too."""
    return F.regexp_replace(F.trim(F.replace(F.lower(text), F.lit("ς"), F.lit("σ"))), r"\s{2,}|[^\S ]", " ")


def _winnowed(plain: Column, start: Column) -> Column:
    """The kept hashes of ``plain``, which stands at position ``start`` of its text."""
    last = (1 << POSITION_BITS) - 1
    overlapping = F.lit(rf"(?s)(?=(.{{{GRAM},{PIECE + GRAM - 1}}})).{{1,{PIECE}}}")
    pieces = F.when(F.length(plain) < GRAM, F.array(plain)).otherwise(F.regexp_extract_all(plain, overlapping, F.lit(1)))

    def of_piece(piece: Column, n: Column) -> Column:
        first = F.pmod(start + n.cast("long") * PIECE, F.lit(last + 1))
        positions = F.sequence(first, first + F.greatest(F.length(piece) - GRAM, F.lit(0)))
        return F.transform(positions, lambda at, i: F.xxhash64(F.substring(piece, i + 1, F.lit(GRAM))).bitwiseOR(F.lit(last)) - at)

    def smallest(ranked: Column, span: int) -> Column:
        """From the smallest of every ``span`` hashes to that of every window."""
        if span == WINDOW:
            return F.slice(ranked, F.lit(1), F.greatest(F.size(ranked) - (WINDOW - 1), F.lit(1)))
        step = min(span, WINDOW - span)
        later = F.slice(ranked, F.lit(step + 1), F.size(ranked))
        return let(F.zip_with(ranked, later, lambda one, other: F.least(one, other)), lambda wider: smallest(wider, span + step))

    return let(F.flatten(F.transform(pieces, of_piece)), lambda ranked: F.array_distinct(smallest(ranked, 1)))


def fingerprint(text: Column) -> Column:
    """The kept hashes with their positions, as an array of long in text order.

    Case and the kind and amount of white space make no difference.  A text
    shorter than a gram has one hash, and one of fewer hashes than a window
    keeps the smallest; NULL and blank texts count as empty.
    """
    return let(_plain(F.coalesce(text, F.lit(""))), lambda plain: _winnowed(plain, F.lit(0)))


def edited_fingerprint(text: Column, kept: Column, unchanged: Column) -> Column:
    """``fingerprint(text)`` of an edited text that begins with ``unchanged``, as a text with the
    fingerprint ``kept`` does: only what follows is hashed anew.
    """
    last = (1 << POSITION_BITS) - 1
    position = lambda x: F.lit(last) - x.bitwiseAND(F.lit(last))

    def joined(s: Column) -> Column:
        # Windows around positions before ``border`` lie in the unchanged part.
        plain, border = s["plain"], s["border"]
        tail = F.substring(plain, border - WINDOW + 2, F.length(plain))
        before = F.filter(kept, lambda x: position(x) < border)
        after = F.filter(_winnowed(tail, (border - WINDOW + 1).cast("long")), lambda x: position(x) >= border)
        whole = (border < WINDOW) | (F.length(plain) > last)
        return F.when(whole, _winnowed(plain, F.lit(0))).otherwise(F.concat(before, after))

    border = F.length(F.rtrim(_plain(unchanged))) - (GRAM + WINDOW - 2)
    return let(F.struct(_plain(text).alias("plain"), border.alias("border")), joined)


def written(kept: Column) -> Column:
    """A fingerprint as text: eight base64 characters for each number.

    They stand for its upper 40 bits, the hash, and its lowest 8 bits, 255 less the
    position modulo 256.  The next position is at most WINDOW further on, so the whole positions
    follow from these.
    """
    packed = lambda x: F.shiftleft(F.shiftrightunsigned(x, POSITION_BITS), 8).bitwiseOR(x.bitwiseAND(F.lit(255)))
    data = F.unhex(F.array_join(F.transform(kept, lambda x: F.lpad(F.hex(packed(x)), 12, "0")), ""))
    return F.replace(F.base64(data), F.lit("\r\n"), F.lit(""))


def likeness(one: Column, other: Column) -> Column:
    """Jaccard similarity (0 to 1) of the hashes of two fingerprints, wherever they stand."""
    values = lambda kept: F.array_distinct(F.transform(kept, lambda x: F.shiftright(x, POSITION_BITS)))
    return let(
        F.struct(values(one).alias("a"), values(other).alias("b")),
        lambda s: let(
            F.size(F.array_intersect(s["a"], s["b"])), lambda common: common / (F.size(s["a"]) + F.size(s["b"]) - common)
        ),
    )


def with_next(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with ``kept``, the text's fingerprint, and ``next``, the (text,
    kept) of the document with the next smaller doc_id, for the last one those of the first.

    Documents are ordered in ranges of ids with about as many rows each.  Every
    range gets the first document of the range after it as a last row, so no
    task needs more than its own range.  Equal ids are ordered by a hash of the text.
    """
    spark = docs.sparkSession
    ordered = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(NO_ID)).alias("at"), F.xxhash64("text").alias("tie"))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = ordered.select(F.col("at").cast("double").alias("id"))
    cuts = sorted({*ids.approxQuantile("id", [i / ranges for i in range(1, ranges)], 0.1 / ranges)})
    splits = [float("-inf"), *cuts, float("inf")]
    if len(splits) < 3:
        splits.insert(1, 0.0)
    ranged = Bucketizer(splits=splits, inputCol="id", outputCol="range").transform(ordered.withColumn("id", F.col("at").cast("double"))).drop("id")
    ranged = ranged.withColumn("range", F.col("range").cast("int"))
    heads = ranged.groupBy("range").agg(F.max(F.struct("at", "tie")).alias("head"))
    # One row per range; the range above takes the head, the lowest one takes the very first.
    around = Window.orderBy("range")
    before = heads.select(
        F.coalesce(F.lead("range").over(around), F.min("range").over(Window.partitionBy())).alias("before"), "head.at", "head.tie"
    )
    # There are no more heads than ranges, so the texts need not be shuffled to find theirs.
    added = ordered.join(F.broadcast(before), ["at", "tie"]).dropDuplicates(["before"])
    rows = ranged.withColumn("added", F.lit(False)).unionByName(
        added.select("doc_id", "text", "at", "tie", F.col("before").alias("range"), F.lit(True).alias("added"))
    )
    following = Window.partitionBy("range").orderBy("added", F.desc("at"), F.desc("tie"))
    # Dealt and sorted before the fingerprints are taken, which would take more disk than the texts.
    dealt = rows.repartition("range").sortWithinPartitions("range", "added", F.desc("at"), F.desc("tie"))
    return (
        dealt.withColumn("kept", fingerprint(F.col("text")))
        .withColumn("next", F.lead(F.struct("text", "kept")).over(following))
        .where("NOT added").select("doc_id", "text", "kept", "next")
    )


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every text and of its edited copy, and how alike they are.

    The edited copy has its last third replaced by the beginning of the next document.
    """
    docs = read(spark, base_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = F.length("text")
    third = F.floor(size / 3).cast("int")
    edited = with_next(docs).withColumn(
        "edited", F.concat(F.substring("text", F.lit(1), size - third), F.substring(F.col("next.text"), F.lit(1), third))
    )
    unchanged = F.substring("text", F.lit(1), size - third)
    edited = edited.withColumn("edited_kept", edited_fingerprint(F.col("edited"), F.col("kept"), unchanged))
    return edited.select(
        "doc_id", size.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        written(F.col("kept")).alias("fingerprint"), written(F.col("edited_kept")).alias("edited_fingerprint"),
        likeness(F.col("kept"), F.col("edited_kept")).alias("near_edited"),
        likeness(F.col("kept"), F.col("next.kept")).alias("near_next"),
    )
