"""Text quality: random-indexing word vectors, pooled per document, and a small network.

Every word is described by two terms: the word itself and its form (``Aa``,
``A!!``, ``|``, or a mark for the repetition of the word before it).  A term
has a fixed sparse random *index vector*; its *word vector* is the sum of the
index vectors of the terms next to it over the whole corpus.  A document is the
mean of its terms' word vectors, which a two-layer network maps to the
probability that the text is good, calibrated with a temperature.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.shingles import mix, text_slices
from keyflow.llm.tables import held_out, read

# Terms hash into a table of fixed size, so that it can be sent to every worker
# whatever the corpus: 4 MB of vectors.
WORD_SLOTS, FORM_SLOTS, DIMS = 1 << 15, 1 << 10, 32
SLOTS = WORD_SLOTS + FORM_SLOTS
REPEAT = SLOTS - 1
NONZERO = 2  # +1 or -1 entries of an index vector
HIDDEN = 32
SLICE_CHARS = 1_000_000


def _form(word: str) -> str:
    """Letters by case, digits as 0, at most two of the same sign: ``ERE!!!`` is ``A!!``."""
    if word.isalpha():
        return "a" if word.islower() else "A" if word.isupper() else "Aa" if word[1:].islower() else "aA"
    shape = "".join("A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c for c in word[:64])
    return re.sub(r"([Aa0])\1+", r"\1", re.sub(r"(.)\1{2,}", r"\1\1", shape))


def _slot(term: str, slots: int) -> int:
    return crc32(term.encode("utf-8", "surrogatepass")) % slots


class _Terms(dict):
    """(word slot, form slot) of a word as one number, remembered while the worker lives."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        slot = _slot(word.lower(), WORD_SLOTS)
        form = WORD_SLOTS + _slot(_form(word), FORM_SLOTS - 1)
        value = self[word] = slot * SLOTS + form
        return value


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Dimension and sign of the nonzero entries of each slot's index vector."""
    bits = mix(np.arange(1, SLOTS * NONZERO + 1, dtype=np.uint64).reshape(SLOTS, NONZERO))
    return (bits % np.uint64(DIMS)).astype(np.int64), np.where(bits >> np.uint64(63), 1, -1).astype(np.float64)


def _terms_of(texts: list, terms: _Terms) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word slots, form slots and offsets of the texts' words."""
    split = [(t or "").split() for t in texts]
    offsets = np.concatenate([[0], np.cumsum([len(s) for s in split])]).astype(np.int64)
    both = np.fromiter((terms[w] for s in split for w in s), np.int64, offsets[-1])
    words, forms = both // SLOTS, both % SLOTS
    again = np.zeros(len(both), bool)
    again[1:] = both[1:] == both[:-1]
    again[offsets[:-1][np.diff(offsets) > 0]] = False
    return words, np.where(again, REPEAT, forms), offsets


def word_vector_sums(docs: DataFrame) -> DataFrame:
    """Per term slot the summed index vectors of its neighbours, over all texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms, (dims, signs) = _Terms(), _index_vectors()
        total = np.zeros(SLOTS * DIMS)
        for batch in batches:
            texts = batch["text"].tolist()
            for part in text_slices(texts):
                words, forms, offsets = _terms_of(texts[part], terms)
                inside = np.ones(max(len(words) - 1, 0), bool)
                ends = offsets[1:-1]
                inside[ends[(ends > 0) & (ends < len(words))] - 1] = False
                left = np.flatnonzero(inside)
                cells, weights = [], []
                for at, near in ((left, left + 1), (left + 1, left)):
                    for context in (words[near], forms[near]):
                        for target in (words[at] * DIMS, forms[at] * DIMS):
                            for k in range(NONZERO):
                                cells.append(target + dims[context, k])
                                weights.append(signs[context, k])
                total += np.bincount(np.concatenate(cells), np.concatenate(weights), len(total))
        table = total.reshape(SLOTS, DIMS).astype(np.int64)
        slots = np.flatnonzero(table.any(axis=1))
        yield pd.DataFrame(table[slots], columns=names).assign(slot=slots)

    names = [f"d{i}" for i in range(DIMS)]
    schema = ", ".join(f"{n} long" for n in names) + ", slot long"
    return docs.select("text").mapInPandas(count, schema).groupBy("slot").agg(*[F.sum(n).alias(n) for n in names])


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit word vectors of all slots; the table's size does not depend on the corpus."""
    rows = word_vector_sums(docs).toPandas()
    vectors = np.zeros((SLOTS, DIMS), np.float32)
    if len(rows):
        sums = rows.drop(columns="slot").to_numpy(np.float64)
        vectors[rows["slot"]] = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return vectors


def _pooled(texts: list, vectors: np.ndarray, terms: _Terms) -> np.ndarray:
    """Mean word vector and mean form vector of each text; zeros where it has no word."""
    out = np.zeros((len(texts), 2 * DIMS), np.float32)
    for part in text_slices(texts, SLICE_CHARS):
        words, forms, offsets = _terms_of(texts[part], terms)
        filled = np.flatnonzero(np.diff(offsets))
        if len(filled):
            for half, slots in enumerate((words, forms)):
                sums = np.add.reduceat(vectors[slots], offsets[filled], axis=0)
                out[part.start + filled, half * DIMS : (half + 1) * DIMS] = sums / np.diff(offsets)[filled, None]
    return out


@dataclass
class Network:
    """Two layers with a temperature: sigmoid((tanh(x A + a) B + b) / temperature)."""

    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        a, a0, b, b0 = self.layers
        return np.tanh((x - self.mean) / self.scale @ a + a0) @ b + b0[0]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -50, 50)))


def fit_network(x: np.ndarray, y: np.ndarray, steps: int = 400, seed: int = 7) -> Network:
    """Fit by Adam on four fifths of the rows; choose the temperature on the rest.

    Without rows of both classes every text gets the rows' share of good ones
    (one half where there are no rows).
    """
    random = np.random.default_rng(seed)
    width = x.shape[1]
    layers = [random.normal(0, width**-0.5, (width, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)]
    if len(set(y.tolist())) < 2:
        layers[3][0] = 0.0 if not len(y) else 6.0 if y[0] else -6.0
        return Network(np.zeros(width), np.ones(width), layers)
    order = random.permutation(len(y))
    rest, train = order[: len(y) // 5], order[len(y) // 5 :]
    net = Network(x[train].mean(0), x[train].std(0) + 1e-3, layers)
    z, target = (x[train] - net.mean) / net.scale, y[train]
    first, second = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    for step in range(1, steps + 1):
        hidden = np.tanh(z @ layers[0] + layers[1])
        error = (1 / (1 + np.exp(-np.clip(hidden @ layers[2] + layers[3][0], -50, 50))) - target) / len(target)
        back = np.outer(error, layers[2]) * (1 - hidden**2)
        slopes = [z.T @ back + 1e-4 * layers[0], back.sum(0), hidden.T @ error + 1e-4 * layers[2], error.sum(keepdims=True)]
        for p, g, m, v in zip(layers, slopes, first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    if len(rest):
        sign = np.where(y[rest] > 0, -1, 1) * net.logits(x[rest])
        grid = np.geomspace(0.25, 8, 41)
        net.temperature = float(grid[np.argmin([np.logaddexp(0, sign / t).mean() for t in grid])])
    return net


def score_quality(docs: DataFrame, labelled: DataFrame, max_labelled: int = 20_000, column: str = "score") -> DataFrame:
    """``docs`` with ``column``, the probability (0 to 1) that a text is of good quality.

    ``labelled`` holds (doc_id, quality 0 or 1) of documents to learn from; the
    network is fitted on at most ``max_labelled`` of them, drawn by a hash of
    the id.  The word vectors come from all texts of ``docs``.  NULL and empty
    texts are scored like any other, as a text without words; labels that are
    NULL, or whose document is missing, are not used.
    """
    spark = docs.sparkSession
    vectors = spark.sparkContext.broadcast(word_vectors(docs))
    chosen = (
        labelled.where("quality IS NOT NULL AND doc_id IS NOT NULL")
        .groupBy("doc_id").agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    )

    def pool(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms = _Terms()
        for batch in batches:
            pooled = _pooled(batch["text"].tolist(), vectors.value, terms)
            yield pd.DataFrame({"quality": batch["quality"], "vector": list(pooled)})

    # At most max_labelled ids and vectors: both fit anywhere.
    sample = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .select("text", F.col("quality").cast("int").alias("quality"))
        .mapInPandas(pool, "quality int, vector array<float>").toPandas()
    )
    x = np.array(sample["vector"].tolist(), np.float64).reshape(len(sample), 2 * DIMS)
    order = np.lexsort(x.T)  # the fit must not depend on the order in which rows arrive
    network = fit_network(x[order], sample["quality"].to_numpy(np.float64)[order])

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        terms = _Terms()
        for texts in batches:
            yield pd.Series(network.probability(_pooled(texts.tolist(), vectors.value, terms)))

    return docs.withColumn(column, score("text"))


def learnable_labels(labels: DataFrame) -> DataFrame:
    """The labels outside the held-out quarter of the documents."""
    return labels.where(~held_out(F.col("doc_id"), 4, 2)).select("doc_id", "quality")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document: (doc_id, held_out, score, predicted)."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, learnable_labels(read(spark, base_dir, "labels")))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id"), 4, 2).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )
