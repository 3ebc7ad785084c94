"""Interpolated modified Kneser-Ney n-gram model: counted by Spark, memory-mapped by its workers.

Words are known by 64-bit hashes.  Tasks count n-grams of the highest order and
send them to shards; each shard sums them and derives from them the next lower order,
whose counts say how many different words stand before an n-gram.  So it goes on
down to single words.  Each shard writes its n-grams as a sorted array of hashes
to the shared folder.  To score texts, workers map those files into memory and
look hashes up by binary search, so a model may be larger than a worker's memory.

A table of n-grams is one array of 64-bit numbers with a column for each n-gram: first the
rows of its words, then those of its numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.shingles import WordHashes, mix, text_slices
from keyflow.llm.tables import held_out, read, stored
from keyflow.session import scratch_path

ORDER = 3
START, END = np.uint64(2), np.uint64(1)
FLUSH_TOKENS = 4_000_000  # tokens that a task counts before it sends their n-grams on
SHARD_CHARS = 16_000_000  # characters of text for each shard
_STEP = np.uint64(0x9E3779B97F4A7C15)
# The numbers of an n-gram below the highest order: its count, then as a context the sum of the
# counts after it and how many of them are 1, 2 and more, then its occurrences.
COUNT, TOTAL, ONCE, TWICE, MORE, OCCURRENCES = range(6)


def padded_words(texts: list, hashes: WordHashes, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words, places, offsets): each text's words and one end behind ``order`` - 1 starts.

    ``places`` are those of words and ends, and ``offsets`` says where each text's begin
    among them.  Only A-Z are lower-cased, and only ASCII white space separates words.
    """
    split = [(t or "").encode().lower().split() for t in texts]
    lengths = np.array([len(s) + 1 for s in split])
    offsets = np.append(0, np.cumsum(lengths))
    places = np.arange(offsets[-1]) + np.repeat(np.arange(1, len(texts) + 1) * (order - 1), lengths)
    words = np.full(offsets[-1] + len(texts) * (order - 1), START)
    words[places] = END
    inside = np.ones(len(places), bool)
    inside[offsets[1:] - 1] = False
    words[places[inside]] = hashes.of([w for s in split for w in s])
    return words, places, offsets


def _ending_at(words: np.ndarray, places: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` words up to each place."""
    return np.stack([words[places - back] for back in range(n - 1, -1, -1)])


def _keys(grams: np.ndarray) -> np.ndarray:
    keys = grams[0]
    for words in grams[1:]:
        keys = mix(keys * _STEP + words)
    return keys


def _shards(grams: np.ndarray, bits: int) -> np.ndarray:
    """Where n-grams are kept.

    Those with the same inner words mostly meet in one shard, so that few partial counts
    of the lower order leave it; the first word splits them over sixteen.
    """
    places = mix(_keys(grams) + _STEP) if len(grams) < 3 else mix(_keys(grams[1:-1]) + (grams[0] & np.uint64(15)))
    return (places >> np.uint64(63 - bits) >> np.uint64(1)).astype(np.uint16 if bits <= 16 else np.int64)


def _summed(table: np.ndarray, n: int) -> np.ndarray:
    """One column for each n-gram, sorted so that those with the same context are neighbours."""
    if not table.shape[1]:
        return table
    table = table[:, np.lexsort(np.concatenate([table[n - 1 : n], table[: n - 1]]))]
    heads = _heads(table[:n])
    return np.concatenate([table[:n, heads], np.add.reduceat(table[n:], heads, axis=1)])


def _heads(rows: np.ndarray) -> np.ndarray:
    """Where columns differ from the one before."""
    return np.flatnonzero(np.append(True, (rows[:, 1:] != rows[:, :-1]).any(axis=0)))


def _by_shard(table: np.ndarray, n: int, bits: int) -> pd.DataFrame:
    """The table cut by shard and compressed."""
    shards = _shards(table[:n], bits)
    order = np.argsort(shards, kind="stable")
    found, cuts = np.unique(shards[order], return_index=True)
    pack = zstandard.ZstdCompressor(level=1).compress
    parts = [pack(table[:, part].tobytes()) for part in np.split(order, cuts[1:])] if len(found) else []
    return pd.DataFrame({"shard": found.astype(np.int64), "data": parts})


def _unpacked(parts: pd.Series, rows: int) -> np.ndarray:
    unpack = zstandard.ZstdDecompressor().decompress
    return np.concatenate([np.frombuffer(unpack(data), np.uint64).reshape(rows, -1) for data in parts], axis=1)


def _lower(table: np.ndarray, n: int) -> Iterator[np.ndarray]:
    """What summed n-grams tell about those of n - 1 words: as contexts, and as ends of longer ones."""
    counts, occurrences = table[n], table[-1]  # a count of 0 is an n-gram that is only a context
    heads = _heads(table[: n - 1])
    contexts = np.zeros((n + 5, len(heads)), np.uint64)
    contexts[: n - 1] = table[: n - 1, heads]
    for row, values in ((TOTAL, counts), (ONCE, counts == 1), (TWICE, counts == 2), (MORE, counts > 2)):
        contexts[n - 1 + row] = np.add.reduceat(values.astype(np.uint64), heads)
    yield contexts
    ends = _summed(np.concatenate([table[1:n], (counts > 0).astype(np.uint64)[None], occurrences[None]]), n - 1)
    longer = np.zeros((n + 5, ends.shape[1]), np.uint64)
    longer[: n - 1], longer[n - 1 + COUNT], longer[n - 1 + OCCURRENCES] = ends[: n - 1], ends[-2], ends[-1]
    yield longer


def _write(folder: str, *arrays: np.ndarray) -> str:
    """Write arrays one after the other to a new file; a task that runs again writes another."""
    path = f"{folder}/{uuid4().hex}.bin"
    system, name = fs.FileSystem.from_uri(path)
    system.create_dir(folder if name == path else name.rpartition("/")[0])
    with system.open_output_stream(name) as file:
        for array in arrays:
            file.write(np.ascontiguousarray(array).tobytes())
    return path


def _mapped(path: str) -> np.ndarray:
    """A model file as memory-mapped bytes: in the shared folder, or the copy that Spark made of it."""
    system, name = fs.FileSystem.from_uri(path)
    local = name if isinstance(system, fs.LocalFileSystem) else SparkFiles.get(path.rpartition("/")[2])
    return np.memmap(local, np.uint8, "r")


def discounts(counts: list[int]) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and more, from how many have a count of 1 to 4."""
    one, two, three, four = map(float, counts)
    if not (one and two and three):
        return np.array([0, 0.5, 1.0, 1.5])
    share = one / (one + 2 * two)
    found = [0, 1 - 2 * share * two / one, 2 - 3 * share * three / two, 3 - 4 * share * four / three]
    return np.clip(found, [0, 0.1, 0.1, 0.1], [0, 1, 2, 3])


def _file_of(folder: str, table: np.ndarray, n: int) -> tuple[str, int, int]:
    """Writes summed n-grams; returns (path, n-grams, different numbers).

    Most n-grams share their numbers with many others, so each different set of numbers is
    written once, then the sorted hashes, then which set belongs to each.
    """
    keys = _keys(table[:n])
    order = np.argsort(keys)
    numbers = table[n:]
    _, first, which = np.unique(_keys(numbers), return_index=True, return_inverse=True)
    which = which[order].astype(np.uint16 if len(first) <= 1 << 16 else np.uint32)
    return _write(folder, numbers[:, first].T, keys[order], which), len(keys), len(first)


@dataclass
class Order:
    """The n-grams of one length: where they are, and what is taken off their counts."""

    rows: int  # numbers of each n-gram
    files: dict[int, tuple[str, int, int]]  # shard: path, n-grams, different numbers
    discounts: np.ndarray


@dataclass
class Model:
    """File names and totals; the counts themselves stay in the files."""

    bits: int
    orders: list[Order]  # single words first
    tokens: int
    distinct: int
    pairs: int  # different pairs of neighbours
    rest: float  # weight of unknown words in the distribution of single words
    opened: dict = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"opened": {}}

    def _open(self, order: Order, shard: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        path, grams, numbers = order.files[shard]
        if path not in self.opened:
            data, keys_at = _mapped(path), 8 * order.rows * numbers
            which_at = keys_at + 8 * grams
            which = data[which_at:].view(np.uint16 if numbers <= 1 << 16 else np.uint32)
            self.opened[path] = data[:keys_at].view(np.uint64).reshape(-1, order.rows), data[keys_at:which_at].view(np.uint64), which
        return self.opened[path]

    def numbers(self, grams: np.ndarray) -> np.ndarray:
        """The numbers of each n-gram, zeros for unknown ones."""
        order = self.orders[len(grams) - 1]
        keys, shards = _keys(grams), _shards(grams, self.bits)
        found = np.zeros((len(keys), order.rows), np.uint64)
        sort = np.lexsort((keys, shards))
        for part in np.split(sort, np.flatnonzero(np.diff(shards[sort])) + 1):
            if len(part) and int(shards[part[0]]) in order.files:
                numbers, known, which = self._open(order, int(shards[part[0]]))
                at, hit = _found(known, keys[part])
                found[part[hit]] = numbers[which[at[hit]]]
        return found.T.astype(np.int64)

    def log_probabilities(self, words: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of the words at ``places`` the log10 probability after those before, and the occurrences."""
        ends = np.union1d(places, places - 1)
        here, before = np.searchsorted(ends, places), np.searchsorted(ends, places - 1)
        chance = occurrences = contexts = None
        for n, order in enumerate(self.orders, 1):
            taken = order.discounts
            top = n == len(self.orders)
            numbers = self.numbers(_ending_at(words, places if top else ends, n))
            counts = numbers[COUNT] if top else numbers[COUNT, here]
            left = counts - taken[np.minimum(counts, 3)]
            if n == 1:
                chance, occurrences = left / max(self.pairs, 1) + self.rest / (self.distinct + 1), numbers[OCCURRENCES, here]
            else:
                total = contexts[TOTAL]
                spare = taken[1] * contexts[ONCE] + taken[2] * contexts[TWICE] + taken[3] * contexts[MORE]
                chance = np.where(total > 0, (left + spare * chance) / np.maximum(total, 1), chance)
            contexts = None if top else numbers[:, before]
        return np.log10(chance), occurrences


def _found(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(sorted_keys):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return at, sorted_keys[at] == keys


def fit(texts: DataFrame, order: int = ORDER) -> Model:
    """Count all ``texts`` (text) with n-grams of up to ``order`` words, at least two.

    NULL texts are empty ones, and repeated rows count each time.
    """
    spark = texts.sparkSession
    folder = scratch_path(spark, "language-model")
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    bits = int(chars // SHARD_CHARS).bit_length()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, waiting, tokens = WordHashes(), [], 0

        def grams() -> pd.DataFrame:
            table = np.concatenate(waiting, axis=1)
            waiting.clear()
            return _by_shard(_summed(np.concatenate([table, np.ones((1, table.shape[1]), np.uint64)]), order), order, bits)

        for batch in batches:
            for part in text_slices(all_texts := batch["text"].tolist()):
                words, places, _ = padded_words(all_texts[part], hashes, order)
                waiting.append(_ending_at(words, places, order))
                tokens += len(places)
                if tokens >= FLUSH_TOKENS:
                    yield grams()
                    tokens = 0
        if waiting:
            yield grams()

    def merge(n: int):
        def shard(group: pd.DataFrame) -> pd.DataFrame:
            files, parts = group[group["data"].isna()], group["data"].dropna()
            if not len(parts):
                return files
            table = _summed(_unpacked(parts, n + (1 if n == order else 6)), n)
            path, *sizes = _file_of(folder, table if n in (1, order) else table[:-1], n)
            counts = table[n]
            sizes += [int((counts == c).sum()) for c in (1, 2, 3, 4)]
            sizes += [int((counts > 0).sum()), int(counts.sum()), int(table[-1].sum())]
            file = pd.DataFrame([{"shard": group["shard"].iloc[0], "data": None, "words": n, "path": path, "sizes": sizes}])
            lower = [_by_shard(t, n - 1, bits).assign(words=None, path=None, sizes=None) for t in _lower(table, n)] if n > 1 else []
            return pd.concat([part.astype(object) for part in (file, files, *lower) if len(part)])[list(group.columns)]

        return shard

    # Each order's n-grams go straight to the shards of the next, and the names of the files go with them.
    rows = texts.select("text").mapInPandas(count, "shard long, data binary")
    rows = rows.select("*", *[F.lit(None).cast(t).alias(c) for c, t in (("words", "int"), ("path", "string"), ("sizes", "array<long>"))])
    for n in range(order, 0, -1):
        rows = rows.groupBy("shard").applyInPandas(merge(n), rows.schema)
    files = stored(spark, rows, "n-grams").collect()  # one row for each shard and order
    for file in files:
        if not isinstance(fs.FileSystem.from_uri(file["path"])[0], fs.LocalFileSystem):
            spark.sparkContext.addFile(file["path"])
    orders = []
    for n in range(order, 0, -1):
        own = [f for f in files if f["words"] == n]
        of_counts = [sum(f["sizes"][i] for f in own) for i in range(2, 9)]
        numbers = 1 if n == order else 6 if n == 1 else 5
        orders.insert(0, Order(numbers, {f["shard"]: (f["path"], *f["sizes"][:2]) for f in own}, discounts(of_counts[:4])))
    one, two, _, _, distinct, pairs, tokens = of_counts
    taken = orders[0].discounts
    rest = taken[1] * one + taken[2] * two + taken[3] * (distinct - one - two)
    return Model(bits, orders, tokens, distinct, pairs, rest / pairs if pairs else 1.0)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) of every text, in log10.

    ``score`` is the model's probability of the whole text; -score / n_tokens is
    the logarithm of its perplexity.  ``base_score`` takes every token by
    itself, with half a count added.  NULL and empty texts are an end alone.
    """
    columns = ["doc_id", "n_tokens", "n_known", "base_score", "score"]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in text_slices(texts):
                words, places, offsets = padded_words(texts[part], hashes, len(model.orders))
                logs, counts = model.log_probabilities(words, places)
                base = np.log10((counts + 0.5) / (model.tokens + 0.5 * (model.distinct + 1)))
                sums = [np.add.reduceat(x, offsets[:-1]) for x in ((counts > 0).astype(np.int64), base, logs)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[part], *map(pa.array, [np.diff(offsets), *sums])], columns)

    return docs.select("doc_id", "text").mapInArrow(each, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document scored by a model of four fifths of the documents."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    apart = held_out(F.col("doc_id"), 5, 1)
    model = fit(docs.where(~apart))
    return score(docs, model).select(
        "doc_id", apart.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
