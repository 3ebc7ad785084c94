"""Sampled segmentations of texts into SentencePiece pieces, and back.

A text's lattice holds every way to write it in pieces.  Forward filtering sums
the weights of all ways that lead to each position; backward sampling then
draws one way from the end.  As no piece has a space after another character,
the lattice falls apart at words, and each distinct word of a batch is filtered
once, all of them together.
Random numbers come from the row's key and the position, so a row gets the same
segmentation wherever and with whatever other rows it is processed.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.shingles import mix, text_slices
from keyflow.llm.tables import read

WORDS = re.compile(" *[^ ]+| +")
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD1342543DE82EF95)
_TABLE_BITS = np.uint64(44)  # leaves 20 bits


class Pieces:
    """The pieces of a SentencePiece model: bytes and weight per id.

    The model's merge ranks become weights by Zipf's law, raised to ``alpha``: 0
    draws all segmentations alike, larger values prefer few and frequent pieces.
    """

    def __init__(self, model: bytes, alpha: float):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.text: list[bytes] = []
        self.byte_ids = np.zeros(256, np.int32)
        found: dict[int, list[tuple]] = {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = i
                self.text.append(bytes([int(piece[1:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.text.append(b"")
            else:
                word = piece.replace("▁", " ")
                self.text.append(word.encode())
                if not word.strip(" ") or " " not in word.lstrip(" "):
                    name = 0
                    for char in word:
                        name = (name * int(_BASE) + ord(char)) % (1 << 64)
                    found.setdefault(len(word), []).append((name, i, -alpha * np.log(2.0 - model.get_score(i))))
        # Per length in characters: names in order, their ids and log weights, and a small table of the names that occur.
        self.by_length = {}
        for length, rows in sorted(found.items()):
            names, ids, weights = zip(*sorted(rows))
            names = np.array(names, np.uint64)
            occurs = np.zeros(1 << 20, bool)
            occurs[names * _STEP >> _TABLE_BITS] = True
            self.by_length[length] = names, np.array(ids, np.int64), np.array(weights), occurs

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` were drawn for."""
        return b"".join(map(self.text.__getitem__, ids.tolist()))[1:].decode()


class Lattice:
    """The filtered lattices of some words laid end to end: edges sorted by the character
    that they end with, each with the cumulative share of its weight there; ``first`` is each character's first edge."""

    def __init__(self, words: list[str], pieces: Pieces):
        chars = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.uint64)
        ends = np.cumsum([len(w) for w in words])
        left = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(chars))  # characters to the word's end
        name, starts, stops, ids, weights = np.zeros(len(chars), np.uint64), [], [], [], []
        for length in range(1, max(pieces.by_length) + 1):
            name = name[: len(chars) - length + 1] * _BASE + chars[length - 1 :]
            if length not in pieces.by_length:
                continue
            names, piece_ids, piece_weights, occurs = pieces.by_length[length]
            at = np.flatnonzero(occurs[name * _STEP >> _TABLE_BITS] & (left[: len(name)] >= length))
            piece = np.minimum(np.searchsorted(names, name[at]), len(names) - 1)
            real = names[piece] == name[at]
            at, piece = at[real], piece[real]
            rows = [at, at + length - 1, piece_ids[piece], piece_weights[piece]]
            if length == 1:  # characters without a piece are written as bytes
                other = np.setdiff1d(np.arange(len(chars)), at, assume_unique=True)
                codes = -1 - chars[other].astype(np.int64)
                rows = [np.append(a, b) for a, b in zip(rows, (other, other, codes, np.full(len(other), -30.0)))]
            for column, values in zip((starts, stops, ids, weights), rows):
                column.append(values)
        # Long pieces first: they are drawn most often, so that a draw looks at few edges.
        start, stop, piece, weight = (np.concatenate(column[::-1]) for column in (starts, stops, ids, weights))
        by_stop = np.argsort(stop, kind="stable")
        start, stop, piece, weight = start[by_stop], stop[by_stop], piece[by_stop], weight[by_stop]
        sums = np.zeros(len(chars) + 1)  # sums[i + 1]: log weight of all ways to write a word up to character i
        first_char = np.append(True, left[1:] != left[:-1] - 1)
        place = (np.arange(len(chars)) - np.maximum.accumulate(np.where(first_char, np.arange(len(chars)), 0)))[stop]
        # All words' first characters, then all second ones; small integers are sorted in linear time.
        order = np.argsort(place.astype(np.min_scalar_type(place.max())), kind="stable")
        steps = np.append(0, np.cumsum(np.bincount(place)))
        opens = first_char[start]
        for low, high in zip(steps, steps[1:]):
            edges = order[low:high]
            here, node = weight[edges] + np.where(opens[edges], 0.0, sums[start[edges]]), stop[edges]
            weight[edges] = here
            head = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
            sums[node[head] + 1] = np.logaddexp.reduceat(here, head)
        total = np.cumsum(np.exp(weight - sums[stop + 1]))
        last = np.append(stop[1:] != stop[:-1], True)
        self.first = np.append(0, np.flatnonzero(last) + 1)
        self.shares = np.where(last, 1.0, np.minimum(total - np.append(0.0, total[last])[stop], 1.0))
        self.ids = piece
        self.origins = np.where(opens, -1, start - 1)
        self.ends = ends - 1

    def draw(self, node: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """For each node the edge into it that ``chance`` (0 to below 1) falls on."""
        edge = self.first[node]
        later = np.flatnonzero(self.shares[edge] <= chance)
        while len(later):
            edge[later] += 1
            later = later[self.shares[edge[later]] <= chance[later]]
        return edge


def sample_pieces(texts: list[str], keys: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Ids drawn for all ``texts``, one after the other, and the offsets of the texts."""
    words = [WORDS.findall(" " + text) for text in texts]
    counts = np.array([len(w) for w in words], np.int64)
    numbers: dict[str, int] = defaultdict(count().__next__)  # distinct words in the order of their first use
    number = np.fromiter(map(numbers.__getitem__, chain.from_iterable(words)), np.int64, counts.sum())
    lattice = Lattice(list(numbers), pieces)
    node = lattice.ends[number]
    place = np.arange(len(node)) - np.repeat(np.cumsum(counts) - counts, counts)
    state = mix(np.repeat(keys, counts) + place.astype(np.uint64) * _STEP)
    active, drawn, lengths = np.arange(len(node)), [], np.zeros(len(node), np.int64)
    while len(active):
        state = mix(state + _STEP)
        edge = lattice.draw(node, (state >> np.uint64(11)) * 2.0**-53)
        drawn.append((active, lattice.ids[edge]))
        lengths[active] += 1
        node = lattice.origins[edge]
        more = node >= 0
        active, node, state = active[more], node[more], state[more]
    ends = np.cumsum(lengths)
    out = np.zeros(ends[-1], np.int64)
    for step, (word, piece) in enumerate(drawn, 1):
        out[ends[word] - step] = piece
    offsets = np.append(0, ends)[np.append(0, np.cumsum(counts))]
    if (out < 0).any():
        each = [pieces.byte_ids[list(chr(-1 - i).encode())] if i < 0 else None for i in np.where(out < 0, out, 0).tolist()]
        sizes = np.array([1 if e is None else len(e) for e in each])
        offsets = np.append(0, np.cumsum(sizes))[offsets]
        out = np.repeat(out, sizes)
        out[out < 0] = np.concatenate([e for e in each if e is not None])
    return out.astype(np.int32), offsets


def encode(docs: DataFrame, model: bytes, seed: int = 0, alpha: float = 1.0) -> DataFrame:
    """(doc_id, ids, lossless): a sampled segmentation of each text.

    ``lossless`` says that the ids give back the text when decoded.  NULL and
    empty texts are a single space; repeated rows get the same ids.
    """

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model, alpha)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            keys = batch.column("key").to_numpy(zero_copy_only=False).view(np.uint64)
            for part in text_slices(texts, 3_000_000):
                ids, offsets = sample_pieces(texts[part], keys[part], pieces)
                whole = [pieces.decode(ids[a:b]) == t for a, b, t in zip(offsets, offsets[1:], texts[part])]
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[part], lists, pa.array(whole)], ["doc_id", "ids", "lossless"])

    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", F.lit(seed)).alias("key"))
    return keyed.mapInArrow(sample, "doc_id long, ids array<int>, lossless boolean")


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, text) of the rows of ``encode``."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model, 1.0)
        for batch in batches:
            texts = [pieces.decode(np.array(ids or [], np.int64)) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(join, "doc_id long, text string")


def read_model(folder: str | None = None) -> bytes:
    """``piece_bpe_32k.model`` in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def sampled_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """A sampled segmentation of every document."""
    return encode(read(spark, base_dir, "documents"), read_model())
