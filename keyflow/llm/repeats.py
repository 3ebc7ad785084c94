"""Removal of byte strings that occur earlier in the corpus, by prefix doubling.

A *window* is a string of ``length`` bytes (100 unless said).  Ranking every
window of a corpus would sort each byte position; instead, sorting starts at few
positions and at short prefixes and doubles down only where they repeat:

1. Each window picks the position of its smallest 32-byte hash.  Windows that
   pick the same position form a block, one for about 35 bytes.  Spark sorts the
   blocks by the rank of their common 32 bytes.  A block whose rank is unique
   holds no repeated window; a block that equals an earlier one repeats it whole.
2. Blocks that share their rank with different blocks are cut into blocks of
   four windows, which have 97 bytes in common, and ranked again.
3. What is still undecided is ranked window by window, at the full length.

Ranks are 64-bit names of the strings, built by pairing the names of two
strings half as long at growing offsets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.shingles import mix, text_slices
from keyflow.llm.tables import read, stored

SHORT = 32  # bytes of the first rank
FINE = 4  # windows of a block in the second round
REPEATED, OPEN = 1, 2
NO_ID = -(1 << 63)  # a NULL doc_id: before all others
SLICE = 2_000_000  # bytes searched at once; a worker takes about 100 times as much memory
_A, _B, _SHIFT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(29)
KEY = "doc_id long, tag int"
BLOCKS = "name long, block long, doc_id long, tag int, at long, state int"


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Names of strings from the names of their two halves."""
    out = first * _A
    out ^= second
    out *= _B
    out ^= out >> _SHIFT
    return out


class _Names:
    """Names of the substrings of some texts laid end to end."""

    def __init__(self, texts: list[bytes]):
        self.offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
        self.size = int(self.offsets[-1])
        data = b"".join(texts) + bytes(256)
        eight = np.ndarray((self.size + 192,), "<u8", data, 0, (1,)).astype(np.uint64)
        sixteen = _pair(eight[:-8], eight[8:])
        self.short = _pair(sixteen[:-16], sixteen[16:])

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Names of strings of 64 to 192 bytes, from overlapping strings of 64."""
        long = lambda p: _pair(self.short[p], self.short[p + 32])
        return _pair(_pair(long(start), long(start + (length - 64) // 2)), long(start + length - 64))

    def anchors(self, length: int) -> np.ndarray:
        """Per window the position of the smallest short name in it, the last one of equals."""
        low = np.uint64((1 << max(self.size, 1).bit_length()) - 1)
        least = (self.short[: self.size] | low) - np.arange(self.size, dtype=np.uint64)
        reach, width = length - SHORT + 1, 1
        while width * 2 <= reach:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if reach > width:
            least = np.minimum(least[: width - reach], least[reach - width :])
        return (low - (least & low)).astype(np.int64)


def find_blocks(texts: list[bytes], length: int, width: int, wanted: list[np.ndarray] | None = None):
    """Blocks of at most ``width`` windows: (name, block, text number, start, windows).

    ``name`` names what all possible windows of such a block have in common,
    ``block`` all its bytes.  ``wanted`` holds per text the (start, windows)
    rows to which the search is restricted.
    """
    texts_long = _Names(texts)
    size, offsets = texts_long.size, texts_long.offsets
    if size < length:
        return [np.zeros(0, np.uint64)] * 2 + [np.zeros(0, np.int64)] * 3
    anchor = texts_long.anchors(length)
    steps = np.zeros(size + 1, np.int32)
    if wanted is None:
        full = np.flatnonzero(np.diff(offsets) >= length)
        starts, ends = offsets[full], offsets[full + 1] - length + 1
    else:
        spans = np.concatenate([w + [o, 0] for w, o in zip(wanted, offsets)])
        starts, ends = spans[:, 0], spans[:, 0] + spans[:, 1]
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    window = np.flatnonzero(np.cumsum(steps)[: len(anchor)] > 0)
    anchor = anchor[window]
    part = (anchor - window) // width
    fresh = np.ones(len(window), bool)
    fresh[1:] = (anchor[1:] != anchor[:-1]) | (part[1:] != part[:-1]) | (window[1:] != window[:-1] + 1)
    first = np.flatnonzero(fresh)
    count = np.diff(np.append(first, len(window)))
    start, anchor, part = window[first], anchor[first], part[first]
    common, core = length + 1 - width, anchor - part * width
    name = texts_long.short[core] if common == SHORT else texts_long.of(core, common)
    aligned = (anchor - start).astype(np.uint64) * _A + count.astype(np.uint64)
    block = mix(texts_long.of(start, count + length - 1) + aligned)
    text = np.searchsorted(offsets, start, "right") - 1
    return mix(name + part.astype(np.uint64)), block, text, start - offsets[text], count


def _ranked_here(name, block, doc, start) -> tuple[np.ndarray, np.ndarray]:
    """Settle what the blocks of one slice tell about each other: (state, spread).

    However common a string is, a slice then sends one row of it to where it is
    ranked; ``spread`` marks the rows that need no ranking.
    """
    order = np.lexsort((start, doc, block, name))
    n, b, d, s = name[order], block[order], doc[order], start[order]
    new_name = np.append(True, n[1:] != n[:-1])[: len(n)]
    new_block = new_name | np.append(True, b[1:] != b[:-1])[: len(n)]
    head = np.flatnonzero(new_block)[np.cumsum(new_block) - 1] if len(n) else order
    later = (d != d[head]) | (s != s[head])
    group = np.cumsum(new_name) - 1
    varied = np.bincount(group, new_block, group[-1] + 1 if len(n) else 0)[group] > 1
    state, spread = np.zeros(len(n), np.int32), np.zeros(len(n), bool)
    state[order] = np.where(later, REPEATED, np.where(varied, OPEN, 0))
    spread[order] = later | (varied & ~new_name)
    return state, spread


def _blocks(texts: DataFrame, length: int, width: int) -> DataFrame:
    """Blocks of ``texts`` (doc_id, tag, text as compressed bytes or string, optionally wanted spans)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [column.split()[0] for column in BLOCKS.split(", ")]
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            tags = batch.column("tag").to_numpy(zero_copy_only=False)
            data = _bytes(batch.column("text"))
            spans = batch.column("spans").to_pylist() if "spans" in batch.schema.names else None
            for part in text_slices(data, SLICE):
                wanted = spans and [np.array([_span(x) for x in s], np.int64).reshape(-1, 2) for s in spans[part]]
                name, block, text, start, count = find_blocks(data[part], length, width, wanted)
                doc = ids[part][text]
                state, spread = _ranked_here(name, block, doc, start)
                name = np.where(spread, mix(name ^ mix(start.astype(np.uint64) + doc.astype(np.uint64))), name)
                columns = [name.view(np.int64), block.view(np.int64), doc, tags[part][text], start << 8 | count, state]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    return texts.mapInArrow(find, BLOCKS)


def _span(at: int) -> tuple[int, int]:
    return at >> 8, at & 255


def _bytes(column: pa.Array) -> list[bytes]:
    if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
        unpack = zstandard.ZstdDecompressor().decompress
        return [unpack(t) for t in column.to_pylist()]
    return [(t or "").encode() for t in column.to_pylist()]


def _rank(blocks: DataFrame) -> DataFrame:
    """Sort blocks by name and bytes: which repeat an earlier block, which stay open."""
    same = Window.partitionBy("name", "block").orderBy("doc_id", F.shiftright("at", 8))
    alike = Window.partitionBy("name")
    ranked = blocks.withColumn("rank", F.rank().over(same)).withColumn(
        "varied", (F.min("block").over(alike) != F.max("block").over(alike)) | (F.max("state").over(alike) == OPEN)
    )
    state = F.when((F.col("state") == REPEATED) | (F.col("rank") > 1), REPEATED).when(F.col("varied"), OPEN)
    return ranked.select("doc_id", "tag", "at", state.alias("state")).where("state IS NOT NULL")


def _by_text(spans: DataFrame, state: int) -> DataFrame:
    """The spans of one state gathered per text; a text has fewer than bytes."""
    return spans.where(F.col("state") == state).groupBy("doc_id", "tag").agg(F.collect_list("at").alias("spans"))


def text_key(doc_id: str = "doc_id", text: str = "text") -> list:
    """(doc_id, tag): tells texts apart even where a doc_id is repeated."""
    tag = (F.crc32(F.coalesce(text, F.lit(""))) % 65_536).cast("int")
    return [F.coalesce(doc_id, F.lit(NO_ID)).alias("doc_id"), tag.alias("tag")]


def cut_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """What is left of the texts of ``docs`` that hold a string of ``length`` bytes which
    also starts earlier: (doc_id, tag, kept binary,
    text, n_removed, n_spans).

    Earlier means a smaller doc_id, or a smaller position in the same document.
    Every byte that such a string covers is removed.  Texts that lose nothing
    have no row; repeated rows are one document and lose nothing to each other.
    ``doc_id`` and ``tag`` are those of ``text_key``; ``text`` is ``kept`` without
    characters that a cut went through.  ``length`` is 96 to 128.
    """
    spark = docs.sparkSession
    texts = docs.select(*text_key(), "text")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            packed = pa.array([pack((t.as_py() or "").encode()) for t in batch.column("text")], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("tag"), packed], ["doc_id", "tag", "text"])

    spans = stored(spark, _rank(_blocks(texts, length, length + 1 - SHORT)), "blocks")
    packed = texts.where(F.octet_length("text") >= length).mapInArrow(compress, f"{KEY}, text binary").dropDuplicates(["doc_id", "tag"])
    touched = stored(spark, packed.join(spans.select("doc_id", "tag").distinct(), ["doc_id", "tag"]), "texts")
    found = spans
    for width in (FINE, 1):
        spans = stored(spark, _rank(_blocks(touched.join(_by_text(spans, OPEN), ["doc_id", "tag"]), length, width)), "blocks")
        found = found.union(spans)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(_bytes(batch.column("text")), batch.column("spans").to_pylist()):
                steps = np.zeros(len(text) + 1, np.int32)
                at = np.array(spans, np.int64)
                np.add.at(steps, at >> 8, 1)
                np.add.at(steps, (at >> 8) + (at & 255) + length - 1, -1)
                removed = np.cumsum(steps[:-1]) > 0
                kept = np.frombuffer(text, np.uint8)[~removed].tobytes()
                rows.append((kept, int(removed.sum()), int(removed[0]) + int((removed[1:] & ~removed[:-1]).sum())))
            kept, n_removed, n_spans = zip(*rows) if rows else ((), (), ())
            whole = pa.array([k.decode("utf-8", "ignore") for k in kept], pa.string())
            counts = [pa.array(n_removed, pa.int64()), pa.array(n_spans, pa.int64())]
            columns = [batch.column("doc_id"), batch.column("tag"), pa.array(kept, pa.binary()), whole, *counts]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "tag", "kept", "text", "n_removed", "n_spans"])

    return touched.join(_by_text(found, REPEATED), ["doc_id", "tag"]).mapInArrow(
        cut, f"{KEY}, kept binary, text string, n_removed long, n_spans long"
    )


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each document loses and keeps: (doc_id, n_bytes, n_removed, n_spans, kept_sha256)."""
    docs = read(spark, base_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    cut = cut_repeats(docs).select("doc_id", "tag", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
    whole = docs.select(
        F.col("doc_id").alias("id"), *text_key(), F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("sha256")
    )
    return whole.join(cut, ["doc_id", "tag"], "left").select(
        F.col("id").alias("doc_id"), "n_bytes",
        F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("kept_sha256", "sha256").alias("kept_sha256"),
    )
