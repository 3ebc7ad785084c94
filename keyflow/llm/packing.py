"""Documents packed into token sequences of several context sizes.

A document's whole windows of the largest context stand alone.  What is left of
it is routed to the smallest context that holds it; each context's windows are
opened with such a rest and filled up with rests of the shorter contexts, the
last of them cut to fit.  So every window is exactly full, but for one at the
end of each packed batch.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from keyflow.llm.tables import read
from keyflow.llm.tokens import Vocabulary

CONTEXTS = (1024, 512, 256)
RESTS = 8_192  # rests that are packed together: at most 8 million ids in memory
STEP_TOKENS = 1 << 16

SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, context int, step_group long"
)


class Packer:
    """Packs the documents of one task; finished pieces collect in ``rows``."""

    def __init__(self, task: int, contexts: tuple[int, ...] = CONTEXTS, step_tokens: int = STEP_TOKENS):
        self.contexts = sorted(contexts, reverse=True)
        self.step_tokens = step_tokens
        self.base = task << 33  # numbers of a task's sequences and step groups do not meet another's
        self.sequences = self.groups = 0
        self.open_groups: dict[int, tuple[int, int]] = {}
        self.rests: dict[int, deque] = {size: deque() for size in self.contexts}
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        longest = self.contexts[0]
        whole = len(ids) // longest * longest
        for start in range(0, whole, longest):
            self._close([(doc_id, start, ids[start : start + longest], len(ids))], longest)
        if whole < len(ids):
            self._route((doc_id, whole, ids[whole:].copy(), len(ids)))
        if sum(map(len, self.rests.values())) >= RESTS:
            self.pack()

    def _route(self, rest: tuple) -> None:
        self.rests[min(size for size in self.contexts if size >= len(rest[2]))].append(rest)

    def pack(self) -> None:
        """Pack all rests: long windows first, their gaps filled from the shortest contexts."""
        for size in self.contexts:
            while self.rests[size]:
                window = [self.rests[size].popleft()]
                gap = size - len(window[0][2])
                while gap:
                    source = next((self.rests[s] for s in reversed(self.contexts) if self.rests[s]), None)
                    if source is None:
                        break
                    doc_id, start, ids, total = source.popleft()
                    window.append((doc_id, start, ids[:gap], total))
                    if len(ids) > gap:
                        self._route((doc_id, start + gap, ids[gap:], total))
                    gap -= len(window[-1][2])
                self._close(window, size)

    def _close(self, window: list[tuple], size: int) -> None:
        """Number the window and put it into its context's step group; all full groups
        hold the same number of tokens."""
        group, room = self.open_groups.get(size, (0, 0))
        if room < size:
            group, room = self.base + self.groups, self.step_tokens
            self.groups += 1
        self.open_groups[size] = group, room - size
        offset = 0
        for doc_id, start, ids, total in window:
            data = crc32(np.ascontiguousarray(ids, "<u4"))
            self.rows.append((doc_id, start, len(ids), data, total, self.base + self.sequences, offset, size, group))
            offset += len(ids)
        self.sequences += 1


def pack_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """One row per piece of a document in a sequence, with the columns of ``SCHEMA``.

    A document is its text's ids, end-of-text markers in it among them, and id 0; NULL and empty texts are id 0 alone,
    and repeated rows are packed as documents of their own.  Every id is in
    exactly one piece.  Each task packs the documents it reads, so the job
    needs no shuffle.
    """
    names = [column.split()[0] for column in SCHEMA.split(", ")]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = vocabulary.encoder(markers=True)
        packer = Packer(TaskContext.get().partitionId())

        def packed() -> pa.RecordBatch:
            columns = list(zip(*packer.rows)) or [[]] * len(names)
            packer.rows = []
            kinds = [pa.int32() if name == "context" else pa.int64() for name in names]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                packer.add(doc_id, np.append(encode(text.as_py()), np.uint32(0)))
            yield packed()
        packer.pack()
        yield packed()

    return docs.select("doc_id", "text").mapInArrow(pack, SCHEMA)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1,024 tokens."""
    return pack_documents(read(spark, base_dir, "documents"), Vocabulary.read())
