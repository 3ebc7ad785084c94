"""Which messages of a topic a stream has taken, whatever order they arrived in.

Exports of a topic can hold a message twice, in files that arrive in any order.
A message is known by its partition and offset, so the stream keeps the set of
offsets of each partition: one bitmap per block of 32,768 offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.sources.topic import distinct_messages
from keyflow.streaming.keyed_table import KeyedTable

BLOCK = ["topic", "partition", "block"]


def _block() -> Column:
    """Bitmaps number their positions from 1."""
    return F.bitmap_bucket_number(F.col("offset") + 1).alias("block")


def _place() -> Column:
    return F.bitmap_bit_position(F.col("offset") + 1)


def _holds(bits: Column, place: Column) -> Column:
    """Whether bit ``place`` (from 0) of a bitmap is set."""
    byte = F.conv(F.hex(F.substring(bits, F.shiftright(place, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, place.bitwiseAND(F.lit(7)).cast("int")) == 1


class TakenOffsets:
    """The set of messages taken by earlier batches, kept under ``folder``."""

    def __init__(self, folder: str):
        self.table = KeyedTable(folder, BLOCK, "topic string, partition int, block bigint, taken binary")

    def fresh(self, messages: DataFrame, batch_id: int) -> DataFrame:
        """The messages that no earlier batch took, each once."""
        placed = distinct_messages(messages).select("*", _block(), _place().alias("_place"))
        # A batch touches a narrow range of blocks, which the scan can skip to.
        low, high = messages.agg(F.min(_block()), F.max(_block())).first()
        taken = self.table.read(messages.sparkSession, before=batch_id).where(F.col("block").between(low, high))
        joined = placed.join(taken, BLOCK, "left")
        return joined.where(F.col("taken").isNull() | ~_holds(F.col("taken"), F.col("_place"))).select(*messages.columns)

    def add(self, messages: DataFrame, batch_id: int) -> None:
        """Record the messages of a batch as taken."""
        sets = messages.groupBy("topic", "partition", _block()).agg(
            F.bitmap_construct_agg(_place()).alias("taken")
        )
        union = self.table.merged(sets, batch_id, lambda rows: rows.groupBy(*BLOCK).agg(F.bitmap_or_agg("taken").alias("taken")))
        self.table.upsert(messages.sparkSession, union, batch_id)
