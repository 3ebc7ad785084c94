"""Topic messages: one row per message, value text, and the topic readers.

A topic export can hold the same message twice when a reader restarted;
(topic, partition, offset) identifies a message, so copies collapse to one.
Values are bytes: they are read as UTF-8 with every invalid byte sequence
replaced by U+FFFD.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_ID = ["topic", "partition", "offset"]


def distinct_messages(messages: DataFrame) -> DataFrame:
    """Collapse exported copies of one offset to a single message."""
    return messages.dropDuplicates(MESSAGE_ID)


def utf8_text(b: Column) -> Column:
    """Bytes as UTF-8 text; invalid sequences become U+FFFD."""
    return F.make_valid_utf8(b.cast("string"))


@dataclass(frozen=True)
class KafkaTopic:
    """Where a topic lives: brokers, topic name and consumer group."""

    bootstrap_servers: list[str]
    topic: str
    group_id: str | None = None

    def options(self) -> dict[str, str]:
        opts = {
            "kafka.bootstrap.servers": ",".join(self.bootstrap_servers),
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "failOnDataLoss": "true",
        }
        if self.group_id:
            opts["kafka.group.id"] = self.group_id
        return opts


def read_topic(spark: SparkSession, topic: KafkaTopic) -> DataFrame:
    """Batch read of a whole topic from the earliest offset."""
    return spark.read.format("kafka").options(**topic.options()).load()


def read_topic_stream(
    spark: SparkSession, topic: KafkaTopic, max_offsets_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read from the earliest offset; progress lives in the checkpoint."""
    reader = spark.readStream.format("kafka").options(**topic.options())
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


MESSAGE_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)


def read_exported_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Streaming read of a folder of exported topic messages (parquet files).

    The files carry the columns a topic reader yields, so every job runs
    unchanged on a live topic or on an export of one.  With
    ``max_files_per_trigger`` None a batch takes every new file.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
