"""Console and topic writers for printed and keyed streams."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.sources.topic import KafkaTopic

# A pipe takes a write of up to so many bytes in one piece.
PIPE_BYTES = 4096


def _whole_lines(lines: list) -> Iterator[str]:
    """The lines with their line breaks, as many together as a pipe takes in one piece, or one longer line."""
    waiting, size = [], 0
    for line in lines:
        text = f"{line}\n"
        length = len(text.encode())
        if waiting and size + length > PIPE_BYTES:
            yield "".join(waiting)
            waiting, size = [], 0
        waiting.append(text)
        size += length
    if waiting:
        yield "".join(waiting)


def _print_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each write ends with a line: workers share their output."""
    for batch in batches:
        for text in _whole_lines(batch.column(0).to_pylist()):
            sys.stdout.write(text)
            sys.stdout.flush()
    yield from ()


def print_lines(lines: DataFrame, line_col: str = "line") -> None:
    """Print every line, on the standard output of the executor that holds it."""
    lines.select(line_col).mapInArrow(_print_batches, "printed boolean").write.format("noop").mode("overwrite").save()


def start_console(lines: DataFrame, checkpoint: str, line_col: str = "line"):
    """Stream printed lines to the console sink, in append mode."""
    return (
        lines.select(line_col)
        .writeStream.format("console")
        .option("truncate", "false")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .start()
    )


def topic_records(messages: DataFrame, key: F.Column, value: F.Column, headers: dict[str, F.Column] | None = None) -> DataFrame:
    """Rows a topic writer takes: binary key and value, optional headers."""
    cols = [key.cast("binary").alias("key"), value.cast("binary").alias("value")]
    if headers:
        cols.append(
            F.array(*[F.struct(F.lit(k).alias("key"), v.cast("binary").alias("value")) for k, v in headers.items()]).alias(
                "headers"
            )
        )
    return messages.select(*cols)


def write_topic(records: DataFrame, topic: KafkaTopic) -> None:
    """Publish rows to a topic (batch)."""
    (
        records.write.format("kafka")
        .option("kafka.bootstrap.servers", ",".join(topic.bootstrap_servers))
        .option("topic", topic.topic)
        .option("includeHeaders", "true" if "headers" in records.columns else "false")
        .save()
    )
