"""Document lengths of flat token files that have no index.

A token file is nothing but little-endian 16-bit ids, with a separator id after
each document.  Tasks search fixed blocks of the files for separators; a prefix
scan over one row per block tells each block where its first document began.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.tables import stored

BLOCK_TOKENS = 4 << 20
GROUP = 1024  # blocks that one step of the prefix scan covers


def _separators(separator: int, block_tokens: int):
    """A scan of blocks: a row per document end, and per block its last end and number of ends."""

    def scan(blocks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in blocks:
            for path, tokens, block in zip(batch["path"], batch["tokens"], batch["block"]):
                first = block * block_tokens
                system, name = fs.FileSystem.from_uri(path)
                with system.open_input_file(name) as file:
                    data = file.read_at(2 * min(block_tokens, tokens - first), 2 * first)
                ends = first + np.flatnonzero(np.frombuffer(data, "<u2") == separator)
                # The last block also ends what follows the file's last separator.
                open_end = first + block_tokens >= tokens and tokens > 0 and (not len(ends) or ends[-1] != tokens - 1)
                stops = np.append(ends, tokens) if open_end else ends
                starts = pd.array(np.append(-1, ends + 1)[: len(stops)], "Int64")
                starts[starts == -1] = pd.NA
                yield pd.DataFrame({"path": path, "block": block, "nth": np.arange(len(stops)), "begin": starts, "stop": stops})
                summary = {"path": path, "block": block, "nth": -1, "begin": pd.NA if not len(ends) else ends[-1] + 1, "stop": len(stops)}
                yield pd.DataFrame([summary]).astype({"begin": "Int64"})

    return scan


def token_counts(files: DataFrame, separator: int, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document of ``files`` (path, tokens): (path, doc_no, begin, n_tokens).

    ``path`` is a URI that the workers can open, ``tokens`` the number of ids in
    the file.  ``begin`` is the position of a document's first id and
    ``n_tokens`` leaves out its separator.  Two separators in a row hold an empty
    document; ids after the last separator are a document too.  Empty files have none.
    """
    last = F.ceil(F.col("tokens") / block_tokens) - 1
    blocks = files.where("tokens > 0").select("path", "tokens", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"))
    found = stored(
        files.sparkSession,
        blocks.repartition("path", "block").mapInPandas(
            _separators(separator, block_tokens), "path string, block long, nth long, begin long, stop long"
        ),
        "separators",
    )
    summary = found.where("nth < 0").select("path", "block", F.floor(F.col("block") / GROUP).alias("group"), "begin", F.col("stop").alias("docs"))
    before = lambda *keys: Window.partitionBy("path", *keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    groups = summary.groupBy("path", "group").agg(F.max("begin").alias("begin"), F.sum("docs").alias("docs"))
    carried = groups.select(
        "path", "group", F.max("begin").over(before("group")).alias("group_begin"), F.sum("docs").over(before("group")).alias("group_docs")
    )
    inside = summary.withColumn("last", F.max("begin").over(before("group", "block"))).withColumn("sum", F.sum("docs").over(before("group", "block")))
    starts = inside.join(carried, ["path", "group"]).select(
        "path", "block", F.coalesce("last", "group_begin", F.lit(0)).alias("first_begin"),
        (F.coalesce("sum", F.lit(0)) + F.coalesce("group_docs", F.lit(0))).alias("docs_before"),
    )
    begin = F.coalesce("begin", "first_begin")
    return found.where("nth >= 0").join(starts, ["path", "block"]).select(
        "path", (F.col("docs_before") + F.col("nth")).alias("doc_no"), begin.alias("begin"), (F.col("stop") - begin).alias("n_tokens")
    )
