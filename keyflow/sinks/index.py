"""Search-index upsert sink: one JSON document per key, sent in bulk requests.

The payload is a DataFrame (_index, _type, _id, doc) that can be checked
offline.  ``bulk_bodies`` groups upsert actions into request bodies of a
configurable number of actions; ``send_bulk`` posts them from the executors,
one partition at a time, through a caller-supplied sender, so the driver
never holds the documents.  Upserts by id make a replayed batch harmless.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from urllib.request import Request, urlopen

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.functions.encode import json_doc
from keyflow.operators.rows import keep_rows


def index_docs(stats: DataFrame, index: str, doc_type: str, id_col: str, fields: list[tuple[str, Column]]) -> DataFrame:
    """Documents keyed by ``id_col``: _index, _type, _id, the fields, doc.

    Rows with a NULL id make no document.
    """
    named = [c.alias(n) for n, c in fields]
    return keep_rows(stats, F.col(id_col).isNotNull()).select(
        F.lit(index).alias("_index"),
        F.lit(doc_type).alias("_type"),
        F.col(id_col).alias("_id"),
        *named[1:],
        json_doc(*named).alias("doc"),
    )


# Largest number of documents numbered together in one bucket.
BUCKET_DOCS = 100_000


def bulk_bodies(docs: DataFrame, actions_per_request: int = 1, buckets: int | None = None) -> DataFrame:
    """Bulk request bodies of up to ``actions_per_request`` upserts each.

    Documents are spread over ``buckets`` by a hash of the id (ids are
    unique, so buckets are even; by default one bucket per ``BUCKET_DOCS``
    documents, counted first); inside a bucket they are taken in id order
    and cut into requests of the given size, as an executor-side sender
    batches its partition.  Each action is a metadata line
    ``{"update":{...}}`` and a ``{"doc":...,"doc_as_upsert":true}`` line.
    Columns: request, actions, body.
    """
    if actions_per_request < 1:
        raise ValueError("actions_per_request must be at least 1")
    if buckets is None:
        buckets = max(1, -(-docs.count() // BUCKET_DOCS))
    meta = F.to_json(F.struct(F.struct(F.col("_index"), F.col("_type"), F.col("_id")).alias("update")))
    action = F.concat(
        meta, F.lit("\n"), F.lit('{"doc":'), F.col("doc"), F.lit(',"doc_as_upsert":true}'), F.lit("\n")
    )
    bucket = F.pmod(F.xxhash64("_id"), F.lit(buckets))
    numbered = docs.select("_id", action.alias("action"), bucket.alias("_bucket")).withColumn(
        "_i", F.row_number().over(Window.partitionBy("_bucket").orderBy("_id")) - 1
    )
    request = F.format_string("%d-%d", F.col("_bucket"), F.floor(F.col("_i") / actions_per_request))
    return (
        numbered.groupBy(request.alias("request"))
        .agg(
            F.count("*").alias("actions"),
            F.array_join(
                F.transform(F.sort_array(F.collect_list(F.struct("_i", "action"))), lambda s: s["action"]), ""
            ).alias("body"),
        )
    )


def send_bulk(bodies: DataFrame, sender: Callable[[str], None]) -> None:
    """Post every body with ``sender`` from the executors."""

    def _send(rows):
        for row in rows:
            sender(row["body"])

    bodies.select("body").foreachPartition(_send)


class BulkEndpoint:
    """A sender for ``send_bulk``: posts each body to the bulk address of a search index.

    An answer that reports failed actions raises, so that Spark repeats the task;
    upserts by id make that harmless.
    """

    def __init__(self, url: str, headers: dict[str, str] | None = None, timeout: float = 60):
        self.url = url.rstrip("/") + "/_bulk"
        self.headers = {"Content-Type": "application/x-ndjson"} | (headers or {})
        self.timeout = timeout

    def request(self, body: str) -> Request:
        return Request(self.url, body.encode("utf-8"), self.headers, method="POST")

    @staticmethod
    def check(answer: bytes) -> None:
        result = json.loads(answer)
        if result.get("errors"):
            failed = [item for item in result["items"] if any("error" in action for action in item.values())]
            raise RuntimeError(f"{len(failed)} actions failed, the first: {failed[:1]}")

    def __call__(self, body: str) -> None:
        with urlopen(self.request(body), timeout=self.timeout) as answer:
            self.check(answer.read())
