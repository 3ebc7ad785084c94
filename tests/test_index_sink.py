"""Search-index documents and bulk request bodies."""

import json
import pickle

import pytest
from pyspark.sql import functions as F

from keyflow.sinks.index import BulkEndpoint, bulk_bodies, index_docs


def test_bulk_bodies_group_actions(spark):
    stats = spark.createDataFrame(
        [(f"s{i}", i, float(i)) for i in range(25)] + [(None, 0, None)], "id string, cnt bigint, max_temp double"
    )
    docs = index_docs(stats, "hg-test", "testType", "id", [("id", F.col("id")), ("cnt", F.col("cnt")), ("max_tmp", F.col("max_temp"))])
    assert docs.count() == 25
    bodies = bulk_bodies(docs, actions_per_request=4, buckets=3).collect()
    assert sum(b["actions"] for b in bodies) == 25
    assert all(1 <= b["actions"] <= 4 for b in bodies)
    seen = set()
    for b in bodies:
        lines = b["body"].splitlines()
        assert len(lines) == 2 * b["actions"]
        for meta, doc in zip(lines[::2], lines[1::2]):
            action = json.loads(meta)["update"]
            body = json.loads(doc)
            assert action["_index"] == "hg-test" and action["_type"] == "testType"
            assert body["doc_as_upsert"] is True and body["doc"]["id"] == action["_id"]
            seen.add(action["_id"])
    assert seen == {f"s{i}" for i in range(25)}


def test_bulk_endpoint_posts_bodies_and_reports_failed_actions():
    endpoint = pickle.loads(pickle.dumps(BulkEndpoint("http://index.example:9200/", {"X-Team": "sensors"})))
    request = endpoint.request('{"update":{}}\n{"doc":{"name":"é"}}\n')
    assert (request.full_url, request.get_method()) == ("http://index.example:9200/_bulk", "POST")
    assert request.data.decode("utf-8").endswith('"é"}}\n')
    assert request.get_header("Content-type") == "application/x-ndjson" and request.get_header("X-team") == "sensors"
    endpoint.check(b'{"errors": false, "items": []}')
    with pytest.raises(RuntimeError, match="1 actions failed"):
        endpoint.check(b'{"errors": true, "items": [{"update": {"status": 200}}, {"update": {"error": {"type": "x"}}}]}')
