"""The file-to-index job: documents sent in bulk and the retract log printed."""

import json
import os
import tempfile

from keyflow.plans.sensor_files import run_sensor_index_job, sensor_index_docs


def file_sender(folder):
    """A sender that appends each request body to a file, standing in for the index."""

    def send(body):
        with open(os.path.join(folder, f"{os.getpid()}.bulk"), "a", encoding="utf-8") as fh:
            fh.write(json.dumps(body) + "\n")

    return send


def test_index_job_sends_every_document(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    folder = tempfile.mkdtemp(prefix="bulk-")
    docs = run_sensor_index_job(spark, base, file_sender(folder), actions_per_request=3)
    bodies = []
    for name in os.listdir(folder):
        with open(os.path.join(folder, name), encoding="utf-8") as fh:
            bodies += [json.loads(line) for line in fh]
    sent = {}
    for body in bodies:
        lines = body.splitlines()
        assert 2 <= len(lines) <= 6
        for meta, doc in zip(lines[::2], lines[1::2]):
            sent[json.loads(meta)["update"]["_id"]] = json.loads(doc)["doc"]
    expect = {r["_id"]: json.loads(r["doc"]) for r in sensor_index_docs(spark, base).collect()}
    assert sent == expect
    assert docs.count() == len(expect)
