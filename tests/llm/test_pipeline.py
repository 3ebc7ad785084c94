"""Stages of the corpus pipeline on made-up documents with NULL, empty, blank and repeated rows."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, n_chars int, tag string"
STAGES = dict(pipeline.STAGES)


@pytest.fixture
def rows(spark):
    return lambda texts: spark.createDataFrame([(i, t, None if t is None else len(t), f"t{i}") for i, t in texts], SCHEMA)


def test_only_good_documents_stay(spark, rows, prose, tmp_path):
    good = [prose(i, 60).capitalize() + "." for i in range(60)]
    bad = [" ".join(w.upper() + "!!" for w in prose(100 + i, 60).split()) for i in range(60)]
    docs = rows([*enumerate([*good, *bad]), (0, good[0])])
    docs.select("doc_id", (F.col("doc_id") < 60).cast("int").alias("quality")).distinct().write.parquet(f"{tmp_path}/labels.parquet")
    kept = STAGES["quality"](spark, docs, str(tmp_path))
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns and set(ids) <= set(range(60)) and len(set(ids)) >= 57 and ids.count(0) == 2


def test_one_document_of_each_group_stays(spark, rows, prose):
    base = prose(1, 200)
    docs = rows([(7, base), (3, base + " more"), (3, base + " more"), (5, prose(2, 50)), (8, None), (9, ""), (10, " \n"), (11, "short one")])
    kept = STAGES["near duplicates"](spark, docs, "")
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(ids) == [3, 5, 8, 11]


def test_repeated_passages_are_cut(spark, rows, prose):
    shared = prose(3, 60)
    texts = [(1, "One. " + shared + " end"), (2, "Two! " + shared + "?"), (3, None), (4, ""), (5, prose(4, 40)), (6, "é" * 3)]
    got = {r.doc_id: r for r in STAGES["repeated passages"](spark, rows(texts), "").collect()}
    assert {i: got[i].text for i in (1, 3, 4, 5, 6)} == {i: t for i, t in texts if i != 2}
    assert shared not in got[2].text and got[2].text.startswith("Two!") and got[2].text.endswith("?")
    assert all(r.n_chars == (r.text if r.text is None else len(r.text)) and r.tag == f"t{i}" for i, r in got.items())


def test_personal_data_is_replaced(spark, rows):
    docs = rows([(1, "Write to ann.lee@example.org now"), (1, "Write to ann.lee@example.org now"), (2, None), (3, ""), (4, "Nothing here")])
    new = STAGES["personal data"](spark, docs, "")
    got = sorted(map(tuple, new.collect()), key=lambda r: r[0])
    assert new.columns == docs.columns and got[0] == got[1] and "ann.lee" not in got[0][1] and len(got[0][1]) == got[0][2]
    assert [r[1] for r in got[2:]] == [None, "", "Nothing here"]


def test_packing_keeps_every_document(spark, rows):
    docs = rows([(1, "some text"), (2, None), (3, ""), (4, "word " * 3000)])
    packed = STAGES["packing"](spark, docs, "").groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all")).collect()
    assert {r.doc_id for r in packed} == {1, 2, 3, 4} and all(r.n == r["all"] for r in packed)
