"""Near duplicates, repeated passages and fingerprints against brute force."""

import base64
import hashlib

import numpy as np
from pyspark.sql import functions as F

from keyflow.llm import near, repeats, winnow


def test_bands_reach_their_recall():
    bands, rows = near.choose_bands(0.8, 0.999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999 and bands * rows <= 256


def _grams(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(documents, prose):
    base = prose(1, 400).split()
    family = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(0, 400, 40)]
    texts = [*family, family[0], prose(2, 50), prose(2, 50).upper(), "three words only", None, "", " \n", prose(3, 30_000)]
    rows = near.near_duplicates(documents(texts)).collect()
    sets = list(map(_grams, texts))
    alike = lambda a, b: a == b or len(a & b) >= 0.8 * len(a | b)
    links = {i: sum(alike(sets[i], sets[j]) for j in range(len(sets)) if j != i) for i in range(len(sets))}
    assert {r.doc_id: r.n_links for r in rows} == links
    classes = {r.doc_id: r.class_id for r in rows}
    assert {classes[i] for i in range(11)} == {0} and classes[12] == 11 and classes[15] == 14 == classes[16]
    assert sum(r.kept for r in rows) == len(set(classes.values()))


def test_large_clusters_are_compared_in_tiles(documents, prose, monkeypatch):
    monkeypatch.setattr(near, "TILE", 4)
    base = prose(4, 300).split()
    texts = [" ".join(base[:i] + ["other"] + base[i + 1 :]) for i in range(0, 300, 15)]
    rows = near.near_duplicates(documents(texts)).collect()
    assert {r.n_links for r in rows} == {19} and {r.class_id for r in rows} == {0}


def test_no_documents(documents):
    empty = documents(["x"]).where("doc_id < 0")
    assert near.near_duplicates(empty).count() == 0 and repeats.cut_repeats(empty).count() == 0


def test_repeated_passages_match_brute_force(documents, prose):
    passage = prose(5, 60)
    texts = [
        prose(6, 80) + passage + prose(7, 9), passage, "é" * 200, passage[:99], None, "", prose(8, 5) + passage[:100],
        passage[3:150] + prose(9, 40) + passage, prose(10, 20_000), "ab" * 300, prose(6, 80),
    ]
    seen, want = {}, {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 99):
            if seen.setdefault(data[p : p + 100], (i, p)) != (i, p):
                gone[p : p + 100] = True
        if gone.any():
            spans = int(np.count_nonzero(np.diff(np.append(0, gone.astype(int))) == 1))
            want[i] = hashlib.sha256(np.frombuffer(data, np.uint8)[~gone].tobytes()).hexdigest(), int(gone.sum()), spans
    got = repeats.cut_repeats(documents(texts)).select("doc_id", F.sha2("kept", 256), "n_removed", "n_spans").collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want


def test_repeated_rows_lose_nothing_to_each_other(documents, prose):
    docs = documents([prose(11, 100), prose(12, 100)])
    assert repeats.cut_repeats(docs.union(docs)).count() == 0


def test_fingerprints_keep_shared_passages(documents, prose):
    shared = prose(13, 20)[: winnow.GRAM + winnow.WINDOW - 1]
    texts = [prose(14, 70) + " " + shared, shared + " " + prose(15, 90), None, "", "one", "b a " * 50]
    docs = documents(texts).withColumn("kept", winnow.fingerprint(F.col("text")))
    kept = {r.doc_id: {x >> winnow.POSITION_BITS for x in r.kept} for r in docs.collect()}
    assert kept[0] & kept[1] and kept[2] == kept[3] and len(kept[4]) == 1
    following = {r.doc_id: r.next.text for r in winnow.with_next(documents(texts)).collect()}
    assert following == {i: texts[i - 1] for i in range(len(texts))}


def test_short_and_unspaced_texts_stay_like_their_edited_copies(documents):
    texts = ["a few short words here and", "春眠不觉晓处处闻啼鸟夜来风雨声花落知多少" * 3, "q7Zk" + "0123456789abcdef" * 9]
    cut = F.expr("substring(text, 1, 2 * length(text) div 3) || 'another end'")
    alike = winnow.likeness(winnow.fingerprint(F.col("text")), winnow.fingerprint(cut))
    assert all(r[0] > 0 for r in documents(texts).select(alike).collect())


def test_edited_fingerprints_equal_those_taken_afresh(documents, prose):
    """Made-up texts with white space, sigmas and dotted capitals where they are cut."""
    base = [prose(16, 60), "ΟΔΟΣ ΣΑΣ. " * 30, "  a\n\n b \t" * 40, "İI ß" * 50, " " * 90, "short", "", "x" * 23, "y" * 36, prose(17, 4000)]
    texts = [t[: len(t) - cut] for t in base for cut in (0, 1, 2, 5)]
    size = F.length("text")
    for tail in ("", " ", "ς and more", "'Σ", "one more text that is longer than a window"):
        head = F.substring("text", F.lit(1), size - F.floor(size / 3).cast("int"))
        edited = F.concat(head, F.lit(tail))
        rows = documents(texts).withColumn("kept", winnow.fingerprint(F.col("text"))).select(
            winnow.edited_fingerprint(edited, F.col("kept"), head).alias("quick"), winnow.fingerprint(edited).alias("afresh")
        )
        assert all(r.quick == r.afresh for r in rows.collect())


def test_written_fingerprints_hold_hashes_and_positions(documents, prose):
    texts = [prose(18, 50), prose(18, 50), "", None, "short"]
    kept = winnow.fingerprint(F.col("text"))
    rows = documents(texts).select("doc_id", kept.alias("kept"), winnow.written(kept).alias("line")).orderBy("doc_id").collect()
    last = (1 << winnow.POSITION_BITS) - 1

    def read(line):
        """The numbers behind a written fingerprint, their positions counted on from the first."""
        data, numbers, place = base64.b64decode(line), [], 0
        for i in range(0, len(data), 6):
            place += (255 - data[i + 5] - place) % 256
            numbers.append((int.from_bytes(data[i : i + 5], signed=True) << winnow.POSITION_BITS) + last - place)
        return numbers

    assert all(read(r.line) == r.kept and len(r.line) == 8 * len(r.kept) for r in rows)
    assert rows[0].line == rows[1].line and rows[2].line == rows[3].line
    places = [last - (number & last) for number in rows[0].kept]
    assert places == sorted(places) and all(b - a <= winnow.WINDOW for a, b in zip(places, places[1:]))
