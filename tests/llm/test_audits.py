"""Filter interactions, source divergence and SimHash components against plain definitions."""

import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from keyflow.llm import divergence, filter_audit, simhash

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def corpus(spark, prose):
    """Made-up documents: copies, NULLs, one source with half of the rows, languages without terms."""
    long = prose(1, 260)
    texts = [
        long, long, long.upper(), "a b " * 150, prose(2, 30), None, "", " \t\n", "$ " + prose(3, 250), "two words", "two words",
        "Ünïcode straße ÜBER " * 9, "12 34 !!", long + " & more", "é" * 300,
    ]
    places = [("en", "web"), ("en", "web"), ("en", "books"), ("de", "web"), (None, None), ("en", "news"), ("fr", "web"), ("xx", "numbers")]
    rows = [(i, t, *(places[0] if i % 2 else places[i // 2 % len(places)]), 7) for i, t in enumerate(texts * 3)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, part int")


def _fails(text, first):
    words = WORDS.findall(text)
    return {
        letter
        for letter, failed in zip("ABCDE", (
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            bool(re.search(r"[#$%&*|]", text)), not first,
        )) if failed
    }


def test_every_order_of_the_filters(spark, corpus):
    labels = spark.createDataFrame([(i, i % 2, int(i % 5 == 0)) for i in range(0, 40, 3)], "doc_id long, quality int, toxic int")
    marks = {r.doc_id: (r.quality == 1, r.toxic == 1) for r in labels.collect()}
    seen, parts = set(), defaultdict(list)
    for r in sorted(corpus.collect(), key=lambda r: r.doc_id):
        text = r.text or ""
        parts[r.source or ""].append((_fails(text, text not in seen), *marks.get(r.doc_id, (False, False))))
        seen.add(text)
    want, shapley = {}, Counter()
    for part, docs in parts.items():
        for order in permutations("ABCDE"):
            left = docs
            for step, letter in enumerate(order, 1):
                gone, left = [d for d in left if letter in d[0]], [d for d in left if letter not in d[0]]
                failing = sum(letter in d[0] for d in docs)
                alone = sum(d[0] == {letter} for d in docs)
                want[part, "".join(order), step] = [len(left), len(gone), failing - len(gone), alone, sum(d[1] for d in gone), sum(d[2] for d in gone)]
                shapley[part, letter] += len(gone)
    rows = filter_audit.audit_filters(corpus, labels, filter_audit.quality_filters(F.col("text")), "E").collect()
    assert {tuple(r[:3]): list(r[3:]) for r in rows} == {k: v + [shapley[k[0], k[1][k[2] - 1]]] for k, v in want.items()}


def _divergence(docs, top):
    def share(count, total):
        return 1 + 10**9 * (count + 1) // total

    counts, docs_with, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for r in docs:
        lang, source = r.lang or "", r.source or ""
        terms = ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", r.text or "")]
        counts[lang, source].update(terms)
        docs_with[lang].update(set(terms))
        groups[lang].add(source)
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in docs_with[lang].items() if n >= 3]
        whole = Counter()
        for s in sources:
            whole.update(counts[lang, s])
        total = {s: sum(counts[lang, s][t] for t in kept) + len(kept) for s in sources}
        p = {s: {t: share(counts[lang, s][t], total[s]) for t in kept} for s in sources}
        q = {t: share(whole[t], sum(whole[t] for t in kept) + len(kept)) for t in kept}
        for s in sources:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o.encode()) for o in sources - {s}]
            terms = [(-((p[s][t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -v, i) for i, (v, item) in enumerate(items, 1)}
    return out


@pytest.mark.parametrize("band", [8, 1 << 14])
def test_source_divergence(corpus, monkeypatch, band):
    monkeypatch.setattr(divergence, "BAND", band)
    rows = divergence.source_divergence(corpus, top_terms=20).collect()
    assert len(rows) == len(set(rows)) and {tuple(r) for r in rows} == _divergence(corpus.collect(), 20)


def test_tree_prices_empty_quadrants(monkeypatch):
    monkeypatch.setattr(divergence, "FRONTIER", 50)
    draw = np.random.default_rng(3)
    group, term = np.unique(draw.integers(0, [5, 700], (400, 2)), axis=0).T
    term = np.unique(term, return_inverse=True)[1]
    empty, share = draw.integers(1, 50, 6), draw.integers(50, 10**9, len(group))
    dense = np.repeat(empty[:, None], term.max() + 1, axis=1)
    dense[group, term] = share
    want = ((dense[:, None] - dense) ** 2 // dense).sum(axis=2)
    assert (divergence.CountTree(group, term, share, empty).pair_sums() == want).all()


def test_shares_of_very_large_counts(spark):
    count, total = 93_000_000_000_000, 97_000_000_000_001
    row = spark.sql(f"SELECT {divergence.SHARE.format(count=f'{count}L', total=f'{total}L')}").first()
    assert row[0] == 1 + 10**9 * (count + 1) // total


def _fingerprint(text):
    words = [w.encode().lower() for w in WORDS.findall(text or "")]
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_components(corpus, documents, prose):
    base = prose(5, 900).split()
    family = [" ".join(base[:i] + [f"x{i}"] + base[i + 1 :]) for i in range(0, 900, 15)]
    docs = corpus.select("doc_id", "text").union(documents(family).select(F.col("doc_id") + 1000, "text"))
    want = {r.doc_id: _fingerprint(r.text) for r in docs.collect()}
    root = {i: i for i in want}
    changed = True
    while changed:
        changed = False
        for a in sorted(want):
            least = min(root[b] for b in want if (want[a] ^ want[b]).bit_count() <= 2)
            changed |= least < root[a]
            root[a] = min(root[a], least)
    rows = simhash.simhash_components(docs).collect()
    assert len({want[1000 + i] for i in range(60)}) > 5  # the family has several fingerprints
    assert {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in rows} == {i: (want[i], root[i]) for i in want}


def test_close_fingerprints_meet_in_a_cell(spark):
    draw = np.random.default_rng(4)
    some = [int(x) for x in draw.integers(-(2**63), 2**63, 60)] + [0, -1]
    pairs = [(x, x ^ (1 << a) ^ (1 << b)) for x in some for a, b in draw.integers(0, 63, (5, 2)).tolist()]
    pairs = [(x, y if y < 2**63 else y - 2**64) for x, y in pairs]
    numbers = sorted({n for pair in pairs for n in pair})
    prints = spark.createDataFrame(list(enumerate(numbers)), "node long, fingerprint long")
    links = {tuple(sorted((numbers[r.a], numbers[r.b]))) for r in simhash.near_fingerprints(prints).collect()}
    want = {(x, y) for i, x in enumerate(numbers) for y in numbers[i + 1 :] if ((x ^ y) % (1 << 64)).bit_count() <= 2}
    assert links == want


def test_cells_of_fingerprints_are_not_broadcast(spark, tmp_path, capsys):
    spark.range(1000).select(F.col("id").alias("node"), F.xxhash64("id").alias("fingerprint")).write.parquet(f"{tmp_path}/prints")
    simhash.near_fingerprints(spark.read.parquet(f"{tmp_path}/prints")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_rows_without_id_and_empty_tables(spark, corpus):
    docs = spark.createDataFrame([(None, "one text"), (None, "other"), (4, "one text"), (9, "one text"), (9, "one text")], "doc_id long, text string")
    rows = [(r.doc_id, r.component_id) for r in simhash.simhash_components(docs).collect()]
    assert sorted(rows, key=str) == sorted([(None, 4), (None, None), (4, 4), (9, 4), (9, 4)], key=str)
    none = corpus.where("doc_id < 0")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert simhash.simhash_components(none).count() == 0 == divergence.source_divergence(none).count()
    assert filter_audit.audit_filters(none, labels, filter_audit.quality_filters(F.col("text")), "E").count() == 0
