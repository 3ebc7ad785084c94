"""Tokens, packing, language model, classifier, surrogates and vector search on small rows."""

import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keyflow.llm import language_model, packing, pieces, pii, quality, token_files, vectors
from keyflow.llm.tokens import Vocabulary

ODD = ["Hello world, hello", None, "", "  two  spaces ▁ 你好 🎉\n\ttab ", "<|endoftext|>", "a <|endoftext|> b", "a" * 3000, "word " * 5000]


def test_sampled_pieces_decode_and_repeat(documents, vocabulary_folder):
    model = pieces.read_model(vocabulary_folder)
    rows = pieces.encode(documents(ODD), model).orderBy("doc_id").collect()
    assert all(r.lossless for r in rows)
    assert rows == pieces.encode(documents(ODD).repartition(3), model).orderBy("doc_id").collect()
    assert rows != pieces.encode(documents(ODD), model, seed=1).orderBy("doc_id").collect()
    texts = {r.doc_id: r.text for r in pieces.decode(pieces.encode(documents(ODD), model), model).collect()}
    assert texts == {i: t or "" for i, t in enumerate(ODD)}


def test_packed_pieces_hold_every_id_once(documents, vocabulary_folder):
    tokenizer = Tokenizer.from_file(f"{vocabulary_folder}/byte_bpe_50k.json")
    rows = packing.pack_documents(documents(ODD), Vocabulary.read(vocabulary_folder)).toPandas()
    for i, text in enumerate(ODD):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        own = rows[rows.doc_id == i].sort_values("start")
        assert own.length.sum() == len(ids) == own.doc_tokens.iloc[0]
        assert all(crc32(ids[a : a + n].tobytes()) == c for a, n, c in zip(own.start, own.length, own.ids_crc32))
    for _, window in rows.sort_values("offset").groupby("sequence_id"):
        assert window.offset.tolist() == [0, *window.length.cumsum()[:-1]] and window.length.sum() <= 1024


def test_markers_are_plain_text_unless_asked_for(vocabulary_folder):
    vocabulary = Vocabulary.read(vocabulary_folder)
    assert vocabulary.encoder(markers=True)("a <|endoftext|> b").tolist() == [64, 220, 50256, 275]
    assert 50256 not in vocabulary.encoder()("a <|endoftext|> b")


def test_token_files_are_stitched_across_blocks(spark, tmp_path):
    end, lengths = 9, [0, 5, 0, 23, 1, 40]
    ids = np.concatenate([np.append(np.ones(n), end) for n in lengths] + [np.ones(3)]).astype("<u2")
    (tmp_path / "a.bin").write_bytes(ids.tobytes())
    files = spark.createDataFrame([(f"file://{tmp_path}/a.bin", len(ids)), ("file:///none", 0)], "path string, tokens long")
    for block in (1, 4, 1000):
        rows = token_files.token_counts(files, end, block).orderBy("doc_no").collect()
        assert [r.n_tokens for r in rows] == [*lengths, 3] and [r.doc_no for r in rows] == list(range(7))


def _plain_model(texts, order):
    """Probability of a word after its context, by the definition of the model."""
    split = [["<s>"] * (order - 1) + (t or "").lower().split() + ["</s>"] for t in texts]
    counts = {order: Counter(tuple(s[i - order + 1 : i + 1]) for s in split for i in range(order - 1, len(s)))}
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(gram[1:] for gram in counts[n + 1])
    taken = {n: language_model.discounts([list(c.values()).count(k) for k in (1, 2, 3, 4)]) for n, c in counts.items()}

    def chance(context, word):
        n = len(context) + 1
        after = [c for gram, c in counts[n].items() if gram[:-1] == context]
        lower = chance(context[1:], word) if context else 1 / (len(counts[1]) + 1)
        if not after:
            return lower
        count, spare = counts[n][(*context, word)], sum(taken[n][min(c, 3)] for c in after)
        return (count - taken[n][min(count, 3)] + spare * lower) / sum(after)

    return lambda text: sum(
        math.log10(chance(tuple(s[i - order + 1 : i]), s[i]))
        for s in [["<s>"] * (order - 1) + (text or "").lower().split() + ["</s>"]] for i in range(order - 1, len(s))
    )


@pytest.mark.parametrize("order", [2, 3, 4])
def test_language_model_matches_its_definition(documents, monkeypatch, order):
    monkeypatch.setattr(language_model, "SHARD_CHARS", 300)
    draw = random.Random(order)
    texts = [" ".join(draw.choices("abcdefgh", [9, 5, 4, 3, 2, 1, 1, 1], k=draw.randrange(30))) for _ in range(60)] + [None, "", "A a A"]
    model = language_model.fit(documents(texts), order)
    plain, asked = _plain_model(texts, order), [*texts[:20], None, "", "new a b", "a new new b", "H h h h"]
    rows = language_model.score(documents(asked), model).orderBy("doc_id").collect()
    words = Counter(w for t in texts for w in [*(t or "").lower().split(), "</s>"])
    assert (model.tokens, model.distinct) == (sum(words.values()), len(words))
    for text, row in zip(asked, rows):
        tokens = [*(text or "").lower().split(), "</s>"]
        base = sum(math.log10((words[t] + 0.5) / (model.tokens + 0.5 * (len(words) + 1))) for t in tokens)
        assert (row.n_tokens, row.n_known) == (len(tokens), sum(t in words for t in tokens))
        assert abs(row.score - plain(text)) < 1e-9 and abs(row.base_score - base) < 1e-9


def test_language_model_of_nothing(documents):
    model = language_model.fit(documents(["a"]).where("doc_id < 0"))
    assert [r.n_known for r in language_model.score(documents(["a b", None]), model).collect()] == [0, 0]


def test_quality_is_learned(documents, prose):
    good = [prose(i, 60).capitalize() + "." for i in range(60)]
    bad = [" ".join(w.upper() + "!!" for w in prose(100 + i, 60).split()) for i in range(60)]
    docs = documents([*good, *bad, None, ""])
    labels = docs.where("doc_id % 3 > 0 AND doc_id < 120").select("doc_id", (F.col("doc_id") < 60).cast("int").alias("quality"))
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, labels).collect()}
    assert all((scores[i] > 0.5) == (i < 60) for i in range(120)) and 0 <= scores[120] == scores[121] <= 1
    assert quality.score_quality(docs, labels.where("doc_id < 0")).where("score IS NULL").count() == 0


def test_surrogates_are_consistent_and_distinct(documents):
    """The people, addresses, numbers and credentials here are made up for the test."""
    texts = [
        "Mail Ann.Lee@Mail.example.com or ann.lee@mail.example.com, call +1 (938) 555-0822 or +1-938-555-0822.",
        'password=9855ae4fa49702326c and token = "6b526d9e98196c4dff5a73e8083186bb" from 42.144.35.254',
        "Mr John Smith met Mrs Anna Smith. Mr Smith left.", "Licensed under CC BY-NC 4.0, version 3.", None, "", "x@" * 50_000,
    ]
    rows = {r.doc_id: r for r in pii.pseudonymize(documents(texts), "key").collect()}
    first, second, people = rows[0].text.split(), rows[1].text, rows[2].text.split()
    assert first[1].lower() == first[3].lower().rstrip(",") != "ann.lee@mail.example.com"
    digits = lambda s: "".join(c for c in s if c.isdigit())
    assert digits(rows[0].text.split("call ")[1].split(" or ")[0]) == digits(rows[0].text.split(" or ")[2])
    assert second.startswith("password=") and "9855ae4fa49702326c" not in second and "42.144.35.254" not in second
    assert people[1] in pii.GIVEN_NAMES["Latin", False] and people[5] in pii.GIVEN_NAMES["Latin", True]
    assert people[2] == people[8] and rows[3].text == texts[3] and rows[4].text is None and rows[3].tag == "x"


def test_colliding_surrogates_are_drawn_again(spark):
    """One-letter names (made up) leave few surrogates for the first draw."""
    names = spark.createDataFrame([(f"Mr {a}{b}",) for a in "ABCDEFGHIJKLMNOP" for b in "aeiou"], "entity string")
    assert pii.surrogates(spark, names, "k").select("surrogate").distinct().count() == 80


def test_top_k_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "SHARD", 100)
    monkeypatch.setattr(vectors, "LEAF", 8)
    rows = np.random.default_rng(3).integers(-3, 4, (400, 5))  # small numbers: many ties
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, vector array<long>")
    got = vectors.top_k(table, table.where("vec_id % 50 = 0"), 10).orderBy("query_id", "rank").collect()
    want = []
    for q in range(0, 400, 50):
        scores = rows @ rows[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:10]
        want += [(q, n, int(i), int(scores[i])) for n, i in enumerate(best, 1)]
    assert [tuple(r) for r in got] == want


def test_ids_of_very_long_white_space(vocabulary_folder):
    encode = Vocabulary.read(vocabulary_folder).encoder(markers=True)
    tokenizer = Tokenizer.from_file(f"{vocabulary_folder}/byte_bpe_50k.json")
    for text in [" " * 2_000_000, "a" + " " * 30_000 + "b", "a\n" + "\t \n" * 9_000 + "!", "x" + "\u3000" * 12_000 + " <|endoftext|>" + " " * 10_000]:
        assert encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_later_mentions_titles_and_national_numbers(documents):
    """Made-up people and numbers."""
    texts = [
        "Mr John Smith left. Smith called later, Smithson did not. Dr Jane Miller came; Miller's car, Smith.",
        "Call 06 12 34 56 78, 030 1234567 or 555 123 4567, card 3782 822463 10005.", "Smith without a title, 12 34 56, 1,200 300 4000.",
    ]
    new = [r.text for r in pii.pseudonymize(documents(texts), "key").orderBy("doc_id").collect()]
    assert not re.search(r"Smith\b|John|Jane|Miller", new[0]) and "Smithson did not" in new[0]
    smith = re.match(r"Mr \w+ (\w+) left", new[0])[1]
    assert f". {smith} called" in new[0] and new[0].endswith(f" {smith}.")
    assert re.sub(r"\d", "0", new[1]) == re.sub(r"\d", "0", texts[1]) and new[2] == texts[2]
    assert not any(number in new[1] for number in re.findall(r"\d[\d ]{8,}\d", texts[1]))


def test_full_formats_keep_their_values_distinct(spark, monkeypatch):
    """80 of the 105 addresses of one made-up form are real, so some new ones must be too."""
    monkeypatch.setattr(pii, "ROUNDS", 2)
    real = [f"{a}@{b}.com" for a in "aeiou" for b in "bcdfghjklmnpqrst"]
    pairs = pii.surrogates(spark, spark.createDataFrame([(e,) for e in [*real, "someone@example.com"]], "entity string"), "k").collect()
    assert len({r.surrogate for r in pairs}) == 81
    assert all(re.fullmatch(r"[aeiou]@[b-z]\.com", r.surrogate) for r in pairs if r.entity in real)
