"""How the word use of sources differs: chi-squared-like divergence between the sources of a language.

The sources of a language and its terms span a matrix of counts that is mostly
zero.  A quadtree over bands of it (a K-squared tree) knows which quadrants hold
no count.  Group pairs are compared by walking the tree for both at once: where
neither has a count, all terms of the quadrant contribute the same amount, which
is priced without looking at them, and only the remaining leaves are computed.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.tables import read, stored

BAND = 1 << 14  # terms per matrix band
LEAF = 16  # terms per leaf
FRONTIER = 1 << 16  # tree nodes visited at once
HELD_TERMS = 400_000  # counts a task holds before it hands them on

# Capitals to small letters, other ASCII but small letters to blanks; all else belongs to terms.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))

# 1 + floor(10^9 * (count + 1) / total) in two steps, so that counts up to 10^14 do not overflow.
SHARE = "1 + (({count} + 1) * 31250 div {total}) * 32000 + ((({count} + 1) * 31250) % {total}) * 32000 div {total}"


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, docs, count) pre-aggregated per task; each group also has a row with term ''."""

    def rows(seen: dict) -> pd.DataFrame:
        out = [(*group, term, docs[term], n) for group, (count, docs) in seen.items() for term, n in count.items()]
        return pd.DataFrame(out, columns=["lang", "source", "term", "docs", "count"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = defaultdict(lambda: (Counter({b"": 0}), Counter()))
        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                words = text.translate(TERM_BYTES).split()
                total, docs = seen[lang, source]
                total.update(words)
                docs.update(set(words))
            if sum(len(total) for total, _ in seen.values()) > HELD_TERMS:
                yield rows(seen)
                seen.clear()
        yield rows(seen)

    filled = docs.select(
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")], F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )
    counted = filled.mapInPandas(count, "lang string, source string, term binary, docs long, count long")
    return counted.withColumn("term", F.col("term").cast("string"))


def squares(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


class CountTree:
    """Quadtree over the nonzero cells of a groups x terms matrix.

    ``leaves`` holds the shares of LEAF terms of one group for each leaf with a
    count, ``where`` the row of each leaf in it (-1: all zero), and
    ``levels`` whether a quadrant holds any count, from leaves to root.
    """

    def __init__(self, group: np.ndarray, term: np.ndarray, share: np.ndarray, empty_share: np.ndarray):
        self.terms = int(term.max()) + 1 if len(term) else 0
        # Terms used by the same groups side by side, so that zeros meet in large quadrants.
        first, last = np.full(self.terms, len(empty_share)), np.zeros(self.terms, np.int64)
        np.minimum.at(first, term, group)
        np.maximum.at(last, term, group)
        column = np.empty(self.terms, np.int64)
        column[np.lexsort((last, first))] = np.arange(self.terms)
        term = column[term]
        shape = tuple(1 << (max(n, 1) - 1).bit_length() for n in (len(empty_share), -(-self.terms // LEAF)))
        used, row = np.unique(group * shape[1] + term // LEAF, return_inverse=True)
        self.where = np.full(shape, -1)
        self.where.flat[used] = np.arange(len(used))
        self.leaves = np.repeat(empty_share[used // shape[1]][:, None], LEAF, axis=1)
        self.leaves[row, term % LEAF] = share
        self.empty_share = empty_share
        self.levels = [self.where >= 0]
        while self.levels[-1].size > 1:
            r, c = (min(2, n) for n in self.levels[-1].shape)
            rows, columns = self.levels[-1].shape
            self.levels.append(self.levels[-1].reshape(rows // r, r, columns // c, c).any(axis=(1, 3)))

    def shares(self, group: np.ndarray, block: np.ndarray) -> np.ndarray:
        at = self.where[group, block]
        return np.where(at[:, None] >= 0, self.leaves[at] if len(self.leaves) else 0, self.empty_share[group][:, None])

    def width(self, level: int, column: np.ndarray) -> np.ndarray:
        """The number of terms under nodes in ``column`` of a level."""
        span = LEAF * self.where.shape[1] // self.levels[level].shape[1]
        return np.clip(self.terms - column * span, 0, span)

    def pair_sums(self) -> np.ndarray:
        """For all groups g, h: the sum over all terms of (p - q)^2 // q, p of g and q of h."""
        n, padded = len(self.empty_share), self.where.shape[0]
        sums, zeros = np.zeros((padded, padded), np.int64), [np.zeros((len(o), len(o)), np.int64) for o in self.levels]
        start = np.zeros(1, np.int64)
        todo = [(len(self.levels) - 1, start, start, start)]
        while todo:
            level, g, h, column = todo.pop()
            if len(g) > FRONTIER:
                half = len(g) // 2
                todo += [(level, g[:half], h[:half], column[:half]), (level, g[half:], h[half:], column[half:])]
                continue
            used = self.levels[level][g, column] | self.levels[level][h, column]
            np.add.at(zeros[level], (g[~used], h[~used]), self.width(level, column[~used]))
            g, h, column = g[used], h[used], column[used]
            if not len(g):
                continue
            if level:
                rows, columns = (a // b for a, b in zip(self.levels[level - 1].shape, self.levels[level].shape))
                a, b, c = (x.ravel() for x in np.indices((rows, rows, columns)))
                todo.append((level - 1, *((x[:, None] * k + d).ravel() for x, k, d in ((g, rows, a), (h, rows, b), (column, columns, c)))))
                continue
            real = (g < n) & (h < n)
            g, h, column = g[real], h[real], column[real]
            values = squares(self.shares(g, column), self.shares(h, column))
            values[np.arange(LEAF) >= self.width(0, column)[:, None]] = 0
            np.add.at(sums, (g, h), values.sum(axis=1))
        alone = sum(np.kron(z, np.ones((padded // len(z),) * 2, np.int64)) for z in zeros)[:n, :n]
        return sums[:n, :n] + alone * squares(self.empty_share[:, None], self.empty_share)


def compare_band(cells: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """(lang, source, item, value): every ordered pair of groups over the terms of one band."""
    groups = groups.sort_values("source", ignore_index=True)
    names = groups["source"].to_numpy()
    group = pd.Index(names).get_indexer(cells["source"])
    tree = CountTree(group, pd.factorize(cells["term"])[0], cells["share"].to_numpy(np.int64), groups["share"].to_numpy(np.int64))
    sums = tree.pair_sums()
    g, h = np.nonzero(~np.eye(len(names), dtype=bool))
    return pd.DataFrame({"lang": groups["lang"].iloc[0], "source": names[g], "item": names[h], "value": sums[g, h]})


def source_divergence(docs: DataFrame, least_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source of a language apart.

    Terms are runs of letters and non-ASCII characters, with A-Z lower-cased; a language keeps
    those in at least ``least_docs`` of its documents.  A group's share of a term
    is its smoothed part of a thousand million, and a difference between shares p and q
    weighs (p - q)^2 / q.  Part ``pair`` sums it over all terms against every other
    source of the language; part ``term`` lists the ``top_terms`` terms that
    are more frequent than in the whole language.  NULL text, lang and source are
    ''.  A source without terms is compared too; a language without kept terms gives
    values of 0, and one with a single source no pairs.  Repeated rows count
    as documents of their own.  No documents give no rows.
    """
    spark = docs.sparkSession
    # One exchange: both the sums per source and the windows per term use it.
    counts = term_counts(docs).repartition("lang", "term").groupBy("lang", "source", "term").agg(
        F.sum("docs").alias("docs"), F.sum("count").alias("count")
    )
    term = Window.partitionBy("lang", "term")
    kept = counts.select(
        "lang", "source", "term", "count", F.sum("count").over(term).alias("lang_count"), F.sum("docs").over(term).alias("lang_docs"),
        ((F.col("source") == F.min("source").over(term)) & (F.col("term") != "")).cast("long").alias("once"),
    ).where((F.col("lang_docs") >= least_docs) | (F.col("term") == ""))
    kept = stored(spark, kept.drop("lang_docs"), "terms")
    langs = kept.groupBy("lang").agg(F.sum("once").alias("terms"), (F.sum("once") + F.sum("count")).alias("lang_total"))
    groups = kept.groupBy("lang", "source").agg(F.sum("count").alias("n")).join(langs, "lang")
    bands = F.greatest(F.lit(1), F.ceil(F.col("terms") / BAND)).cast("int").alias("bands")
    groups = stored(spark, groups.select("lang", "source", (F.col("n") + F.col("terms")).alias("total"), "lang_total", bands), "groups")

    shares = kept.where("term <> ''").join(groups, ["lang", "source"]).select(
        "lang", "source", "term", F.pmod(F.xxhash64("term"), "bands").cast("int").alias("band"),
        F.expr(SHARE.format(count="count", total="total")).alias("share"),
        F.expr(SHARE.format(count="lang_count", total="lang_total")).alias("lang_share"),
    )
    weight = F.expr("(share - lang_share) * (share - lang_share) div lang_share")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = (
        shares.where("share > lang_share").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), weight.alias("value"))
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    )

    # A language whose terms all lie elsewhere has a total of 0; its shares are not used.
    total = F.greatest("total", F.lit(1))
    zero_share = groups.withColumn("total", total).select(
        "lang", "source", F.explode(F.sequence(F.lit(0), F.col("bands") - 1)).alias("band"), F.expr(SHARE.format(count="0", total="total")).alias("share")
    )
    compared = shares.select("lang", "band", "source", "term", "share").groupBy("lang", "band").cogroup(
        zero_share.groupBy("lang", "band")
    ).applyInPandas(compare_band, "lang string, source string, item string, value long")
    pairs = compared.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).select(
        "lang", "source", F.lit("pair").alias("part"), "item", "value"
    ).withColumn("rank", F.row_number().over(order))
    return pairs.union(terms)


def document_source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which sources of a language differ most, and by which terms, over all documents."""
    return source_divergence(read(spark, base_dir, "documents"))
