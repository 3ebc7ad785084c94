"""Word count over the line stream: tokens, running counts, totals, sketches.

Lines arrive in ``seq`` order; a token's position in the stream is
(seq, pos).  The running count of a word is what the stream word count
prints for every token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.lines import tuple_text
from keyflow.functions.text import tokens
from keyflow.operators.scan import Agg, chunk_bits, keyed_scan, numeric_levels, position_span
from keyflow.operators.sketches import heavy_hitters
from keyflow.sources import tables

WORD_AGGS = [Agg("cnt", "count", None)]

# Heavy hitters: words at or above this share of all tokens.
HEAVY_SHARE = 0.001

def line_tokens(lines: DataFrame) -> DataFrame:
    """One row per token: seq, pos (0-based), word."""
    return lines.select("seq", F.posexplode(tokens(F.col("line"))).alias("pos", "word")).select(
        "seq", F.col("pos").cast("bigint").alias("pos"), "word"
    )


def text_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line of the text stream split into words on single spaces."""
    return line_tokens(tables.text_lines(spark, base_dir))


def word_totals(toks: DataFrame) -> DataFrame:
    return toks.groupBy("word").agg(F.count("*").alias("cnt"))


def word_count_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final count of every word: the state the running word count ends in."""
    return word_totals(text_tokens(spark, base_dir))


def running_counts(toks: DataFrame, lines: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """Each token with its word's running count in (seq, pos) order.

    Chunks are runs of lines (``chunk_bits``), so a very common word is counted in
    many tasks and combined through carries.  ``counted`` (word, cnt) holds what came before these tokens.
    """
    _, span = position_span(lines, "seq")
    levels = numeric_levels([], F.col("seq"), span, first_shift=chunk_bits(span))
    before = None if counted is None else counted.withColumn("key_rows", F.col("cnt"))
    return keyed_scan(toks, ["word"], ["seq", "pos"], levels, WORD_AGGS, before).select("seq", "pos", "word", "cnt")


def word_count_running(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running count of each word, one result per token in arrival order."""
    lines = tables.text_lines(spark, base_dir)
    return running_counts(line_tokens(lines), lines)


def print_lines(running: DataFrame) -> DataFrame:
    line = tuple_text([(F.col("word"), "string"), (F.col("cnt"), "bigint")])
    return running.select("seq", "pos", line.alias("line"))


def word_count_print_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Console lines ``(word,cnt)`` of the stream word count."""
    return print_lines(word_count_running(spark, base_dir))


def approx_distinct_words(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Token count and an HLL++ estimate of distinct words (1% relative error)."""
    toks = text_tokens(spark, base_dir)
    return toks.agg(
        F.count("*").alias("tokens"),
        F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"),
    )


def word_heavy_hitters_of(toks: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Words making up at least ``share`` of all tokens, with their counts.

    Mergeable Misra-Gries summaries per partition (bounded memory) pick the
    candidates, which are then counted exactly; see
    ``keyflow.operators.sketches``.  The counts are exact, within any error
    allowance.
    """
    return heavy_hitters(toks, "word", share).select("word", F.col("count").alias("cnt_est"))


def word_heavy_hitters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that make up at least 0.1% of all tokens, with counts."""
    return word_heavy_hitters_of(text_tokens(spark, base_dir))


# --- Reference SQL (DuckDB) over the text_lines table ----------------------------

_TOKENS_CTE = r"""
WITH tokens AS (
  SELECT seq, CAST(generate_subscripts(w, 1) - 1 AS BIGINT) AS pos, unnest(w) AS word
  FROM (
    SELECT seq,
           CASE WHEN line = '' THEN ['']
                WHEN rtrim(line, ' ') = '' THEN CAST([] AS VARCHAR[])
                ELSE string_split(rtrim(line, ' '), ' ') END AS w
    FROM text_lines
  )
)
"""

# Tokens of every line.
TEXT_TOKENS_SQL = _TOKENS_CTE + "SELECT seq, pos, word FROM tokens"

# Final count of every word.
WORD_COUNT_TOTALS_SQL = _TOKENS_CTE + "SELECT word, count(*) AS cnt FROM tokens GROUP BY word"

# Running count of every token's word in (seq, pos) order.
WORD_COUNT_RUNNING_SQL = _TOKENS_CTE + """
SELECT seq, pos, word,
       count(*) OVER (PARTITION BY word ORDER BY seq, pos ROWS UNBOUNDED PRECEDING) AS cnt
FROM tokens
"""

# Printed lines of the running word count.
WORD_COUNT_PRINT_LINES_SQL = _TOKENS_CTE + """
SELECT seq, pos,
       '(' || word || ',' ||
       CAST(count(*) OVER (PARTITION BY word ORDER BY seq, pos ROWS UNBOUNDED PRECEDING) AS VARCHAR) || ')' AS line
FROM tokens
"""

# Words at or above 0.1% of all tokens, with their exact counts.
WORD_HEAVY_HITTERS_SQL = _TOKENS_CTE + """
SELECT word, count(*) AS cnt_est FROM tokens GROUP BY word
HAVING count(*) >= 0.001 * (SELECT count(*) FROM tokens)
"""
