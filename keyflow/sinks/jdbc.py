"""Keyed upsert into a SQL table, with the sink's declared constraints.

The sink declares ``id VARCHAR(20) NOT NULL``.  Rows that break it are set
aside with a reason instead of failing the write.  Accepted rows replace the
stored row of their id or are inserted; values are absolute, so running the
merge twice leaves the same table.

``merged_table`` computes the table after a merge as a DataFrame (a full
outer join of the stored rows with the accepted rows), which is what the
database holds afterwards.  ``write_upsert`` performs it against a live
database: the accepted rows go to a staging table with Spark's JDBC writer
(parallel, from the executors) and one MERGE statement folds them in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.rows import keep_rows

ID_LIMIT = 20


def reject_reason(id_col: str = "id", limit: int = ID_LIMIT) -> F.Column:
    """``null_id`` or ``id_too_long`` (over ``limit`` characters), else NULL."""
    c = F.col(id_col)
    return F.when(c.isNull(), F.lit("null_id")).when(F.char_length(c) > limit, F.lit("id_too_long"))


def split_rejects(stats: DataFrame, id_col: str = "id", limit: int = ID_LIMIT) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, rejected rows with a ``reason`` column)."""
    tagged = stats.withColumn("reason", reject_reason(id_col, limit))
    accepted = keep_rows(tagged, F.col("reason").isNull()).drop("reason")
    rejected = keep_rows(tagged, F.col("reason").isNotNull())
    return accepted, rejected


def conform(stats: DataFrame) -> DataFrame:
    """Cast to the sink's column types: max_temp as DOUBLE(10,2).

    Rounded half away from zero on the decimal form (2.675 gives 2.68);
    NaN and infinities pass unchanged.
    """
    return stats.select(
        F.col("id").cast("string"),
        F.col("cnt").cast("bigint"),
        F.round("max_temp", 2).cast("double").alias("max_temp"),
    )


def merged_table(stored: DataFrame, accepted: DataFrame, key: str = "id") -> DataFrame:
    """The table after upserting ``accepted`` into ``stored`` by ``key``."""
    cols = [c for c in stored.columns if c != key]
    new = accepted.select(key, *[F.col(c).alias(f"_new_{c}") for c in cols], F.lit(True).alias("_hit"))
    joined = stored.join(new, key, "full_outer")
    return joined.select(
        key,
        *[F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in cols],
    )


def differences(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Ids whose stored and expected rows (id, cnt, max_temp) differ.

    ``status`` is 'missing' (expected, not stored), 'outdated' (stored with other
    values) or 'unbacked' (stored, not expected).  NULL equals only NULL, and NaN only NaN.
    """
    old = stored.select("id", F.col("cnt").alias("stored_cnt"), F.col("max_temp").alias("stored_max_temp"), F.lit(True).alias("_old"))
    both = expected.select("id", "cnt", "max_temp", F.lit(True).alias("_new")).join(old, "id", "full_outer")
    same = F.col("cnt").eqNullSafe(F.col("stored_cnt")) & F.col("max_temp").eqNullSafe(F.col("stored_max_temp"))
    status = F.when(F.col("_old").isNull(), "missing").when(F.col("_new").isNull(), "unbacked").when(~same, "outdated")
    found = both.select("id", status.alias("status"), "cnt", "max_temp", "stored_cnt", "stored_max_temp")
    return found.where("status IS NOT NULL")


# The SQL table.  This collation tells all ids apart: by case, accents and trailing spaces.
MYSQL_TABLE = """
CREATE TABLE IF NOT EXISTS temp_count (
  id VARCHAR(64) CHARACTER SET utf8mb4 COLLATE utf8mb4_0900_bin NOT NULL PRIMARY KEY,
  cnt BIGINT,
  max_temp DOUBLE(10,2)
)
"""


def mysql_statements(rows: DataFrame, table: str = "temp_count") -> DataFrame:
    """One statement per row (id, cnt, max_temp) that inserts it or replaces the row of its id.

    Values are absolute, so running a statement twice changes nothing.  A maximum
    that DOUBLE(10,2) can't hold (NaN, infinite, 100,000,000 or more) becomes NULL.
    """
    text = F.concat(F.lit("'"), F.regexp_replace("id", r"([\\'])", "$1$1"), F.lit("'"))
    number = lambda value: F.coalesce(value.cast("string"), F.lit("NULL"))
    statement = F.concat(
        F.lit(f"INSERT INTO {table} (id, cnt, max_temp) VALUES ("), text, F.lit(", "), number(F.col("cnt")), F.lit(", "),
        number(F.col("max_temp").try_cast("decimal(10,2)")),
        F.lit(") ON DUPLICATE KEY UPDATE cnt = VALUES(cnt), max_temp = VALUES(max_temp);"),
    )
    return rows.select("id", statement.alias("statement"))


MERGE = (
    "MERGE INTO {table} t USING {staging} s ON (t.id = s.id) "
    "WHEN MATCHED THEN UPDATE SET cnt = s.cnt, max_temp = s.max_temp "
    "WHEN NOT MATCHED THEN INSERT (id, cnt, max_temp) VALUES (s.id, s.cnt, s.max_temp)"
)
MYSQL_UPSERT = (
    "INSERT INTO {table} (id, cnt, max_temp) SELECT id, cnt, max_temp FROM {staging} "
    "ON DUPLICATE KEY UPDATE cnt = VALUES(cnt), max_temp = VALUES(max_temp)"
)


def upsert_statement(url: str, table: str, staging: str) -> str:
    """The statement that upserts the staged rows, in the dialect of the JDBC URL."""
    mysql = url.startswith(("jdbc:mysql:", "jdbc:mariadb:"))
    return (MYSQL_UPSERT if mysql else MERGE).format(table=table, staging=staging)


def write_upsert(
    spark: SparkSession,
    accepted: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    staging_table: str | None = None,
) -> None:
    """Upsert ``accepted`` into ``table`` of a live database.

    The staging table is overwritten from the executors, then a single
    statement (``upsert_statement``) runs in the database.  Both steps are
    idempotent.
    """
    staging = staging_table or f"{table}_staging"
    accepted.write.mode("overwrite").jdbc(url, staging, properties=properties)
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.createStatement().executeUpdate(upsert_statement(url, table, staging))
    finally:
        conn.close()
