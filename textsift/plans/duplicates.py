"""Duplicate detection jobs over the stored ``posts`` table.

A text repeated millions of times (spam) must not land in one task.  Every
job here first groups by text with a map-side-combined aggregate, and joins
the result back on ``id`` (unique, evenly spread) or from a written table,
whose join Spark splits where a text is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textsift.functions import text as T
from textsift.operators.quality import distinct_posts, flag_duplicates as flag_duplicates_op
from textsift.session import scratch_path
from textsift.sources.tables import posts
from textsift.sources.writers import write_table


def _distinct_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_posts(posts(spark, tables_dir).select("id", T.text_or_empty("text").alias("text")))


def flag_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``is_duplicated`` is 0 for the smallest id of each normalised text, else 1."""
    return flag_duplicates_op(_distinct_texts(spark, tables_dir)).select("id", "is_duplicated")


def _written(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def _duplicates(keyed: DataFrame) -> DataFrame:
    # Posts minus distinct keys; (key, id) pairs are first reduced to one per id.
    per_key = keyed.groupBy("_key").agg(F.count("*").alias("_n"))
    repeats = F.coalesce(F.sum("_n"), F.lit(0)) - F.count("*")
    return per_key.agg(repeats.cast("bigint").alias("duplicates"))


def exact_duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts that repeat the exact text of an earlier post."""
    keyed = distinct_posts(posts(spark, tables_dir).select("id", T.text_or_empty("text").alias("_key")))
    return _duplicates(keyed)


def normalized_duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts that repeat an earlier post once case and ASCII punctuation are ignored."""
    keyed = distinct_posts(posts(spark, tables_dir).select("id", T.dedup_key("text").alias("_key")))
    return _duplicates(keyed)


def exact_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post whose exact text is shared with another id, with the group size.

    Group sizes come from a map-side-combined count per text and are written
    before they are joined back: Spark then splits the posts of a hot text
    over several join tasks.
    """
    base = _distinct_texts(spark, tables_dir)
    groups = base.groupBy("text").agg(F.count("*").alias("group_size")).filter(F.col("group_size") > 1)
    groups = _written(groups, "text-groups")
    return base.join(groups, "text").select("id", "text", F.col("group_size").cast("bigint"))


def cross_user_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact non-blank texts posted under at least two distinct authors."""
    records = posts(spark, tables_dir).filter(~T.is_blank("text")).select("id", "text", "user")
    # One row per (text, id): copies of a record collapse map-side.
    per_post = records.groupBy("text", "id").agg(F.first("user", ignorenulls=True).alias("user"))
    return (
        per_post.groupBy("text")
        .agg(
            F.count("*").alias("posts"),
            F.count_distinct("user").alias("users"),
            F.min("id").alias("first_id"),
        )
        .filter(F.col("users") >= 2)
        .select("text", F.col("posts").cast("bigint"), F.col("users").cast("bigint"), "first_id")
    )


def spam_text_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The authors of every text that several authors posted, to trace coordinated posting.

    One row per non-blank text and known author, with the author's posts of
    it, the first of them, and the number of authors of the text.
    """
    records = posts(spark, tables_dir).filter(~T.is_blank("text") & F.col("user").isNotNull())
    own = distinct_posts(records.select("id", "text", "user")).groupBy("text", "user").agg(
        F.count("*").alias("posts"), F.min("id").alias("first_id")
    )
    own = _written(own, "text-authors")
    shared = _written(own.groupBy("text").agg(F.count("*").alias("users")).filter("users >= 2"), "shared-texts")
    return own.join(shared, "text").select("text", "user", "posts", "first_id", "users")


def conflicting_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts whose copies carry different sentiment labels.

    Dropping duplicates keeps one copy and with it one label; ``kept`` marks
    that label.  Copies are equal once case and ASCII punctuation are ignored.
    """
    keyed = distinct_posts(posts(spark, tables_dir).select("id", T.dedup_key("text").alias("dedup_key"), "target"))
    counts = keyed.groupBy("dedup_key", "target").agg(F.count("*").alias("posts"), F.min("id").alias("first_id"))
    copies = Window.partitionBy("dedup_key")  # one row per label by now
    return (
        counts.withColumn("_labels", F.count("target").over(copies))
        .withColumn("kept", (F.col("first_id") == F.min("first_id").over(copies)).cast("int"))
        .filter((F.col("_labels") >= 2) & F.col("target").isNotNull())
        .select("dedup_key", "target", "posts", "first_id", "kept")
    )


# Reference SQL (DuckDB dialect) stating what the jobs above return.
_WS = "\\t-\\r\\x{1c}-\\x{20}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}"
_KEY = "regexp_replace(lower(coalesce(text, '')), '[!-/:-@\\[-`{-~]', '', 'g')"

EXACT_DUPLICATE_COUNT_SQL = """
SELECT CAST(count(*) - count(DISTINCT t) AS BIGINT) AS duplicates
FROM (SELECT DISTINCT id, coalesce(text, '') AS t FROM posts)
"""

NORMALIZED_DUPLICATE_COUNT_SQL = f"""
SELECT CAST(count(*) - count(DISTINCT k) AS BIGINT) AS duplicates
FROM (SELECT DISTINCT id, {_KEY} AS k FROM posts)
"""

EXACT_DUPLICATE_ROWS_SQL = """
WITH d AS (SELECT DISTINCT id, coalesce(text, '') AS text FROM posts),
     g AS (SELECT text, count(*) AS group_size FROM d GROUP BY text HAVING count(*) > 1)
SELECT d.id, d.text, CAST(g.group_size AS BIGINT) AS group_size FROM d JOIN g USING (text)
"""

FLAG_DUPLICATES_SQL = f"""
WITH d AS (SELECT DISTINCT id, {_KEY} AS k FROM posts)
SELECT id, CAST(id <> min(id) OVER (PARTITION BY k) AS INTEGER) AS is_duplicated FROM d
"""

CROSS_USER_COPIES_SQL = f"""
WITH d AS (SELECT DISTINCT id, text, "user" FROM posts
           WHERE NOT regexp_full_match(coalesce(text, ''), '[{_WS}]*'))
SELECT text, CAST(count(*) AS BIGINT) AS posts, CAST(count(DISTINCT "user") AS BIGINT) AS users,
       min(id) AS first_id
FROM d GROUP BY text HAVING count(DISTINCT "user") >= 2
"""
