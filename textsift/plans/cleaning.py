"""Jobs over the flagged export (``flagged_posts``) and row samples of ``posts``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsift.operators import quality, sampling
from textsift.sources.tables import flagged_posts, posts


def drop_flagged_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged posts carrying none of the four removal flags, one row per id."""
    return quality.distinct_posts(quality.drop_flagged(flagged_posts(spark, tables_dir)))


def select_post_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All flagged records without the unused export query column."""
    return flagged_posts(spark, tables_dir).drop("flag")


def filter_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct flagged posts before and after dropping flagged rows."""
    return quality.filter_summary(flagged_posts(spark, tables_dir))


def target_balance_after_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment label counts before and after dropping flagged posts."""
    per_id = quality.distinct_posts(
        flagged_posts(spark, tables_dir).select("id", "target", quality.keep_condition().alias("_keep"))
    )
    return (
        per_id.groupBy("target")
        .agg(F.count("*").alias("before"), F.count_if("_keep").alias("after"))
        .select(
            "target",
            "before",
            "after",
            (F.lit(100.0) * F.col("after") / F.col("before")).alias("kept_pct"),
        )
    )


def first_posts(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` posts with the smallest ids, ranked."""
    return sampling.first_n(posts(spark, tables_dir), n).select(
        "rank", "target", "id", "date", "flag", "user", "text"
    )


def seeded_sample(spark: SparkSession, tables_dir: str, n: int = 10000, seed: int = 42) -> DataFrame:
    """A repeatable sample of exactly ``n`` distinct posts."""
    return sampling.sample_n(posts(spark, tables_dir), n, seed)


def unseeded_sample(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """A fresh random sample of exactly ``n`` distinct posts."""
    return sampling.sample_n(posts(spark, tables_dir), n, None)


# Reference SQL (DuckDB dialect) stating what the jobs above return.
_KEEP = """mention_only IS DISTINCT FROM 1 AND unreadable IS DISTINCT FROM 1
       AND too_many_numbers IS DISTINCT FROM 1 AND is_duplicated IS DISTINCT FROM 1"""

DROP_FLAGGED_POSTS_SQL = f"SELECT DISTINCT * FROM flagged_posts WHERE {_KEEP}"

SELECT_POST_COLUMNS_SQL = """
SELECT target, id, date, "user", text, tweet_length_chars, tweet_length_words,
       mention_only, unreadable, too_many_numbers, is_duplicated
FROM flagged_posts
"""

FILTER_SUMMARY_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS rows_before, CAST(count(*) FILTER (WHERE keep) AS BIGINT) AS rows_after
FROM (SELECT DISTINCT id, {_KEEP} AS keep FROM flagged_posts)
"""

TARGET_BALANCE_AFTER_CLEANING_SQL = f"""
SELECT target, CAST(count(*) AS BIGINT) AS before, CAST(count(*) FILTER (WHERE keep) AS BIGINT) AS after,
       100.0 * count(*) FILTER (WHERE keep) / count(*) AS kept_pct
FROM (SELECT DISTINCT id, target, {_KEEP} AS keep FROM flagged_posts)
GROUP BY target
"""

FIRST_POSTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS rank, target, id, date, flag, "user", text
FROM (SELECT DISTINCT * FROM posts ORDER BY id LIMIT 5)
"""
