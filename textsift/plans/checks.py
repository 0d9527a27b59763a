"""Per-post measures and quality checks over the stored ``posts`` table.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame with one
row per distinct post id (records delivered twice count once).  The derived
columns are computed on every record and only then de-duplicated by id, so
the shuffle moves a few integers per post rather than the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textsift.functions import text as T
from textsift.operators.quality import distinct_posts
from textsift.sources.tables import posts


def _per_id(spark: SparkSession, tables_dir: str, **cols) -> DataFrame:
    return distinct_posts(posts(spark, tables_dir).select("id", *[c.alias(n) for n, c in cols.items()]))


def post_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length of each post in code points and in whitespace-separated words."""
    return _per_id(
        spark,
        tables_dir,
        chars=T.char_count("text").cast("int"),
        words=T.word_count("text").cast("int"),
    )


def dedup_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised text used to find duplicates."""
    return _per_id(spark, tables_dir, dedup_key=T.dedup_key("text"))


def empty_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of posts whose text is empty or null."""
    return distinct_posts(posts(spark, tables_dir).filter(T.is_empty("text")).select("id"))


def short_posts(spark: SparkSession, tables_dir: str, below: int = 10) -> DataFrame:
    """Posts under ``below`` code points; reported, never removed."""
    return distinct_posts(
        posts(spark, tables_dir)
        .filter(T.is_short("text", below))
        .select("id", T.text_or_empty("text").alias("text"), T.char_count("text").cast("int").alias("chars"))
    )


def repetitive_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flags posts with a character other than line feed repeated five or more times in a row."""
    return _per_id(spark, tables_dir, repetitive_chars=T.flag(T.has_repetitive_chars("text")))


def url_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flags posts containing 'http' or 'www' (case-sensitive), a hint of a link."""
    return _per_id(spark, tables_dir, has_url=T.flag(T.has_url("text")))


def mention_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flags posts containing an at sign, mentions and e-mail addresses alike."""
    return _per_id(spark, tables_dir, has_mention=T.flag(T.has_mention("text")))


def mention_only_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flags posts made of a single @name with optional whitespace around it."""
    return _per_id(spark, tables_dir, mention_only=T.flag(T.is_mention_only("text")))


def unreadable_posts(spark: SparkSession, tables_dir: str, max_special: int = 5) -> DataFrame:
    """Unreadable flag by the default rule and with tab, LF and CR allowed."""
    return _per_id(
        spark,
        tables_dir,
        unreadable=T.flag(T.is_unreadable("text", max_special)),
        unreadable_lenient=T.flag(T.is_unreadable("text", max_special, lenient=True)),
    )


def digit_heavy_posts(spark: SparkSession, tables_dir: str, ratio: float = 0.3) -> DataFrame:
    """Flags posts in which more than 30 percent of the code points are ASCII digits."""
    return _per_id(spark, tables_dir, too_many_numbers=T.flag(T.has_too_many_numbers("text", ratio)))


def chars_per_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code points per whitespace-separated word of each post; null without words."""
    return _per_id(spark, tables_dir, ratio=T.chars_per_word("text"))


def squeeze_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post with every run of three or more equal word characters shortened to one."""
    return _per_id(spark, tables_dir, squeezed=T.squeeze_repeats("text"))


def strip_noise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post lower-cased with links, mentions and punctuation removed, before counting words."""
    return _per_id(spark, tables_dir, clean=T.strip_noise("text"))


# Reference SQL (DuckDB dialect) stating what the jobs above return.
_WS = "\\t-\\r\\x{1c}-\\x{20}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}"
_WORD = "\\p{L}\\p{N}_"
_T = "coalesce(text, '')"

POST_LENGTHS_SQL = f"""
SELECT DISTINCT id,
       CAST(length({_T}) AS INTEGER) AS chars,
       CAST(len(regexp_extract_all({_T}, '[^{_WS}]+')) AS INTEGER) AS words
FROM posts
"""

DEDUP_KEYS_SQL = f"""
SELECT DISTINCT id, regexp_replace(lower({_T}), '[!-/:-@\\[-`{{-~]', '', 'g') AS dedup_key
FROM posts
"""

EMPTY_POSTS_SQL = f"SELECT DISTINCT id FROM posts WHERE length({_T}) = 0"

SHORT_POSTS_SQL = f"""
SELECT DISTINCT id, coalesce(text, '') AS text, CAST(length({_T}) AS INTEGER) AS chars
FROM posts WHERE length({_T}) < 10
"""

URL_POSTS_SQL = f"""
SELECT DISTINCT id, CAST(contains({_T}, 'http') OR contains({_T}, 'www') AS INTEGER) AS has_url
FROM posts
"""

MENTION_POSTS_SQL = f"SELECT DISTINCT id, CAST(contains({_T}, '@') AS INTEGER) AS has_mention FROM posts"

MENTION_ONLY_POSTS_SQL = f"""
SELECT DISTINCT id,
       CAST(regexp_matches({_T}, '\\A[{_WS}]*@[{_WORD}]+[{_WS}]*\\z') AS INTEGER) AS mention_only
FROM posts
"""

UNREADABLE_POSTS_SQL = f"""
SELECT DISTINCT id,
       CAST(len(regexp_extract_all({_T}, '[^\\p{{L}}\\x20-\\x7e¸·´»«]')) > 5 AS INTEGER) AS unreadable,
       CAST(len(regexp_extract_all({_T}, '[^\\p{{L}}\\x20-\\x7e¸·´»«\\t\\n\\r]')) > 5 AS INTEGER) AS unreadable_lenient
FROM posts
"""

DIGIT_HEAVY_POSTS_SQL = f"""
SELECT DISTINCT id,
       CAST(CASE WHEN length({_T}) = 0 THEN FALSE
                 ELSE len(regexp_extract_all({_T}, '[0-9]')) / length({_T}) > 0.3 END AS INTEGER) AS too_many_numbers
FROM posts
"""

CHARS_PER_WORD_SQL = f"""
SELECT DISTINCT id,
       CASE WHEN len(regexp_extract_all({_T}, '[^{_WS}]+')) = 0 THEN NULL
            ELSE length({_T}) / len(regexp_extract_all({_T}, '[^{_WS}]+')) END AS ratio
FROM posts
"""

STRIP_NOISE_SQL = f"""
SELECT DISTINCT id,
       regexp_replace(lower({_T}), 'http[^{_WS}]+|@[^{_WS}]+|[^{_WORD}{_WS}]', '', 'g') AS clean
FROM posts
"""
