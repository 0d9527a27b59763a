"""Corpus reports over the stored ``posts`` table: profile, lengths,
histograms, flag counts, examples and top-k tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textsift.functions import text as T
from textsift.operators import profile as prof
from textsift.operators import terms
from textsift.operators.quality import (
    distinct_posts,
    first_of_each_key,
    flag_all_but,
    flag_columns,
    keep_condition,
    length_columns,
)
from textsift.session import scratch_path
from textsift.sources.tables import FLAG_COLUMNS, posts
from textsift.sources.writers import write_table


def _lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_posts(
        posts(spark, tables_dir).select(
            "id",
            T.char_count("text").cast("int").alias("chars"),
            T.word_count("text").cast("int").alias("words"),
            T.chars_per_word("text").alias("ratio"),
        )
    )


def analysed_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per id with user, target, lengths and the four removal flags."""
    records = posts(spark, tables_dir).withColumn("text", T.text_or_empty("text"))
    # Flags are worked out before the first shuffle, which then carries no text.
    measures = {**length_columns("text"), **flag_columns("text")}
    flagged = distinct_posts(records.select("id", "user", "target", *[c.alias(n) for n, c in measures.items()]))
    return flag_all_but(flagged, first_of_each_key(records, T.dedup_key("text")))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, name, type and non-null count of each column of ``posts``."""
    return prof.column_profile(posts(spark, tables_dir))


def distinct_flag_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values of the export query column in order of first appearance."""
    return prof.distinct_values(posts(spark, tables_dir), "flag")


def distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct non-null authors."""
    return posts(spark, tables_dir).agg(F.count_distinct("user").cast("bigint").alias("users"))


def approx_distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct authors (relative std error 1%)."""
    return posts(spark, tables_dir).agg(F.approx_count_distinct("user", rsd=0.01).cast("bigint").alias("users"))


def length_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, std, extremes and quartiles of lengths in chars and words."""
    return prof.describe_lengths(_lengths(spark, tables_dir), ["chars", "words"])


APPROX_QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentiles of post length from a streaming quantile sketch (rank error 1e-4)."""
    sketch = _lengths(spark, tables_dir).agg(
        F.percentile_approx("chars", APPROX_QUANTILES, 10000).alias("v")
    )
    return sketch.select(
        F.posexplode("v").alias("_i", "chars")
    ).select(
        F.element_at(F.array(*[F.lit(q) for q in APPROX_QUANTILES]), F.col("_i") + 1).alias("q"),
        F.col("chars").cast("int"),
    )


def length_histogram(spark: SparkSession, tables_dir: str, bins: int = 50) -> DataFrame:
    """Fifty equal-width bins of post length in code points, empty bins kept."""
    return prof.histogram(_lengths(spark, tables_dir), "chars", bins)


def ratio_histogram(spark: SparkSession, tables_dir: str, bins: int = 50) -> DataFrame:
    """Fifty equal-width bins of the characters-per-word ratio of posts with words."""
    ratios = posts(spark, tables_dir).select("id", T.chars_per_word("text").alias("ratio"))
    return prof.histogram(distinct_posts(ratios), "ratio", bins)


def common_word_counts(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent post lengths in words."""
    return prof.value_counts(_lengths(spark, tables_dir), "words", k).select("rank", "words", "n")


def character_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct character with total occurrences and posts holding it."""
    base = distinct_posts(posts(spark, tables_dir).select("id", "text"))
    return prof.character_inventory(base)


def special_characters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Characters of the corpus that the unreadable check counts."""
    return prof.special_characters(character_inventory(spark, tables_dir))


def ratio_outliers(spark: SparkSession, tables_dir: str, sigmas: float = 2.0) -> DataFrame:
    """Posts with characters per word above mean + 2 sample standard deviations."""
    base = distinct_posts(posts(spark, tables_dir).select("id", "text", T.chars_per_word("text").alias("ratio")))
    return prof.ratio_outliers(base, "ratio", sigmas).select("id", "text", "ratio")


QUALITY_CHECKS = [
    "empty",
    "short",
    "repetitive",
    "url",
    "mention",
    "mention_only",
    "unreadable",
    "too_many_numbers",
    "ratio_outlier",
]


def _check_flags(spark: SparkSession, tables_dir: str, keep_text: bool = False) -> DataFrame:
    cols = [
        "id",
        T.is_empty("text").alias("empty"),
        T.is_short("text").alias("short"),
        T.has_repetitive_chars("text").alias("repetitive"),
        T.has_url("text").alias("url"),
        T.has_mention("text").alias("mention"),
        T.is_mention_only("text").alias("mention_only"),
        T.is_unreadable("text").alias("unreadable"),
        T.has_too_many_numbers("text").alias("too_many_numbers"),
        T.chars_per_word("text").alias("ratio"),
    ]
    if keep_text:
        cols.append("text")
    base = distinct_posts(posts(spark, tables_dir).select(*cols))
    return base.withColumn("ratio_outlier", prof.is_ratio_outlier(F.col("ratio"), base))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and percentage of posts failing each quality check, in one aggregate."""
    flags = _check_flags(spark, tables_dir)
    counts = flags.agg(F.count("*").alias("_total"), *[F.count_if(c).alias(c) for c in QUALITY_CHECKS])
    return prof.unpivot_counts(counts, QUALITY_CHECKS)


EXAMPLE_LIMITS = {
    "short": 10,
    "repetitive": 10,
    "unreadable": 10,
    "too_many_numbers": 10,
    "ratio_outlier": 10,
    "url": 5,
    "mention": 5,
    "mention_only": 5,
}


def flagged_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first posts, by id, carrying each quality flag.

    All checks are evaluated in one scan; a per-check rank filter lets
    Spark keep only the first few rows of each check in every partition
    before the shuffle.
    """
    flags = _check_flags(spark, tables_dir, keep_text=True)
    entries = F.array(
        *[
            F.when(F.col(c), F.struct(F.lit(c).alias("check"), F.lit(k).alias("k")))
            for c, k in EXAMPLE_LIMITS.items()
        ]
    )
    exploded = flags.select("id", "text", F.explode(F.array_compact(entries)).alias("e")).select(
        "e.check", "e.k", "id", "text"
    )
    w = Window.partitionBy("check").orderBy("id")
    # The literal bound lets Spark keep at most that many rows per check in
    # every partition before the shuffle; the per-check limit follows.
    most = max(EXAMPLE_LIMITS.values())
    return (
        exploded.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= most)
        .filter(F.col("rank") <= F.col("k"))
        .select("check", "rank", "id", T.text_or_empty("text").alias("text"))
    )


def flag_combinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post counts for every cell of the cube over the four removal flags."""
    combinations = analysed_flags(spark, tables_dir).groupBy(*FLAG_COLUMNS).agg(F.count("*").alias("posts"))
    return (
        combinations.cube(*FLAG_COLUMNS)
        .agg(F.sum("posts").alias("n"))
        .filter(F.col("n") > 0)
        .select(*[F.col(c).cast("int") for c in FLAG_COLUMNS], F.col("n").cast("bigint"))
    )


def survival_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author: posts, posts surviving cleaning, and counts per removal flag.

    A map-side-combined ``groupBy(user)``: an author holding a tenth of all
    posts costs one partial row per partition.
    """
    flags = analysed_flags(spark, tables_dir)
    return flags.groupBy("user").agg(
        F.count("*").alias("posts"),
        F.count_if(keep_condition(FLAG_COLUMNS)).alias("kept"),
        *[F.count_if(F.col(c) == 1).alias(c) for c in FLAG_COLUMNS],
    )


def top_posting_users(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` authors with the most posts and their share of all posts."""
    per_post = distinct_posts(posts(spark, tables_dir).select("id", "user"))
    total = per_post.agg(F.count("*")).scalar()
    counts = per_post.filter(F.col("user").isNotNull()).groupBy("user").agg(F.count("*").alias("posts"))
    ranked = prof.top_k(counts, k, [F.desc("posts"), F.asc("user")])
    return ranked.select("rank", "user", "posts", (F.col("posts") / total).cast("double").alias("share"))


def top_mentions(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` handles mentioned in the most posts."""
    counts = (
        terms.mentions(posts(spark, tables_dir))
        .groupBy("handle")
        .agg(F.count("*").alias("posts"), F.sum("occurrences").cast("bigint").alias("mentions"))
    )
    return prof.top_k(counts, k, [F.desc("posts"), F.asc("handle")]).select("rank", "handle", "posts", "mentions")


def handle_mention_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges from authors to the handles they mention, to find accounts many authors mention.

    ``posts`` and ``mentions`` count the author's; ``authors`` is the number
    of authors who mention the handle anywhere.
    """
    stored = posts(spark, tables_dir)
    authors = distinct_posts(stored.select("id", "user").filter(F.col("user").isNotNull()))
    edges = (
        terms.mentions(stored)
        .join(authors, "id")
        .groupBy("user", "handle")
        .agg(F.count("*").alias("posts"), F.sum("occurrences").cast("bigint").alias("mentions"))
    )
    # Written first, so that the join on a handle that everyone mentions can be split.
    path = scratch_path(spark, "mention-edges")
    write_table(edges, path)
    edges = spark.read.parquet(path)
    path = scratch_path(spark, "mentioned-handles")
    write_table(edges.groupBy("handle").agg(F.count("*").alias("authors")), path)
    return edges.join(spark.read.parquet(path), "handle").select("user", "handle", "posts", "mentions", "authors")


# Reference SQL (DuckDB dialect) stating what the jobs above return.
_WS = "\\t-\\r\\x{1c}-\\x{20}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}"
_LENGTHS = f"""
SELECT DISTINCT id, length(coalesce(text, '')) AS chars,
       len(regexp_extract_all(coalesce(text, ''), '[^{_WS}]+')) AS words
FROM posts
"""

DISTINCT_USERS_SQL = 'SELECT CAST(count(DISTINCT "user") AS BIGINT) AS users FROM posts'

DISTINCT_FLAG_VALUES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY first_id) AS INTEGER) AS rank, flag AS value, first_id, n
FROM (SELECT flag, min(id) AS first_id, CAST(count(DISTINCT id) AS BIGINT) AS n FROM posts GROUP BY flag)
"""

COLUMN_PROFILE_SQL = """
WITH c AS (SELECT CAST(count(target) AS BIGINT) AS c1, CAST(count(id) AS BIGINT) AS c2,
                  CAST(count(date) AS BIGINT) AS c3, CAST(count(flag) AS BIGINT) AS c4,
                  CAST(count("user") AS BIGINT) AS c5, CAST(count(text) AS BIGINT) AS c6,
                  CAST(count(*) AS BIGINT) AS rows FROM posts)
SELECT CAST(p.position AS INTEGER) AS position, p.name, p.type,
       CASE p.position WHEN 1 THEN c1 WHEN 2 THEN c2 WHEN 3 THEN c3 WHEN 4 THEN c4 WHEN 5 THEN c5 ELSE c6 END AS non_null,
       c.rows
FROM (VALUES (1, 'target', 'int'), (2, 'id', 'bigint'), (3, 'date', 'string'),
             (4, 'flag', 'string'), (5, 'user', 'string'), (6, 'text', 'string')) AS p(position, name, type), c
"""

LENGTH_STATISTICS_SQL = f"""
WITH l AS ({_LENGTHS}),
     m AS (SELECT 'chars' AS measure, chars AS x FROM l UNION ALL SELECT 'words', words FROM l)
SELECT measure, CAST(count(x) AS BIGINT) AS count, avg(x) AS mean, stddev_samp(x) AS std,
       CAST(min(x) AS DOUBLE) AS min, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, CAST(max(x) AS DOUBLE) AS max
FROM m GROUP BY measure
"""

COMMON_WORD_COUNTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, words) AS INTEGER) AS rank, CAST(words AS INTEGER) AS words, n
FROM (SELECT words, CAST(count(*) AS BIGINT) AS n FROM ({_LENGTHS}) GROUP BY words)
ORDER BY n DESC, words LIMIT 5
"""

LENGTH_HISTOGRAM_SQL = f"""
WITH l AS ({_LENGTHS}),
     b AS (SELECT CASE WHEN min(chars) = max(chars) THEN min(chars) - 0.5 ELSE min(chars) END AS lo,
                  CASE WHEN min(chars) = max(chars) THEN max(chars) + 0.5 ELSE max(chars) END AS hi FROM l),
     e AS (SELECT CAST(i AS INTEGER) AS bin, lo + i * (hi - lo) / 50 AS "left", lo + (i + 1) * (hi - lo) / 50 AS "right"
           FROM b, range(50) AS r(i))
SELECT e.bin, e."left", e."right",
       CAST((SELECT count(*) FROM l WHERE l.chars >= e."left" AND (l.chars < e."right" OR (e.bin = 49 AND l.chars <= e."right"))) AS BIGINT) AS n
FROM e
"""

TOP_POSTING_USERS_SQL = """
WITH d AS (SELECT DISTINCT id, "user" FROM posts),
     c AS (SELECT "user", CAST(count(*) AS BIGINT) AS posts FROM d WHERE "user" IS NOT NULL GROUP BY "user")
SELECT CAST(row_number() OVER (ORDER BY posts DESC, "user") AS INTEGER) AS rank, "user", posts,
       posts / (SELECT count(*) FROM d) AS share
FROM c ORDER BY posts DESC, "user" LIMIT 20
"""
