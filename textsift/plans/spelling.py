"""Spelling jobs: dictionary loading, the delete index, suggestions, text
correction, coverage and the clean-and-prepare job over the flagged export.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsift.functions.text import text_or_empty
from textsift.operators import quality, sampling, spelling
from textsift.operators.profile import top_k
from textsift.session import broadcast_if_small, output_path
from textsift.sources.tables import flagged_posts, posts, spell_dictionary
from textsift.sources.writers import write_table

log = logging.getLogger(__name__)


def _dictionary(spark: SparkSession, tables_dir: str, lower: bool = False) -> DataFrame:
    return spelling.load_dictionary(spell_dictionary(spark, tables_dir), lower=lower)


def load_spell_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per term with its total count, written as the dictionary table."""
    path = output_path(spark, "spell_dictionary", tables_dir)
    write_table(_dictionary(spark, tables_dir), path)
    return spark.read.parquet(path)


def spelling_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete keys of every dictionary term's 7-character prefix."""
    return spelling.spelling_index(_dictionary(spark, tables_dir))


def _token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(token, n, posts)`` over squeezed whitespace tokens of distinct posts."""
    base = quality.distinct_posts(posts(spark, tables_dir).select("id", "text"))
    words = base.select(spelling.squeezed_tokens("text").alias("words"))
    # The first occurrence in a post counts the post, so only one row per distinct token leaves a task.
    marked = F.transform("words", lambda t, i: F.struct(t.alias("token"), (F.array_position("words", t) == i + 1).alias("first")))
    return words.select(F.inline(marked)).groupBy("token").agg(F.count("*").alias("n"), F.count_if("first").alias("posts"))


def spelling_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each distinct unknown token, its closest term within two edits."""
    dictionary = _dictionary(spark, tables_dir)
    terms = broadcast_if_small(dictionary.select(F.col("term").alias("token")))
    base = posts(spark, tables_dir).select(F.explode(spelling.squeezed_tokens("text")).alias("token"))
    unknown = base.distinct().join(terms, "token", "left_anti")
    found = spelling.suggest(unknown.withColumnRenamed("token", "lookup"), spelling.spelling_index(dictionary))
    return unknown.join(found, unknown["token"] == found["lookup"], "left").select("token", "suggestion", "distance")


def correct_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post with squeezed letter runs and words replaced by their closest term."""
    base = quality.distinct_posts(posts(spark, tables_dir).select("id", "text"))
    return spelling.correct_texts(base, _dictionary(spark, tables_dir)).select("id", "corrected")


def correction_examples(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Original and corrected text of the first ``n`` posts."""
    head = sampling.first_n(posts(spark, tables_dir).select("id", "text"), n)
    fixed = spelling.correct_texts(head, _dictionary(spark, tables_dir))
    return fixed.select("rank", "id", F.col("text").alias("original"), "corrected")


def keep_known_correction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second corrector: words known in any case stay; others take the closest term."""
    base = quality.distinct_posts(posts(spark, tables_dir).select("id", text_or_empty("text").alias("text")))
    fixed = spelling.correct_texts(base, _dictionary(spark, tables_dir, lower=True), keep_known=True)
    return fixed.select("id", "text", "corrected")


def dictionary_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of corpus word occurrences that the dictionary knows."""
    counts = _token_counts(spark, tables_dir)
    terms = broadcast_if_small(_dictionary(spark, tables_dir).select(F.col("term").alias("token"), F.lit(True).alias("_known")))
    joined = counts.join(terms, "token", "left")
    known = F.col("_known").isNotNull()
    return joined.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("tokens"),
        F.coalesce(F.sum(F.when(known, F.col("n"))), F.lit(0)).cast("bigint").alias("known"),
        F.count("*").alias("distinct_tokens"),
        F.count_if(known).alias("distinct_known"),
    ).withColumn("known_pct", F.lit(100.0) * F.try_divide(F.col("known").cast("double"), F.col("tokens").cast("double")))


def unknown_terms(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent unknown words with the correction each would get.

    Suggestions are computed for the ``k`` selected words only.
    """
    dictionary = _dictionary(spark, tables_dir)
    terms = broadcast_if_small(dictionary.select(F.col("term").alias("token")))
    unknown = _token_counts(spark, tables_dir).join(terms, "token", "left_anti")
    top = top_k(unknown, k, [F.desc("n"), F.asc("token")])
    found = spelling.suggest(top.select(F.col("token").alias("lookup")), spelling.spelling_index(dictionary))
    return top.join(found, top["token"] == found["lookup"], "left").select(
        "rank", "token", F.col("n").cast("bigint").alias("n"), F.col("posts").cast("bigint").alias("posts"),
        "suggestion", "distance",
    )


def clean_and_prepare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drops flagged posts and the flag column, corrects spelling, writes the table.

    Reads the flagged export with its schema, keeps one record per id, logs
    the row counts before and after the filter, corrects every kept post and
    overwrites the cleaned table (a rerun replaces it).
    """
    flagged = quality.distinct_posts(flagged_posts(spark, tables_dir))
    summary = quality.filter_summary(flagged).first()
    log.info("flagged posts: %d before, %d after dropping flagged rows", summary["rows_before"], summary["rows_after"])
    kept = quality.drop_flagged(flagged).drop("flag")
    fixed = spelling.correct_texts(kept, _dictionary(spark, tables_dir))
    columns = [c if c != "text" else "corrected" for c in kept.columns]
    cleaned = fixed.select(*[F.col(c).alias("text") if c == "corrected" else F.col(c) for c in columns])
    path = output_path(spark, "cleaned_posts", tables_dir)
    write_table(cleaned, path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB dialect) stating what the dictionary job returns.
LOAD_SPELL_DICTIONARY_SQL = """
SELECT term, CAST(sum("count") AS BIGINT) AS "count"
FROM spell_dictionary GROUP BY term HAVING sum("count") IS NOT NULL
"""
