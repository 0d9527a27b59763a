"""The flagged posts that the quality step hands to the cleaning step:
written as a lossless CSV export, and brought up to the current rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsift.operators import quality
from textsift.session import output_path
from textsift.sources.csv import read_flagged_posts
from textsift.sources.tables import FLAG_COLUMNS, FLAGGED_POSTS_SCHEMA, flagged_posts, posts
from textsift.sources.writers import write_posts, write_table, written

DERIVED_COLUMNS = ["tweet_length_chars", "tweet_length_words", *FLAG_COLUMNS]


def export_flagged_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every post with its lengths and flags as a UTF-8 CSV export, and returns the export read back.

    One record per id, no header; every character survives, but an empty text
    comes back as null.  A rerun replaces the export.
    """
    flagged = quality.add_quality_flags(quality.flag_duplicates(quality.distinct_posts(posts(spark, tables_dir))))
    path = output_path(spark, "flagged_posts_export", tables_dir)
    write_posts(flagged.select(*FLAGGED_POSTS_SCHEMA.names), path, "csv", encoding="UTF-8")
    return read_flagged_posts(spark, path, encoding="UTF-8")


def compare_with_current(stored: DataFrame, current: DataFrame) -> DataFrame:
    """``stored`` with a struct ``current`` of the derived columns' present values, null for ids that ``current`` lacks.

    Both tables hold one row per id.
    """
    present = current.select("id", F.struct(*DERIVED_COLUMNS).alias("current"))
    return stored.join(present, "id", "left").select(*FLAGGED_POSTS_SCHEMA.names, "current")


def changed_values(compared: DataFrame) -> DataFrame:
    """``(id, field, stored, current)`` for every derived value that is out of date, null ones included."""
    pairs = [F.struct(F.lit(c).alias("field"), F.col(c).alias("stored"), F.col(f"current.{c}").alias("current")) for c in DERIVED_COLUMNS]
    return (
        compared.filter("current IS NOT NULL")
        .select("id", F.inline(F.array(*pairs)))
        .filter(~F.col("stored").eqNullSafe(F.col("current")))
    )


def refreshed(compared: DataFrame) -> DataFrame:
    """The flagged posts with present values where there are any."""
    return compared.withColumns({c: F.coalesce(f"current.{c}", c) for c in DERIVED_COLUMNS}).drop("current")


def refresh_flagged_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brings the lengths and flags of the flagged posts up to the current rules and returns every changed value.

    Flags are computed over all posts, so a flagged post may be the copy of one
    that was never handed over.  The comparison is written before the refreshed
    table replaces an earlier one, so neither a stop in between nor an input
    that is itself a refreshed table loses rows.
    """
    texts = quality.distinct_posts(posts(spark, tables_dir).select("id", "text"))
    current = quality.add_quality_flags(quality.flag_duplicates(texts))
    stored = quality.distinct_posts(flagged_posts(spark, tables_dir))
    compared = written(compare_with_current(stored, current), "compared-flags")
    write_table(refreshed(compared), output_path(spark, "refreshed_flagged_posts", tables_dir))
    return changed_values(compared)
