"""The quality-analysis job: every post with lengths, flags and language,
written as the analysed posts table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textsift.operators import language, quality
from textsift.plans.language import fit_language_model
from textsift.session import output_path
from textsift.sources.tables import POSTS_SCHEMA, posts
from textsift.sources.writers import write_table

ANALYSED_COLUMNS = [f.name for f in POSTS_SCHEMA.fields] + [
    "tweet_length_chars",
    "tweet_length_words",
    "is_duplicated",
    "repetitive_chars",
    "mention_only",
    "unreadable",
    "too_many_numbers",
    "language",
]


def analyse_posts(distinct: DataFrame, model: DataFrame) -> DataFrame:
    """Adds lengths, duplicate and quality flags and a language code.

    ``distinct`` holds one row per id; flags are computed before any row is
    removed.
    """
    flagged = quality.add_quality_flags(quality.flag_duplicates(distinct))
    return language.detect(flagged, model).select(*ANALYSED_COLUMNS)


def quality_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analyses every post and overwrites the analysed posts table."""
    model = fit_language_model(spark, tables_dir)
    analysed = analyse_posts(quality.distinct_posts(posts(spark, tables_dir)), model)
    path = output_path(spark, "analysed_posts", tables_dir)
    write_table(analysed, path)
    return spark.read.parquet(path)


def flag_combinations_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post counts per detected language for every cell of the cube over the four removal flags.

    Posts are counted per language and combination of flags first.  Only these
    few counts are expanded into their 16 cube cells, in which a flag is kept or
    rolled up to null.
    """
    from itertools import product

    from pyspark.sql import functions as F

    from textsift.sources.tables import FLAG_COLUMNS

    model = fit_language_model(spark, tables_dir)
    analysed = analyse_posts(quality.distinct_posts(posts(spark, tables_dir)), model)
    cells = F.array(
        *[
            F.struct(*[(F.col(c) if keep else F.lit(None).cast("int")).alias(c) for c, keep in zip(FLAG_COLUMNS, mask)])
            for mask in product([True, False], repeat=len(FLAG_COLUMNS))
        ]
    )
    return (
        analysed.groupBy("language", *FLAG_COLUMNS)
        .agg(F.count("*").alias("posts"))
        .select("language", "posts", F.explode(cells).alias("cell"))
        .groupBy("language", *[F.col(f"cell.{c}").alias(c) for c in FLAG_COLUMNS])
        .agg(F.sum("posts").alias("n"))
    )
