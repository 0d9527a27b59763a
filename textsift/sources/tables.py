"""Schemas of the stored tables and readers that apply them.

Tables are read with an explicit schema, never inferred, so a changed file
fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

POSTS_SCHEMA = StructType(
    [
        StructField("target", IntegerType()),
        StructField("id", LongType()),
        StructField("date", StringType()),
        StructField("flag", StringType()),
        StructField("user", StringType()),
        StructField("text", StringType()),
    ]
)

FLAG_COLUMNS = ["mention_only", "unreadable", "too_many_numbers", "is_duplicated"]

FLAGGED_POSTS_SCHEMA = StructType(
    POSTS_SCHEMA.fields
    + [
        StructField("tweet_length_chars", IntegerType()),
        StructField("tweet_length_words", IntegerType()),
    ]
    + [StructField(name, IntegerType()) for name in FLAG_COLUMNS]
)

TOKEN_LABELS_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("word_pos", IntegerType()),
        StructField("piece_pos", IntegerType()),
        StructField("char_start", IntegerType()),
        StructField("char_end", IntegerType()),
        StructField("label", StringType()),
        StructField("score", DoubleType()),
    ]
)

SPELL_DICTIONARY_SCHEMA = StructType([StructField("term", StringType()), StructField("count", LongType())])

LANG_SAMPLES_SCHEMA = StructType([StructField("text", StringType()), StructField("lang", StringType())])

POS_LEXICON_SCHEMA = StructType(
    [StructField("word", StringType()), StructField("tag", StringType()), StructField("count", LongType())]
)

GAZETTEER_SCHEMA = StructType(
    [
        StructField("phrase", StringType()),
        StructField("entity_group", StringType()),
        StructField("score", DoubleType()),
    ]
)

STOP_WORDS_SCHEMA = StructType([StructField("word", StringType())])

SCHEMAS = {
    "posts": POSTS_SCHEMA,
    "flagged_posts": FLAGGED_POSTS_SCHEMA,
    "token_labels": TOKEN_LABELS_SCHEMA,
    "spell_dictionary": SPELL_DICTIONARY_SCHEMA,
    "lang_samples": LANG_SAMPLES_SCHEMA,
    "pos_lexicon": POS_LEXICON_SCHEMA,
    "gazetteer": GAZETTEER_SCHEMA,
    "stop_words": STOP_WORDS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored Parquet table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "posts")


def flagged_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flagged_posts")


def token_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "token_labels")


def spell_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "spell_dictionary")


def lang_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lang_samples")


def pos_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pos_lexicon")


def gazetteer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "gazetteer")


def stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stop_words")
