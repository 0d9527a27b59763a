"""Entity jobs: the sensitive-data scan against the gazetteer, its summary,
and spans merged from an external tagger's sub-word labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsift.functions.text import text_or_empty
from textsift.operators import entities, quality
from textsift.session import broadcast_if_small
from textsift.sources.tables import gazetteer, posts, token_labels
from textsift.sources.writers import written


def sensitive_entity_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post with the list of known names found in it."""
    base = quality.distinct_posts(posts(spark, tables_dir).select("id", text_or_empty("text").alias("text")))
    return entities.detect_entities(base, gazetteer(spark, tables_dir)).select("id", "text", "predicted_labels")


def entity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and occurrences per detected name and entity type."""
    found = sensitive_entity_scan(spark, tables_dir).select("id", F.explode("predicted_labels").alias("e"))
    per_post = found.groupBy(F.col("e.entity_group").alias("entity_group"), F.col("e.word").alias("word"), "id").agg(
        F.count("*").alias("_n")
    )
    return per_post.groupBy("entity_group", "word").agg(
        F.count("*").alias("posts"), F.sum("_n").cast("bigint").alias("mentions")
    )


def _tagged_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id and text of the distinct posts in which the tagger found a name.

    They are few, so the others leave before texts are shuffled.
    """
    tagged = broadcast_if_small(token_labels(spark, tables_dir).filter("label != 'O'").select("id").distinct())
    return quality.distinct_posts(posts(spark, tables_dir).select("id", "text").join(tagged, "id", "left_semi"))


def group_entity_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entity spans from the tagger's sub-word labels, with the covered text."""
    return entities.group_entity_spans(token_labels(spark, tables_dir), _tagged_posts(spark, tables_dir))


def missed_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names that the tagger found and the gazetteer scan did not, with posts, mentions and mean score."""
    tagged = written(_tagged_posts(spark, tables_dir), "tagged-posts")
    spans = entities.group_entity_spans(token_labels(spark, tables_dir), tagged)
    return entities.missed_names(spans, entities.detect_entities(tagged, gazetteer(spark, tables_dir)))
