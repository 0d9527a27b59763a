"""Language jobs: fit the model, detect per post, distributions and
held-out accuracy.  The fitted model is written as a table and read back, so
scoring reads a small Parquet table instead of re-running training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsift.operators import language, quality
from textsift.session import output_path, scratch_path
from textsift.sources.tables import lang_samples, posts
from textsift.sources.writers import write_table

# Share of labelled texts held out for measuring accuracy, chosen by a hash
# of the text so that equal texts fall on the same side.
HELD_OUT_TENTHS = 3


def _fitted(spark: SparkSession, samples: DataFrame) -> DataFrame:
    # A folder of its own, so that no later job replaces it before it is read.
    path = scratch_path(spark, "language-model")
    write_table(language.fit(samples), path)
    return spark.read.parquet(path)


def fit_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trains the language model on the labelled sentences and saves it."""
    model = _fitted(spark, language.training_rows(lang_samples(spark, tables_dir)))
    write_table(model, output_path(spark, "language_model", tables_dir))
    return model


def detect_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One language code per distinct post id."""
    model = fit_language_model(spark, tables_dir)
    base = quality.distinct_posts(posts(spark, tables_dir).select("id", "text"))
    return language.detect(base, model).select("id", "language")


def language_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per detected language, most frequent first."""
    return (
        detect_language(spark, tables_dir)
        .groupBy("language")
        .agg(F.count("*").alias("n"))
        .orderBy(F.desc("n"), "language")
    )


def language_by_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per detected language and sentiment label."""
    model = fit_language_model(spark, tables_dir)
    base = quality.distinct_posts(posts(spark, tables_dir).select("id", "text", "target"))
    return language.detect(base, model).groupBy("language", "target").agg(F.count("*").alias("n"))


def language_model_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-language accuracy on held-out labelled texts, training on the rest."""
    rows = language.training_rows(lang_samples(spark, tables_dir))
    held = F.pmod(F.xxhash64("text"), F.lit(10)) < HELD_OUT_TENTHS
    train = rows.filter(~held)
    test = rows.filter(held).withColumn("_row", F.monotonically_increasing_id())
    model = _fitted(spark, train)
    predicted = language.detect(test, model, id_col="_row", out_col="predicted")
    return (
        predicted.groupBy(F.col("lang").alias("language"))
        .agg(F.count("*").alias("rows"), F.count_if(F.col("predicted") == F.col("lang")).alias("correct"))
        .withColumn("accuracy", F.col("correct") / F.col("rows"))
    )
