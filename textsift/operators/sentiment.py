"""Sentiment of posts: a classifier over hashed words, and the words that set two labels apart.

The classifier is Spark's logistic regression on the distinct words of a post.
Words are hashed to columns, so no vocabulary is built or broadcast, and every
pass over the training posts is a distributed sum of gradients.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textsift.functions import text as T

WORD_COLUMNS = 1 << 18


def with_words(posts: DataFrame) -> DataFrame:
    """Adds ``words``, the word tokens of the noise-stripped text."""
    return posts.withColumn("words", T.word_tokens(T.strip_noise("text")))


def _hashing() -> HashingTF:
    return HashingTF(inputCol="words", outputCol="features", numFeatures=WORD_COLUMNS, binary=True)


def with_features(posts: DataFrame) -> DataFrame:
    """Replaces ``words`` by ``features``, for jobs that fit several models on them."""
    return _hashing().transform(posts).drop("words")


def _regression(strength: float) -> LogisticRegression:
    # Scaling columns to unit variance would give words seen once the greatest say.
    return LogisticRegression(labelCol="target", regParam=strength, maxIter=50, standardization=False)


def fit(labelled: DataFrame, strength: float = 0.01) -> PipelineModel:
    """Learns ``target`` (0 or 1) from ``words``; both labels must occur.

    ``strength`` is the weight of the penalty on large coefficients.
    """
    return Pipeline(stages=[_hashing(), _regression(strength)]).fit(labelled.select("words", F.col("target").cast("double")))


def fit_features(labelled: DataFrame, strength: float = 0.01) -> LogisticRegressionModel:
    """As ``fit``, from ``features``."""
    return _regression(strength).fit(labelled.select("features", F.col("target").cast("double")))


def probability_by_part(models: list[list[LogisticRegressionModel]], posts: DataFrame) -> DataFrame:
    """Adds ``probability``, from 0 to 1, that a post's label is 1.

    Posts of ``part`` k are scored by the mean log odds of ``models[k]``, which
    are those of the mean coefficients; without a model it is 0.5.  A table of
    coefficients is looked up here, as Spark's model searches all its non-zero
    coefficients for every post.
    """
    coefficients = np.zeros((len(models), WORD_COLUMNS + 1))  # the last one is the intercept
    for part, chosen in enumerate(models):
        for model in chosen:
            coefficients[part] += np.append(model.coefficients.toArray(), model.intercept) / len(chosen)
    shared = posts.sparkSession.sparkContext.broadcast(coefficients)

    @F.arrow_udf("double")
    def score(features: pa.Array, part: pa.Array) -> pa.Array:
        columns, parts = features.field("indices"), part.to_numpy(zero_copy_only=False)
        rows = np.repeat(np.arange(len(parts)), columns.value_lengths().to_numpy(zero_copy_only=False))
        weights = shared.value[parts[rows], columns.flatten().to_numpy()]
        log_odds = shared.value[parts, -1] + np.bincount(rows, weights, len(parts))
        return pa.array(1 / (1 + np.exp(-log_odds)))

    return posts.withColumn("probability", score("features", "part"))


def probability(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """Adds ``probability``, from 0 to 1, that a post's label is 1."""
    scored = model.transform(posts).withColumn("probability", vector_to_array("probability")[1])
    return scored.drop("features", "rawPrediction", "prediction")


def contrast(with_1: Column, all_1: Column, with_0: Column, all_0: Column) -> tuple[Column, Column]:
    """Log odds ratio of holding a word between two sets of posts, and its z-score.

    Takes the number of posts with the word and of all posts in each set.  Half
    a post is added to each count, so words absent from a set have finite odds.
    """
    cells = [(n.cast("double") + 0.5) for n in (with_1, all_1 - with_1, with_0, all_0 - with_0)]
    a, b, c, d = cells
    log_odds = F.log(a / b) - F.log(c / d)
    return log_odds, log_odds / F.sqrt(1 / a + 1 / b + 1 / c + 1 / d)


def leaning_terms(posts: DataFrame) -> DataFrame:
    """``(token, posts_0, posts_1, log_odds, z)`` of every word in posts with target 0 or 1.

    ``posts`` holds one row per id.  A post counts once for each of its words;
    positive values lean towards label 1.
    """
    labelled = posts.filter(F.col("target").isin(0, 1))
    sizes = labelled.agg(F.count_if(F.col("target") == 0).alias("all_0"), F.count_if(F.col("target") == 1).alias("all_1"))
    words = with_words(labelled).select("target", F.explode(F.array_distinct("words")).alias("token"))
    counts = words.groupBy("token").agg(
        F.count_if(F.col("target") == 0).alias("posts_0"), F.count_if(F.col("target") == 1).alias("posts_1")
    )
    log_odds, z = contrast(F.col("posts_1"), F.col("all_1"), F.col("posts_0"), F.col("all_0"))
    return counts.join(F.broadcast(sizes)).select("token", "posts_0", "posts_1", log_odds.alias("log_odds"), z.alias("z"))
