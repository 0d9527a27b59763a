"""Jobs on the sentiment labels of posts: a model that predicts them, labels
that are probably wrong, and the words that set the two labels apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsift.operators import quality, sentiment
from textsift.session import output_path
from textsift.sources.tables import posts
from textsift.sources.writers import write_table, written

TEST_PARTS = 5  # one part in five of the usable posts is kept for testing
FOLDS = 5
ENOUGH = 50_000  # posts of each label from which a part has a model of its own
SURE = 0.7  # probability of the other label from which a label is suspect


def labelled_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, text, target, words, usable)`` of every distinct post.

    Usable posts have target 0 or 1 and none of the flags that cleaning removes.
    """
    distinct = quality.distinct_posts(posts(spark, tables_dir).select("id", "text", "target"))
    flagged = quality.add_quality_flags(quality.flag_duplicates(distinct))
    usable = F.coalesce(F.col("target").isin(0, 1), F.lit(False)) & quality.keep_condition()
    return sentiment.with_words(flagged).select("id", "text", "target", "words", usable.alias("usable"))


def _part(parts: int):
    return F.pmod(F.xxhash64("id"), F.lit(parts))


def _labels(train: DataFrame) -> list[int]:
    return sorted(r["target"] for r in train.select("target").distinct().collect())


def predict_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trains a sentiment model on four fifths of the usable posts and scores every post.

    Saves the model, and its accuracy on the other fifth per label.  With one
    label in training every post is given that label; with none, scores are null.
    """
    role = F.when(~F.col("usable"), "other").when(_part(TEST_PARTS) == 0, "test").otherwise("train")
    # Written to scratch, since the model passes over the posts often.
    all_posts = written(labelled_posts(spark, tables_dir), "labelled-posts").withColumn("role", role)
    train = all_posts.filter("role = 'train'")
    labels = _labels(train)
    if len(labels) == 2:
        model = sentiment.fit(train)
        model.write().overwrite().save(output_path(spark, "sentiment_model", tables_dir))
        scored = sentiment.probability(model, all_posts)
    else:
        scored = all_posts.withColumn("probability", F.lit(labels[0] if labels else None).cast("double"))
    scored = scored.select("id", "target", "role", "probability", (F.col("probability") > 0.5).cast("int").alias("predicted"))
    right = F.count_if(F.col("predicted") == F.col("target"))
    accuracy = scored.filter("role = 'test'").groupBy("target").agg(F.count("*").alias("posts"), right.alias("right"))
    write_table(accuracy.withColumn("accuracy", F.col("right") / F.col("posts")), output_path(spark, "sentiment_accuracy", tables_dir))
    return scored


def suspect_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable posts with the label that a model of the other posts expects, suspect ones also saved with their text.

    The posts are dealt into five parts, and no post has a say in its own score.
    In a large table each part has a model, and a post is scored by the mean log
    odds of the other parts' models, so that every post is learned only once.
    Where a part has too few posts for that, one model learns the other four.
    """
    usable = labelled_posts(spark, tables_dir).filter("usable").withColumn("part", _part(FOLDS))
    usable = written(sentiment.with_features(usable).drop("usable"), "usable-posts")
    sizes = {(r["part"], r["target"]): r["count"] for r in usable.groupBy("part", "target").count().collect()}
    large = all(sizes.get((part, label), 0) >= ENOUGH for part in range(FOLDS) for label in (0, 1))

    def learn(part: int) -> list:
        if not large and len({label for other, label in sizes if other != part}) < 2:
            return []
        return [sentiment.fit_features(usable.filter(F.col("part") == part if large else F.col("part") != part))]

    models = [learn(part) for part in range(FOLDS)]
    without = [part for part in range(FOLDS) if not models[part]]
    if large:
        models = [sum(models[:part] + models[part + 1 :], []) for part in range(FOLDS)]
    # One label tells nothing about the other, so a post without a model keeps its own.
    probability = F.when(F.col("part").isin(without), F.col("target").cast("double")).otherwise(F.col("probability"))
    result = sentiment.probability_by_part(models, usable).withColumn("probability", probability)
    other_label = F.when(F.col("target") == 1, 1 - F.col("probability")).otherwise(F.col("probability"))
    judged = written(result.select("id", "text", "target", "probability", (other_label > SURE).cast("int").alias("suspect")), "judged-labels")
    write_table(judged.filter("suspect = 1").drop("suspect"), output_path(spark, "suspect_posts", tables_dir))
    return judged.drop("text")


def sentiment_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly each word leans towards one sentiment label, stop words and rare words included."""
    return sentiment.leaning_terms(quality.distinct_posts(posts(spark, tables_dir).select("id", "text", "target")))
