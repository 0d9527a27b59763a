"""Corpus exploration: tokens, top n-grams, term weights, collocations,
nouns and the combined tables behind the word cloud and bar charts.

All jobs run on the whole table; tokens never span two posts.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsift.operators import profile as prof
from textsift.operators import sketches, tagging, terms
from textsift.operators.quality import distinct_posts
from textsift.session import checkpoint_root, output_path
from textsift.sources.tables import pos_lexicon, posts, stop_words
from textsift.sources.writers import write_table, written


def _token_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return terms.token_arrays(distinct_posts(posts(spark, tables_dir).select("id", "text")))


def _tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return terms.tokenize(distinct_posts(posts(spark, tables_dir).select("id", "text")))


def tokenize_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per word token of the noise-stripped posts: ``(id, pos, token)``."""
    return _tokens(spark, tables_dir)


def top_bigrams(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The most frequent pairs of adjacent tokens within posts, stop words kept."""
    return terms.top_ngrams(_token_arrays(spark, tables_dir), 2, k, "bigram")


def top_trigrams(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The most frequent runs of three adjacent tokens within posts, stop words kept."""
    return terms.top_ngrams(_token_arrays(spark, tables_dir), 3, k, "trigram")


def term_weights(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """Top content words with weights relative to the most frequent word."""
    return terms.term_weights(_tokens(spark, tables_dir), stop_words(spark, tables_dir), k)


def collocations(spark: SparkSession, tables_dir: str, threshold: float = 30.0) -> DataFrame:
    """Word pairs with Dunning likelihood ratio above ``threshold``.

    Bigram counts, unigram counts and the unigram total all read the token
    arrays, which are therefore written once to the shared checkpoint folder.
    """
    spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    arrays = _token_arrays(spark, tables_dir).checkpoint()
    return terms.collocations(arrays, stop_words(spark, tables_dir), threshold)


def approx_top_terms(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens with estimated counts, from one pass.

    The estimates over-count by at most a 2,000th of all tokens, and only
    small sketches are shuffled, however long the tail of rare tokens.
    """
    tokens = _tokens(spark, tables_dir)
    return sketches.frequent_items(tokens, "token", k).select(
        "rank", F.col("item").alias("token"), "estimate"
    )


def tag_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A part-of-speech tag for every token: ``(id, pos, token, tag)``."""
    return tagging.tag_tokens(_tokens(spark, tables_dir), pos_lexicon(spark, tables_dir)).select(
        "id", "pos", "token", "tag"
    )


def _top_nouns(tokens: DataFrame, lexicon: DataFrame, k: int) -> DataFrame:
    # A tag depends on the token alone, so only distinct tokens are tagged.
    counts = tagging.tag_tokens(tokens.groupBy("token").agg(F.count("*").alias("n")), lexicon)
    return prof.top_k(counts.filter(F.col("tag").isin("NN", "NNS")), k, [F.desc("n"), F.asc("token")]).select("rank", "token", "n")


def top_nouns(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent tokens tagged NN or NNS."""
    return _top_nouns(_tokens(spark, tables_dir), pos_lexicon(spark, tables_dir), k)


def post_topics(spark: SparkSession, tables_dir: str, topics: int = 20) -> DataFrame:
    """The main topic of every post, learned from the words of all; saves the model and each topic's typical words.

    Stop words and numbers don't count.  Posts without any other word have no topic.
    """
    stops = [r["word"] for r in stop_words(spark, tables_dir).select(F.lower("word").alias("word")).filter("word IS NOT NULL").distinct().collect()]
    content = F.filter("tokens", lambda t: ~F.lower(t).isin(stops) & ~t.rlike("^[0-9]+$"))
    counter = terms.word_counter()  # runs once, as learning passes over the counts often
    all_posts = written(counter.transform(_token_arrays(spark, tables_dir).select("id", content.alias("words"))), "content-words")
    with_words = all_posts.filter("size(words) > 0")
    if with_words.isEmpty():
        return all_posts.select("id", F.lit(None).cast("int").alias("topic"))
    model = terms.fit_topics(with_words, topics)
    PipelineModel([counter, *model.stages]).write().overwrite().save(output_path(spark, "topic_model", tables_dir))
    placed = written(model.transform(with_words).select("id", "words", "topic"), "topics")
    write_table(terms.typical_words(placed), output_path(spark, "topic_words", tables_dir))
    return placed.select("id", "topic").unionByName(all_posts.filter("size(words) = 0").select("id", F.lit(None).cast("int").alias("topic")))


def corpus_exploration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four exploration tables in one: words (100), nouns, bigrams, trigrams (20 each).

    The token arrays are computed once and written to the shared checkpoint
    folder, so the four sections read them instead of tokenizing four times.
    """
    spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    arrays = _token_arrays(spark, tables_dir).checkpoint()
    tokens = arrays.select("id", F.posexplode("tokens").alias("pos", "token"))
    words = terms.term_weights(tokens, stop_words(spark, tables_dir), 100).select(
        F.lit("words").alias("section"), "rank", F.col("token").alias("term"), "n", "weight"
    )
    nouns = _top_nouns(tokens, pos_lexicon(spark, tables_dir), 20).select(
        F.lit("nouns").alias("section"), "rank", F.col("token").alias("term"), "n", F.lit(None).cast("double").alias("weight")
    )
    bigrams = terms.top_ngrams(arrays, 2, 20, "term").select(
        F.lit("bigrams").alias("section"), "rank", "term", "n", F.lit(None).cast("double").alias("weight")
    )
    trigrams = terms.top_ngrams(arrays, 3, 20, "term").select(
        F.lit("trigrams").alias("section"), "rank", "term", "n", F.lit(None).cast("double").alias("weight")
    )
    return (
        words.unionByName(nouns)
        .unionByName(bigrams)
        .unionByName(trigrams)
        .select("section", F.col("rank").cast("int"), "term", F.col("n").cast("bigint"), "weight")
    )
