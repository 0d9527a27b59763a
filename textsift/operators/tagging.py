"""Part-of-speech tags from a word/tag frequency lexicon.

A token takes its word's most frequent tag; an unknown token takes the most
frequent tag of the longest known word ending (3, 2 or 1 characters); else
``NN``.  The lexicon is a fixed reference table, so the word and suffix
tables are broadcast after a size check and the corpus is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsift.session import broadcast_if_small

SUFFIX_LENGTHS = (3, 2, 1)
DEFAULT_TAG = "NN"


def _best_tag(df: DataFrame, keys: list[str]) -> DataFrame:
    # Highest count first, then tag ascending.
    best = F.min(F.struct(F.negative("count").alias("neg"), F.col("tag").alias("tag")))
    return df.groupBy(*keys).agg(best.alias("_b")).select(*keys, F.col("_b.tag").alias("tag"))


def word_tags(lexicon: DataFrame) -> DataFrame:
    """``(word, tag)``: each lexicon word's most frequent tag."""
    summed = lexicon.groupBy("word", "tag").agg(F.sum("count").alias("count"))
    return _best_tag(summed, ["word"])


def suffix_tags(lexicon: DataFrame) -> DataFrame:
    """``(suffix_len, suffix, tag)``: most frequent tag over words with that ending."""
    parts = []
    for n in SUFFIX_LENGTHS:
        parts.append(
            lexicon.filter(F.length("word") >= n).select(
                F.lit(n).alias("suffix_len"), F.substring("word", -n, n).alias("suffix"), "tag", "count"
            )
        )
    endings = parts[0]
    for p in parts[1:]:
        endings = endings.unionByName(p)
    summed = endings.groupBy("suffix_len", "suffix", "tag").agg(F.sum("count").alias("count"))
    return _best_tag(summed, ["suffix_len", "suffix"])


def tag_tokens(tokens: DataFrame, lexicon: DataFrame, token_col: str = "token") -> DataFrame:
    """Adds ``tag`` to a table of tokens."""
    words = broadcast_if_small(word_tags(lexicon).withColumnRenamed("tag", "_word_tag"))
    suffixes = suffix_tags(lexicon)
    out = tokens.join(words, tokens[token_col] == words["word"], "left").drop("word")
    fallbacks = []
    for n in SUFFIX_LENGTHS:
        table = broadcast_if_small(
            suffixes.filter(F.col("suffix_len") == n).select(
                F.col("suffix").alias(f"_s{n}"), F.col("tag").alias(f"_t{n}")
            )
        )
        key = F.when(F.length(token_col) >= n, F.substring(token_col, -n, n))
        out = out.join(table, key == table[f"_s{n}"], "left").drop(f"_s{n}")
        fallbacks.append(F.col(f"_t{n}"))
    tag = F.coalesce(F.col("_word_tag"), *fallbacks, F.lit(DEFAULT_TAG))
    return out.withColumn("tag", tag).drop("_word_tag", *[f"_t{n}" for n in SUFFIX_LENGTHS])
