"""Per-post quality flags, duplicate flags and the cleaning filter.

All operators take a DataFrame and return a lazy DataFrame.  Posts may be
delivered more than once under one id (identical records); ``distinct_posts``
keeps one record per id.  Operators that only need a few derived columns
project them *before* de-duplicating, so the shuffle on ``id`` carries a few
integers instead of the post text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textsift.functions import text as T
from textsift.sources.tables import FLAG_COLUMNS


def distinct_posts(df: DataFrame, id_col: str = "id") -> DataFrame:
    """One record per id.

    Records sharing an id are identical copies, so dropping identical rows
    is exact.  ``distinct`` is a hash aggregate that collapses copies inside
    each partition before the shuffle, so even an id copied into a third of
    all rows sends at most one row per partition across the network.
    """
    return df.distinct()


def length_columns(text_col: str = "text") -> dict[str, Column]:
    return {
        "tweet_length_chars": T.char_count(text_col).cast("int"),
        "tweet_length_words": T.word_count(text_col).cast("int"),
    }


def flag_columns(text_col: str = "text", max_special: int = 5, ratio: float = 0.3) -> dict[str, Column]:
    """The per-text quality flags as 0/1 ints (duplicates excluded)."""
    return {
        "repetitive_chars": T.flag(T.has_repetitive_chars(text_col)),
        "mention_only": T.flag(T.is_mention_only(text_col)),
        "unreadable": T.flag(T.is_unreadable(text_col, max_special)),
        "too_many_numbers": T.flag(T.has_too_many_numbers(text_col, ratio)),
    }


def add_quality_flags(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds lengths and the repetitive, mention-only, unreadable and digit flags."""
    return df.withColumns({**length_columns(text_col), **flag_columns(text_col)})


def first_of_each_key(df: DataFrame, key: Column, id_col: str = "id") -> DataFrame:
    """Ids that are the smallest of their key, as ``(id)``.

    ``groupBy(key).min(id)`` is combined map-side, so a key shared by a huge
    group (a spam text) shrinks to one row per partition before the shuffle.
    """
    return df.select(key.alias("_key"), F.col(id_col)).groupBy("_key").agg(F.min(id_col).alias(id_col)).select(id_col)


def flag_duplicates(df: DataFrame, id_col: str = "id", text_col: str = "text", key: Column | None = None) -> DataFrame:
    """Adds ``is_duplicated``: 0 for the smallest id of each key, 1 otherwise.

    ``df`` must hold one row per id.  The key defaults to the normalised text
    (lower case, ASCII punctuation removed).  Instead of a window over the key,
    which would put a hot key in one task, the first ids are found by an
    aggregate and joined back on ``id``, which is unique and evenly spread.
    """
    key = T.dedup_key(text_col) if key is None else key
    return flag_all_but(df, first_of_each_key(df, key, id_col), id_col)


def flag_all_but(df: DataFrame, firsts: DataFrame, id_col: str = "id") -> DataFrame:
    """Adds ``is_duplicated``: 0 for the ids in ``firsts``, 1 otherwise."""
    return (
        df.join(firsts.withColumn("_first", F.lit(True)), id_col, "left")
        .withColumn("is_duplicated", T.flag(F.col("_first").isNull()))
        .drop("_first")
    )


def keep_condition(flags: Sequence[str] = FLAG_COLUMNS) -> Column:
    """True unless one of ``flags`` equals 1; null or other values keep the row."""
    cond = F.lit(True)
    for f in flags:
        cond = cond & ~F.col(f).eqNullSafe(1)
    return cond


def drop_flagged(df: DataFrame, flags: Sequence[str] = FLAG_COLUMNS) -> DataFrame:
    """Keeps rows that carry none of the removal flags."""
    missing = [f for f in flags if f not in df.columns]
    if missing:
        raise ValueError(f"flag columns missing from the table: {missing}")
    return df.filter(keep_condition(flags))


def filter_summary(df: DataFrame, id_col: str = "id", flags: Sequence[str] = FLAG_COLUMNS) -> DataFrame:
    """Distinct ids before and after ``drop_flagged``, in one aggregate."""
    per_id = df.select(id_col, keep_condition(flags).alias("_keep")).dropDuplicates([id_col])
    return per_id.agg(
        F.count("*").alias("rows_before"),
        F.count_if("_keep").alias("rows_after"),
    )
