"""Quality flags, lengths and normalisation on hand-written rows."""

import pytest
from pyspark.sql import functions as F

from textsift.functions import text as T
from textsift.operators import quality

# (id, text, chars, words, dup, repetitive, url, mention, mention_only, unreadable, numbers)
ROWS = [
    (1, "Hello, World!", 13, 2, 0, 0, 0, 0, 0, 0, 0),
    (2, "hello world", 11, 2, 1, 0, 0, 0, 0, 0, 0),
    (3, "hello world", 11, 2, 1, 0, 0, 0, 0, 0, 0),
    (4, "hello  world", 12, 2, 0, 0, 0, 0, 0, 0, 0),
    (5, " @bob_1 ", 8, 1, 0, 0, 0, 1, 1, 0, 0),
    (6, "@bob @amy", 9, 2, 0, 0, 0, 1, 0, 0, 0),
    (7, "soooo good", 10, 2, 0, 0, 0, 0, 0, 0, 0),
    (8, "sooooo good", 11, 2, 0, 1, 0, 0, 0, 0, 0),
    (9, "awww cute", 9, 2, 0, 0, 1, 0, 0, 0, 0),
    (10, "HTTP://X.CO", 11, 1, 0, 0, 0, 0, 0, 0, 0),
    (11, "123abcdefg", 10, 1, 0, 0, 0, 0, 0, 0, 0),
    (12, "1234abcdef", 10, 1, 0, 0, 0, 0, 0, 0, 1),
    (13, "¿½¿½¿ ok", 8, 2, 0, 0, 0, 0, 0, 0, 0),
    (14, "¿½¿½¿½ ok", 9, 2, 0, 0, 0, 0, 0, 1, 0),
    (15, "«é» «è» «à»", 11, 3, 0, 0, 0, 0, 0, 0, 0),
    (16, "a\nb\nc\nd\ne\nf\ng", 13, 7, 0, 0, 0, 0, 0, 1, 0),
    (17, "   ", 3, 0, 0, 0, 0, 0, 0, 0, 0),
    (18, "!!!", 3, 1, 0, 0, 0, 0, 0, 0, 0),
    (19, "???", 3, 1, 1, 0, 0, 0, 0, 0, 0),
    (20, "a b", 3, 2, 0, 0, 0, 0, 0, 0, 0),
    (21, "@josé", 5, 1, 0, 0, 0, 1, 1, 0, 0),
]


@pytest.fixture(scope="module")
def posts(spark):
    return spark.createDataFrame([(r[0], r[1]) for r in ROWS], "id long, text string")


def test_flags_per_row(posts):
    flagged = quality.add_quality_flags(quality.flag_duplicates(posts)).select(
        "id",
        "tweet_length_chars",
        "tweet_length_words",
        "is_duplicated",
        "repetitive_chars",
        T.flag(T.has_url("text")).alias("url"),
        T.flag(T.has_mention("text")).alias("mention"),
        "mention_only",
        "unreadable",
        "too_many_numbers",
    )
    got = {r[0]: tuple(r[1:]) for r in flagged.collect()}
    for r in ROWS:
        assert got[r[0]] == (r[2], r[3], r[4], r[5], r[6], r[7], r[8], r[9], r[10]), r


def test_lenient_unreadable_allows_line_breaks(spark):
    df = spark.createDataFrame([("a\nb\nc\nd\ne\nf\ng",)], "text string")
    r = df.select(T.is_unreadable("text"), T.is_unreadable("text", lenient=True)).first()
    assert (r[0], r[1]) == (True, False)


def test_null_and_empty_text(spark):
    df = spark.createDataFrame([(1, None), (2, "")], "id long, text string")
    rows = quality.add_quality_flags(df).orderBy("id").collect()
    for r in rows:
        assert r["tweet_length_chars"] == 0 and r["tweet_length_words"] == 0
        assert (r["repetitive_chars"], r["mention_only"], r["unreadable"], r["too_many_numbers"]) == (0, 0, 0, 0)
    assert df.select(T.chars_per_word("text")).collect() == [(None,), (None,)]


def test_duplicate_counts_on_fixture(posts):
    keyed = posts.select("id", T.dedup_key("text").alias("k"), "text")
    exact = posts.count() - posts.select("text").distinct().count()
    normalised = keyed.count() - keyed.select("k").distinct().count()
    assert (exact, normalised) == (1, 3)


def test_one_first_per_key(posts):
    flagged = quality.flag_duplicates(posts).withColumn("k", T.dedup_key("text"))
    firsts = flagged.groupBy("k").agg(F.sum(1 - F.col("is_duplicated")).alias("zeros"))
    assert {r["zeros"] for r in firsts.collect()} == {1}


def test_drop_flagged_keeps_nulls(spark):
    schema = "id long, mention_only int, unreadable int, too_many_numbers int, is_duplicated int"
    df = spark.createDataFrame(
        [(1, 0, 0, 0, 0), (2, 1, 0, 0, 0), (3, None, None, None, None), (4, 0, 0, 0, 2), (5, 0, 0, 1, None)],
        schema,
    )
    kept = sorted(r["id"] for r in quality.drop_flagged(df).collect())
    assert kept == [1, 3, 4]
    summary = quality.filter_summary(df).first()
    assert (summary["rows_before"], summary["rows_after"]) == (5, 3)
    with pytest.raises(ValueError):
        quality.drop_flagged(df.drop("is_duplicated"))


def test_flag_fixture_survivors(posts):
    flagged = quality.add_quality_flags(quality.flag_duplicates(posts))
    assert quality.drop_flagged(flagged).count() == 13


@pytest.mark.parametrize(
    "fn,text,expected",
    [
        (T.squeeze_repeats, "Oh my goood what are you doiiiiing?", "Oh my god what are you doing?"),
        (T.squeeze_repeats, "good 1000 www !!! ééé", "good 10 w !!! é"),
        (T.squeeze_repeats, "oOo aaA", "oOo aaA"),
        (T.strip_noise, "Don't GO @bob HTTP://x.co/a now!", "dont go   now"),
        (T.strip_noise, "me@mail.com www.x.com #Café_1", "me wwwxcom café_1"),
        (T.dedup_key, "Hello, World!", "hello world"),
    ],
)
def test_normalisation(spark, fn, text, expected):
    df = spark.createDataFrame([(text,)], "text string")
    assert df.select(fn("text")).first()[0] == expected


def test_squeeze_is_idempotent(spark):
    df = spark.createDataFrame([("aaabbbb cccc dd eeeee",)], "text string")
    once = df.select(T.squeeze_repeats("text").alias("text"))
    assert once.select(T.squeeze_repeats("text")).first()[0] == once.first()[0]


def test_word_tokens_split_contractions(spark):
    df = spark.createDataFrame([("i cannot say wanna gonna wanna",), ("wanna",), ("",)], "clean string")
    got = [r[0] for r in df.select(T.word_tokens("clean")).collect()]
    assert got == [
        ["i", "can", "not", "say", "wan", "na", "gon", "na", "wanna"],
        ["wanna"],
        [],
    ]
