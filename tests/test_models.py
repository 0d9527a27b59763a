"""Language model, lexicon tagging, dates, validation, character inventory
and mentions, on small rows built here or the stored labelled sentences."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from textsift.functions.dates import post_day
from textsift.operators import activity, language, profile, tagging
from textsift.sources.tables import lang_samples


def test_language_model_held_out_accuracy(spark, data_dir):
    rows = language.training_rows(lang_samples(spark, f"{data_dir}/sf0.1"))
    held = F.pmod(F.xxhash64("text"), F.lit(10)) < 3
    model = language.fit(rows.filter(~held))
    test = rows.filter(held).withColumn("_row", F.monotonically_increasing_id())
    predicted = language.detect(test, model, id_col="_row").groupBy("lang").agg(
        F.avg((F.col("language") == F.col("lang")).cast("double")).alias("acc")
    )
    accuracy = {r["lang"]: r["acc"] for r in predicted.collect()}
    assert set(accuracy) == {"en", "fr", "es", "de"}
    assert min(accuracy.values()) >= 0.9


def test_language_unknown_and_equal_texts(spark, data_dir):
    model = language.fit(language.training_rows(lang_samples(spark, f"{data_dir}/sf0.01")))
    posts = spark.createDataFrame(
        [(1, "123 !!! :-)"), (2, None), (3, "the cat"), (4, "the cat"), (5, "")], "id long, text string"
    )
    got = {r["id"]: r["language"] for r in language.detect(posts, model).collect()}
    assert got[1] == got[2] == got[5] == "unknown"
    assert got[3] == got[4] and got[3] in {"en", "fr", "es", "de"}


def test_lexicon_tags_and_suffix_fallback(spark):
    lexicon = spark.createDataFrame(
        [("run", "VB", 5), ("run", "NN", 5), ("cats", "NNS", 3), ("cats", "NNS", 1), ("quickly", "RB", 4), ("walking", "VBG", 2)],
        "word string, tag string, count long",
    )
    tokens = spark.createDataFrame(
        [(1, 0, "run"), (1, 1, "cats"), (1, 2, "slowly"), (1, 3, "dogs"), (1, 4, "zzz"), (1, 5, "ly")],
        "id long, pos int, token string",
    )
    got = {r["token"]: r["tag"] for r in tagging.tag_tokens(tokens, lexicon).collect()}
    assert got == {"run": "NN", "cats": "NNS", "slowly": "RB", "dogs": "NNS", "zzz": "NN", "ly": "RB"}


@pytest.mark.parametrize(
    "text,day",
    [
        ("Wed Apr 15 09:12:44 PDT 2026", "2026-04-15"),
        ("Mon Apr 15 23:59:59 PDT 2026", "2026-04-15"),
        ("Wed Feb 30 09:12:44 PDT 2026", None),
        ("Wed Apr 15 24:00:00 PDT 2026", None),
        ("Wed Apr 15 09:12:44 PST 2026", None),
        ("Wed Apr 15 09:12:44 PDT 2026 ", None),
        ("", None),
        (None, None),
    ],
)
def test_post_day(spark, text, day):
    got = spark.createDataFrame([(text,)], "d string").select(post_day("d").cast("string")).first()[0]
    assert got == day


def test_record_status(spark):
    rows = [
        (0, 1, "Wed Apr 15 09:12:44 PDT 2026", "u", "t"),
        (0, 1, "Wed Apr 15 09:12:44 PDT 2026", "u", "t"),
        (0, 2, "Wed Apr 15 09:12:44 PDT 2026", "u", None),
        (0, 3, "bad", None, "t"),
        (0, 4, "Wed Apr 15 09:12:44 PDT 2026", None, "t"),
        (5, 5, "Wed Apr 15 09:12:44 PDT 2026", "u", ""),
        (None, 6, "Wed Apr 15 09:12:44 PDT 2026", "u", " "),
    ]
    df = spark.createDataFrame([r + (i,) for i, r in enumerate(rows)], "target int, id long, date string, user string, text string, pos long")
    got = sorted((r["id"], r["status"]) for r in activity.validate_records(df, F.col("pos")).collect())
    assert got == [(1, "ok"), (1, "repeated"), (2, "no_text"), (3, "bad_date"), (4, "no_user"), (5, "bad_target"), (6, "bad_target")]


def test_character_inventory_equals_counting(spark):
    texts = ["aé\n", "é 😀😀", None, "", "aa"]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    got = {r["ch"]: (r["code_point"], r["n"], r["posts"]) for r in profile.character_inventory(df).collect()}
    n = Counter(ch for t in texts if t for ch in t)
    posts = Counter(ch for t in texts if t for ch in set(t))
    assert got == {ch: (ord(ch), n[ch], posts[ch]) for ch in n}
    special = {r["ch"] for r in profile.special_characters(profile.character_inventory(df)).collect()}
    assert special == {"\n", "́", "😀"}


def test_languages_in_place_equal_those_of_the_join(spark, data_dir):
    model = language.fit(language.training_rows(lang_samples(spark, f"{data_dir}/sf0.001")))
    texts = [(r["id"], r["text"]) for r in spark.read.parquet(f"{data_dir}/odd/posts.parquet").select("id", "text").distinct().limit(3000).collect()]
    texts += [(-1, None), (-2, ""), (-3, "123 \n!"), (-4, "日本"), (-5, "A\nb c"), (-6, "ÉTÉ İ"), (-7, "le " * 40000)]
    posts = spark.createDataFrame(texts, "id long, text string").repartition(3)
    in_place, joined = ({r["id"]: r["language"] for r in find(posts, model).collect()} for find in (language.detect, language.detect_by_join))
    assert in_place == joined and len(set(in_place.values())) == 5
    assert language.detect(posts.limit(0), model).count() == 0
