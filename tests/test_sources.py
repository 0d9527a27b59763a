"""Writing posts tables and reading them back."""

import tempfile

from textsift.sources import csv as csv_source
from textsift.sources.tables import FLAGGED_POSTS_SCHEMA, POSTS_SCHEMA
from textsift.sources.writers import write_posts


def _rows():
    # Posts made up for the test, with quotes, commas, line breaks and Latin-1 letters.
    return [
        (0, 1, "Wed Apr 15 09:12:44 PDT 2026", "UNSPECIFIED", "amy", 'say "hi", then\nleave é'),
        (1, 2, None, "UNSPECIFIED", None, "plain"),
        (None, 3, "Wed Apr 15 09:12:44 PDT 2026", None, "bob", None),
    ]


def test_csv_round_trip_posts(spark):
    df = spark.createDataFrame(_rows(), POSTS_SCHEMA)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/posts"
    write_posts(df, path, format="csv")
    back = csv_source.read_posts(spark, path)
    assert sorted(back.collect(), key=lambda r: r["id"]) == sorted(df.collect(), key=lambda r: r["id"])


def test_csv_round_trip_flagged(spark):
    rows = [r + (5, 1, 0, None, 1, 0) for r in _rows()]
    df = spark.createDataFrame(rows, FLAGGED_POSTS_SCHEMA)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/flagged"
    write_posts(df, path, format="csv")
    back = csv_source.read_flagged_posts(spark, path)
    assert sorted(back.collect(), key=lambda r: r["id"]) == sorted(df.collect(), key=lambda r: r["id"])


def test_parquet_round_trip(spark):
    df = spark.createDataFrame(_rows(), POSTS_SCHEMA)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/posts"
    write_posts(df, path)
    assert sorted(spark.read.parquet(path).collect(), key=lambda r: r["id"]) == sorted(df.collect(), key=lambda r: r["id"])


def test_read_dictionary_file(spark):
    from textsift.operators.spelling import load_dictionary

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # A small frequency list made up for the test, with a repeated term, a bad count and quotes.
    with open(f"{folder}/freq.txt", "w", encoding="utf-8") as f:
        f.write('the 23135851162\nof 13151942776\nthe 5\ncafé 12\nbroken x1\n"ab 7\nc"d" 8\n')
    raw = csv_source.read_dictionary(spark, folder)
    got = {r["term"]: r["count"] for r in load_dictionary(raw).collect()}
    assert got == {"the": 23135851167, "of": 13151942776, "café": 12, '"ab': 7, 'c"d"': 8}
    swapped = {r["term"]: r["count"] for r in csv_source.read_dictionary(spark, folder, 1, 0).collect()}
    assert swapped["23135851162"] is None
