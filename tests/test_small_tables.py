"""Jobs over small posts tables made up for the test, compared with plain Python."""

from collections import Counter, defaultdict
from datetime import datetime

import pytest

from textsift.plans import activity, checks, duplicates, entities, language, reports, spelling
from textsift.sources import csv as csv_source
from textsift.sources.tables import POSTS_SCHEMA
from textsift.sources.writers import write_posts

SKIPPED_HOUR = "Sun Mar 08 02:30:00 PDT 2026"  # Los Angeles clocks went from 2 to 3 that night
ROWS = [
    (0, 1, SKIPPED_HOUR, None, "ann", "Buy @Bob now @bob"),
    (1, 2, "Mon Mar 09 02:00:00 PDT 2026", None, "bob", "Buy @Bob now @bob"),
    (1, 3, "Xyz Mar 09 05:00:00 PDT 2026", None, "ann", "buy bob now bob!"),
    (0, 4, None, None, None, "Buy @Bob now @bob"),
    (None, 5, SKIPPED_HOUR, None, "cy", None),
    (0, 6, SKIPPED_HOUR, None, "cy", " "),
    (0, 7, SKIPPED_HOUR, None, "ann", "mail x@bob.com"),
]


@pytest.fixture
def folder(spark, tmp_path, data_dir):
    def build(rows):
        spark.createDataFrame(rows, POSTS_SCHEMA).write.parquet(str(tmp_path / "posts.parquet"))
        for name in ("spell_dictionary", "gazetteer", "lang_samples"):
            (tmp_path / f"{name}.parquet").symlink_to(f"{data_dir}/sf0.001/{name}.parquet")
        return str(tmp_path)

    return build


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_posts_per_hour_takes_time_as_written(spark, folder):
    tables = folder(ROWS + ROWS[:2])
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = rows_of(activity.posts_per_hour(spark, tables))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    counts, hours = Counter(), defaultdict(set)
    for _, _, date, _, user, _ in ROWS:
        good = date and not date.startswith("Xyz")
        when = datetime.strptime(date[4:], "%b %d %H:%M:%S PDT %Y") if good else None
        counts[user, when and when.isoweekday(), when and when.hour] += 1
        hours[user] |= {when.hour} if when else set()
    assert got == sorted(((*key, n, len(hours[key[0]])) for key, n in counts.items()), key=str)


def test_shared_texts_and_mentions(spark, folder):
    tables = folder(ROWS + ROWS[:1])
    text = ROWS[0][5]
    assert rows_of(duplicates.spam_text_authors(spark, tables)) == [(text, "ann", 1, 1, 2), (text, "bob", 1, 2, 2)]
    assert rows_of(reports.handle_mention_graph(spark, tables)) == [("ann", "bob", 1, 2, 2), ("bob", "bob", 1, 2, 2)]
    key = "buy bob now bob"
    assert rows_of(duplicates.conflicting_labels(spark, tables)) == [(key, 0, 2, 1, 1), (key, 1, 2, 2, 0)]


def test_null_text_reads_as_empty(spark, folder):
    tables = folder(ROWS)
    assert (5, "", 0) in rows_of(checks.short_posts(spark, tables))
    assert (5, "", "") in rows_of(spelling.keep_known_correction(spark, tables))
    assert [r["text"] for r in entities.sensitive_entity_scan(spark, tables).collect() if r["id"] == 5] == [""]


def test_counts_of_an_empty_table_are_zero(spark, folder):
    tables = folder([])
    assert rows_of(duplicates.exact_duplicate_count(spark, tables)) == [(0,)]
    assert rows_of(duplicates.normalized_duplicate_count(spark, tables)) == [(0,)]
    assert spelling.dictionary_coverage(spark, tables).first()["tokens"] == 0


def test_language_results_stay_readable(spark, folder):
    tables = folder(ROWS)
    first = language.detect_language(spark, tables)
    second = language.language_distribution(spark, tables)
    assert sum(r["n"] for r in second.collect()) == len(first.collect()) == len(ROWS)


def test_csv_keeps_every_character_or_stops(spark, tmp_path):
    texts = ["a\rb", "a\r\nb", 'é "quoted", text\nnext']
    df = spark.createDataFrame([(0, i, None, None, None, t) for i, t in enumerate(texts)], POSTS_SCHEMA)
    write_posts(df, str(tmp_path / "good"), format="csv")
    back = csv_source.read_posts(spark, str(tmp_path / "good"))
    assert {r["id"]: r["text"] for r in back.collect()} == dict(enumerate(texts))
    odd = spark.createDataFrame([(0, 1, None, None, None, "it’s 😀 fine")], POSTS_SCHEMA)
    with pytest.raises(Exception, match="ISO-8859-1 lacks a character"):
        write_posts(odd, str(tmp_path / "bad"), format="csv")
