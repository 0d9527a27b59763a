import random

from textsift.operators import quality
from textsift.plans.handover import DERIVED_COLUMNS, export_flagged_posts, refresh_flagged_posts
from textsift.session import output_path
from textsift.sources.tables import FLAGGED_POSTS_SCHEMA, POSTS_SCHEMA

# Characters that CSV files tend to lose, strung together at random.
HARD = ["\r", "\n", "\r\n", "\\", '"', '""', ",", " ", "\t", "\xa0", "\u2028", "\u201c", "é", "e\u0301", "🙂", "a", "\\N", "#", "'", "\x00", "\ufeff", "NA"]


def awkward_posts(n):
    rng = random.Random(7)
    text = lambda most: "".join(rng.choice(HARD) for _ in range(rng.randint(0, most)))
    rows = [(rng.choice([0, 1, None]), i, text(3), text(2), text(3), text(12)) for i in range(n)]
    return rows + [(None, n, None, None, None, None), (1, n + 1, "", " ", "", "  x  "), rows[0], rows[0]]


def test_export_keeps_every_character(spark, tmp_path):
    rows = awkward_posts(1500)
    posts = spark.createDataFrame(rows, POSTS_SCHEMA).repartition(3)
    posts.write.parquet(f"{tmp_path}/posts.parquet")
    flagged = quality.add_quality_flags(quality.flag_duplicates(posts.distinct()))
    expected = {r["id"]: tuple(None if v == "" else v for v in r) for r in flagged.select(*FLAGGED_POSTS_SCHEMA.names).collect()}
    for _ in range(2):  # a rerun replaces the export
        export = export_flagged_posts(spark, str(tmp_path))
        assert export.dtypes == [(f.name, f.dataType.simpleString()) for f in FLAGGED_POSTS_SCHEMA]
        found = export.collect()
        assert len(found) == 1502
        assert {r["id"]: tuple(r) for r in found} == expected


def test_refreshed_table_is_current(spark, tmp_path):
    texts = ["A text!", "a text", "@name", "12345 6", "fine words here", None, "plain"]
    rows = [(0, i, None, None, "u", t) for i, t in enumerate(texts)]
    spark.createDataFrame(rows + rows[:2], POSTS_SCHEMA).write.parquet(f"{tmp_path}/posts.parquet")
    old = [
        (0, 1, None, None, "u", "a text", 6, 2, 0, 0, 0, 0),  # a copy of post 0, which was not handed over
        (0, 2, None, None, "u", "@name", 5, 9, 1, 0, None, None),
        (0, 4, None, None, "u", "fine words here", 15, 3, 0, 0, 0, 0),
        (0, 5, None, None, "u", None, None, None, None, None, None, None),
        (0, 99, None, None, "u", "unknown", 1, 1, 1, 1, None, 1),
    ]
    spark.createDataFrame(old + old[:1], FLAGGED_POSTS_SCHEMA).write.parquet(f"{tmp_path}/flagged_posts.parquet")
    changed = sorted(map(tuple, refresh_flagged_posts(spark, str(tmp_path)).collect()))
    expected = [(1, "is_duplicated", 0, 1), (2, "is_duplicated", None, 0), (2, "too_many_numbers", None, 0), (2, "tweet_length_words", 9, 1)]
    assert changed == sorted(expected + [(5, name, None, 0) for name in DERIVED_COLUMNS])

    table = spark.read.parquet(output_path(spark, "refreshed_flagged_posts", str(tmp_path)))
    assert table.columns == FLAGGED_POSTS_SCHEMA.names
    kept = {r["id"]: tuple(r)[6:] for r in table.collect()}
    assert kept == {1: (6, 2, 0, 0, 0, 1), 2: (5, 1, 1, 0, 0, 0), 4: (15, 3, 0, 0, 0, 0), 5: (0,) * 6, 99: (1, 1, 1, 1, None, 1)}

    again = tmp_path / "again"
    table.write.parquet(f"{again}/flagged_posts.parquet")
    spark.read.parquet(f"{tmp_path}/posts.parquet").write.parquet(f"{again}/posts.parquet")
    assert refresh_flagged_posts(spark, str(again)).count() == 0
