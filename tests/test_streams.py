from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from textsift.session import scratch_path
from textsift.sources.tables import POSTS_SCHEMA
from textsift.streaming import posts as S

DAY = "Mon Apr 06 22:19:45 PDT 2009"
# Made-up posts: an id delivered twice, and a late smaller id with the text of earlier posts.
FIRST = [(5, "ann", "Hello there"), (7, "ann", "hello there!"), (8, "bob", "11111 x")]
SECOND = [(2, "bob", "HELLO there"), (7, "ann", "hello there!"), (9, "ann", "new")]


def _deliver(spark, rows, landing):
    posts = [(0, id, DAY, "q", user, text) for id, user, text in rows]
    spark.createDataFrame(posts, POSTS_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def _run(spark, job, landing, table, checkpoint):
    job(spark.readStream.schema(POSTS_SCHEMA).parquet(landing), table, checkpoint).awaitTermination()


def _flags(spark, table):
    return {r["id"]: (r["is_duplicated"], r["too_many_numbers"]) for r in S.read_flag_table(spark, table).collect()}


def _activity(spark, table):
    return {r["user"]: r["posts"] for r in S.read_activity_table(spark, table).collect()}


@pytest.mark.parametrize(
    "job, step, result, first, both",
    [
        (S.flag_posts_stream, "replace_parts", _flags, {5: (0, 0), 7: (1, 0), 8: (0, 1)}, {2: (0, 0), 5: (1, 0), 7: (1, 0), 8: (0, 1), 9: (0, 0)}),
        (S.user_activity_stream, "write_batch", _activity, {"ann": 2, "bob": 1}, {"ann": 3, "bob": 2}),
    ],
)
def test_a_batch_cut_short_loses_and_repeats_nothing(spark, monkeypatch, job, step, result, first, both):
    landing, table = scratch_path(spark, "landing"), scratch_path(spark, "table")
    checkpoint = f"{table}-checkpoint"
    _deliver(spark, FIRST, landing)
    _run(spark, job, landing, table, checkpoint)
    assert result(spark, table) == first

    whole = getattr(S, step)

    def cut_short(batch, *where):
        whole(batch.limit(1), *where)
        raise RuntimeError("stopped before the batch was committed")

    _deliver(spark, SECOND, landing)
    monkeypatch.setattr(S, step, cut_short)
    with pytest.raises(StreamingQueryException):
        _run(spark, job, landing, table, checkpoint)
    if step != "replace_parts":  # that one leaves the parts it was replacing to the next attempt
        assert result(spark, table).keys() >= first.keys()

    monkeypatch.setattr(S, step, whole)
    _run(spark, job, landing, table, checkpoint)
    assert result(spark, table) == both


def test_analysed_table_holds_one_row_per_id(spark):
    landing, table = scratch_path(spark, "landing"), scratch_path(spark, "table")
    job = partial(S.flag_posts_stream, ids_per_part=4)
    for rows in (FIRST, SECOND, [(1, "ann", "hello, THERE"), (30, "ann", None), (31, "ann", "")]):
        _deliver(spark, rows, landing)
        _run(spark, job, landing, table, f"{table}-checkpoint")
    stored = spark.read.parquet(table)
    assert sorted((r["id"], r["part"], r["is_duplicated"], r["text"]) for r in stored.collect()) == [
        (1, 0, 0, "hello, THERE"), (2, 0, 1, "HELLO there"), (5, 1, 1, "Hello there"), (7, 1, 1, "hello there!"),
        (8, 2, 0, "11111 x"), (9, 2, 0, "new"), (30, 7, 0, None), (31, 7, 1, ""),
    ]


def test_a_stream_continues_a_compacted_table(spark):
    landing, old, new = (scratch_path(spark, name) for name in ("landing", "old", "new"))
    _deliver(spark, FIRST, landing)
    _run(spark, S.user_activity_stream, landing, old, f"{old}-checkpoint")
    S.compact(S.read_activity_table(spark, old), new)
    _deliver(spark, SECOND, landing)
    _run(spark, S.user_activity_stream, landing, new, f"{old}-checkpoint")
    assert _activity(spark, new) == {"ann": 3, "bob": 2}
