"""Physical-plan properties the jobs rely on at scale."""

import pytest

from pyspark.sql import functions as F

from textsift.functions import patterns as P
from textsift.plans import checks, cleaning, duplicates, reports


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.001"


def test_duplicate_flags_use_no_window_over_the_text(spark, tables):
    plan = _plan(duplicates.flag_duplicates(spark, tables))
    assert "Window" not in plan
    assert "partial_min" in plan


def test_first_posts_rank_ids_alone(spark, tables):
    plan = _plan(cleaning.first_posts(spark, tables))
    limits = [line for line in plan.split("\n") if "TakeOrderedAndProject" in line]
    assert limits and all("text" not in line for line in limits)


def test_flagged_examples_limit_each_partition(spark, tables):
    plan = _plan(reports.flagged_examples(spark, tables))
    assert "WindowGroupLimit" in plan


def test_lengths_read_only_needed_columns(spark, tables):
    df = checks.post_lengths(spark, tables)
    scan = [line for line in _plan(df).split("\n") if "FileScan" in line or "Scan parquet" in line]
    assert scan and all("ReadSchema: struct<id:bigint,text:string>" in line for line in scan if "ReadSchema" in line)


def test_flag_filter_reaches_the_scan(spark, tables):
    plan = _plan(cleaning.drop_flagged_posts(spark, tables))
    assert "PushedFilters: [" in plan and "mention_only" in plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]


def test_copies_collapse_before_the_shuffle(spark, tables):
    plan = _plan(checks.post_lengths(spark, tables))
    exchange_at = plan.find("Exchange")
    assert exchange_at > 0 and "HashAggregate" in plan[exchange_at:]


def test_histogram_works_out_each_value_once(spark, tables):
    assert "posts.parquet" not in _plan(reports.ratio_histogram(spark, tables))


def test_fast_tokens_are_the_tokens(spark):
    text = "".join(f"a{chr(c)}" for c in [*range(0x3100), 0xFEFF, 0xFFFF, 0x1F600, 0x10FFFF])
    found = [F.regexp_extract_all("text", F.lit(pattern), 0) for pattern in (P.TOKEN, P.FAST_TOKEN)]
    plain, fast = spark.createDataFrame([(text,)], "text string").select(*found).first()
    assert fast == plain and len(plain) == 30
