"""Each job against its reference SQL, run by DuckDB over the same tables."""

import pytest

from textsift.plans import checks, cleaning, duplicates, reports, spelling
from tests.helpers import assert_same, duck, spark_rows, sql_rows

CASES = [
    (checks.post_lengths, checks.POST_LENGTHS_SQL),
    (checks.dedup_keys, checks.DEDUP_KEYS_SQL),
    (checks.empty_posts, checks.EMPTY_POSTS_SQL),
    (checks.short_posts, checks.SHORT_POSTS_SQL),
    (checks.url_posts, checks.URL_POSTS_SQL),
    (checks.mention_posts, checks.MENTION_POSTS_SQL),
    (checks.mention_only_posts, checks.MENTION_ONLY_POSTS_SQL),
    (checks.unreadable_posts, checks.UNREADABLE_POSTS_SQL),
    (checks.digit_heavy_posts, checks.DIGIT_HEAVY_POSTS_SQL),
    (checks.chars_per_word, checks.CHARS_PER_WORD_SQL),
    (checks.strip_noise, checks.STRIP_NOISE_SQL),
    (duplicates.exact_duplicate_count, duplicates.EXACT_DUPLICATE_COUNT_SQL),
    (duplicates.normalized_duplicate_count, duplicates.NORMALIZED_DUPLICATE_COUNT_SQL),
    (duplicates.exact_duplicate_rows, duplicates.EXACT_DUPLICATE_ROWS_SQL),
    (duplicates.flag_duplicates, duplicates.FLAG_DUPLICATES_SQL),
    (duplicates.cross_user_copies, duplicates.CROSS_USER_COPIES_SQL),
    (reports.distinct_users, reports.DISTINCT_USERS_SQL),
    (reports.distinct_flag_values, reports.DISTINCT_FLAG_VALUES_SQL),
    (reports.column_profile, reports.COLUMN_PROFILE_SQL),
    (reports.length_statistics, reports.LENGTH_STATISTICS_SQL),
    (reports.common_word_counts, reports.COMMON_WORD_COUNTS_SQL),
    (reports.length_histogram, reports.LENGTH_HISTOGRAM_SQL),
    (reports.top_posting_users, reports.TOP_POSTING_USERS_SQL),
    (cleaning.drop_flagged_posts, cleaning.DROP_FLAGGED_POSTS_SQL),
    (cleaning.select_post_columns, cleaning.SELECT_POST_COLUMNS_SQL),
    (cleaning.filter_summary, cleaning.FILTER_SUMMARY_SQL),
    (cleaning.target_balance_after_cleaning, cleaning.TARGET_BALANCE_AFTER_CLEANING_SQL),
    (cleaning.first_posts, cleaning.FIRST_POSTS_SQL),
    (spelling.load_spell_dictionary, spelling.LOAD_SPELL_DICTIONARY_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    path = f"{data_dir}/{request.param}"
    return path, duck(path)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables, job, sql):
    path, con = tables
    assert_same(spark_rows(job(spark, path)), sql_rows(con, sql))
