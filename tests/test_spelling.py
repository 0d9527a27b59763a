"""Spelling correction: fixture tokens, exact distance, and completeness of
the delete-key lookup against brute force."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from textsift.operators import spelling as S
from textsift.plans import spelling as spelling_jobs
from textsift.sources.tables import POSTS_SCHEMA

DICTIONARY = [("the", 500), ("they", 90), ("then", 80), ("ten", 70), ("good", 60), ("doing", 30), ("god", 20)]


def osa_reference(a: str, b: str) -> int:
    d = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) + 1):
        d[i][0] = i
    for j in range(len(b) + 1):
        d[0][j] = j
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            cost = 0 if a[i - 1] == b[j - 1] else 1
            d[i][j] = min(d[i - 1][j] + 1, d[i][j - 1] + 1, d[i - 1][j - 1] + cost)
            if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                d[i][j] = min(d[i][j], d[i - 2][j - 2] + 1)
    return d[len(a)][len(b)]


@given(st.text(alphabet="abcé", max_size=8), st.text(alphabet="abcé", max_size=8))
@settings(max_examples=400, deadline=None)
def test_capped_osa_matches_reference(a, b):
    assert S._osa(a, b, 2) == min(osa_reference(a, b), 3)


@pytest.fixture(scope="module")
def dictionary(spark):
    return spark.createDataFrame(DICTIONARY, "term string, count long")


@pytest.mark.parametrize(
    "token,case_sensitive,keep_known",
    [
        ("teh", "the", "the"),
        ("thex", "the", "the"),
        ("goood", "god", "god"),
        ("The", "the", "The"),
        ("doing?", "doing", "doing"),
        ("xqzvkw", "xqzvkw", "xqzvkw"),
        ("2024", "2024", "2024"),
    ],
)
def test_fixture_corrections(spark, dictionary, token, case_sensitive, keep_known):
    posts = spark.createDataFrame([(1, token)], "id long, text string")
    got = S.correct_texts(posts, dictionary).first()["corrected"]
    got_known = S.correct_texts(posts, S.load_dictionary(dictionary, lower=True), keep_known=True).first()["corrected"]
    assert got == case_sensitive
    assert got_known == keep_known


def test_whitespace_is_normalised(spark, dictionary):
    posts = spark.createDataFrame([(1, "  the\n\tthe  "), (2, None), (3, "   ")], "id long, text string")
    got = {r["id"]: r["corrected"] for r in S.correct_texts(posts, dictionary).collect()}
    assert got == {1: "the the", 2: "", 3: ""}


def test_delete_variants_count(spark):
    df = spark.createDataFrame([("abcdefg",), ("ab",), ("",)], "s string")
    got = [sorted(r[0]) for r in df.select(S.delete_variants(F.col("s"))).collect()]
    assert len(got[0]) == 29
    assert got[1] == ["", "a", "ab", "b"]
    assert got[2] == [""]


def test_suggestions_equal_brute_force(spark):
    rng = random.Random(5)
    alphabet = "abcde"
    terms = sorted({"".join(rng.choice(alphabet) for _ in range(rng.randint(1, 10))) for _ in range(150)})
    counts = {t: rng.randint(1, 50) for t in terms}
    lookups = sorted({"".join(rng.choice(alphabet) for _ in range(rng.randint(1, 11))) for _ in range(300)} - set(terms))
    dictionary = spark.createDataFrame(list(counts.items()), "term string, count long")
    index = S.spelling_index(dictionary)
    found = S.suggest(spark.createDataFrame([(w,) for w in lookups], "lookup string"), index)
    got = {r["lookup"]: (r["suggestion"], r["distance"]) for r in found.collect()}
    for w in lookups:
        best = None
        for t in terms:
            d = osa_reference(w, t)
            if d <= 2:
                key = (d, -counts[t], t)
                best = key if best is None or key < best else best
        expected = None if best is None else (best[2], best[0])
        assert got.get(w) == expected, w


@pytest.mark.parametrize("in_place", [500_000, -1])
def test_correct_posts_equals_python_corrector(spark, data_dir, monkeypatch, in_place):
    monkeypatch.setattr(S, "IN_PLACE_MAX_ROWS", in_place)
    import pandas as pd
    import regex

    from textsift.plans import spelling as plans

    path = f"{data_dir}/sf0.001"
    raw = pd.read_parquet(f"{path}/spell_dictionary.parquet").dropna(subset=["count"])
    counts = raw.groupby("term")["count"].sum().to_dict()
    by_length = {}
    for t in counts:
        by_length.setdefault(len(t), []).append(t)
    # Whitespace set: U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
    ws = "\t-\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
    token = regex.compile(f"[^{ws}]+")
    run3 = regex.compile(r"([\p{L}\p{N}_])\1{2,}")
    memo = {}

    def fix(tok: str) -> str:
        tok = run3.sub(r"\1", tok)
        if tok in counts:
            return tok
        if tok not in memo:
            best = None
            for n in range(len(tok) - 2, len(tok) + 3):
                for t in by_length.get(n, []):
                    d = osa_reference(tok, t)
                    if d <= 2 and (best is None or (d, -counts[t], t) < best):
                        best = (d, -counts[t], t)
            memo[tok] = tok if best is None else best[2]
        return memo[tok]

    posts = pd.read_parquet(f"{path}/posts.parquet").drop_duplicates("id")
    expected = {
        int(i): " ".join(fix(t) for t in token.findall(x if isinstance(x, str) else ""))
        for i, x in zip(posts["id"], posts["text"])
    }
    got = {r["id"]: r["corrected"] for r in plans.correct_posts(spark, path).collect()}
    assert got == expected


def test_token_counts_shuffle_one_row_per_token(spark, tmp_path):
    texts = ["aa bb aa", "aa", "cc  bb", None, ""]
    rows = [(1, i, "", "", "u", t) for i, t in enumerate(texts)]
    spark.createDataFrame(rows + rows[:2], POSTS_SCHEMA).write.parquet(f"{tmp_path}/posts.parquet")
    counts = spelling_jobs._token_counts(spark, str(tmp_path))
    assert {tuple(r) for r in counts.collect()} == {("aa", 3, 2), ("bb", 2, 2), ("cc", 1, 1)}
    groups = [line for line in counts._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate [" in line and "token#" in line]
    assert len(groups) == 1 and "id#" not in groups[0]


def test_posts_are_corrected_from_tokens_joined_once(spark, dictionary):
    posts = spark.createDataFrame([(1, "Teh  goood\tThe"), (2, None)], "id long, text string")
    fixed = S.correct_texts(posts, S.load_dictionary(dictionary, lower=True), keep_known=True)
    assert "lambda" not in fixed._jdf.queryExecution().executedPlan().toString()
    assert {r["id"]: r["corrected"] for r in fixed.collect()} == {1: "the god The", 2: ""}


def test_candidates_are_scored_in_one_pass(spark, dictionary):
    lookups = spark.createDataFrame([("teh",), ("hte",), ("doign",), ("dgoo",), ("xqzvkw",)], "lookup string")
    found = S.suggest(lookups, S.spelling_index(dictionary))
    rows = {r["lookup"]: (r["suggestion"], r["distance"]) for r in found.collect()}
    assert rows == {"teh": ("the", 1), "hte": ("the", 1), "doign": ("doing", 1), "dgoo": ("good", 2)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join Inner") == 1
