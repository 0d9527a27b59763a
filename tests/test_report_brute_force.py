"""The quality report against a row-by-row computation in pandas."""

import math

import pandas as pd
import pytest
import regex

from textsift.plans import reports

# The whitespace set, as characters: U+0009-U+000D, U+001C-U+0020, U+0085,
# U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WS = "\t-\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
TOKEN = regex.compile(f"[^{WS}]+")
RUN5 = regex.compile(r"([^\n])\1{4}")
MENTION_ONLY = regex.compile(f"\\A[{WS}]*@[\\p{{L}}\\p{{N}}_]+[{WS}]*\\Z")
SPECIAL = regex.compile("[^\\p{L}\\x20-\\x7e¸·´»«]")


def _checks(text: str) -> dict:
    n = len(text)
    words = len(TOKEN.findall(text))
    digits = sum(1 for c in text if "0" <= c <= "9")
    return {
        "empty": n == 0,
        "short": n < 10,
        "repetitive": RUN5.search(text) is not None,
        "url": "http" in text or "www" in text,
        "mention": "@" in text,
        "mention_only": MENTION_ONLY.search(text) is not None,
        "unreadable": len(SPECIAL.findall(text)) > 5,
        "too_many_numbers": n > 0 and digits / n > 0.3,
        "ratio": n / words if words else None,
    }


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quality_report_equals_row_by_row(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    posts = pd.read_parquet(f"{path}/posts.parquet").drop_duplicates("id")
    rows = pd.DataFrame([_checks(t if isinstance(t, str) else "") for t in posts["text"]])
    ratios = rows["ratio"].dropna()
    threshold = ratios.mean() + 2 * ratios.std(ddof=1)
    rows["ratio_outlier"] = rows["ratio"].apply(lambda r: r is not None and not math.isnan(r) and r > threshold)
    total = len(rows)
    expected = {c: int(rows[c].sum()) for c in reports.QUALITY_CHECKS}
    got = {r["check"]: (r["n"], r["pct"]) for r in reports.quality_report(spark, path).collect()}
    assert set(got) == set(reports.QUALITY_CHECKS)
    for check, n in expected.items():
        assert got[check][0] == n, check
        assert math.isclose(got[check][1], 100.0 * n / total)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_survival_and_cube_laws(spark, data_dir, folder):
    from itertools import product

    from textsift.sources.tables import FLAG_COLUMNS

    path = f"{data_dir}/{folder}"
    distinct_ids = pd.read_parquet(f"{path}/posts.parquet")["id"].nunique()
    users = reports.survival_by_user(spark, path).toPandas()
    assert users["posts"].sum() == distinct_ids
    assert (users["kept"] <= users["posts"]).all()

    flags = reports.analysed_flags(spark, path).toPandas()
    flagged_any = (flags[FLAG_COLUMNS] == 1).any(axis=1)
    assert int((~flagged_any).sum()) == int(users["kept"].sum())

    cube = reports.flag_combinations(spark, path).toPandas()
    cells = {tuple(None if pd.isna(v) else int(v) for v in r[FLAG_COLUMNS]): int(r["n"]) for _, r in cube.iterrows()}
    assert cells[(None, None, None, None)] == distinct_ids
    for key, n in cells.items():
        for i, v in enumerate(key):
            if v is None:
                children = [key[:i] + (c,) + key[i + 1:] for c in (0, 1)]
                assert n == sum(cells.get(k, 0) for k in children), key
    for combo in product([0, 1], repeat=len(FLAG_COLUMNS)):
        mask = (flags[FLAG_COLUMNS] == list(combo)).all(axis=1)
        assert cells.get(combo, 0) == int(mask.sum())
