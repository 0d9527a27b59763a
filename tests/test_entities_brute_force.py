"""Gazetteer matching against a left-to-right matcher in Python."""

import pandas as pd
import pytest
import regex

from textsift.operators import entities as operators
from textsift.plans import entities

# Whitespace set: U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WS = "\t-\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
TOKEN = regex.compile(f"[^{WS}]+")
PUNCT = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def _phrases(gaz: pd.DataFrame) -> dict:
    best = {}
    for phrase, group, score in gaz.itertuples(index=False):
        p = " ".join(TOKEN.findall(phrase))
        if not p:
            continue
        key = (score is None or pd.isna(score), -(score if score is not None and not pd.isna(score) else 0), group)
        if p not in best or key < best[p][0]:
            best[p] = (key, group, None if score is None or pd.isna(score) else score)
    return {p: (g, s) for p, (_, g, s) in best.items()}


def _scan(text: str, phrases: dict, longest: int) -> list:
    words = [(m.group(), m.start()) for m in TOKEN.finditer(text)]
    cores = []
    for w, start in words:
        lead = len(w) - len(w.lstrip(PUNCT))
        core = w.strip(PUNCT)
        cores.append((core, start + lead, start + lead + len(core)))
    out, i = [], 0
    while i < len(cores):
        for k in range(min(longest, len(cores) - i), 0, -1):
            key = " ".join(c for c, _, _ in cores[i:i + k])
            if key in phrases:
                s, e = cores[i][1], cores[i + k - 1][2]
                out.append((phrases[key][0], phrases[key][1], text[s:e], s, e))
                i += k
                break
        else:
            i += 1
    return out


@pytest.mark.parametrize("folder, most_rows", [("sf0.001", 3_000_000), ("odd", 3_000_000), ("odd", 0)])
def test_entity_scan_equals_python_matcher(spark, data_dir, monkeypatch, folder, most_rows):
    monkeypatch.setattr(operators, "BROADCAST_MAX_ROWS", most_rows)  # larger gazetteers are joined
    path = f"{data_dir}/{folder}"
    phrases = _phrases(pd.read_parquet(f"{path}/gazetteer.parquet"))
    longest = max(len(p.split(" ")) for p in phrases)
    posts = pd.read_parquet(f"{path}/posts.parquet").drop_duplicates("id")
    expected = {int(i): _scan(t if isinstance(t, str) else "", phrases, longest) for i, t in zip(posts["id"], posts["text"])}
    got = {r["id"]: [tuple(e) for e in r["predicted_labels"]] for r in entities.sensitive_entity_scan(spark, path).collect()}
    assert got == expected
    assert any(expected.values())
