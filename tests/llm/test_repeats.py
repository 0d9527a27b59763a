import random
from collections import Counter

import pytest

from textsift.llm.repeats import SPAN, repeat_report, without_repeats


def brute_force(pairs):
    texts = [(i, (t or "").encode()) for i, t in pairs]
    seen = Counter(b[p : p + SPAN] for _, b in texts for p in range(len(b) - SPAN + 1))
    out = []
    for i, b in texts:
        gone = bytearray(len(b))
        for p in range(len(b) - SPAN + 1):
            if seen[b[p : p + SPAN]] > 1:
                gone[p : p + SPAN] = b"\x01" * SPAN
        spans = sum(1 for p in range(len(b)) if gone[p] and (p == 0 or not gone[p - 1]))
        out.append((i, len(b), sum(gone), spans, bytes(c for c, g in zip(b, gone) if not g)))
    return sorted(out, key=str)


def words(rng, n, letters="abcdeé"):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(1, 9))) for _ in range(n))


@pytest.mark.parametrize("seed", range(3))
def test_matches_brute_force(documents, seed):
    rng = random.Random(seed)
    passages = [words(rng, rng.randint(25, 90)) for _ in range(6)]
    pairs = [(0, None), (1, ""), (2, "short"), (3, "ab" * 400), (4, "x" * 199), (5, "x" * 200), (None, passages[0])]
    for i in range(6, 60):
        parts = [words(rng, rng.randint(1, 60)) for _ in range(rng.randint(1, 4))]
        for _ in range(rng.randint(0, 3)):
            p = rng.choice(passages)
            a = rng.randrange(len(p))
            parts.insert(rng.randrange(len(parts) + 1), rng.choice([p, p[a:], p[:a], p[:a] + "#" + p[a:]]))
        pairs.append((i, rng.choice([" ", "\n", ""]).join(parts)))
    pairs += [pairs[20], (61, pairs[21][1])]
    rows = sorted((tuple(r)[:4] + (bytes(r["kept"]),) for r in repeat_report(documents(pairs)).collect()), key=str)
    assert rows == brute_force(pairs)


def test_cut_text_keeps_rows_and_columns(spark, documents):
    rng = random.Random(7)
    shared = words(rng, 80)
    docs = documents([(1, "é" + shared), (2, shared + " own tail"), (3, None), (4, "alone")])
    docs = docs.selectExpr("*", "1 as spans", "2 as mark")
    out = {r["doc_id"]: r for r in without_repeats(docs).collect()}
    assert without_repeats(docs).columns == docs.columns
    assert (out[2]["text"], out[3]["text"], out[4]["text"]) == (" own tail", None, "alone")
    assert repeat_report(docs.limit(0)).count() == 0
