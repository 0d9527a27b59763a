"""Tokens, tags and top nouns against a row-by-row computation in pandas."""

from collections import Counter, defaultdict

import pandas as pd
import pytest
import regex

from textsift.plans import exploration

# The whitespace set, as characters: U+0009-U+000D, U+001C-U+0020, U+0085,
# U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WS = "\t-\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
NOISE = regex.compile(f"http[^{WS}]+|@[^{WS}]+|[^\\p{{L}}\\p{{N}}_{WS}]")
TOKEN = regex.compile(f"[^{WS}]+")
SPLITS = {"cannot": ["can", "not"], "gimme": ["gim", "me"], "gonna": ["gon", "na"], "gotta": ["got", "ta"], "lemme": ["lem", "me"]}


def _tokens(text: str) -> list[str]:
    runs = TOKEN.findall(NOISE.sub("", text.lower()))
    out = []
    for i, r in enumerate(runs):
        if r in SPLITS:
            out += SPLITS[r]
        elif r == "wanna" and i < len(runs) - 1:
            out += ["wan", "na"]
        else:
            out.append(r)
    return out


def _tagger(lexicon: pd.DataFrame):
    summed = lexicon.groupby(["word", "tag"], as_index=False)["count"].sum()
    word_tag = {}
    for w, g in summed.groupby("word"):
        word_tag[w] = sorted(zip(-g["count"], g["tag"]))[0][1]
    suffix = {}
    for n in (3, 2, 1):
        totals = defaultdict(int)
        for w, t, c in summed.itertuples(index=False):
            if len(w) >= n:
                totals[(w[-n:], t)] += c
        best = {}
        for (s, t), c in totals.items():
            key = (-c, t)
            if s not in best or key < best[s]:
                best[s] = key
        suffix[n] = {s: k[1] for s, k in best.items()}

    def tag(tok: str) -> str:
        if tok in word_tag:
            return word_tag[tok]
        for n in (3, 2, 1):
            if len(tok) >= n and tok[-n:] in suffix[n]:
                return suffix[n][tok[-n:]]
        return "NN"

    return tag


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tags_and_top_nouns(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    posts = pd.read_parquet(f"{path}/posts.parquet").drop_duplicates("id")
    tag = _tagger(pd.read_parquet(f"{path}/pos_lexicon.parquet"))
    expected = {}
    for pid, text in zip(posts["id"], posts["text"]):
        for pos, tok in enumerate(_tokens(text if isinstance(text, str) else "")):
            expected[(int(pid), pos)] = (tok, tag(tok))
    got = {(r["id"], r["pos"]): (r["token"], r["tag"]) for r in exploration.tag_tokens(spark, path).collect()}
    assert got == expected
    nouns = Counter(tok for tok, t in expected.values() if t in ("NN", "NNS"))
    top = sorted(nouns.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    got_top = [(r["token"], r["n"]) for r in exploration.top_nouns(spark, path).orderBy("rank").collect()]
    assert got_top == top


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_term_weights_and_ngrams(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    posts = pd.read_parquet(f"{path}/posts.parquet").drop_duplicates("id")
    stops = {w.lower() for w in pd.read_parquet(f"{path}/stop_words.parquet")["word"]}
    docs = [_tokens(t if isinstance(t, str) else "") for t in posts["text"]]

    counts = Counter(
        t for d in docs for t in d if t.lower() not in stops and not regex.fullmatch("[0-9]+", t)
    )
    folded = Counter()
    for t, n in counts.items():
        if t.endswith("s") and not t.endswith("ss") and t[:-1] in counts:
            folded[t[:-1]] += n
        else:
            folded[t] += n
    top = sorted(folded.items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    got = [(r["token"], r["n"], r["weight"]) for r in exploration.term_weights(spark, path).orderBy("rank").collect()]
    assert [(t, n) for t, n, _ in got] == top
    assert all(abs(w - n / top[0][1]) < 1e-12 for _, n, w in got)

    for n, job in ((2, exploration.top_bigrams), (3, exploration.top_trigrams)):
        grams = Counter(" ".join(d[i:i + n]) for d in docs for i in range(len(d) - n + 1))
        expected = sorted(grams.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
        rows = job(spark, path).orderBy("rank").collect()
        assert [(r[1], r["n"]) for r in rows] == expected
