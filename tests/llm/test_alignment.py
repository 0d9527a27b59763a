import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from textsift.llm import alignment
from textsift.llm.alignment import align_documents, link_strength
from textsift.llm.tokens import BYTE_CHARACTERS

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def tokens(text):
    """Ids of both tokenizers with the bytes that each covers, from whole texts."""
    a = Tokenizer.from_file(FILES[0])
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=FILES[1])
    to_byte = {chr(BYTE_CHARACTERS.get(i, i)): i for i in range(256)}
    encoded = a.encode(" " + text, add_special_tokens=False)
    parts_a = [bytes(to_byte[c] for c in token) for token in encoded.tokens]
    ids_b = b.encode(text)
    parts_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
    if not text or b"".join(parts_a) != (" " + text).encode() or b"".join(parts_b) != (" " + text).encode():
        return [], []
    spans = []
    for ids, parts in ((encoded.ids, parts_a), (ids_b, parts_b)):
        at, rows = 0, []
        for i, part in zip(ids, parts):
            rows.append((i, at, at + len(part)))
            at += len(part)
        spans.append(rows)
    return spans


def plain(texts):
    """Groups and links by comparing every token with every other."""
    result, counts, best = [], Counter(), defaultdict(int)
    for text in texts:
        a, b = tokens(text or "")
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        counts.update(links)
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = ["|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (a, b)) for start, end in zip([0, *cuts], cuts)]
        result.append((len(a), len(b), groups, links))
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    return [(n_a, n_b, len(g), len(ls), ";".join(g), sum(counts[x] == best[x[1]] for x in ls), sum(counts[x] for x in ls)) for n_a, n_b, g, ls in result]


@pytest.mark.parametrize("frequent", [4_000_000, 150, 0.001])
def test_equal_to_brute_force(spark, documents, monkeypatch, frequent):
    monkeypatch.setattr(alignment, "MOST_FREQUENT_PAIRS", frequent)
    rng = random.Random(4)
    pieces = ["the", "Übergrößen", " ", "  ", "\n", "\t", "don't", "1234567", "...", "naïve", "日本語", "🙂", "x" * 50, "\x1c", "\xa0", "antidisestablish", "é"]
    texts = ["".join(rng.choice(pieces) + rng.choice(["", " ", " "]) for _ in range(rng.randint(1, 40))) for _ in range(60)]
    texts += [None, "", " ", "  ", "a ", " a", "a  ", "a\n ", "\n", "<|endoftext|> <s></s> <unk>", "a ▁b", "the <0x0A> end", "the the the", texts[0], "\x00 a"]
    aligned = align_documents(documents(enumerate(texts)), *FILES).cache()
    rows = {r["doc_id"]: r for r in link_strength(aligned, *FILES).collect()}
    names = ["n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
    assert [tuple(rows[i][n] for n in names) for i in range(len(texts))] == plain(texts)
    assert len(rows) == len(texts)


def test_whole_texts_give_the_same_groups(monkeypatch):
    aligner = alignment.Aligner(*FILES)
    assert aligner.by_word
    text = "Some ordinary words,  wider spaces\n and lines. " * 3
    cut = aligner.stretches([text])[0]
    aligner.by_word = False
    assert ";".join(s[3] for s in cut) == aligner.stretches([text])[0][0][3] and len(cut) > 5


def test_ids_and_empty_tables(documents):
    docs = documents([(None, "one two"), (5, "one two"), (5, "one two"), (6, None)])
    rows = link_strength(align_documents(docs, *FILES).cache(), *FILES).collect()
    assert sorted((str(r["doc_id"]), r["n_a"], r["count_sum"]) for r in rows) == [("5", 2, 6), ("5", 2, 6), ("6", 0, 0), ("None", 2, 6)]
    assert link_strength(align_documents(docs.limit(0), *FILES), *FILES).count() == 0
