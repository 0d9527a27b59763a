import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from textsift.llm.packing import SumOfSquares, pack, pack_documents
from textsift.llm.tokens import word_tokenizer
from textsift.llm.wavelet import WaveletMatrix, build, read_store, write_store

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [None, "", " ", "Hello, World's  end.", "É́ ÀB c d ΑΣ ΑΣ. İI", "<|EndOfText|> <|endoftext|>x", "don't 12'34 '", "\x1c\x85a\x0bb", "😀!! 👩‍👩‍👧 x", "a" * 3000]


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(FILE)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def texts(seed, n=60):
    rng = random.Random(seed)
    return ODD + [" ".join(rng.choice(["alpha", "Beta,", "γάμμα", "x1", "the"]) for _ in range(rng.choice([1, 5, 300, 2500]))) for _ in range(n)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_by_word_ids_equal_whole_text_ids(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    whole, own = Tokenizer.from_file(path), word_tokenizer(path)
    for text in texts(1):
        expected = whole.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(own.ids(text or ""), "<u4").tolist() == expected


def test_every_id_is_packed_once(documents, plain):
    pairs = list(enumerate(texts(2))) + [(3, "again"), (None, "no id")]
    rows = pack_documents(documents(pairs), FILE).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        assert r["length"] == len(r["ids"]) > 0 and r["ids_crc32"] == crc(r["ids"])
        by_doc.setdefault((r["doc_id"], r["doc_tokens"]), []).append((r["start"], r["ids"]))
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    found = sorted((str(d), sum((ids for _, ids in sorted(p)), [])) for (d, _), p in by_doc.items())
    assert found == sorted((str(d), plain(t)) for d, t in pairs)
    for pieces in by_sequence.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end == 2048 or end < 2048 and end & (end - 1) == 0
    assert pack_documents(documents([]), FILE).count() == 0


def test_level_keeps_sum_of_squares_smallest():
    rng = random.Random(3)
    packer = SumOfSquares(32)
    for i in range(500):
        length = rng.choice([3, 5, 7, 11, 13, 20])
        now = packer.counts.copy()

        def total(level):
            after = now.copy()
            after[level] -= level > 0
            after[level + length] += level + length < 32
            return int((after[1:32] ** 2).sum())

        possible = [l for l in range(33 - length) if l == 0 or now[l]]
        chosen = packer.level_for(length)
        assert chosen in possible and total(chosen) == min(map(total, possible))
        packer.place((i, 0, np.zeros(length, "<u4"), length))


def test_no_padding_for_documents_of_any_length():
    rng = random.Random(4)
    docs = [(i, np.arange(rng.randint(1, 90), dtype="<u4")) for i in range(400)]
    sizes = [sum(len(p[2]) for p in window) for window in pack(iter(docs), 32)]
    assert all(size == 32 or size & (size - 1) == 0 for size in sizes) and sum(size < 32 for size in sizes) <= 5
    assert sum(sizes) == sum(len(ids) for _, ids in docs)


@pytest.mark.parametrize("top", [1, 2, 700, 49_000, 200_000])
def test_wavelet_matrix_answers(top):
    rng = np.random.default_rng(top)
    ids = rng.integers(0, top, 5000).astype("<u4")
    matrix = WaveletMatrix(build(ids, np.array([2000, 3000])))
    assert matrix.tokens().tolist() == ids.tolist() and matrix.doc_tokens.tolist() == [2000, 3000]
    for at in rng.integers(0, 5000, 20).tolist():
        token = int(ids[at])
        places = np.flatnonzero(ids == token)
        assert matrix.access(at) == token
        assert matrix.count(token) == len(places) and matrix.count(token, 100, at) == int((ids[100:at] == token).sum())
        assert matrix.find(token, len(places) - 1) == places[-1] and matrix.find(token, len(places)) == -1
    assert matrix.count(1 << 20) == 0 and matrix.find(1 << 20) == -1


def test_store_round_trip(spark, documents, plain, tmp_path):
    pairs = list(enumerate(texts(5)))
    random.Random(5).shuffle(pairs)
    pairs += [(None, "no id"), (7, "seven again")]
    write_store(documents(pairs), FILE, str(tmp_path / "store"), shard_tokens=5000)
    rows = sorted(read_store(spark, str(tmp_path / "store")).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [None] + sorted(i for i, _ in pairs if i is not None)
    end = 0
    for r in rows:
        assert r["start"] == end
        end += r["n_tokens"]
    assert sorted((str(r[0]), r[2], r[3]) for r in rows) == sorted((str(i), len(plain(t)), crc(plain(t))) for i, t in pairs)
    write_store(documents([]), FILE, str(tmp_path / "none"))
    assert read_store(spark, str(tmp_path / "none")).count() == 0
