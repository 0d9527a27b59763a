import random

import xxhash

from textsift.llm.simhash import CROWD, drop_near_duplicates, fingerprint, near_duplicate_groups, similar_codes


def plain_fingerprint(text):
    words = text.encode().lower().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(codes, bits):
    parent = list(range(len(codes)))

    def root(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i, a in enumerate(codes):
        for j in range(i):
            if (a ^ codes[j]).bit_count() <= bits:
                parent[root(i)] = root(j)
    return [root(i) for i in range(len(codes))]


def same_partition(a, b):
    return len(set(zip(a, b))) == len(set(a)) == len(set(b))


def signed(code):
    return code - (1 << 64) if code >> 63 else code


def test_fingerprint_matches_plain_majority():
    rng = random.Random(1)
    for n in (0, 1, 2, 3, 4, 50):
        text = "\t".join(rng.choice(["The", "of", "ÉTÉ", "x y", "zeta"]) for _ in range(n))
        assert fingerprint(text) == signed(plain_fingerprint(text))


def test_links_connect_all_codes_within_two_bits(spark):
    rng = random.Random(2)
    codes = {rng.getrandbits(64) for _ in range(150)}
    for _ in range(3):  # families in which many codes share long runs of bits
        base, loose = rng.getrandbits(64), rng.sample(range(64), 9)
        for _ in range(2 * CROWD):
            codes.add(base ^ sum(1 << b for b in loose if rng.random() < 0.4))
    for code in list(codes)[:80]:
        codes.add(code ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    codes = sorted(codes)
    links = similar_codes(spark.createDataFrame([(signed(c),) for c in codes], "code bigint")).collect()
    at = {signed(c): i for i, c in enumerate(codes)}
    assert all((codes[at[a]] ^ codes[at[b]]).bit_count() <= 2 for a, b in links)
    parent = list(range(len(codes)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        parent[root(at[a])] = root(at[b])
    assert same_partition([root(i) for i in range(len(codes))], components(codes, 2))


def test_groups_and_survivors(spark, documents):
    rng = random.Random(3)
    base = " ".join(rng.choice("abcdefgh") * rng.randint(1, 5) for _ in range(300))
    pairs = [(9, base), (4, base), (7, base + " end"), (5, None), (6, " \n"), (8, "one"), (3, "other words here now"), (8, "one")]
    pairs += [(i, " ".join(str(rng.random()) for _ in range(20))) for i in range(20, 40)]
    docs = documents(pairs)
    rows = near_duplicate_groups(docs).collect()
    assert len(rows) == len(pairs)
    codes = [plain_fingerprint(t or "") for _, t in pairs]
    expected = components(codes, 2)
    first = {c: min(i for (i, _), e in zip(pairs, expected) if e == c) for c in expected}
    assert sorted(map(tuple, rows)) == sorted((i, f"{c:016x}", first[e]) for (i, _), c, e in zip(pairs, codes, expected))
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(first.values()))
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_rows_without_an_id_or_with_a_shared_one_stand_for_themselves(documents):
    rng = random.Random(4)
    texts = [" ".join(str(rng.random()) for _ in range(20)) for _ in range(12)]
    big = (1 << 60) + 1
    pairs = [(None, t) for t in texts[:6]] + [(None, texts[0]), (None, texts[6]), (5, texts[6])]
    pairs += [(7, t) for t in texts[7:10]] + [(7, texts[7]), (big, texts[10]), (big + 2, texts[10]), (None, None), (None, "")]
    kept = [(r["doc_id"], r["text"] or "") for r in drop_near_duplicates(documents(pairs)).collect()]
    expected = [(None, t) for t in texts[:6]] + [(5, texts[6])] + [(7, t) for t in texts[7:10]] + [(big, texts[10]), (None, "")]
    assert sorted(kept, key=str) == sorted(expected, key=str)
