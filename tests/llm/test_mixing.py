import math
import random
from collections import defaultdict

from textsift.llm.mixing import cyclic_weights, mix_report, mixed_documents

SCHEMA = "doc_id long, text string, source string, size string, place int, c string"


def rows_of(spark, rows):
    return spark.createDataFrame([(i, t, s, "x", 1, "y") for i, t, s in rows], SCHEMA).repartition(5)


def plain_targets(sizes, cycle, share, copies):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: cycle[i % len(cycle)] for i, s in enumerate(names)}
    budget, full = share * sum(sizes.values()), set()
    while True:
        left = budget - sum(copies * sizes[s] for s in full)
        open_weight = sum(w for s, w in weights.items() if s not in full)
        targets = {s: copies * sizes[s] if s in full else left * w / open_weight for s, w in weights.items()}
        above = {s for s in sizes if targets[s] > copies * sizes[s]}
        if not above:
            return targets
        full |= above


def test_every_source_meets_its_target_to_the_word(spark):
    rng = random.Random(1)
    rows = [(i, " é \n" * rng.choice([0, 1, 7, 300]), rng.choice(["b", "b", "b", "a", "é", "Z", None])) for i in range(600)]
    rows += [(1000, None, "a"), (1001, "", "only empty"), (1002, " ".join("w" * 9000), "long"), (1003, "one", "z"), (None, "x y", "z")]
    docs = rows_of(spark, rows)
    found = mix_report(docs, cyclic_weights(docs, (3, 1, 2))).collect()
    assert len(found) == len(rows)
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, mix_report(docs.repartition(2), cyclic_weights(docs, (3, 1, 2))).collect()), key=str)
    source, sizes, taken = {i: s for i, _, s in rows}, defaultdict(int), defaultdict(int)
    for i, text, s in rows:
        sizes[s] += len((text or "").encode().split())
    targets = plain_targets(sizes, (3, 1, 2), 1.5, 2)
    assert math.isclose(sum(targets.values()), 1.5 * sum(sizes.values()))
    for r in found:
        s = source[r["doc_id"]]
        assert 0 <= r["taken"] <= 2 * r["size"]
        assert r["source_size"] == sizes[s] and math.isclose(r["target"], targets[s], abs_tol=1e-9)
        taken[s] += r["taken"]
    assert all(-1e-6 < targets[s] - taken[s] < 1 + 1e-6 for s in sizes)


def test_equal_rows_share_the_rest_of_a_budget(spark):
    docs = rows_of(spark, [(None, "a b c", "s")] * 50 + [(1, "d " * 1000, "t")])
    taken = [r["taken"] for r in mix_report(docs, cyclic_weights(docs, (1, 8)), share=1.0).collect() if r["size"] == 3]
    assert taken == [2] * 50  # a ninth of 1,150 words is 127, of which each row gives its whole part


def test_larger_mixes_hold_smaller_ones(spark):
    docs = rows_of(spark, [(i, "w " * (i % 13), "ab"[i % 2]) for i in range(300)])
    weights = cyclic_weights(docs, (1,))
    small, large = ({r["doc_id"]: r["taken"] for r in mix_report(docs, weights, share=s).collect()} for s in (0.4, 0.7))
    assert all(large[i] >= n for i, n in small.items())


def test_mixed_documents_hold_the_reported_words(spark):
    rows = [(i, f" a{i}\tb  c{i}\n" * (1 + i % 4), "ab"[i % 3 == 0]) for i in range(60)] + [(99, None, "a")]
    docs = rows_of(spark, rows)
    weights = cyclic_weights(docs, (1, 3))
    report = {r["doc_id"]: r["taken"] for r in mix_report(docs, weights).collect()}
    mixed = mixed_documents(docs, weights)
    assert mixed.columns == docs.columns
    held, texts = defaultdict(int), dict((i, t) for i, t, _ in rows)
    for r in mixed.collect():
        held[r["doc_id"]] += len(r["text"].split())
        assert texts[r["doc_id"]].startswith(r["text"]) and r["size"] == "x"
    assert {i: n for i, n in report.items() if n} == dict(held)


def test_empty_table(spark):
    docs = rows_of(spark, [(1, "a", "b")]).limit(0)
    assert mix_report(docs, cyclic_weights(docs, (1,))).count() == 0
    assert mixed_documents(docs, cyclic_weights(docs, (1,))).count() == 0
