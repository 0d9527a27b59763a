"""Near duplicates, components, late posts, samples and entities against
brute-force versions on small rows built here."""

import itertools
import math
import random
from collections import Counter

from pyspark.sql import functions as F

from textsift.operators.components import connected_components
from textsift.operators import activity, entities, sampling, profile


def _rand_sets(seed: int, n: int):
    rng = random.Random(seed)
    vocab = [f"w{i}" for i in range(40)]
    base = [rng.sample(vocab, rng.randint(5, 12)) for _ in range(8)]
    rows = []
    for i in range(n):
        s = list(rng.choice(base))
        for _ in range(rng.randint(0, 2)):
            if rng.random() < 0.5 and len(s) > 5:
                s.pop(rng.randrange(len(s)))
            else:
                s.append(rng.choice(vocab))
        rows.append((i + 1, sorted(set(s))))
    return rows


def test_components_follow_long_chains(spark):
    # Chains of 1,000 nodes whose ids run up, down, down after the first, and at random; and a pair.
    n = 1000
    mixed = random.Random(5).sample(range(1, n + 1), n)
    chains = [list(range(1, n + 1)), list(range(n, 0, -1)), [1, *range(n, 1, -1)], mixed]
    edges = [(10_000 * k + a, 10_000 * k + b) for k, c in enumerate(chains) for a, b in zip(c, c[1:])]
    edges += [(90_000, 90_001), (90_001, 90_001), (None, 5)]
    labels = connected_components(spark.createDataFrame(edges, "a long, b long"))
    got = {r["node"]: r["label"] for r in labels.collect()}
    assert got == {10_000 * k + i: 10_000 * k + 1 for k in range(4) for i in range(1, n + 1)} | {90_000: 90_000, 90_001: 90_000}


def test_late_flag_equals_running_max(spark):
    rng = random.Random(11)
    rows = []
    for i in range(500):
        ts = None if rng.random() < 0.05 else f"2026-04-{rng.randint(1, 28):02d} 12:00:00"
        rows.append((i * 7 + 3, ts))
    df = spark.createDataFrame(rows, "id long, ts string").withColumn("ts", F.to_timestamp("ts"))
    got = {r["id"]: r["late"] for r in activity.flag_late(df, ranges=9).collect()}
    running = None
    for i, ts in sorted(rows):
        expected = ts is not None and running is not None and ts < running
        assert got[i] == expected, i
        if ts is not None:
            running = ts if running is None else max(running, ts)


def test_sample_is_exact_distinct_and_repeatable(spark):
    rows = [(i, f"t{i}") for i in range(1, 2001)] + [(i, f"t{i}") for i in range(1, 200)]
    df = spark.createDataFrame(rows, "id long, text string")
    a = sorted(r["id"] for r in sampling.sample_n(df, 300, seed=42).collect())
    b = sorted(r["id"] for r in sampling.sample_n(df.repartition(7), 300, seed=42).collect())
    c = sorted(r["id"] for r in sampling.sample_n(df, 300, seed=43).collect())
    assert len(a) == 300 and len(set(a)) == 300
    assert a == b and a != c
    assert len(sampling.sample_n(df, 5000, seed=1).collect()) == 2000


def test_first_n_counts_copies_once(spark):
    rows = [(1, "a"), (1, "a"), (1, "a"), (2, "b"), (3, "c"), (3, "c"), (4, "d"), (5, "e"), (6, "f")]
    df = spark.createDataFrame(rows, "id long, text string").repartition(3)
    got = [(r["rank"], r["id"]) for r in sampling.first_n(df, 5).orderBy("rank").collect()]
    assert got == [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5)]


def test_histogram_bins_sum_and_constant_column(spark):
    df = spark.createDataFrame([(float(x),) for x in [0, 1, 1, 2, 3, 50, 100]], "x double")
    h = profile.histogram(df, "x", 50).orderBy("bin").collect()
    assert len(h) == 50 and sum(r["n"] for r in h) == 7 and h[-1]["n"] == 1
    const = profile.histogram(spark.createDataFrame([(5.0,), (5.0,)], "x double"), "x", 50).collect()
    assert sum(r["n"] for r in const) == 2
    assert min(r["left"] for r in const) == 4.5 and max(r["right"] for r in const) == 5.5


def test_entity_scan_longest_match_and_offsets(spark):
    # Names below are made up for the test.
    gaz = spark.createDataFrame(
        [("Ann Lee", "PER", 0.9), ("Lee", "LOC", 0.5), ("Lee Corp", "ORG", 0.8), ("Paris ", "LOC", None), ("Paris", "MISC", 0.1)],
        "phrase string, entity_group string, score double",
    )
    posts = spark.createDataFrame(
        [(1, "Hi (Ann Lee Corp) in Paris!"), (2, None), (3, "Lee Lee Corp x"), (4, "nothing here")],
        "id long, text string",
    )
    got = {r["id"]: [tuple(e) for e in r["predicted_labels"]] for r in entities.detect_entities(posts, gaz).collect()}
    assert got[1] == [("PER", 0.9, "Ann Lee", 4, 11), ("MISC", 0.1, "Paris", 21, 26)]
    assert got[2] == [] and got[4] == []
    assert got[3] == [("LOC", 0.5, "Lee", 0, 3), ("ORG", 0.8, "Lee Corp", 4, 12)]
    text = "Hi (Ann Lee Corp) in Paris!"
    assert all(text[s:e] == w for _, _, w, s, e in got[1])


def test_entity_spans_merge_words(spark):
    # Tagger output made up for the test.
    labels = spark.createDataFrame(
        [
            (1, 0, 0, 0, 3, "B-PER", 0.9),
            (1, 0, 1, 3, 5, "I-ORG", 0.1),
            (1, 1, 0, 6, 9, "I-PER", 0.7),
            (1, 2, 0, 10, 12, "O", 0.99),
            (1, 3, 0, 13, 16, "I-LOC", None),
            (1, 4, 0, 17, 20, "B-LOC", 0.5),
            (1, 4, 0, 17, 20, "B-LOC", 0.5),
        ],
        "id long, word_pos int, piece_pos int, char_start int, char_end int, label string, score double",
    )
    posts = spark.createDataFrame([(1, "Annie Lee is Rom Paz")], "id long, text string")
    got = sorted((tuple(r) for r in entities.group_entity_spans(labels, posts).collect()), key=lambda r: (r[1], r[3]))
    assert got == [
        (1, "LOC", None, 13, 16, "Rom"),
        (1, "LOC", 0.5, 17, 20, "Paz"),
        (1, "PER", 0.8, 0, 9, "Annie Lee"),
    ]


def test_frequent_items_bounds(spark):
    from textsift.operators import sketches

    rng = random.Random(9)
    items = [f"w{min(int(rng.paretovariate(1.1)), 5000)}" for _ in range(20000)]
    df = spark.createDataFrame([(w,) for w in items], "token string").repartition(6)
    got = {r["item"]: r["estimate"] for r in sketches.frequent_items(df, "token", 20, counters=50).collect()}
    exact = Counter(items)
    total = len(items)
    assert len(got) == 20
    assert all(exact[t] <= e <= exact[t] + total / 50 for t, e in got.items())
    c20 = sorted(exact.values(), reverse=True)[19]
    assert all(t in got for t, n in exact.items() if n > c20 + 2 * total / 50)


def test_frequent_items_of_flat_counts(spark):
    from textsift.operators import sketches

    flat = spark.range(30000).selectExpr("CAST(id % 15000 AS STRING) AS token")
    tail = spark.range(900).selectExpr("CAST(-1 - id % 9 AS STRING) AS token").unionByName(flat)
    assert {r["estimate"] for r in sketches.frequent_items(flat, "token", 100).collect()} == {2}
    got = sketches.frequent_items(tail, "token", 100).collect()
    assert [r["rank"] for r in got] == list(range(1, 101)) and [r["estimate"] for r in got[:9]] == [100] * 9
