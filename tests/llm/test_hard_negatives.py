import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from textsift.llm import hard_negatives
from textsift.llm.hard_negatives import mine_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, id string"


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(4)


def plain(rows, is_anchor):
    fit = {}
    for i, v, label in rows:
        if i is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v):
            fit[i] = [math.floor(256 * float(np.float32(x))) for x in v], label
    found = set()
    for a, (v, label) in fit.items():
        if not is_anchor(a):
            continue
        ranked = sorted((-sum(x * y for x, y in zip(v, w)), i) for i, (w, _) in fit.items())
        for p, positive in [(-s, i) for s, i in ranked if i != a and fit[i][1] == label][:5]:
            fits = [(-s, i) for s, i in ranked if fit[i][1] != label and 80 * p <= -100 * s <= 100 * p]
            found |= {(a, positive, rank, i, p, s) for rank, (s, i) in enumerate(fits[:5], 1)}
    return found


def odd_rows(rng):
    centres = [[rng.gauss(0, 0.4) for _ in range(8)] for _ in range(6)]
    rows = [(i, [x + rng.gauss(0, 0.15) for x in rng.choice(centres)], rng.randrange(4)) for i in range(700)]
    rows += [(i, rows[i - 700][1], rng.randrange(4)) for i in range(700, 800)]  # ties
    rows += [(800 + i, [0.5] * 8, 1 + i % 2) for i in range(60)]
    rows += [rows[10]] * 30 + [rows[3], (None, [1.0] * 8, 1), (900, None, 1), (910, [1.0] * 8, None), (920, [], 1)]
    rows += [(930, [math.nan] + [0.1] * 7, 1), (940, [None] + [0.1] * 7, 1), (950, [math.inf] * 8, 2), (960, [0.0] * 8, 2), (970, [0.3, 0.2], 2)]
    return rows


@pytest.mark.parametrize("at_once", [8192, 20])
def test_equal_to_brute_force(spark, monkeypatch, at_once):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", at_once)
    rows = odd_rows(random.Random(at_once))
    found = mine_negatives(table(spark, rows), F.col("vec_id") % 10 == 0).collect()
    expected = plain(rows, lambda i: i % 10 == 0)
    assert len(found) == len(expected) > 1000
    assert set(map(tuple, found)) == expected


def test_walks_end_early_without_losing_rows():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 16))
    vectors = np.floor(256 * (centres[rng.integers(40, size=20000)] + 0.05 * rng.normal(size=(20000, 16))))
    ids, labels = np.arange(20000), np.zeros(20000, np.int64)
    scored = 0
    for cluster in hard_negatives._clusters(ids[:640], labels[:640], vectors[:640]):
        walk = hard_negatives.Walk(cluster, 5)
        scored += walk.through(ids, labels, vectors)
        for a, vector in zip(cluster.ids, cluster.vectors):
            scores = vectors @ vector
            scores[a] = -np.inf
            top = np.lexsort((ids, -scores))[:5]
            at = walk.found[0] == np.flatnonzero(cluster.ids == a)[0]
            assert walk.found[2][at].tolist() == top.tolist()
    assert scored < 0.5 * 640 * 20000


def test_no_anchors_and_too_long_vectors(spark):
    rows = table(spark, [(1, [0.5], 1), (2, [0.25], 2)])
    assert mine_negatives(rows, F.col("vec_id") > 5).count() == 0
    assert mine_negatives(rows.limit(0), F.lit(True)).count() == 0
    with pytest.raises(Exception, match="too long for exact scores"):
        mine_negatives(table(spark, [(1, [1e30], 1), (2, [1e30], 1)]), F.lit(True)).count()
