"""Rising words and names missed by the gazetteer, against plain Python on made-up posts."""

import math
import random
from collections import defaultdict
from datetime import date, timedelta

from textsift.plans import activity, entities
from textsift.sources.tables import GAZETTEER_SCHEMA, POSTS_SCHEMA, TOKEN_LABELS_SCHEMA


def test_trending_terms_equal_the_definition(spark, tmp_path):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(60)]
    start = date(2026, 4, 1)
    rows = []
    for i in range(1500):
        day = start + timedelta(days=rng.choice([0, 1, 2, 3, 5, 6, 9, 10, 25, 26]))
        chosen = rng.choices(words[: 30 + day.day * 3], k=rng.randint(0, 6)) + (["wave"] if day.day == 10 and i % 3 else [])
        rows.append((0, i, day.strftime("%a %b %d 10:00:00 PDT %Y"), None, rng.choice(["ann", "bob", None]), " ".join(chosen)))
    rows += [(0, 9000, "no date", None, "ann", "wave"), rows[0], rows[0]]
    spark.createDataFrame(rows, POSTS_SCHEMA).write.parquet(f"{tmp_path}/posts.parquet")

    sizes, counts, users = defaultdict(int), defaultdict(int), defaultdict(set)
    for _, _, when, _, user, text in rows[:1500]:
        day = date(2026, 4, int(when[8:10]))
        sizes[day] += 1
        for word in set(text.split()):
            counts[day, word] += 1
            users[day, word] |= {user} - {None}
    expected = []
    for day in sizes:
        week = [day - timedelta(days=n) for n in range(1, 8)]
        all_before = sum(sizes.get(d, 0) for d in week)
        if not all_before:
            continue
        scored = []
        for (d, word), n in counts.items():
            if d == day:
                before = sum(counts.get((w, word), 0) for w in week)
                cells = [n + 0.5, sizes[day] - n + 0.5, before + 0.5, all_before - before + 0.5]
                z = (math.log(cells[0] / cells[1]) - math.log(cells[2] / cells[3])) / math.sqrt(sum(1 / c for c in cells))
                if z > 1e-9:
                    scored.append((-round(z, 9), word, n, before, len(users[day, word])))
        expected += [(day, k, *row[1:], -row[0]) for k, row in enumerate(sorted(scored)[:20], 1)]
    got = [(*r[:6], round(r["z"], 9)) for r in activity.trending_terms(spark, str(tmp_path)).collect()]
    assert sorted(got) == sorted(expected) and any(r[2] == "wave" and r[1] == 1 for r in got)


def test_missed_names(spark, tmp_path):
    texts = {1: "Ann\n(Lee), saw Bob.", 2: "Bob Ray met Ann Lee", 3: None, 4: "... --", 6: "Ann Lee"}
    labels = [
        (1, 0, 0, 0, 3, "B-PER", 0.5), (1, 1, 0, 4, 10, "I-PER", 0.7), (1, 3, 0, 15, 19, "B-PER", 0.9),
        (2, 0, 0, 0, 3, "B-PER", 0.9), (2, 1, 0, 4, 7, "I-PER", 0.9), (2, 3, 0, 12, 15, "B-PER", None), (2, 4, 0, 16, 19, "I-PER", None),
        (3, 0, 0, 0, 3, "B-PER", 0.9), (4, 0, 0, 0, 3, "B-ORG", 0.9), (5, 0, 0, 0, 3, "B-ORG", 0.9), (6, 0, 0, 0, 3, "B-ORG", None), (6, 1, 0, 4, 7, "O", 0.1),
    ]
    spark.createDataFrame([(0, i, None, None, None, t) for i, t in texts.items()], POSTS_SCHEMA).write.parquet(f"{tmp_path}/posts.parquet")
    spark.createDataFrame(labels + labels[:2], TOKEN_LABELS_SCHEMA).write.parquet(f"{tmp_path}/token_labels.parquet")
    spark.createDataFrame([("Bob", "PER", 1.0)], GAZETTEER_SCHEMA).write.parquet(f"{tmp_path}/gazetteer.parquet")
    rows = {tuple(r)[:4]: r["score"] for r in entities.missed_names(spark, str(tmp_path)).collect()}
    assert rows.keys() == {("Ann Lee", "PER", 2, 2), ("Ann", "ORG", 1, 1)}
    assert math.isclose(rows["Ann Lee", "PER", 2, 2], 0.6) and rows["Ann", "ORG", 1, 1] is None
