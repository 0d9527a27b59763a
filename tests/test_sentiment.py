import math
import random
from collections import defaultdict

import pytest

from textsift.operators import sentiment as operators
from textsift.operators.sentiment import leaning_terms
from textsift.plans import sentiment
from textsift.session import output_path
from textsift.sources.tables import POSTS_SCHEMA

SYLLABLES = ["ba", "de", "ki", "lo", "mu", "ra", "se", "ti"]


def made_up_post(rng, words):
    """Posts of invented words, different enough that none is a copy of another."""
    return " ".join("".join(rng.choices(SYLLABLES, k=3)) for _ in range(words))


def tables(spark, tmp_path, rows):
    folder = str(tmp_path)
    full = [(target, i, None, None, "ann", text) for i, target, text in rows]
    spark.createDataFrame(full, POSTS_SCHEMA).write.parquet(f"{folder}/posts.parquet")
    return folder


@pytest.fixture(scope="module")
def marked(spark, tmp_path_factory):
    """Posts in which one word goes with each label, and a twentieth of the labels of the second half is exchanged."""
    rng = random.Random(1)
    rows, exchanged = [], set()
    for i in range(4400):
        label = i % 2
        words = made_up_post(rng, rng.randint(2, 18)).split()
        words.insert(rng.randrange(len(words)), ["sadly", "gladly"][label])
        rows.append((i, label, " ".join(words)))
    rows += [(5000, None, "sadly so"), (5001, 1, "@someone"), (5002, 4, "gladly so"), (5003, 0, None), (5003, 0, None), (5004, 1, rows[1][2].upper())]
    clean = tables(spark, tmp_path_factory.mktemp("clean"), rows)
    for k, (i, label, text) in enumerate(rows[:4400]):
        if rng.random() < 0.05:
            exchanged.add(i)
            rows[k] = (i, 1 - label, text)
    return clean, tables(spark, tmp_path_factory.mktemp("noisy"), rows), exchanged


def test_model_predicts_posts_it_has_not_seen(spark, marked):
    found = {r["id"]: r for r in sentiment.predict_sentiment(spark, marked[0]).collect()}
    assert len(found) == 4405
    test = [r for r in found.values() if r["role"] == "test"]
    assert 0.1 < len(test) / 4401 < 0.3
    assert sum(r["predicted"] == r["target"] for r in test) >= 0.95 * len(test)
    assert {i for i, r in found.items() if r["role"] == "other"} == {5000, 5001, 5002, 5004}
    assert all(0 <= r["probability"] <= 1 and r["predicted"] == (r["probability"] > 0.5) for r in found.values())
    report = spark.read.parquet(output_path(spark, "sentiment_accuracy", marked[0])).collect()
    assert sum(r["posts"] for r in report) == len(test) and all(r["accuracy"] >= 0.95 for r in report)


def test_exchanged_labels_are_suspect(spark, marked):
    _, noisy, exchanged = marked
    rows = sentiment.suspect_labels(spark, noisy).collect()
    suspect = {r["id"] for r in rows if r["suspect"]}
    assert len(suspect & exchanged) >= 0.9 * len(exchanged)
    assert len(suspect - exchanged) <= 0.01 * (len(rows) - len(exchanged))
    assert all((r["probability"] > 0.5) != (r["target"] == 1) for r in rows if r["suspect"])
    saved = spark.read.parquet(output_path(spark, "suspect_posts", noisy))
    assert {r["id"] for r in saved.collect()} == suspect and "text" in saved.columns


def test_large_tables_learn_every_post_once(spark, marked, monkeypatch):
    _, noisy, exchanged = marked
    fit, learned = operators.fit_features, []
    monkeypatch.setattr(sentiment, "ENOUGH", 300)
    monkeypatch.setattr(operators, "fit_features", lambda posts: learned.append({r["id"] for r in posts.select("id").collect()}) or fit(posts))
    rows = sentiment.suspect_labels(spark, noisy).collect()
    assert len(learned) == sentiment.FOLDS and sum(map(len, learned)) == len(rows) == len(set.union(*learned))
    suspect = {r["id"] for r in rows if r["suspect"]}
    assert len(suspect & exchanged) >= 0.9 * len(exchanged)
    assert len(suspect - exchanged) <= 0.01 * (len(rows) - len(exchanged))


def test_probability_is_that_of_the_mean_model(spark):
    rng = random.Random(4)
    rows = [(i, i % 2, rng.choices("a b c d e".split(), k=rng.randint(0, 6)) + ["fg"[i % 2]] * (i % 3), i % 3) for i in range(90)]
    posts = operators.with_features(spark.createDataFrame(rows, "id long, target int, words array<string>, part int"))
    models = [operators.fit_features(posts.filter(f"id % 4 < {k}")) for k in (2, 4)]
    odds = [{r["id"]: r["rawPrediction"][1] for r in model.transform(posts).collect()} for model in models]
    got = operators.probability_by_part([models[:1], models, []], posts).collect()
    assert len(got) == 90
    for r in got:
        expected = [odds[0][r["id"]], (odds[0][r["id"]] + odds[1][r["id"]]) / 2, 0][r["part"]]
        assert math.isclose(r["probability"], 1 / (1 + math.exp(-expected)), rel_tol=1e-9)


@pytest.mark.parametrize("target, expected", [(1, (1.0, 1)), (None, (None, None))])
def test_without_two_labels(spark, tmp_path, target, expected):
    folder = tables(spark, tmp_path, [(i, target, f"word{i} here") for i in range(30)])
    assert {(r["probability"], r["predicted"]) for r in sentiment.predict_sentiment(spark, folder).collect()} == {expected}
    assert not any(r["suspect"] for r in sentiment.suspect_labels(spark, folder).collect())


def test_leaning_terms_equal_the_formula(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([0, 1, 1, None, 4]), " ".join(rng.choices("a b c d The the cannot".split(), k=rng.randint(0, 5)))) for i in range(200)]

    def expected(exchange):
        posts, sizes = defaultdict(lambda: [0, 0]), [0, 0]
        for _, target, text in rows:
            if target in (0, 1):
                label = 1 - target if exchange else target
                sizes[label] += 1
                for word in set(text.lower().replace("cannot", "can not").split()):
                    posts[word][label] += 1
        result = {}
        for word, (n0, n1) in posts.items():
            a, b, c, d = n1 + 0.5, sizes[1] - n1 + 0.5, n0 + 0.5, sizes[0] - n0 + 0.5
            log_odds = math.log(a / b) - math.log(c / d)
            result[word] = (n0, n1, log_odds, log_odds / math.sqrt(1 / a + 1 / b + 1 / c + 1 / d))
        return result

    posts = spark.createDataFrame(rows, "id long, target int, text string")
    exchanged = posts.selectExpr("id", "1 - target AS target", "text").filter("target IN (0, 1)")
    for df, want in ((posts, expected(False)), (exchanged, expected(True))):
        got = {r["token"]: tuple(r)[1:] for r in leaning_terms(df).collect()}
        assert got.keys() == want.keys()
        assert all(math.isclose(x, y, abs_tol=1e-12) for w in want for x, y in zip(got[w], want[w]))
    assert leaning_terms(posts.limit(0)).count() == 0
