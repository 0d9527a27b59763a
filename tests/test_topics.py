import random
from collections import Counter, defaultdict
from textsift.plans.exploration import post_topics
from textsift.session import output_path
from textsift.sources.tables import POSTS_SCHEMA


def test_topics_follow_separate_vocabularies(spark, tmp_path):
    rng = random.Random(5)
    posts = {}
    for i in range(10_000):
        words = rng.choices([f"{'abcdefghij'[i % 10]}word{n}" for n in range(50)], k=rng.randint(10, 20))
        posts[i] = " ".join(words + ["The", "12"])
    shuffled = posts[3].split()[::-1]
    posts |= {20_000: " ".join(shuffled), 20_001: "the 12 99", 20_002: None}
    rows = [(0, i, None, None, None, text) for i, text in posts.items()]
    spark.createDataFrame(rows + rows[:5], POSTS_SCHEMA).write.parquet(f"{tmp_path}/posts.parquet")
    spark.createDataFrame([("THE",), (None,)], "word string").write.parquet(f"{tmp_path}/stop_words.parquet")
    found = post_topics(spark, str(tmp_path))
    assert found.dtypes == [("id", "bigint"), ("topic", "int")]
    topic = {r["id"]: r["topic"] for r in found.collect()}
    assert topic.keys() == posts.keys() and topic[20_001] is None and topic[20_002] is None
    assert topic[20_000] == topic[3] and all(0 <= t < 20 for i, t in topic.items() if i < 20_001)
    groups = defaultdict(Counter)
    for i in range(10_000):
        groups[topic[i]][i % 10] += 1
    assert sum(g.most_common(1)[0][1] for g in groups.values()) >= 9_000
    words = spark.read.parquet(output_path(spark, "topic_words", str(tmp_path))).filter("rank = 1").collect()
    assert {r["topic"] for r in words} == set(groups)
