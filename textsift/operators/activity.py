"""Posting activity over time and record validation.

"Late" posts are those dated earlier than some post with a smaller id.  That
is a running maximum over the whole table in id order; instead of one
unpartitioned window, ids are cut into ranges at approximate quantiles, each
range computes its own running maximum, and the maximum of all earlier
ranges (one value per range) is added as a carry.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textsift.functions.dates import post_day, post_timestamp
from textsift.operators.sentiment import contrast

# Rows per id range of the running maximum (each range is one window
# partition), and the most ranges used.
ROWS_PER_RANGE = 1_000_000
MAX_RANGES = 100_000


def _range_count(df: DataFrame) -> int:
    spark = df.sparkSession
    rows = df.count()
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(1, min(MAX_RANGES, max(partitions, -(-rows // ROWS_PER_RANGE))))


def _id_ranges(df: DataFrame, id_col: str, ranges: int) -> DataFrame:
    probs = [i / ranges for i in range(1, ranges)]
    error = min(0.001, 0.25 / ranges)
    cuts = df.approxQuantile(id_col, probs, error) if ranges > 1 else []
    splits = sorted({float(c) for c in cuts})
    splits = [float("-inf")] + splits + [float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol="_id_d", outputCol="_range")
    out = bucketizer.transform(df.withColumn("_id_d", F.col(id_col).cast("double")))
    return out.drop("_id_d")


def flag_late(df: DataFrame, ts_col: str = "ts", id_col: str = "id", ranges: int | None = None) -> DataFrame:
    """Adds ``late``: the timestamp is earlier than that of some smaller id.

    ``df`` holds one row per id; null timestamps are never late and do not
    count for later rows.  The number of id ranges grows with the rows
    (about a million per range) unless given.
    """
    if ranges is None:
        ranges = _range_count(df)
    ranged = _id_ranges(df, id_col, ranges)
    within = Window.partitionBy("_range").orderBy(id_col).rowsBetween(Window.unboundedPreceding, -1)
    ranged = ranged.withColumn("_prev_max", F.max(ts_col).over(within))
    range_max = ranged.groupBy("_range").agg(F.max(ts_col).alias("_range_max"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carry = range_max.withColumn("_carry", F.max("_range_max").over(earlier)).select("_range", "_carry")
    # One row per range, at most MAX_RANGES rows.
    out = ranged.join(F.broadcast(carry), "_range", "left")
    prior = F.greatest(F.col("_prev_max"), F.col("_carry"))
    late = F.coalesce(F.col(ts_col) < prior, F.lit(False))
    return out.withColumn("late", late).drop("_range", "_prev_max", "_carry")


def daily_volume(posts: DataFrame) -> DataFrame:
    """Posts, active authors and late posts per day; unparseable dates under a null day.

    ``posts`` holds one row per id with ``date`` and ``user``.
    """
    dated = posts.select("id", "user", post_timestamp("date").alias("ts"))
    flagged = flag_late(dated)
    return flagged.groupBy(F.to_date("ts").alias("day")).agg(
        F.count("*").alias("posts"),
        F.count_distinct("user").alias("users"),
        F.count_if("late").alias("late"),
    )


def rising_terms(posts: DataFrame, k: int, days_before: int = 7) -> DataFrame:
    """``(day, rank, token, posts, before, users, z)``: each day's ``k`` words that rose most.

    ``posts`` holds one row per id with ``day``, ``user`` and ``words``.  A
    word's share of the day's posts is compared with its share in all posts of
    the ``days_before`` days, by the z-score of their log odds ratio.  Days
    without any post in that time give no rows, nor do words that did not rise.
    """
    number = F.unix_date("day")
    earlier = Window.orderBy(number).rangeBetween(-days_before, -1)
    # One row per day, so the window is small.
    sizes = posts.groupBy("day").agg(F.count("*").alias("all_posts")).withColumn("all_before", F.sum("all_posts").over(earlier))
    daily = (
        posts.select("day", "user", F.explode(F.array_distinct("words")).alias("token"))
        .groupBy("day", "token")
        .agg(F.count("*").alias("posts"), F.count_distinct("user").alias("users"))
    )
    before = F.sum("posts").over(Window.partitionBy("token").orderBy(number).rangeBetween(-days_before, -1))
    counts = daily.withColumn("before", F.coalesce(before, F.lit(0))).join(sizes.filter("all_before > 0"), "day")
    _, z = contrast(F.col("posts"), F.col("all_posts"), F.col("before"), F.col("all_before"))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("z"), "token"))
    rising = counts.withColumn("z", z).filter("z > 1e-9").withColumn("rank", rank).filter(F.col("rank") <= k)
    return rising.select("day", "rank", "token", "posts", "before", "users", "z")


def record_status(record: DataFrame) -> Column:
    return (
        F.when(F.col("text").isNull(), "no_text")
        .when(post_day("date").isNull(), "bad_date")
        .when(F.col("user").isNull(), "no_user")
        .when(F.col("target").isNull() | ~F.col("target").isin(0, 1), "bad_target")
        .otherwise("ok")
    )


def validate_records(posts: DataFrame, position: Column, id_col: str = "id") -> DataFrame:
    """Every stored record with a status; copies beyond the first are 'repeated'.

    ``position`` tells stored records apart (for a file source, the file and
    row index).  The judged record of an id is the one at its smallest
    position, found with a map-side-combined ``min``, and recognised again by
    a join on ``(id, position)``, a key that is unique per record, so an id
    copied into a huge share of the rows never lands in one task.
    """
    tagged = posts.withColumn("_position", position)
    judged = (
        tagged.groupBy(id_col)
        .agg(F.min("_position").alias("_position"))
        .withColumn("_judged", F.lit(True))
    )
    marked = tagged.join(judged, [id_col, "_position"], "left")
    status = F.when(F.col("_judged").isNull(), F.lit("repeated")).otherwise(record_status(posts))
    return marked.withColumn("status", status).drop("_position", "_judged")
