"""Activity and validation jobs over the stored ``posts`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textsift.functions.dates import post_day, post_timestamp
from textsift.operators import activity, quality
from textsift.operators.sentiment import with_words
from textsift.session import output_path
from textsift.sources.tables import posts
from textsift.sources.writers import write_table


def daily_post_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts, active authors and late posts per posting day."""
    base = quality.distinct_posts(posts(spark, tables_dir).select("id", "date", "user"))
    return activity.daily_volume(base)


def posts_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per author, weekday (1 is Monday) and hour, to spot accounts that post around the clock.

    ``active_hours`` counts the hours of the day in which the author ever
    posted.  Posts without a readable date are counted under a null weekday
    and hour.
    """
    when = post_timestamp("date")
    base = quality.distinct_posts(posts(spark, tables_dir).select("id", "date", "user"))
    timed = base.select("user", (F.weekday(when) + 1).alias("weekday"), F.hour(when).alias("hour"))
    counts = timed.groupBy("user", "weekday", "hour").agg(F.count("*").alias("posts"))
    own = Window.partitionBy("user")  # 169 rows at most
    return counts.withColumn("active_hours", F.size(F.collect_set("hour").over(own)))


def validate_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes each stored record to the clean table or to quarantine with a reason.

    Writes 'ok' records to the clean posts table and the rest, with their
    status, to the quarantine table; returns ``(id, status)`` per record.
    """
    stored = posts(spark, tables_dir)
    position = F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    checked = activity.validate_records(stored, position)
    path = output_path(spark, "validated_posts", tables_dir)
    write_table(checked, path, partition_by=["status"])
    written = spark.read.parquet(path)
    write_table(written.filter(F.col("status") == "ok").drop("status"), output_path(spark, "clean_posts", tables_dir))
    write_table(written.filter(F.col("status") != "ok"), output_path(spark, "quarantined_posts", tables_dir))
    return written.select("id", "status")


def trending_terms(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """For each day the ``k`` words that rose most against the seven days before."""
    dated = quality.distinct_posts(posts(spark, tables_dir).select("id", "date", "user", "text")).withColumn("day", post_day("date"))
    return activity.rising_terms(with_words(dated.filter("day IS NOT NULL")), k)
