"""Structured Streaming jobs over arriving posts.

Sources are streaming DataFrames of the ``posts`` schema (for example a
folder that receives Parquet files).  Every job writes through a checkpoint
location, so a restart after a stop resumes from the last committed batch.

The analysed table holds one row per post id, in parts that cover a range of
ids each.  A micro-batch replaces the parts that it touches, which are few as
ids rise with time.

Tables of counts hold one folder per micro-batch with the rows that it adds or
changes.  Their ``read_`` functions return the newest state of each row.  A
batch never touches what earlier batches wrote, and one that is repeated after
a stop replaces only its own folder.  ``compact`` writes the current rows to a
new table, which the stream can continue.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textsift.functions import text as T
from textsift.functions.dates import post_day
from textsift.operators import quality
from textsift.session import hadoop_path
from textsift.sources.writers import write_table

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_disk_state(spark: SparkSession) -> None:
    # Dedup state holds every id seen; keep it in RocksDB unless configured.
    if not spark.conf.get(STATE_STORE, None):
        spark.conf.set(STATE_STORE, ROCKSDB)


def _start(writer, trigger_once: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _batch_name(checkpoint_path: str, number: int) -> str:
    """Batches are numbered per checkpoint, so the name holds both."""
    return f"{hashlib.sha1(checkpoint_path.rstrip('/').encode()).hexdigest()[:8]}-{number}"


def write_batch(batch: DataFrame, table_path: str, checkpoint_path: str, number: int) -> None:
    """Writes a micro-batch to its own folder of the table, replacing an attempt that was cut short."""
    write_table(batch, f"{table_path}/batch={_batch_name(checkpoint_path, number)}")


def replace_parts(content: DataFrame, table_path: str) -> None:
    """Replaces those parts of the table that ``content`` has rows of."""
    content.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(table_path)


def compact(current: DataFrame, table_path: str) -> None:
    """Starts a new table at ``table_path`` with the ``current`` rows of an old one.

    Stop the stream first, then start it again with its old checkpoint and
    the new table; the old table can be deleted after that.
    """
    current.write.parquet(f"{table_path}/batch=compacted")


def _flag_rows(df: DataFrame, *others: Column) -> DataFrame:
    return df.select(
        "id",
        "text",
        *others,
        *[c.alias(n) for n, c in quality.length_columns("text").items()],
        *[c.alias(n) for n, c in quality.flag_columns("text").items()],
    )


STREAM_FLAG_COLUMNS = [
    "id",
    "text",
    "tweet_length_chars",
    "tweet_length_words",
    "is_duplicated",
    "repetitive_chars",
    "mention_only",
    "unreadable",
    "too_many_numbers",
]


def merge_flags(arrived: DataFrame, stored: DataFrame) -> DataFrame:
    """New content of all parts of the analysed table that the ``arrived`` posts change.

    ``arrived`` holds one row per id.  ``text_key`` stands for the normalised
    text, whose post with the smallest id is the only one not flagged.  Of the
    stored posts only keys and ids are read, except in the parts that change.
    """
    firsts = stored.filter("is_duplicated = 0").select("id", "part", "text_key")
    rivals = firsts.join(arrived.select("text_key").distinct(), "text_key", "left_semi")
    smallest = quality.first_of_each_key(rivals.select("id", "text_key").unionByName(arrived.select("id", "text_key")), F.col("text_key"))
    demoted = rivals.join(smallest, "id", "left_anti").select("id", "part")
    parts = demoted.select("part").union(arrived.select("part")).distinct()
    kept = stored.join(parts, "part", "left_semi").join(arrived.select("id"), "id", "left_anti")
    flag = F.when(F.col("demoted"), 1).otherwise(F.col("is_duplicated"))
    kept = kept.join(demoted.select("id", F.lit(True).alias("demoted")), "id", "left").withColumn("is_duplicated", flag).drop("demoted")
    return quality.flag_all_but(arrived, smallest).unionByName(kept)


def flag_posts_stream(
    source: DataFrame, table_path: str, checkpoint_path: str, trigger_once: bool = True, ids_per_part: int = 1_000_000
) -> StreamingQuery:
    """Flags arriving posts and upserts them into the analysed table, which holds one row per id.

    A late post with a smaller id changes the row of the post that was the first
    with its text until then.  The new content of all parts that change is
    written beside the table before it replaces the old one.  When a stop comes
    in between, the repeated batch first repairs the table from there.
    """
    spark = source.sparkSession
    part = F.floor(F.col("id") / ids_per_part).cast("bigint").alias("part")
    key = F.unhex(F.md5(T.dedup_key("text").cast("binary"))).alias("text_key")

    def write(batch: DataFrame, number: int) -> None:
        arrived = _flag_rows(batch.filter(F.col("id").isNotNull()), key, part).distinct().persist()
        schema = quality.flag_all_but(arrived, arrived.select("id")).schema
        staged = f"{table_path.rstrip('/')}-staged/{_batch_name(checkpoint_path, number)}"
        files, done = hadoop_path(spark, f"{staged}/_SUCCESS")
        if files.exists(done):
            replace_parts(spark.read.schema(schema).parquet(staged), table_path)
        begun = files.exists(hadoop_path(spark, table_path)[1])
        stored = spark.read.schema(schema).parquet(table_path) if begun else spark.createDataFrame([], schema)
        write_table(merge_flags(arrived, stored), staged, ["part"])
        replace_parts(spark.read.schema(schema).parquet(staged), table_path)
        files.delete(done.getParent(), True)
        arrived.unpersist()

    return _start(
        source.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_path), trigger_once
    )


def read_flag_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The analysed posts so far, one row per id."""
    return spark.read.parquet(table_path).select(*STREAM_FLAG_COLUMNS)


def drop_repeated_records_stream(
    source: DataFrame, table_path: str, checkpoint_path: str, trigger_once: bool = True
) -> StreamingQuery:
    """Appends each post id once to the clean table; repeated deliveries are dropped.

    The ids seen so far are streaming state (RocksDB unless configured), and
    the file sink commits each batch exactly once with the checkpoint.
    """
    _use_disk_state(source.sparkSession)
    deduped = source.dropDuplicates(["id"])
    writer = (
        deduped.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
        .option("path", table_path)
    )
    return _start(writer, trigger_once)


def quality_counts_stream(
    source: DataFrame,
    table_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    trigger_once: bool = True,
) -> list[StreamingQuery]:
    """Running per-day counts of posts and flags; unparseable dates go to quarantine.

    Two queries share the source: one appends records without a valid date
    to the quarantine table; the other de-duplicates ids and keeps one count
    row per day in state (days are few).  Each batch writes the days it
    changed, and ``read_quality_counts`` returns the newest.
    """
    spark = source.sparkSession
    _use_disk_state(spark)
    dated = source.withColumn("day", post_day("date"))
    bad = dated.filter(F.col("day").isNull()).drop("day")
    q1 = _start(
        bad.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint_path}/quarantine")
        .outputMode("append")
        .option("path", quarantine_path),
        trigger_once,
    )
    counted = (
        dated.filter(F.col("day").isNotNull())
        .select(
            "id",
            "day",
            T.has_url("text").alias("url"),
            T.is_mention_only("text").alias("mention_only"),
            T.is_unreadable("text").alias("unreadable"),
            T.has_too_many_numbers("text").alias("too_many_numbers"),
        )
        .dropDuplicates(["id"])
        .groupBy("day")
        .agg(
            F.count("*").alias("posts"),
            F.count_if("url").alias("url"),
            F.count_if("mention_only").alias("mention_only"),
            F.count_if("unreadable").alias("unreadable"),
            F.count_if("too_many_numbers").alias("too_many_numbers"),
        )
    )

    def write(batch: DataFrame, number: int) -> None:
        write_batch(batch, table_path, checkpoint_path, number)

    q2 = _start(
        counted.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", f"{checkpoint_path}/counts"),
        trigger_once,
    )
    return [q1, q2]


def read_quality_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """Counts per day so far; counts only grow, so the largest are the newest."""
    counts = ["posts", "url", "mention_only", "unreadable", "too_many_numbers"]
    return spark.read.parquet(table_path).groupBy("day").agg(*[F.max(c).alias(c) for c in counts])


def user_activity_stream(
    source: DataFrame, table_path: str, checkpoint_path: str, trigger_once: bool = True
) -> StreamingQuery:
    """Posts per author and day, exact and kept current as posts arrive.

    Ids are de-duplicated in state, and counts per ``(user, day)`` are
    streaming state.  Each batch writes the counts it changed, and
    ``read_activity_table`` returns the newest.  An author with a tenth of all
    posts is one state row per day.
    """
    _use_disk_state(source.sparkSession)
    counts = (
        source.select("id", "user", post_day("date").alias("day"))
        .filter(F.col("user").isNotNull() & F.col("day").isNotNull())
        .dropDuplicates(["id"])
        .groupBy("user", "day")
        .agg(F.count("*").alias("posts"))
    )

    def write(batch: DataFrame, number: int) -> None:
        write_batch(batch, table_path, checkpoint_path, number)

    return _start(
        counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint_path),
        trigger_once,
    )


def read_activity_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Posts per author and day so far; counts only grow, so the largest is the newest."""
    return spark.read.parquet(table_path).groupBy("user", "day").agg(F.max("posts").alias("posts"))
