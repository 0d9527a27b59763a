"""Frequent items from Spark's mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsift.operators.profile import top_k
from textsift.session import checkpoint_root, shuffle_partitions


def frequent_items(items: DataFrame, col: str, k: int, counters: int = 2000) -> DataFrame:
    """``(rank, item, estimate)`` for the ``k`` items with the largest estimates.

    ``estimate`` over-counts by at most ``T / counters`` (``T`` = number of
    items) and never under-counts; ties by item.  Every item whose true count
    exceeds the ``k``-th largest true count by more than ``2 T / counters`` is
    returned.

    Every task summarises its own items; the summaries are merged in groups
    first, so that no task reads those of the whole input.  Where too few items
    stand out from the rest for the summaries to name ``k``, all are counted.
    """
    checkpoint_root(items.sparkSession)
    # A sketch of m items over-counts by at most 2.625 T / m.
    tracked = 3 * counters
    group = F.pmod(F.spark_partition_id(), F.lit(shuffle_partitions(items.sparkSession)))
    sketches = (
        items.select(F.col(col).alias("item"), group.alias("part"))
        .groupBy("part")
        .agg(F.expr(f"approx_top_k_accumulate(item, {tracked})").alias("sketch"))
    )
    merged = sketches.agg(F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"))
    found = merged.select(F.inline(F.expr(f"approx_top_k_estimate(sketch, {k})"))).withColumnRenamed("count", "estimate")
    found = found.checkpoint()
    if found.count() < k:
        found = items.groupBy(F.col(col).alias("item")).agg(F.count("*").alias("estimate"))
    return top_k(found, k, [F.desc("estimate"), F.asc("item")]).select("rank", "item", "estimate")
