"""Corpus statistics: column profile, length statistics, histograms, top-k
tables, character inventory, ratio outliers and the quality report.

Scalars such as a mean or a minimum enter later expressions as scalar
subqueries (``DataFrame.scalar()``), which Spark evaluates once and ships as
a value, so no job collects data on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textsift.functions import patterns as P
from textsift.functions import text as T
from textsift.sources.writers import written


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as a distributed top-k (each partition keeps
    ``k`` rows); the rank is then numbered over those ``k`` rows only.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def column_profile(df: DataFrame) -> DataFrame:
    """Position, name, Spark SQL type and non-null count of every column."""
    fields = df.schema.fields
    counts = df.agg(
        F.count("*").alias("_rows"),
        *[F.count(F.col(f"`{f.name}`")).alias(f"_c{i}") for i, f in enumerate(fields)],
    )
    rows = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("name"),
            F.lit(f.dataType.simpleString()).alias("type"),
            F.col(f"_c{i}").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ]
    return counts.select(F.explode(F.array(*rows)).alias("r"), F.col("_rows").alias("rows")).select(
        F.col("r.position").cast("int").alias("position"),
        "r.name",
        "r.type",
        F.col("r.non_null").cast("bigint").alias("non_null"),
        F.col("rows").cast("bigint").alias("rows"),
    )


def distinct_values(df: DataFrame, col: str, id_col: str = "id") -> DataFrame:
    """Distinct values of ``col`` (null is one value) in order of first id."""
    per_value = (
        df.select(col, id_col)
        .distinct()
        .groupBy(col)
        .agg(F.min(id_col).alias("first_id"), F.count("*").alias("n"))
    )
    return per_value.select(
        F.row_number().over(Window.orderBy("first_id")).cast("int").alias("rank"),
        F.col(col).alias("value"),
        "first_id",
        "n",
    )


def describe_lengths(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, linearly interpolated quartiles and max.

    ``percentile`` is exact and keeps one counter per distinct value, which
    for lengths is small; ``percentile_approx`` would not interpolate.
    """
    aggs = []
    for m in measures:
        x = F.col(m).cast("double")
        aggs += [
            F.count(x).alias(f"{m}__count"),
            F.avg(x).alias(f"{m}__mean"),
            F.stddev_samp(x).alias(f"{m}__std"),
            F.min(x).alias(f"{m}__min"),
            F.percentile(x, [0.25, 0.5, 0.75]).alias(f"{m}__q"),
            F.max(x).alias(f"{m}__max"),
        ]
    stats = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(m).alias("measure"),
            F.col(f"{m}__count").cast("bigint").alias("count"),
            F.col(f"{m}__mean").alias("mean"),
            F.col(f"{m}__std").alias("std"),
            F.col(f"{m}__min").alias("min"),
            F.col(f"{m}__q")[0].alias("p25"),
            F.col(f"{m}__q")[1].alias("p50"),
            F.col(f"{m}__q")[2].alias("p75"),
            F.col(f"{m}__max").alias("max"),
        )
        for m in measures
    ]
    return stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def histogram(df: DataFrame, col: str, bins: int = 50) -> DataFrame:
    """Equal-width bins from min to max; the last bin is closed, empty bins kept.

    A constant column is widened by 0.5 on each side.  The bin found by
    division is corrected against the printed edges so that every value lands
    in the bin whose ``left <= x < right`` holds in floating point.

    Edges and bins both read the counts per value, which are written first, so
    that ``df`` is worked out once.
    """
    values = df.select(F.col(col).cast("double").alias("x")).filter(F.col("x").isNotNull())
    values = written(values.groupBy("x").agg(F.count("*").alias("n")), "value-counts")
    bounds = values.agg(F.struct(F.min("x").alias("lo"), F.max("x").alias("hi")).alias("b")).scalar()
    lo_raw = bounds.getField("lo")
    hi_raw = bounds.getField("hi")
    lo = F.when(lo_raw == hi_raw, lo_raw - 0.5).otherwise(lo_raw)
    hi = F.when(lo_raw == hi_raw, hi_raw + 0.5).otherwise(hi_raw)
    width = (hi - lo) / F.lit(bins)

    def left(b: Column) -> Column:
        return lo + b * width

    guess = F.floor((F.col("x") - lo) / width)
    fixed = (
        F.when(F.col("x") < left(guess), guess - 1)
        .when(F.col("x") >= left(guess + 1), guess + 1)
        .otherwise(guess)
    )
    counted = (
        values.select(F.greatest(F.least(fixed, F.lit(bins - 1)), F.lit(0)).cast("int").alias("bin"), "n")
        .groupBy("bin")
        .agg(F.sum("n").alias("n"))
    )
    return (
        counted.sparkSession.range(bins)
        .select(F.col("id").cast("int").alias("bin"))
        .join(counted, "bin", "left")
        .select(
            "bin",
            left(F.col("bin")).alias("left"),
            left(F.col("bin") + 1).alias("right"),
            F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        )
    )


def value_counts(df: DataFrame, col: str, k: int | None = None) -> DataFrame:
    """Most frequent values of ``col`` (nulls excluded), ties by value."""
    counted = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias("n"))
    if k is None:
        return counted
    return top_k(counted, k, [F.desc("n"), F.asc(col)])


def character_inventory(posts: DataFrame, text_col: str = "text") -> DataFrame:
    """Every distinct code point with its total occurrences and posts holding it.

    ``posts`` holds one row per post.  Occurrences and the distinct characters
    of each post are summed map-side, so the shuffle holds at most one row per
    character and partition.
    """
    chars = F.regexp_extract_all(T.text_or_empty(text_col), F.lit("(?s)."), 0)
    texts = posts.select(chars.alias("_chars"))
    occurrences = F.struct(F.lit(1).alias("n"), F.lit(0).alias("posts"), F.col("_chars").alias("chars"))
    distinct = F.struct(F.lit(0).alias("n"), F.lit(1).alias("posts"), F.array_distinct("_chars").alias("chars"))
    return (
        texts.select(F.inline(F.array(occurrences, distinct)))
        .select("n", "posts", F.explode("chars").alias("ch"))
        .groupBy("ch")
        .agg(F.sum("n").alias("n"), F.sum("posts").alias("posts"))
        .select("ch", F.ascii("ch").cast("int").alias("code_point"), "n", "posts")
    )


def special_characters(inventory: DataFrame) -> DataFrame:
    """Rows of the character inventory that the unreadable check counts."""
    return inventory.filter(F.col("ch").rlike(P.SPECIAL))


def ratio_outliers(posts: DataFrame, ratio_col: str = "ratio", sigmas: float = 2.0) -> DataFrame:
    """Rows whose ratio is strictly above mean + sigmas * sample std.

    Null ratios take no part in the statistics and are never outliers.
    """
    stats = posts.agg(F.avg(ratio_col).alias("m"), F.stddev_samp(ratio_col).alias("s"))
    threshold = stats.select(F.col("m") + F.lit(sigmas) * F.col("s")).scalar()
    return posts.filter(F.col(ratio_col) > threshold)


def is_ratio_outlier(ratio: Column, stats_source: DataFrame, ratio_col: str = "ratio", sigmas: float = 2.0) -> Column:
    """Boolean column: ``ratio`` above the threshold computed over ``stats_source``."""
    stats = stats_source.agg(F.avg(ratio_col).alias("m"), F.stddev_samp(ratio_col).alias("s"))
    threshold = stats.select(F.col("m") + F.lit(sigmas) * F.col("s")).scalar()
    return F.coalesce(ratio > threshold, F.lit(False))


def unpivot_counts(counts: DataFrame, checks: Sequence[str], total_col: str = "_total") -> DataFrame:
    """Turns one row of per-check counts into ``(check, n, pct)`` rows."""
    rows = [
        F.struct(F.lit(c).alias("check"), F.col(c).cast("bigint").alias("n"))
        for c in checks
    ]
    return counts.select(F.explode(F.array(*rows)).alias("r"), F.col(total_col)).select(
        "r.check",
        "r.n",
        (F.lit(100.0) * F.try_divide(F.col("r.n").cast("double"), F.col(total_col).cast("double"))).alias("pct"),
    )
