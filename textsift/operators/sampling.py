"""First rows and exact-size samples, both without a full sort or shuffle.

``first_n`` finds the ``n``-th smallest id from the ids alone, each partition
forwarding at most ``n`` of them, and then reads only the rows up to that id.

``sample_n`` draws a repeatable exact-size sample.  Each id gets a uniform
hash of ``(seed, id)``; rows whose hash falls under a threshold slightly above
``n / rows`` are kept (a narrow filter), and the ``n`` smallest hashes among
those candidates form the sample.  The result depends only on the seed and
the ids, never on partitioning or cluster size.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_n(df: DataFrame, n: int = 5, id_col: str = "id", rank_col: str = "rank") -> DataFrame:
    """The ``n`` rows with the smallest ids, copies of one id counted once."""
    ids = df.select(id_col).distinct().orderBy(id_col).limit(n)
    head = df.filter(F.col(id_col) <= ids.agg(F.max(id_col)).scalar()).dropDuplicates([id_col])
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(id_col)).cast("int"))


def uniform_hash(seed: int, id_col: str = "id") -> Column:
    """A number in [0, 1) determined by ``(seed, id)``."""
    h = F.xxhash64(F.lit(seed).cast("bigint"), F.col(id_col))
    return (F.shiftright(h, 11).cast("double") + F.lit(2.0**52)) / F.lit(2.0**53)


def sample_n(df: DataFrame, n: int, seed: int | None = 42, id_col: str = "id") -> DataFrame:
    """Exactly ``min(n, distinct ids)`` distinct rows, the same for the same seed.

    With ``seed=None`` a seed is drawn once on the driver, giving a fresh
    sample on every call.
    """
    if seed is None:
        seed = random.SystemRandom().randrange(1, 2**31)
    rows = df.count()
    if rows == 0:
        return df.limit(0)
    u = uniform_hash(seed, id_col)
    p = min(1.0, (1.05 * n + 10.0 * (n**0.5) + 10.0) / rows)
    while True:
        candidates = df.withColumn("_u", u).filter(F.col("_u") < F.lit(p)).dropDuplicates([id_col])
        if p >= 1.0 or candidates.count() >= n:
            break
        p = min(1.0, p * 2.0)
    return candidates.orderBy("_u", id_col).limit(n).drop("_u")
