"""What the operators of this package share: reading, scratch tables and word splitting."""

from __future__ import annotations

import gc
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textsift.session import scratch_path


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def text_or_empty(name: str = "text") -> Column:
    """The named column as a string, null counting as the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)


def text_key() -> Column:
    """A 64-bit hash of the text column, null counting as the empty string."""
    return F.xxhash64(text_or_empty())


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared scratch folder and read back.

    Later stages then neither recompute it nor depend on the executors that
    made it.
    """
    return Scratch(df, name).table


class Scratch:
    """A table in the shared scratch folder that can be given up before the job ends."""

    def __init__(self, df: DataFrame, name: str):
        self.spark = df.sparkSession
        self.path = scratch_path(self.spark, name)
        df.write.parquet(self.path)
        self.table = self.spark.read.schema(df.schema).parquet(self.path)

    def remove(self) -> None:
        """Deletes the folder that this object wrote, and lets go of finished shuffles."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        release_shuffles(self.spark)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished jobs now.

    Spark deletes them once the driver has collected the objects that stand
    for them, which on a quiet driver can be long after their last use.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def ascii_lower_words(text: str) -> list[bytes]:
    """Words of ``text`` between ASCII white space, with A-Z in lower case, as UTF-8."""
    return text.encode("utf-8", "replace").lower().split()


def held_out(ids: Column, parts: int, part: int) -> Column:
    """True where the CRC-32 of the id, written as text, leaves ``part`` when divided by ``parts``."""
    return F.coalesce(F.crc32(ids.cast("string").cast("binary")) % parts == part, F.lit(False))


def chunks(items: list, size: int) -> Iterable[list]:
    return (items[i : i + size] for i in range(0, len(items), size))
