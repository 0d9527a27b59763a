"""Session-level helpers: where jobs write, and size-checked broadcasts."""

from __future__ import annotations

import hashlib
import sys
import uuid

from pyspark import cloudpickle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Reference tables (stop words, dictionary, lexicon, gazetteer, language
# model) are broadcast only when they hold at most this many rows.
BROADCAST_MAX_ROWS = 3_000_000

# Session setting naming a folder for job outputs; when unset, outputs go
# under the cluster's shared checkpoint folder.
OUTPUT_DIR_CONF = "spark.textsift.outputDir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, or one in the session's warehouse.

    Jobs cut long lineages and write intermediate tables there, because it
    is reachable from every executor and survives the loss of any of them.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        if current.isDefined():
            configured = current.get()
    if not configured:
        # Tables are written to the warehouse too, so all executors share it.
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/textsift-checkpoints"
    spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_root(spark)}/textsift-output"


def output_path(spark: SparkSession, name: str, source: str | None = None) -> str:
    """Folder for the output table ``name``.

    With ``source`` (the folder of the input tables) outputs of different
    inputs go to different folders: ``<root>/<source name>-<hash>/<name>``.
    """
    if source is None:
        return f"{output_root(spark)}/{name}"
    base = source.rstrip("/").rsplit("/", 1)[-1] or "tables"
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:8]
    return f"{output_root(spark)}/{base}-{digest}/{name}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the checkpoint root for one run's intermediates."""
    return f"{checkpoint_root(spark)}/textsift-scratch/{name}-{uuid.uuid4().hex}"


def hadoop_path(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as its API takes it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after counting that the table is small.

    Larger tables are returned unhinted, so the join falls back to a
    shuffle join that scales with the data.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def ship_by_value(module_name: str) -> None:
    """Pickle the module's functions by value when they go into Python UDFs.

    Executors then run the UDF without importing this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, for spreading CPU-heavy work."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
