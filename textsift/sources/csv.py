"""Readers for the headerless CSV exports.

The exports quote text fields, double inner quotes and may hold line breaks
inside quoted text, so records are parsed in multi-line mode (a file is then
read by one task; an export split into many files reads in parallel).
Fields are decoded as ISO-8859-1, as the first exports were produced, unless
another encoding is named.  Empty fields, quoted or not, read as null.  Records whose integer fields do not parse are
routed to a quarantine location instead of being returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from textsift.sources.tables import FLAGGED_POSTS_SCHEMA, POSTS_SCHEMA
from textsift.sources.writers import write_table

CORRUPT = "_corrupt_record"


def _read(spark: SparkSession, path: str, schema: StructType, encoding: str = "ISO-8859-1") -> DataFrame:
    with_corrupt = StructType(schema.fields + [StructField(CORRUPT, StringType())])
    raw = (
        spark.read.schema(with_corrupt)
        .option("header", "false")
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        # By default NUL is this character, and is lost behind a quote; U+FFFF is never text.
        .option("charToEscapeQuoteEscaping", "\uffff")
        .option("multiLine", "true")
        .option("lineSep", "\n")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .csv(path)
    )
    empty_as_null = {
        f.name: F.when(F.col(f.name) == "", F.lit(None)).otherwise(F.col(f.name))
        for f in schema.fields
        if isinstance(f.dataType, StringType)
    }
    return raw.withColumns(empty_as_null)


def _split(df: DataFrame, columns: list[str], must_parse: list[str], quarantine_path: str | None) -> DataFrame:
    # A record is bad when the parser flagged it and one of ``must_parse``
    # did not come out as a number.
    bad = F.col(CORRUPT).isNotNull() & F.exists(
        F.array(*[F.col(c).isNull() for c in must_parse]), lambda x: x
    )
    if quarantine_path is not None:
        write_table(df.filter(bad).select(CORRUPT), quarantine_path)
    return df.filter(~bad | F.col(CORRUPT).isNull()).select(*columns)


def read_posts(spark: SparkSession, path: str, quarantine_path: str | None = None) -> DataFrame:
    """The raw export: ``target, id, date, flag, user, text``, one row per record."""
    df = _read(spark, path, POSTS_SCHEMA)
    return _split(df, [f.name for f in POSTS_SCHEMA.fields], ["id", "target"], quarantine_path)


def read_flagged_posts(
    spark: SparkSession, path: str, quarantine_path: str | None = None, encoding: str = "ISO-8859-1"
) -> DataFrame:
    """The twelve-column flagged export; records lacking trailing fields are padded with nulls."""
    df = _read(spark, path, FLAGGED_POSTS_SCHEMA, encoding)
    return _split(df, [f.name for f in FLAGGED_POSTS_SCHEMA.fields], ["id"], quarantine_path)


def read_dictionary(spark: SparkSession, path: str, term_index: int = 0, count_index: int = 1) -> DataFrame:
    """A space-separated frequency list as ``(term, count)``, one row per line.

    ``term_index`` and ``count_index`` pick the fields; a count that is not
    an integer reads as null.  Combine repeated terms with
    ``operators.spelling.load_dictionary``.  Quotes are part of a term.
    """
    raw = spark.read.option("sep", " ").option("quote", "").option("header", "false").option("encoding", "UTF-8").csv(path)
    return raw.select(
        F.col(raw.columns[term_index]).alias("term"),
        F.col(raw.columns[count_index]).try_cast("bigint").alias("count"),
    ).filter(F.col("term").isNotNull())
