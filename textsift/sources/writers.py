"""Writing job outputs.

Tables are written with ``mode('overwrite')`` so that a rerun after a stop
replaces the previous attempt instead of appending to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsift.session import scratch_path

# The last code point of encodings that cannot write every character.
LAST_CHARACTER = {"ISO-8859-1": 0xFF, "US-ASCII": 0x7F}


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite ``path`` with ``df`` as Parquet."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared scratch folder and read back, for jobs that read it more than once."""
    path = scratch_path(df.sparkSession, name)
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_posts(df: DataFrame, path: str, format: str = "parquet", encoding: str = "ISO-8859-1") -> None:
    """Hands a posts table to the next step, as Parquet or as a headerless CSV export.

    The CSV form matches what the export readers expect: no header, fields
    quoted when needed with inner quotes doubled, nulls as empty unquoted
    fields, in the given character encoding (ISO-8859-1 by default).  A
    character that the encoding lacks stops the write instead of being lost.
    """
    if format == "parquet":
        write_table(df, path)
    elif format == "csv":
        last = LAST_CHARACTER.get(encoding.upper())
        checked = {
            name: F.when(
                F.col(name).rlike(f"[^\\x00-\\x{{{last:x}}}]"),
                F.raise_error(F.concat(F.lit(f"{encoding} lacks a character of {name}: "), F.col(name))),
            ).otherwise(F.col(name))
            for name, kind in df.dtypes
            if last and kind == "string"
        }
        (
            df.withColumns(checked).write.mode("overwrite")
            .option("header", "false")
            .option("quote", '"')
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("encoding", encoding)
            .option("lineSep", "\n")
            .csv(path)
        )
    else:
        raise ValueError(f"unsupported format: {format}")
