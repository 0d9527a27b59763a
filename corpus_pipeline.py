"""Turns a table of raw documents into packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents
that the stage before it kept.  ``run`` writes every stage's result to the
shared scratch folder and reads it back, so a lost executor repeats one stage
at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsift.llm import decontamination, packing, repeats, simhash, toxicity
from textsift.llm.queries import tokenizer_file
from textsift.llm.tables import read, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that a model of the labelled ones does not find toxic."""
    model = toxicity.fit(docs, read(spark, tables_dir, "labels"))
    return toxicity.without_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without text that occurs more than once."""
    return repeats.without_repeats(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    return decontamination.without_leaks(docs, read(spark, tables_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences: the pieces of documents in each, with their token ids."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated text", cut_repeats),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
