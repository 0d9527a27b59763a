"""Jobs over stored tables: each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsift.llm import (
    alignment,
    decontamination,
    hard_negatives,
    html_text,
    licenses,
    mixing,
    packing,
    pitman_yor,
    quality,
    repeats,
    simhash,
    toxicity,
    wavelet,
)
from textsift.llm.tables import held_out, read, stored
from textsift.session import scratch_path


def tokenizer_file() -> str:
    """The word-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it."""
    return decontamination.benchmark_leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(read(spark, tables_dir, "documents"), tokenizer_file()).drop("ids")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document.

    A third of the ids, marked ``held_out``, is kept from training, so the
    scores of their documents show how well the model judges new text.
    """
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    model = toxicity.fit(docs, labels.filter(~held_out(F.col("doc_id"), 3, 1)))
    scores = toxicity.toxicity_scores(docs, model)
    verdict = (F.col("score") >= toxicity.SURE).cast("int").alias("predicted")
    return scores.select("doc_id", held_out(F.col("doc_id"), 3, 1).alias("held_out"), "score", verdict)


def token_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the token store of all documents and reads every document back from it."""
    path = scratch_path(spark, "token-store")
    wavelet.write_store(read(spark, tables_dir, "documents"), tokenizer_file(), path)
    return wavelet.read_store(spark, path)


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is text found elsewhere, with the digest of what is left."""
    report = repeats.repeat_report(read(spark, tables_dir, "documents"))
    return report.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that whole documents or their lines state."""
    return licenses.scan_licenses(read(spark, tables_dir, "documents"), licenses.default_licenses(spark))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_pages(read(spark, tables_dir, "pages"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return quality.judge_documents(read(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document; a seventh of the ids, marked ``held_out``, is kept from training."""
    apart = held_out(F.col("doc_id"), 7, 2)
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", (~apart).alias("in_training"))
    return pitman_yor.score_texts(docs, "in_training").select("doc_id", apart.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document, with a digest of the aligned groups."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    groups = alignment.align_documents(read(spark, tables_dir, "documents"), *files)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = stored(groups.withColumn("groups_sha256", digest).drop("groups"), "aligned")
    return alignment.link_strength(aligned, *files)


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for a hundredth of the embeddings, with every seventh label exchanged as label noise."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read(spark, tables_dir, "embeddings").withColumn("label", label)
    return hard_negatives.mine_negatives(vectors, F.col("vec_id") % 100 == 0)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes of each document, sources weighing 3, 1 and 2 in turn."""
    docs = read(spark, tables_dir, "documents")
    return mixing.mix_report(docs, mixing.cyclic_weights(docs, (3, 1, 2)), share=1.5, copies=2)
