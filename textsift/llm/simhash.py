"""Near-duplicate documents by 64-bit SimHash fingerprints within a few bits.

A fingerprint bit is the majority of that bit over the hashes of the
document's word shingles.  Documents with equal fingerprints are collapsed
first, so copies cost nothing further.  Pairs of different fingerprints are
found by pigeonring filtering: the 64 bits are cut into ``SEGMENTS`` segments
on a ring, and if two fingerprints differ in at most ``d`` bits, then from
some segment onward every run of ``l`` consecutive segments differs in at
most ``l * d / SEGMENTS`` bits.  The first segments of such a chain must be
equal, which is an equi-join key; the longer runs prune the joined pairs
before the full Hamming distance is taken.

A key held by more than ``CROWD`` different fingerprints is not joined with
itself.  Its fingerprints are linked through codes one bit away instead: two
fingerprints within two bits always share such a code, and no code is shared
by more than 65 of them, so a large family of near copies needs neither all
its pairs nor one large group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textsift.llm.tables import ascii_lower_words, chunks, stored, text_key, text_or_empty
from textsift.operators.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
SEGMENTS = 7
CROWD = 64
HASH_SEED = 42


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text as a signed 64-bit number; 0 for a text without words."""
    words = ascii_lower_words(text)
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    counts = np.zeros(64, dtype=np.int64)
    runs = [b" ".join(run) for run in zip(*(words[i:] for i in range(shingle_words)))] or [b" ".join(words)]
    for part in chunks(runs, 1 << 15):
        hashes = np.array([xxhash.xxh64_intdigest(run, HASH_SEED) for run in part], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, code)`` for every row of ``docs``; null text counts as empty."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes = np.array([fingerprint(text, shingle_words) for text in batch["text"]], dtype=np.int64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "code": codes})

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty()).mapInPandas(
        score, "doc_id bigint, code bigint"
    )


def ring_masks(start: int, length: int) -> int:
    """Signed 64-bit mask over ``length`` consecutive ring segments from ``start``."""
    edges = [round(64 * i / SEGMENTS) for i in range(SEGMENTS + 1)]
    mask = 0
    for i in range(start, start + length):
        low, high = edges[i % SEGMENTS], edges[i % SEGMENTS + 1]
        mask |= (1 << high) - (1 << low)
    return mask - (1 << 64) if mask >> 63 else mask


def chain_holds(start: int, differing: Column, max_bits: int) -> Column:
    """Whether every run of segments from ``start`` keeps its proportional budget of differing bits."""
    held = F.lit(True)
    for length in range(1, SEGMENTS + 1):
        held &= F.bit_count(differing.bitwiseAND(F.lit(ring_masks(start, length)))) <= length * max_bits // SEGMENTS
    return held


def similar_codes(codes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all ``codes (code)`` within ``max_bits`` bits, ``codes`` being distinct.

    Every pair within ``max_bits`` is linked directly or through other links
    of such pairs, which is what components need.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    equal = (SEGMENTS - 1) // max_bits
    keys = F.array(
        *[
            F.struct(F.lit(start).alias("start"), F.col("code").bitwiseAND(F.lit(ring_masks(start, equal))).alias("key"))
            for start in range(SEGMENTS)
        ]
    )
    entries = codes.select("code", F.inline(keys))
    shared = entries.groupBy("start", "key").agg(F.count("*").alias("n")).filter("n > 1")
    mates = stored(entries.join(stored(shared, "ring-keys"), ["start", "key"]), "ring-mates")

    few = mates.filter(F.col("n") <= CROWD)
    pairs = few.select("start", "key", F.col("code").alias("a")).join(
        few.select("start", "key", F.col("code").alias("b")), ["start", "key"]
    )
    differing = F.col("a").bitwiseXOR(F.col("b"))
    in_chain = F.lit(False)
    for start in range(SEGMENTS):
        in_chain |= (F.col("start") == start) & chain_holds(start, differing, max_bits)
    near = pairs.filter((F.col("a") < F.col("b")) & in_chain & (F.bit_count(differing) <= max_bits)).select("a", "b")

    flips = [0] + [1 << i for i in range(63)] + [-(1 << 63)]
    around = F.array(*[F.col("code").bitwiseXOR(F.lit(flip)) for flip in flips])
    crowd = mates.filter(F.col("n") > CROWD).select("code").distinct()
    if max_bits == 1:
        spread = crowd.select("code", F.explode(around).alias("other"))
        return near.union(spread.join(crowd.select(F.col("code").alias("other")), "other").select("code", "other"))
    spread = crowd.select("code", F.explode(around).alias("centre"))
    stars = spread.groupBy("centre").agg(F.min("code").alias("a"), F.collect_list("code").alias("members"))
    return near.union(stars.select("a", F.explode("members").alias("b")).filter("a <> b"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs (doc_id, text, ...)``.

    ``fingerprint`` has 16 hexadecimal digits.  ``component_id`` is the
    smallest ``doc_id`` that links of at most ``max_bits`` differing bits
    reach, the row's own included; it is null only where no row of the
    component has an id.  Texts that are null, empty or without words share
    fingerprint zero.  Repeated rows each keep their row; an empty table
    gives an empty result.
    """
    codes = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(codes.groupBy("code").agg(F.min("doc_id").alias("first_id")), "codes")
    labels = connected_components(similar_codes(distinct.select("code"), max_bits))
    placed = distinct.join(labels.withColumnRenamed("node", "code"), "code", "left").select(
        "code", "first_id", F.coalesce("label", "code").alias("label")
    )
    placed = stored(placed, "placed-codes")
    first = stored(placed.groupBy("label").agg(F.min("first_id").alias("component_id")), "components")
    named = stored(placed.join(first, "label").select("code", "component_id"), "named-codes")
    return codes.join(named, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each near-duplicate group, all columns kept.

    It is the one with the smallest id; one without an id stays only if its
    whole group has none.  Rows are told apart by id and text, so rows that
    share an id, or have none, stand for themselves.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes = np.array([fingerprint(text, shingle_words) for text in batch["text"]], dtype=np.int64)
            yield batch[["unnamed", "id", "text_key"]].assign(code=codes)

    # No column is null here: pandas would turn ids next to a null into floats.
    named = F.col("doc_id").cast("bigint")
    rows = docs.select(named.isNull().alias("unnamed"), F.coalesce(named, F.lit(0)).alias("id"), text_key().alias("text_key"), text_or_empty())
    codes = rows.mapInPandas(score, "unnamed boolean, id bigint, text_key bigint, code bigint")
    first = F.min(F.struct("unnamed", "id", "text_key")).alias("first")
    distinct = stored(codes.groupBy("code").agg(first), "codes")
    labels = connected_components(similar_codes(distinct.select("code"), max_bits))
    placed = distinct.join(labels.withColumnRenamed("node", "code"), "code", "left").withColumn("label", F.coalesce("label", "code"))
    kept = placed.groupBy("label").agg(F.min("first").alias("first")).select(
        F.when(~F.col("first.unnamed"), F.col("first.id")).alias("_kept_id"), F.col("first.text_key").alias("_kept_key")
    )
    same = named.eqNullSafe(F.col("_kept_id")) & (F.col("_text_key") == F.col("_kept_key"))
    chosen = docs.withColumn("_text_key", text_key()).join(stored(kept, "kept-documents"), same, "left_semi")
    return chosen.dropDuplicates(["doc_id", "_text_key"]).drop("_text_key")
