"""Mixing sources of documents to target weights.

Every document has a fixed place given by a hash, and each source has a
threshold: its documents below that place are taken once more than the others.
Histograms find the thresholds.  Words are summed by source and hash bucket,
which shows the bucket in which a source's budget runs out, and only that
bucket is divided further.  No documents are sorted, and a larger budget takes
all that a smaller one takes.

Null text counts as empty, documents without words are never taken, null is a
source like any other, and rows that are equal in id and text share what is
left of a budget when it runs out among them.  An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textsift.llm.tables import stored, text_or_empty

WORD = r"[^\x20\x09-\x0D]+"
CHUNK = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"
PLACE_BITS = 60
BUCKET_BITS = 10


def cyclic_weights(docs: DataFrame, cycle: tuple[int, ...]) -> DataFrame:
    """``(source, weight)``: the sources in code point order, null last, with the weights of ``cycle`` in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.array(*map(F.lit, cycle))[place % len(cycle)]
    return docs.select("source").distinct().select("source", turn.cast("double").alias("weight"))


def _words_and_place() -> list[Column]:
    words = F.regexp_count(text_or_empty(), F.lit(WORD)).cast("bigint")
    place = F.shiftrightunsigned(F.xxhash64("doc_id", text_or_empty()), 64 - PLACE_BITS)
    return [words.alias("size"), place.alias("place")]


def _targets(measured: DataFrame, weights: DataFrame, share: float, copies: int) -> DataFrame:
    """``(source, weight, source_size, target)``.

    Every target is the weight times one common rate, or ``copies`` times the
    source if that is less.  The rate rises as full sources leave their excess
    to the others.
    """
    sizes = measured.groupBy("source").agg(F.sum("size").alias("source_size")).alias("s")
    match = F.col("s.source").eqNullSafe(F.col("w.source"))
    sources = stored(
        sizes.join(weights.alias("w"), match, "left").select("s.source", F.coalesce("weight", F.lit(0.0)).alias("weight"), "source_size"),
        "mix-sources",
    )
    most = F.col("source_size") * copies
    rate, before = 0.0, -1.0
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    while rate > before:
        full = F.col("weight") * rate >= most
        # Decimal sums do not depend on the order of rows, so reruns agree.
        open_weight = F.sum(F.when(~full, F.col("weight").cast("decimal(28,12)")))
        taken, weight = sources.agg(F.sum(F.when(full, most)), open_weight).first()
        before, rate = rate, (budget - (taken or 0)) / float(weight) if weight else rate
    return sources.withColumn("target", F.least(most.cast("double"), F.col("weight") * rate))


def source_cuts(measured: DataFrame, weights: DataFrame, share: float = 1.5, copies: int = 2) -> DataFrame:
    """How much of each source the mix takes, and where in the source its budget runs out.

    ``measured`` has ``source``, ``size`` and ``place`` of every document.  All
    documents are taken ``whole`` times, and those whose place without its last
    ``shift`` bits is below ``cut`` once more.  Those at the cut itself, usually
    one document, hold ``cut_size`` words, of which ``rest`` are taken.
    """
    targets = _targets(measured, weights, share, copies)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    cuts = targets.withColumn("whole", whole.cast("bigint")).select(
        "source",
        "source_size",
        "target",
        "whole",
        (F.floor("target") - F.col("whole") * F.col("source_size")).cast("bigint").alias("rest"),
        F.lit(0).cast("bigint").alias("cut"),
    )
    with_words = measured.filter("size > 0")
    for shift in range(PLACE_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        inside = F.col("m.source").eqNullSafe(F.col("c.source")) & (F.shiftright("place", shift + BUCKET_BITS) == F.col("c.cut"))
        buckets = (
            with_words.alias("m")
            .join(cuts.select("source", "cut").alias("c"), inside)
            .groupBy("m.source", F.shiftright("place", shift).alias("bucket"))
            .agg(F.sum("size").alias("cut_size"), F.count("*").alias("documents"))
        )
        up_to = F.sum("cut_size").over(Window.partitionBy("source").orderBy("bucket"))
        running = buckets.select("source", "bucket", "cut_size", "documents", up_to.alias("up_to")).alias("b")
        before = F.col("up_to") - F.col("b.cut_size")
        here = F.col("c.source").eqNullSafe(F.col("b.source")) & (before <= F.col("c.rest")) & (F.col("c.rest") < F.col("up_to"))
        cuts = stored(
            cuts.alias("c")
            .join(running, here, "left")
            .select(
                "c.source",
                "source_size",
                "target",
                "whole",
                (F.col("rest") - F.coalesce(before, F.lit(0))).alias("rest"),
                F.coalesce("bucket", F.lit(0)).alias("cut"),
                F.coalesce("b.cut_size", F.lit(0)).alias("cut_size"),
                F.coalesce("b.documents", F.lit(0)).alias("documents"),
            ),
            "mix-cuts",
        )
        if (cuts.agg(F.max("documents")).first()[0] or 0) <= 1:
            break
    return cuts.drop("documents").withColumn("shift", F.lit(shift))


def _taken() -> Column:
    """Words that the mix takes of a document joined to its source's cut."""
    at = F.expr("shiftright(place, shift)")
    part = F.expr("size * rest div cut_size")
    return F.col("whole") * F.col("size") + F.when(at < F.col("cut"), F.col("size")).when((at == F.col("cut")) & (F.col("cut_size") > 0), part).otherwise(0)


def mix_report(docs: DataFrame, weights: DataFrame, share: float = 1.5, copies: int = 2) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)`` of every document, in words.

    The mix holds ``share`` times the words of all documents, dealt out by the
    ``weights`` of the sources; a source absent from them is left out.  No
    source gives more than ``copies`` times its words; the others share what it
    can't give.
    """
    measured = stored(docs.select("doc_id", "source", *_words_and_place()), "mix-sizes")
    cuts = source_cuts(measured, weights, share, copies)
    joined = measured.alias("m").join(cuts.alias("c"), F.col("m.source").eqNullSafe(F.col("c.source")))
    return joined.select("doc_id", "size", "source_size", "target", _taken().alias("taken"))


def mixed_documents(docs: DataFrame, weights: DataFrame, share: float = 1.5, copies: int = 2) -> DataFrame:
    """The mix itself: ``docs`` with a row for each time that a document is taken.

    Where a budget runs out inside a document, its last copy is cut after the
    words that still fit.  All columns are kept.
    """
    measured = stored(docs.select("source", *_words_and_place()), "mix-sizes")
    cuts = source_cuts(measured, weights, share, copies)
    rows = docs.select(F.struct("*").alias("doc"), F.col("source").alias("source"), *_words_and_place()).alias("m")
    taken = rows.join(cuts.alias("c"), F.col("m.source").eqNullSafe(F.col("c.source"))).select("doc", "size", _taken().alias("taken"))
    each = taken.filter("taken > 0").select("doc", "size", F.explode(F.expr("sequence(0, (taken - 1) div size)")).alias("copy"), "taken")
    words = F.least("size", F.col("taken") - F.col("copy") * F.col("size")).cast("int")
    start = F.array_join(F.slice(F.regexp_extract_all("doc.text", F.lit(CHUNK), 0), 1, words), "")
    text = F.when(words == F.col("size"), F.col("doc.text")).otherwise(start).alias("text")
    return each.select(*[text if name == "text" else F.col("doc")[name].alias(name) for name in docs.columns])
