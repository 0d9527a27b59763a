"""Hard negatives for training embeddings: rows of another label that score just below a positive.

Anchors are taken in blocks of bounded size, and the anchors of a block are
clustered by direction.  Every task reads its share of all rows and sorts them
once for each cluster, by the highest score that the angle to the cluster's
centre allows.  All anchors of the cluster walk that one list, and an anchor
stops where the bound of the rest shows that no row there can enter its
results.  A first walk finds the positives, a second the negatives below them.

Scores are exact integers.  Rows without an id, label or vector, or with a
missing or non-finite component take no part.  Rows of one id must be copies
and count once, missing trailing components count as zero, and a table without
anchors gives no rows.  Vectors too long for exact scores stop the job.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textsift.llm.tables import stored
from textsift.session import scratch_path

ANCHORS_AT_ONCE = 8192
ANCHORS_A_CLUSTER = 64
ROWS_AT_ONCE = 16384
STEP = 512
EXACT = 2.0**53  # whole numbers up to here are exact as doubles
FOUND = "anchor_id bigint, positive_id bigint, positive_score bigint, id bigint, score bigint"
NEGATIVES = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


@dataclass
class Cluster:
    """Anchors of similar direction, and the range of scores that each of their searches admits."""

    centre: np.ndarray
    spread: float  # widest angle between an anchor and the centre
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    same_label: bool  # whether the searches are for positives
    positives: np.ndarray  # per anchor and search: the id of the positive that negatives are sought for
    low: np.ndarray
    high: np.ndarray


def whole_vectors(batch: pa.RecordBatch, scale: int, width: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and scaled whole-number vectors of the rows that take part."""
    vectors = batch["embedding"]
    lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False)  # null components become NaN
    row = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    fit = vectors.is_valid().to_numpy(zero_copy_only=False) & (np.bincount(row[~np.isfinite(values)], minlength=len(lengths)) == 0)
    for name in ("vec_id", "label"):
        fit &= batch[name].is_valid().to_numpy(zero_copy_only=False)
    width = int(lengths.max(initial=0)) if width is None else width
    whole = np.zeros((len(lengths), width))
    used = (place < width) & fit[row]
    whole[row[used], place[used]] = np.floor(scale * values[used])
    ids, labels = (batch[name].fill_null(0).to_numpy(zero_copy_only=False) for name in ("vec_id", "label"))
    return ids[fit], labels[fit], whole[fit]


def _units(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.sqrt((vectors**2).sum(axis=1))
    return lengths, vectors / np.maximum(lengths, 1e-300)[:, None]


def clustered(vectors: np.ndarray, rounds: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Unit centres, and the centre nearest by angle to each vector."""
    _, units = _units(vectors)
    centres = units[::ANCHORS_A_CLUSTER]
    for _ in range(rounds):
        nearest = (units @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        centres = np.where(np.any(sums, axis=1)[:, None], _units(sums)[1], centres)
    return centres, (units @ centres.T).argmax(axis=1)


def best(places: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each place, ties by smaller id, copies counted once."""
    order = np.lexsort((ids, -scores, places))
    places, scores, ids = places[order], scores[order], ids[order]
    new = np.ones(len(places), bool)
    new[1:] = (places[1:] != places[:-1]) | (ids[1:] != ids[:-1])
    places, scores, ids = places[new], scores[new], ids[new]
    kept = np.arange(len(places)) - np.searchsorted(places, places) < k
    return places[kept], scores[kept], ids[kept]


class Walk:
    """The best rows found so far for the anchors of one cluster."""

    def __init__(self, cluster: Cluster, k: int):
        self.cluster, self.k = cluster, k
        self.lengths, units = _units(cluster.vectors)
        self.floor = cluster.low.copy()  # a row below it can't enter the search's results
        self.found = np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)

    def through(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> int:
        """Walks a block of rows and returns how many scores that took."""
        c, scored = self.cluster, 0
        lengths, units = _units(vectors)
        slack = 0.5 + 1e-7 * self.lengths * lengths.max(initial=0)
        if (self.lengths.max(initial=0) * lengths.max(initial=0)) >= EXACT:
            raise ValueError("vectors are too long for exact scores; use a smaller scale")
        angles = np.arccos(np.clip(units @ c.centre, -1, 1))
        bounds = lengths * np.cos(np.maximum(0, angles - c.spread))
        order = np.argsort(-bounds, kind="stable")
        walking = np.arange(len(c.ids))
        for start in range(0, len(order), STEP):
            reach = bounds[order[start]] * self.lengths[walking] + slack[walking]
            walking = walking[reach >= self.floor[walking].min(axis=1)]
            if not len(walking):
                break
            rows = order[start : start + STEP]
            scores = c.vectors[walking] @ vectors[rows].T
            scored += scores.size
            self._keep(walking, scores, ids[rows], labels[rows])
        return scored

    def _keep(self, walking: np.ndarray, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        c = self.cluster
        alike = c.labels[walking, None] == labels
        wanted = alike & (c.ids[walking, None] != ids) if c.same_label else ~alike
        searches = c.low.shape[1]
        gained = []
        for search in range(searches):
            fits = wanted & (scores >= self.floor[walking, search, None]) & (scores <= c.high[walking, search, None])
            anchor, row = np.nonzero(fits)
            if len(anchor):
                gained.append((walking[anchor] * searches + search, scores[anchor, row], ids[row]))
        if gained:
            self.found = best(*map(np.concatenate, zip(self.found, *gained)), self.k)
            places, lowest = self.found[0], self.found[1]
            full = np.flatnonzero(np.arange(len(places)) - np.searchsorted(places, places) == self.k - 1)
            self.floor.flat[places[full]] = np.maximum(self.floor.flat[places[full]], lowest[full])

    def results(self) -> tuple[np.ndarray, ...]:
        places, scores, ids = self.found
        anchor, search = np.divmod(places, self.cluster.low.shape[1])
        high = self.cluster.high[anchor, search]
        return self.cluster.ids[anchor], self.cluster.positives[anchor, search], np.where(np.isfinite(high), high, 0), ids, scores


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in larger pieces, so that each list is worth its sorting."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= ROWS_AT_ONCE:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def _search(rows: DataFrame, clusters: list[Cluster], k: int, scale: int) -> DataFrame:
    """The ``k`` best rows for every search of the clusters' anchors, as ``(anchor_id, positive_id, positive_score, best)``."""
    shared = rows.sparkSession.sparkContext.broadcast(clusters)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        walks = [Walk(cluster, k) for cluster in shared.value]
        for block in _blocks(batches):
            ids, labels, vectors = whole_vectors(block, scale, walks[0].cluster.vectors.shape[1])
            for w in walks:
                w.through(ids, labels, vectors)
        for w in walks:
            yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in w.results()], names=["anchor_id", "positive_id", "positive_score", "id", "score"])

    found = rows.mapInArrow(walk, FOUND)
    ranked = F.array_sort(F.collect_set(F.struct((-F.col("score")).alias("less"), "id")))
    return found.groupBy("anchor_id", "positive_id", "positive_score").agg(F.slice(ranked, 1, k).alias("best"))


def _clusters(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> list[Cluster]:
    """Clusters of anchors that look for positives."""
    centres, nearest = clustered(vectors)
    result = []
    for k in np.unique(nearest):
        at = np.flatnonzero(nearest == k)
        angles = np.arccos(np.clip(_units(vectors[at])[1] @ centres[k], -1, 1))
        shape = (len(at), 1)
        result.append(Cluster(centres[k], float(angles.max()), ids[at], labels[at], vectors[at], True, np.zeros(shape, np.int64), np.full(shape, -np.inf), np.full(shape, np.inf)))
    return result


def _below(clusters: list[Cluster], positives: dict[int, list[tuple[int, int]]], lowest: int) -> list[Cluster]:
    """The same anchors, looking for negatives from ``lowest`` percent of each positive's score up to all of it."""
    result = []
    for c in clusters:
        known = [positives.get(int(i), []) for i in c.ids]
        shape = (len(known), max(1, *map(len, known)))
        ids, low, high = np.zeros(shape, np.int64), np.full(shape, np.inf), np.full(shape, -np.inf)
        for a, pairs in enumerate(known):
            for s, (i, score) in enumerate(pairs):
                ids[a, s], low[a, s], high[a, s] = i, -(-lowest * score // 100), score
        result.append(Cluster(c.centre, c.spread, c.ids, c.labels, c.vectors, False, ids, low, high))
    return result


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, lowest: int = 80, scale: int = 256) -> DataFrame:
    """For every anchor and each of its best positives, the best rows of another label that don't score above it.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; components are
    multiplied by ``scale`` and rounded down.  Higher scores come first, ties by
    smaller id.  Negatives reach ``lowest`` percent of the positive's score.
    Returns ``(anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score)``; pairs without such a negative give no row.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"), F.col("label").cast("bigint"))
    anchors = stored(vectors.filter(is_anchor).select(*[F.col(name).cast(kind) for name, kind in rows.dtypes]), "anchors")
    blocks = -(-anchors.count() // ANCHORS_AT_ONCE)
    path = scratch_path(spark, "negatives")
    spark.createDataFrame([], NEGATIVES).write.parquet(path)
    for block in range(blocks):
        table = anchors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        ids, labels, whole = whole_vectors(table.combine_chunks().to_batches()[0], scale) if table.num_rows else ([], [], [])
        if not len(ids):
            continue
        ids, first = np.unique(ids, return_index=True)
        clusters = _clusters(ids, labels[first], whole[first])
        nearest = {r["anchor_id"]: [(b["id"], -b["less"]) for b in r["best"]] for r in _search(rows, clusters, positives, scale).collect()}
        found = _search(rows, _below(clusters, nearest, lowest), negatives, scale)
        found.select("anchor_id", "positive_id", "positive_score", F.posexplode("best").alias("place", "b")).select(
            "anchor_id",
            "positive_id",
            (F.col("place") + 1).alias("rank"),
            F.col("b.id").alias("negative_id"),
            "positive_score",
            (-F.col("b.less")).alias("negative_score"),
        ).write.mode("append").parquet(path)
    return spark.read.schema(NEGATIVES).parquet(path)
