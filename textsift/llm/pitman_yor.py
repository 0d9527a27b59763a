"""Scores texts with a hierarchical Pitman-Yor language model.

Every word is a context, and every context is a Chinese restaurant: its
customers are the words seen after it, seated at tables that serve one word
each.  All restaurants share a parent, which seats one customer per table
below, so a word common after many others is likely after a new one.  Gibbs
sweeps draw the seating anew, and the predictive probabilities are averaged
over the sweeps.

The restaurants are dealt into groups, one a task, whose number grows with the
corpus.  A sweep seats all groups at once, adds up their tables by word and
draws the parent anew from the sums.  The ``HOT`` most frequent words follow or
precede others too often for one task: what comes after them is dealt by both
words, and pairs of two of them are counted before they are shuffled and
scored from a table.  The parent tells apart the ``FREQUENT`` most frequent
words; the rest of its probability is shared evenly by all others.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsift.llm.tables import ascii_lower_words, stored, text_key, text_or_empty

HOT = 1_000
FREQUENT = 100_000
GROUP_TOKENS = 3_000_000
TEXTS_AT_ONCE = 1_000
SWEEPS, BURN_IN = 5, 2
STRENGTH = 1.0
END = b"\n"
RARE = 1 << 62  # ids from here on are hashes of words outside the frequent ones


def count_words(texts: DataFrame) -> DataFrame:
    """``(word, n)`` over all words of ``texts (text)`` and one end per text."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                total.update(ascii_lower_words(text))
            total[END] += len(batch)
            if len(total) > 500_000:
                yield frame(total)
                total = Counter()
        yield frame(total)

    def frame(total: Counter) -> pd.DataFrame:
        return pd.DataFrame({"word": list(total), "n": list(total.values())}, columns=["word", "n"])

    return texts.mapInPandas(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def discount(once: float, twice: float) -> float:
    """Discount for counts of which so many are one and two."""
    return min(0.95, max(0.05, once / (once + 2 * twice))) if once else 0.05


def seat(counts: np.ndarray, parent: np.ndarray, extra: np.ndarray, d: float, rng: np.random.Generator) -> np.ndarray:
    """Tables taken by ``counts`` customers of each dish.

    ``parent`` is the dish's probability in the parent restaurant, ``extra``
    the weight of a new table.  Customers come in one by one at first, then in
    groups of a quarter of those seated.
    """
    tables = np.minimum(counts, 1).astype(float)
    active, seated = np.flatnonzero(counts > 1), 1
    while len(active):
        group = np.minimum(max(1, seated // 4), counts[active] - seated)
        new = extra[active] * parent[active]
        tables[active] += rng.binomial(group, new / (new + seated - d * tables[active]))
        tables[active] = np.minimum(tables[active], counts[active])
        seated += max(1, seated // 4)
        active = active[counts[active] > seated]
    return tables


class Vocabulary:
    """The most frequent words, numbered from 1, most frequent first; other words have hashes for numbers."""

    def __init__(self, words: list[bytes], counts: list[int]):
        self.places = {word: i for i, word in enumerate(words, 1)}
        self.counts = np.array([0, *counts])

    def read(self, text: str) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Tokens of a text with its end, their numbers, and those of the words before them; 0 is before the first."""
        tokens = [*ascii_lower_words(text), END]
        places = self.places
        ids = np.array([places.get(token) or RARE | xxhash.xxh64_intdigest(token) >> 2 for token in tokens], np.int64)
        return tokens, ids, np.append(0, ids[:-1])


@dataclass
class Parent:
    """The shared parent of one sweep.

    ``chance`` is the probability of each frequent word, at 0 that of any one
    other word; ``hot_tables`` and ``hot_customers`` belong to the hot contexts.
    """

    chance: np.ndarray
    hot_tables: np.ndarray
    hot_customers: np.ndarray
    d: float

    def fallback(self, tables: np.ndarray, customers: np.ndarray) -> np.ndarray:
        """The share of a restaurant's probability that its parent hands out."""
        return (STRENGTH + self.d * tables) / (STRENGTH + customers)


def pack(*columns: np.ndarray) -> bytes:
    """Integer columns of one length, compressed with equal bytes side by side."""
    table = np.ascontiguousarray(np.stack(columns).astype("<i8"))
    return zstandard.ZstdCompressor(level=1).compress(table.view(np.uint8).reshape(-1, 8).T.tobytes())


def unpack(packed: bytes, n_columns: int) -> np.ndarray:
    flat = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)
    return np.ascontiguousarray(flat.reshape(8, -1).T).view("<i8").reshape(n_columns, -1)


def both_hot(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return (context <= HOT) & (word <= HOT)


def seat_groups(texts: DataFrame, vocabulary: Vocabulary, groups: int) -> DataFrame:
    """The restaurants, a group in each row, of ``texts (text_key, text, in_training)``.

    ``pairs`` packs context, word and count in training, sorted; ``uses`` packs
    the key of a text and the place in ``pairs`` of every pair in it that is not
    of two hot words.  ``once`` and ``twice`` say how many pairs have such counts.
    """
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                some = batch.iloc[start : start + TEXTS_AT_ONCE]
                read = [shared.value.read(text)[1:] for text in some["text"]]
                lengths = [len(ids) for ids, _ in read]
                word, context = (np.concatenate(column) for column in zip(*read))
                key = np.repeat(some["text_key"].to_numpy(np.int64), lengths)
                n = np.repeat(some["in_training"].to_numpy(np.int64), lengths)
                hot = both_hot(context, word)
                codes, seen = np.unique((context * (HOT + 1) + word)[hot & (n > 0)], return_counts=True)
                added = np.divmod(codes, HOT + 1)
                context, word = np.append(context[~hot], added[0]), np.append(word[~hot], added[1])
                key, n = np.append(key[~hot], np.zeros(len(codes), np.int64)), np.append(n[~hot], seen)
                mixed = (context * 31 + np.where(context <= HOT, word, 0)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                group = ((mixed >> np.uint64(32)) % np.uint64(groups)).astype(np.int32)
                order = np.argsort(group, kind="stable")
                table = np.stack([context, word, key, n])[:, order]
                found, first = np.unique(group[order], return_index=True)
                yield pd.DataFrame({"part": found, "entries": [pack(*piece) for piece in np.split(table, first[1:], axis=1)] if len(found) else []})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = [unpack(entries, 4) for batch in batches for entries in batch["entries"]]
        if pieces:
            context, word, key, n = np.concatenate(pieces, axis=1)
            del pieces
            contexts, context_ids = pd.factorize(context, sort=True)
            words, word_ids = pd.factorize(word, sort=True)
            used = ~both_hot(context, word)
            place, codes = pd.factorize(contexts * len(word_ids) + words, sort=True)
            counts = np.bincount(place, n).astype(np.int64)
            pairs = pack(context_ids[codes // len(word_ids)], word_ids[codes % len(word_ids)], counts)
            yield pd.DataFrame({"pairs": [pairs], "uses": [pack(key[used], place[used])], "once": [(counts == 1).sum()], "twice": [(counts == 2).sum()]})

    dealt = texts.mapInPandas(deal, "part int, entries binary").repartitionById(groups, F.col("part"))
    return dealt.mapInPandas(merge, "pairs binary, uses binary, once bigint, twice bigint")


class Group:
    """A group of restaurants, seated below a given parent."""

    def __init__(self, packed: bytes):
        self.context, self.word, self.counts = unpack(packed, 3)
        self.ids, self.restaurant = np.unique(self.context, return_inverse=True)
        self.dish = np.where(self.word < RARE, self.word, 0)
        self.hot = self.ids <= HOT

    def inside(self, of_hot: np.ndarray, taken: np.ndarray) -> np.ndarray:
        """Sum of ``taken`` in each restaurant, for hot contexts over all groups."""
        total = np.bincount(self.restaurant, taken)
        total[self.hot] = of_hot[self.ids[self.hot]]
        return total

    def sit(self, parent: Parent, sweep: int) -> np.ndarray:
        """Tables of each pair; the same sweep and parent give the same ones."""
        rng = np.random.default_rng([sweep, len(self.counts), int(self.counts.sum())])
        taken = np.minimum(self.counts, 1)
        for _ in range(2):  # the weight of a new table depends on the tables taken
            extra = STRENGTH + parent.d * self.inside(parent.hot_tables, taken)
            taken = seat(self.counts, parent.chance[self.dish], extra[self.restaurant], parent.d, rng)
        return taken

    def chances(self, taken: np.ndarray, parent: Parent) -> np.ndarray:
        """Probability of each pair's word after its context, below the parent drawn from these tables."""
        customers = self.inside(parent.hot_customers, self.counts)
        spare = parent.fallback(self.inside(parent.hot_tables, taken), customers)
        return (self.counts - parent.d * taken) / (STRENGTH + customers)[self.restaurant] + spare[self.restaurant] * parent.chance[self.dish]


def sample_parents(groups: DataFrame, n_words: int, others: int, hot_customers: np.ndarray) -> list[tuple[int, Parent, Parent]]:
    """The Gibbs sweeps after the burn-in: number, parent that the groups sat below, and parent drawn from their tables.

    ``n_words`` frequent words have probabilities of their own, ``others`` share one.
    """
    context = groups.sparkSession.sparkContext
    once, twice = groups.agg(F.coalesce(F.sum("once"), F.lit(0)), F.coalesce(F.sum("twice"), F.lit(0))).first()
    even = np.append(others, np.ones(n_words)) / (others + n_words)
    share = np.append(others, np.ones(n_words))
    parent = Parent(even / share, np.minimum(hot_customers, 1.0), hot_customers, discount(once, twice))
    rng, root_tables, kept = np.random.default_rng(3), 1.0, []
    for sweep in range(SWEEPS):
        shared = context.broadcast(parent)

        def tables(batches: Iterator[pd.DataFrame], shared=shared, sweep=sweep) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for packed in batch["pairs"]:
                    group = Group(packed)
                    taken = group.sit(shared.value, sweep)
                    for kind, ids, sums in ("dish", group.dish, taken), ("context", group.context, np.where(group.context <= HOT, taken, 0)):
                        ids, place = np.unique(ids[sums > 0], return_inverse=True)
                        yield pd.DataFrame({"kind": kind, "id": ids, "n": np.bincount(place, sums[sums > 0], len(ids))})

        sums = groups.select("pairs").mapInPandas(tables, "kind string, id bigint, n double").groupBy("kind", "id").agg(F.sum("n").alias("n")).toArrow().to_pandas()
        below, hot_tables = np.zeros(n_words + 1, np.int64), np.zeros(HOT + 1)
        for kind, into in ("dish", below), ("context", hot_tables):
            chosen = sums[sums["kind"] == kind]
            into[chosen["id"].to_numpy()] = chosen["n"].to_numpy()
        d, before = parent.d, parent
        own = seat(below, even, np.full(n_words + 1, STRENGTH + d * root_tables), d, rng)
        root_tables = own.sum()
        root = (below - d * own + (STRENGTH + d * root_tables) * even) / (STRENGTH + below.sum())
        parent = Parent(root / share, hot_tables, hot_customers, d)
        if sweep >= BURN_IN:
            kept.append((sweep, before, parent))
    return kept


def pair_scores(groups: DataFrame, sweeps: list[tuple[int, Parent, Parent]], parts: int) -> DataFrame:
    """``(hot, key, score, uses)``: sums of log10 probabilities by text, and those of pairs of hot words by code.

    The sums of one group travel packed, as a text has pairs in many groups.
    """
    shared = groups.sparkSession.sparkContext.broadcast(sweeps)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for packed, uses in zip(batch["pairs"], batch["uses"]):
                group = Group(packed)
                chance = np.log10(np.mean([group.chances(group.sit(before, sweep), parent) for sweep, before, parent in shared.value], axis=0))
                hot = both_hot(group.context, group.word)
                codes = (group.context * (HOT + 1) + group.word)[hot]
                yield pd.DataFrame({"part": 0, "hot": True, "sums": [pack(codes, chance[hot].view(np.int64), np.ones_like(codes))]})
                key, place = unpack(uses, 2)
                text, keys = pd.factorize(key)
                table = np.stack([keys, np.bincount(text, chance[place], len(keys)).view(np.int64), np.bincount(text, minlength=len(keys))])
                part = keys % parts
                order = np.argsort(part, kind="stable")
                found, first = np.unique(part[order], return_index=True)
                if len(found):
                    yield pd.DataFrame({"part": found, "hot": False, "sums": [pack(*piece) for piece in np.split(table[:, order], first[1:], axis=1)]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = {True: [], False: []}
        for batch in batches:
            for hot, sums in zip(batch["hot"], batch["sums"]):
                pieces[hot].append(unpack(sums, 3))
        for hot, tables in pieces.items():
            if tables:
                key, score, uses = np.concatenate(tables, axis=1)
                text, keys = pd.factorize(key)
                yield pd.DataFrame({"hot": hot, "key": keys, "score": np.bincount(text, score.view(np.float64), len(keys)), "uses": np.bincount(text, uses, len(keys)).astype(np.int64)})

    found = groups.select("pairs", "uses").mapInPandas(score, "part int, hot boolean, sums binary").repartitionById(parts, F.col("part"))
    return found.mapInPandas(add, "hot boolean, key bigint, score double, uses bigint")


def hot_chances(scores: DataFrame, parents: list[Parent]) -> np.ndarray:
    """Log10 probabilities ``(context, word)`` of hot words after hot words, seen in training or not."""
    table = np.zeros((HOT + 1, HOT + 1))
    for parent in parents:
        chance = parent.chance[: HOT + 1]
        table[:, : len(chance)] += parent.fallback(parent.hot_tables, parent.hot_customers)[:, None] * chance / len(parents)
    table = np.log10(np.maximum(table, 1e-300))
    seen = scores.filter("hot").select("key", "score").toArrow().to_pandas()  # at most as many as the table has cells
    table.reshape(-1)[seen["key"].to_numpy()] = seen["score"].to_numpy()
    return table


def score_texts(docs: DataFrame, in_training: str) -> DataFrame:
    """Log10 probabilities of every row of ``docs (doc_id, text, ...)`` by a model of some of them.

    ``in_training`` names a boolean column of ``docs``.  ``score`` is the
    model's, ``base_score`` that of add-one counts of single words; both treat
    all words unseen in training as one.  ``n_tokens`` counts words and the
    text's end, ``n_known`` those seen in training, ``train_tokens`` all in
    training.  Null text counts as empty, repeated rows are each scored, and an
    empty table gives no rows.  Without training texts every score is 0.
    """
    context = docs.sparkSession.sparkContext
    chosen = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_key().alias("text_key"), text_or_empty(), F.coalesce(in_training, F.lit(False)).alias("in_training"))
    words = stored(count_words(chosen.filter("in_training").select("text")), "word-counts")
    frequent = words.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow().to_pandas()
    vocabulary = Vocabulary([bytes(word) for word in frequent["word"]], frequent["n"].tolist())
    total = lambda column: F.coalesce(F.sum(column), F.lit(0))
    kinds, tokens, texts = words.agg(F.count("*"), total("n"), total(F.when(F.col("word") == F.lit(END), F.col("n")))).first()
    scale = float(tokens + kinds + 1)

    hot_customers = np.zeros(HOT + 1)
    hot_customers[: len(vocabulary.counts)] = vocabulary.counts[: HOT + 1]
    hot_customers[vocabulary.places.get(END, 0)] = 0  # nothing follows an end
    hot_customers[0] = texts
    all_tokens = tokens * chosen.count() // max(texts, 1)  # as if the other texts were as long
    parts = 1 + all_tokens // GROUP_TOKENS
    groups = stored(seat_groups(chosen.drop("doc_id"), vocabulary, parts), "restaurants")
    sweeps = sample_parents(groups, len(frequent), kinds - len(frequent) + 1, hot_customers)
    scores = stored(pair_scores(groups, sweeps, parts), "pair-scores")
    base = np.log10((vocabulary.counts + 1) / scale)
    shared = context.broadcast((vocabulary, hot_chances(scores, [parent for _, _, parent in sweeps]), base))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, chances, base = shared.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            made = []
            for doc_id, missing, key, text in zip(batch["doc_id"], batch["doc_id"].isna(), batch["text_key"], batch["text"]):
                tokens, ids, before = known.read(text)
                hot = both_hot(before, ids)
                rare = [tokens[i] for i in np.flatnonzero(ids >= RARE).tolist()]
                own = float(chances[before[hot], ids[hot]].sum())
                made.append((row, None if missing else int(doc_id), key, len(tokens), int((~hot).sum()), own, float(base[ids[ids < RARE]].sum()), rare))
                row += 1
            frame = pd.DataFrame(made, columns=["row", "doc_id", "text_key", "n_tokens", "n_pairs", "own", "base", "rare"])
            yield frame.astype({"doc_id": "Int64"})

    schema = "row bigint, doc_id bigint, text_key bigint, n_tokens bigint, n_pairs bigint, own double, base double, rare array<binary>"
    scored = stored(chosen.drop("in_training").mapInPandas(score, schema), "scored-texts")
    # The words outside the frequent ones get their counts here.
    counted = scored.select("row", F.explode("rare").alias("word")).join(words, "word", "left")
    rare = counted.groupBy("row").agg(
        F.sum(F.log10((F.coalesce("n", F.lit(0)) + 1) / F.lit(scale))).alias("rare_base"),
        F.count_if(F.col("n").isNull()).alias("unknown"),
    )
    # Copies of a text have their pairs summed under one key.
    pairs = scores.filter("NOT hot").select(F.col("key").alias("text_key"), (F.col("score") / F.col("uses")).alias("mean"))
    joined = scored.drop("rare").join(rare, "row", "left").join(pairs, "text_key", "left")
    return joined.select(
        "doc_id",
        "n_tokens",
        (F.col("n_tokens") - F.coalesce("unknown", F.lit(0))).alias("n_known"),
        F.lit(int(tokens)).cast("bigint").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0))).alias("base_score"),
        (F.col("own") + F.col("n_pairs") * F.coalesce("mean", F.lit(0))).alias("score"),
    )
