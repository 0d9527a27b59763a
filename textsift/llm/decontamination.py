"""Finds benchmark passages in documents, reworded ones included.

Latent semantic retrieval proposes, word order decides:

1. Passages of the whole corpus are seen as TF-IDF vectors over the
   benchmark's words.  A randomised singular value decomposition finds the
   directions in which they vary most; its sketch and the document
   frequencies are sums over all passages, which Spark adds up in one pass.
2. Every stretch of a document that could hold an item is compared with the
   item by cosine in that latent space, at steps of ``BLOCK`` words, and
   at ``SHORTER_STEPS`` for items of up to so many words.  The stretch is longer
   than the item, so the least cosine falls with the item's part of it.
   Word-for-word copies are found by hashes of word sequences besides, however
   common their words and whatever stands around them.
3. A candidate counts as a leak if the longest common subsequence of words
   covers ``MIN_SHARED`` of the item and at least ``MIN_ANSWER`` of its
   answer.  The answer is what follows the item's last question mark, or its
   last ``ANSWER_WORDS`` words.  A document that merely quotes a phrase of an
   item fails one of the two.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import compress, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsift.llm.tables import stored, text_key, text_or_empty

BLOCK = 8
SHORTER_STEPS = {12: 2, 24: 4}
PASSAGE_WORDS = 32
RANK = 64
COMMON = 0.03
MIN_COSINE = 0.65
MIN_SHARED = 0.7
MIN_ANSWER = 0.5
ANSWER_WORDS = 8
ITEMS_AT_ONCE = 5_000
PUNCTUATION = string.punctuation.encode()
CHUNK = 1 << 15
LONGEST_HEAD = 32
MIXER = np.uint64(0x9E3779B97F4A7C15)
TEXTS_AT_ONCE = 50


def plain_words(text: str) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return text.encode("utf-8", "replace").lower().translate(None, PUNCTUATION).split()


def _ids(words: list[bytes], vocabulary: dict[bytes, int]) -> np.ndarray:
    """Places of the words in the vocabulary, 0 for all others."""
    known = np.fromiter(map(vocabulary.__contains__, words), bool, len(words))
    ids = np.zeros(len(words), np.int32)
    ids[known] = np.fromiter(map(vocabulary.__getitem__, compress(words, known.tolist())), np.int32)
    return ids


def _padded_ids(texts: list[list[bytes]], vocabulary: dict[bytes, int], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all texts' words in one row, each text filled up to a multiple of ``size``, and its parts."""
    parts = np.array([-(-len(words) // size) for words in texts])
    line: list[bytes] = []
    for words, n in zip(texts, parts.tolist()):
        line += words
        line += [b""] * (n * size - len(words))
    return _ids(line, vocabulary), parts


def rarity(frequency: np.ndarray, total: float) -> np.ndarray:
    """Inverse document frequency; 0 at place 0, which stands for all unknown words."""
    weight = np.log((1 + total) / (1 + frequency)) + 0.01
    weight[0] = 0
    return weight


def item_words(items: list[list[bytes]]) -> tuple[dict[bytes, int], np.ndarray]:
    """Places, from 1, of the words that at most ``COMMON`` of the different items have, and vectors of the others.

    The others hardly tell items apart.  They follow in the dictionary after
    the telling words, and get short random vectors instead of latent ones.
    """
    different = {tuple(words) for words in items}
    found = Counter(word for words in different for word in set(words))
    limit = max(2, COMMON * len(different))
    common = sorted(word for word, n in found.items() if n > limit)
    places = {word: i for i, word in enumerate([*sorted(found.keys() - set(common)), *common], 1)}
    weight = np.log((1 + len(different)) / (1 + np.array([found[word] for word in common]))) + 0.01
    vectors = np.random.default_rng(7).standard_normal((len(common), RANK))
    return places, (weight[:, None] * vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


class Sketch:
    """Sums over passages from which the latent space and the document frequencies follow.

    Place 0 sums over all passages, each other place over those with its word.
    """

    def __init__(self, test: np.ndarray):
        self.test = test
        self.total = np.zeros(test.shape)
        self.frequency = np.zeros(len(test), np.int64)

    def add(self, ids: np.ndarray) -> None:
        """Adds passages, ``ids`` being the places of their words, ``PASSAGE_WORDS`` each."""
        for part in range(0, len(ids), CHUNK):
            here = ids[part : part + CHUNK]
            self.frequency[0] += len(here) // PASSAGE_WORDS
            known = np.flatnonzero(here)
            if not len(known):
                continue
            word, passage = here[known], known // PASSAGE_WORDS
            first = np.flatnonzero(np.append(True, passage[1:] != passage[:-1]))
            latent = np.add.reduceat(self.test[word], first, axis=0)
            self.total[0] += latent.sum(axis=0)
            passage = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(word))))
            word, passage = np.divmod(np.unique(word.astype(np.int64) * len(here) + passage), len(here))
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            self.total[word[first]] += np.add.reduceat(latent[passage], first, axis=0)
            np.add.at(self.frequency, word, 1)


def word_vectors(total: np.ndarray, frequency: np.ndarray) -> np.ndarray:
    """Latent vectors of the words, the longer the rarer the word.

    What a word's passages share with all passages is taken off first.
    """
    weight = rarity(frequency.astype(float), float(frequency[0]))
    total = total - frequency[:, None] * total[0] / max(frequency[0], 1)
    noise = np.random.default_rng(6).standard_normal(total.shape)
    basis, _ = np.linalg.qr(weight[:, None] * (total + 1e-6 * noise))
    basis = np.pad(basis, ((0, 0), (0, total.shape[1] - basis.shape[1])))  # fewer words than directions
    return (weight[:, None] * basis / (np.linalg.norm(basis, axis=1, keepdims=True) + 1e-12)).astype(np.float32)


def test_matrix(items: list[list[bytes]], vocabulary: dict[bytes, int], rank: int = RANK) -> np.ndarray:
    """Random directions of the words, longer for words that few items have."""
    found = np.bincount([vocabulary[word] for words in items for word in set(words) if word in vocabulary], minlength=len(vocabulary) + 1)
    weight = rarity(found.astype(float), len(items)) ** 2
    return (weight[:, None] * np.random.default_rng(5).standard_normal((len(weight), rank))).astype(np.float32)


def latent_space(docs: DataFrame, items: list[list[bytes]], vocabulary: dict[bytes, int], rank: int = RANK) -> np.ndarray:
    """Latent word vectors from the TF-IDF passages of all documents.

    With counts ``N`` and inverse document frequencies ``D``, the passages are
    ``N D``.  The product ``D N' N R`` with a random test matrix ``R`` spans
    the directions in which they vary most, and ``N' N R`` is a plain sum over
    passages.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, test_matrix(items, vocabulary, rank)))
    columns = [f"s{i}" for i in range(rank)]

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places, test = shared.value
        sketch = Sketch(test)
        for batch in batches:
            for begin in range(0, len(batch), TEXTS_AT_ONCE):
                texts = [plain_words(text) for text in batch["text"].iloc[begin : begin + TEXTS_AT_ONCE]]
                sketch.add(_padded_ids(texts, places, PASSAGE_WORDS)[0])
        made = pd.DataFrame(sketch.total, columns=columns)
        made.insert(0, "df", sketch.frequency)
        made.insert(0, "word", np.arange(len(test)))
        yield made[sketch.frequency > 0]

    found = (
        docs.select(text_or_empty())
        .mapInPandas(sums, "word int, df bigint, " + ", ".join(f"{column} double" for column in columns))
        .groupBy("word")
        .agg(F.sum("df").alias("df"), *[F.sum(column).alias(column) for column in columns])
        .toArrow()  # one row per word of the benchmark
        .to_pandas()
    )
    total, frequency = np.zeros((len(vocabulary) + 1, rank)), np.zeros(len(vocabulary) + 1, np.int64)
    total[found["word"]] = found[columns]
    frequency[found["word"]] = found["df"]
    return word_vectors(total, frequency)


def shared_words(item: list[bytes], words: list[bytes], least: float = 0) -> int:
    """Bit mask of the item's words on a longest common subsequence with ``words``.

    It is 0 if the subsequence has fewer than ``least`` words.
    """
    masks: dict[bytes, int] = {}
    for i, word in enumerate(item):
        masks[word] = masks.get(word, 0) | 1 << i
    every = (1 << len(item)) - 1
    # Words that the item lacks change nothing.
    words = [word for word in words if word in masks]
    if len(words) < least:
        return 0
    row, rows = every, [every]
    for word in words:
        match = row & masks[word]
        row = (row + match | row - match) & every
        rows.append(row)
    if len(item) - row.bit_count() < least:
        return 0
    # A zero bit of a row marks where the subsequence grows; walk back over them.
    chosen, i = 0, len(item)
    for j in range(len(words), 0, -1):
        while i and rows[j] >> (i - 1) & 1:
            i -= 1
        if not i:
            break
        if rows[j - 1] >> (i - 1) & 1 and item[i - 1] == words[j - 1]:
            i -= 1
            chosen |= 1 << i
    return chosen


def stretches(length: int) -> tuple[int, int]:
    """Step and length of the stretches that an item of so many words is compared with.

    One of them holds the item wherever it starts.
    """
    step = next((step for most, step in SHORTER_STEPS.items() if length <= most), BLOCK)
    return step, step * (-(-(length - 1) // step) + 1)


def sequence_hashes(ids: np.ndarray, codes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """``(n, hashes)`` of the ``n`` words from each place on, for ``n`` of 1, 2, 4, ... up to ``LONGEST_HEAD``."""
    n, hashes = 1, codes[ids]
    while True:
        yield n, hashes
        if n == LONGEST_HEAD or len(hashes) <= n:
            return
        hashes = (hashes[:-n] ^ (hashes[:-n] >> np.uint64(29))) * MIXER + hashes[n:]
        n *= 2


class Items:
    """Benchmark items ready to be looked up in documents."""

    def __init__(self, rows: list[tuple[int, str]], vocabulary: dict[bytes, int], vectors: np.ndarray):
        self.vocabulary, self.vectors = vocabulary, vectors
        self.words = [plain_words(text) for _, text in rows]
        self.sets = [frozenset(words) for words in self.words]
        self.item_ids = [item_id for item_id, _ in rows]
        self.answers = []
        for (_, text), words in zip(rows, self.words):
            answer = len(plain_words(text.rpartition("?")[2])) if "?" in text else 0
            self.answers.append(answer or min(ANSWER_WORDS, len(words)))
        found = np.stack([vectors[_ids(words, vocabulary)].sum(axis=0) for words in self.words])
        self.found = found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)
        lengths = np.array([len(words) for words in self.words])
        steps, self.stretch = np.array([stretches(n) for n in lengths.tolist()]).T
        self.least = (MIN_COSINE * np.sqrt(lengths / self.stretch)).astype(np.float32)
        # By step, the items of each length of stretch, counted in steps.
        self.by_steps = {
            step: {n // step: np.flatnonzero((steps == step) & (self.stretch == n)) for n in np.unique(self.stretch[steps == step]).tolist()}
            for step in np.unique(steps).tolist()
        }
        self._index_sequences()

    def _index_sequences(self) -> None:
        """Prepares the look-up of whole items: by the hash of their first words, then by all their words."""
        self.codes = np.random.default_rng(8).integers(1, 1 << 63, len(self.vectors), dtype=np.uint64)
        self.whole: dict[tuple[bytes, ...], list[int]] = {}
        self.heads: dict[int, dict[int, set[int]]] = {}
        for item, words in enumerate(self.words):
            self.whole.setdefault(tuple(words), []).append(item)
        for words in self.whole:
            n, hashes = list(sequence_hashes(_ids(list(words[:LONGEST_HEAD]), self.vocabulary), self.codes))[-1]
            self.heads.setdefault(n, {}).setdefault(int(hashes[0]), set()).add(len(words))
        self.marked = {n: np.zeros(1 << 16, bool) for n in self.heads}
        for n, heads in self.heads.items():
            self.marked[n][np.array(list(heads), np.uint64) >> np.uint64(48)] = True

    def copies(self, texts: list[list[bytes]], ids: np.ndarray, begins: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """``(text, first word, item, 1.0)`` wherever a text has an item word for word."""
        for n, hashes in sequence_hashes(ids, self.codes):
            if n not in self.heads:
                continue
            at = np.flatnonzero(self.marked[n][hashes >> np.uint64(48)])
            text = np.searchsorted(begins, at, "right") - 1
            for i, start, head in zip(text.tolist(), (at - begins[text]).tolist(), hashes[at].tolist()):
                for length in self.heads[n].get(head, ()):
                    for item in self.whole.get(tuple(texts[i][start : start + length]), ()):
                        yield i, start, item, 1.0

    def candidates(self, texts: list[list[bytes]]) -> Iterator[tuple[int, int, int, float]]:
        """``(text, first word, item, cosine)`` wherever a stretch of a text resembles an item."""
        ids, parts = _padded_ids(texts, self.vocabulary, BLOCK)
        begins = BLOCK * (np.cumsum(parts) - parts)
        yield from self.copies(texts, ids, begins)
        for step, by_length in self.by_steps.items():
            longest = max(by_length)
            line = np.append(ids, np.zeros(step * longest, np.int32))
            for begin in range(0, len(ids), CHUNK):
                here = line[begin : min(begin + CHUNK, len(ids)) + step * (longest - 1)]
                blocks = reduce(np.add, (self.vectors[here[i::step]] for i in range(step)))
                n_starts = len(blocks) - longest + 1
                sums = np.concatenate([np.zeros((1, blocks.shape[1]), np.float32), np.cumsum(blocks, axis=0)])
                for n, items in by_length.items():
                    stretch = sums[n : n + n_starts] - sums[:n_starts]
                    size = np.sqrt(np.einsum("ij,ij->i", stretch, stretch)) + 1e-3
                    close = self.found[items] @ (stretch / size[:, None]).T
                    item, at = np.nonzero(close >= self.least[items, None])
                    first = begin + step * at
                    text = np.searchsorted(begins, first, "right") - 1
                    yield from zip(text.tolist(), (first - begins[text]).tolist(), items[item].tolist(), close[item, at].tolist())

    def leaks(self, texts: list[list[bytes]]) -> dict[tuple[int, int], tuple[float, float]]:
        """Best ``(shared, cosine)`` of each text and item that pass the word-order checks."""
        best: dict[tuple[int, int], tuple[float, float]] = {}
        for text, start, item, cosine in self.candidates(texts):
            words, answer = self.words[item], self.answers[item]
            if best.get((text, item), (0,))[0] == 1:
                continue
            stretch = texts[text][start : start + self.stretch[item]]
            if sum(map(self.sets[item].__contains__, stretch)) < MIN_SHARED * len(words):
                continue
            common = shared_words(words, stretch, MIN_SHARED * len(words))
            shared = common.bit_count() / len(words)
            if shared >= MIN_SHARED and (common >> (len(words) - answer)).bit_count() >= MIN_ANSWER * answer:
                best[text, item] = max(best.get((text, item), (0.0, 0.0)), (shared, cosine))
        return best


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, shared, cosine)`` for each document that holds a benchmark item.

    ``shared`` is the part of the item's words found in order.  Null texts
    count as empty; items without words are never found, and an empty
    benchmark gives an empty result.  Rows that repeat an id are each
    searched.  Benchmarks of more than ``ITEMS_AT_ONCE`` items are looked up
    in several passes.
    """
    spark = docs.sparkSession
    schema = "doc_id bigint, item_id bigint, shared double, cosine double"
    items = benchmark.select(F.col("item_id").cast("bigint"), text_or_empty())
    passes = -(-items.count() // ITEMS_AT_ONCE)
    turn = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(passes, 1)))
    found = []
    for number in range(passes):
        rows = [tuple(row) for row in items.filter(turn == number).collect()]
        rows = sorted((row for row in rows if plain_words(row[1])), key=str)
        if not rows:
            continue
        items_words = [plain_words(text) for _, text in rows]
        vocabulary, common = item_words(items_words)
        telling = dict(islice(vocabulary.items(), len(vocabulary) - len(common)))
        vectors = np.concatenate([latent_space(docs, items_words, telling), common])
        shared = spark.sparkContext.broadcast(Items(rows, vocabulary, vectors))

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for begin in range(0, len(batch), TEXTS_AT_ONCE):
                    part = batch.iloc[begin : begin + TEXTS_AT_ONCE]
                    leaks = shared.value.leaks([plain_words(text) for text in part["text"]])
                    ids = part["doc_id"].astype("Int64").array
                    made = [(ids[t], shared.value.item_ids[i], *values) for (t, i), values in leaks.items()]
                    made = pd.DataFrame(made, columns=["doc_id", "item_id", "shared", "cosine"])
                    yield made.astype({"doc_id": "Int64", "item_id": "Int64"})

        found.append(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty()).mapInPandas(search, schema))
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], schema)


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, all columns kept.

    Whether a row goes depends on its text alone, whatever its id.
    """
    # The hash of the text stands in for the id, which may be missing or shared.
    keyed = docs.select(text_key().alias("doc_id"), "text")
    leaked = stored(benchmark_leaks(keyed, benchmark).select(F.col("doc_id").alias("_leaked")).distinct(), "leaks")
    return docs.join(leaked, text_key() == F.col("_leaked"), "left_anti")
