"""Keeps documents that read like the rest of their language.

A word n-gram model with modified Kneser-Ney smoothing learns all documents.
Every frequent word, one that holds at least one in ``FREQUENT`` of all words,
is one unit of the model.  All other words are spelled out, byte by byte, so
each has a probability of its own however rare it is, and the model still has
the same bound for any corpus.  Spark counts the n-grams, and the model keeps
their codes in a sorted array.  A document is rejected if the order or the
spelling of its words lies outside the band of its language: far above it is
noise, far below it is repetitive filler.  The bands follow from the quartiles
over the language's distinct texts, so copies don't narrow them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsift.llm.tables import stored, text_key, text_or_empty

FREQUENT = 4096
START = 512  # stands before the first word; below it are the bytes of spelled words, their last ones from 256
TEXTS_AT_ONCE = 1000
BAND = 3.0
LEAST_REACH = 0.05  # of the band beyond the quartiles, in powers of ten
MIN_WORDS = 50
MAX_REPEATED = 50
WHITE_SPACE = b" \t\n\v\f\r"
MARKS = b"#*$%&|<>"


class WordPairs:
    """Interpolated modified Kneser-Ney probabilities of a word after the one before it.

    ``words`` are the frequent ones, each a unit; any other word is a unit for
    each of its bytes.  A unit's context is the unit before it, or the two bytes
    before it within a word.  A code is the context times the number of units
    plus the unit, and ``counts`` says how often each occurs.
    """

    def __init__(self, words: list[bytes], codes: np.ndarray, counts: np.ndarray):
        self.unit = {word: i for i, word in enumerate(words, START + 1)}
        self.units = START + 1 + len(words)
        contexts = self.units + (1 << 16)
        order = np.argsort(codes)
        self.codes, counts = codes[order], counts[order]
        context, unit = np.divmod(self.codes, self.units)
        # Single units count the different contexts before them.
        before = np.bincount(unit, minlength=self.units)
        taken = _discounts(before)
        self.alone = (before - taken + taken.sum() / self.units) / before.sum() if len(codes) else np.full(self.units, 1 / self.units)
        taken = _discounts(counts)
        totals = np.maximum(np.bincount(context, counts, contexts), 1)
        self.spare = np.where(np.bincount(context, minlength=contexts) > 0, np.bincount(context, taken, contexts) / totals, 1.0)
        self.seen = (counts - taken) / totals[context]
        within = (context < 256) | (context >= self.units)
        spelled = counts[~within & (unit < START)].sum()
        # What the bytes after the first add to a spelled word on average, in powers of ten.
        self.rest = float(-np.log10(self.probability(self.codes[within])) @ counts[within] / max(1, spelled))

    def encode(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The codes of the words of all texts in turn, spelled words beyond their first byte only once.

        Returns each word's place among the different words and the code of its
        first unit, then the codes within spelled words and the places of these.
        """
        places: dict[bytes, int] = {}
        at = np.array([places.setdefault(word, len(places)) for words in texts for word in words], np.int64)
        first = np.array([self.unit.get(word, 0) for word in places], np.int64)
        last = first.copy()
        spelled = np.flatnonzero(first == 0)
        rare = [word for word in places if word not in self.unit]
        sizes = np.array([len(word) for word in rare], np.int64)
        letters = np.frombuffer(b"".join(rare), np.uint8).astype(np.int64)
        ends = np.cumsum(sizes)
        units = letters.copy()
        units[ends - 1] += 256
        first[spelled], last[spelled] = units[ends - sizes], units[ends - 1]
        nth = np.arange(len(letters)) - np.repeat(ends - sizes, sizes)
        context = np.roll(letters, 1) + np.where(nth > 1, self.units + 256 * np.roll(letters, 2), 0)
        within = nth > 0
        before = np.roll(last[at], 1)
        lengths = np.array([len(words) for words in texts if words], np.int64)
        before[np.cumsum(lengths) - lengths] = START
        return at, before * self.units + first[at], (context * self.units + units)[within], np.repeat(spelled, sizes)[within]

    def count(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """The different codes in the texts and how often each occurs."""
        at, between, within, places = self.encode(texts)
        codes, inverse = np.unique(np.concatenate([between, within]), return_inverse=True)
        times = np.concatenate([np.ones(len(between)), np.bincount(at)[places] if len(at) else []])
        return codes, np.bincount(inverse, times, len(codes)).astype(np.int64)

    def probability(self, codes: np.ndarray) -> np.ndarray:
        context, unit = np.divmod(codes, self.units)
        chance = self.spare[context] * self.alone[unit]
        if len(self.codes):
            place = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
            chance = chance + np.where(self.codes[place] == codes, self.seen[place], 0)
        return chance

    def surprise(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """How unexpected the order and the spelling of each text's words are.

        The first is the perplexity per word, where the bytes of a spelled word
        after its first count as those of an average one; without words it is
        that of an even guess.  The second is the geometric mean over spelled
        words of one plus what these bytes really add, so that a single key or
        number can't decide it; without spelled words it is NaN.
        """
        at, between, within, places = self.encode(texts)
        added = np.bincount(places, -np.log10(self.probability(within)), at.max(initial=-1) + 1)
        sizes = np.array([len(words) for words in texts], np.int64)
        text = np.repeat(np.arange(len(texts)), sizes)
        spelled = between % self.units < START
        order = np.bincount(text, self.rest * spelled - np.log10(self.probability(between)), len(texts)) / np.maximum(sizes, 1)
        n = np.bincount(text[spelled], minlength=len(texts))
        spelling = np.bincount(text[spelled], np.log10(1 + added[at[spelled]]), len(texts)) / np.maximum(n, 1)
        return np.where(sizes > 0, 10**order, self.units), np.where(n > 0, 10**spelling, np.nan)


def _discounts(counts: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney smoothing takes from each count."""
    n = [max(1, int((counts == k).sum())) for k in range(1, 5)]
    share = n[0] / (n[0] + 2 * n[1])
    by_count = np.array([0.0] + [max(0.05, k - (k + 1) * share * n[k] / n[k - 1]) for k in (1, 2, 3)])
    return np.minimum(by_count[np.minimum(counts, 3)], counts)


def _text_groups(batches: Iterator[pd.DataFrame]) -> Iterator[list[list[bytes]]]:
    """The words of some texts at a time."""
    for batch in batches:
        for start in range(0, len(batch), TEXTS_AT_ONCE):
            yield [text.encode("utf-8", "replace").split() for text in batch["text"].iloc[start : start + TEXTS_AT_ONCE]]


def fit(docs: DataFrame) -> WordPairs:
    """The model of all documents."""

    def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for texts in _text_groups(batches):
            counts = Counter(word for words in texts for word in words)
            yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})

    texts = docs.select(text_or_empty())
    words = stored(texts.mapInPandas(count_words, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n")), "words")
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent = sorted(bytes(r["word"]) for r in words.filter(F.col("n") * FREQUENT >= total).collect())
    empty = WordPairs(frequent, np.empty(0, np.int64), np.empty(0, np.int64))
    shared = docs.sparkSession.sparkContext.broadcast(empty)

    def count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for texts in _text_groups(batches):
            codes, n = shared.value.count(texts)
            yield pd.DataFrame({"code": codes, "n": n})

    pairs = texts.mapInPandas(count_pairs, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n")).toPandas()
    return WordPairs(frequent, pairs["code"].to_numpy(np.int64), pairs["n"].to_numpy(np.int64))


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a run of three words found twice or more in the text."""
    runs = list(zip(words, words[1:], words[2:]))
    if len(set(runs)) == len(runs):
        return 0
    counts = Counter(runs)
    twice = np.array([counts[run] > 1 for run in runs])
    covered = np.zeros(len(words), dtype=bool)
    for shift in range(3):
        covered[shift : shift + len(runs)] |= twice
    return int(covered.sum())


def measure(text: str) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbol characters, repeated lines and repeated words of a text."""
    data = text.encode("utf-8", "replace")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip(WHITE_SPACE)]
    white = len(data) - len(data.translate(None, WHITE_SPACE))
    marks = len(data) - len(data.translate(None, MARKS))
    return len(words), len(text) - white, marks, len(lines) - len(set(lines)), repeated_words(words)


def judge_documents(docs: DataFrame, band: float = BAND) -> DataFrame:
    """Measures and verdict of every row of ``docs (doc_id, text, lang, ...)``.

    ``base_failed`` marks texts under ``MIN_WORDS`` words or with over
    ``MAX_REPEATED`` percent repeated words.  The others are kept if the
    logarithms of their ``perplexity`` and ``spelling`` are within ``band``
    interquartile ranges of the quartiles of their language, ``lower`` and
    ``upper``, ``spelling_lower`` and ``spelling_upper``; a missing language
    counts as one of its own.  Texts of frequent words alone have no
    ``spelling``.  Null text counts as empty, repeated rows are each judged,
    and an empty table gives no rows.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(docs))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = pd.DataFrame([measure(text) for text in batch["text"]], columns=names)
            surprise = [np.stack(model.value.surprise(texts), axis=1) for texts in _text_groups([batch])]
            made[["perplexity", "spelling"]] = np.concatenate(surprise)
            yield pd.concat([batch[["doc_id", "lang", "text_key"]].reset_index(drop=True), made], axis=1)

    schema = "doc_id bigint, lang string, text_key bigint, " + ", ".join(f"{name} bigint" for name in names) + ", perplexity double, spelling double"
    chosen = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"), text_key().alias("text_key"), text_or_empty())
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    measured = stored(chosen.mapInPandas(run, schema).withColumn("base_failed", failed), "measures")
    edges = {"perplexity": ("lower", "upper"), "spelling": ("spelling_lower", "spelling_upper")}
    texts = measured.filter(~F.col("base_failed")).select("lang", "text_key", *(F.log10(name).alias(name) for name in edges)).distinct()
    bands = texts.groupBy("lang").agg(*(F.percentile_approx(name, F.array(F.lit(0.25), F.lit(0.75)), 10_000).alias(name) for name in edges))
    limits = []
    for name, (lower, upper) in edges.items():
        low, high = F.col(name)[0], F.col(name)[1]
        reach = F.greatest(band * (high - low), F.lit(LEAST_REACH))
        limits += [(low - reach).alias(lower), (high + reach).alias(upper)]
    bands = stored(bands.select("lang", *limits), "bands")  # its size is known then, and a small table is broadcast
    order, spelling = (F.log10(name).between(F.col(lower), F.col(upper)) for name, (lower, upper) in edges.items())
    kept = ~F.col("base_failed") & F.coalesce(order, F.lit(False)) & F.coalesce(spelling, F.lit(True))
    shown = [F.pow(F.lit(10.0), edge).alias(edge) for pair in edges.values() for edge in pair]
    return measured.join(bands, "lang", "left").select("doc_id", *names, "base_failed", kept.alias("kept"), "perplexity", *shown[:2], "spelling", *shown[2:])
