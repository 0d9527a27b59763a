"""Toxicity scores from a small recurrent network that reads every part of a text.

Each word is given to the network as word and character evidence: how much
more often the word, and the most telling run of characters within it, occur
in toxic than in other training texts.  A bidirectional gated recurrent
network reads windows of ``WINDOW`` words, attention pooling weighs its
states, and a text scores as its most toxic window.  Windows overlap by half,
so no passage is judged only in parts.

Labels belong to whole texts, of which often only a word or two are toxic.
Training therefore alternates: the network picks the most toxic window of
each training text, then learns from the picked windows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsift.llm.tables import ascii_lower_words, text_or_empty

WINDOW = 16
STRIDE = WINDOW // 2
HIDDEN = 8
GRAM_LENGTH = 4
TRAINING_TEXTS = 1_500
TRAINING_CHARS = 40_000
SURE = 0.7
CACHED_WORDS = 600_000
FEATURES = 3


def grams(word: bytes) -> set[bytes]:
    """The runs of characters of a word, its beginning marked."""
    marked = b"^" + word
    return {marked[i : i + GRAM_LENGTH] for i in range(max(1, len(marked) - GRAM_LENGTH + 1))}


def log_odds(toxic: Counter, other: Counter, n_toxic: int, n_other: int, least: int = 5) -> dict[bytes, float]:
    """Smoothed log-odds of occurring in a toxic text, for items found in at least ``least`` texts."""
    shared = {}
    for item in toxic.keys() | other.keys():
        a, b = toxic[item], other[item]
        if a + b >= least:
            shared[item] = float(np.log((a + 0.5) / (n_toxic + 1)) - np.log((b + 0.5) / (n_other + 1)))
    return shared


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Network:
    """Two gated recurrent layers, one per reading direction, attention pooling and a logistic output."""

    weights: dict[str, np.ndarray]
    moments: dict[str, list[np.ndarray]] = field(default_factory=dict)
    steps: int = 0

    @staticmethod
    def fresh(seed: int = 0) -> Network:
        rng = np.random.default_rng(seed)
        shapes = {"att": (2 * HIDDEN,), "out": (2 * HIDDEN,), "bias": (1,)}
        for way in "fb":
            shapes |= {f"in_{way}": (FEATURES, 3 * HIDDEN), f"rec_{way}": (HIDDEN, 3 * HIDDEN), f"bias_{way}": (3 * HIDDEN,)}
        return Network({name: (rng.standard_normal(shape) * 0.3).astype(np.float32) for name, shape in shapes.items()})

    def _read(self, inputs: list[np.ndarray], way: str, keep: list | None) -> np.ndarray:
        """States after each word; ``inputs`` holds (windows, features) per word, in reading order."""
        w = self.weights
        state = np.zeros((len(inputs[0]), HIDDEN), np.float32)
        states = np.empty((len(inputs), *state.shape), np.float32)
        for t, x in enumerate(inputs):
            given = x @ w[f"in_{way}"] + w[f"bias_{way}"]
            past = state @ w[f"rec_{way}"]
            gates = _sigmoid(given[:, : 2 * HIDDEN] + past[:, : 2 * HIDDEN])
            stay, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(given[:, 2 * HIDDEN :] + reset * past[:, 2 * HIDDEN :])
            if keep is not None:
                keep.append((x, state, stay, reset, new, past[:, 2 * HIDDEN :]))
            state = new + stay * (state - new)
            states[t] = state
        return states

    def score(self, inputs: list[np.ndarray], keep: dict | None = None) -> np.ndarray:
        """Toxicity of windows between 0 and 1; ``inputs`` holds (windows, features) per word."""
        kept = {"f": [], "b": []} if keep is not None else {"f": None, "b": None}
        ahead = self._read(inputs, "f", kept["f"])
        back = self._read(inputs[::-1], "b", kept["b"])[::-1]
        states = np.concatenate([ahead, back], axis=2)
        focus = np.exp(np.clip(states @ self.weights["att"], -30, 30))
        focus /= focus.sum(axis=0)
        pooled = (focus[:, :, None] * states).sum(axis=0)
        scores = _sigmoid(pooled @ self.weights["out"] + self.weights["bias"])
        if keep is not None:
            keep |= {"read": kept, "states": states, "focus": focus, "pooled": pooled}
        return scores

    def learn(self, windows: np.ndarray, labels: np.ndarray, rate: float = 0.01) -> None:
        """One step of Adam on the mean log loss."""
        seen: dict = {}
        error = ((self.score(list(windows.transpose(1, 0, 2)), seen) - labels) / len(labels)).astype(np.float32)
        states, focus, pooled = seen["states"], seen["focus"], seen["pooled"]
        slopes = {"bias": error.sum(keepdims=True), "out": error @ pooled}
        to_pooled = error[:, None] * self.weights["out"]
        to_focus = focus * ((states - pooled) * to_pooled).sum(axis=2)
        slopes["att"] = np.einsum("tb,tbh->h", to_focus, states)
        to_states = focus[:, :, None] * to_pooled + to_focus[:, :, None] * self.weights["att"]
        for way, slope in (("f", to_states[:, :, :HIDDEN]), ("b", to_states[::-1, :, HIDDEN:])):
            recurrent = self.weights[f"rec_{way}"]
            slopes |= {f"{name}_{way}": np.zeros_like(self.weights[f"{name}_{way}"]) for name in ("in", "rec", "bias")}
            later = np.zeros_like(slope[0])
            for (x, state, stay, reset, new, past), here in zip(reversed(seen["read"][way]), slope[::-1]):
                total = here + later
                to_new = total * (1 - stay) * (1 - new**2)
                to_stay = total * (state - new) * stay * (1 - stay)
                to_reset = to_new * past * reset * (1 - reset)
                given = np.concatenate([to_stay, to_reset, to_new], axis=1)
                through = np.concatenate([to_stay, to_reset, to_new * reset], axis=1)
                slopes[f"in_{way}"] += x.T @ given
                slopes[f"bias_{way}"] += given.sum(axis=0)
                slopes[f"rec_{way}"] += state.T @ through
                later = total * stay + through @ recurrent.T
        self.steps += 1
        for name, slope in slopes.items():
            mean, square = self.moments.setdefault(name, [np.zeros_like(slope), np.zeros_like(slope)])
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope**2 - square)
            step = mean / (1 - 0.9**self.steps) / (np.sqrt(square / (1 - 0.999**self.steps)) + 1e-8)
            self.weights[name] -= (rate * step).astype(np.float32)


class ToxicityModel:
    """Evidence tables and a trained network; scores any text."""

    def __init__(self, texts: list[str], labels: list[int]):
        words = [ascii_lower_words(text) for text in texts]
        counts = {kind: (Counter(), Counter()) for kind in ("word", "gram")}
        for own, label in zip(words, labels):
            counts["word"][label].update(set(own))
            counts["gram"][label].update(set().union(*map(grams, set(own))))
        n_toxic = sum(labels)
        tables = {kind: log_odds(toxic, other, n_toxic, len(labels) - n_toxic) for kind, (other, toxic) in counts.items()}
        self.word_odds = tables["word"]
        self.gram_odds = tables["gram"]
        self.places: dict[bytes, int] = {}
        self.evidence = np.zeros((1, FEATURES), np.float32)
        self.network = Network.fresh()
        if 0 < n_toxic < len(labels):
            self._train(words, np.array(labels, np.float32))
        else:
            self.network.weights["out"][:] = 0
            self.network.weights["bias"][:] = -10 if n_toxic == 0 else 10

    def _train(self, words: list[list[bytes]], labels: np.ndarray, rounds: int = 5, steps: int = 60) -> None:
        blocks, owner = self.blocks(words)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        windows = np.concatenate([blocks[inside], blocks[inside + 1]], axis=1)
        owner = owner[inside]
        last = np.append(np.flatnonzero(np.diff(owner)), len(owner) - 1)
        telling = windows[:, :, :2].sum(axis=2).max(axis=1)
        rng = np.random.default_rng(1)
        for _ in range(rounds):
            best = np.lexsort((telling, owner))[last]
            clean = rng.choice(np.flatnonzero(labels[owner] == 0), len(best))
            chosen = np.concatenate([best, clean])
            for _ in range(steps):
                batch = rng.choice(chosen, min(1024, len(chosen)), replace=False)
                self.network.learn(windows[batch], labels[owner[batch]])
            telling = self._score_blocks(blocks)[inside]

    def _evidence(self, word: bytes) -> tuple[float, float, float]:
        found = [self.gram_odds.get(gram, 0.0) for gram in grams(word)] or [0.0]
        return self.word_odds.get(word, 0.0), max(found), sum(found) / len(found)

    def blocks(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Evidence in blocks of ``STRIDE`` words, two at least per text, and the text each belongs to.

        Two neighbouring blocks of a text make a window.
        """
        places = self.places
        new = set().union(*texts).difference(places)
        if len(places) + len(new) > CACHED_WORDS:
            places.clear()
            self.evidence = np.zeros((1, FEATURES), np.float32)
            new = set().union(*texts)
        if new:
            places.update(zip(new, range(len(self.evidence), len(self.evidence) + len(new))))
            made = np.array([self._evidence(word) for word in new], np.float32)
            self.evidence = np.concatenate([self.evidence, made])
        sizes = np.array([max(2, -(-len(words) // STRIDE)) for words in texts])
        line: list[int] = []
        for words, size in zip(texts, sizes.tolist()):
            line += map(places.__getitem__, words)
            line += [0] * (size * STRIDE - len(words))  # place 0 holds no evidence
        return self.evidence[line].reshape(-1, STRIDE, FEATURES), np.repeat(np.arange(len(texts)), sizes)

    def _score_blocks(self, blocks: np.ndarray) -> np.ndarray:
        """Scores of the windows that begin at each block but the last."""
        scores = []
        for i in range(0, len(blocks) - 1, 4096):
            part = np.ascontiguousarray(blocks[i : i + 4097].transpose(1, 0, 2))
            scores.append(self.network.score([*part[:, :-1], *part[:, 1:]]))
        return np.concatenate(scores)

    def score(self, texts: list[str]) -> np.ndarray:
        """The score of each text's most toxic window."""
        blocks, owner = self.blocks([ascii_lower_words(text) for text in texts])
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        first = np.flatnonzero(np.append(True, np.diff(owner[inside])))
        return np.maximum.reduceat(self._score_blocks(blocks)[inside], first).astype(float)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"places": {}, "evidence": np.zeros((1, FEATURES), np.float32)}


def fit(docs: DataFrame, labels: DataFrame, training_texts: int = TRAINING_TEXTS) -> ToxicityModel:
    """A model from at most ``training_texts`` labelled texts of each kind.

    The texts are those with the smallest hashes of their ids.  Texts over
    ``TRAINING_CHARS`` characters and rows without a text or a label are left
    out of training only.
    """
    marked = labels.select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("_toxic")).filter("_toxic in (0, 1)")
    order = F.xxhash64("_id")
    chosen = [marked.filter(F.col("_toxic") == kind).orderBy(order, "_id").limit(training_texts) for kind in (0, 1)]
    found = (
        docs.select("doc_id", "text")
        .filter(F.length("text") <= TRAINING_CHARS)
        .join(F.broadcast(chosen[0].union(chosen[1])), F.col("doc_id") == F.col("_id"))
        .select("text", "_toxic")
        .limit(4 * training_texts)
        .collect()
    )
    found.sort()
    return ToxicityModel([row["text"] for row in found], [row["_toxic"] for row in found])


def _scoring(docs: DataFrame, model: ToxicityModel) -> Callable[[pd.Series], np.ndarray]:
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pd.Series) -> np.ndarray:
        parts = [shared.value.score(texts.iloc[i : i + 200].tolist()) for i in range(0, len(texts), 200)]
        return np.concatenate([np.zeros(0), *parts])

    return score


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs (doc_id, text, ...)``; nothing but the text is used.

    Null text counts as empty, and an empty text scores as a window without
    evidence.
    """
    score = _scoring(docs, model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": score(batch["text"])})

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty()).mapInPandas(
        run, "doc_id bigint, score double"
    )


def without_toxic(docs: DataFrame, model: ToxicityModel, sure: float = SURE) -> DataFrame:
    """The documents that score below ``sure``, all columns kept."""
    score = _scoring(docs, model)
    scores = F.pandas_udf(lambda texts: pd.Series(score(texts)), "double")
    return docs.filter(scores(text_or_empty()) < sure)
