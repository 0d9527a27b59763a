"""Aligning the tokens of two tokenizers over the same texts.

Both tokenizations of a text are cut where tokens of both end at the same byte.
Dictionaries from cumulative ends to token positions give these places as an
intersection of their keys, each slice between two of them is a group, and the
tokens of a group that share bytes are linked.  Links are counted over all
documents, which shows what each token of the second vocabulary usually
corresponds to in the first.

Both tokenizers see a space before the text.  Texts that are null or empty, or
that a tokenizer does not give back byte for byte, have no tokens.  Repeated
rows count each, ids may be null or shared, and an empty table gives no rows.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Encoding, Tokenizer

from textsift.llm.tables import stored
from textsift.llm.tokens import BYTE_CHARACTERS

KNOWN_STRETCHES = 400_000
LONGEST_KNOWN = 40
TEXTS_AT_ONCE = 200
ROWS_AT_ONCE = 1000
# Pairs that hold one in so many links are looked up in every task, so there can't be more of them than that.
MOST_FREQUENT_PAIRS = 4_000_000
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=.)", re.DOTALL)
UNEVEN_SPACE = re.compile(r"^ |\s | $")
ALIGNED = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, pairs binary, times binary"


def ends(tokens: list[bytes]) -> dict[int, int]:
    """For each byte at which a token ends, the number of tokens up to there."""
    at, end, n = {}, 0, 0
    for token in tokens:
        end += len(token)
        n += 1
        at[end] = n
    return at


def overlaps(a_lengths: list[int], b_lengths: list[int]) -> Iterator[tuple[int, int]]:
    """Positions of the A and B tokens of one group that share bytes."""
    a = b = 0
    a_end, b_end = a_lengths[0], b_lengths[0]
    while True:
        yield a, b
        if a_end <= b_end:
            a += 1
            if a == len(a_lengths):
                return
            a_end += a_lengths[a]
            if a_end - a_lengths[a] == b_end:
                b += 1
                b_end += b_lengths[b]
        else:
            b += 1
            b_end += b_lengths[b]


class Groups(dict):
    """Text and pair codes of every group met so far, by its A ids, -1 and its B ids."""

    def __init__(self, a_bytes: list[bytes], b_bytes: list[bytes], code: str):
        super().__init__()
        self.a_bytes, self.b_bytes, self.code = a_bytes, b_bytes, code

    def __missing__(self, key: tuple[int, ...]) -> tuple[str, bytes]:
        if len(self) > KNOWN_STRETCHES:
            self.clear()
        middle = key.index(-1)
        a, b = key[:middle], key[middle + 1 :]
        links = overlaps([len(self.a_bytes[i]) for i in a], [len(self.b_bytes[i]) for i in b])
        codes = array(self.code, [a[x] * len(self.b_bytes) + b[y] for x, y in links])
        self[key] = f"{','.join(map(str, a))}|{','.join(map(str, b))}", codes.tobytes()
        return self[key]


class Aligner(dict):
    """Aligns texts, remembering the stretches between single spaces that it has met.

    Tokens of a byte-level vocabulary that splits text into words, and of a
    piece vocabulary that keeps spaces in front, never run from a word into the
    space behind it.  So texts are cut there, and each frequent word is aligned
    once.  With other tokenizers, texts are aligned whole.
    """

    def __init__(self, a_file: str, b_file: str):
        super().__init__()
        with open(a_file, encoding="utf-8") as file:
            self.a = Tokenizer.from_str(file.read())
        self.a.encode_special_tokens = True
        with open(b_file, "rb") as file:
            self.b = SentencePieceProcessor(model_proto=file.read())
        shown = {chr(BYTE_CHARACTERS.get(byte, byte)): byte for byte in range(256)}
        vocabulary = self.a.get_vocab()
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(shown[c] for c in token) if shown.keys() >= set(token) else token.encode()
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.code = "I" if len(self.a_bytes) * len(self.b_bytes) <= 1 << 32 else "Q"
        cut = [part for part, _ in self.a.pre_tokenizer.pre_tokenize_str("One two,  3 four.\n Five")] if self.a.pre_tokenizer else []
        starts = cut == ["One", "Ġtwo", ",", "Ġ", "Ġ3", "Ġfour", ".", "Ċ", "ĠFive"]
        self.groups = Groups(self.a_bytes, self.b_bytes, self.code)
        self.by_word = starts and not any(re.search(rb"[^ ] ", piece) for piece in self.b_bytes)

    def stretches(self, texts: list[str]) -> list[list[tuple]]:
        """The aligned stretches of every text, none for an empty one.

        Each has its numbers of A tokens, B tokens and groups, the groups as
        text, and the codes of its linked pairs.  It is an empty tuple where a
        tokenizer does not give the text back.
        """
        cut = [self._cut(text) for text in texts]
        if len(self) > KNOWN_STRETCHES:
            early = dict(islice(self.items(), KNOWN_STRETCHES // 2))  # stretches met early are the frequent ones
            self.clear()
            self.update(early)
        new = list({s for stretches in cut for s in stretches if s not in self})
        a = self.a.encode_batch_fast([" " + s for s in new], add_special_tokens=False)
        b = self.b.encode(new, num_threads=1)  # this tokenizer puts a space before each text itself
        self.update(zip(new, map(self._align, new, a, b)))
        found = [[*map(self.__getitem__, stretches)] for stretches in cut]
        for s in new:
            if len(s) > LONGEST_KNOWN:
                del self[s]
        return found

    def _cut(self, text: str) -> list[str]:
        if not text:
            return []
        if not self.by_word:
            return [text]
        return BETWEEN_WORDS.split(text) if UNEVEN_SPACE.search(text) else text.split(" ")

    def _align(self, text: str, encoded: Encoding, b: list[int]) -> tuple:
        a = encoded.ids
        a_parts, b_parts = [self.a_bytes[i] for i in a], [self.b_bytes[i] for i in b]
        if not b"".join(a_parts) == b"".join(b_parts) == b" " + text.encode():
            return ()
        a_at, b_at = ends(a_parts), ends(b_parts)
        groups, from_a, from_b = [], 0, 0
        for end in sorted(a_at.keys() & b_at.keys()):
            to_a, to_b = a_at[end], b_at[end]
            groups.append(self.groups[*a[from_a:to_a], -1, *b[from_b:to_b]])
            from_a, from_b = to_a, to_b
        texts, codes = zip(*groups)
        return len(a), len(b), len(groups), ";".join(texts), b"".join(codes)


@cache
def aligner(a_file: str, b_file: str) -> Aligner:
    """One aligner per pair of files and Python process, so its words stay known from task to task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Aligner(a_file, b_file)


def align_documents(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """The tokens of every document in aligned groups, as ``ALIGNED``.

    ``a_file`` is a byte-level vocabulary of the tokenizers library, ``b_file``
    a sentencepiece model.  ``groups`` lists the ids as ``a1,a2|b1;a3|b2,b3``.
    ``pairs`` holds a code for each distinct linked pair of ids, the A id times
    the size of the B vocabulary plus the B id, and ``times`` how often the
    document links it, as 32-bit numbers.
    """

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizers = aligner(a_file, b_file)
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.iloc[start : start + TEXTS_AT_ONCE]
                rows = []
                for stretches in tokenizers.stretches([text or "" for text in part["text"]]):
                    *sizes, groups, codes = zip(*stretches) if stretches and all(stretches) else [()] * 5
                    links = np.frombuffer(b"".join(codes), tokenizers.code)
                    pairs, times = np.unique(links, return_counts=True)
                    rows.append((*map(sum, sizes), len(links), ";".join(groups), pairs.tobytes(), times.astype(np.uint32).tobytes()))
                result = pd.DataFrame(rows, columns=["n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])
                result.insert(0, "doc_id", part["doc_id"].array)
                yield result

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInPandas(align, ALIGNED)


def _pair_counts(aligned: DataFrame, code: str) -> DataFrame:
    """``(pair, links)``: how often all documents together link each pair."""

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs, place = np.unique(np.frombuffer(b"".join(batch["pairs"]), code), return_inverse=True)
            links = np.bincount(place, np.frombuffer(b"".join(batch["times"]), np.uint32), len(pairs))
            yield pd.DataFrame({"pair": pairs.astype(np.int64), "links": links.astype(np.int64)})

    return aligned.select("pairs", "times").mapInPandas(sums, "pair bigint, links bigint").groupBy("pair").agg(F.sum("links").alias("links"))


def linked_pairs(aligned: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """``(pair, a_id, b_id, links, most)`` of every linked pair of ids; ``most`` marks the best of each B id, ties included."""
    tokenizers = aligner(a_file, b_file)
    size = len(tokenizers.b_bytes)
    # A B id has at most as many pairs as the A vocabulary has ids.
    most = F.max("links").over(Window.partitionBy("b_id")) == F.col("links")
    ids = [F.expr(f"pair div {size}").cast("int").alias("a_id"), (F.col("pair") % size).cast("int").alias("b_id")]
    return _pair_counts(aligned, tokenizers.code).select("pair", *ids, "links").withColumn("most", most)


def link_strength(aligned: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Adds ``n_best`` and ``count_sum`` to aligned documents.

    ``n_best`` counts the links whose pair is the most frequent one of its B id,
    ``count_sum`` sums the frequencies of all links' pairs.  ``aligned`` is read
    several times, so it should be a stored table.  Frequent pairs, of which
    there can only be a fixed number, are looked up in every task; the others
    are joined.
    """
    spark, code = aligned.sparkSession, aligner(a_file, b_file).code
    pairs = stored(linked_pairs(aligned, a_file, b_file), "linked-pairs")
    least = -(-(pairs.agg(F.sum("links")).first()[0] or 0) // MOST_FREQUENT_PAIRS)
    top = pairs.filter(F.col("links") >= least).select("pair", "links", "most").toPandas().sort_values("pair")
    known = spark.sparkContext.broadcast((top["pair"].to_numpy(np.int64), top["links"].to_numpy(np.int64), top["most"].to_numpy(np.int64)))

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes, links, most = known.value
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.iloc[start : start + ROWS_AT_ONCE]
                pair = np.frombuffer(b"".join(part["pairs"]), code).astype(np.int64)
                times = np.frombuffer(b"".join(part["times"]), np.uint32).astype(np.int64)
                upto = np.concatenate([[0], np.cumsum(part["times"].str.len() // 4)])
                at = np.minimum(np.searchsorted(codes, pair), max(0, len(codes) - 1))
                found = codes[at] == pair if len(codes) else np.zeros(len(pair), bool)
                result = part.drop(columns=["pairs", "times"])
                for name, value in (("n_best", most), ("count_sum", links)):
                    sums = np.concatenate([[0], np.cumsum(np.where(found, times * value[at], 0) if len(codes) else times * 0)])
                    result[name] = sums[upto[1:]] - sums[upto[:-1]]
                slices = [slice(i, j) for i, j in zip(upto, upto[1:])]
                result["rare"] = [pair[s][~found[s]] for s in slices]
                result["rare_times"] = [times[s][~found[s]] for s in slices]
                yield result

    keyed = aligned.withColumn("row", F.monotonically_increasing_id())
    kept = ", ".join(f"`{name}` {kind}" for name, kind in keyed.dtypes if name not in ("pairs", "times"))
    scored = stored(keyed.mapInPandas(look_up, f"{kept}, n_best bigint, count_sum bigint, rare array<bigint>, rare_times array<bigint>"), "link-strength")
    rare = scored.select("row", F.inline(F.arrays_zip("rare", "rare_times"))).withColumnRenamed("rare", "pair").join(pairs, "pair")
    more = rare.groupBy("row").agg(
        F.sum(F.when(F.col("most"), F.col("rare_times")).otherwise(0)).alias("more_best"),
        F.sum(F.col("rare_times") * F.col("links")).alias("more_links"),
    )
    return (
        scored.join(more, "row", "left")
        .withColumn("n_best", F.col("n_best") + F.coalesce("more_best", F.lit(0)))
        .withColumn("count_sum", F.col("count_sum") + F.coalesce("more_links", F.lit(0)))
        .drop("row", "rare", "rare_times", "more_best", "more_links")
    )
