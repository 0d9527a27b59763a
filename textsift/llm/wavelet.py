"""A searchable token store: each shard is one compressed wavelet matrix.

A wavelet matrix keeps a sequence of ids as one bit-plane per bit of the
largest id.  Counting bits up to a position (rank) and finding the n-th bit
(select) is enough to read any token, to count an id in any range and to find
its n-th occurrence, all without unpacking the shard.

The file image of a shard holds, little-endian: ``WVM1``, the number of ids,
planes and documents; the documents' token counts; per plane its number of
zeros, its bits and the running bit count of every 512 bits.  The body is
compressed with Zstandard.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsift.llm.tables import text_or_empty
from textsift.llm.tokens import END_ID, word_tokenizer

MAGIC = b"WVM1"
SHARD_TOKENS = 1 << 21
BLOCK_BYTES = 64
SHARD_COLUMNS = "part int, shard int, first bigint, n_tokens bigint, doc_ids array<bigint>, image binary"


def build(ids: np.ndarray, doc_tokens: np.ndarray) -> bytes:
    """The file image of ``ids``, of which each document holds ``doc_tokens`` in turn."""
    planes = max(1, int(ids.max(initial=0)).bit_length())
    values = ids.astype(np.uint16 if planes <= 16 else np.uint32)
    body = [doc_tokens.astype("<u4").tobytes()]
    for plane in reversed(range(planes)):
        ones = (values >> plane & 1).astype(bool)
        bits = np.packbits(ones, bitorder="little")
        padded = np.zeros(-(-len(bits) // BLOCK_BYTES) * BLOCK_BYTES, np.uint8)
        padded[: len(bits)] = bits
        counts = np.bitwise_count(padded.reshape(-1, BLOCK_BYTES)).sum(axis=1, dtype=np.uint32)
        ranks = np.concatenate([np.zeros(1, np.uint32), np.cumsum(counts, dtype=np.uint32)])
        zeros = values.take(np.flatnonzero(~ones))
        body += [np.array([len(zeros)], "<u4").tobytes(), padded.tobytes(), ranks.astype("<u4").tobytes()]
        values = np.concatenate([zeros, values.take(np.flatnonzero(ones))])
    head = MAGIC + np.array([len(ids), planes, len(doc_tokens)], "<u4").tobytes()
    return head + zstandard.ZstdCompressor(level=1).compress(b"".join(body))


class WaveletMatrix:
    """Reads a shard's file image."""

    def __init__(self, image: bytes):
        if image[:4] != MAGIC:
            raise ValueError("not a wavelet matrix image")
        self.size, planes, n_docs = np.frombuffer(image, "<u4", 3, 4).tolist()
        body = zstandard.ZstdDecompressor().decompress(image[16:])
        blocks = -(-(-(-self.size // 8)) // BLOCK_BYTES)
        self.doc_tokens = np.frombuffer(body, "<u4", n_docs)
        at = 4 * n_docs
        self.planes: list[tuple[int, np.ndarray, np.ndarray]] = []
        for _ in range(planes):
            zeros = int(np.frombuffer(body, "<u4", 1, at)[0])
            bits = np.frombuffer(body, np.uint8, blocks * BLOCK_BYTES, at + 4)
            at += 4 + len(bits)
            self.planes.append((zeros, bits, np.frombuffer(body, "<u4", blocks + 1, at)))
            at += 4 * (blocks + 1)

    def _rank(self, plane: int, end: int) -> int:
        """Ones among the first ``end`` bits of a plane."""
        _, bits, ranks = self.planes[plane]
        block = end // (8 * BLOCK_BYTES)
        whole = bits[block * BLOCK_BYTES : end // 8]
        rest = int(bits[end // 8]) & ((1 << end % 8) - 1) if end % 8 else 0
        return int(ranks[block]) + int(np.bitwise_count(whole).sum()) + rest.bit_count()

    def _select(self, plane: int, bit: int, n: int) -> int:
        """Position of the ``n``-th one (or zero) of a plane, counted from 0."""
        low, high = 0, self.size
        while low < high:
            middle = (low + high) // 2
            ones = self._rank(plane, middle + 1)
            low, high = (low, middle) if (ones if bit else middle + 1 - ones) > n else (middle + 1, high)
        return low

    def access(self, position: int) -> int:
        """The id at ``position``."""
        value = 0
        for plane, (zeros, bits, _) in enumerate(self.planes):
            bit = int(bits[position // 8]) >> position % 8 & 1
            ones = self._rank(plane, position)
            position = zeros + ones if bit else position - ones
            value = value << 1 | bit
        return value

    def _narrow(self, token: int, start: int, end: int) -> tuple[int, int]:
        if token >> len(self.planes):
            return 0, 0
        for plane, (zeros, _, _) in enumerate(self.planes):
            a, b = self._rank(plane, start), self._rank(plane, end)
            bit = token >> (len(self.planes) - 1 - plane) & 1
            start, end = (zeros + a, zeros + b) if bit else (start - a, end - b)
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often ``token`` occurs from ``start`` up to ``end``."""
        low, high = self._narrow(token, start, max(start, self.size if end is None else end))
        return high - low

    def find(self, token: int, n: int = 0) -> int:
        """Position of the ``n``-th occurrence of ``token``, counted from 0; -1 if there is none."""
        low, high = self._narrow(token, 0, self.size)
        if n >= high - low:
            return -1
        position = low + n
        for plane in reversed(range(len(self.planes))):
            bit = token >> (len(self.planes) - 1 - plane) & 1
            position = self._select(plane, bit, position - self.planes[plane][0] if bit else position)
        return position

    def tokens(self) -> np.ndarray:
        """All ids in order, as little-endian 32-bit numbers."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        values = np.zeros(self.size, kind)
        for plane, (zeros, bits, _) in enumerate(reversed(self.planes)):
            ones = np.unpackbits(bits, count=self.size, bitorder="little").astype(bool)
            above = np.empty_like(values)
            above[np.flatnonzero(~ones)] = values[:zeros]
            above[np.flatnonzero(ones)] = values[zeros:] | kind(1 << plane)
            values = above
        return values.astype("<u4")


def write_store(docs: DataFrame, tokenizer_file: str, path: str, shard_tokens: int = SHARD_TOKENS) -> None:
    """Writes the tokens of ``docs (doc_id, text, ...)`` in order of ``doc_id`` to a store at ``path``.

    Spark deals the documents out by ranges of ``doc_id``.  Each range is cut
    into shards of about ``shard_tokens`` ids, every one a file of its own;
    a document stays in one shard, so a very long one makes a larger shard.
    Null text counts as empty; every document ends with the end id.  Rows
    without an id come first, and rows that repeat an id follow each other.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = word_tokenizer(tokenizer_file)
        end = np.array([END_ID], dtype="<u4").tobytes()
        part, shard, first, held = TaskContext.get().partitionId(), 0, 0, 0
        doc_ids: list = []
        texts: list[bytes] = []

        def image() -> pd.DataFrame:
            ids = np.frombuffer(b"".join(texts), dtype="<u4")
            sizes = np.array([len(text) // 4 for text in texts])
            row = (part, shard, first, len(ids), doc_ids, build(ids, sizes))
            return pd.DataFrame([row], columns=["part", "shard", "first", "n_tokens", "doc_ids", "image"])

        for batch in batches:
            for doc_id, missing, text in zip(batch["doc_id"], batch["doc_id"].isna(), batch["text"]):
                doc_ids.append(None if missing else int(doc_id))
                texts.append(tokenizer.ids(text) + end)
                held += len(texts[-1]) // 4
                if held >= shard_tokens:
                    yield image()
                    shard, first, held, doc_ids, texts = shard + 1, first + held, 0, [], []
        if texts:
            yield image()

    ordered = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty())
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(run, SHARD_COLUMNS).write.option("maxRecordsPerFile", 1).option("compression", "none").parquet(path)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document, read from the store's files.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    checksum of its ids as little-endian 32-bit numbers.
    """
    shards = spark.read.schema(SHARD_COLUMNS).parquet(path)
    totals = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    # One row per range of ids, as many as the write had tasks.
    before = totals.select("part", F.expr("sum(n) over (order by part) - n").alias("before"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for base, doc_ids, image in zip(batch["base"], batch["doc_ids"], batch["image"]):
                matrix = WaveletMatrix(image)
                data = memoryview(matrix.tokens()).cast("B")
                ends = np.cumsum(matrix.doc_tokens, dtype=np.int64)
                starts = ends - matrix.doc_tokens
                sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                made = {"doc_id": pd.array(doc_ids, dtype="Int64"), "start": base + starts}
                yield pd.DataFrame(made | {"n_tokens": matrix.doc_tokens.astype(np.int64), "ids_crc32": sums})

    placed = shards.join(F.broadcast(before), "part").select((F.col("first") + F.col("before")).alias("base"), "doc_ids", "image")
    return placed.mapInPandas(run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
