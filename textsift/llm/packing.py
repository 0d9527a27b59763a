"""Packs token sequences of fixed length with the online sum-of-squares rule.

Documents are tokenized and packed where Spark reads them, without a shuffle.
A document longer than a window fills whole windows first.  What is left goes
to the partly filled window, or to a new one, that keeps the sum of the
squared numbers of windows per fill level smallest; the counts live in one
array indexed by level.  This spreads the levels out, so some window nearly
always fits the next document exactly.  Windows still open at the end of a
task are emptied into full windows, and what then remains is cut into
sequences whose lengths are powers of two and need no padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsift.llm.tables import text_or_empty
from textsift.llm.tokens import END_ID, word_tokenizer

WINDOW_TOKENS = 2048
COLUMNS = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids array<int>"
)

Piece = tuple[object, int, np.ndarray, int]


class SumOfSquares:
    """Places pieces ``(doc_id, start, ids, doc_tokens)`` into windows of ``size`` tokens."""

    def __init__(self, size: int):
        self.size = size
        self.counts = np.zeros(size + 1, dtype=np.int64)
        self.open: list[list[list[Piece]]] = [[] for _ in range(size)]

    def level_for(self, length: int) -> int:
        """The fill level whose window should take ``length`` more tokens; 0 opens a new window."""
        # A move from level a to level b changes the sum of squares by
        # 2 * (count[b] - count[a]) + 2; levels 0 and full are not counted.
        levels = np.arange(self.size - length + 1)
        change = 2 * self.counts[levels + length] + 1
        change[-1] = 0
        change[1:] += 1 - 2 * self.counts[1 : len(levels)]
        change[1:][self.counts[1 : len(levels)] == 0] = np.iinfo(np.int64).max
        best = len(levels) - 1 - int(np.argmin(change[::-1]))
        return best

    def place(self, piece: Piece) -> list[Piece] | None:
        """Puts a piece no longer than a window into one; returns the window if that fills it."""
        length = len(piece[2])
        level = self.level_for(length)
        window = self.open[level].pop() if level else []
        self.counts[level] -= level > 0
        window.append(piece)
        if level + length == self.size:
            return window
        self.open[level + length].append(window)
        self.counts[level + length] += 1
        return None

    def close(self) -> Iterator[list[Piece]]:
        """The pieces of all open windows, cut anew into full windows and powers of two."""
        left = [piece for windows in self.open for window in windows for piece in window]
        total = sum(len(piece[2]) for piece in left)
        sizes = [self.size] * (total // self.size)
        sizes += [1 << bit for bit in reversed(range(self.size.bit_length())) if total % self.size >> bit & 1]
        pieces = iter(left)
        piece = next(pieces, None)
        for size in sizes:
            window = []
            while size:
                doc_id, start, ids, tokens = piece
                window.append((doc_id, start, ids[:size], tokens))
                taken = len(window[-1][2])
                size -= taken
                piece = (doc_id, start + taken, ids[taken:], tokens) if taken < len(ids) else next(pieces, None)
            yield window


def pack(docs: Iterator[tuple[object, np.ndarray]], size: int) -> Iterator[list[Piece]]:
    """Windows of pieces for ``(doc_id, ids)``, at most ``size`` tokens each."""
    packer = SumOfSquares(size)
    for doc_id, ids in docs:
        whole = len(ids) // size * size
        for start in range(0, whole, size):
            yield [(doc_id, start, ids[start : start + size], len(ids))]
        if whole < len(ids):
            full = packer.place((doc_id, whole, ids[whole:], len(ids)))
            if full:
                yield full
    yield from packer.close()


def pack_documents(docs: DataFrame, tokenizer_file: str, window_tokens: int = WINDOW_TOKENS) -> DataFrame:
    """One row per piece of a document in a training sequence.

    Each document of ``docs (doc_id, text, ...)`` becomes the ids of its text
    and one end id; null text counts as empty and gives the end id alone.
    ``start`` and ``length`` place the piece in its document of ``doc_tokens``
    ids, ``sequence_id`` and ``offset`` in its sequence; ``ids`` are its ids
    and ``ids_crc32`` their checksum as little-endian 32-bit numbers.
    Repeated rows are packed once each.  Sequences keep documents of up to
    one window whole, but for those in the last windows of a task.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = word_tokenizer(tokenizer_file)
        end = np.array([END_ID], dtype="<u4").tobytes()
        encoded = (
            (doc_id, np.frombuffer(tokenizer.ids(text) + end, dtype="<u4"))
            for batch in batches
            for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"])
        )
        sequence = TaskContext.get().partitionId() << 33
        rows, held = [], 0
        for window in pack(encoded, window_tokens):
            offset = 0
            for doc_id, start, ids, tokens in window:
                rows.append((doc_id, start, len(ids), zlib.crc32(ids), tokens, sequence, offset, ids.view("<i4")))
                offset += len(ids)
            sequence += 1
            held += offset
            if held > 1 << 19:
                yield frame(rows)
                rows, held = [], 0
        yield frame(rows)

    names = [column.split()[0] for column in COLUMNS.split(", ")]

    def frame(rows: list[tuple]) -> pd.DataFrame:
        made = pd.DataFrame(rows, columns=names)
        made["doc_id"] = made["doc_id"].astype("Int64")
        return made

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty()).mapInPandas(run, COLUMNS)
