"""Removes text that occurs more than once in a corpus, whatever lies around it.

Every byte covered by a ``SPAN``-byte string that also starts anywhere else
is removed.  The method is hash-sampled substring matching: sorting all
suffixes of a corpus would order one tuple per byte, so only positions chosen
by hash are sorted, by hashes of the bytes around them:

1. The sample: of every ``SPAN``-byte string, the position whose following
   ``GRAM`` bytes have the smallest hash.  Equal strings choose equal
   positions, about one byte in ninety is chosen, and the strings that choose
   one position are consecutive (a run).
2. Spark's external sort, which spills to disk and merges the spilled parts,
   orders the runs by a name of the bytes around the sampled position and
   then by a name of all bytes of the run.  Runs next to each other tell
   which ones are repeated whole and which share a common part.  The ranges
   of the sort also split equal names, so text copied into a third of all
   documents is spread over many tasks.
3. Runs that share only a part are compared string by string: each string of
   the run gets a name, and a second sort finds the names that occur twice.

Names are 64-bit hashes; ranks are not needed, because only equality counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructType

from textsift.llm.tables import Scratch, release_shuffles, stored, text_or_empty

SPAN = 200
GRAM = 16
WINDOW = SPAN - GRAM + 1
HALF = WINDOW // 2
BLOCK = 1 << 18

BASE = 0x9E3779B97F4A7C15
BYTE_CODES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
SPREAD = np.uint64(0xD6E8FEB86659FD93)

RUN_COLUMNS = "doc bigint, mark int, anchor bigint, low int, high int, core bigint, outer bigint"


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base % (1 << 64), dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


POWERS = _powers(BASE, BLOCK + 2 * SPAN + 1)
INVERSES = _powers(pow(BASE, -1, 1 << 64), BLOCK + 2 * SPAN + 1)


class Names:
    """64-bit names of the substrings of one block of bytes."""

    def __init__(self, data: np.ndarray):
        sums = np.cumsum(BYTE_CODES[data] * POWERS[: len(data)], dtype=np.uint64)
        self.sums = np.concatenate([np.zeros(1, np.uint64), sums])

    def of(self, start: np.ndarray, end: np.ndarray, kind: int = 0) -> np.ndarray:
        x = (self.sums[end] - self.sums[start]) * INVERSES[start] + np.uint64(kind)
        x = (x ^ (x >> np.uint64(32))) * SPREAD
        return x ^ (x >> np.uint64(32))

    def grams(self) -> np.ndarray:
        n = len(self.sums) - GRAM
        x = (self.sums[GRAM:] - self.sums[:n]) * INVERSES[:n]
        return (x ^ (x >> np.uint64(32))) * SPREAD


def sampled_runs(data: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """``(anchor, low, high, core, outer)`` arrays for the runs of one document.

    A run holds the strings that start ``low`` to ``high`` bytes before
    ``anchor``.  It is cut at ``HALF``, so that all its strings share the
    bytes that ``core`` names; ``outer`` names all bytes of the run.
    """
    for begin in range(0, len(data) - SPAN + 1, BLOCK):
        names = Names(data[begin : begin + BLOCK + SPAN - 1])
        grams = names.grams()
        least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
        width = 1
        while width * 2 <= WINDOW:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        rest = WINDOW - width
        least = np.minimum(least[: len(least) - rest], least[rest:])
        chosen = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        offset = chosen - np.arange(len(chosen))
        new = np.ones(len(chosen), dtype=bool)
        new[1:] = (chosen[1:] != chosen[:-1]) | ((offset[1:] < HALF) != (offset[:-1] < HALF))
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(chosen)) - 1
        anchor = chosen[first]
        right = offset[first] < HALF
        core = names.of(
            np.where(right, anchor, anchor - HALF), np.where(right, anchor + SPAN - HALF, anchor + GRAM), 1
        )
        core = np.where(right, core, ~core)
        outer = names.of(first, last + SPAN, 2)
        yield anchor + begin, anchor - last, anchor - first, core.view(np.int64), outer.view(np.int64)


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        parts: list[tuple] = []
        size = 0
        for doc, mark, text in zip(batch["doc"], batch["mark"], batch["text"]):
            for run in sampled_runs(np.frombuffer(text.encode("utf-8", "replace"), np.uint8)):
                n = len(run[0])
                parts.append((np.full(n, doc), np.full(n, mark), *run))
                size += n
                if size > 200_000:
                    yield _frame(parts)
                    parts, size = [], 0
        if parts:
            yield _frame(parts)


def _frame(parts: list[tuple]) -> pd.DataFrame:
    names = ["doc", "mark", "anchor", "low", "high", "core", "outer"]
    return pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*parts)))))


def with_neighbours(
    batches: Iterator[pd.DataFrame], names: list[str], judge: Callable[..., pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Calls ``judge(rows, before, after, begins, ends)`` over the batches of a sorted partition.

    ``before`` and ``after`` say, for each of ``names``, which rows equal the
    row next to them; ``begins`` and ``ends`` mark the partition's first and
    last row.
    """
    previous: pd.DataFrame | None = None
    rows: pd.DataFrame | None = None
    for following in chain(filter(len, batches), [None]):
        if rows is not None:
            before, after = {}, {}
            for name in names:
                values = rows[name].to_numpy()
                inner = values[1:] == values[:-1]
                before[name] = np.append(previous is not None and previous[name].iloc[-1] == values[0], inner)
                after[name] = np.append(inner, following is not None and following[name].iloc[0] == values[-1])
            begins, ends = np.zeros(len(rows), dtype=bool), np.zeros(len(rows), dtype=bool)
            begins[0], ends[-1] = previous is None, following is None
            yield judge(rows, before, after, begins, ends)
        previous, rows = rows, following


def _judge_runs(rows: pd.DataFrame, before: dict, after: dict, begins: np.ndarray, ends: np.ndarray) -> pd.DataFrame:
    whole = before["outer"] | after["outer"]
    # The strings of a run are looked at one by one where another run shares
    # its core but not all of it, or where the neighbour is in another task.
    single = (~before["outer"] & (before["core"] | begins)) | (~after["outer"] & (after["core"] | ends))
    return rows[["doc", "mark", "anchor", "low", "high"]].assign(whole=whole, single=single)[whole | single]


def _judge_strings(rows: pd.DataFrame, before: dict, after: dict, begins: np.ndarray, ends: np.ndarray) -> pd.DataFrame:
    twice = before["name"] | after["name"]
    return rows.assign(twice=twice)[twice | begins | ends]


def _strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        parts: list[tuple] = []
        size = 0
        for doc, mark, text, runs in zip(batch["doc"], batch["mark"], batch["text"], batch["runs"]):
            data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
            runs = np.stack(runs)
            anchor, low, high = runs[np.argsort(runs[:, 0])].T
            for block in np.split(np.arange(len(anchor)), np.flatnonzero(np.diff(anchor // (BLOCK // 2))) + 1):
                count = high[block] - low[block] + 1
                step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                back = np.repeat(low[block], count) + step
                at = np.repeat(anchor[block], count)
                begin = int((at - back).min())
                names = Names(data[begin : int((at - back).max()) + SPAN])
                start = at - back - begin
                parts.append((np.full(len(at), doc), np.full(len(at), mark), names.of(start, start + SPAN).view(np.int64), at, back))
                size += len(at)
                if size > 200_000:
                    yield _string_frame(parts)
                    parts, size = [], 0
        if parts:
            yield _string_frame(parts)


def _string_frame(parts: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(dict(zip(["doc", "mark", "name", "anchor", "back"], map(np.concatenate, zip(*parts)))))


def _keyed(docs: DataFrame) -> DataFrame:
    # Ids may repeat or be missing; the text's hash tells such rows apart.
    text = text_or_empty()
    return docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-1)).alias("doc"), F.hash(text).alias("mark"), text)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``(doc, mark, spans)`` for documents with repeated text, ``spans`` being flat start and end byte offsets.

    ``doc`` is the id (-1 if null) and ``mark`` the text's hash.  The spans of
    a document may overlap and are in no order.
    """
    keyed = _keyed(docs)
    long_enough = keyed.filter(F.octet_length("text") >= SPAN)
    runs = Scratch(long_enough.mapInPandas(_runs, RUN_COLUMNS), "runs")
    order = ["core", "outer", "doc", "anchor"]
    judged = (
        runs.table.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInPandas(
            lambda batches: with_neighbours(batches, ["core", "outer"], _judge_runs),
            "doc bigint, mark int, anchor bigint, low int, high int, whole boolean, single boolean",
        )
    )
    judged = stored(judged, "shared-runs")
    runs.remove()

    triple = F.array(*[F.col(name).cast("bigint") for name in ("anchor", "low", "high")])
    singles = judged.filter("single").groupBy("doc", "mark").agg(F.collect_list(triple).alias("runs"))
    strings = Scratch(
        long_enough.join(singles, ["doc", "mark"]).mapInPandas(
            _strings, "doc bigint, mark int, name bigint, anchor bigint, back int"
        ),
        "strings",
    )
    release_shuffles(docs.sparkSession)
    order = ["name", "doc", "anchor", "back"]
    found = stored(
        strings.table.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInPandas(
            lambda batches: with_neighbours(batches, ["name"], _judge_strings),
            "doc bigint, mark int, name bigint, anchor bigint, back int, twice boolean",
        ),
        "repeated-strings",
    )
    strings.remove()
    # Equal names on both sides of a range limit meet here: two rows a task at most.
    across = found.filter("not twice").join(
        found.groupBy("name").agg(F.count("*").alias("n")).filter("n > 1").select("name"), "name", "left_semi"
    )
    repeated = found.filter("twice").unionByName(across)
    hulls = repeated.groupBy("doc", "mark", "anchor").agg(F.max("back").alias("high"), F.min("back").alias("low"))
    spans = judged.filter("whole").select("doc", "mark", "anchor", "high", "low").unionByName(hulls)
    start = F.col("anchor") - F.col("high")
    end = F.col("anchor") - F.col("low") + SPAN
    return spans.groupBy("doc", "mark").agg(F.flatten(F.collect_list(F.array(start, end))).alias("spans"))


def cut_spans(text: str, flat: np.ndarray | None) -> tuple[bytes, int]:
    """The bytes of ``text`` outside the spans, and how many separate pieces were cut out."""
    data = text.encode("utf-8", "replace")
    if flat is None or not len(flat):
        return data, 0
    spans = np.asarray(flat, dtype=np.int64).reshape(-1, 2)
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.flatnonzero(np.append(True, spans[1:, 0] > reach[:-1]))
    ends = reach[np.append(new[1:], len(spans)) - 1]
    edges = [0, *np.stack([spans[new, 0], ends], axis=1).ravel().tolist(), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])), len(new)


@F.pandas_udf(StructType().add("kept", BinaryType()).add("n_spans", LongType()))
def _kept_bytes(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([cut_spans(*pair) for pair in zip(text, spans)], columns=["kept", "n_spans"])


@F.pandas_udf(StringType())
def _kept_text(text: pd.Series, spans: pd.Series) -> pd.Series:
    return pd.Series([cut_spans(*pair)[0].decode("utf-8", "ignore") for pair in zip(text, spans)], dtype=object)


def _with_spans(docs: DataFrame) -> DataFrame:
    spans = repeated_spans(docs).select("doc", "mark", F.col("spans").alias("_spans"))
    own = F.coalesce(docs["doc_id"].cast("bigint"), F.lit(-1)) == spans["doc"]
    return docs.join(spans, own & (F.hash(text_or_empty()) == spans["mark"]), "left")


def repeat_report(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for every row of ``docs (doc_id, text, ...)``.

    ``kept`` holds the bytes left of the text.  Matches never cross documents
    but may lie within one.  All occurrences are removed, the first included,
    judged on the text as given.  Null text counts as empty; texts under
    ``SPAN`` bytes stay whole.  A row repeated in the table is a repeat of
    itself.  An empty table gives an empty result.
    """
    rows = _with_spans(docs.select("doc_id", text_or_empty()))
    cut = rows.select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), _kept_bytes("text", "_spans").alias("cut"))
    left = F.octet_length("cut.kept")
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - left).alias("n_removed"), "cut.n_spans", "cut.kept")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated text cut out of ``text``; no row or other column changes.

    Where a cut falls inside a character, the rest of that character goes too.
    """
    rows = _with_spans(docs)
    text = F.when(F.col("_spans").isNull(), docs["text"]).otherwise(_kept_text(text_or_empty(), "_spans"))
    return rows.select(*[text.alias(name) if name == "text" else docs[name] for name in docs.columns])
