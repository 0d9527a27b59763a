"""Dictionary-based spelling correction as Spark joins.

Fuzzy lookup uses symmetric deletes.  Every dictionary term is indexed under
its first ``prefix`` code points with up to ``max_distance`` code points
deleted; a token is looked up under the same keys of its own prefix.  Two
strings within ``max_distance`` edits (insertions, deletions, substitutions,
adjacent swaps) always share such a key, so the equi-join on keys yields
every candidate; each candidate is then verified with the exact optimal
string alignment distance.

Only distinct unknown tokens are looked up, and the dictionary index is a
fixed-size reference table that is broadcast after a size check, so the
corpus side is never shuffled for the lookup.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from textsift.functions import text as T
from textsift.session import broadcast_if_small, ship_by_value, shuffle_partitions
from textsift.sources.writers import written

# The helpers below run in Python workers; ship it with the UDF so the
# package need not be installed on executors.
ship_by_value(__name__)

MAX_DISTANCE = 2
PREFIX = 7
# Posts are corrected in place while no more distinct tokens than this have a suggestion.
IN_PLACE_MAX_ROWS = 500_000


def load_dictionary(raw: DataFrame, lower: bool = False) -> DataFrame:
    """One row per term with the sum of its non-null counts.

    Terms compare exactly unless ``lower`` is set, in which case terms are
    lower-cased first and their counts added up.  Terms whose counts are all
    null are left out.
    """
    term = F.lower("term") if lower else F.col("term")
    return (
        raw.select(term.alias("term"), "count")
        .groupBy("term")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count").isNotNull())
    )


def _empty_int_array() -> Column:
    return F.array().cast("array<int>")


def delete_variants(s: Column, max_distance: int = MAX_DISTANCE) -> Column:
    """Distinct strings made from ``s`` by deleting 0 to ``max_distance`` code points."""
    if max_distance > 2:
        raise ValueError("delete variants are built for at most two deletions")
    n = F.length(s)
    variants = F.array(s)
    if max_distance >= 1:
        ones = F.transform(
            F.when(n >= 1, F.sequence(F.lit(1), n)).otherwise(_empty_int_array()),
            lambda i: F.concat(_part(s, F.lit(1), i - 1), _part(s, i + 1, n - i)),
        )
        variants = F.concat(variants, ones)
    if max_distance >= 2:
        twos = F.flatten(
            F.transform(
                F.when(n >= 2, F.sequence(F.lit(1), n - 1)).otherwise(_empty_int_array()),
                lambda i: F.transform(
                    F.sequence(i + 1, n),
                    lambda j: F.concat(
                        _part(s, F.lit(1), i - 1),
                        _part(s, i + 1, j - i - 1),
                        _part(s, j + 1, n - j),
                    ),
                ),
            )
        )
        variants = F.concat(variants, twos)
    return F.array_distinct(variants)


def _part(s: Column, start: Column, length: Column) -> Column:
    # ``length`` code points from 1-based ``start``; '' when length is 0.
    return F.when(length > 0, F.substr(s, start, length)).otherwise(F.lit(""))


def prefix(s: Column, length: int = PREFIX) -> Column:
    return F.substring(s, 1, length)


def spelling_index(dictionary: DataFrame, max_distance: int = MAX_DISTANCE, prefix_length: int = PREFIX) -> DataFrame:
    """``(key, term, count)``: every delete key of every term's prefix."""
    return (
        dictionary.select(
            F.explode(delete_variants(prefix(F.col("term"), prefix_length), max_distance)).alias("key"),
            "term",
            "count",
        )
        .dropDuplicates(["key", "term"])
    )


def _osa(a: str, b: str, cap: int) -> int:
    """Optimal string alignment distance, or ``cap + 1`` when it exceeds ``cap``.

    Only the diagonal band of width ``cap`` is filled; cells outside it are
    already above ``cap``.
    """
    if a == b:
        return 0
    la, lb = len(a), len(b)
    if abs(la - lb) > cap:
        return cap + 1
    big = cap + 1
    prev2 = None
    prev = [j if j <= cap else big for j in range(lb + 1)]
    for i in range(1, la + 1):
        cur = [big] * (lb + 1)
        if i <= cap:
            cur[0] = i
        lo, hi = max(1, i - cap), min(lb, i + cap)
        ai = a[i - 1]
        best = cur[0]
        for j in range(lo, hi + 1):
            cost = 0 if ai == b[j - 1] else 1
            v = min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + cost)
            if i > 1 and j > 1 and ai == b[j - 2] and a[i - 2] == b[j - 1]:
                v = min(v, prev2[j - 2] + 1)
            cur[j] = min(v, big)
            if cur[j] < best:
                best = cur[j]
        if best > cap:
            return big
        prev2, prev = prev, cur
    return min(prev[lb], big)


@F.pandas_udf(IntegerType())
def osa_distance(a: pd.Series, b: pd.Series) -> pd.Series:
    """Optimal string alignment distance of two strings, capped at 3; null if one is missing."""
    return pd.Series([None if x is None or y is None else _osa(x, y, MAX_DISTANCE) for x, y in zip(a, b)], dtype="Int32")


def _single_swap(a: Column, b: Column) -> Column:
    """True when ``b`` is ``a`` with one pair of adjacent code points swapped."""
    n = F.length(a)
    first_diff = F.aggregate(
        F.when(n >= 2, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>")),
        F.lit(0),
        lambda acc, k: F.when((acc == 0) & (F.substr(a, k, F.lit(1)) != F.substr(b, k, F.lit(1))), k).otherwise(acc),
    )
    i = first_diff
    return (
        (F.length(b) == n)
        & (i > 0)
        & (i < n)
        & (F.substr(a, i, F.lit(1)) == F.substr(b, i + 1, F.lit(1)))
        & (F.substr(a, i + 1, F.lit(1)) == F.substr(b, i, F.lit(1)))
        & (F.substr(a, i + 2, n) == F.substr(b, i + 2, n))
    )


def _sorted_chars(s: Column) -> Column:
    return F.array_join(F.array_sort(F.regexp_extract_all(s, F.lit("(?s)."), 0)), "")


def suggest(
    lookups: DataFrame,
    index: DataFrame,
    max_distance: int = MAX_DISTANCE,
    prefix_length: int = PREFIX,
) -> DataFrame:
    """For distinct ``lookup`` strings, the closest term within ``max_distance``.

    Returns ``(lookup, suggestion, distance)`` for lookups with a candidate:
    smallest distance, then highest count, then smallest term.

    Lookups are spread round-robin over all shuffle partitions, and key
    expansion, the broadcast join to the index and the distance checks run in
    that one parallel stage; a token list is small in bytes and would
    otherwise be packed into very few tasks.  Distances are computed in the
    JVM where possible: Levenshtein distances of 0 and 1 are exact, a distance
    of 2 becomes 1 exactly when the strings differ by one adjacent swap, and
    only pairs at Levenshtein distance 3 or 4 whose sorted characters are
    within 2 edits (so that swaps could bring them down to 2) go to the
    Python distance function.  A pair reached through several
    keys is scored more than once, which does not change the minimum.
    """
    idx = broadcast_if_small(index)
    spread = lookups.repartition(shuffle_partitions(lookups.sparkSession))
    keyed = spread.select(
        "lookup", F.explode(delete_variants(prefix(F.col("lookup"), prefix_length), max_distance)).alias("key")
    )
    pairs = (
        keyed.join(idx, "key")
        .select("lookup", "term", "count")
        .filter(F.abs(F.length("lookup") - F.length("term")) <= max_distance)
        .withColumn("_lev", F.levenshtein("lookup", "term", 2 * max_distance))
        .filter(F.col("_lev") >= 0)
    )
    # Swaps leave the sorted characters unchanged, so a pair can only come
    # down to 2 edits if its sorted characters are within 2 edits; Python
    # compares only those pairs and gets nulls for the nearer ones.
    far = F.col("_lev") > 2
    close = F.levenshtein(_sorted_chars(F.col("lookup")), _sorted_chars(F.col("term")), max_distance) >= 0
    distance = (
        F.when(F.col("_lev") <= 1, F.col("_lev"))
        .when(far, osa_distance(F.when(far, F.col("lookup")), F.when(far, F.col("term"))))
        .when(_single_swap(F.col("lookup"), F.col("term")), F.lit(1))
        .otherwise(F.lit(2))
    )
    scored = pairs.filter(F.when(far, close).otherwise(True)).withColumn("distance", distance).filter(F.col("distance") <= max_distance)
    best = F.min(F.struct("distance", F.negative("count").alias("neg"), "term"))
    return scored.groupBy("lookup").agg(best.alias("_b")).select(
        "lookup", F.col("_b.term").alias("suggestion"), F.col("_b.distance").cast("int").alias("distance")
    )


def squeezed_tokens(text_col: str = "text") -> Column:
    """Whitespace tokens of the text, each with letter runs squeezed."""
    return T.whitespace_tokens(T.squeeze_repeats(text_col))  # white space is never squeezed


def correct_texts(
    posts: DataFrame,
    dictionary: DataFrame,
    keep_known: bool = False,
    id_col: str = "id",
    text_col: str = "text",
    out_col: str = "corrected",
) -> DataFrame:
    """Adds ``out_col``: squeezed tokens, each replaced by its suggestion.

    ``posts`` holds one row per id.  Case-sensitive by default: a token that
    is a term stays, any other token takes its closest term or stays as is.
    With ``keep_known`` the dictionary must be lower-cased; tokens whose
    lower case is a term, or that are all digits, stay, and the rest are
    looked up in lower case.

    Suggestions for all distinct tokens are written first.  While they are few,
    every post is corrected in place; beyond that they are joined, and as both
    sides of the join are plain tables, Spark can split a frequent token.
    """
    tokens = squeezed_tokens(text_col)
    lookups = F.transform(tokens, F.lower) if keep_known else tokens
    seen = posts.select(F.explode(lookups).alias("lookup")).distinct()
    if keep_known:
        seen = seen.filter(~F.col("lookup").rlike("^[0-9]+$"))
    terms = broadcast_if_small(dictionary.select(F.col("term").alias("lookup")))
    index = written(spelling_index(dictionary.select("term", "count")), "spelling-index")
    suggestions = written(suggest(seen.join(terms, "lookup", "left_anti"), index), "suggestions")
    if suggestions.count() > IN_PLACE_MAX_ROWS:
        return _correct_by_join(posts, suggestions, lookups, id_col, text_col, out_col)
    found = suggestions.select("lookup", "suggestion").toPandas()
    fixes = posts.sparkSession.sparkContext.broadcast(dict(zip(found["lookup"], found["suggestion"])))

    @F.pandas_udf("string")
    def corrected(texts: pd.Series, keys: pd.Series) -> pd.Series:
        fix = fixes.value.get
        return pd.Series([" ".join(map(fix, key.split(" "), text.split(" "))) for text, key in zip(texts, keys)], dtype=object)

    # Tokens hold no white space, so they can travel as one string.
    joined = F.array_join(tokens, " ")
    return posts.withColumn(out_col, corrected(joined, F.lower(joined) if keep_known else joined))


def _correct_by_join(posts: DataFrame, suggestions: DataFrame, lookups: Column, id_col: str, text_col: str, out_col: str) -> DataFrame:
    """Adds ``out_col``, with replacements returning to their posts as a per-post map joined on the id."""
    with_tokens = posts.withColumn("_tokens", squeezed_tokens(text_col))
    exploded = posts.select(F.col(id_col).alias("_id"), F.posexplode(lookups).alias("_pos", "lookup"))
    replaced = exploded.join(suggestions, "lookup").select("_id", "_pos", "suggestion")
    per_post = replaced.groupBy("_id").agg(
        F.map_from_entries(F.collect_list(F.struct("_pos", "suggestion"))).alias("_fix")
    )
    joined = with_tokens.join(per_post, with_tokens[id_col] == per_post["_id"], "left").drop("_id")
    fixed = F.transform(
        F.col("_tokens"),
        lambda t, i: F.coalesce(F.element_at(F.col("_fix"), i), t),
    )
    return joined.withColumn(out_col, F.array_join(fixed, " ")).drop("_tokens", "_fix")
