"""Named-entity detection against a gazetteer, and merging of a tagger's
sub-word labels into entity spans.

The gazetteer is a fixed reference table.  After a size check its phrases are
looked up in place, by a dictionary from first words to phrase lengths, in one
pass over each post.  A gazetteer too large for that is joined instead: word
n-grams of every phrase length are exploded into narrow rows, and the matching
ones are grouped back per post.
"""

from __future__ import annotations

import re
import string

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textsift.functions import patterns as P
from textsift.functions import text as T
from textsift.session import BROADCAST_MAX_ROWS, ship_by_value

ship_by_value(__name__)


def label_type(label: Column) -> Column:
    """Entity type of a label: 'B-PER' and 'I-PER' are 'PER'; 'O' stays 'O'."""
    return F.regexp_replace(label, r"^[BI]-", "")


def prepare_gazetteer(gazetteer: DataFrame) -> DataFrame:
    """``(phrase, n_words, entity_group, score)``, one row per trimmed phrase.

    A phrase listed under several groups takes the group with the highest
    score (null lowest), ties by group name.
    """
    trimmed = gazetteer.select(
        F.regexp_replace("phrase", f"^[{P.WS}]+|[{P.WS}]+$", "").alias("phrase"), "entity_group", "score"
    ).filter(F.col("phrase") != "")
    words = F.regexp_extract_all("phrase", F.lit(P.TOKEN), 0)
    rank = F.struct(
        F.col("score").isNull().alias("null_score"),
        F.negative("score").alias("neg_score"),
        F.col("entity_group").alias("entity_group"),
        F.col("score").alias("score"),
    )
    best = trimmed.groupBy("phrase").agg(F.min(rank).alias("_b"))
    return best.select(
        F.array_join(words, " ").alias("phrase"),
        F.size(words).alias("n_words"),
        F.col("_b.entity_group").alias("entity_group"),
        F.col("_b.score").alias("score"),
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(P.TOKEN), 0)


def _core(word: Column) -> Column:
    return F.regexp_replace(word, P.EDGE_PUNCT, "")


def _lead(word: Column) -> Column:
    # Number of leading ASCII punctuation characters.
    return F.length(F.regexp_extract(word, r"^[!-/:-@\[-`{-~]*", 0))


def _sum_lengths(arr: Column, upto: Column) -> Column:
    # Total length of the first ``upto`` strings of ``arr``.
    part = F.when(upto > 0, F.slice(arr, 1, upto)).otherwise(F.array().cast("array<string>"))
    return F.aggregate(part, F.lit(0), lambda acc, s: acc + F.length(s))


class NameFinder:
    """Finds gazetteer names in a text, the longest at each word from left to right."""

    def __init__(self, phrases: pd.DataFrame, word: re.Pattern):
        # Of equal phrases the first by group name counts, as in the join.
        ordered = phrases.sort_values(["entity_group", "score"], ascending=False)
        self.known = {p: (g, None if pd.isna(s) else s) for p, g, s in zip(ordered["phrase"], ordered["entity_group"], ordered["score"])}
        self.lengths: dict[str, list[int]] = {}
        for phrase, n in sorted(zip(phrases["phrase"], phrases["n_words"]), key=lambda x: -x[1]):
            lengths = self.lengths.setdefault(phrase.split(" ")[0], [])
            if n not in lengths:
                lengths.append(n)
        self.word = word

    def __call__(self, text: str) -> list[dict]:
        cores = [word.strip(string.punctuation) for word in self.word.findall(text)]
        if self.lengths.keys().isdisjoint(cores):
            return []
        starts = [m.start() + len(m[0]) - len(m[0].lstrip(string.punctuation)) for m in self.word.finditer(text)]
        names, at = [], 0
        while at < len(cores):
            for n in self.lengths.get(cores[at], ()):
                found = self.known.get(" ".join(cores[at : at + n]))
                if found and at + n <= len(cores):
                    start, end = starts[at], starts[at + n - 1] + len(cores[at + n - 1])
                    names.append({"entity_group": found[0], "score": found[1], "word": text[start:end], "start": start, "end": end})
                    at += n - 1
                    break
            at += 1
        return names


def detect_entities(posts: DataFrame, gazetteer: DataFrame, id_col: str = "id", text_col: str = "text") -> DataFrame:
    """Adds ``predicted_labels``: matched names with group, score, text and offsets.

    ``posts`` holds one row per id.  Words are maximal non-whitespace runs;
    a word's core drops leading and trailing ASCII punctuation; a phrase of
    k words matches k consecutive cores exactly.  Scanning left to right, the
    longest phrase starting at a word is taken and scanning resumes after it.
    Posts without a match get an empty list.
    """
    phrases = prepare_gazetteer(gazetteer)
    if phrases.count() > BROADCAST_MAX_ROWS:
        return detect_by_join(posts, phrases, id_col, text_col)
    # Travels with the function below, so that executors need not import this package.
    finder = NameFinder(phrases.toPandas(), re.compile(P.for_python(P.TOKEN)))

    @F.pandas_udf(ENTITY_ARRAY)
    def names(texts: pd.Series) -> pd.Series:
        return texts.map(finder)

    return posts.withColumn("predicted_labels", names(T.text_or_empty(text_col)))


def detect_by_join(posts: DataFrame, phrases: DataFrame, id_col: str = "id", text_col: str = "text") -> DataFrame:
    """``detect_entities`` for any number of prepared ``phrases``."""
    max_words = phrases.agg(F.max("n_words")).first()[0] or 0
    text = T.text_or_empty(text_col)
    # Ids are never null; stating it (and using explode_outer below) keeps the
    # branches identical, so they share one scan and shuffle of the posts.
    base = posts.filter(F.col(id_col).isNotNull()).withColumn("_text", text)
    cores = F.transform(_words(F.col("_text")), _core)
    keyed = base.select(F.col(id_col).alias("_id"), cores.alias("_cores"))
    candidates = None
    for n in range(1, max_words + 1):
        count = F.size("_cores") - F.lit(n - 1)
        grams = F.transform(
            F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>")),
            lambda i: F.struct(i.alias("pos"), F.array_join(F.slice(F.col("_cores"), i + 1, n), " ").alias("key")),
        )
        rows = keyed.select("_id", F.explode_outer(grams).alias("g")).filter(F.col("g").isNotNull()).select(
            "_id", F.col("g.pos").alias("pos"), F.lit(n).alias("n_words"), F.col("g.key").alias("phrase")
        )
        candidates = rows if candidates is None else candidates.unionByName(rows)
    if candidates is None:
        return posts.withColumn("predicted_labels", F.array().cast(ENTITY_ARRAY))
    matches = candidates.join(phrases, ["phrase", "n_words"]).select(
        "_id", "pos", "n_words", "entity_group", "score"
    )
    ordered = F.array_sort(
        F.collect_list(F.struct(F.col("pos"), F.negative("n_words").alias("neg_len"), "n_words", "entity_group", "score"))
    )
    init = F.struct(F.lit(0).alias("next"), F.array().cast(_MATCH_ARRAY).alias("taken"))
    chosen = F.aggregate(
        ordered,
        init,
        lambda acc, m: F.when(
            m["pos"] >= acc["next"],
            F.struct(
                (m["pos"] + m["n_words"]).alias("next"),
                F.array_append(acc["taken"], F.struct(m["pos"].alias("pos"), m["n_words"].alias("n_words"), m["entity_group"].alias("entity_group"), m["score"].alias("score"))).alias("taken"),
            ),
        ).otherwise(acc),
    )
    per_post = matches.groupBy("_id").agg(chosen["taken"].alias("_taken"))
    joined = base.join(per_post, base[id_col] == per_post["_id"], "left").drop("_id")
    words = _words(F.col("_text"))
    seps = F.split(F.col("_text"), P.TOKEN, -1)

    def word_start(p: Column) -> Column:
        # Offset of word p: separators 0..p and words 0..p-1 precede it.
        return _sum_lengths(seps, p + 1) + _sum_lengths(words, p)

    def label(m: Column) -> Column:
        first = F.element_at(words, m["pos"] + 1)
        last_pos = m["pos"] + m["n_words"] - 1
        last = F.element_at(words, last_pos + 1)
        start = word_start(m["pos"]) + _lead(first)
        end = word_start(last_pos) + _lead(last) + F.length(_core(last))
        return F.struct(
            m["entity_group"].alias("entity_group"),
            m["score"].cast("double").alias("score"),
            F.substr(F.col("_text"), start + 1, end - start).alias("word"),
            start.cast("int").alias("start"),
            end.cast("int").alias("end"),
        )

    labels = F.transform(F.coalesce(F.col("_taken"), F.array().cast(_MATCH_ARRAY)), label)
    return joined.withColumn("predicted_labels", labels).drop("_taken", "_text")


_MATCH_ARRAY = "array<struct<pos:int,n_words:int,entity_group:string,score:double>>"
ENTITY_ARRAY = "array<struct<entity_group:string,score:double,word:string,start:int,end:int>>"


def group_entity_spans(token_labels: DataFrame, posts: DataFrame, id_col: str = "id", text_col: str = "text") -> DataFrame:
    """Merges sub-word labels into entity spans.

    A word takes the label and score of its first piece and spans all its
    pieces.  Consecutive words of one type join a group unless the word's
    label starts with 'B-'; 'O' groups are dropped.  Each span gets the mean
    of its words' non-null scores and the post text it covers.  Windows are
    partitioned by post, so each holds the words of one post.
    """
    # Repeated rows are identical; distinct collapses them map-side.
    pieces = token_labels.distinct()
    words = pieces.groupBy("id", "word_pos").agg(
        F.min(F.struct("piece_pos", "label", "score")).alias("_first"),
        F.min("char_start").alias("char_start"),
        F.max("char_end").alias("char_end"),
    ).select(
        "id", "word_pos", "char_start", "char_end",
        F.col("_first.label").alias("label"), F.col("_first.score").alias("score"),
    )
    w = Window.partitionBy("id").orderBy("word_pos")
    typed = words.withColumn("type", label_type(F.col("label")))
    starts_group = (
        F.lag("type").over(w).isNull()
        | (F.lag("type").over(w) != F.col("type"))
        | F.col("label").startswith("B-")
    )
    grouped = typed.withColumn("_grp", F.sum(F.when(starts_group, 1).otherwise(0)).over(w))
    spans = (
        grouped.filter(F.col("type") != "O")
        .groupBy("id", "_grp", "type")
        .agg(
            F.avg("score").alias("score"),
            F.min(F.struct("word_pos", "char_start")).getField("char_start").alias("char_start"),
            F.max(F.struct("word_pos", "char_end")).getField("char_end").alias("char_end"),
        )
    )
    texts = posts.select(F.col(id_col).alias("id"), F.col(text_col).alias("_text"))
    return spans.join(texts, "id", "left").select(
        "id",
        F.col("type").alias("entity_group"),
        "score",
        F.col("char_start").cast("int"),
        F.col("char_end").cast("int"),
        F.substr(T.text_or_empty("_text"), F.col("char_start") + 1, F.col("char_end") - F.col("char_start")).alias("word"),
    )


def missed_names(spans: DataFrame, scanned: DataFrame) -> DataFrame:
    """``(name, entity_group, posts, mentions, score)`` of the spans that share no character with a scanned name.

    ``spans`` are those of ``group_entity_spans``, ``scanned`` the posts with
    their ``predicted_labels``.  A name is the span's words without the
    punctuation around them; spans without any are left out.
    """
    found = F.exists("predicted_labels", lambda name: (name["start"] < F.col("char_end")) & (name["end"] > F.col("char_start")))
    name = F.array_join(F.filter(F.transform(_words(F.col("word")), _core), lambda core: core != ""), " ")
    missed = spans.join(scanned.select("id", "predicted_labels"), "id").filter(~found).withColumn("name", name)
    return missed.filter("name != ''").groupBy("name", "entity_group").agg(
        F.count_distinct("id").alias("posts"), F.count("*").alias("mentions"), F.avg("score").alias("score")
    )
