"""Language identification with a character n-gram naive Bayes model.

Training is two aggregates over labelled sentences: counts per
``(language, gram)`` and per language.  The model is a table with one row per
gram and one log-probability column per language (add-one smoothing), plus a
log-prior row.  Its size depends on the labelled sentences, not on the corpus:
after a size check every post is scored in place, by looking its grams up in
sorted arrays.  A larger model is joined to the exploded grams instead, and
the log-probabilities are summed per post.  Text without any letter is
``'unknown'``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textsift.functions import text as T
from textsift.session import BROADCAST_MAX_ROWS, ship_by_value

ship_by_value(__name__)

GRAM = 3
SMOOTHING = 1.0
UNKNOWN = "unknown"
PRIOR_GRAM = "\u0000prior"
CHARACTERS_AT_ONCE = 1_000_000


def char_grams(text: Column | str, n: int = GRAM) -> Column:
    """Character ``n``-grams of the lower-cased letter runs, each padded by spaces."""
    words = F.regexp_extract_all(F.lower(T.text_or_empty(text)), F.lit(r"\p{L}+"), 0)
    padded = F.transform(words, lambda w: F.concat(F.lit(" "), w, F.lit(" ")))
    return F.flatten(
        F.transform(
            padded,
            lambda p: F.transform(
                F.sequence(F.lit(1), F.greatest(F.length(p) - n + 1, F.lit(1))),
                lambda i: F.substr(p, i, F.lit(n)),
            ),
        )
    )


def has_letter(text: Column | str) -> Column:
    return T.text_or_empty(text).rlike(r"\p{L}")


def training_rows(samples: DataFrame) -> DataFrame:
    """Labelled sentences with the label trimmed and lower-cased; unusable rows dropped."""
    lang = F.lower(F.trim("lang"))
    return samples.select("text", lang.alias("lang")).filter(
        F.col("lang").isNotNull() & (F.col("lang") != "") & (F.length(T.text_or_empty("text")) > 0)
    )


def fit(samples: DataFrame, languages: list[str] | None = None) -> DataFrame:
    """The model table: ``gram`` and one ``lp_<language>`` column per language.

    ``samples`` holds ``(text, lang)`` rows already cleaned by
    ``training_rows``.  The list of languages is read once; it is the label
    set, a handful of values.
    """
    if languages is None:
        languages = sorted(r["lang"] for r in samples.select("lang").distinct().collect())
    grams = samples.select("lang", F.explode(char_grams("text")).alias("gram"))
    counts = grams.groupBy("gram").pivot("lang", languages).agg(F.count(F.lit(1))).na.fill(0)
    # Two single-row summaries: vocabulary size and grams per language, and
    # training rows per language.
    totals = counts.agg(F.count(F.lit(1)).alias("_vocab"), *[F.sum(f"`{lang}`").alias(lang) for lang in languages]).first()
    rows = samples.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()
    per_lang = {r["lang"]: r["n"] for r in rows}
    total_rows = sum(per_lang.values())
    vocab = totals["_vocab"]
    model = counts.select(
        "gram",
        *[
            F.log((F.col(f"`{lang}`") + F.lit(SMOOTHING)) / F.lit((totals[lang] or 0) + SMOOTHING * vocab)).alias(f"lp_{lang}")
            for lang in languages
        ],
    )
    spark = samples.sparkSession
    prior = spark.range(1).select(
        F.lit(PRIOR_GRAM).alias("gram"),
        *[
            F.log(F.lit((per_lang.get(lang, 0) + SMOOTHING) / (total_rows + SMOOTHING * len(languages)))).alias(f"lp_{lang}")
            for lang in languages
        ],
    )
    return model.unionByName(prior)


def model_languages(model: DataFrame) -> list[str]:
    return [c[3:] for c in model.columns if c.startswith("lp_")]


def _codes(characters: np.ndarray) -> np.ndarray:
    """One number for each run of three characters."""
    wide = characters.astype(np.int64)
    return wide[:-2] << 42 | wide[1:-1] << 21 | wide[2:]


class Scorer:
    """The model as sorted arrays, scoring many texts at a time."""

    def __init__(self, model: pd.DataFrame, languages: list[str]):
        self.languages = sorted(languages)
        weights = model[[f"lp_{lang}" for lang in self.languages]].to_numpy()
        is_prior = (model["gram"] == PRIOR_GRAM).to_numpy()
        self.prior = weights[is_prior][0]
        codes = np.array([_codes(np.array([*map(ord, gram)]))[0] for gram in model["gram"][~is_prior]], np.int64)
        order = np.argsort(codes)
        self.codes, self.weights = codes[order], weights[~is_prior][order]

    def __call__(self, texts: list[str]) -> list[str]:
        """Languages of lower-case texts whose letter runs have a space on each side."""
        characters = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)
        ends = characters == ord("\n")
        # Runs of letters are apart, so a gram never has a space in its middle.
        at = np.flatnonzero((characters[1:-1] != ord(" ")) & ~(ends[:-2] | ends[1:-1] | ends[2:])) if len(characters) > 2 else np.empty(0, int)
        post = np.cumsum(ends)[at]
        codes = _codes(characters)[at] if len(at) else at
        place = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        known = self.codes[place] == codes if len(self.codes) else np.zeros(len(at), bool)
        totals = [np.bincount(post[known], self.weights[place[known], k], len(texts)) + prior for k, prior in enumerate(self.prior)]
        names = np.array(self.languages, object)[np.argmax(totals, axis=0)]
        return np.where(np.bincount(post, minlength=len(texts)) > 0, names, UNKNOWN).tolist()


def detect(posts: DataFrame, model: DataFrame, id_col: str = "id", text_col: str = "text", out_col: str = "language") -> DataFrame:
    """Adds ``out_col``: the most likely language, or 'unknown' for text without letters.

    ``posts`` must hold one row per ``id_col`` value.  Ties go to the
    language first in name order.
    """
    if model.count() > BROADCAST_MAX_ROWS:
        return detect_by_join(posts, model, id_col, text_col, out_col)
    # Travels with the function below, so that executors need not import this package.
    scorer = Scorer(model.toPandas(), model_languages(model))

    @F.pandas_udf("string")
    def language(texts: pd.Series) -> pd.Series:
        pieces = texts.groupby(texts.str.len().cumsum() // CHARACTERS_AT_ONCE, sort=False)
        return pd.Series([name for _, piece in pieces for name in scorer(piece.tolist())], dtype=object)

    letters = F.regexp_replace(F.lower(T.text_or_empty(text_col)), r"\P{L}+", " ")
    return posts.withColumn(out_col, language(F.concat(F.lit(" "), letters, F.lit(" "))))


def detect_by_join(posts: DataFrame, model: DataFrame, id_col: str = "id", text_col: str = "text", out_col: str = "language") -> DataFrame:
    """``detect`` for a model of any size."""
    languages = model_languages(model)
    grams_model = model.filter(F.col("gram") != PRIOR_GRAM)
    prior = model.filter(F.col("gram") == PRIOR_GRAM)
    # Ids are never null; with that filter stated and explode_outer (which
    # adds no inferred filter), the scoring branch and the final join share
    # one scan and shuffle of the posts.
    posts = posts.filter(F.col(id_col).isNotNull())
    grams = posts.select(F.col(id_col).alias("_id"), F.explode_outer(char_grams(text_col)).alias("gram")).filter(
        F.col("gram").isNotNull()
    )
    scores = (
        grams.join(grams_model, "gram")
        .groupBy("_id")
        .agg(*[F.sum(f"lp_{lang}").alias(f"s_{lang}") for lang in languages])
    )
    # One row of log-priors, one value per language.
    prior_row = prior.first()
    totals = {lang: F.coalesce(F.col(f"s_{lang}"), F.lit(0.0)) + F.lit(prior_row[f"lp_{lang}"]) for lang in languages}
    best = _argmax(totals)
    joined = posts.join(scores, posts[id_col] == scores["_id"], "left")
    language = F.when(has_letter(text_col), best).otherwise(F.lit(UNKNOWN))
    return joined.withColumn(out_col, language).drop("_id", *[f"s_{lang}" for lang in languages])


def _argmax(totals: dict[str, Column]) -> Column:
    # greatest() over (score, -rank) structs picks the highest score, then the
    # language first in name order.
    names = sorted(totals)
    entries = [F.struct(totals[lang].alias("s"), F.lit(-i).alias("r"), F.lit(lang).alias("l")) for i, lang in enumerate(names)]
    if len(entries) == 1:
        return entries[0].getField("l")
    return F.greatest(*entries).getField("l")
