"""Column expressions for text measures and quality flags.

Every function maps Columns to a Column and stays inside Spark's JVM
expressions, so whole-stage code generation covers them.  Null text is
treated as the empty string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from textsift.functions import patterns as P


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_or_empty(c: Column | str) -> Column:
    """The text, with null read as ''."""
    return F.coalesce(_col(c), F.lit(""))


def char_count(c: Column | str) -> Column:
    """Length in Unicode code points, whitespace included."""
    return F.length(text_or_empty(c))


def word_count(c: Column | str) -> Column:
    """Number of maximal runs of non-whitespace characters; 0 for blank text."""
    return F.regexp_count(text_or_empty(c), F.lit(P.FAST_TOKEN))


def whitespace_tokens(c: Column | str) -> Column:
    """Array of the whitespace-separated tokens, in order."""
    return F.regexp_extract_all(text_or_empty(c), F.lit(P.FAST_TOKEN), 0)


def is_blank(c: Column | str) -> Column:
    """True for null, empty or whitespace-only text."""
    return text_or_empty(c).rlike(P.BLANK)


def dedup_key(c: Column | str) -> Column:
    """Lower case with the 32 ASCII punctuation marks deleted."""
    return F.regexp_replace(F.lower(text_or_empty(c)), P.ASCII_PUNCT, "")


def is_empty(c: Column | str) -> Column:
    return char_count(c) == 0


def is_short(c: Column | str, below: int = 10) -> Column:
    return char_count(c) < below


def has_repetitive_chars(c: Column | str) -> Column:
    """Some character other than line feed occurs five or more times in a row."""
    return text_or_empty(c).rlike(P.RUN5)


def has_url(c: Column | str) -> Column:
    """Case-sensitive 'http' or 'www' anywhere in the text."""
    t = text_or_empty(c)
    return t.contains("http") | t.contains("www")


def has_mention(c: Column | str) -> Column:
    return text_or_empty(c).contains("@")


def is_mention_only(c: Column | str) -> Column:
    return text_or_empty(c).rlike(P.MENTION_ONLY)


def special_count(c: Column | str, lenient: bool = False) -> Column:
    return F.regexp_count(text_or_empty(c), F.lit(P.SPECIAL_LENIENT if lenient else P.SPECIAL))


def is_unreadable(c: Column | str, max_special: int = 5, lenient: bool = False) -> Column:
    """More than ``max_special`` special characters, counting repeats."""
    return special_count(c, lenient) > max_special


def has_too_many_numbers(c: Column | str, ratio: float = 0.3) -> Column:
    """ASCII digits over all code points strictly above ``ratio``; empty is False."""
    t = text_or_empty(c)
    share = F.try_divide(F.regexp_count(t, F.lit("[0-9]")).cast("double"), F.length(t).cast("double"))
    return F.coalesce(share > F.lit(ratio), F.lit(False))


def chars_per_word(c: Column | str) -> Column:
    """Code points per token, spaces included; null when there is no token."""
    return F.try_divide(char_count(c).cast("double"), word_count(c).cast("double"))


def squeeze_repeats(c: Column | str) -> Column:
    """Each run of three or more equal word characters becomes one character."""
    return F.regexp_replace(text_or_empty(c), P.RUN3, "$1")


def strip_noise(c: Column | str) -> Column:
    """Lower case, then delete links, mentions and punctuation in one pass."""
    return F.regexp_replace(F.lower(text_or_empty(c)), P.NOISE, "")


def flag(c: Column) -> Column:
    """A boolean condition as a 0/1 int."""
    return F.when(c, F.lit(1)).otherwise(F.lit(0)).cast("int")


def word_tokens(clean: Column | str) -> Column:
    """Word tokens of noise-stripped text.

    Splits on whitespace, then splits the informal contractions a word
    tokenizer separates ('cannot' -> 'can' 'not', ...); 'wanna' stays whole
    when it is the last token of the text.
    """
    runs = F.regexp_extract_all(_col(clean), F.lit(P.FAST_TOKEN), 0)
    n = F.size(runs)

    def parts(t: Column, i: Column) -> Column:
        expr = F.array(t)
        for word, (a, b) in P.CONTRACTIONS.items():
            cond = t == F.lit(word)
            if word == "wanna":
                cond = cond & (i < n - 1)
            expr = F.when(cond, F.array(F.lit(a), F.lit(b))).otherwise(expr)
        return expr

    return F.flatten(F.transform(runs, parts))
