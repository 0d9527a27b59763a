"""Regular expressions shared by every job.

Java's ``\\w``, ``\\s`` and ``.`` do not match the character classes the
quality rules are defined over (Java's ``\\w`` misses accented letters, its
``\\s`` misses U+00A0 and its ``.`` skips U+0085), so the classes are spelled
out here once.  The same strings work in Spark (Java regex) and in RE2-based
engines such as DuckDB, except the two patterns with back-references.
"""

import re


def for_python(pattern: str) -> str:
    """The pattern with code points written as Python's ``re`` takes them."""
    return re.sub(r"\\x\{([0-9a-f]+)\}", lambda code: f"\\U{int(code[1], 16):08x}", pattern)


# Whitespace code points: U+0009-U+000D, U+001C-U+0020, U+0085, U+00A0, U+1680,
# U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WS = r"\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

# Word characters: Unicode letters, Unicode numbers and underscore.
WORD = r"\p{L}\p{N}_"

# A whitespace-separated token: a maximal run of non-whitespace.
TOKEN = f"[^{WS}]+"

# The same token for Java alone.  Printable ASCII is tested before the long class
# and no character is given back, which finds tokens several times as fast.
FAST_TOKEN = f"[!-~[^{WS}]]++"

# A run of one or more whitespace characters.
WS_RUN = f"[{WS}]+"

# Text made only of whitespace (or nothing).
BLANK = f"\\A[{WS}]*\\z"

# The 32 ASCII punctuation characters !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~
ASCII_PUNCT = r"[!-/:-@\[-`{-~]"

# Any character but line feed repeated five or more times in a row.
RUN5 = r"([^\n])\1{4}"

# A word character repeated three or more times in a row.
RUN3 = f"([{WORD}])\\1{{2,}}"

# The whole text is one @name with optional whitespace around it.
MENTION_ONLY = f"\\A[{WS}]*@[{WORD}]+[{WS}]*\\z"

# Characters counted by the unreadable check: anything that is not a letter,
# not printable ASCII (U+0020-U+007E) and not one of the five marks ¸ · ´ » «.
SPECIAL = r"[^\p{L}\x20-\x7e¸·´»«]"

# The same with tab, line feed and carriage return also allowed.
SPECIAL_LENIENT = r"[^\p{L}\x20-\x7e¸·´»«\t\n\r]"

# Noise removed before counting words: links, mentions, and any character that
# is neither a word character nor whitespace, matched left to right in one pass.
NOISE = f"http{FAST_TOKEN}|@{FAST_TOKEN}|[^a-z 0-9{WORD}{WS}]"

# A mention: @ and a run of word characters, not preceded by a word character.
MENTION = f"(?<![{WORD}])@([{WORD}]+)"

# Leading or trailing ASCII punctuation around a word (its "core" is the rest).
EDGE_PUNCT = r"^[!-/:-@\[-`{-~]+|[!-/:-@\[-`{-~]+$"

# The posting-time format of the export: 'Wed Apr 15 09:12:44 PDT 2026'.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
POST_DATE = (
    r"\A(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
    r"([0-9]{2}) ([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9]) PDT ([0-9]{4})\z"
)

# Informal contractions that a word tokenizer splits in two, with their parts.
CONTRACTIONS = {
    "cannot": ("can", "not"),
    "gimme": ("gim", "me"),
    "gonna": ("gon", "na"),
    "gotta": ("got", "ta"),
    "lemme": ("lem", "me"),
    "wanna": ("wan", "na"),
}
