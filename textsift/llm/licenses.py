"""Recognises licences by the digest of their canonical text.

Texts that differ only in case, punctuation, spacing, copyright lines or
equivalent spellings have one canonical form.  A document is looked up whole
and line by line: a line is a text of its own, which is how licence notices
stand in documents.  Everything runs as Spark SQL expressions, and the digests
of the known texts are a small table that is joined to the documents'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textsift.llm.tables import text_or_empty

# Spellings that licence texts use for one another, with their common form, applied in this order.
EQUIVALENT = [
    ("licenc", "licens"),
    ("sub-licens", "sublicens"),
    ("authoris", "authoriz"),
    ("organis", "organiz"),
    ("recognis", "recogniz"),
    ("favour", "favor"),
    ("merchantibility", "merchantability"),
    ("non-commercial", "noncommercial"),
    ("per cent", "percent"),
    ("copyright owner", "copyright holder"),
    ("https://", ""),
    ("http://", ""),
    ("©", "copyright"),
    ("(c)", "copyright"),
]

PERMISSION = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
    "to permit persons to whom the Software is furnished to do so"
)
NO_WARRANTY = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO '
    "THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE "
    "AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
    "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
    "DEALINGS IN THE SOFTWARE."
)
ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
ISC_WARRANTY = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING '
    "ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, "
    "DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, "
    "WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE "
    "USE OR PERFORMANCE OF THIS SOFTWARE."
)
KEEP_NOTICE = "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."
KEEP_ALL = "provided that the above copyright notice and this permission notice appear in all copies."

BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met:"
)
BSD_SOURCE = (
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
)
BSD_BINARY = (
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
    "disclaimer in the documentation and/or other materials provided with the distribution."
)
BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
BSD_WARRANTY = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, '
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
    "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)

TEXTS = [
    ("MIT", f"{PERMISSION}, subject to the following conditions:\n{KEEP_NOTICE}\n{NO_WARRANTY}"),
    ("MIT", f"MIT License\n{PERMISSION}, subject to the following conditions:\n{KEEP_NOTICE}\n{NO_WARRANTY}"),
    ("MIT", f"The MIT License\n{PERMISSION}, subject to the following conditions:\n{KEEP_NOTICE}\n{NO_WARRANTY}"),
    ("MIT-0", f"{PERMISSION}.\n{NO_WARRANTY}"),
    ("ISC", f"{ISC_GRANT}, {KEEP_ALL}\n{ISC_WARRANTY}"),
    ("ISC", f"ISC License\n{ISC_GRANT}, {KEEP_ALL}\n{ISC_WARRANTY}"),
    ("0BSD", f"{ISC_GRANT}.\n{ISC_WARRANTY}"),
    *[
        (licence, "\n".join([*title, BSD_GRANT, *[f"{n}. {c}" if numbered else f"* {c}" for n, c in enumerate(clauses, 1)], BSD_WARRANTY]))
        for licence, name, clauses in (
            ("BSD-2-Clause", "BSD 2-Clause License", [BSD_SOURCE, BSD_BINARY]),
            ("BSD-3-Clause", "BSD 3-Clause License", [BSD_SOURCE, BSD_BINARY, BSD_NAMES]),
        )
        for title in ([], [name])
        for numbered in (True, False)
    ],
]

# Licences as notices name them: identifier and names.
NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "Modified BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    **{
        f"{short}-{version}.0": [f"GNU {kind}General Public License, version {version}", f"GNU {short} v{version}", f"{short}v{version}"]
        for short, kind, versions in (("GPL", "", (2, 3)), ("LGPL", "Lesser ", (3,)), ("AGPL", "Affero ", (3,)))
        for version in versions
    },
    **{
        f"CC-{terms}-{version}": [f"CC {terms} {version}"]
        for terms in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
        for version in ("2.0", "3.0", "4.0")
    },
}
# A copyright line: a marker with a year or a holder behind it.  In licences, other words follow the marker where a line is cut.
COPYRIGHT_LINE = (
    r"(?m)^\W*(all rights reserved\b|((copyright|©|\(c\))[ \t:]*+)++"
    r"(?!notices?\b|holders?\b|owners?\b|laws?\b|licen[sc]es?\b|interests?\b|statements?\b|disclaimers?\b|and\b|or\b|in\b|to\b|\s*$))[^\n]*$"
)
# What notices put before the name.
OPENING = r"^(this \w+ is )?(licensed|released|distributed|available|published) under (the )?(terms of the )?"


def known_texts() -> list[tuple[str, str]]:
    """``(licence, text)`` of the licence texts and notices that are known by default."""
    notices = [(licence, name) for licence, names in NAMES.items() for name in names]
    return TEXTS + notices + [(licence, f"SPDX-License-Identifier: {licence}") for licence in NAMES]


def canonical_lines(text: Column) -> Column:
    """The lines of ``text`` that have words, without the differences that do not change a licence."""
    out = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, " ")
    for spelling, common in EQUIVALENT:
        out = F.replace(out, F.lit(spelling), F.lit(common))
    words = F.regexp_replace(out, r"[^\p{L}\p{N}\n]+", " ")
    return F.filter(F.transform(F.split(words, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def digest(words: Column) -> Column:
    """Digest of a canonical line or text, whatever introduces the name of its licence."""
    return F.sha2(F.regexp_replace(words, OPENING, ""), 256)


def digests(known: DataFrame) -> DataFrame:
    """``(digest, license)`` for ``known (license, text)``; a text known under several names takes the first."""
    named = known.select("license", F.array_join(canonical_lines(F.col("text")), " ").alias("words")).filter("words <> ''")
    return named.groupBy(digest(F.col("words")).alias("digest")).agg(F.min("license").alias("license"))


def default_licenses(spark: SparkSession) -> DataFrame:
    """``known_texts`` as a table."""
    rows = [F.struct(F.lit(licence).alias("license"), F.lit(text).alias("text")) for licence, text in known_texts()]
    return spark.range(1).select(F.inline(F.array(*rows)))


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``(doc_id, text_digest, license, notices)`` for every row of ``docs (doc_id, text, ...)``.

    ``license`` is the known text that the whole document equals, null if
    none; ``notices`` are the licences, sorted, whose text or notice a line of
    it equals.  Null text counts as empty and equals no licence.  Rows that
    repeat are each answered.
    """
    found = digests(known)
    # As many entries as the licence table has texts.
    table = found.agg(F.map_from_entries(F.collect_list(F.struct("digest", "license"))).alias("known")).first()["known"]
    lookup = F.create_map(*[F.lit(x) for pair in sorted(table.items()) for x in pair]) if table else F.lit(None).cast("map<string,string>")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), canonical_lines(text_or_empty()).alias("lines"))
    named = F.transform("lines", lambda line: F.try_element_at(lookup, digest(line)))
    notices = F.array_sort(F.array_distinct(F.array_compact(named)))
    keyed = texts.select("doc_id", digest(F.array_join("lines", " ")).alias("text_digest"), notices.alias("notices"))
    return keyed.join(F.broadcast(found), F.col("text_digest") == F.col("digest"), "left").select(
        "doc_id", "text_digest", "license", "notices"
    )
