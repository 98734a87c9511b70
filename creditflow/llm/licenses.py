"""Find known software and content licences by the digest of their canonical text.

Two texts count as the same licence when they differ only in case, punctuation,
white space, copyright lines and equivalent spellings.  Both the known licences
and the scanned texts are reduced to that canonical form and joined on its
SHA-256.  The known licences are the texts below and the files of
``license_texts``, each in its usual wordings.

Defined cases: a null or empty text, or one made of copyright lines only,
matches nothing; repeated rows match once each; other columns are ignored.
"""

from __future__ import annotations

import re
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS
OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER
TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

#: Licence identifier and text: short whole licences, then the usual one-line notices.
KNOWN_LICENSES = (
    ("MIT", f"""Permission is hereby granted, free of charge, to any person obtaining a copy of
this software and associated documentation files (the "Software"), to deal in
the Software without restriction, including without limitation the rights to
use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of
the Software, and to permit persons to whom the Software is furnished to do so,
subject to the following conditions:
The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
{_WARRANTY}"""),
    ("ISC", f"""Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted, provided that the above copyright notice
and this permission notice appear in all copies.
{_ISC_DISCLAIMER}"""),
    ("0BSD", f"""Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted.
{_ISC_DISCLAIMER}"""),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
)

#: Headings that often stand above licences whose text has none.
HEADINGS = {
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)"),
    "ISC": ("ISC License", "The ISC License"),
    "0BSD": ("BSD Zero Clause License", "Zero-Clause BSD"),
    "BSD-2-Clause": ("BSD 2-Clause License", 'BSD 2-Clause "Simplified" License'),
    "BSD-3-Clause": ("BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License'),
}

#: Pattern and replacement for wordings that are as usual as that of the known text.
OTHER_WORDINGS = (
    (r"(?s)(END OF TERMS AND CONDITIONS).*", r"\1"),  # without advice on how to apply the licence
    (r"(?m)^ *\d\. +(?=Redistributions|Neither)", "* "),
    (r"HOLDER(?=\s+OR\s+CONTRIBUTORS)", "OWNER"),
)

#: Pattern and replacement, applied in order to lower-case text.  None reaches across lines.
CANONICAL_RULES = (
    (r"(?m)^[^\p{L}\p{N}\n(©]*(?:copyright|\(c\)|©)(?:[^\p{L}\n]|\(c\))*(?:\d|©|\(c\)|by\b).*$", ""),  # copyright lines
    # Lines that name an owner without a year, but not the licences' own wording about copyright.
    (r"(?m)^[^\p{L}\p{N}\n]*copyright[ \t:]+(?!(?:notices?|holders?|owners?|licen[cs]es?|laws?|lines?|interests?|statements?|permission|and|or|on|in|of|is|to|also)\b)\p{L}.*$", ""),
    (r"\(c\)|©", " copyright "),
    (r"[^\p{L}\p{N}\n]+", " "),  # punctuation and white space
)

#: Parts of words with an equivalent spelling.
EQUIVALENT_SPELLINGS = {
    "licenc": "licens",
    "isation": "ization",
    "ising": "izing",
    "ised": "ized",
    "behaviour": "behavior",
    "colour": "color",
    "favour": "favor",
    "honour": "honor",
    "labour": "labor",
}


def canonical_lines(text: Column) -> Column:
    """The lines of a text, each in the form in which equal licences are equal strings."""
    text = F.lower(text)
    for pattern, replacement in CANONICAL_RULES:
        text = F.regexp_replace(text, pattern, replacement)
    for spelling, other in EQUIVALENT_SPELLINGS.items():
        text = F.replace(text, F.lit(spelling), F.lit(other))
    return F.transform(F.split(text, "\n"), lambda line: F.trim(line))


def _whole(lines: Column) -> Column:
    return F.array_join(F.filter(lines, lambda line: line != ""), " ")


def _digest(canonical: Column) -> Column:
    """SHA-256 of a canonical text; null where nothing is left of it."""
    return F.sha2(F.nullif(canonical, F.lit("")), 256)


def license_digest(text: Column) -> Column:
    """SHA-256 of the canonical form of a whole text."""
    return _digest(_whole(canonical_lines(text)))


def whole_licenses() -> list[tuple[str, str]]:
    """Licence identifier and text of the files of ``license_texts``."""
    texts = sorted((f for f in files("creditflow.llm").joinpath("license_texts").iterdir() if f.name.endswith(".txt")), key=lambda f: f.name)
    return [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in texts]


def _wordings(name: str, text: str) -> set[str]:
    """A known text in its usual wordings, with and without a heading."""
    bodies = {text}
    for pattern, replacement in OTHER_WORDINGS:
        bodies |= {re.sub(pattern, replacement, body) for body in bodies}
    if "\n" not in text:
        return bodies
    heads = ("", *(f"{heading}\n" for heading in HEADINGS.get(name, ())))
    return {head + reserved + body for head in heads for reserved in ("", "All rights reserved.\n") for body in bodies}


def known_license_digests(spark: SparkSession) -> DataFrame:
    """``digest, license`` of the bundled licences."""
    rows = [(name, wording) for name, text in (*KNOWN_LICENSES, *whole_licenses()) for wording in sorted(_wordings(name, text))]
    known = spark.createDataFrame(pa.table({"license": [r[0] for r in rows], "text": [r[1] for r in rows]}))
    return known.select(license_digest(F.col("text")).alias("digest"), "license").distinct()


def match_licenses(texts: DataFrame, known: DataFrame) -> DataFrame:
    """Rows of ``texts (text, ...)`` whose entire text is a known licence, with ``license``.

    ``known (digest, license)`` comes from :func:`known_license_digests` or from
    a table of the same form.
    """
    return texts.withColumn("digest", license_digest(F.col("text"))).join(known, "digest").drop("digest")


def document_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Licences of every document of ``docs (doc_id, text, ...)``.

    ``license`` names the licence that the whole text is; ``notices`` lists the
    licences that single lines of it are, sorted.
    """
    lines = docs.select("doc_id", canonical_lines(F.col("text")).alias("lines"))
    parts = lines.select("doc_id", F.posexplode(F.concat(F.array(_whole(F.col("lines"))), F.col("lines"))).alias("line", "part"))
    found = (
        parts.where("part <> ''")
        .select("doc_id", "line", _digest(F.col("part")).alias("digest"))
        .join(known, "digest")
        .groupBy("doc_id")
        .agg(
            F.min(F.when(F.col("line") == 0, F.col("license"))).alias("license"),
            F.array_sort(F.collect_set(F.when(F.col("line") > 0, F.col("license")))).alias("notices"),
        )
    )
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", "license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices")
    )
