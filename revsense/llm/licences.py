"""Licence scan by digests of canonical texts.

A text's canonical form has no copyright lines, case or punctuation, and one spelling
for words that are written in several ways.  Whole documents and
their single lines are joined by the digest of that form with those of known licences: full texts
and the usual notices that name a licence.

A null text and one without letters or digits match nothing.  Rows that repeat a document
each get its result; with no known licences, or no documents, nothing is found.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revsense.llm.work import stored, with_bound
from revsense.sources.tables import read_table

# Licences by the names that notices give them.
NAMES = {
    "MIT": ("MIT", "Expat"),
    "ISC": ("ISC",),
    "0BSD": ("BSD Zero Clause", "0BSD"),
    "BSD-2-Clause": ("BSD 2-Clause", "Simplified BSD", "BSD-2-Clause"),
    "BSD-3-Clause": ("BSD 3-Clause", "Modified BSD", "New BSD", "BSD-3-Clause"),
    "Apache-2.0": ("Apache 2.0", "Apache License, Version 2.0", "Apache Software License 2.0"),
    "MPL-2.0": ("Mozilla Public License 2.0", "MPL 2.0"),
    "GPL-2.0": ("GNU General Public License, version 2", "GPL 2.0", "GPL 2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GPL 3.0", "GPL 3"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPL 3.0", "LGPL 3"),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "AGPL 3.0", "AGPL 3"),
    "CC0-1.0": ("CC0 1.0", "Creative Commons Zero 1.0"),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0 International"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International"),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International"),
}
NOTICES = (
    "{}", "Licensed under {}", "Released under {}", "Distributed under {}", "Published under {}", "Available under {}",
    "This work is licensed under {}", "This file is licensed under {}", "This project is licensed under {}",
    "This software is licensed under {}", "This software is released under {}", "This program is distributed under {}",
    "SPDX-License-Identifier: {}",
)
# Texts by licence and edition; they differ in addresses, links and appendices.
TEXTS_DIR = Path(__file__).parent / "licence_texts"
FULL_TEXTS = {
    "MIT": """MIT License
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """ISC License
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.""",
}
# A line that states whose the work is; licence texts only mention the word within sentences.
COPYRIGHT_LINE = r"(?m)^[^\p{L}\p{N}\n]*(copyright\b\s*(\(c\)|©|\d|by\b)|\(c\)\s*\d|©).*$"
# Spellings that mean the same, in order; they apply to lower-case words with single spaces.
SPELLINGS = (
    (r"\blicen[cs](e|es|ed|ing)\b", "licens$1"), (r"\bsub licens", "sublicens"), (r"\bnon (infringement|commercial)\b", "non$1"),
    (r"\bgnu (lesser |affero |)general public\b", "gnu $1gpl"), (r"\bgnu lesser gpl\b", "lgpl"), (r"\bgnu affero gpl\b", "agpl"),
    (r"\bgnu (gpl|lgpl|agpl)\b", "$1"), (r"\b(the|a|an|version|software license|license) ", ""),
    (r" (license|licence)$", ""), (r"\bv(\d)", "$1"), (r"\b(gpl|lgpl|agpl) (\d) 0\b", "$1 $2"), (r"\b(gpl|lgpl|agpl)(\d)\b", "$1 $2"),
)


# Spellings only differ in texts that hold one of these; others are compared as they are.
NAMING = ("licen", "under", "gnu", "gpl")


def _holds(text: Column, parts: tuple[str, ...]) -> Column:
    found = F.contains(text, F.lit(parts[0]))
    for part in parts[1:]:
        found = found | F.contains(text, F.lit(part))
    return found


def canonical_lines(text: Column) -> Column:
    """The lines of a text in lower case, without copyright lines and punctuation; empty lines stay."""
    text = F.lower(text)
    text = F.when(_holds(text, ("copyright", "(c)", "©")), F.regexp_replace(text, F.lit(COPYRIGHT_LINE), F.lit(""))).otherwise(text)
    return F.split(F.regexp_replace(text, F.lit(r"[^\p{L}\p{N}\n]+"), F.lit(" ")), "\n")


def canonical(words: Column) -> Column:
    """One spelling of lower-case text without punctuation."""
    words = F.trim(words)
    spelled = words
    for pattern, spelling in SPELLINGS:
        spelled = F.regexp_replace(spelled, F.lit(pattern), F.lit(spelling))
    return F.when(_holds(words, NAMING), spelled).otherwise(words)


def one_line(lines: Column) -> Column:
    """Lines without punctuation as one, with single spaces."""
    return F.array_join(F.filter(F.transform(lines, lambda x: F.trim(x)), lambda x: x != ""), " ")


def digest(words: Column) -> Column:
    return F.sha2(canonical(words), 256)


def full_texts() -> list[tuple[str, str]]:
    """Licences and their whole texts; short ones without a title and with each of their names as title."""
    files = [(path.stem.split("_")[0], path.read_text("utf-8")) for path in sorted(TEXTS_DIR.glob("*.txt"))]
    found = [*FULL_TEXTS.items(), *files]
    for licence, text in [x for x in found if len(x[1]) < 2000]:
        title, _, rest = text.partition("\n")
        body = rest if title.strip().endswith("License") else text
        found += [(licence, body), *[(licence, f"{name}{end}\n{body}") for name in NAMES[licence] for end in ("", " License")]]
    return found


def known_licences(spark: SparkSession) -> DataFrame:
    """``licence`` and ``digest`` of the full texts and notices known here."""
    texts = [(k, n.format(name + end)) for k, names in NAMES.items() for name in names for n in NOTICES for end in ("", " License")]
    frame = spark.createDataFrame([*texts, *full_texts()], "licence string, text string")
    return digests(frame)


def digests(texts: DataFrame) -> DataFrame:
    """``licence`` and ``digest`` of licence texts given as ``licence`` and ``text``."""
    return (texts.select("licence", digest(one_line(canonical_lines(F.col("text")))).alias("digest"))
            .groupBy("digest").agg(F.min("licence").alias("licence")))


def scan(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id``, ``digest`` of the whole text, its ``licence`` if it is one, and all ``licences`` found in it."""
    known = stored(known, "licences")
    rows = docs.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id",
                       canonical_lines(F.coalesce("text", F.lit(""))).alias("lines"))
    whole = rows.select("key", "doc_id", digest(one_line(F.col("lines"))).alias("digest"))
    lines = rows.select("key", F.explode("lines").alias("line")).where("trim(line) != ''")
    named = (lines.select("key", digest(F.col("line")).alias("digest")).join(with_bound(known), "digest")
             .groupBy("key").agg(F.sort_array(F.collect_set("licence")).alias("in_lines")))
    return (whole.join(with_bound(known), "digest", "left").join(with_bound(stored(named, "licences")), "key", "left")
            .select("doc_id", "digest", "licence", F.array_sort(F.array_distinct(F.array_compact(F.concat(
                F.coalesce("in_lines", F.array().cast("array<string>")), F.array("licence"))))).alias("licences")))


def scan_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document is or names."""
    return scan(read_table(spark, tables_dir, "documents"), known_licences(spark))
