"""Finding texts that are a known licence or licence notice, by canonical digests.

A text is normalised so that copies of one licence become equal: case, punctuation and
white space go, lines with a copyright owner go, and words with several spellings get one.
The digests of the whole result are joined with those of known texts.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.llm.documents import with_ids
from mailsift.session import written

#: Words that licence texts use interchangeably, each with the one kept.
SPELLINGS = {
    "licence": "license", "licenced": "licensed", "licences": "licenses", "sublicence": "sublicense",
    "acknowledgement": "acknowledgment", "authorised": "authorized", "organisation": "organization",
    "whilst": "while", "holders?|owners": "owner", "https": "http",
}

#: What follows "copyright" or "(c)" where a wrapped line of running text starts with it.
_RUNNING = ("holders?|owners?|ownership|notices?|and|or|of|on|if|are|laws?|disclaimer|interest|permission|resulting|licen[cs]e|"
            "treaty|doctrines|statement|the software|you must|under|representations")

#: Notices and short licences by SPDX identifier; whole licences lie in ``licence_texts``.
KNOWN = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
                "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("MIT", """MIT License

Copyright (c) <year> <copyright holders>

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation \
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, \
modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software \
is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES \
OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE \
LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR \
IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """ISC License

Copyright (c) <year> <owner>

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, \
provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED \
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR \
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, \
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
]


def canonical_lines(text: Column) -> Column:
    """The lines of a text with only what tells licences apart: lower-case words, single spaces."""
    words = F.regexp_replace(text, rf"(?im)^\W*((copyright\b|\(c\)|©)(?!\s+({_RUNNING})\b).*|all rights reserved\W*?)$", "")
    words = F.regexp_replace(F.lower(words), r"[^\p{L}\p{N}\n]+", " ")
    for spelling, kept in SPELLINGS.items():
        words = F.regexp_replace(words, rf"\b{spelling}\b", kept)
    return words


def _digest(lines: Column) -> Column:
    return F.sha2(F.trim(F.regexp_replace(lines, r"\s+", " ")), 256)


def _notices() -> list[tuple[str, str]]:
    """The notices that licences ask for or that are usual, in one paragraph each."""
    names = [("MIT", "MIT License"), ("ISC", "ISC License"), ("Apache-2.0", "Apache License, Version 2.0"),
             ("Apache-2.0", "Apache License 2.0"), ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-3-Clause", "BSD 3-Clause License"),
             ("MPL-1.1", "Mozilla Public License, version 1.1"), ("MPL-2.0", "Mozilla Public License, version 2.0")]
    found = [("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                            "compliance with the License. You may obtain a copy of the License at")]
    for short, long, work, versions in (
            ("GPL", "GNU General Public License", "program", ("1.0", "2.0", "3.0")),
            ("LGPL", "GNU Library General Public License", "library", ("2.0",)),
            ("LGPL", "GNU Lesser General Public License", "library", ("2.1", "3.0"))):
        for version in versions:
            number = version.removesuffix(".0")
            names += [(f"{short}-{version}-only", f"{long}, version {v}") for v in {number, version}]
            found += [(f"{short}-{version}-or-later",
                       f"This {w} is free software; you can redistribute it and/or modify it under the terms of the {long} as published "
                       f"by the Free Software Foundation; either version {v} of the License, or (at your option) any later version.")
                      for v in {number, version} for w in {work, "program"}]
    for code, kind in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                       ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                       ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
        names += [(f"CC-{code}-4.0", f"CC {code} 4.0"), (f"CC-{code}-4.0", f"Creative Commons {kind} 4.0 International License")]
    return found + [(licence, f"{start} under {article}{name}") for licence, name in names for article in ("", "a ", "the ")
                    for start in ("Licensed", "Released", "Distributed", "This work is licensed", "This project is licensed")]


def _variants(text: str) -> set[str]:
    """A licence as it is, without its heading, without what follows its terms, and with earlier postal addresses."""
    found = {text, re.sub(r"\A(MIT|ISC|BSD \d-Clause) License\n", "", text)}
    found |= {re.split(r"(?<=END OF TERMS AND CONDITIONS)", t)[0] for t in found}
    address = r"51 Franklin St(reet)?, Fifth Floor,\s+Boston,\s+MA\s+02110-1301,?\s+USA"
    return found | {re.sub(address, old, t) for t in found for old in (
        "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "675 Mass Ave, Cambridge, MA 02139, USA")}


def known_licences(spark: SparkSession) -> DataFrame:
    """The built-in notices and texts as ``(licence, text)``."""
    texts = [(re.sub(r"(\.university)?\.txt$", "", file.name), file.read_text(encoding="utf-8"))
             for file in files("mailsift.llm").joinpath("licence_texts").iterdir() if file.name.endswith(".txt")]
    return spark.createDataFrame([(licence, t) for licence, text in KNOWN + texts for t in sorted(_variants(text))] + _notices(),
                                 "licence string, text string")


def licensed(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, licence, notices)``: the licence that a whole text is, and those that its lines or paragraphs state.

    ``known`` has ``licence`` and ``text``. A text, line or paragraph counts if it equals a known text after
    both are made canonical; known texts that become equal count as the first by name.
    ``notices`` is sorted and empty if there are none; ``licence`` is null if the text is none.
    A null text is none. Rows that repeat an id share their notices; those without an id have none.
    """
    digests = known.select("licence", _digest(canonical_lines(F.col("text"))).alias("digest")).groupBy("digest").agg(
        F.min("licence").alias("licence"))
    lines = docs.select(F.col(id_col).alias("id"), canonical_lines(F.col(text_col)).alias("lines"))
    wrapped = F.filter(F.split("lines", r"\n *\n"), lambda paragraph: F.trim(paragraph, F.lit(" \n")).contains("\n"))
    # a text that is a single paragraph is looked up as a whole
    wrapped = F.when(F.size(F.split("lines", r"\n *\n", 2)) > 1, wrapped).otherwise(F.array().cast("array<string>"))
    notices = lines.select("id", F.explode(F.concat(F.split("lines", "\n"), wrapped)).alias("line")).select(
        "id", _digest(F.col("line")).alias("digest")).join(digests, "digest").groupBy("id").agg(
        F.array_sort(F.collect_set("licence")).alias("notices"))
    whole = lines.select("id", _digest(F.col("lines")).alias("digest")).join(digests, "digest", "left")
    return with_ids(whole, written(notices, "notices"), "left").select(
        F.col("id").alias(id_col), "licence", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
