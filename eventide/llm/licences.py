"""Licence texts and notices found by a digest of their canonical form.

Case, punctuation, white space, copyright lines and spelling variants don't change what a
licence says. Every text is brought to one canonical form, and its digest is looked up
among the digests of known licences. It is looked up as a whole, by paragraph, and by
line, so that a notice inside a longer document is found as well. A long licence text is also
looked up wherever its opening words stand, however it is cut into lines and paragraphs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.work import texts_of

TEXTS = Path(__file__).parent / "licence_texts"  # complete texts, named by their SPDX identifier
LONG_TEXT = 400  # characters from which a licence text is looked up anywhere
OPENING = 40

COPYRIGHT_LINE = r"(?m)^[^\p{L}\p{N}\n©]*(copyright\b|©|\(c\)\s)[^\n]*$"

# Spellings that licence matching treats as equal: pattern, canonical form.
EQUAL_SPELLINGS = [
    (r"\blicence", "license"),
    (r"\bsub licen", "sublicen"),
    (r"\bnon commercial", "noncommercial"),
    (r"\bcopyright (owner|holder)", "copyright holder"),
    (r"\bauthorisation", "authorization"),
    (r"\backnowledgement", "acknowledgment"),
    (r"\bmerchantibility", "merchantability"),
    (r"\bfavour", "favor"),
    (r"\bwhilst\b", "while"),
    (r"\bwilful", "willful"),
    (r"\bhttps\b", "http"),
    (r"\b(version|v) ?(?=\d)", "version "),
]

_WARRANTY = (
    "IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, "
    "INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, "
    "PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS "
    "INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT "
    "LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF "
    "THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_BSD_2 = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met: 1. Redistributions of source code must retain "
    "the above copyright notice, this list of conditions and the following disclaimer. 2. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution. "
)
_BSD_END = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR '
    "IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND "
    "FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. " + _WARRANTY
)
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    'associated documentation files (the "Software"), to deal in the Software without restriction, '
    "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
    "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
    "furnished to do so, subject to the following conditions: The above copyright notice and this "
    "permission notice shall be included in all copies or substantial portions of the Software. "
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT '
    "NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND "
    "NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, "
    "DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, "
    "OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
_ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
    "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
    'in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD '
    "TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT "
    "SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY "
    "DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, "
    "NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE "
    "OF THIS SOFTWARE."
)

# Known licence texts and notices by their SPDX identifier.
KNOWN_LICENCES = [
    ("MIT", _MIT),
    ("MIT", "MIT License " + _MIT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("ISC", _ISC),
    ("ISC", "ISC License " + _ISC),
    ("BSD-2-Clause", _BSD_2 + _BSD_END),
    ("BSD-2-Clause", "BSD 2-Clause License " + _BSD_2 + _BSD_END),
    ("BSD-3-Clause", _BSD_2 + "3. Neither the name of the copyright holder nor the names of its "
     "contributors may be used to endorse or promote products derived from this software without "
     "specific prior written permission. " + _BSD_END),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
     "file except in compliance with the License. You may obtain a copy of the License at "
     "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
     'writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT '
     "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the "
     "specific language governing permissions and limitations under the License."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0-only", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If "
     "a copy of the MPL was not distributed with this file, You can obtain one at "
     "http://mozilla.org/MPL/2.0/."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
    ("LicenseRef-all-rights-reserved", "All rights reserved."),
]


def canonical_lines(text: Column) -> Column:
    """The text's lines in canonical form; a copyright line becomes an empty one."""
    t = F.lower(text)
    t = F.when(t.rlike(r"copyright|©|\(c\)"), F.regexp_replace(t, COPYRIGHT_LINE, "")).otherwise(t)
    t = F.regexp_replace(t, r"[^\p{L}\p{N}\n]+", " ")
    variants = "|".join(f"(?:{p})" for p, _ in EQUAL_SPELLINGS)
    spelled = t
    for pattern, form in EQUAL_SPELLINGS:
        spelled = F.regexp_replace(spelled, pattern, form)
    t = F.when(t.rlike(variants), spelled).otherwise(t)
    return F.transform(F.split(t, "\n"), lambda x: F.trim(x))


def _joined(lines: Column) -> Column:
    return F.array_join(F.filter(lines, lambda x: x != ""), " ")


def complete_texts() -> Iterator[tuple[str, str]]:
    """Complete licence texts, also without their title and appendix, as stored and with a line for each paragraph."""
    for path in sorted(TEXTS.glob("*.txt")):
        text = path.read_text(encoding="utf-8")
        terms = re.search(r"^ *(?:Preamble|TERMS AND CONDITIONS FOR).*END OF TERMS AND CONDITIONS", text, re.M | re.S)
        for part in [text, *([terms[0]] if terms else [])]:
            yield path.stem, part
            yield path.stem, "\n\n".join(" ".join(x.split()) for x in re.split(r"\n\s*\n", part))


def known_licences(spark: SparkSession, licences=None) -> DataFrame:
    """Digests of known licences: ``licence, n_chars, opening, digest``."""
    rows = spark.createDataFrame(licences or [*KNOWN_LICENCES, *complete_texts()], "licence string, text string")
    canonical = rows.select("licence", _joined(canonical_lines(F.col("text"))).alias("text"))
    return canonical.select(
        "licence", F.length("text").alias("n_chars"), F.substring("text", 1, OPENING).alias("opening"), F.sha2("text", 256).alias("digest")
    ).distinct()


def _passages(text: Column, texts: list[tuple[str, int]]) -> Column:
    """Passages of ``text`` that begin like a long licence text and are as long; ``texts`` has openings and lengths."""
    if not texts:
        return F.array().cast("array<string>")

    def passages(known: Column) -> Column:
        opening, n = known["opening"], known["n_chars"]
        pieces = F.split(text, F.concat(F.lit("(?<![^ ])"), opening))
        # The pieces that n characters can reach into.
        rest = lambda i: F.concat(opening, F.call_function("array_join", F.slice(pieces, i, F.floor(n / OPENING).cast("int") + 1), opening))
        rests = F.when(F.size(pieces) > 1, F.transform(F.sequence(F.lit(2), F.size(pieces)), rest)).otherwise(F.array().cast("array<string>"))
        ended = F.filter(rests, lambda x: F.substring(x, n + 1, F.lit(1)).isin("", " "))
        return F.transform(ended, lambda x: F.substring(x, F.lit(1), n))

    known = F.array(*[F.struct(F.lit(o).alias("opening"), F.lit(n).alias("n_chars")) for o, n in texts])
    return F.flatten(F.transform(F.filter(known, lambda k: F.contains(text, k["opening"])), passages))


def find_licences(
    docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id``, ``licences`` and ``scopes``, two sorted arrays.

    ``scopes`` says where the licence texts stood: ``text`` (the whole document is one),
    ``paragraph`` (one or several) or ``line``. Null, empty and licence-free texts have empty arrays. ``known``
    comes from :func:`known_licences`. Rows without an id are left out, other columns of
    ``docs`` are ignored.
    """
    texts = texts_of(docs, id_col, text_col)
    ids = texts.select("doc_id")
    lines = texts.select("doc_id", canonical_lines(F.coalesce("text", F.lit(""))).alias("lines"))
    lines = lines.withColumn("whole", _joined(F.col("lines")))
    sizes = known.select("opening", "n_chars").distinct().collect()
    long_texts = sorted((r["opening"], r["n_chars"]) for r in sizes if r["n_chars"] >= LONG_TEXT)
    paragraphs = F.transform(
        F.split(F.array_join("lines", "\n"), "\n\n+"), lambda x: F.trim(F.translate(x, "\n", " "))
    )
    parts = lines.select(
        "doc_id",
        F.explode(
            F.array(
                F.struct(F.lit("text").alias("scope"), F.array("whole").alias("parts")),
                F.struct(F.lit("paragraph").alias("scope"), paragraphs.alias("parts")),
                F.struct(F.lit("paragraph").alias("scope"), _passages(F.col("whole"), long_texts).alias("parts")),
                F.struct(F.lit("line").alias("scope"), F.col("lines").alias("parts")),
            )
        ).alias("s"),
    )
    # Equal texts have equal lengths, so a part of any other length needs no digest.
    part = (
        parts.select("doc_id", "s.scope", F.explode("s.parts").alias("part"))
        .where(F.length("part").isin(sorted({r["n_chars"] for r in sizes})))
        .select("doc_id", "scope", F.sha2("part", 256).alias("digest"))
    )
    hits = (
        part.join(known.select("digest", "licence"), "digest")
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set("licence")).alias("licences"),
            F.sort_array(F.collect_set("scope")).alias("scopes"),
        )
    )
    none = F.array().cast("array<string>")
    return ids.join(hits, "doc_id", "left").select(
        "doc_id", F.coalesce("licences", none).alias("licences"), F.coalesce("scopes", none).alias("scopes")
    )
