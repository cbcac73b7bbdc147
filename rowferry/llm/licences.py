"""Licence scan: runs of a text's lines compared with licence templates by the Dice coefficient of their word pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BSD_TERMS = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
             "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
             "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
             "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
             "with the distribution. ")
BSD_NAMES = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
             "products derived from this software without specific prior written permission. ")
BSD_DISCLAIMER = ("THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED "
                  "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
                  "PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY "
                  "DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, "
                  "PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER "
                  "CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR "
                  "OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")

# The notices that name each licence, and the full text of the short licences.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
                   "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
                   "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
                   "permissions and limitations under the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
            "conditions: The above copyright notice and this permission notice shall be included in all copies or "
            "substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS "
            "OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE "
            "AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR "
            "OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION "
            "WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", BSD_TERMS + BSD_NAMES + BSD_DISCLAIMER),
    ("BSD-2-Clause", BSD_TERMS + BSD_DISCLAIMER),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
                "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                "option) any later version."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
                "option) any later version."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
                 "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or "
                 "(at your option) any later version."),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
                 "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
                 "(at your option) any later version."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
                 "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
                 "(at your option) any later version."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
]
# The names alone, where they have several words.
WORK = "This work is licensed under "
TEMPLATES += [(licence, body.removeprefix(WORK).removeprefix("the ").removeprefix("a ")) for licence, body in TEMPLATES if body.startswith(WORK)]
# Licences also named by a line of their identifier, and what may follow the identifiers of some.
IDENTIFIER = "SPDX-License-Identifier: "
TEMPLATES += [(licence, IDENTIFIER + licence + end) for licence in dict(TEMPLATES)
              for end in (["", "-only", "-or-later"] if "GPL" in licence else [""])]


def words_of(part: Column) -> Column:
    """Words in lower case, without signs."""
    return F.array_remove(F.split(F.lower(part), r"[^\p{L}\p{N}]+"), "")


def pairs_of(words: Column) -> Column:
    """The distinct pairs of neighbouring words."""
    most = F.greatest(F.size(words) - 1, F.lit(0))
    return F.array_distinct(F.zip_with(F.slice(words, 1, most), F.slice(words, 2, most), lambda a, b: F.concat_ws(" ", a, b)))


def anchors(pairs: list[str], share: float) -> set[str]:
    """Words, longest first, that together occur in more than the given share of the pairs."""
    chosen, left = set(), list(pairs)
    for word in sorted({w for pair in pairs for w in pair.split()}, key=lambda w: (-len(w), w)):
        if len(left) < (1 - share) * len(pairs):
            break
        chosen.add(word)
        left = [pair for pair in left if word not in pair.split()]
    return chosen


def telling(known: list, least: float) -> list[list[list[str]]]:
    """For each template, the pairs that tell it from each similar template of another licence."""
    found = []
    for row in known:
        mine, apart = set(row.pairs), set()
        for other in known:
            if other.licence != row.licence and 2 * len(mine & set(other.pairs)) >= least * (len(mine) + len(other.pairs)):
                apart.add(tuple(sorted(mine - set(other.pairs))))
        found.append([list(pairs) for pairs in sorted(apart) if pairs])
    return found


def scan_licences(documents: DataFrame, templates: list[tuple[str, str]] | None = None, least: float = 0.8,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The licences that each document states: doc_id, ``licence`` (of the best match), ``score`` and ``matches``.

    Runs of consecutive lines, from one line to the whole text, are compared with every template whose number
    of word pairs allows a Dice coefficient of ``least``. ``matches`` lists the runs that reach it with their best
    template, best score first, ties by licence. A run must also have more than half of the pairs that tell the template
    from each similar one, so that another version of a licence is not taken for the one that is known. Of runs that overlap, only the best is listed. Documents without a match,
    and with null or empty text, get null, null and an empty list.
    """
    spark = documents.sparkSession
    known = (spark.createDataFrame(TEMPLATES if templates is None else templates, "licence string, body string")
             .select("licence", pairs_of(words_of(F.col("body"))).alias("pairs")).where(F.size("pairs") > 0).collect())
    if not known:
        raise ValueError("no template has two words")
    # n pairs reach the coefficient with m of a template only if n is between m / stretch and m * stretch, and
    # then they hold at least m / stretch of the template's. So they hold one of its anchors.
    stretch = (2 - least) / least
    sizes = [len(row.pairs) for row in known]
    marks = F.array(*map(F.lit, sorted(set().union(*(anchors(row.pairs, 1 - 1 / stretch) for row in known)))))
    none_apart = F.expr("cast(array() as array<array<string>>)")
    template = F.array(*[F.struct(F.lit(row.licence).alias("licence"), F.array(*map(F.lit, row.pairs)).alias("pairs"),
                                  (F.array(*[F.array(*map(F.lit, pairs)) for pairs in apart]) if apart else none_apart).alias("apart"))
                         for row, apart in zip(known, telling(known, least), strict=True)])

    every = F.array(*map(F.lit, sorted(set().union(*(row.pairs for row in known)))))
    most = int(max(sizes) * stretch) + 1

    def grown(first: Column) -> Column:
        """The runs from a line on, as (first, lines), that may reach the coefficient.

        Pairs that no template has may be stretch - 1 times as many as others, and one reaches into the next line.
        """
        def longer(run: Column, line: Column) -> Column:
            strange = F.when(F.size(run["strange"]) > most, run["strange"]).otherwise(F.array_union(run["strange"], line["strange"]))
            hits, marked, lines = run["hits"] + line["hits"], run["marked"] | line["marked"], run["lines"] + 1
            fits = marked & (hits >= min(sizes) / stretch) & (F.size(strange) <= hits * (stretch - 1) + 1)
            return F.struct(hits.alias("hits"), marked.alias("marked"), lines.alias("lines"), strange.alias("strange"),
                            F.when(fits, F.array_append(run["runs"], F.struct(first.alias("first"), lines.alias("lines"))))
                            .otherwise(run["runs"]).alias("runs"))

        start = F.struct(F.lit(0).alias("hits"), F.lit(False).alias("marked"), F.lit(0).alias("lines"),
                         F.expr("cast(array() as array<string>)").alias("strange"),
                         F.expr("cast(array() as array<struct<first int, lines int>>)").alias("runs"))
        return F.aggregate(F.slice("_lines", first + 1, F.lit(most)), start, longer, lambda run: run["runs"])

    def best(run: Column) -> Column:
        size = F.size(run["pairs"])
        close = F.filter(F.col("_templates"), lambda t: (F.size(t["pairs"]) <= size * stretch) & (size <= F.size(t["pairs"]) * stretch))
        told = F.filter(close, lambda t: F.forall(t["apart"], lambda pairs: 2 * F.size(F.array_intersect(run["pairs"], pairs)) > F.size(pairs)))
        scored = F.transform(told, lambda t: F.struct(
            (-2.0 * F.size(F.array_intersect(run["pairs"], t["pairs"])) / (size + F.size(t["pairs"]))).alias("minus"),
            t["licence"].alias("licence"), (run["first"] - run["last"]).alias("order"), run["first"].alias("first"), run["last"].alias("last")))
        return F.array_min(scored)  # highest coefficient, then first licence by name; of equal runs, the longest comes first

    # Lines without words count for nothing. Each line's pairs include that with the next line's first word.
    worded = F.filter(F.transform(F.split("text", "\n"), lambda line, at: F.struct(at.alias("at"), words_of(line).alias("words"))),
                      lambda line: F.size(line["words"]) > 0)
    marked = F.when(F.exists("_worded", lambda line: F.arrays_overlap(line["words"], F.col("_marks"))), F.col("_worded"))
    paired = F.transform("_marked", lambda line, k: F.struct(line["at"].alias("at"), line["words"].alias("words"), pairs_of(F.concat(
        line["words"], F.coalesce(F.slice(F.get("_marked", k + 1)["words"], 1, 1), F.expr("cast(array() as array<string>)")))).alias("pairs")))
    lines = F.transform("_paired", lambda line: F.struct(
        line["at"].alias("at"), line["words"].alias("words"), F.arrays_overlap(line["words"], F.col("_marks")).alias("marked"),
        F.size(F.array_intersect(line["pairs"], F.col("_every"))).alias("hits"),
        F.array_except(line["pairs"], F.col("_every")).alias("strange")))
    # A run that begins with a line of strange pairs only is no better than the run after that line.
    runs = F.flatten(F.transform("_lines", lambda line, k: F.when(line["hits"] > 0, grown(k)).otherwise(
        F.expr("cast(array() as array<struct<first int, lines int>>)"))))
    whole = F.transform("_runs", lambda run: F.struct(
        F.get("_lines", run["first"])["at"].alias("first"), F.get("_lines", run["first"] + run["lines"] - 1)["at"].alias("last"),
        pairs_of(F.flatten(F.slice("_lines", run["first"] + 1, run["lines"])["words"])).alias("pairs")))
    found = (documents.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
             .withColumns({"_worded": worded, "_marks": marks, "_templates": template, "_every": every})
             .withColumn("_marked", marked).withColumn("_paired", paired).withColumn("_lines", lines).withColumn("_runs", runs)
             .withColumn("_whole", whole).withColumn("_best", F.transform("_whole", best))
             .withColumn("_best", F.array_sort(F.filter("_best", lambda m: m["minus"] <= -least))))
    none = F.expr("cast(array() as array<struct<minus double, licence string, order int, first int, last int>>)")
    apart = F.aggregate("_best", none,
                        lambda kept, m: F.when(F.exists(kept, lambda k: (k["first"] <= m["last"]) & (m["first"] <= k["last"])), kept)
                        .otherwise(F.array_append(kept, m)))
    matches = F.transform(F.coalesce(apart, none), lambda m: F.struct(
        m["licence"].alias("licence"), (-m["minus"]).alias("score"),
        F.array_join(F.slice(F.split("text", "\n"), m["first"] + 1, m["last"] - m["first"] + 1), "\n").alias("part")))
    return found.select("doc_id", matches.alias("matches")).select(
        "doc_id", F.get("matches", F.lit(0))["licence"].alias("licence"), F.get("matches", F.lit(0))["score"].alias("score"), "matches")
