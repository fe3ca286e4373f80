"""Licences of files: the notice in a file itself, or else that of the nearest directory above it.

SPDX lines are read as they are. Lines, sentences and paragraphs that speak of
licences, and stretches that open like a standard licence text, are compared with
templates by the cosine of their TF-IDF vectors. A licence file stands for its
directory, and files without a notice inherit from the nearest such directory
through joins on paths.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.graph import saved

_GNU_HEADER = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {0}General Public License "
               "as published by the Free Software Foundation; either version {1} of the License, or (at your option) any later version.")
_CC = "Creative Commons Attribution{0} 4.0 International"


def _gnu(kind: str, short: str, version: str, date: str) -> tuple[str, ...]:
    number = version if "." in version else f"{version}.0"
    return (f"This work is licensed under the GNU {kind}General Public License, version {version}.",
            f"GNU {kind}General Public License Version {version}, {date}", f"GNU {kind}General Public License v{number}",
            f"License: {short}-{number}", f"Licensed under the {short}v{version}", _GNU_HEADER.format(kind, version),
            f"it under the terms of the GNU {kind}General Public License version {version} as published by the Free Software Foundation.")


def _cc(short: str, long: str) -> tuple[str, ...]:
    name = _CC.format(long)
    return (f"Licensed under CC {short} 4.0.", f"{name} Public License", f"Attribution{long} 4.0 International",
            f"This work is licensed under a {name} License.", f"License: CC-{short}-4.0")


def _named(name: str, short: str) -> tuple[str, ...]:
    return (f"{name} License", f"The {name} License ({short})", f"License: {short}", f"Released under the {name} License.", f"Licensed under the {name} license.",
            f"This project is licensed under the {name} License - see the LICENSE file for details.")


#: Short notices, titles and headers by SPDX identifier. Version numbers in them count as words.
TEMPLATES = {
    "AGPL-3.0": _gnu("Affero ", "AGPL", "3", "19 November 2007"),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/", "Apache License",
                   "Apache License 2.0", "License: Apache-2.0", "This project is licensed under the Apache License 2.0 - see the LICENSE file for details.",
                   'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    "BSD-2-Clause": ("Redistribution and use in source and binary forms are permitted under the Simplified BSD 2-Clause License.", "Simplified BSD License",
                     *_named("BSD 2-Clause", "BSD-2-Clause")),
    "BSD-3-Clause": ("Redistribution and use in source and binary forms are permitted under the BSD 3-Clause License.", "New BSD License", "Modified BSD License",
                     "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.", *_named("BSD 3-Clause", "BSD-3-Clause")),
    "CC-BY-4.0": _cc("BY", ""),
    "CC-BY-NC-4.0": _cc("BY-NC", "-NonCommercial"),
    "CC-BY-SA-4.0": _cc("BY-SA", "-ShareAlike"),
    "CC0-1.0": ("Released under CC0 1.0 Universal, a public domain dedication license.", "Creative Commons Legal Code CC0 1.0 Universal", "CC0 1.0 Universal",
                "License: CC0-1.0", "Creative Commons Zero v1.0 Universal"),
    "GPL-1.0": _gnu("", "GPL", "1", "February 1989"),
    "GPL-2.0": _gnu("", "GPL", "2", "June 1991"),
    "GPL-3.0": _gnu("", "GPL", "3", "29 June 2007"),
    "ISC": _named("ISC", "ISC"),
    "LGPL-2.0": _gnu("Library ", "LGPL", "2", "June 1991"),
    "LGPL-2.1": _gnu("Lesser ", "LGPL", "2.1", "February 1999"),
    "LGPL-3.0": _gnu("Lesser ", "LGPL", "3", "29 June 2007"),
    "MIT": _named("MIT", "MIT"),
    "MPL-1.1": ("Mozilla Public License Version 1.1", "License: MPL-1.1",
                "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    "MPL-2.0": ("Subject to the terms of the Mozilla Public License, version 2.0.", "Mozilla Public License Version 2.0", "License: MPL-2.0",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    "Unlicense": ("Released into the public domain under the Unlicense license.", "The Unlicense", "License: Unlicense"),
}
_NO_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING,
BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL
THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution. """
#: Standard texts that need not name their licence. The others begin with a title that TEMPLATES has.
TEXTS = {
    "BSD-2-Clause": _TWO_CLAUSES + _NO_WARRANTY,
    "BSD-3-Clause": _TWO_CLAUSES + """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission. """ + _NO_WARRANTY,
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that
the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL
WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE
LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files
(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY
CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile,
sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by
any means. In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and all copyright interest in
the software to the public domain.""",
}
#: Words one of which a notice needs to be compared.
CUES = r"(?i)licen[sc]e|copyright|redistribut|public domain|spdx|creative commons|hereby granted|\bcc0\b"
#: Longer passages have too many other words to be near one of TEMPLATES, which have up to 300 characters.
MAX_CHARS = 1500
#: Least cosine of a notice to its template.
MIN_COSINE = 0.75
#: Names of files that hold the licence of their directory.
LICENSE_FILE = r"(?i)^(un)?(licen[sc]e|copying)(\.\w+)?$"
#: An SPDX line's expression: identifiers joined by AND, OR and WITH.
SPDX = r"(?i:SPDX-License-Identifier):[ \t]*(\(*[\w.+-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+-]+\)*)*)"
#: Marks of comments and frames at the ends of lines. Possessive repeats need no stack, however long a line of marks is.
MARKS = r"(?m)^[ \t\r]*(?:(?:[#*;%!|>=-]+|//+!?|/\*+!?|<!--|\"{3}|'{3}|(?:dnl|REM|rem)\b)[ \t]*+)*+|[ \t]*(?:\*+/|-->|[*#|])?[ \t\r]*$"


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?!\d)"), lambda x: x != "")


def _stretches(text: Column) -> list[Column]:
    """All parts of ``text`` that open like one of TEXTS, each as long as that text."""
    found = []
    for words in (re.findall(r"\w+", notice) for notice in TEXTS.values()):
        opening = r"\W+".join(words[:5])
        found.append(F.regexp_extract_all(text, F.lit(rf"(?i)\b{opening}(?:\W++\w++){{0,{len(words) - 5}}}+"), F.lit(0)))
    return found


def _passages(text: Column) -> Column:
    """The lines, paragraphs, sentences and standard texts of ``text`` that may be notices."""
    def cued(parts: Column) -> Column:
        return F.filter(parts, lambda x: x.rlike(CUES))

    def short(parts: Column) -> Column:
        return F.filter(parts, lambda x: F.length(x) <= MAX_CHARS)

    plain = F.regexp_replace(text, MARKS, "")
    paragraphs = F.transform(cued(F.split(plain, r"\n\s*\n")), lambda x: F.regexp_replace(F.trim(x), r"\s+", " "))
    sentences = F.flatten(F.transform(paragraphs, lambda x: cued(F.split(x, r"(?<=[.;:])\s"))))
    return F.array_distinct(F.concat(short(cued(F.split(plain, "\n"))), short(paragraphs), short(sentences), *_stretches(plain)))


def notices(files: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """The best notice of each file of ``files`` (path, text), as (path, license, cosine).

    An SPDX line goes before all else, with a cosine of 1; the suffixes
    "-only", "-or-later" and "+" of its identifiers are left out.
    """
    spark = files.sparkSession
    cued = files.select("path", "text").where(F.col("text").rlike(CUES))
    stated = F.regexp_replace(F.regexp_extract("text", SPDX, 1), r"(?:-only|-or-later|\+)(?![\w.-])", "")
    declared = cued.select("path", stated.alias("license")).where("license <> ''").groupBy("path").agg(F.max("license").alias("license"))
    lines = saved(cued.where(stated == "").select("path", F.explode(_passages(F.col("text"))).alias("words")).select("path", F.md5("words").alias("line"), "words"))
    # Equal notices are compared once, and stand by their digests in joins.
    counted = lines.groupBy("line").agg(F.count("*").alias("n"), F.first("words").alias("words"))
    words = counted.select("line", "n", F.explode(_terms(F.col("words"))).alias("term")).groupBy("line", "n", "term").agg(F.count("*").alias("tf"))
    known = [*((name, notice) for name, each in TEMPLATES.items() for notice in each), *TEXTS.items()]
    templates = spark.createDataFrame([(k, *each) for k, each in enumerate(known)], "notice int, license string, words string")
    template_words = templates.select("notice", F.explode(_terms(F.col("words"))).alias("term")).groupBy("notice", "term").agg(F.count("*").alias("tf"))
    # Rarity is measured over all notices of the corpus; each template counts as one more.
    total = counted.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_lines"))
    seen = words.groupBy("term").agg(F.sum("n").alias("n")).unionByName(template_words.groupBy("term").agg(F.count("*").alias("n")))
    weights = seen.groupBy("term").agg(F.sum("n").alias("df")).join(F.broadcast(total)).select(
        "term", (1 + F.log((1 + len(known) + F.col("n_lines")) / (1 + F.col("df")))).alias("idf"))

    def vectors(rows: DataFrame, name: str) -> DataFrame:
        weighted = rows.join(weights, "term").select(name, "term", (F.col("tf") * F.col("idf")).alias("w"))
        norms = weighted.groupBy(name).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
        return weighted.join(norms, name).select(name, "term", (F.col("w") / F.col("norm")).alias(f"{name}_w"))

    cosines = (vectors(words, "line").join(vectors(template_words, "notice"), "term").groupBy("line", "notice")
               .agg(F.sum(F.col("line_w") * F.col("notice_w")).alias("cosine")).where(F.col("cosine") >= min_cosine).join(F.broadcast(templates.select("notice", "license")), "notice"))
    best = cosines.groupBy("line").agg(F.max_by(F.struct("license", "cosine"), F.struct("cosine", "license")).alias("best"))
    found = lines.select("path", "line").join(best, "line").groupBy("path").agg(F.max_by("best", F.struct("best.cosine", "best.license")).alias("best"))
    both = found.select("path", "best.license", "best.cosine").unionByName(declared.withColumn("cosine", F.lit(1.0)))
    # Rows that repeat a path may have both kinds of notice.
    return both.groupBy("path").agg(F.max_by(F.struct("license", "cosine"), F.struct("cosine", "license")).alias("best")).select("path", "best.*")


def _parent(path: Column) -> Column:
    return F.regexp_replace(path, "/?[^/]*$", "")


def scan(files: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """The licence of every path in ``files`` (path, text), as (path, license, cosine, inherited_from).

    A file's own notice goes before its directory's; ``inherited_from`` is the
    directory whose licence file decided, "" at the top. Files for which nothing
    is found have nulls. If several licence files share a directory, the best
    match counts, then the last name. Rows with a null path are left out, and
    rows that repeat a path are one file. Other columns are ignored.
    """
    files = files.select("path", "text").where("path is not null")
    own = saved(notices(files, min_cosine))
    by_directory = (own.where(F.regexp_extract("path", "[^/]*$", 0).rlike(LICENSE_FILE)).groupBy(_parent(F.col("path")).alias("above"))
                    .agg(F.max_by(F.struct("license", "cosine"), F.struct("cosine", "path")).alias("given")))
    paths = files.select("path").distinct()
    # Ancestors are taken of directories, of which there are fewer than files.
    directories = paths.select(_parent(F.col("path")).alias("directory")).distinct()
    steps = F.split("directory", "/")
    above = F.concat(F.array(F.lit("")), F.transform(F.sequence(F.lit(1), F.size(steps)), lambda n: F.array_join(F.slice(steps, F.lit(1), n), "/")))
    nearest = (directories.select("directory", F.explode(F.array_distinct(above)).alias("above")).join(by_directory, "above")
               .groupBy("directory").agg(F.max_by(F.struct("above", "given"), F.length("above")).alias("nearest")))
    placed = paths.join(own, "path", "left").withColumn("directory", _parent(F.col("path"))).join(nearest, "directory", "left")
    return placed.select("path", F.coalesce("license", "nearest.given.license").alias("license"), F.coalesce("cosine", "nearest.given.cosine").alias("cosine"),
                         F.when(F.col("license").isNull(), F.col("nearest.above")).alias("inherited_from"))
