"""Licences of files, from notices in their text and from licence files above them.

Whole licence files and the comments at the head of other files are compared
with full licence texts and standard headers by the cosine of their TF-IDF
vectors, as are single lines that speak of licensing. A line with an SPDX tag
names its licence itself. A file without a notice of its own takes the licence
of the nearest directory above it that has a licence file.
"""

from __future__ import annotations

from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairlab.session import materialize

#: Short notices of common licences, by SPDX identifier.
TEMPLATES = {
    "MIT": ["Released under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3."],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license.", "Licensed under the BSD 3-Clause License."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}
_GNU_HEADER = (
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {0}General Public License as published by "
    "the Free Software Foundation; either version {1} of the License, or (at your option) any later version. This program is distributed in the hope "
    "that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See "
    "the GNU {0}General Public License for more details. You should have received a copy of the GNU {0}General Public License along with this program.")
#: What stands at the head of source files.
HEADERS = {
    "GPL-2.0": _GNU_HEADER.format("", "2"), "GPL-3.0": _GNU_HEADER.format("", "3"),
    "LGPL-2.1": _GNU_HEADER.format("Lesser ", "2.1"), "LGPL-3.0": _GNU_HEADER.format("Lesser ", "3"),
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may "
                  "obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
                  "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express "
                  "or implied. See the License for the specific language governing permissions and limitations under the License.",
}
SPEAKS_OF_LICENCES = r"(?i)licen[sc]e|copyright|permission is hereby|public domain|spdx"
LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying|unlicense)[^/]*$"
SPDX_TAG = r"(?i)SPDX-License-Identifier:[ \t]*\(?([\w.+-]+)"
COMMENT_LINE = r"^\s*($|#|//|\*|--|;|%)"
ALIKE = 0.6


def all_templates() -> dict[str, list[str]]:
    """Notices, headers and full texts by SPDX identifier."""
    found = {name: list(lines) for name, lines in TEMPLATES.items()}
    for name, header in HEADERS.items():
        found.setdefault(name, []).append(header)
    for file in package_files("pairlab.llm").joinpath("licence_texts").iterdir():
        found.setdefault(file.name.removesuffix(".txt"), []).append(file.read_text(encoding="utf-8"))
    return found


def _document(path: Column, text: Column) -> Column:
    """The whole of a licence file, or the comment at the head of another file."""
    lines = F.split(text, "\n")
    code = F.array_position(F.transform(lines, lambda line: ~line.rlike(COMMENT_LINE)), True)
    head = F.when(text.rlike(r"\A\s*/\*"), F.substring_index(text, "*/", 1)).when(text.rlike(r"\A\s*<!--"), F.substring_index(text, "-->", 1)).when(
        code > 0, F.array_join(F.slice(lines, F.lit(1), F.greatest(code - 1, F.lit(0)).cast("int")), "\n")).otherwise(text)
    return F.when(path.rlike(LICENCE_FILE), text).otherwise(head)


def _terms(line: Column) -> Column:
    """Lower-case words; numbers keep their points and licence names their hyphens."""
    return F.regexp_extract_all(F.lower(line), F.lit(r"([\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*)"), F.lit(1))


def notices(files: DataFrame, path: str = "path", text: str = "text", templates: dict[str, list[str]] | None = None) -> DataFrame:
    """The best licence notice of each file: ``path``, ``licence`` and ``alike`` (cosine, at least 0.6).

    The first SPDX tag of a text decides, with ``alike`` 1: its identifier, in
    the templates' spelling where they have it and without ``-only`` or
    ``-or-later``. Of an expression, it is the first identifier. Next comes a
    licence file or head comment that is alike as a whole; else every line of
    the whole text counts. Ties go to the licence that comes first by name.
    """
    spark = files.sparkSession
    names = sorted(templates or all_templates())
    spelling = F.create_map(*[F.lit(x) for name in names for x in (name.lower(), name)])
    rows = [(name, k, line) for name, lines in (templates or all_templates()).items() for k, line in enumerate(lines)]
    known = spark.createDataFrame(rows, "licence string, notice int, line string")
    words = known.select("licence", "notice", F.explode(_terms(F.col("line"))).alias("term")).groupBy("licence", "notice", "term").agg(F.count("*").alias("tf"))
    idf = words.groupBy("term").agg(F.log(1 + len(rows) / F.count("*")).alias("idf"))
    weights = words.join(idf, "term").withColumn("w", F.col("tf") * F.col("idf"))
    norms = weights.groupBy("licence", "notice").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    vectors = weights.join(norms, ["licence", "notice"]).groupBy("term").agg(
        F.first("idf").alias("idf"), F.collect_list(F.struct("licence", "notice", (F.col("w") / F.col("norm")).alias("w"))).alias("in_templates"))

    tag = F.regexp_replace(F.regexp_extract(text, SPDX_TAG, 1), r"(?i)(-only|-or-later|\+)$", "")
    speaking = files.where(F.col(text).rlike(SPEAKS_OF_LICENCES)).select(path, text, tag.alias("tag"))
    tagged = speaking.where("tag != ''").groupBy(path).agg(F.min("tag").alias("tag")).select(
        path, F.coalesce(spelling[F.lower("tag")], "tag").alias("licence"), F.lit(1.0).alias("alike"))
    tagged = materialize(tagged, "licence-tags")
    speaking = speaking.where("tag = ''")
    single = speaking.select(path, F.lit(False).alias("whole"), F.explode(F.split(text, "\n")).alias("line"))
    whole = speaking.select(path, F.lit(True).alias("whole"), _document(F.col(path), F.col(text)).alias("line"))
    own = single.unionByName(whole).where(F.col("line").rlike(SPEAKS_OF_LICENCES)).withColumn("digest", F.md5("line"))
    own = materialize(own, "licence-lines")  # few of all lines, read several times below
    lines = own.groupBy("digest").agg(F.first("line").alias("line"))
    # Equal lines are compared once; each template has a bounded number of words.
    terms = lines.select("digest", F.explode(_terms(F.col("line"))).alias("term")).groupBy("digest", "term").agg(F.count("*").alias("tf"))
    met = terms.join(F.broadcast(vectors), "term", "left").withColumn("w", F.col("tf") * F.coalesce("idf", F.log(F.lit(1.0 + len(rows)))))
    lengths = met.groupBy("digest").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("length"))
    dots = (met.where("in_templates is not null").select("digest", "w", F.explode("in_templates").alias("t"))
            .groupBy("digest", "t.licence", "t.notice").agg(F.sum(F.col("w") * F.col("t.w")).alias("dot")))
    best = (dots.join(lengths, "digest").withColumn("alike", F.round(F.col("dot") / F.col("length"), 6)).where(F.col("alike") >= ALIKE)
            .groupBy("digest").agg(F.max("alike").alias("alike"), F.min_by("licence", F.struct(-F.col("alike"), "licence")).alias("licence")))
    first = F.struct(~F.col("whole"), -F.col("alike"), "licence")
    compared = own.select(path, "whole", "digest").join(best, "digest").groupBy(path).agg(
        F.min_by("licence", first).alias("licence"), F.min_by("alike", first).alias("alike"))
    return tagged.unionByName(compared.join(tagged.select(path), path, "left_anti"))


def scan_licences(files: DataFrame, path: str = "path", text: str = "text") -> DataFrame:
    """The licence of every file: ``path``, ``licence``, ``alike`` and ``inherited_from``.

    A file's own notice wins. Else it takes that of the nearest directory
    above it with a licence file, named in ``inherited_from``; if several lie
    there, the first by name. Without either, all three are null. Null texts
    have no notice, null paths no directory; each path gives one row.
    """
    found = notices(files, path, text)
    above = F.when(F.instr(path, "/") > 0, F.regexp_replace(path, "/[^/]*$", "")).otherwise(F.lit(""))
    declared = (found.where(F.col(path).rlike(LICENCE_FILE)).select(above.alias("above"), "licence")
                .groupBy("above").agg(F.min("licence").alias("given")))
    paths = files.select(path).distinct().withColumn("directory", above)
    parts = F.split("directory", "/")
    ancestors = F.concat(F.array(F.lit("")), F.transform(F.sequence(F.lit(1), F.size(parts)), lambda k: F.array_join(F.slice(parts, F.lit(1), k), "/")))
    # Few directories hold many files, so each directory is resolved once.
    inherited = (paths.select("directory").distinct().withColumn("above", F.explode(F.array_distinct(ancestors))).join(declared, "above")
                 .groupBy("directory").agg(F.max_by("given", F.length("above")).alias("given"), F.max_by("above", F.length("above")).alias("given_by")))
    return paths.join(found, path, "left").join(inherited, "directory", "left").select(
        path, F.coalesce("licence", "given").alias("licence"), "alike", F.when(F.col("licence").isNull(), F.col("given_by")).alias("inherited_from"))
