"""Which licence each file is under: its own notice, or that of the nearest folder above it.

Licence files are compared with templates as whole texts, other files by their header, and both by
paragraphs and lines, as sparse TF-IDF vectors. Templates are full licence texts, the headers and titles
that go with them, and short notices. A folder's licence is that of the licence file in it; a file
without a notice of its own takes the licence of the nearest folder that has one, its own folder first.
"""

from __future__ import annotations

from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.session import cut_lineage

#: Short forms of common notices, by SPDX identifier.
NOTICES = (
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License. Redistribution and use in source and binary forms, with or without modification, are permitted."),
    ("CC-BY-4.0", "Licensed under Creative Commons Attribution, CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software, to deal in the software without restriction."),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, v. 2.0."),
)
_GNU = (
    "This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} as published by the Free Software Foundation, "
    "either version {2} of the License, or (at your option) any later version.",
    "This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS "
    "FOR A PARTICULAR PURPOSE. See the GNU {1} for more details. You should have received a copy of the GNU {1} along with this {0}. If not, see "
    "<https://www.gnu.org/licenses/>.",
)
_GNU_NAMES = (
    ("AGPL-3.0", "program", "Affero General Public License", "3", "19 November 2007"),
    ("GPL-2.0", "program", "General Public License", "2", "June 1991"),
    ("GPL-3.0", "program", "General Public License", "3", "29 June 2007"),
    ("LGPL-2.1", "library", "Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "library", "Lesser General Public License", "3", "29 June 2007"),
)
#: What the licences ask to be put at the top of each file.
HEADERS = (
    *((licence, " ".join(_GNU).format(*names)) for licence, *names, _ in _GNU_NAMES),
    *((licence, _GNU[0].format(*names)) for licence, *names, _ in _GNU_NAMES),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of '
        "the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License "
        'is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language '
        "governing permissions and limitations under the License.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain "
        "one at https://mozilla.org/MPL/2.0/.",
    ),
)
TITLES = (
    *((licence, f"GNU {name} Version {version}, {day}") for licence, _, name, version, day in _GNU_NAMES),
    *((licence, f"GNU {name} Version {version}") for licence, _, name, version, _ in _GNU_NAMES),
    # Without a version, any published one may be chosen.
    ("AGPL-3.0", "GNU Affero General Public License"),
    ("GPL-1.0", "GNU General Public License"),
    ("LGPL-2.0", "GNU Lesser General Public License"),
    ("Apache-2.0", "Apache License Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSL-1.0", "Boost Software License - Version 1.0"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("ISC", "ISC License"),
    ("MIT", "MIT License"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("Zlib", "zlib License"),
)
#: A text is compared with the templates if it has one of these stems, as every template has.
NOTICE_STEMS = "(?i)licen[sc]|permission|permitted|free software"
#: An identifier that names the licence outright, or several with AND, OR or WITH.
TAG = r"SPDX-License-Identifier:\s*\(?([\w.+-]+(?:[ ()]+(?:AND|OR|WITH)[ ()]+[\w.+-]+)*)"
LICENCE_FILES = r"(?i)^(licen[sc]e|copying)(\.(txt|md))?$"
SIMILARITY = 0.7


def notices(spark: SparkSession) -> DataFrame:
    """All templates: full texts, headers, titles and short notices."""
    folder = package_files("shoplake.llm") / "licence_texts"
    whole = [(text.name.removesuffix(".txt"), text.read_text("utf-8")) for text in folder.iterdir() if text.name.endswith(".txt")]
    return spark.createDataFrame([*NOTICES, *HEADERS, *TITLES, *sorted(whole)], "licence string, notice string")


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.-]+|[.-]+(?=[^\p{L}\p{N}]|$)"), lambda t: t != "")


def match_notices(texts: DataFrame, templates: DataFrame) -> DataFrame:
    """`key`, `licence` and `similarity` of each distinct text that a template matches.

    Input: key, the text's MD5 sum, and text. The template with the largest cosine counts, in a tie the
    first licence by name. Document frequencies are taken over all distinct texts and templates.
    """
    named = cut_lineage(templates.select(F.md5("notice").alias("notice"), "licence", F.col("notice").alias("text")).distinct())
    both = cut_lineage(texts.select("key", "text").union(named.select("notice", "text")).dropDuplicates(["key"]))
    counted = both.select("key", F.explode(_terms(F.col("text"))).alias("term")).groupBy("key", "term").agg(F.count("*").alias("n"))
    counted = cut_lineage(counted)
    # Stored first, so that Spark can split a term that most texts have.
    frequency = cut_lineage(counted.groupBy("term").agg(F.count("*").alias("df")))
    idf = F.log((F.lit(both.count()) + 1) / F.col("df")) + 1
    weighted = counted.join(frequency, "term").select("key", "term", (F.col("n") * idf).alias("weight"))
    norm = weighted.groupBy("key").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    vectors = cut_lineage(weighted.join(norm, "key").select("key", "term", (F.col("weight") / F.col("norm")).alias("weight")))
    known = vectors.join(named.select(F.col("notice").alias("key")).distinct(), "key").select(F.col("key").alias("notice"), "term", F.col("weight").alias("_weight"))
    dots = vectors.join(known, "term").groupBy("key", "notice").agg(F.sum(F.col("weight") * F.col("_weight")).alias("similarity"))
    similar = dots.where(F.col("similarity") >= SIMILARITY).join(named.select("notice", "licence"), "notice")
    best = similar.groupBy("key").agg(F.min(F.struct((-F.round("similarity", 9)).alias("rank"), "licence")).alias("best"))
    return best.select("key", F.col("best.licence").alias("licence"), (-F.col("best.rank")).alias("similarity"))


def _header(text: Column) -> Column:
    """The comment at the top of a file, or its first line."""
    start = F.regexp_replace(text, r"\A\s+", "")
    header = F.split(start, r"(?m)^(?![ \t]*(?:#|//|--|;|%|$))", 2)[0]
    for opening, closing, count in (("/*", "*/", 1), ("<!--", "-->", 1), ('"""', '"""', 2)):
        header = F.when(start.startswith(opening), F.substring_index(start, closing, count)).otherwise(header)
    return header


def _parts(text: Column, is_licence: Column) -> Column:
    """What is compared of a file; texts with a lower `place` count before others."""
    at = lambda place: lambda part: F.struct(F.lit(place).alias("place"), F.trim(part).alias("text"))
    paragraphs = F.split(text, r"\n[^\p{L}\p{N}\n]*\n")
    title = F.get(F.filter(paragraphs, lambda p: p.rlike(NOTICE_STEMS)), F.lit(0))
    top = F.when(is_licence, F.array(text, title)).otherwise(F.array(_header(text)))
    parts = F.concat(F.transform(top, at(1)), F.transform(paragraphs, at(2)), F.transform(F.split(text, "\n"), at(2)))
    return F.filter(parts, lambda p: p["text"].rlike(NOTICE_STEMS))


def scan_licences(files: DataFrame, templates: DataFrame) -> DataFrame:
    """One row per distinct `path`: path, licence, similarity, found_in, how.

    `how` is notice (in the file itself), inherited (from the licence file in the folder
    `found_in`) or NULL, without a licence. Input: path with "/" between folders, text. An SPDX tag
    decides first, then a licence file's whole text or title and another file's header, then any paragraph
    or line; among these the most similar one, in a tie the first by name. NULL and empty texts have
    none; rows with a NULL path are one file without folders, which inherits from the top. Rows that
    share a path are one file.
    """
    folder = F.when(F.col("path").contains("/"), F.regexp_extract("path", "^(.*)/[^/]*$", 1)).otherwise("")
    named_so = F.coalesce(F.regexp_extract("path", "([^/]*)$", 1).rlike(LICENCE_FILES), F.lit(False))
    marked = files.where(F.col("text").rlike(NOTICE_STEMS))
    parts = marked.select("path", F.explode(_parts(F.col("text"), named_so)).alias("part")).select("path", "part.*")
    parts = cut_lineage(parts.withColumn("key", F.md5("text")).dropDuplicates(["path", "place", "key"]))
    matched = match_notices(parts, templates).join(parts.select("path", "place", "key"), "key")
    # GPL-2.0-only, GPL-2.0-or-later and GPL-2.0+ are the same licence text.
    tag = F.regexp_replace(F.regexp_extract("text", TAG, 1), r"-only\b|-or-later\b|\+", "")
    tagged = marked.select("path", tag.alias("licence")).where("licence != ''").select("path", F.lit(0).alias("place"), "licence", F.lit(1.0).alias("similarity"))
    found = matched.select("path", "place", "licence", "similarity").union(tagged)
    own = found.groupBy("path").agg(F.min(F.struct("place", (-F.col("similarity")).alias("rank"), "licence")).alias("own"))
    own = cut_lineage(own.select(F.col("path").alias("_path"), F.col("own.licence").alias("own"), (-F.col("own.rank")).alias("similarity")))

    is_licence = F.regexp_extract("_path", "([^/]*)$", 1).rlike(LICENCE_FILES)
    above = F.when(F.col("_path").contains("/"), F.regexp_extract("_path", "^(.*)/[^/]*$", 1)).otherwise("")
    given = own.where(is_licence).groupBy(above.alias("found_in")).agg(F.min(F.struct((-F.col("similarity")).alias("rank"), F.col("own").alias("licence"))).alias("given"))
    paths = files.select("path").distinct().withColumn("folder", F.coalesce(folder, F.lit("")))
    # Folders look for their nearest licence once, not each file.
    steps = F.split("folder", "/")
    ancestors = F.concat(F.array(F.lit("")), F.transform(F.sequence(F.lit(1), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/")))
    folders = paths.select("folder").distinct().select("folder", F.explode(F.array_distinct(ancestors)).alias("found_in"))
    nearest = folders.join(given, "found_in").groupBy("folder").agg(F.max(F.struct(F.length("found_in").alias("depth"), "found_in", F.col("given.licence").alias("licence"))).alias("from"))
    nearest = cut_lineage(nearest.select(F.col("folder").alias("_folder"), "from"))
    joined = paths.join(own, F.col("path") == F.col("_path"), "left").join(nearest, F.col("folder") == F.col("_folder"), "left")
    inherited = F.col("own").isNull()
    return joined.select(
        "path", F.coalesce("own", "from.licence").alias("licence"), "similarity",
        F.when(inherited, F.col("from.found_in")).alias("found_in"),
        F.when(~inherited, "notice").when(F.col("from").isNotNull(), "inherited").alias("how"),
    )
