"""Which licence covers each file of a source tree.

Licence files and the notices in other files are compared with licence texts by
the cosine of their TF-IDF term vectors; SPDX tags are taken at their word. A file without a notice of its own
inherits the licence of the nearest directory above it that has a licence file,
also if that file's licence is unknown. Counts of terms are damped by their
logarithm; otherwise the articles and prepositions of any two long legal texts
would make them alike.
Everything is DataFrame expressions and joins.
"""

from __future__ import annotations

import math
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from balcao.operators.joins import materialize

# Names of files that state the licence of their directory.
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|copyright|unlicense)([.-][^/]*)?$"
# Lines that may be a licence notice.
NOTICE_LINE = r"(?i)licen[cs]e|copyright|spdx|permission is hereby granted|public domain"
# The licence expression of an SPDX tag.
_SPDX_ID = r"[(]*[A-Za-z0-9][A-Za-z0-9.+:-]*+[)]*"
SPDX_TAG = rf"SPDX-License-Identifier:[ \t]*+({_SPDX_ID}(?:[ \t]++(?:AND|OR|WITH)[ \t]++{_SPDX_ID})*+)"
# A sentence that denies a licence, also if it is wrapped in a comment.
DENIED = r"(?i)\b(?:not|never|no longer)[\s#*/;-]++licen[cs]ed[\s#*/;-]++under\b(?:[^\n.]|\.(?=\S))*+"
# A sentence that names a licence, unless it only points to a licence file.
NAMED = r"(?i)\blicen[cs]ed[\s#*/;-]++under\b(?!(?:[^\n.]|\.(?=\S))*?\bfile\b)"
LEAST_COSINE = 0.6
UNKNOWN = "unknown"

# Neighbouring comment lines, and the blank or empty comment lines between paragraphs.
COMMENT_RUN = r"(?m)(?:^[ \t]*+(?:#|//|/\*|\*|--|;|%|<!--|(?i:rem|dnl)\b)[^\n]*+\n?+)++"
PARAGRAPH_END = r"\n(?:[ \t\r#*/;%-]*+\n)++"

# Whole licence texts, each in a file named by its SPDX identifier.
TEXTS = Path(__file__).with_name("licence_texts")

# Notices and short licence texts, by SPDX identifier.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
        " (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,"
        " subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or"
        " substantial portions of the Software.",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."
        " You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0"),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published"
        " by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    (
        "BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions"
        " are met. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived"
        " from this software without specific prior written permission.",
    ),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."
        " You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in"
        " writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,"
        " either express or implied. See the License for the specific language governing permissions and limitations under the License.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this"
        " file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("ISC", "Licensed under the ISC License."),
]

# The notice that the GNU licences ask for, by the name and number they give in it.
_GNU = (
    "{0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} as published by the Free Software Foundation;"
    " either version {2} of the License, or (at your option) any later version."
)
_GNU_END = (
    " {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or"
    " FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1} for more details. You should have received a copy of the GNU {1} along with {0}."
)
_GNU_LICENCES = [
    ("GPL-2.0", "General Public License", "2"), ("GPL-3.0", "General Public License", "3"), ("LGPL-2.0", "Library General Public License", "2"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"), ("LGPL-3.0", "Lesser General Public License", "3"),
]


def catalogue() -> list[tuple[str, str]]:
    """(licence, text) of every built-in notice and whole licence text."""
    whole = [(path.stem, path.read_text(encoding="utf-8")) for path in sorted(TEXTS.glob("*.txt"))]
    tags = [(name, f"SPDX-License-Identifier: {name}{more}") for name, _ in whole for more in (("", "-only", "-or-later") if "GPL" in name else ("",))]
    gnu = [(name, text.format("This program", title, version)) for name, title, version in _GNU_LICENCES for text in (_GNU, _GNU + _GNU_END)]
    gnu += [(name, f"This work is licensed under the GNU {title}, version {version}.") for name, title, version in _GNU_LICENCES]
    return [*dict.fromkeys(TEMPLATES + whole + tags + gnu)]


def templates(spark: SparkSession) -> DataFrame:
    """The built-in licence texts as (licence, text)."""
    return spark.createDataFrame(catalogue(), "licence string, text string")


def _terms(text: str) -> Column:
    return F.filter(F.split(F.lower(text), "[^a-z0-9.]+|[.]+(?![0-9])"), lambda t: t != "")


def _weighted(texts: DataFrame, key: list[str], idf: DataFrame, unknown: float) -> DataFrame:
    """(key, term, weight), each text's vector of length 1; terms without an ``idf`` get ``unknown``."""
    counts = texts.select(*key, F.explode(_terms("text")).alias("term")).groupBy(*key, "term").agg(F.count("*").alias("tf"))
    raw = counts.join(F.broadcast(idf), "term", "left").withColumn("raw", (1 + F.log("tf")) * F.coalesce("idf", F.lit(unknown)))
    norms = raw.groupBy(*key).agg(F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("norm"))
    return raw.join(norms, key).select(*key, "term", (F.col("raw") / F.col("norm")).alias("weight"))


def match_licences(passages: DataFrame, known: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """(text, licence, cosine) for each distinct text of ``passages`` that is like a text of ``known`` (licence, text).

    Of equally similar licences the first by name is chosen. ``known`` is a
    catalogue of licence texts, small enough to be sent to every executor.
    """
    known = materialize(known.where("text is not null").distinct().withColumn("template", F.xxhash64("licence", "text")))
    total = known.count()
    seen = known.select("template", F.explode(F.array_distinct(_terms("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    idf = materialize(seen.select("term", F.log((1 + total) / (1 + F.col("df"))).alias("idf")).withColumn("idf", F.col("idf") + 1))
    unknown = float(math.log(1 + total) + 1)
    texts = passages.select("text").where("text is not null").distinct().withColumn("passage", F.md5("text"))
    ours = _weighted(texts, ["passage"], idf, unknown)
    theirs = _weighted(known, ["template", "licence"], idf, unknown).withColumnRenamed("weight", "their_weight")
    products = ours.join(F.broadcast(theirs), "term").groupBy("passage", "template", "licence")
    cosines = products.agg(F.sum(F.col("weight") * F.col("their_weight")).alias("cosine")).where(F.col("cosine") >= least)
    best = cosines.groupBy("passage").agg(F.min(F.struct((-F.round("cosine", 9)).alias("minus"), "licence")).alias("best"))
    return texts.join(best, "passage").select("text", F.col("best.licence").alias("licence"), (-F.col("best.minus")).alias("cosine"))


def _notices(text: Column) -> Column:
    """Lines, paragraphs and runs of comment lines that may hold a notice; a wrapped notice is whole in one of the latter."""
    passages = F.concat(F.split(text, "\n"), F.split(text, PARAGRAPH_END), F.regexp_extract_all(text, F.lit(COMMENT_RUN), F.lit(0)))
    return F.array_distinct(F.filter(passages, lambda p: p.rlike(NOTICE_LINE)))


def tagged_licence(text: str) -> Column:
    """The licence expression of a text's SPDX tags, null without one; several different ones are joined by AND.

    The GNU licences go by their name and number, whether later versions are allowed or not.
    """
    found = F.transform(F.regexp_extract_all(text, F.lit(SPDX_TAG), F.lit(1)), lambda t: F.regexp_replace(t, r"(?<=GPL-\d\.\d)(?:-only|-or-later|\+)", ""))
    found = F.array_sort(F.array_distinct(found))
    several = F.array_join(F.transform(found, lambda t: F.when(t.contains(" OR "), F.concat(F.lit("("), t, F.lit(")"))).otherwise(t)), " AND ")
    return F.when(F.size(found) == 1, found[0]).when(F.size(found) > 1, several)


def licences(files: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """(path, licence, cosine, origin, stated_in) for every row of ``files`` (path, text).

    origin is ``notice`` for the file's own best notice, ``inherited`` for that
    of the nearest licence file above it or beside it, named by stated_in, and
    ``none`` if there is neither. An SPDX tag is a notice with a cosine of 1, and
    nothing else in its file counts. A licence file like none of ``known``, and a
    file that says it is licensed under something else or not licensed under
    something, state the licence ``unknown``, without a cosine. Null texts of other files state
    nothing; a null path inherits nothing. Directories are separated by slashes.
    """
    known = known if known is not None else templates(files.sparkSession)
    is_licence = F.coalesce(F.col("path").rlike(LICENCE_FILE), F.lit(False))
    # A licence file counts as a whole, in other files every passage that may be a notice.
    lines = F.when(is_licence, F.array("text")).otherwise(_notices(F.regexp_replace("text", DENIED, "")))
    stating = materialize(
        files.where(is_licence | F.col("text").rlike(NOTICE_LINE)).select(
            "path", F.xxhash64("text").alias("text_hash"), is_licence.alias("is_licence"), tagged_licence("text").alias("tag"),
            (is_licence | F.col("text").rlike(NAMED)).alias("states"), lines.alias("lines"),
        )
    )
    file = ["path", "text_hash", "is_licence"]
    notices = stating.where("tag is null").select(*file, "states", F.explode_outer("lines").alias("text"))
    matched = materialize(match_licences(notices, known))
    found = F.when(F.col("licence").isNotNull(), F.struct((-F.col("cosine")).alias("minus"), "licence"))
    alike = notices.join(matched, "text", "left").where("states or licence is not null").groupBy(*file).agg(F.min(found).alias("best"))
    alike = alike.select(*file, F.coalesce("best.licence", F.lit(UNKNOWN)).alias("licence"), (-F.col("best.minus")).alias("cosine"))
    tagged = stating.where("tag is not null").select(*file, F.col("tag").alias("licence"), F.lit(1.0).alias("cosine")).distinct()
    stated = materialize(alike.union(tagged))

    parent = lambda path: F.regexp_replace(path, "/?[^/]*$", "")
    by_directory = stated.where("is_licence").groupBy(parent(F.col("path")).alias("directory")).agg(
        F.min(F.struct((F.col("licence") == UNKNOWN).alias("unknown"), "path", "licence", "cosine")).alias("above")
    )
    directories = files.where("path is not null").select(parent(F.col("path")).alias("of")).distinct()
    parts = F.split("of", "/")
    ancestors = directories.select("of", F.explode(F.sequence(F.lit(0), F.size(parts))).alias("depth")).select(
        "of", "depth", F.array_join(F.slice(F.split("of", "/"), F.lit(1), F.col("depth")), "/").alias("directory")
    )
    nearest = ancestors.join(by_directory, "directory").groupBy("of").agg(F.max_by("above", "depth").alias("above"))

    own = stated.select(F.col("path").alias("own_path"), F.col("text_hash").alias("own_hash"), F.struct("licence", "cosine").alias("own")).distinct()
    listed = files.select("path", F.xxhash64("text").alias("text_hash"), parent(F.col("path")).alias("of"))
    joined = listed.join(own, F.col("path").eqNullSafe(F.col("own_path")) & (F.col("text_hash") == F.col("own_hash")), "left").join(nearest, "of", "left")
    return joined.select(
        "path",
        F.coalesce("own.licence", "above.licence").alias("licence"),
        F.when(F.col("own").isNotNull(), F.col("own.cosine")).otherwise(F.col("above.cosine")).alias("cosine"),
        F.when(F.col("own").isNotNull(), "notice").when(F.col("above").isNotNull(), "inherited").otherwise("none").alias("origin"),
        F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("above.path")).alias("stated_in"),
    )
