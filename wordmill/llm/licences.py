"""Licence notices in text, found by their likeness to templates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.llm.words import normal_words

WORD, GAP = r"[\p{L}\p{N}]+", r"[^\p{L}\p{N}]*"
BREAK = "\r\n|\r|\n"
#: Kinds of passages.
WHOLE, LINE, RUN = 0, 1, 2

BSD_START = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
BSD_CLAUSES = (
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution."
)
BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
    "from this software without specific prior written permission."
)
BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT '
    "NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL "
    "THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES "
    "(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS "
    "INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE "
    "OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)


def _gnu_header(work: str, name: str, version: str) -> str:
    return (
        f"This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as published by the "
        f"Free Software Foundation; either version {version} of the License, or (at your option) any later version."
    )


#: SPDX identifiers, and common notices, standard headers and openings or full texts of well-known licences.  Some
#: licences are here so that their notices aren't taken for those of a licence with almost the same words.
TEMPLATES = [
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("AGPL-3.0", _gnu_header("program", "Affero General Public License", "3")),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-2-Clause", f"{BSD_START} {BSD_CLAUSES} {BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"{BSD_START} {BSD_CLAUSES} {BSD_NAMES} {BSD_DISCLAIMER}"),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-SA-4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International Public License"),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-2.0", _gnu_header("program", "General Public License", "2")),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("GPL-3.0", _gnu_header("program", "General Public License", "3")),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-2.1", _gnu_header("library", "Lesser General Public License", "2.1")),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-3.0", _gnu_header("library", "Lesser General Public License", "3")),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LicenseRef-All-rights-reserved", "All rights reserved."),
    ("LicenseRef-BSD", BSD_START),
    ("MIT", "Released under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]


def template_table(spark: SparkSession, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    return spark.createDataFrame(templates, "licence string, notice string")


def find_notices(df: DataFrame, key: str, text: str, templates: DataFrame, least: float = 0.8) -> DataFrame:
    """Passages that are like a licence template: lines, whole texts of several lines, and runs of words.

    Likeness is the Dice coefficient over the distinct word bigrams of the normalised texts: twice the number of
    shared bigrams over the sum of both numbers.  Runs are as long as the template and lie where the text shares a
    bigram with it, so notices are found that are wrapped over lines or stand inside a longer line.

    Of passages that overlap only the one that shares most bigrams with its template counts, so a full notice comes
    before a short one within it, and of equal ones the most alike.  A line and the whole text can both count.  The
    templates, a short list by nature, are broadcast.  A text is searched only for those of which it has enough
    bigrams anywhere.

    Returns ``key``, ``line`` (the number from 1 of the line where the notice starts; 0 for the whole text), the
    licence, the first in alphabetical order of equal ones, ``similarity`` and the ``notice`` itself.  Texts without
    a notice, null and empty ones included, give no row; copied rows give equal rows.
    """
    listed = templates.select("licence", _bigrams(normal_words(F.col("notice"))).alias("bigrams")).where("size(bigrams) > 0")
    listed = listed.select(F.struct("licence", "bigrams", F.size(F.array_distinct("bigrams")).alias("own")).alias("template"))
    listed = listed.agg(F.collect_list("template").alias("templates"), F.array_distinct(F.flatten(F.collect_list("template.bigrams"))).alias("known"))

    def enough(template: Column) -> Column:
        shared = F.size(F.array_intersect("common", template["bigrams"]))
        return 2.0 * shared / (shared + template["own"]) >= least

    docs = df.select(F.col(key).alias("key"), F.col(text).alias("text")).crossJoin(F.broadcast(listed))
    common = F.array_intersect(_bigrams(normal_words(F.col("text"))), "known")
    docs = _computed(docs, "key", "text", "templates", common.alias("common")).where("size(common) > 0")
    docs = _computed(docs, "key", "text", F.filter("templates", enough).alias("templates")).where("size(templates) > 0")

    # each word with what follows it up to the next, so that passages can be given as they stand in the text
    docs = _computed(docs, "key", "text", "templates", F.regexp_extract_all("text", F.lit(WORD + GAP), F.lit(0)).alias("words"))
    plain = F.transform("words", lambda word: F.lower(F.regexp_extract(word, WORD, 0)))
    docs = _computed(docs, "*", _bigrams(plain).alias("bigrams"))
    docs = _computed(docs, "*", F.transform(_lines(), _with_size).alias("lines"))
    passages = F.array_sort(F.flatten(F.transform("templates", lambda t: _alike(t, least))))
    found = _computed(docs, "key", "text", "words", F.split("text", BREAK).alias("rows"), passages.alias("passages"))
    found = _computed(found, "key", F.transform(_apart(F.col("passages")), _notice).alias("notices"))
    return found.select(F.col("key").alias(key), F.inline("notices"))


def _notice(passage: Column) -> Column:
    """A passage as it stands in the text, with the number of its line."""
    start, end, kind = passage["start"], passage["end"], passage["kind"]
    before = F.concat(F.regexp_extract("text", "^" + GAP, 0), F.array_join(F.slice("words", 1, start), ""))
    line = F.when(kind == WHOLE, 0).otherwise(F.size(F.split(before, BREAK)))
    run = F.concat(F.array_join(F.slice("words", start + 1, end - start - 1), ""), F.regexp_extract(F.get("words", end - 1), r"^\S+", 0))
    notice = F.when(kind == WHOLE, F.col("text")).when(kind == LINE, F.get("rows", line - 1)).otherwise(run)
    return F.struct(line.alias("line"), passage["licence"].alias("licence"), (-passage["order"]).alias("similarity"), notice.alias("notice"))


def _computed(df: DataFrame, *columns: Column | str) -> DataFrame:
    """A select whose columns are computed once a row, also where a lambda function uses them for each element."""
    return df.select(F.inline(F.array(F.struct(*columns))))


def _pairs(items: Column) -> Column:
    """Each item with the next; a single item has no pair."""
    count = F.greatest(F.size(items) - 1, F.lit(0))
    return F.arrays_zip(F.slice(items, 1, count).alias("a"), F.slice(items, 2, count).alias("b"))


def _bigrams(words: Column) -> Column:
    """A hash for each word and the next, in order."""
    return F.transform(_pairs(words), lambda pair: F.xxhash64(pair))


def _passage(kind: int, start: Column, end: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), start.cast("int").alias("start"), end.cast("int").alias("end"))


def _lines() -> Column:
    """The lines that have words, and the whole text if it has several lines, as passages of ``words``."""
    count = F.size("words")
    firsts = F.filter(F.sequence(F.lit(0), count - 1), lambda i: (i == 0) | F.get("words", i - 1).rlike("[\r\n]"))
    lines = F.transform(_pairs(F.concat(firsts, F.array(count))), lambda pair: _passage(LINE, pair["a"], pair["b"]))
    return F.when(F.col("text").rlike("[\r\n]"), F.concat(F.array(_passage(WHOLE, F.lit(0), count)), lines)).otherwise(lines)


def _own_bigrams(passage: Column) -> Column:
    return F.slice("bigrams", passage["start"] + 1, passage["end"] - passage["start"] - 1)


def _with_size(passage: Column) -> Column:
    """The passage with its number of distinct bigrams."""
    return passage.withField("size", F.size(F.array_distinct(_own_bigrams(passage))))


def _alike(template: Column, least: float) -> Column:
    """The passages that are like the template, in a form that sorts the best first.

    Lines and whole texts are compared only if their size allows the likeness: a passage can't share more bigrams
    than the smaller of the two has.
    """

    def fits(passage: Column) -> Column:
        return 2.0 * F.least(passage["size"], template["own"]) >= least * (passage["size"] + template["own"])

    count, length = F.size("words"), F.size(template["bigrams"]) + 1

    def run_start(bigram: Column, at: Column) -> Column:
        place = F.array_position(template["bigrams"], bigram)
        return F.when(place > 0, F.greatest(F.lit(0), F.least(at + 1 - place, count - length)))

    starts = F.array_distinct(F.array_compact(F.transform("bigrams", run_start)))
    runs = F.transform(starts, lambda start: _with_size(_passage(RUN, start, F.least(start + length, count))))

    def scored(passage: Column) -> Column:
        shared = F.size(F.array_intersect(_own_bigrams(passage), template["bigrams"]))
        similarity = 2.0 * shared / (passage["size"] + template["own"])
        return F.struct(
            (-shared).alias("most"),
            (-similarity).alias("order"),
            passage["kind"].alias("kind"),
            template["licence"].alias("licence"),
            passage["start"].alias("start"),
            passage["end"].alias("end"),
        )

    return F.filter(F.transform(F.concat(F.filter("lines", fits), runs), scored), lambda passage: passage["order"] <= -least)


def _apart(passages: Column) -> Column:
    """Those of the sorted passages that don't overlap an earlier one, but a line and the whole text may."""

    def add(kept: Column, new: Column) -> Column:
        def meets(old: Column) -> Column:
            return (old["start"] < new["end"]) & (new["start"] < old["end"]) & (old["kind"] + new["kind"] != WHOLE + LINE)

        return F.when(F.exists(kept, meets), kept).otherwise(F.concat(kept, F.array(new)))

    none = F.array().cast("array<struct<most: int, order: double, kind: int, licence: string, start: int, end: int>>")
    return F.aggregate(passages, none, add)
