"""Licence scan of a tree of files.

Passages that speak of licensing are compared with known licence notices by the cosine of
their TF-IDF vectors; an SPDX tag states its licence itself. A file takes the licence of its tag
or best passage. A file without one inherits
from the nearest directory above it that holds a licence file. Everything is built from
DataFrame functions and joins; each text is read once and each distinct passage is scored once,
however many files have it.

A licence file often holds the notices of bundled works after its own, so the first passage that
clearly is a notice decides, and "all rights reserved" counts only where nothing else is found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.session import stage

#: Notices as they stand in headers, and the sentences that open the licence texts.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
                   "except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files, to deal in the Software without restriction."),
    ("ISC", "Released under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
             "hereby granted."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are "
                     "permitted provided that the following conditions are met."),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                     "or promote products derived from this software without specific prior written permission."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
             "and to alter it and redistribute it freely, subject to the following restrictions."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("GPL-2.0", "This program is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0 Universal."),
    ("Proprietary", "Copyright. All rights reserved."),
    ("LGPL-2.1", "Licensed under the GNU Lesser General Public License, version 2.1."),
    *((name, f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU "
             f"{kind}General Public License as published by the Free Software Foundation, either version {version} of "
             "the License, or (at your option) any later version.")
      for name, work, kind, version in [
          ("GPL-2.0", "program", "", "2"), ("GPL-3.0", "program", "", "3"), ("LGPL-2.1", "library", "Lesser ", "2.1"),
          ("LGPL-3.0", "program", "Lesser ", "3"), ("AGPL-3.0", "program", "Affero ", "3")]),
    *((name, f"License: {name}") for name in [
        "Apache-2.0", "MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0",
        "AGPL-3.0", "MPL-1.1", "MPL-2.0"]),
    ("GPL-2.0", "License: GPLv2"),
    ("GPL-3.0", "License: GPLv3"),
    # Titles of whole licence texts
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("GPL-1.0", "GNU General Public License Version 1, February 1989"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-2.0", "GNU Library General Public License Version 2, June 1991"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("GFDL-1.2", "GNU Free Documentation License Version 1.2, November 2002"),
    ("GFDL-1.3", "GNU Free Documentation License Version 1.3, 3 November 2008"),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("EPL-1.0", "Eclipse Public License - v 1.0"),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    ("Artistic-1.0", "The Artistic License"),
    ("Artistic-2.0", "The Artistic License 2.0"),
    ("Python-2.0", "Python Software Foundation License Version 2"),
    ("CC0-1.0", "CC0 1.0 Universal"),
]
#: Licences that are another one with a clause added: where both are found, the longer one holds.
EXTENDED = {"BSD-2-Clause": "BSD-3-Clause"}
HINT = r"(?i)licen[cs]e|copyright|permission|redistribution|rights reserved|public domain|\bcc0\b"
#: The expression of an SPDX tag, such as ``MIT OR Apache-2.0``.
TAG = r"SPDX-License-Identifier:[ \t]*(\(*[A-Za-z0-9][\w.+:-]*\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[A-Za-z0-9][\w.+:-]*\)*)*)"
COMMENT_MARK = r"(?m)^[ \t]*(?:<!--|//+!?|/\*+|\*+/?|#+|--+|;+|%+)[ \t]*"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)[^/]*$"


def _passages(text: F.Column) -> F.Column:
    """``place, passage`` of the passages that speak of licensing; the place is the paragraph's.

    A notice may be a line, a part of one after a colon, or a sentence wrapped over several
    lines of a comment, so a paragraph is cut in each of these ways.
    """
    speaking = lambda parts: F.filter(parts, lambda p: p.rlike(HINT))
    cut = lambda parts, ends: F.flatten(F.transform(parts, lambda p: F.split(p, rf"(?<=[{ends}])\s+(?=\p{{Lu}})")))

    def of_paragraph(paragraph: F.Column, place: F.Column) -> F.Column:
        lines = speaking(F.split(paragraph, "\n"))
        whole = F.array(F.regexp_replace(paragraph, r"\s+", " "))
        found = speaking(F.concat(cut(lines, ".;:"), cut(lines, ".;"), cut(whole, ".;")))
        return F.transform(F.array_distinct(F.transform(found, lambda p: F.trim(p))),
                           lambda p: F.struct(place.alias("place"), p.alias("passage")))

    paragraphs = F.split(F.regexp_replace(text, COMMENT_MARK, ""), r"\n\s*\n")
    return F.flatten(F.transform(paragraphs, lambda p, place: F.when(p.rlike(HINT), of_paragraph(p, place)).otherwise(
        F.array().cast("array<struct<place:int,passage:string>>"))))


def _words(passage: F.Column) -> F.Column:
    return F.filter(F.split(F.lower(passage), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def _weights(passages: DataFrame) -> DataFrame:
    """``passage, word, tf`` of each passage's words."""
    return passages.select("passage", F.explode(_words(F.col("passage"))).alias("word")).groupBy(
        "passage", "word").agg(F.count(F.lit(1)).alias("tf"))


def match_notices(spark: SparkSession, passages: DataFrame, least: float) -> DataFrame:
    """``passage, license, score`` of each distinct passage whose best notice reaches ``least``.

    Inverse document frequencies are those among the notices; a word that no notice has
    weighs as much as one that a single notice has.
    """
    notices = spark.createDataFrame(NOTICES, "license string, passage string")
    terms = _weights(notices)
    total = float(len(NOTICES))
    rare = F.log(F.lit(1 + total))
    idf = terms.groupBy("word").agg(F.log(1 + total / F.count(F.lit(1))).alias("idf"))
    vectors = terms.join(idf, "word").withColumn("weight", F.col("tf") * F.col("idf"))
    norms = vectors.groupBy("passage").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    known = vectors.join(norms, "passage").join(notices, "passage").groupBy("word").agg(
        F.first("idf").alias("idf"),
        F.collect_list(F.struct(F.col("license"), F.col("passage").alias("notice"),
                                (F.col("weight") / F.col("norm")).alias("share"))).alias("_in"))
    # The notices have a fixed, small vocabulary.
    found = _weights(passages.distinct()).join(F.broadcast(known), "word", "left").withColumn(
        "weight", F.col("tf") * F.coalesce("idf", rare))
    lengths = found.groupBy("passage").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    dots = found.select("passage", "weight", F.inline("_in")).groupBy("passage", "license", "notice").agg(
        F.sum(F.col("weight") * F.col("share")).alias("dot"))
    scored = dots.join(lengths, "passage").select("passage", "license", (F.col("dot") / F.col("norm")).alias("score"))
    return scored.where(F.col("score") >= least).groupBy("passage").agg(
        F.max_by("license", F.struct("score", "license")).alias("license"), F.max("score").alias("score"))


def scan_licenses(files: DataFrame, least: float = 0.6, clear: float = 0.8) -> DataFrame:
    """``path, license, found_in, score`` for every distinct path of ``files``.

    ``files`` has ``path`` (slashes between directories) and ``text``. ``found_in`` is
    ``file`` for a licence stated in the file, ``directory`` for an inherited one and null,
    like the licence, where neither exists. Of several notices in a file the first that scores
    ``clear`` or more counts, else the best. A licence file never inherits, and one whose
    licence is unknown leaves the files below it without one. Rows that repeat a path are one
    file; a null path is the file without a name at the top. Null and empty texts state no
    licence, and an empty table gives an empty result.
    """
    spark = files.sparkSession
    text = F.when(F.col("text").rlike(HINT), F.col("text"))
    files = stage(files.select(F.coalesce("path", F.lit("")).alias("path"), _passages(text).alias("passages"),
                               F.regexp_extract_all(text, F.lit(TAG), F.lit(1)).alias("tags")), "licence-passages")
    passages = files.select("path", F.inline("passages"))
    matched = match_notices(spark, passages.select("passage"), least)
    tags = files.select("path", F.explode("tags").alias("license")).select(
        "path", F.lit(0).alias("place"),
        F.regexp_replace("license", r"(?:-only|-or-later|\+|\.)(?![\w.+-])", "").alias("license"),
        F.lit(1.0).alias("score"), F.lit(True).alias("tagged"))
    found = passages.join(matched, "passage").select("path", "place", "license", "score", F.lit(False).alias("tagged"))
    is_clear = F.col("score") >= clear
    order = F.struct("tagged", F.col("license") != "Proprietary", is_clear, F.when(is_clear, -F.col("place")), "score", "license")
    stated = found.unionByName(tags).groupBy("path").agg(
        F.max_by("license", order).alias("license"), F.max_by("score", order).alias("score"),
        *[F.bool_or(F.col("license") == longer).alias(longer) for longer in EXTENDED.values()])
    for shorter, longer in EXTENDED.items():
        stated = stated.withColumn("license", F.when(
            (F.col("license") == shorter) & F.col(f"`{longer}`"), longer).otherwise(F.col("license")))

    folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    judged = files.select("path").distinct().join(stated.select("path", "license", "score"), "path", "left")
    is_licence_file = F.col("path").rlike(LICENCE_FILE)
    holders = judged.where(is_licence_file).groupBy(folder.alias("folder")).agg(
        F.max_by("license", F.struct(F.col("license").isNotNull(), "score", "license")).alias("inherited"))
    parts = F.split("below", "/")
    above = files.select(folder.alias("below")).distinct().select("below", F.explode(F.transform(
        F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))).alias("folder"))
    nearest = above.distinct().join(holders, "folder").groupBy("below").agg(
        F.max_by("inherited", F.length("folder")).alias("inherited"))
    inherited = F.when(~is_licence_file, F.col("inherited"))
    return judged.withColumn("below", folder).join(nearest, "below", "left").select(
        "path", F.coalesce("license", inherited).alias("license"),
        F.when(F.col("license").isNotNull(), "file").when(inherited.isNotNull(), "directory").alias("found_in"), "score")
