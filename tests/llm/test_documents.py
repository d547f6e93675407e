import json
import re
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from plumeline.llm import (language_id, licenses, near_duplicates, personal_data, quality_model, quality_rules, queries,
                           top_k)


def test_languages_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    right = queries.document_languages(spark, folder).where("held_out").join(truth, "doc_id").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95


def test_odd_texts_have_a_language(odd_documents):
    samples = language_id.learn_languages(odd_documents)
    rows = language_id.identify_language(odd_documents, samples).collect()
    assert [r.lang_pred for r in rows[:3]] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in rows)
    assert language_id.identify_language(odd_documents, "{}").where("lang_pred = 'und'").count() == len(rows)


def test_languages_are_learned_from_distinct_texts(spark):
    copies = spark.createDataFrame([(f"text {i}", "en") for i in range(5)] * 3, "text string, lang string")
    assert len(set(json.loads(language_id.learn_languages(copies, documents=3))["en"].split("\n"))) == 3


def _links(texts):
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := re.findall(r"\w+", (t or "").lower()))
            else set() for t in texts]
    return [sum(i != j and bool(a) and bool(b) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets))
            for i, a in enumerate(sets)]


@pytest.mark.parametrize("block_sets", [3, 500])
def test_near_duplicates_equal_brute_force(spark, block_sets):
    rng = np.random.default_rng(1)
    texts = [None, "", "one two", "one two", "!!"]
    for _ in range(12):
        words = rng.integers(0, 5000, 120).astype(str).tolist()
        for copy in range(int(rng.integers(1, 7))):
            changed = list(words)
            changed[int(rng.integers(120))] = f"new{copy}"
            texts.append(" ".join(changed))
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sorted(near_duplicates.near_duplicates(documents, recall=0.99999, block_sets=block_sets).collect())
    assert [r.n_links for r in rows] == _links(texts)
    assert all(r.class_id <= r.doc_id for r in rows)


def test_pairs_at_the_threshold_meet(spark):
    """One changed word of 49 leaves 40 of 50 shingles in common."""
    texts = []
    for i in range(1500):
        words = [f"w{i}x{j}" for j in range(49)]
        texts += [" ".join(words), " ".join([*words[:20], "new", *words[21:]])]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert near_duplicates.near_duplicates(documents).where("n_links <> 1").count() == 0


def test_text_statistics_equal_brute_force(odd_documents, odd_texts):
    rows = quality_rules.measure(odd_documents).collect()
    for row, text in zip(rows, odd_texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        seen = {}
        for window in windows:
            seen[window] = seen.get(window, 0) + 1
        repeated = {i + j for i, window in enumerate(windows) if seen[window] > 1 for j in range(3)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))


def test_binomial_tail(spark):
    cases = spark.createDataFrame([(k, n, p) for n in (1, 10, 400) for k in (0, 1, 7) if k <= n for p in (0.01, 0.3)],
                                  "k long, n long, p double")
    for k, n, p, tail in cases.select("*", quality_rules.binomial_tail(F.col("k"), F.col("n"), F.col("p"))).collect():
        assert tail == pytest.approx(sum(comb(n, i) * p ** i * (1 - p) ** (n - i) for i in range(k + 1)))


def test_cutoffs_spare_good_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = queries.document_quality(spark, folder).join(labels, "doc_id").where("quality = 1 and not base_failed")
    assert rows.agg(F.avg((~F.col("kept")).cast("int"))).first()[0] <= 0.02


def test_junk_goes_in_languages_with_few_labels(spark):
    """The counts are made up: good documents repeat some words, bad ones are full of symbols."""
    rows = []
    for lang, good, bad in [("de", 320, 20), ("is", 3, 2), (None, 3, 2)]:
        rows += [(len(rows) + i, lang, 100, 0 if i < good else 40, 0, 0, i % 9 if i < good else 0, False, int(i < good))
                 for i in range(good + bad)]
    measured = spark.createDataFrame(rows, "doc_id long, lang string, n_words long, n_symbols long, _shouts long, "
                                           "n_dup_lines long, n_repeat_words long, base_failed boolean, quality int")
    cutoffs = quality_rules.certify_cutoffs(measured.drop("quality"), measured.select("doc_id", "quality"))
    assert all(r.kept == (r.quality == 1) for r in quality_rules.judge(measured, cutoffs).collect())


def test_patterns_equal_plain_ones():
    rng = np.random.default_rng(2)
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    for _ in range(5000):
        text = "".join(rng.choice(list("a1@@..-_ "), 20))
        found = personal_data.pattern_spans(text)
        for kind, pattern in plain.items():
            wanted = [(kind, *m.span()) for m in re.finditer(pattern, text)
                      if kind == "email" or all(int(p) <= 255 for p in m[0].split("."))]
            assert [s for s in found if s[0] == kind] == wanted


def test_mistyped_card_numbers_are_found_and_taken_out(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    weights = personal_data.learn_tagger(documents)
    texts = {r.doc_id: r.text or "" for r in documents.select("doc_id", "text").collect()}
    unsure = tagged = 0
    for r in personal_data.find_personal_data(documents, weights).collect():
        text, spans = texts[r.doc_id], [tuple(s) for s in r.spans]
        assert [s[:3] for s in spans if s[3] == "pattern"] == personal_data.pattern_spans(text)
        added = [s for s in spans if s[3] == "tagger"]
        assert all(re.search("[0-9@]", text[start:end]) for _, start, end, _ in added)
        shapes = [(start, end) for start, end, right in personal_data.card_shapes(text) if not right]
        unsure += len(shapes)
        tagged += sum(any(s <= start and end <= e for _, s, e, _ in added) for start, end in shapes)
    assert tagged >= 0.6 * unsure > 0
    clean = personal_data.redact_personal_data(documents, weights)
    assert clean.columns == documents.columns and clean.count() == documents.count()
    assert not any(personal_data.pattern_spans(r.text or "") for r in clean.select("text").collect())


def test_tagger_without_spans_or_rows(spark, odd_documents):
    for rows in (odd_documents.where("text is null"), odd_documents.limit(0)):
        weights = personal_data.learn_tagger(rows)
        assert weights is None
        assert all(r.spans == [] for r in personal_data.find_personal_data(rows, weights).collect())


def test_tagger_finds_other_ways_to_write_numbers():
    """The passages, numbers included, are made up for the test."""
    rng = np.random.default_rng(3)
    word = lambda: "".join(rng.choice(list("aehinorst"), 5))
    number = lambda: f"+1 ({rng.integers(200, 999)}) 555-{rng.integers(1000, 9999)}"
    texts = [" ".join([*(word() for _ in range(8)), number() if i % 3 else "12", *(word() for _ in range(8))]) for i in range(300)]
    tagger = personal_data.train_tagger([(t, personal_data.pattern_spans(t)) for t in texts])
    spans = personal_data.all_spans(["thise noric (771) 555-1655 heron stone", "rates 12 heron", "", "a" * 9000], tagger)
    assert [s[0] for s in spans[0]] == ["phone"] and spans[1:] == [[], [], []]
    assert personal_data.redacted("to a@b.cd now", [("email", 3, 9, "pattern")]) == "to <EMAIL> now"


def test_licences_are_stated_or_inherited(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.txt", "text"), ("a/b/y.txt", None),
             ("a/b/z.txt", "words\nLicensed under the Apache License, Version 2.0."), ("d/x.txt", ""), (None, "text"),
             ("a/b/y.txt", None)]
    rows = licenses.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r.path: (r.license, r.found_in) for r in rows} == {
        "a/LICENSE": ("MIT", "file"), "a/b/c/x.txt": ("MIT", "directory"), "a/b/y.txt": ("MIT", "directory"),
        "a/b/z.txt": ("Apache-2.0", "file"), "d/x.txt": (None, None), "": (None, None)}


def test_licence_files_hold_whole_texts(spark):
    """Texts of well-known licences; those of long ones are their openings."""
    bsd = """Copyright (c) 2020, A. Heron
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
    endorse = """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
    mit = """Copyright (c) 2020 A. Heron

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
    isc = """Copyright (c) 2020, A. Heron

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
"""
    mpl = "                          MOZILLA PUBLIC LICENSE\n                                Version 1.1\n\n1. Definitions.\n"
    psf = """A. HISTORY OF THE SOFTWARE
==========================

PYTHON SOFTWARE FOUNDATION LICENSE VERSION 2
--------------------------------------------

1. This LICENSE AGREEMENT is between the Python Software Foundation ("PSF"), and the Individual.
"""
    cc0 = "Creative Commons Legal Code\n\nCC0 1.0 Universal\n\n    CREATIVE COMMONS CORPORATION IS NOT A LAW FIRM.\n"
    bundled = "\n----\n\nThis distribution also bundles the following software:\n\n"
    texts = {mit: "MIT", isc: "ISC", bsd: "BSD-2-Clause", bsd + endorse: "BSD-3-Clause", mpl: "MPL-1.1", psf: "Python-2.0",
             cc0: "CC0-1.0", bsd + endorse + bundled + "License: MIT\n\n" + mit: "BSD-3-Clause",
             "All rights reserved. This heron licence is unlike others.": "Proprietary"}
    files = [(f"{i}/LICENSE", text) for i, text in enumerate(texts)]
    files += [("LICENSE", mit), ("x/LICENSE", "The heron licence: do as herons do."), ("x/a.txt", "words"), ("y/a.txt", "words")]
    found = {r.path: r.license for r in licenses.scan_licenses(
        spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {f"{i}/LICENSE": name for i, name in enumerate(texts.values())} | {
        "LICENSE": "MIT", "x/LICENSE": None, "x/a.txt": None, "y/a.txt": "MIT"}
    assert licenses.scan_licenses(spark.createDataFrame([], "path string, text string")).count() == 0


def test_licences_in_source_headers(spark):
    """The headers are made up in the usual forms."""
    gpl = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version."""
    headers = {"// SPDX-License-Identifier: MIT\nint x;": "MIT", "/* SPDX-License-Identifier: GPL-2.0-or-later */": "GPL-2.0",
               "# SPDX-License-Identifier: MIT OR ISC": "MIT OR ISC", "name: x\nLicense: MIT\nauthor: y": "MIT",
               "License: BSD-2-Clause": "BSD-2-Clause", gpl.format(3): "GPL-3.0", gpl.format(2) + "\n#\n# More.": "GPL-2.0",
               "Terms of this text: Released under the MIT License.": "MIT", "Released under the ISC License.": "ISC",
               "License: ISC": "ISC", "Released under the Heron License.": None, "License: Heron": None}
    files = spark.createDataFrame([(str(i), text) for i, text in enumerate(headers)], "path string, text string")
    rows = licenses.scan_licenses(files).collect()
    assert {int(r.path): r.license for r in rows} == dict(enumerate(headers.values()))


def test_site_quality_separates_labelled_documents(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    rows = queries.site_quality(spark, f"{data_root}/sf0.01").join(labels.withColumnRenamed("quality", "label"), "doc_id")
    assert rows.agg(F.avg((F.col("kept") == (F.col("label") == 1)).cast("int"))).first()[0] > 0.9


def test_site_quality_without_labels(odd_documents, spark):
    documents = odd_documents.select("doc_id", "text", F.lit(None).cast("string").alias("host"), F.col("lang").alias("section"))
    rows = quality_model.classify_quality(documents, spark.createDataFrame([], "doc_id long, quality int")).collect()
    assert {round(r.quality, 6) for r in rows} == {0.5}


@pytest.mark.parametrize("shard_rows", [7, 1000])
def test_top_k_equals_brute_force(spark, shard_rows):
    rng = np.random.default_rng(4)
    rows = [(i // 2 if i < 8 else i, rng.normal(size=5).round(1).tolist()) for i in range(90)]
    odd = [(91, None), (92, [1.0, None, 1.0, 1.0, 1.0]), (93, [float("nan")] * 5), (None, [1.0] * 5), (94, [])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = top_k.top_k(vectors, F.coalesce(F.col("vec_id") % 20 == 0, F.lit(False)), 6, shard_rows=shard_rows, block_rows=2)
    points = np.floor(64 * np.array([v for _, v in rows]))
    ids = np.array([i for i, _ in rows])
    wanted = []
    for q in np.flatnonzero(ids % 20 == 0):
        scores = points @ points[q]
        best = [j for j in np.lexsort((ids, -scores)) if j != q][:6]
        wanted += [(ids[q], rank, ids[j], scores[j]) for rank, j in enumerate(best, 1)]
    assert sorted(map(tuple, found.collect())) == sorted(wanted)
