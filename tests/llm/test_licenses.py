"""Licence phrases against a plain scan, and notices with small changes."""

import re

from pyspark.sql import functions as F

from marquee.llm.licenses import PHRASES, scan_licenses, words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_phrases_and_notices(spark):
    texts = [
        None,
        "",
        "cc by",
        "A CC-BY. cc by cc BY! MIT\nLicense mit licensed",
        "x " * 500 + "Licensed under the Apache License, Version 2.0. " + "y " * 500 + "the gnu  General public-license",
        "Permission is hereby granted, free of charge, to any good person obtaining a copy of this software and associated "
        "documentation files (the 'Software'), to deal in the Software",
        "permission is granted to any person",
    ]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(4, texts[4], "x"), (None, texts[4], "y")]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, w string")).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    for i, text in enumerate(texts):
        w = WORD.findall((text or "").lower())
        want = [(a, v) for a in range(len(w)) for p, v in PHRASES.items() if w[a : a + len(p.split())] == p.split()]
        assert by_id[i].n_words == len(w) and sorted(map(tuple, by_id[i].places)) == sorted(want)
    assert by_id[4].notices == by_id[None].notices == ["apache-2.0"] and by_id[4].score == 1
    assert by_id[5].notices == ["mit-text"] and 0.6 <= by_id[5].score < 1
    assert by_id[6].notices == [] and by_id[6].score == 0 and by_id[2].score == 0.5


def test_texts_are_cut_into_words_at_separators(spark):
    texts = [None, "", " ", "\x00", "a", " a", "a ", "--A--b\n\nC9_d\x7fe", "\u00c9cole \u00e9t\u00e9\u00a0x", "\U0001f600 \U0001f600a,\u4e2d"]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select("text", words(F.col("text")).alias("w"))
    upper_to_lower = {n: n + 32 for n in range(65, 91)}
    assert {r.text: r.w for r in found.collect()} == {t: WORD.findall((t or "").translate(upper_to_lower)) for t in texts}
    assert "regexp_extract_all" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_versions_tell_licences_apart(spark):
    want = {
        "licensed under the GNU General Public License": [],
        "licensed under the GNU General Public License, version 2": ["gpl-2.0"],
        "licensed under the GNU General Public License, either version 3 of it": ["gpl-3.0"],
        "This is licensed under the GNU General Public License v3.": ["gpl-3.0"],
        "Licensed under the Apache License, Version 1.1": ["apache-1.1"],
        "Distributed under the Apache License, Version 2.0, January 2004": ["apache-2.0"],
        "licensed under CC BY-NC 4.0": ["cc-by-nc-4.0"],
        "licensed under CC BY-NC 3.0": ["cc-by-nc-3.0"],
        "licensed under a Creative Commons Attribution 3.0 Unported License": ["cc-by-3.0"],
        "subject to the terms of the Mozilla Public License, v. 2.0": ["mpl-2.0"],
    }
    docs = spark.createDataFrame(list(enumerate(want)), "doc_id long, text string")
    assert {t: r.notices for t, r in zip(want, scan_licenses(docs).orderBy("doc_id").collect())} == want


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
