"""Find licence notices in documents by votes on alignment diagonals, in SQL expressions only.

Every run of four words of a document is joined with the places of the same run
in the templates. Runs of one occurrence have the same distance between the two
places, its diagonal. Votes are counted by diagonal, neighbouring diagonals (a
word more or less) are merged, and a span counts if enough of the template lies
in it, with the version that tells the licence from others of the same wording.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Phrases that name a licence, with the label each gives.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Common notices: the label each gives, its wording, and the version (see version_places) that must stand in it, if any.
TEMPLATES = [
    *((f"apache-{v}", f"Licensed under the Apache License, Version {v}", f"version {v}") for v in ("1.0", "1.1", "2.0")),
    *((f"gpl-{v}.0", f"licensed under the GNU General Public License, version {v}", f"version {v}.0") for v in (1, 2, 3)),
    ("mit-notice", "released under the MIT License", ""),
    *((f"cc-by-nc-{v}", f"licensed under CC BY-NC {v}", f"nc {v}") for v in ("1.0", "2.0", "2.5", "3.0", "4.0")),
    *(
        (f"cc-by-{v}", f"licensed under a Creative Commons Attribution {v} {kind} License", f"attribution {v}")
        for v, kind in (("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International"))
    ),
    (
        "mit-text",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
        "",
    ),
    (
        "bsd-text",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        "",
    ),
    ("mpl-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1", "version 1.1"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "version 2.0"),
]
GRAM = 4
#: Diagonals this close belong to one occurrence.
GAP = 3
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Lower-cased words of ASCII letters, digits and non-ASCII characters; none for null."""
    lower = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    # Cutting a text at what separates words is several times cheaper than matching every word.
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def grams(w: str) -> Column:
    """Hash of the four words at each place of the array column ``w``."""
    each = ", ".join(f"get({w}, i + {k})" for k in range(GRAM))
    return F.expr(f"transform({w}, (x, i) -> if(i + {GRAM} <= size({w}), xxhash64({each}), null))")


def phrase_places(w: str) -> Column:
    """Structs (at, label) for every place where a phrase's words stand."""
    cases = []
    for phrase, label in PHRASES.items():
        same = " and ".join(f"get({w}, i + {k}) <=> '{part}'" for k, part in enumerate(phrase.split()))
        cases.append(f"when {same} then '{label}'")
    marked = f"transform({w}, (x, i) -> struct(i as at, case {' '.join(cases)} end as label))"
    return F.expr(f"filter({marked}, p -> p.label is not null)")


def version_places(w: str) -> Column:
    """Structs (at, name) for every version number, named like "version 2.0" or, in Creative Commons names, "nc 4.0"."""
    number = f"x in ('1', '2', '3', '4') and get({w}, i - 1) in ('version', 'license', 'v', 'nc', 'attribution')"
    kind = f"if(get({w}, i - 1) in ('nc', 'attribution'), get({w}, i - 1), 'version')"
    minor = f"if(get({w}, i + 1) rlike '^[0-9]$', get({w}, i + 1), '0')"
    name = f"concat({kind}, ' ', right(x, 1), '.', {minor})"
    marked = f"transform({w}, (x, i) -> if({number} or x in ('v1', 'v2', 'v3', 'v4'), struct(i as at, {name} as name), null))"
    return F.expr(f"filter({marked}, v -> v is not null)")


def template_table(docs: DataFrame, templates: list[tuple[str, str, str]]) -> DataFrame:
    """Rows (template, label, mark, place, total, gram) for every run of words of every template."""
    listed = F.array(*(F.struct(F.lit(i).alias("template"), F.lit(a).alias("label"), F.lit(b).alias("text"), F.lit(c).alias("mark")) for i, (a, b, c) in enumerate(templates)))
    rows = docs.sparkSession.range(1, numPartitions=1).select(F.inline(listed)).withColumn("w", words(F.col("text")))
    runs = rows.select("template", "label", "mark", (F.size("w") - GRAM + 1).alias("total"), F.posexplode(grams("w")).alias("place", "gram"))
    return runs.where("gram is not null")


def find_notices(docs: DataFrame, templates: list[tuple[str, str, str]], least: float) -> DataFrame:
    """Rows (id, version, label, mark, share, low, high) for each template of which at least the share ``least`` lies in one span.

    ``low`` and ``high`` are the words between which the whole notice would stand.
    """
    runs = docs.select("id", "version", F.posexplode(grams("w")).alias("at", "gram"))
    votes = runs.join(template_table(docs, templates), "gram").withColumn("diagonal", F.col("at") - F.col("place"))
    lines = votes.groupBy("id", "version", "template", "label", "mark", "total", "diagonal").agg(
        F.collect_set("place").alias("places"), F.min("at").alias("start"), F.max("at").alias("stop")
    )
    along = Window.partitionBy("id", "version", "template").orderBy("diagonal")
    far = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > GAP, F.lit(False)).cast("int")
    spans = (
        lines.withColumn("far", far)
        .withColumn("span", F.sum("far").over(along))
        .groupBy("id", "version", "template", "label", "mark", "total", "span")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("found"),
            (F.max("stop") - F.min("start") + 1).alias("length"),
            F.min("diagonal").alias("low"),
            (F.max("diagonal") + F.first("total") + GRAM - 2 + GAP).alias("high"),
        )
    )
    share = F.col("found") / F.greatest("total", "length")
    return spans.select("id", "version", "label", "mark", share.alias("share"), "low", "high").where(F.col("share") >= least)


def scan_licenses(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    templates: list[tuple[str, str, str]] | None = None,
    least: float = 0.6,
) -> DataFrame:
    """Rows (doc_id, n_words, places, notices, score), one for every document.

    ``places`` lists where a phrase of PHRASES stands (word number and label),
    ``notices`` the labels of templates found. ``score`` is the largest share of
    a template found, and at least 0.5 where a phrase stands. Null texts have no
    words; repeated rows each get their own result. ``templates`` of fewer than
    four words are never found.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("version"), words(F.col(text)).alias("w"))
    found = find_notices(rows, templates or TEMPLATES, least).groupBy("id", "version").agg(
        F.collect_list(F.struct("label", "mark", "share", "low", "high")).alias("spans")
    )
    plain = rows.select(
        "id", "version", F.size("w").cast("long").alias("n_words"), phrase_places("w").alias("places"), version_places("w").alias("versions")
    )
    same = plain.id.eqNullSafe(found.id) & (plain.version == found.version)
    named = F.when(F.size("places") > 0, 0.5).otherwise(0.0)
    marked = "s.mark = '' or exists(versions, v -> v.name = s.mark and v.at between s.low and s.high)"
    joined = plain.join(found, same, "left").withColumn("spans", F.expr(f"filter(spans, s -> {marked})"))
    return joined.select(
        plain.id.alias("doc_id"),
        "n_words",
        "places",
        F.coalesce(F.array_distinct("spans.label"), F.array().cast("array<string>")).alias("notices"),
        F.greatest(F.coalesce(F.array_max("spans.share"), F.lit(0.0)), named).alias("score"),
    )
