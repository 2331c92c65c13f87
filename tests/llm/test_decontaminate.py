"""Benchmark search against a plain scan of every position."""

import random
import re

from pyspark.sql import functions as F

from marquee.llm.decontaminate import find_benchmark_text

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain(docs, items, window):
    out = []
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for item, item_text in items:
            v = words(item_text)
            n = min(window, len(v))
            for i in range(len(v) - n + 1) if n else ():
                for at in range(len(w) - n + 1):
                    if w[at : at + n] == v[i : i + n]:
                        hit.update(range(at, at + n))
                        found.add(item)
        out.append((doc_id, len(w), sorted(hit), sorted(str(x) for x in found if x is not None)))
    return sorted(out, key=repr)


def test_matches_plain_scan(spark):
    rng = random.Random(3)
    make = lambda n: " ".join(rng.choice(["Aa", "b", "é", "dd", "longerword"]) for _ in range(n))
    items = [(k, make(n)) for k, n in enumerate([12, 30, 5, 1, 3, 10, 10])] + [(7, None), (8, "?!"), (None, make(11))]
    docs = [(i, make(rng.randrange(80))) for i in range(60)] + [(60, None), (61, ""), (62, make(5000)), (62, make(40))]
    docs += [(63, "x " + items[1][1].replace(" ", ".\n") + " y"), (None, items[0][1])]
    d = spark.createDataFrame(docs, "doc_id long, text string").withColumn("key", F.lit("clash"))
    b = spark.createDataFrame(items, "item_id long, text string")
    for size in (1 << 24, 100):
        got = find_benchmark_text(d, F.col("doc_id"), F.col("text"), b, window=8, table_bytes=size).collect()
        assert sorted(((r[0], r.n_words, sorted(r.hits), r["items"]) for r in got), key=repr) == plain(docs, items, 8)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    b = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_text(docs, F.col("doc_id"), F.col("text"), b).count() == 0
    one = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert find_benchmark_text(one, F.col("doc_id"), F.col("text"), b).first().hits == []
