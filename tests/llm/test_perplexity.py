"""Word counts against a plain count; the letter model is a distribution and beats single words on held-out text."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from marquee.llm.perplexity import END, fit, log_probability, score_texts, seat


def test_tables_lie_between_one_and_the_customers():
    rng = np.random.default_rng(1)
    count = np.array([1, 2, 50, 1000, 1])
    tables = seat(count, np.array([0, 0, 0, 1, 1]), np.full(5, 0.2), 600, rng)
    assert (tables >= 1).all() and (tables <= count).all() and tables[2] > 1


def test_probabilities_add_up_to_one():
    text = b"abracadabra abba " * 3
    keys = np.array([int.from_bytes(bytes(reversed(text[max(0, i - 5) : i + 1])).ljust(6, b"\0"), "little") for i in range(len(text))], np.uint64)
    levels = fit(*np.unique(keys, return_counts=True))
    for before in (b"abrac", b"zzzbr", b"\0" * 5):
        context = np.uint64(int.from_bytes(before, "big") << 8)
        assert abs((10 ** log_probability(levels, context + np.arange(256, dtype=np.uint64))).sum() - 1) < 0.02


def test_counts_and_held_out_score(spark):
    rng = random.Random(9)
    parts = ["ta", "ren", "lo", "mi", "É", "sch"]
    phrases = [" ".join("".join(rng.choice(parts) for _ in range(3)) for _ in range(4)) for _ in range(30)]
    make = lambda: " ".join(rng.choice(phrases) for _ in range(rng.randrange(1, 20)))
    rows = [(i, make()) for i in range(200)] + [(200, None), (201, ""), (202, "Ta\t ta"), (202, "Ta\t ta"), (None, "lo")]
    docs = spark.createDataFrame([(a, b, 1) for a, b in rows], "doc_id long, text string, n_tokens int")
    training = F.coalesce(F.col("doc_id") % 7 != 2, F.lit(True))
    lower = lambda t: "".join(c.lower() if c.isascii() else c for c in t or "").split()
    counts = Counter(w for i, t in rows if i is None or i % 7 != 2 for w in [*lower(t), None])
    n, v = sum(counts.values()), len(counts)
    for frequent in (1 << 18, 5):
        got = score_texts(docs, F.col("doc_id"), F.col("text"), training, frequent_words=frequent).collect()
        assert len(got) == len(rows)
        by_id = {r.key: r for r in got}
        for i, text in rows:
            w = [*lower(text), None]
            r = by_id[i]
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(w), sum(counts[x] > 0 for x in w), n)
            assert math.isclose(r.base_score, sum(math.log10((counts[x] + 1) / (n + v + 1)) for x in w), rel_tol=1e-9)
        held = [r for r in got if r.key is not None and r.key < 200 and r.key % 7 == 2]
        assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert END < 32


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    r = score_texts(docs, F.col("doc_id"), F.col("text"), F.lit(False)).first()
    assert (r.n_tokens, r.n_known, r.train_tokens, r.base_score) == (3, 0, 0, 0.0)
    assert score_texts(docs.where("false"), F.col("doc_id"), F.col("text"), F.lit(True)).count() == 0


def test_tables_grow_with_the_customers():
    rng = np.random.default_rng(2)
    dishes = np.zeros(20, int)
    few, some, many = (np.mean([seat(dishes + c, dishes, np.full(20, 0.045), 2, rng) for _ in range(20)]) for c in (3, 100, 10**6))
    assert few < some < many and many > 7


def test_strings_that_executors_do_not_hold_count_in_full(spark):
    rng = random.Random(4)
    rows = [(i, " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 7))) for _ in range(30))) for i in range(80)]
    docs = spark.createDataFrame([*rows, (80, ""), (81, None)], "doc_id long, text string")
    score = lambda **sizes: {r.key: r for r in score_texts(docs, F.col("doc_id"), F.col("text"), F.col("doc_id") % 5 > 0, **sizes).collect()}
    whole = score()
    for sizes in ({"model_size": 20}, {"model_size": 20, "frequent_words": 3}):
        some = score(**sizes)
        for i, r in whole.items():
            assert some[i].n_known == r.n_known
            assert math.isclose(some[i].score, r.score, rel_tol=1e-9) and math.isclose(some[i].base_score, r.base_score, rel_tol=1e-9)
