"""Nearest vectors against all inner products, over several tiles, with ties and odd rows."""

import numpy as np
import pytest

from marquee.llm import search

SCHEMA = "vec_id long, embedding array<double>, score string"


def brute(rows, k):
    """All candidates of every query whose id is divisible by 10, best first."""
    whole = [(i, np.floor(1024 * np.array(v)).astype(object)) for i, v in rows]
    found = []
    for i, q in whole:
        if i % 10 == 0:
            scores = sorted((-int((q * x).sum()), j) for j, x in whole if j != i)
            found += [(i, rank + 1, j, -s) for rank, (s, j) in enumerate(scores[:k])]
    return sorted(found)


@pytest.mark.parametrize("size", [1.0, 1e5])
def test_matches_all_products(spark, monkeypatch, size):
    # Tiny tiles, so that lists are merged over several levels.
    monkeypatch.setattr(search, "SHARD_TILE", 3)
    monkeypatch.setattr(search, "QUERY_TILE", 4)
    monkeypatch.setattr(search, "FAN_IN", 3)
    rng = np.random.default_rng(2)
    # Few different values, so that scores tie often; the larger size needs more than 53 bits.
    rows = [(i, (rng.integers(-2, 3, 5) * size).tolist()) for i in range(120)]
    frame = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA).repartition(4)
    odd = spark.createDataFrame(
        [(1000, None, ""), (1010, [float("nan")] * 5, ""), (1020, [None] * 5, ""), (None, [9.0] * 5, "")], SCHEMA
    )
    got = search.nearest(frame.unionByName(odd), frame.unionByName(odd).where("vec_id % 10 = 0"), k=7)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(tuple(r) for r in got.collect()) == brute(rows, 7)


def test_few_rows_and_unequal_lengths(spark):
    rows = [(0, [1.0, 1.0]), (10, [2.0]), (3, [0.5, -1.0])]
    got = search.nearest(*[spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)] * 2, k=5).where("query_id % 10 = 0")
    padded = [(i, (v + [0.0])[:2]) for i, v in rows]
    assert sorted(tuple(r) for r in got.collect()) == brute(padded, 5)


@pytest.mark.parametrize("rows", [[], [(0, [1.0], "alone")]])
def test_without_candidates(spark, rows):
    frame = spark.createDataFrame(rows, SCHEMA)
    assert search.nearest(frame, frame).count() == 0
