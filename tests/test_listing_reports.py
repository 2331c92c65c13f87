"""Listings reports and marts against reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from marquee import queries
from marquee.operators import marts, reports


def _fold(s, collapse):
    import unicodedata

    s = unicodedata.normalize("NFC", s).strip()
    if collapse:
        s = " ".join(s.split())
    return s.casefold()


def test_exact_median_small_buckets(spark):
    import random
    import statistics

    from marquee.operators.reports import exact_median

    rng = random.Random(3)
    data = [("a", rng.randint(-50, 500)) for _ in range(101)] + [("b", rng.randint(0, 30)) for _ in range(64)]
    data += [("c", 7), ("d", 1), ("d", 9)]
    df = spark.createDataFrame(data, "k string, v bigint")
    got = {r.k: r.median for r in exact_median(df, "k", "v", bucket_width=10).collect()}
    want = {k: statistics.median([v for kk, v in data if kk == k]) for k in "abcd"}
    assert got == pytest.approx(want)
