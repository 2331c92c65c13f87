"""Approximate summaries against exact answers, venue groups against union-find."""

from __future__ import annotations

import unicodedata
from collections import defaultdict

import duckdb
import pytest

from marquee import queries
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def d(request):
    return data_dir(request.param)


def test_approx_distinct_within_five_percent(spark, d):
    exact = dict(
        duckdb.sql(
            f"select genre, count(distinct event_tid) from '{d}/listing_snapshots.parquet' group by genre"
        ).fetchall()
    )
    rows = dict(duckdb.sql(f"select genre, count(*) from '{d}/listing_snapshots.parquet' group by genre").fetchall())
    got = {r.genre: (r.row_count, r.distinct_events) for r in queries.approx_distinct_events_by_genre(spark, d).collect()}
    assert set(got) == set(exact)
    for g, (n, est) in got.items():
        assert n == rows[g]
        if exact[g] == 0:
            assert est == 0
        else:
            assert abs(est - exact[g]) <= 0.05 * exact[g]


def test_approx_quantiles_rank_bounds(spark, d):
    leads = defaultdict(list)
    for seg, sale, start in duckdb.sql(
        f"""select segment, try_strptime(public_sale_start_date_time, '%Y-%m-%d %H:%M:%S'),
                   try_strptime(event_start_utc_date_time, '%Y-%m-%d %H:%M:%S')
            from '{d}/listing_snapshots.parquet'"""
    ).fetchall():
        if sale is not None and start is not None:
            leads[seg].append((start - sale).total_seconds() / 86400)
    got = queries.approx_sale_lead_quantiles(spark, d).collect()
    assert {r.segment for r in got} == set(leads)
    for r in got:
        vals = sorted(leads[r.segment])
        n = len(vals)
        assert r.row_count == n
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            ranks = [i + 1 for i, x in enumerate(vals) if abs(x - v) < 1e-9]
            assert ranks, (r.segment, q, v)
            assert any((q - 0.01) * n <= k <= (q + 0.01) * n + 1 for k in ranks)


def test_top_promoters_bounds(spark, d):
    counts = dict(
        duckdb.sql(
            f"""select promoter, count(*) from '{d}/listing_snapshots.parquet'
                where promoter is not null and promoter <> 'NOT SPECIFIED' group by promoter"""
        ).fetchall()
    )
    total = sum(counts.values())
    got = {r.promoter: r.approx_rows for r in queries.approx_top_promoters(spark, d).collect()}
    for p, c in counts.items():
        if c >= 0.011 * total:
            assert p in got
        if c < 0.009 * total:
            assert p not in got
    for p, c in got.items():
        assert abs(c - counts[p]) <= 0.001 * total


def _fold(name):
    return " ".join(unicodedata.normalize("NFC", name).strip().split()).casefold()


def test_venue_groups_match_union_find(spark, d):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    keys = defaultdict(set)
    for t in ["listings", "listing_snapshots"]:
        for tid, name, city, st, co in duckdb.sql(
            f"select venue_tid, venue_name, venue_city_name, venue_state_code, venue_country_code from '{d}/{t}.parquet'"
        ).fetchall():
            if tid is None:
                continue
            parent.setdefault(tid, tid)
            if name is not None:
                keys[(_fold(name), city, st, co)].add(tid)
    for ids in keys.values():
        ids = sorted(ids)
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for tid in parent:
        groups[find(tid)].append(tid)
    want = {tid: (min(m), len(m)) for m in groups.values() for tid in m}
    got = {r.venue_tid: (r.group_tid, r.group_size) for r in queries.venue_alias_groups(spark, d).collect()}
    assert got == want


def test_venue_groups_transitive(spark):
    from marquee.operators import venues
    from marquee.schema import LISTINGS_SCHEMA, SNAPSHOTS_SCHEMA

    def rows(schema, data):
        out = []
        for tid, name, city in data:
            r = {f.name: None for f in schema.fields}
            r.update(venue_tid=tid, venue_name=name, venue_city_name=city, venue_state_code="ON",
                     venue_country_code="CA", presale=False, number_of_attractions=0)
            out.append(r)
        return spark.createDataFrame(out, schema)

    # Made-up venues: B shares a spelling with A and another with C; E has no name.
    listings = rows(LISTINGS_SCHEMA, [("B", "Pier  Hall", "Toronto"), ("D", "Pier Hall", "Ottawa"),
                                      ("E", None, "Toronto")])
    snaps = rows(SNAPSHOTS_SCHEMA, [("A", " PIER HALL", "Toronto"), ("B", "Harbour Stage", "Toronto"),
                                    ("C", "harbour stage", "Toronto"), ("C", "Harbour Stage", "Toronto")])
    got = {r.venue_tid: (r.group_tid, r.group_size) for r in venues.venue_alias_groups(listings, snaps).collect()}
    assert got == {"A": ("A", 3), "B": ("A", 3), "C": ("A", 3), "D": ("D", 1), "E": ("E", 1)}


def test_stored_sketches_merge_to_the_direct_estimate(spark, d):
    from pyspark.sql import functions as F

    from marquee.operators import approx

    snaps = queries._snapshots(spark, d)
    sketches = approx.genre_event_sketches(snaps)
    merged = {
        r.genre: r.n
        for r in sketches.groupBy("genre")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("event_sketch")).alias("n"))
        .collect()
    }
    direct = {r.genre: r.distinct_events for r in approx.approx_distinct_events_by_genre(snaps).collect()}
    assert {g: (n or 0) for g, n in merged.items()} == direct
