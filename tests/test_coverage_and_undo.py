"""Coverage, punctuality, performers and the explorer's table against plain Python; undoing parts of a refresh."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from marquee import queries
from marquee.functions.text import fold
from marquee.operators import explore, marts
from marquee.plans import refresh, sinks, summaries, undo
from tests import brute
from tests.compare import assert_same, duck, rows_of_spark
from tests.conftest import data_dir
from tests.test_refresh import REGIONS_SCHEMA, _event, _ids, _landed, _listing, _pages, _table, _typed


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def d(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def landed(d):
    """(requested rows, runs, effective run of each region) by the plain rules."""
    regions = duckdb.sql(f"select distinct country, state, refresh_hour from '{d}/regions.parquet'").fetchall()
    runs = brute.runs(brute.feed_rows(d))
    return regions, runs, brute.effective_runs(runs, {r[:2] for r in regions})


def test_coverage_horizon(spark, d, landed):
    regions, runs, effective = landed
    starts, received = defaultdict(list), defaultdict(int)
    for run, _, _, e in brute.events(runs):
        received[run] += 1
        if run in effective.values() and (t := _typed(brute.flat(e))) and t["event_start_utc_date_time"]:
            starts[run].append(t["event_start_utc_date_time"])
    want = {}
    for region in {r[:2] for r in regions}:
        run = effective.get(region)
        if run is None:
            want[region] = (None,) * 5
            continue
        page = runs[run]["pages"][0][1]["page"]
        more = page["totalPages"] > 5
        want[region] = run, page["totalElements"], received[run], more, max(starts[run], default=None) if more else None
    got = queries.coverage_horizon(spark, d).collect()
    assert len(got) == len(want) and {(r.country, r.state): tuple(r)[2:] for r in got} == want


def test_region_refresh_sla(spark, d, landed):
    regions, runs, _ = landed
    broken = {run for run, _, _, e in brute.events(runs) if brute.rules(e)}
    first = {}
    for run, info in runs.items():
        if info["complete"] and run not in broken:
            at = max(row["fetched_at"] for row, _ in info["pages"].values()).timestamp()
            key = info["country"], info["state"], info["as_of"]
            first[key] = min(first.get(key, at), at)
    start, end = duckdb.sql(f"select min(as_of), max(as_of) from '{d}/feed_pages.parquet'").fetchall()[0]
    for grace in (60, 0):
        want = set()
        for country, state, hour in regions:
            for i in range((end - start).days + 1 if hour is not None else 0):
                day = start + dt.timedelta(i)
                due = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp() + hour * 3600 + grace * 60
                at = first.get((country, state, day))
                want.add((country, state, hour, day, due, at, at is not None and at <= due))
        exact = [F.unix_micros(c).alias(c) for c in ("due_at", "landed_at")]
        got = queries.region_refresh_sla(spark, d, grace).select("country", "state", "refresh_hour", "day", *exact, "on_time").collect()
        assert len(got) == len(want)
        assert {(*r[:4], r.due_at / 1e6, r.landed_at and r.landed_at / 1e6, r.on_time) for r in got} == want


def test_performer_dates(spark, d, landed):
    _, runs, effective = landed
    shows = defaultdict(set)
    for run, _, _, e in brute.events(runs):
        t = _typed(brute.flat(e)) if run in effective.values() else None
        acts = brute.get(e, ["_embedded", "attractions"])
        for act in acts if t and isinstance(acts, list) else []:
            name = act.get("name") if isinstance(act, dict) else None
            if isinstance(name, str) and fold(name, True):
                key = tuple(t[c] for c in ("event_start_local_date", "event_start_local_time", "venue_tid", "venue_city_name"))
                shows[fold(name, True), *key].add(t["event_tid"])
    dates = defaultdict(set)
    for performer, day, *_ in shows:
        dates[performer].add(day)
    want = {
        (*k, tuple(sorted(ids - {None})), 1 + sum(x < k[1] for x in dates[k[0]]), min((x for x in dates[k[0]] if x > k[1]), default=None))
        for k, ids in shows.items()
    }
    got = queries.performer_dates(spark, d).collect()
    assert len(got) == len(want) and {(*r[:5], tuple(r[5]), *r[6:]) for r in got} == want


def test_explorer_table_answers_every_filter(spark, d):
    table = queries.explorer_mart(spark, d)
    assert_same(table, duck(d), explore.EXPLORER_CELLS_SQL)
    place = {"country": "VR", "state": "MG"}
    days = {"date_from": dt.date(2026, 6, 10), "date_to": dt.date(2026, 7, 10)}
    for filters in ({}, place, days, place | days, {"state": "no such"}):
        columns = ["segment", "genre", "venue_city_name", "events"]
        assert rows_of_spark(explore.explore_cells(table, **filters), columns) == rows_of_spark(queries.explore_events(spark, d, **filters), columns)


def test_undo_equals_a_refresh_without_the_region(spark, scratch):
    """Made-up runs of three regions that list events in each other and in a region nobody asked for."""
    names = [("CA", "ON", 1), ("US", "NY", 1), ("US", "CA", 1)]
    earlier = [_landed(1, 5, [_event("a"), _event("s", "US", "NY"), _event("t", "TX", "QQ")])]
    later = earlier + [
        _landed(2, 6, [_event("n", "US", "NY"), _event("o"), _event("q", "TX", "QQ"), _event("u", "US", "CA")], "US", "NY"),
        _landed(3, 6, [], "US", "CA"),
    ]

    def refreshed(folder, regions):
        paths = refresh.RefreshPaths.under(os.path.join(scratch, folder))
        _table(spark, paths.listings, [_listing(*x) for x in [("old", "CA", "ON")] * 2 + [("o", "CA", "ON"), ("k", "US", "NY"), ("x", "US", "CA"), ("z", "TX", "QQ")]])
        for wanted, pages in ((names[:1], earlier), (regions, later)):
            refresh.refresh_regions(spark, spark.createDataFrame(wanted, REGIONS_SCHEMA), _pages(spark, pages), paths)
        return paths

    def whole(paths):
        listings = sinks.read_listings_table(spark, paths.listings)
        counts = {r.genre: r.events for r in summaries.read_mart(spark, paths.marts, marts.GENRE_MART).collect()}
        assert counts == {r.genre: r.events for r in marts.music_events_by_genre(listings).collect()}
        return _ids(spark, paths.listings)

    without_ny, only_empty = whole(refreshed("b", [names[0], names[2]])), whole(refreshed("c", names[2:]))
    paths = refreshed("a", names)
    everything = whole(paths)
    assert not undo.undo_region(spark, paths, "TX", "QQ") and whole(paths) == everything
    for _ in range(2):
        assert undo.undo_region(spark, paths, "US", "NY") and whole(paths) == without_ny
    undo.undo_region(spark, paths, "CA", "ON")
    assert whole(paths) == only_empty
    other = refreshed("d", names)
    for region in (names[0], names[1]):
        undo.undo_region(spark, other, *region[:2])
    assert whole(other) == only_empty
