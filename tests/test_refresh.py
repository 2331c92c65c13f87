"""The refresh (batch, restarted and streamed) against a plain-Python expectation, and sink scenarios."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import duckdb
import pytest

from marquee import queries
from marquee.operators import marts
from marquee.plans import archive, refresh, sinks, summaries
from marquee.schema import LISTING_COLUMNS, LISTINGS_SCHEMA
from marquee.sources import tables
from marquee.streaming import landed, source
from tests import brute
from tests.compare import norm
from tests.conftest import data_dir


def _typed(f: dict):
    out = dict(f)
    try:
        for c in ("public_sale_start_date_time", "event_start_utc_date_time"):
            if out[c] is not None:
                out[c] = dt.datetime.strptime(out[c], "%Y-%m-%d %H:%M:%S")
        if out["event_start_local_date"] is not None:
            out["event_start_local_date"] = dt.datetime.strptime(out["event_start_local_date"], "%Y-%m-%d").date()
    except ValueError:
        return None
    return out


def expected_listings(d: str) -> Counter:
    rows = brute.feed_rows(d)
    run_map = brute.runs(rows)
    requested = set(duckdb.sql(f"select distinct country, state from '{d}/regions.parquet'").fetchall())
    eff = brute.effective_runs(run_map, requested)
    chosen = set(eff.values())
    keep = duckdb.sql(f"select * from '{d}/listings.parquet'")
    cols = keep.columns
    out = Counter()
    for r in keep.fetchall():
        row = dict(zip(cols, r))
        if (row["venue_country_code"], row["venue_state_code"]) not in eff:
            out[tuple(norm(row[c]) for c in LISTING_COLUMNS)] += 1
    for run, _, _, e in brute.events(run_map):
        if run in chosen:
            t = _typed(brute.flat(e))
            if t is not None:
                out[tuple(norm(t[c]) for c in LISTING_COLUMNS)] += 1
    return out


def rows_of(df) -> Counter:
    return Counter(tuple(norm(r[c]) for c in LISTING_COLUMNS) for r in df.collect())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def d(request):
    return data_dir(request.param)


def test_refresh_regions(spark, d):
    assert rows_of(queries.refresh_regions(spark, d)) == expected_listings(d)


def test_refresh_restart_equals_one_run(spark, d):
    assert rows_of(queries.refresh_restart(spark, d)) == expected_listings(d)


def test_refresh_writes_one_snapshot_per_run_and_marts(spark, d, scratch):
    paths = refresh.RefreshPaths.under(scratch)
    sinks.create_listings_table(spark, paths.listings, queries._listings(spark, d))
    regions, pages = queries._regions(spark, d), queries._feed(spark, d)
    for step in ["archive", "listings", None]:
        try:
            refresh.refresh_regions(spark, regions, pages, paths, stop_after=step)
        except refresh.StopRequested:
            pass
    refresh.refresh_regions(spark, regions, pages, paths)
    arc = archive.read_archive(spark, paths.archive)
    from pyspark.sql import functions as F

    per_snapshot = arc.groupBy("country", "state").agg(F.count_distinct("snapshot_ts")).collect()
    assert all(r[2] == 1 for r in per_snapshot)
    listings = sinks.read_listings_table(spark, paths.listings)
    assert rows_of(listings) == expected_listings(d)
    genre = {r.genre: r.events for r in summaries.read_mart(spark, paths.marts, marts.GENRE_MART).collect()}
    assert genre == {r.genre: r.events for r in marts.music_events_by_genre(listings).collect()}


def test_stream_refresh_equals_batch(spark, d):
    assert rows_of(queries.stream_refresh_regions(spark, d)) == expected_listings(d)


def test_stream_out_of_order_with_restart(spark, d, scratch):
    """Landed rows arrive shuffled over many files; the stream is stopped and resumed midway."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    feed = pq.read_table(f"{d}/feed_pages.parquet")
    order = list(range(feed.num_rows))
    random.Random(7).shuffle(order)

    chunks = [order[i:i + max(1, len(order) // 6)] for i in range(0, len(order), max(1, len(order) // 6))]
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    root = os.path.join(scratch, "stream")
    paths = landed.StreamPaths.under(root)
    sinks.create_listings_table(spark, paths.listings, queries._listings(spark, d))
    regions = tables.read_regions(spark, tables.table_path(d, "regions"))
    half = len(chunks) // 2
    for part, idx in enumerate(chunks):
        pq.write_table(feed.take(pa.array(idx)), os.path.join(inbox, f"part-{part:03d}.parquet"))
        if part == half:
            stream = source.read_feed_stream(spark, inbox, max_files_per_trigger=1)
            landed.start_landed_processing(spark, stream, paths, f"{root}/checkpoint", regions).awaitTermination()
    stream = source.read_feed_stream(spark, inbox, max_files_per_trigger=1)
    landed.start_landed_processing(spark, stream, paths, f"{root}/checkpoint", regions).awaitTermination()
    assert rows_of(sinks.read_listings_table(spark, paths.listings)) == expected_listings(d)
    quarantined = Counter(
        (r.run_id, r.page_number, r.pos, r.event_tid, tuple(r.rules))
        for r in sinks.read_quarantine(spark, paths.quarantine).collect()
    )
    batch = Counter(
        (r.run_id, r.page_number, r.pos, r.event_tid, tuple(r.rules)) for r in queries.validate_events(spark, d).collect()
    )
    assert quarantined == batch


def test_stream_landing_monitor(spark, d):
    want = Counter()
    for r in brute.feed_rows(d):
        hour = r["fetched_at"].astimezone(dt.timezone.utc).replace(minute=0, second=0, microsecond=0, tzinfo=None)
        k = (hour, r["country"], r["state"])
        want[k + ("a",)] += 1
        want[k + ("f",)] += r["http_status"] != 200
        want[k + ("l",)] += (r["fetched_at"] - r["run_ts"]) > dt.timedelta(hours=1)
    got = Counter()
    for r in queries.stream_landing_monitor(spark, d).collect():
        k = (r.window_start.astimezone(dt.timezone.utc).replace(tzinfo=None) if r.window_start.tzinfo
             else r.window_start, r.country, r.state)
        got[k + ("a",)] += r.attempts
        got[k + ("f",)] += r.failed
        got[k + ("l",)] += r.late
    assert +got == +want


# Sink scenarios on made-up listings ---------------------------------------


def _listing(tid, country, state):
    r = {c: None for c in LISTING_COLUMNS}
    r.update(event_tid=tid, event_name=f"Show {tid}", venue_country_code=country, venue_state_code=state,
             presale=False, number_of_attractions=0)
    return r


def _table(spark, path, rows):
    sinks.create_listings_table(spark, path, spark.createDataFrame(rows, LISTINGS_SCHEMA))


def _ids(spark, path):
    return sorted((r.event_tid, r.venue_country_code, r.venue_state_code)
                  for r in sinks.read_listings_table(spark, path).collect())


def test_replace_keeps_other_regions_and_strays(spark, scratch):
    path = os.path.join(scratch, "listings")
    _table(spark, path, [_listing("a", "CA", "ON"), _listing("b", "CA", "ON"), _listing("x", "US", "CA"),
                         _listing("y", "CA", "AB"), _listing("n", "US", "NY"), _listing("z", "VR", "01")])
    batch = spark.createDataFrame([_listing("b", "CA", "ON"), _listing("c", "CA", "ON"), _listing("s", "US", "NY")],
                                  LISTINGS_SCHEMA)
    for attempt in range(2):
        refresh.replace_regions(spark, batch, [("CA", "ON"), ("TX", "QQ")], path, os.path.join(scratch, "pre"))
    assert _ids(spark, path) == [
        ("b", "CA", "ON"), ("c", "CA", "ON"), ("n", "US", "NY"), ("s", "US", "NY"), ("x", "US", "CA"),
        ("y", "CA", "AB"), ("z", "VR", "01"),
    ]


def test_clear_region_and_failed_load_keep_old_rows(spark, scratch):
    path = os.path.join(scratch, "listings")
    _table(spark, path, [_listing("a", "CA", "ON"), _listing("x", "US", "CA")])
    sinks.clear_regions(spark, path, [("CA", "ON")])
    assert _ids(spark, path) == [("x", "US", "CA")]
    from pyspark.sql import functions as F

    # A batch whose evaluation fails at write time leaves the table as it was.
    broken = spark.createDataFrame([_listing("q", "US", "CA")], LISTINGS_SCHEMA).withColumn(
        "event_name", F.raise_error(F.lit("load failed"))
    )
    with pytest.raises(Exception):
        sinks.write_parts(broken, F.lit(sinks.OWN), path)
    assert _ids(spark, path) == [("x", "US", "CA")]


def test_landing_monitor_restart_counts_once(spark, d, scratch):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from marquee.streaming import monitor

    feed = pq.read_table(f"{d}/feed_pages.parquet")
    order = list(range(feed.num_rows))
    random.Random(11).shuffle(order)
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    result, checkpoint = os.path.join(scratch, "result"), os.path.join(scratch, "checkpoint")
    parts = [order[: len(order) // 3], order[len(order) // 3: 2 * len(order) // 3], order[2 * len(order) // 3:]]
    for i, idx in enumerate(parts):
        pq.write_table(feed.take(pa.array(idx)), os.path.join(inbox, f"part-{i}.parquet"))
        stream = source.read_feed_stream(spark, inbox, max_files_per_trigger=1)
        monitor.start_landing_monitor(stream, result, checkpoint).awaitTermination()
    got = {(r.window_start, r.country, r.state): (r.attempts, r.failed, r.late)
           for r in monitor.read_landing_monitor(spark, result).collect()}
    full = {(r.window_start, r.country, r.state): (r.attempts, r.failed, r.late)
            for r in queries.stream_landing_monitor(spark, d).collect()}
    assert got == full
    assert sum(a for a, _, _ in got.values()) == feed.num_rows


def _event(tid, country="CA", state="ON"):
    """A made-up minimal valid event."""
    return {
        "id": tid, "name": f"Show {tid}", "sales": {"public": {"startDateTime": "2026-06-01T10:00:00Z"}},
        "dates": {"start": {"localDate": "2026-07-01", "localTime": "20:00:00", "dateTime": "2026-07-02T00:00:00Z"}},
        "classifications": [{"segment": {"name": "Music"}, "genre": {"name": "Rock"}}],
        "_embedded": {"venues": [{"id": f"V-{tid}", "name": "Hall", "timezone": "Etc/GMT+4", "city": {"name": "Town"},
                                  "state": {"name": "Province", "stateCode": state},
                                  "country": {"name": "Land", "countryCode": country}}]},
    }


def _landed(run_id, hour, events, country="CA", state="ON", total=None):
    import json as js

    ts = dt.datetime(2026, 6, 1, hour, tzinfo=dt.timezone.utc)
    n = len(events) if total is None else total
    body = {"page": {"totalPages": 1 if n else 0, "totalElements": n}}
    if events:
        body["_embedded"] = {"events": events}
    return (run_id * 10, run_id, country, state, dt.date(2026, 6, 1), ts, 0, 1, ts, 200, js.dumps(body))


def test_refresh_twice_and_empty_region(spark, scratch):
    from marquee.schema import FEED_PAGES_SCHEMA

    paths = refresh.RefreshPaths.under(scratch)
    _table(spark, paths.listings, [_listing("old", "CA", "ON"), _listing("x", "US", "CA"), _listing("n", "US", "NY")])
    regions = spark.createDataFrame([("CA", "ON", 9), ("US", "NY", 9)], "country string, state string, refresh_hour int")
    first = [_landed(1, 5, [_event("a"), _event("b")])]
    refresh.refresh_regions(spark, regions, spark.createDataFrame(first, FEED_PAGES_SCHEMA), paths)
    assert _ids(spark, paths.listings) == [("a", "CA", "ON"), ("b", "CA", "ON"), ("n", "US", "NY"), ("x", "US", "CA")]
    # A later run of CA/ON, and a US/NY run that reports no events at all.
    second = first + [_landed(2, 6, [_event("b"), _event("c"), _event("s", "US", "CA")]), _landed(3, 6, [], "US", "NY")]
    refresh.refresh_regions(spark, regions, spark.createDataFrame(second, FEED_PAGES_SCHEMA), paths)
    assert _ids(spark, paths.listings) == [("b", "CA", "ON"), ("c", "CA", "ON"), ("s", "US", "CA"), ("x", "US", "CA")]
    snaps = sorted({(r.country, r.state, r.snapshot_ts) for r in archive.read_archive(spark, paths.archive).collect()})
    # An empty run has no rows, so it leaves no snapshot behind.
    assert [s[:2] for s in snaps] == [("CA", "ON"), ("CA", "ON")]
    # Running the same refresh again changes nothing.
    refresh.refresh_regions(spark, regions, spark.createDataFrame(second, FEED_PAGES_SCHEMA), paths)
    assert _ids(spark, paths.listings) == [("b", "CA", "ON"), ("c", "CA", "ON"), ("s", "US", "CA"), ("x", "US", "CA")]
    assert archive.read_archive(spark, paths.archive).select("snapshot_ts").distinct().count() == 2


def test_strict_refresh_fails_before_writing_and_since_skips_old_runs(spark, scratch):
    from marquee.schema import FEED_PAGES_SCHEMA

    paths = refresh.RefreshPaths.under(scratch)
    _table(spark, paths.listings, [_listing("old", "CA", "ON")])
    pages = spark.createDataFrame([_landed(1, 5, [_event("a")])], FEED_PAGES_SCHEMA)
    bad = spark.createDataFrame([("CA", "ON", 9), ("CA", "on", 9)], "country string, state string, refresh_hour int")
    with pytest.raises(ValueError):
        refresh.refresh_regions(spark, bad, pages, paths, strict=True)
    assert _ids(spark, paths.listings) == [("old", "CA", "ON")]
    assert not sinks.exists(spark, paths.archive)
    good = spark.createDataFrame([("CA", "ON", 9)], "country string, state string, refresh_hour int")
    refresh.refresh_regions(spark, good, pages, paths, since=dt.date(2026, 6, 2))
    assert _ids(spark, paths.listings) == [("old", "CA", "ON")]
    summary = refresh.refresh_regions(spark, bad, pages, paths)
    assert summary["malformed_requests"] == [("CA", "on")]
    assert _ids(spark, paths.listings) == [("a", "CA", "ON")]


REGIONS_SCHEMA = "country string, state string, refresh_hour int"


def _pages(spark, rows):
    from marquee.schema import FEED_PAGES_SCHEMA

    return spark.createDataFrame(rows, FEED_PAGES_SCHEMA)


def test_refresh_refills_a_deleted_region_and_takes_a_later_attempt(spark, scratch):
    paths = refresh.RefreshPaths.under(scratch)
    _table(spark, paths.listings, [_listing("old", "CA", "ON"), _listing("x", "US", "CA")])
    regions = spark.createDataFrame([("CA", "ON", 9)], REGIONS_SCHEMA)
    first = _landed(1, 5, [_event("a"), _event("s", "US", "CA")])
    loaded = [("a", "CA", "ON"), ("s", "US", "CA"), ("x", "US", "CA")]
    refresh.refresh_regions(spark, regions, _pages(spark, [first]), paths)
    assert _ids(spark, paths.listings) == loaded
    sinks.clear_regions(spark, paths.listings, [("CA", "ON")])
    refresh.refresh_regions(spark, regions, _pages(spark, [first]), paths)
    assert _ids(spark, paths.listings) == loaded
    # The same page of the same run, landed again later with other events.
    later = list(_landed(1, 5, [_event("b")]))
    later[0], later[7], later[8] = 11, 2, later[8] + dt.timedelta(hours=1)
    refresh.refresh_regions(spark, regions, _pages(spark, [first, tuple(later)]), paths)
    assert ("b", "CA", "ON") in _ids(spark, paths.listings) and ("a", "CA", "ON") not in _ids(spark, paths.listings)
    assert [r.event_tid for r in archive.read_archive(spark, paths.archive).collect()] == ["b"]


def test_restart_takes_up_the_assessment_of_the_same_pages(spark, scratch):
    paths = refresh.RefreshPaths.under(scratch)
    _table(spark, paths.listings, [_listing("old", "CA", "ON")])
    ontario = spark.createDataFrame([("CA", "ON", 9)], REGIONS_SCHEMA)
    rows = [_landed(1, 5, [_event("a")]), _landed(2, 6, [_event("b")])]

    def assessments():
        return sorted(r[0] for r in sinks.read_assessments(spark, paths.quarantine).select("assessment").distinct().collect())

    for step in ("quarantine", "listings"):
        with pytest.raises(refresh.StopRequested):
            refresh.refresh_regions(spark, ontario, _pages(spark, rows), paths, stop_after=step)
    refresh.refresh_regions(spark, ontario, _pages(spark, rows[::-1]), paths)
    assert assessments() == [1] and _ids(spark, paths.listings) == [("b", "CA", "ON")]
    # The same response with another body is assessed anew.
    rows[1] = _landed(2, 6, [_event("c")])
    refresh.refresh_regions(spark, ontario, _pages(spark, rows), paths)
    assert assessments() == [1, 2] and _ids(spark, paths.listings) == [("c", "CA", "ON")]


def test_late_restart_keeps_a_neighbours_newer_rows(spark, scratch):
    paths = refresh.RefreshPaths.under(scratch)
    _table(spark, paths.listings, [_listing("old", "US", "CA")])
    ontario = spark.createDataFrame([("CA", "ON", 9)], REGIONS_SCHEMA)
    california = spark.createDataFrame([("US", "CA", 9)], REGIONS_SCHEMA)
    stray = _pages(spark, [_landed(1, 5, [_event("a"), _event("s", "US", "CA")])])
    with pytest.raises(refresh.StopRequested):
        refresh.refresh_regions(spark, ontario, stray, paths, stop_after="listings")
    refresh.refresh_regions(spark, california, _pages(spark, [_landed(2, 6, [_event("new", "US", "CA")], "US", "CA")]), paths)
    assert _ids(spark, paths.listings) == [("a", "CA", "ON"), ("new", "US", "CA")]
    refresh.refresh_regions(spark, ontario, stray, paths)
    assert _ids(spark, paths.listings) == [("a", "CA", "ON"), ("new", "US", "CA"), ("s", "US", "CA")]


def test_codes_are_kept_exactly(spark, scratch):
    path = os.path.join(scratch, "listings")
    codes = [("", "ON"), (None, "ON"), ("CA", ""), ("CA", None), ("CA", "01"), ("CA", "a/b=c%{d}"), ("null", "null"), ("CA", " ")]
    _table(spark, path, [_listing(str(i), *c) for i, c in enumerate(codes)])
    held = {r.event_tid: (r.venue_country_code, r.venue_state_code) for r in sinks.read_listings_table(spark, path).collect()}
    assert held == {str(i): c for i, c in enumerate(codes)}
    gone = [("", "ON"), ("CA", ""), ("CA", "a/b=c%{d}"), ("CA", "missing")]
    sinks.clear_regions(spark, path, gone)
    left = {(r.venue_country_code, r.venue_state_code) for r in sinks.read_listings_table(spark, path).collect()}
    assert left == set(codes) - set(gone)


def test_two_runs_of_one_second_give_two_snapshots(spark, scratch):
    from pyspark.sql import functions as F

    pages = _pages(spark, [_landed(1, 5, [_event("a")]), _landed(2, 5, [_event("b")])])
    for _ in range(2):
        archive.write_snapshots(refresh.flat_batch(pages, refresh.assess_runs(pages)), f"{scratch}/archive", "run_id")
    assert sorted(r.event_tid for r in archive.read_archive(spark, f"{scratch}/archive").collect()) == ["a", "b"]
    assert archive.read_archive(spark, f"{scratch}/archive").where(F.col("country") == "CA").count() == 2


def test_updated_marts_equal_rebuilt_ones(spark, d):
    updated = queries.update_marts_after_refresh(spark, d)
    rebuilt = marts.top_genre_by_city(queries.refresh_regions(spark, d))
    assert Counter(map(tuple, updated.collect())) == Counter(map(tuple, rebuilt.select(*updated.columns).collect()))


def test_marts_follow_changes_once_and_survive_failures(spark, scratch):
    from pyspark.sql import functions as F

    def show(tid, genre, city="Town"):
        return _listing(tid, "CA", "ON") | {"segment": "Music", "genre": genre, "venue_city_name": city}

    def table(*rows):
        return spark.createDataFrame(list(rows), LISTINGS_SCHEMA)

    def published():
        city = {r.venue_city_name: (r.genre, r.events) for r in summaries.read_mart(spark, scratch, marts.CITY_MART).collect()}
        return {r.genre: r.events for r in summaries.read_mart(spark, scratch, marts.GENRE_MART).collect()}, city

    summaries.rebuild(spark, scratch, "one", table(show("a", "Rock"), show("b", "Rock"), show("c", "Pop"), show("e", "Folk", "Port")))
    removed, added = table(show("a", "Rock"), show("b", "Rock"), show("e", "Folk", "Port")), table(show(None, "Jazz"), show("f", "Pop"))
    after = {"Pop": 2, "Jazz": 0}, {"Town": ("Pop", 2)}
    for _ in range(2):
        assert summaries.update(spark, scratch, "two", "one", removed, added)
        assert published() == after
    # A change that does not start from the published state is refused.
    assert not summaries.update(spark, scratch, "four", "three", removed, added)
    with pytest.raises(Exception):
        summaries.rebuild(spark, scratch, "broken", added.withColumn("genre", F.raise_error(F.lit("load failed"))))
    assert published() == after


def test_dry_run_predicts_the_refresh(spark, d, scratch):
    paths = refresh.RefreshPaths.under(scratch)
    sinks.create_listings_table(spark, paths.listings, queries._listings(spark, d))
    before = sinks.read_listings_table(spark, paths.listings).collect()
    refresh.refresh_regions(spark, queries._regions(spark, d), queries._feed(spark, d), paths)
    after = sinks.read_listings_table(spark, paths.listings).collect()

    def by_region(rows):
        found = {}
        for r in rows:
            region = found.setdefault((r.venue_country_code, r.venue_state_code), [0, {}])
            region[0] += 1
            if r.event_tid is not None:
                region[1].setdefault(r.event_tid, set()).add(tuple(r))
        return found

    old, new, want = by_region(before), by_region(after), set()
    for region in old.keys() | new.keys():
        (n, a), (m, b) = old.get(region, (0, {})), new.get(region, (0, {}))
        kept = sum(a[i] == b[i] for i in a.keys() & b.keys())
        want.add((*region, n, m, len(b.keys() - a.keys()), len(a.keys() - b.keys()), len(a.keys() & b.keys()) - kept, kept, n > 0 == m))
    assert {tuple(r) for r in queries.refresh_dry_run(spark, d).collect()} == want
    effective, batch = queries._effective_batch(spark, d)
    listings = sinks.read_listings_table(spark, paths.listings)
    again = refresh.refresh_effect(listings, refresh.refreshed_listings(listings, batch, effective))
    assert again.where("ids_added + ids_removed + ids_changed > 0").count() == 0
