"""Whole-document JSON, requests to send again, the feed's schema profile and the change feed, against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from marquee import queries
from marquee.functions.variant import json_document
from marquee.plans import sinks
from marquee.schema import FEED_PAGES_SCHEMA, LISTING_COLUMNS
from marquee.sources import feed
from marquee.streaming import changes, landed, source
from tests import brute
from tests.conftest import data_dir


def test_a_body_is_one_document(spark):
    texts = {
        '{"a": 1} xyz': None, '{"a": 1}{"b": 2}': None, '{"a": 1}, {"b": 2}': None, '{"a": 1}] x': None, '{"a": 1': None, "": None,
        '{"a": 1, "a": {"b": null, "b": 2}}': {"a": {"b": 2}}, ' [1, "]"]\n': [1, "]"], "5": 5, '{"a": null}': {"a": None},
    }
    frame = spark.createDataFrame([(t,) for t in [*texts, None]], "body string").withColumn("doc", json_document(spark, "body"))
    # Also where the plan is copied, as in a self-join.
    twice = frame.join(frame.select("body", F.col("doc").alias("again")), "body", "left")
    for r in twice.select("body", F.to_json("doc").alias("doc"), F.to_json("again").alias("again")).collect():
        want = texts.get(r.body)
        assert (r.doc and json.loads(r.doc)) == want and r.again == r.doc


def brute_refetch(rows):
    run_map, usable = brute.runs(rows), brute.usable_pages(rows)
    found = set()
    for run in {r["run_id"] for r in rows}:
        if run in run_map and run_map[run]["complete"]:
            continue
        own = [r for r in rows if r["run_id"] == run]
        total = brute.get(usable[run, 0][1], ["page", "totalPages"]) if (run, 0) in usable else 1
        for page in range(max(1, min(5, total if isinstance(total, int) else 0))):
            tried = sorted((r["fetched_at"], r["fetch_id"], r["http_status"]) for r in own if r["page_number"] == page)
            if (run, page) in usable:
                if isinstance(brute.get(usable[run, page][1], ["_embedded", "events"]), list):
                    continue
                reason = "no_events"
            else:
                reason = "missing" if not tried else "unreadable" if tried[-1][2] == 200 else "failed"
            attempts = len({t[1] for t in tried})
            start = (own[0]["as_of"] + dt.timedelta(1)).strftime("%Y-%m-%dT00:00:00Z")
            found.add((run, page, own[0]["country"], own[0]["state"], start, reason, attempts, attempts < 4))
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_refetch_incomplete_runs(spark, scale):
    d = data_dir(scale)
    # Without a third of the answers, most runs are incomplete, each in its own way.
    pages = queries._feed(spark, d).where("fetch_id % 3 != 0")
    kept = [r for r in brute.feed_rows(d) if r["fetch_id"] % 3]
    for rows, table in ((brute.feed_rows(d), queries._feed(spark, d)), (kept, pages)):
        assert {tuple(r) for r in feed.refetch_incomplete_runs(table).collect()} == brute_refetch(rows)


def test_refetch_reasons(spark):
    ts = dt.datetime(2026, 6, 1, 5, tzinfo=dt.timezone.utc)

    def row(fetch_id, page, status, body, run_id=1):
        return (fetch_id, run_id, "CA", "ON", ts.date(), ts, page, 1, ts + dt.timedelta(minutes=fetch_id), status, body)

    # Made-up responses: a usable first page of four, one without events, one cut short, one that failed four times.
    first = '{"page": {"totalPages": 5, "totalElements": 900}, "_embedded": {"events": []}}'
    rows = [row(1, 0, 200, first), row(2, 1, 200, '{"page": {}}'), row(3, 2, 200, first + "}"), row(3, 2, 200, first + "}")]
    rows += [row(n, 3, 500, None) for n in range(4, 8)] + [row(8, 0, 200, None, run_id=2)]
    got = {(r.run_id, r.page_number): (r.reason, r.attempts, r.retry) for r in feed.refetch_incomplete_runs(spark.createDataFrame(rows, FEED_PAGES_SCHEMA)).collect()}
    assert got == {
        (1, 1): ("no_events", 1, True), (1, 2): ("unreadable", 1, True), (1, 3): ("failed", 4, False), (1, 4): ("missing", 0, True),
        (2, 0): ("unreadable", 1, True),
    }


def values_of(value, path="$"):
    names = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    yield path, names.get(type(value), "number")
    inner = value.items() if isinstance(value, dict) else (("[]", v) for v in value) if isinstance(value, list) else ()
    for key, part in inner:
        yield from values_of(part, path + key if isinstance(value, list) else f"{path}.{key}")


def test_feed_schema_profile(spark):
    d = data_dir("odd")
    want = {}
    run_map = brute.runs(brute.feed_rows(d))
    for run, _, _, event in brute.events(run_map):
        ts = run_map[run]["run_ts"].timestamp()
        for found in set(values_of(event)):
            n, first, last = want.get(found, (0, ts, ts))
            want[found] = n + 1, min(first, ts), max(last, ts)
    got = queries.feed_schema_profile(spark, d).select("path", "kind", "events", *[F.unix_micros(c) / 1e6 for c in ("first_run_ts", "last_run_ts")])
    assert {(r[0], r[1]): tuple(r)[2:] for r in got.collect()} == want


def brute_changes(d):
    run_map = brute.runs(brute.feed_rows(d))
    held, bad = {run: {} for run in run_map}, set()
    for run, _, _, event in brute.events(run_map):
        if brute.rules(event):
            bad.add(run)
            continue
        flat = brute.flat(event)
        if flat["event_tid"] is not None:
            rows, days = held[run].setdefault(flat["event_tid"], (set(), []))
            rows.add(tuple(flat[c] for c in LISTING_COLUMNS))
            days.append(flat["event_start_local_date"])
    found, last = set(), {}
    for run, info in sorted(run_map.items(), key=lambda x: (x[1]["run_ts"], x[0])):
        if not info["complete"] or run in bad:
            continue
        region = info["country"], info["state"]
        if region in last:
            old, new = held[last[region]], held[run]
            for tid in old.keys() | new.keys():
                kind = "added" if tid not in old else "removed" if tid not in new else "changed" if old[tid][0] != new[tid][0] else None
                if kind:
                    found.add((run, tid, last[region], *region, kind, *(min(x[tid][1]) if tid in x else None for x in (old, new))))
        last[region] = run
    return found


def shuffled_inbox(d, folder, parts, seed):
    """The landed pages in any order, as files that arrive one after the other."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    table = pq.read_table(f"{d}/feed_pages.parquet")
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    os.makedirs(folder)
    for i in range(parts):
        pq.write_table(table.take(pa.array(order[i::parts])), f"{folder}/part-{i}.parquet")
        yield i


def test_change_feed_in_any_order_with_restarts(spark, scratch):
    d = data_dir("odd")
    want = brute_changes(d)
    for _ in shuffled_inbox(d, f"{scratch}/inbox", 3, seed=3):
        stream = source.read_feed_stream(spark, f"{scratch}/inbox", max_files_per_trigger=1)
        changes.start_event_changes(spark, stream, f"{scratch}/changes").awaitTermination()
    got = [tuple(r) for r in changes.read_changes(spark, f"{scratch}/changes").collect()]
    assert set(got) == want and len(got) == len(want) > 100


def test_stream_follows_spoilt_and_corrected_runs(spark, scratch):
    from tests.test_refresh import _event, _landed, _listing, _table

    paths = landed.StreamPaths.under(f"{scratch}/stream")
    _table(spark, paths.listings, [_listing("old", "CA", "ON"), _listing("x", "US", "CA"), _listing("n", None, "ON")])
    regions = spark.createDataFrame([("CA", "ON", 9)], "country string, state string, refresh_hour int")

    def arrive(*rows):
        spark.createDataFrame(list(rows), FEED_PAGES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/inbox")
        stream = source.read_feed_stream(spark, f"{scratch}/inbox")
        landed.start_landed_processing(spark, stream, paths, f"{scratch}/checkpoint", regions).awaitTermination()
        return tids(spark, paths.listings)

    def tids(spark, path):
        rows = sinks.read_listings_table(spark, path).collect()
        return sorted(r.event_tid for r in rows)

    def again(row, fetch_id, events, hours=1):
        """A later answer for the same page of the same run."""
        other = list(_landed(row[1], 5, events))
        return tuple([fetch_id, *row[1:7], 2, row[8] + dt.timedelta(hours=hours), 200, other[10]])

    first, second = _landed(1, 5, [_event("a"), _event("s", "US", "CA")]), _landed(2, 6, [_event("b"), _event(None)])
    assert arrive(first) == ["a", "n", "s", "x"]
    # The newer run has a broken event (a null name is fine, a missing venue isn't), so the older one stays.
    broken = _event("c")
    del broken["_embedded"]
    assert arrive(again(second, 20, [broken])) == ["a", "n", "s", "x"]
    # Its page lands again, whole: the newer run is good now, and the older one's rows leave everywhere.
    assert arrive(again(second, 21, [_event("b")], 2)) == ["b", "n", "x"]
    # A still later answer spoils it, so the region falls back.
    assert arrive(again(second, 22, [broken], 3)) == ["a", "n", "s", "x"]
    # With the last good run spoilt too, the region has its old rows again.
    assert arrive(again(first, 12, [broken])) == ["n", "old", "x"]
    quarantined = {(r.run_id, tuple(r.rules)) for r in sinks.read_quarantine(spark, paths.quarantine).collect()}
    assert quarantined == {(1, ("V1",)), (2, ("V1",))}
