"""Landed-page rules, validation and flattening against the plain-Python versions."""

from __future__ import annotations

import copy
import json
import re
from collections import Counter

import pytest

from marquee import queries
from marquee.operators import flatten
from marquee.sources import feed, tables
from tests import brute
from tests.compare import norm
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    d = data_dir(request.param)
    rows = brute.feed_rows(d)
    return d, rows, brute.runs(rows)


def test_land_pages(spark, case):
    d, rows, run_map = case
    want = Counter()
    for run, info in run_map.items():
        for page, (row, doc) in info["pages"].items():
            evs = brute.get(doc, ["_embedded", "events"])
            want[(run, page, row["fetch_id"], len(evs) if isinstance(evs, list) else 0, info["complete"])] += 1
    got = Counter(
        (r.run_id, r.page_number, r.fetch_id, r.events, r.run_complete) for r in queries.land_pages(spark, d).collect()
    )
    assert got == want


def test_page_metadata(spark, case):
    d, rows, run_map = case
    got = {r.run_id: (r.pages_usable, r.events_received, r.complete) for r in queries.page_metadata(spark, d).collect()}
    want = {}
    for run, info in run_map.items():
        n = sum(len(brute.get(doc, ["_embedded", "events"])) for _, doc in info["pages"].values()
                if isinstance(brute.get(doc, ["_embedded", "events"]), list))
        want[run] = (len(info["pages"]), n, info["complete"])
    assert got == want


def test_validate_events(spark, case):
    d, rows, run_map = case
    want = Counter()
    for run, page, pos, e in brute.events(run_map):
        r = brute.rules(e)
        if r:
            tid = e.get("id") if isinstance(e, dict) and isinstance(e.get("id"), str) else None
            want[(run, page, pos, tid, tuple(r))] += 1
    got = Counter(
        (r.run_id, r.page_number, r.pos, r.event_tid, tuple(r.rules)) for r in queries.validate_events(spark, d).collect()
    )
    assert got == want


def test_flatten_events(spark, case):
    d, rows, run_map = case
    want = Counter()
    for run, page, pos, e in brute.events(run_map):
        if not brute.rules(e):
            f = brute.flat(e)
            want[(run, page, pos, *[norm(f[c]) for c in brute.LISTING_COLUMNS])] += 1
    got = Counter(
        (r.run_id, r.page_number, r.pos, *[norm(r[c]) for c in brute.LISTING_COLUMNS])
        for r in queries.flatten_events(spark, d).collect()
    )
    assert got == want


def test_unnest_round_trip(spark, case):
    d, rows, run_map = case
    want = {(run, page, pos): e for run, page, pos, e in brute.events(run_map)}
    got = {(r.run_id, r.page_number, r.pos): json.loads(r.event_json) for r in queries.unnest_events(spark, d).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == want[k] for k in want)


# Per-event default and rejection cases on a made-up event ------------------

BASE = {
    "id": "E1",
    "name": "Harbour Lights",
    "sales": {"public": {"startDateTime": "2024-01-05T15:00:00Z"}, "presales": [{"name": "Fans"}]},
    "dates": {
        "start": {"localDate": "2024-03-09", "localTime": "21:30:00", "dateTime": "2024-03-10T02:30:00Z"},
        "timezone": "America/Toronto",
    },
    "classifications": [
        {"segment": {"name": "Music"}, "genre": {"name": "Rock"}, "subGenre": {"name": "Indie"}},
        {"segment": {"name": "Ignored"}},
    ],
    "promoter": {"name": "North Shows"},
    "_embedded": {
        "venues": [
            {"id": "V1", "name": "Pier Hall", "timezone": "America/Toronto", "city": {"name": "Toronto"},
             "state": {"name": "Ontario", "stateCode": "ON"}, "country": {"name": "Canada", "countryCode": "CA"}},
            {"id": "Ignored"},
        ],
        "attractions": [{"name": "A"}, {"name": "B"}],
    },
}

REMOVE = object()
CASES = [
    ("sales.public.startDateTime", REMOVE, {"public_sale_start_date_time": "2024-03-09 00:00:00"}),
    ("sales.presales", REMOVE, {"presale": False}),
    ("sales.presales", [], {"presale": True}),
    ("sales.presales", None, {"presale": True}),
    ("dates.start.dateTime", REMOVE, {"event_start_utc_date_time": "2024-03-09 00:00:00"}),
    ("dates.start.localTime", REMOVE, {"event_start_local_time": "00:00:00"}),
    ("dates.timezone", REMOVE, {"event_timezone": "NONE"}),
    ("dates.timezone", None, {"event_timezone": None}),
    ("classifications", REMOVE, {"segment": "NONE", "genre": "NONE", "sub_genre": "NONE"}),
    ("classifications.0.genre", REMOVE, {"genre": "NONE"}),
    ("classifications.0.genre.name", None, {"genre": None}),
    ("promoter", REMOVE, {"promoter": "NOT SPECIFIED"}),
    ("promoter", {}, {"promoter": "NOT SPECIFIED"}),
    ("_embedded.attractions", REMOVE, {"number_of_attractions": 0}),
    ("id", None, {"event_tid": None}),
    ("id", REMOVE, ["V1"]),
    ("sales.public", REMOVE, ["V1"]),
    ("dates.start.localDate", REMOVE, ["V1"]),
    ("_embedded.venues", [], ["V1"]),
    ("_embedded.venues.0.state", REMOVE, ["V1"]),
    ("dates.start.localDate", None, ["V2"]),
    ("dates.start.dateTime", None, ["V2"]),
    ("promoter", None, ["V3"]),
    ("classifications.0.segment", "Music", ["V3"]),
    ("_embedded.attractions", None, ["V4"]),
    ("classifications", [], ["V5"]),
    ("classifications", None, ["V5"]),
]

BASE_FLAT = {
    "event_name": "Harbour Lights", "event_tid": "E1", "public_sale_start_date_time": "2024-01-05 15:00:00",
    "presale": True, "event_start_utc_date_time": "2024-03-10 02:30:00", "event_start_local_date": "2024-03-09",
    "event_start_local_time": "21:30:00", "event_timezone": "America/Toronto", "segment": "Music",
    "genre": "Rock", "sub_genre": "Indie", "promoter": "North Shows", "venue_name": "Pier Hall",
    "venue_tid": "V1", "venue_timezone": "America/Toronto", "venue_city_name": "Toronto",
    "venue_state_name": "Ontario", "venue_state_code": "ON", "venue_country_name": "Canada",
    "venue_country_code": "CA", "number_of_attractions": 2,
}


def _edit(path, value):
    e = copy.deepcopy(BASE)
    *parents, last = [int(p) if p.isdigit() else p for p in path.split(".")]
    cur = e
    for p in parents:
        cur = cur[p]
    if value is REMOVE:
        del cur[last]
    else:
        cur[last] = value
    return e


def test_per_event_cases(spark):
    from pyspark.sql import functions as F

    docs = [(0, json.dumps(BASE))] + [(i + 1, json.dumps(_edit(p, v))) for i, (p, v, _) in enumerate(CASES)]
    ev = spark.createDataFrame(docs, "pos int, body string").select("pos", F.parse_json("body").alias("event"))
    flat = {r.pos: r.asDict() for r in flatten.flatten_events(ev, ["pos"]).collect()}
    bad = {r.pos: r.rules for r in flatten.validate_events(ev, ["pos"]).collect()}
    assert {k: v for k, v in flat[0].items() if k != "pos"} == BASE_FLAT
    for i, (path, value, expected) in enumerate(CASES, start=1):
        if isinstance(expected, list):
            assert bad.get(i) == expected, (path, value)
            assert i not in flat
        else:
            assert i not in bad, (path, value, bad.get(i))
            want = dict(BASE_FLAT, **expected)
            assert {k: v for k, v in flat[i].items() if k != "pos"} == want, (path, value)


def test_typing_is_zone_free(spark):
    from pyspark.sql import functions as F

    from marquee.session import conf

    # 02:30 on 2024-03-10 does not exist in Toronto; a zone-aware parser would move it.
    df = spark.createDataFrame(
        [("2024-03-10 02:30:00", "2024-03-09", "21:30:00"), ("2024-02-30 10:00:00", "2024-03-09", "21:30:00"),
         ("2024-03-10 02:30:00", "2024-3-9", "21:30:00"), ("2024-03-10 02:30:00", "2024-03-09", "9:30")],
        "event_start_utc_date_time string, event_start_local_date string, event_start_local_time string",
    ).withColumn("public_sale_start_date_time", F.col("event_start_utc_date_time"))
    with conf(spark, {"spark.sql.session.timeZone": "America/Toronto"}):
        good, bad = flatten.type_listings(df)
        got = [str(r.event_start_utc_date_time) for r in good.collect()]
        assert got == ["2024-03-10 02:30:00"]
        assert sorted(tuple(r.type_errors) for r in bad.collect()) == [
            ("event_start_local_date",),
            ("event_start_local_time",),
            ("public_sale_start_date_time", "event_start_utc_date_time"),
        ]


def test_late_landings(spark, case):
    d, rows, run_map = case
    ok = {r["fetch_id"]: r for r in rows if r["http_status"] == 200}
    by_region = {}
    for r in ok.values():
        by_region.setdefault((r["country"], r["state"]), []).append(r)
    want = {}
    for r in ok.values():
        newer = {o["run_id"] for o in by_region[(r["country"], r["state"])]
                 if o["run_ts"] > r["run_ts"] and o["fetched_at"] < r["fetched_at"]}
        if newer:
            want[r["fetch_id"]] = (r["run_id"], r["page_number"], len(newer))
    got = {r.fetch_id: (r.run_id, r.page_number, r.newer_runs) for r in queries.late_landings(spark, d).collect()}
    assert got == want


def test_run_audit(spark, case):
    d, rows, run_map = case
    want = {}
    for r in rows:
        a = want.setdefault(r["run_id"], [0, 0, 0, set(), 0])
        a[0] += 1
        a[1] += r["http_status"] != 200
        a[2] += r["http_status"] == 200 and brute.parse(r["body"]) is None
        a[3].add(r["fetch_id"])
        a[4] += (r["fetched_at"] - r["run_ts"]).total_seconds() > 3600
    want = {k: (a[0], a[1], a[2], a[0] - len(a[3]), a[4],
                len(run_map[k]["pages"]) if k in run_map else 0, run_map[k]["complete"] if k in run_map else False)
            for k, a in want.items()}
    got = {r.run_id: (r.attempts, r.failed, r.unparsable, r.repeated, r.late, r.pages_usable, r.complete)
           for r in queries.run_audit(spark, d).collect()}
    assert got == want


def test_request_region_check(spark, case):
    import duckdb

    d, rows, run_map = case
    regions = duckdb.sql(f"select country, state from '{d}/regions.parquet'").fetchall()
    listing_rows = Counter(duckdb.sql(f"select venue_country_code, venue_state_code from '{d}/listings.parquet'").fetchall())
    pages = brute.usable_pages(rows)
    keys = set(regions) | {(r["country"], r["state"]) for r in rows}
    want = {}
    for k in keys:
        runs = {r["run_id"] for r in rows if (r["country"], r["state"]) == k}
        with_events = {run for run in runs if (run, 0) in pages
                       and isinstance(brute.get(pages[(run, 0)][1], ["page", "totalElements"]), int)
                       and brute.get(pages[(run, 0)][1], ["page", "totalElements"]) > 0}
        well = all(v and not any(ch.isspace() or ch.islower() for ch in v) for v in k)
        want[k] = (regions.count(k), well, len(runs), len(with_events), listing_rows[k])
    got = {(r.country, r.state): (r.requests, r.well_formed, r.runs, r.runs_with_events, r.listing_rows)
           for r in queries.request_region_check(spark, d).collect()}
    assert got == want


def test_archive_snapshot_holds_every_good_run(spark, case):
    d, rows, run_map = case
    bad = Counter(run for run, _, _, e in brute.events(run_map) if brute.rules(e))
    good = {run for run, info in run_map.items() if info["complete"] and not bad[run]}
    want = Counter()
    for run, _, _, e in brute.events(run_map):
        if run in good:
            info = run_map[run]
            f = brute.flat(e)
            want[(*[norm(f[c]) for c in brute.LISTING_COLUMNS], info["country"], info["state"],
                  float(int(info["run_ts"].timestamp())))] += 1
    got = Counter(
        (*[norm(r[c]) for c in brute.LISTING_COLUMNS], r.country, r.state, float(r.snapshot_ts))
        for r in queries.archive_snapshot(spark, d).collect()
    )
    assert got == want


def test_preview_strays_and_summary(spark, case):
    d, rows, run_map = case
    flat = {}
    for run, page, pos, e in brute.events(run_map):
        if run_map[run]["complete"] and not brute.rules(e):
            flat[(run, page, pos)] = brute.flat(e)
    strays = {k for k, f in flat.items()
              if (f["venue_country_code"], f["venue_state_code"]) != (run_map[k[0]]["country"], run_map[k[0]]["state"])}
    got = {(r.run_id, r.page_number, r.pos) for r in queries.stray_venue_report(spark, d).collect()}
    assert got == strays
    first = {}
    for k in sorted(flat):
        first.setdefault(k[0], []).append(k)
    want_preview = {k for ks in first.values() for k in ks[:10]}
    got_preview = {(r.run_id, r.page_number, r.pos) for r in queries.batch_preview(spark, d).collect()}
    assert got_preview == want_preview
    summary = Counter()
    for run, _, _, e in brute.events(run_map):
        for rule in brute.rules(e):
            summary[(run, rule)] += 1
    got_summary = {(r.run_id, r.rule): r.events for r in queries.validation_summary(spark, d).collect()}
    assert got_summary == dict(summary)


FEED_SQL_CASES = [
    ("land_pages", "LAND_PAGES_SQL"),
    ("page_metadata", "PAGE_METADATA_SQL"),
    ("run_audit", "RUN_AUDIT_SQL"),
    ("validate_events", "VALIDATE_EVENTS_SQL"),
    ("flatten_events", "FLATTEN_EVENTS_SQL"),
    ("typed_listings", "TYPED_LISTINGS_SQL"),
    ("stray_venue_report", "STRAY_VENUE_REPORT_SQL"),
    ("batch_preview", "BATCH_PREVIEW_SQL"),
    ("validation_summary", "VALIDATION_SUMMARY_SQL"),
    ("refresh_one_region", "REFRESH_ONE_REGION_SQL"),
    ("append_listings", "APPEND_LISTINGS_SQL"),
    ("archive_snapshot", "ARCHIVE_SNAPSHOT_SQL"),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,const", FEED_SQL_CASES, ids=[n for n, _ in FEED_SQL_CASES])
def test_feed_queries_match_reference_sql(spark, name, const, scale):
    from marquee.plans import refresh
    from marquee.sources import feed as feed_mod
    from tests.compare import assert_same, duck

    sql = next(getattr(m, const) for m in (feed_mod, flatten, refresh) if hasattr(m, const))
    d = data_dir(scale)
    assert_same(getattr(queries, name)(spark, d), duck(d), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reports_match_reference_sql(spark, scale):
    from marquee.sources import feed as feed_mod
    from tests.compare import assert_same, duck

    d = data_dir(scale)
    assert_same(queries.unparsable_responses(spark, d), duck(d), feed_mod.UNPARSABLE_RESPONSES_SQL)
    assert_same(queries.typing_rejects(spark, d), duck(d), flatten.TYPING_REJECTS_SQL)


def test_bodies_are_dealt_out_before_they_are_parsed_once(spark, tables_dir):
    landed = feed.landed_pages(tables.read_feed_pages(spark, f"{tables_dir}/feed_pages.parquet"))
    after, before = landed._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning(run_id")
    assert [len(re.findall("parse_?json", part, re.IGNORECASE)) for part in (after, before)] == [1, 0]
