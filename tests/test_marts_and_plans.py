"""Mart scenarios on made-up listings, paging rules, setting independence and plan shapes."""

from __future__ import annotations

import datetime as dt
import json


from marquee import queries
from marquee.operators import flatten, marts, selection
from marquee.schema import LISTING_COLUMNS, LISTINGS_SCHEMA
from marquee.session import conf
from marquee.sources import feed
from tests.conftest import data_dir


def _rows(spark, specs):
    out = []
    for tid, seg, genre, city, state in specs:
        r = {c: None for c in LISTING_COLUMNS}
        r.update(event_tid=tid, segment=seg, genre=genre, venue_city_name=city, venue_state_name=state,
                 venue_country_name="Canada", presale=False, number_of_attractions=0)
        out.append(r)
    return spark.createDataFrame(out, LISTINGS_SCHEMA)


def test_mart_scenarios(spark):
    df = _rows(spark, [
        ("a", "Music", "Rock", "Toronto", "Ontario"), ("a", "Music", "Rock", "Toronto", "Ontario"),
        (None, "Music", "Rock", "Toronto", "Ontario"), (None, "Music", "Jazz", "Ottawa", "Ontario"),
        ("n", "Music", "NONE", "Ottawa", "Ontario"), ("o", "Music", "Other", "Ottawa", "Ontario"),
        ("u", "Music", None, "Ottawa", "Ontario"), ("s", "Other", "Rock", "Kingston", "Ontario"),
        ("j1", "Music", "Jazz", "Guelph", "Ontario"), ("j2", "Music", "Jazz", "Guelph", "Ontario"),
        ("r1", "Music", "Rock", "Guelph", "Ontario"), ("r2", "Music", "Rock", "Guelph", "Ontario"),
        ("x", "Music", "Rock", "London", "Ontario"), ("y", "Music", "Rock", "London", "England"),
        ("z", "Undefined", "Rock", "Barrie", "Ontario"),
    ])
    genre = {r.genre: r.events for r in marts.music_events_by_genre(df).collect()}
    assert genre["Rock"] == 6 and genre["Jazz"] == 2 and genre["NONE"] == 1 and genre["Other"] == 1
    assert genre[None] == 1
    city = {(r.venue_city_name, r.venue_state_name): (r.segment, r.genre, r.events, r.row_num)
            for r in marts.top_genre_by_city(df).collect()}
    assert city[("Toronto", "Ontario")] == ("Music", "Rock", 2, 1)
    assert city[("Ottawa", "Ontario")] == ("Music", "Jazz", 0, 1)
    assert city[("Kingston", "Ontario")] == ("Other", "Rock", 1, 1)
    assert city[("Guelph", "Ontario")] == ("Music", "Jazz", 2, 1)
    assert ("London", "Ontario") in city and ("London", "England") in city
    assert ("Barrie", "Ontario") not in city
    share = {r.genre: r.share for r in marts.music_genre_share(df).collect()}
    assert abs(sum(share.values()) - 1) < 1e-9


def _page(run, page, total_pages, n_events, country="CA", state="ON", status=200, fetched=0):
    body = json.dumps({"page": {"totalPages": total_pages, "totalElements": n_events * max(total_pages, 1)},
                       "_embedded": {"events": [{"id": f"e{run}-{page}-{i}"} for i in range(n_events)]}})
    t = dt.datetime(2026, 6, 1, 5, 0, fetched, tzinfo=dt.timezone.utc)
    return (run * 100 + page * 10 + fetched, run, country, state, dt.date(2026, 6, 1), t, page, fetched + 1, t,
            status, body)


def test_paging_caps_and_completeness(spark):
    from marquee.schema import FEED_PAGES_SCHEMA

    rows = [_page(1, 0, 0, 0)]
    rows += [_page(2, 0, 1, 2)]
    rows += [_page(3, p, 5, 1) for p in range(5)]
    rows += [_page(4, p, 9, 1) for p in range(7)]
    rows += [_page(5, 0, 3, 1), _page(5, 1, 3, 1, status=503), _page(5, 2, 3, 1)]
    # The same event on two pages stays twice; a later good attempt wins over an earlier one.
    rows += [_page(6, 0, 2, 1), _page(6, 1, 2, 1, fetched=0), _page(6, 1, 2, 2, fetched=5)]
    pages = spark.createDataFrame(rows, FEED_PAGES_SCHEMA)
    meta = {r.run_id: (r.pages_expected, r.pages_usable, r.events_received, r.complete)
            for r in feed.page_metadata(pages).collect()}
    assert meta == {1: (1, 1, 0, True), 2: (1, 1, 2, True), 3: (5, 5, 5, True), 4: (5, 5, 5, True),
                    5: (3, 2, 2, False), 6: (2, 2, 3, True)}
    regions = spark.createDataFrame([("CA", "ON", 9)], "country string, state string, refresh_hour int")
    plan = selection.request_plan(regions, pages.where("run_id = 4"))
    assert sorted(r.page_number for r in plan.collect()) == [0, 1, 2, 3, 4]


def test_results_do_not_depend_on_session_zone_or_partitions(spark):
    d = data_dir("sf0.01")
    names = ["typed_listings", "upcoming_in_regions", "vanished_events", "music_genre_trend", "run_audit"]

    def snapshot():
        out = {}
        for n in names:
            df = getattr(queries, n)(spark, d)
            cols = [c for c in df.columns if dict(df.dtypes)[c] != "timestamp"]
            out[n] = sorted(map(str, df.select(*cols).collect()))
        return out

    base = snapshot()
    with conf(spark, {"spark.sql.session.timeZone": "America/Toronto", "spark.sql.shuffle.partitions": "3"}):
        assert snapshot() == base


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flattening_stays_in_the_jvm(spark):
    d = data_dir("sf0.01")
    plan = _plan(queries.typed_listings(spark, d))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_region_filter_reaches_partition_pruning(spark, scratch):
    from marquee.operators import explore
    from marquee.plans import sinks

    path = f"{scratch}/listings"
    sinks.create_listings_table(spark, path, queries._listings(spark, data_dir("sf0.01")))
    with conf(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = _plan(explore.explore_events(sinks.read_listings_table(spark, path), country="VR", state="MG"))
    filters = plan.split("PartitionFilters: [")[1].split("PushedFilters")[0]
    assert "country_key" in filters and "= VR" in filters and "state_key" in filters and "= MG" in filters


def test_top_k_uses_window_group_limit(spark):
    d = data_dir("sf0.01")
    with conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert "WindowGroupLimit" in _plan(queries.next_events_per_region(spark, d))
        assert "WindowGroupLimit" in _plan(marts.top_genre_by_city(queries._listings(spark, d)))


def test_flatten_drops_nothing_but_rejects(spark):
    d = data_dir("odd")
    ev = feed.unnest_events(queries._feed(spark, d))
    keys = ["run_id", "page_number", "pos"]
    total = ev.count()
    assert flatten.flatten_events(ev, keys).count() + flatten.validate_events(ev, keys).count() == total


def test_uncapped_positions_match_capped_numbering(spark):
    d = data_dir("sf0.01")
    listings, regions = queries._listings(spark, d), queries._regions(spark, d)
    capped = selection.next_events_per_region(listings, regions, n=10**6)
    uncapped = selection.next_events_per_region(listings, regions, n=None)
    key = ["venue_country_code", "venue_state_code", "position_no", "event_start_utc_date_time"]
    assert sorted(map(tuple, capped.select(*key).collect()), key=str) == sorted(
        map(tuple, uncapped.select(*key).collect()), key=str
    )
    assert uncapped.count() == capped.count()


def test_request_plan_matches_reference_sql(spark):
    from tests.compare import assert_same, duck

    for scale in ["sf0.01", "odd"]:
        d = data_dir(scale)
        assert_same(queries.request_plan(spark, d), duck(d), selection.REQUEST_PLAN_SQL)


def test_city_trend_leaders(spark):
    from collections import defaultdict

    import duckdb

    from marquee.operators.history import MUSIC_GENRE_TREND_SQL

    d = data_dir("sf0.01")
    con = duckdb.connect()
    con.execute(f"create view listing_snapshots as select * from '{d}/listing_snapshots.parquet'")
    city_sql = MUSIC_GENRE_TREND_SQL.replace(
        "select cast(d as date) as snapshot_day, genre, count(event_tid) as events",
        "select cast(d as date) as snapshot_day, venue_city_name, venue_state_name, venue_country_name, "
        "segment, genre, count(event_tid) as events",
    ).replace(
        "where l.segment = 'Music' group by all",
        "where segment is not null and segment not in ('Undefined', 'Miscellaneous', 'NONE') and genre is not null "
        "and genre not in ('Undefined', 'Miscellaneous', 'NONE', 'Other') group by all",
    )
    best = defaultdict(int)
    groups = {}
    for day, city, st, co, seg, gen, n in con.sql(city_sql).fetchall():
        k = (day, city, st, co)
        best[k] = max(best[k], n)
        groups[k + (seg, gen)] = n
    got = queries.top_genre_by_city_trend(spark, d).collect()
    assert {(r.snapshot_day, r.venue_city_name, r.venue_state_name, r.venue_country_name) for r in got} == set(best)
    for r in got:
        k = (r.snapshot_day, r.venue_city_name, r.venue_state_name, r.venue_country_name)
        assert r.events == best[k] == groups[k + (r.segment, r.genre)]


def test_segment_model_beats_majority_class(spark):
    from marquee.operators import classify

    d = data_dir("sf0.01")
    r = classify.held_out_accuracy(queries._listings(spark, d), queries._snapshots(spark, d)).first()
    assert r.test_rows > 50
    assert r.accuracy > r.majority_rate
    suggestions = queries.segment_fill_model(spark, d)
    assert suggestions.where("suggested_segment is null or suggested_segment in ('Undefined', 'NONE')").count() == 0


def test_numbering_spreads_a_hot_group(spark):
    from marquee.operators.selection import number_in_order

    # Made-up rows: one key holds most rows, with ties in the order column.
    rows = [("hot", i // 3) for i in range(3000)] + [("cold", i) for i in range(7)] + [(None, 1), (None, 0)]
    df = spark.createDataFrame(rows, "k string, v int")
    with conf(spark, {"spark.sql.shuffle.partitions": "5"}):
        got = number_in_order(df, ["k"], ["v"], "pos").collect()
    by_key = {}
    for r in got:
        by_key.setdefault(r.k, []).append((r.pos, r.v))
    for k, vals in by_key.items():
        vals.sort()
        assert [p for p, _ in vals] == list(range(1, len(vals) + 1))
        assert [v for _, v in vals] == sorted(v for _, v in vals)


def test_feed_counts_hold_with_ansi_off(spark):
    d = data_dir("odd")
    base = sorted(map(tuple, queries.page_metadata(spark, d).collect()))
    flat = sorted(r.number_of_attractions for r in queries.flatten_events(spark, d).collect())
    with conf(spark, {"spark.sql.ansi.enabled": "false"}):
        assert sorted(map(tuple, queries.page_metadata(spark, d).collect())) == base
        assert sorted(r.number_of_attractions for r in queries.flatten_events(spark, d).collect()) == flat
    assert min(flat) >= 0
