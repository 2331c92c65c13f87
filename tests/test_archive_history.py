"""Archive history operators against reference SQL and hand-built snapshots."""

from __future__ import annotations

import pytest

from marquee import queries
from marquee.operators import history
from marquee.schema import SNAPSHOTS_SCHEMA
from tests.compare import assert_same, duck
from tests.conftest import data_dir

CASES = [
    (queries.event_first_last_seen, history.EVENT_FIRST_LAST_SEEN_SQL),
    (queries.snapshot_sizes, history.SNAPSHOT_SIZES_SQL),
    (queries.reschedules, history.RESCHEDULES_SQL),
    (queries.vanished_events, history.VANISHED_EVENTS_SQL),
    (queries.region_freshness, history.REGION_FRESHNESS_SQL),
    (queries.music_genre_trend, history.MUSIC_GENRE_TREND_SQL),
    (queries.load_archive, history.LOAD_ARCHIVE_SQL),
    (queries.backfill_listings_from_archive, history.BACKFILL_LISTINGS_SQL),
    (queries.replace_regions, history.REPLACE_REGIONS_SQL),
    (queries.delete_regions, history.DELETE_REGIONS_SQL),
    (queries.snapshot_diff, history.SNAPSHOT_DIFF_SQL),
    (queries.listing_change_history, history.LISTING_CHANGE_HISTORY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, query, sql, scale):
    d = data_dir(scale)
    assert_same(query(spark, d), duck(d), sql)


def _snap(spark, rows):
    """Archive rows built for the test: (country, state, ts, event_tid, name, local_date)."""
    full = []
    for c, s, ts, tid, name, day in rows:
        r = {f.name: None for f in SNAPSHOTS_SCHEMA.fields}
        r.update(country=c, state=s, snapshot_ts=ts, event_tid=tid, event_name=name,
                 event_start_local_date=day, event_start_utc_date_time=f"{day} 20:00:00",
                 public_sale_start_date_time="2026-01-01 10:00:00", presale=False, number_of_attractions=0)
        full.append(r)
    return spark.createDataFrame(full, SNAPSHOTS_SCHEMA)


def test_diff_and_history_small(spark):
    rows = [
        ("CA", "ON", 100, "a", "A", "2026-07-01"),
        ("CA", "ON", 100, "b", "B", "2026-07-02"),
        ("CA", "ON", 200, "a", "A", "2026-07-01"),
        ("CA", "ON", 200, "b", "B2", "2026-07-02"),
        ("CA", "ON", 200, "c", "C", "2026-07-03"),
        ("CA", "ON", 300, "a", "A", "2026-07-01"),
        ("CA", "ON", 300, "a", "A", "2026-07-01"),
        ("CA", "ON", 300, "c", "C", "2026-07-05"),
        ("CA", "ON", 400, "a", "A", "2026-07-01"),
        ("CA", "ON", 400, "a", "A bis", "2026-07-01"),
        ("CA", "ON", 500, "a", "A", "2026-07-01"),
        ("US", "TX", 100, "a", "A", "2026-07-01"),
        ("CA", "ON", 600, None, "Nameless", "2026-07-01"),
    ]
    snaps = _snap(spark, rows)
    diff = {r.snapshot_ts: (r.prev_snapshot_ts, r.added, r.removed, r.changed, r.kept)
            for r in history.snapshot_diff(snaps).where("country = 'CA'").collect()}
    assert diff == {
        200: (100, 1, 0, 1, 1),
        300: (200, 0, 1, 1, 1),
        400: (300, 0, 1, 1, 0),
        500: (400, 0, 0, 1, 0),
        600: (500, 0, 1, 0, 0),
    }
    hist = sorted(
        (r.event_tid, r.valid_from, r.valid_to, r.is_current, r.event_name)
        for r in history.listing_change_history(snaps).where("country = 'CA'").collect()
    )
    assert hist == [
        ("a", 100, 400, False, "A"),
        ("a", 500, 600, False, "A"),
        ("b", 100, 200, False, "B"),
        ("b", 200, 300, False, "B2"),
        ("c", 200, 300, False, "C"),
        ("c", 300, 400, False, "C"),
    ]
    moves = [(r.event_tid, r.from_date, r.to_date, r.seen_ts, r.days_moved)
             for r in history.reschedules(snaps).collect()]
    assert moves == [("c", "2026-07-03", "2026-07-05", 300, 2)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_merge_equals_full_build(spark, scale):
    from collections import Counter

    d = data_dir(scale)
    full = queries.listing_change_history(spark, d)
    merged = queries.listing_change_history_table(spark, d)
    cols = full.columns
    assert Counter(tuple(r[c] for c in cols) for r in merged.collect()) == Counter(
        tuple(r[c] for c in cols) for r in full.collect()
    )
