"""Values at the edge of the rules: long alias chains, trailing newlines, empty ids, zone offsets, explorer bounds."""

import datetime as dt

from pyspark.sql import functions as F

from marquee import queries
from marquee.operators.approx import approx_distinct_events_by_genre
from marquee.operators.checks import well_formed
from marquee.operators.explore import explore_filter
from marquee.operators.flatten import DATE_PATTERN, TIME_PATTERN, TIMESTAMP_PATTERN
from marquee.operators.venues import venue_alias_groups


def test_long_alias_chain_is_one_group(spark):
    rows = [(f"v{i + k:04d}", f"hall {i}", "Town", "AA", "BB") for i in range(300) for k in (0, 1)]
    columns = "venue_tid string, venue_name string, venue_city_name string, venue_state_code string, venue_country_code string"
    table = spark.createDataFrame(rows, columns)
    got = venue_alias_groups(table, table.limit(0)).collect()
    assert len(got) == 301 and {(r.group_tid, r.group_size) for r in got} == {("v0000", 301)}


def test_trailing_newline_is_no_match(spark):
    row = spark.createDataFrame([("2026-01-02 03:04:05\n", "2026-01-02\n", "03:04:05\n", "AB\n")], "a string, b string, c string, d string")
    found = row.select(
        F.col("a").rlike(TIMESTAMP_PATTERN), F.col("b").rlike(DATE_PATTERN), F.col("c").rlike(TIME_PATTERN), well_formed("d")
    ).first()
    assert not any(found)


def test_empty_event_id_counts(spark):
    got = approx_distinct_events_by_genre(spark.createDataFrame([("g", ""), ("h", None)], "genre string, event_tid string"))
    assert {(r.genre, r.distinct_events) for r in got.collect()} == {("g", 1), ("h", 0)}


def test_explorer_filters(spark, tables_dir):
    days = [dt.date(2026, 6, n) for n in (1, 2, 3)]
    rows = [(f"e{i}", "VR", "MG", d) for i, d in enumerate([*days, None])]
    table = spark.createDataFrame(rows, "e string, venue_country_code string, venue_state_code string, event_start_local_date date")
    got = explore_filter(table, country="VR", state="MG", date_from=days[0], date_to=days[1]).collect()
    assert sorted(r.e for r in got) == ["e0", "e1"]
    one = queries.explore_listing_rows(spark, tables_dir, country="VR", state="MG").select("venue_country_code", "venue_state_code")
    assert [tuple(r) for r in one.distinct().collect()] == [("VR", "MG")]
