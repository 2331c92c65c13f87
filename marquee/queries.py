"""Named queries: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` holds the project's tables as ``<name>.parquet``: ``regions``
(the request list), ``feed_pages`` (landed feed responses),
``listing_snapshots`` (the archive) and ``listings`` (the warehouse table).
Queries that write (archive, listings, marts, quarantine) do so under a new
folder in the session's shared work root and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee.operators import (
    approx,
    checks,
    classify,
    explore,
    flatten,
    history,
    marts,
    performers,
    reports,
    selection,
    venues,
)
from marquee.plans import archive, coverage, history_table, refresh, sinks, sketches, summaries, undo
from marquee.session import cut_lineage, fresh_dir
from marquee.sources import feed, tables
from marquee.streaming import changes, landed, monitor, source

EVENT_KEYS = ["run_id", "page_number", "pos"]


def _listings(spark: SparkSession, d: str) -> DataFrame:
    return tables.read_listings(spark, tables.table_path(d, "listings"))


def _snapshots(spark: SparkSession, d: str) -> DataFrame:
    return tables.read_snapshots(spark, tables.table_path(d, "listing_snapshots"))


def _regions(spark: SparkSession, d: str) -> DataFrame:
    return tables.read_regions(spark, tables.table_path(d, "regions"))


def _feed(spark: SparkSession, d: str) -> DataFrame:
    return tables.read_feed_pages(spark, tables.table_path(d, "feed_pages"))


# Landed pages -------------------------------------------------------------


def land_pages(spark: SparkSession, d: str) -> DataFrame:
    """Usable response of every page within its run's cap, with the page's totals, attempts and run completeness."""
    return feed.land_pages(_feed(spark, d))


def unnest_events(spark: SparkSession, d: str) -> DataFrame:
    """One row per raw event of every usable page, with its run, page, position and the event as JSON text."""
    return feed.unnest_events_json(_feed(spark, d))


def page_metadata(spark: SparkSession, d: str) -> DataFrame:
    """Per run: what page 0 announced (pages, elements) against what was received within the cap."""
    return feed.page_metadata(_feed(spark, d))


def run_audit(spark: SparkSession, d: str) -> DataFrame:
    """Per run: attempts, failures, unparsable bodies, repeated landings, late rows, usable pages, completeness."""
    return feed.run_audit(_feed(spark, d))


def late_landings(spark: SparkSession, d: str) -> DataFrame:
    """Responses that landed after a newer run of the same region had already landed."""
    return feed.late_landings(_feed(spark, d))


def request_plan(spark: SparkSession, d: str) -> DataFrame:
    """Page requests of the refresh on 2026-06-01: one row per requested region and page."""
    return selection.request_plan(_regions(spark, d), _feed(spark, d))


def _events(spark: SparkSession, d: str) -> DataFrame:
    return feed.unnest_events(_feed(spark, d))


def validate_events(spark: SparkSession, d: str) -> DataFrame:
    """Raw events the flattening cannot read, with the rules (V1-V5) each breaks, written to a quarantine and read back."""
    path = f"{fresh_dir(spark, 'validate_events')}/quarantine"
    sinks.write_assessment(refresh.assess_runs(_feed(spark, d)), path, 1)
    return sinks.read_quarantine(spark, path).select(*EVENT_KEYS, "event_tid", "rules")


def flatten_events(spark: SparkSession, d: str) -> DataFrame:
    """Valid raw events flattened into the 21 listing columns with the feed defaults; dates as text."""
    return flatten.flatten_events(_events(spark, d), EVENT_KEYS)


def typed_listings(spark: SparkSession, d: str) -> DataFrame:
    """Flattened events typed for the warehouse; rows whose dates or time do not parse are left out."""
    good, _ = flatten.type_listings(flatten_events(spark, d))
    return good


def typing_rejects(spark: SparkSession, d: str) -> DataFrame:
    """Flattened events left out of the typed batch because a date, timestamp or local time does not parse."""
    _, rejected = flatten.type_listings(flatten_events(spark, d))
    return rejected.select(
        *EVENT_KEYS,
        "event_tid",
        "public_sale_start_date_time",
        "event_start_utc_date_time",
        "event_start_local_date",
        "event_start_local_time",
        "type_errors",
    )


def unparsable_responses(spark: SparkSession, d: str) -> DataFrame:
    """Landed HTTP 200 responses whose body is missing or is not valid JSON."""
    return feed.unparsable_responses(_feed(spark, d))


def stray_venue_report(spark: SparkSession, d: str) -> DataFrame:
    """Events of complete runs whose first venue lies outside the region they were requested for."""
    ev = _events(spark, d).where("run_complete")
    flat = flatten.flatten_events(ev, [*EVENT_KEYS, "country", "state"])
    same = F.col("venue_country_code").eqNullSafe(F.col("country")) & F.col("venue_state_code").eqNullSafe(
        F.col("state")
    )
    return flat.where(~same).select(
        *EVENT_KEYS, "country", "state", "event_tid", "venue_country_code", "venue_state_code"
    )


def batch_preview(spark: SparkSession, d: str, n: int = 10) -> DataFrame:
    """First ten events of each complete run in fetch order, for a quick look."""
    ev = _events(spark, d).where("run_complete")
    flat = flatten.flatten_events(ev, [*EVENT_KEYS, "country", "state"])
    w = Window.partitionBy("run_id").orderBy("page_number", "pos")
    return (
        flat.withColumn("rn", F.row_number().over(w))
        .where(F.col("rn") <= n)
        .select("run_id", "country", "state", "page_number", "pos", "event_name", "event_tid",
                "event_start_utc_date_time")
    )


def validation_summary(spark: SparkSession, d: str) -> DataFrame:
    """Per run and rule, how many events the validation rejects."""
    rej = flatten.validate_events(_events(spark, d), [*EVENT_KEYS, "country", "state"])
    return (
        rej.select("run_id", "country", "state", F.explode("rules").alias("rule"))
        .groupBy("run_id", "country", "state", "rule")
        .agg(F.count("*").alias("events"))
    )


# Listings -----------------------------------------------------------------


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a mart as a table under a new work folder, replacing it, and read it back."""
    path = f"{fresh_dir(spark, name)}/{name}"
    sinks.overwrite_table(df, path)
    return spark.read.schema(df.schema).parquet(path)


def music_events_by_genre(spark: SparkSession, d: str) -> DataFrame:
    """Genre mart: music events per genre over all listings, written as a table and read back."""
    return _written(spark, marts.music_events_by_genre(_listings(spark, d)), "music_events_by_genre")


def city_genre_counts(spark: SparkSession, d: str) -> DataFrame:
    """Events per city and (segment, genre) with placeholder classes dropped, before ranking."""
    return marts.city_genre_counts(_listings(spark, d))


def top_genre_by_city(spark: SparkSession, d: str) -> DataFrame:
    """City mart: the leading (segment, genre) of each city, written as a table and read back."""
    return _written(spark, marts.top_genre_by_city(_listings(spark, d)), "top_event_segment_genre_by_city")


def top_k_genres_by_city(spark: SparkSession, d: str) -> DataFrame:
    """The three leading (segment, genre) groups of each city, ties at the cut kept."""
    return marts.top_k_genres_by_city(_listings(spark, d))


def music_genre_share(spark: SparkSession, d: str) -> DataFrame:
    """Each genre's share of music events, the numbers behind the genre pie chart."""
    return marts.music_genre_share(_listings(spark, d))


def genre_share_by_country(spark: SparkSession, d: str) -> DataFrame:
    """Genre shares of music events within each venue country."""
    return marts.genre_share_by_country(_listings(spark, d))


def segment_genre_matrix(spark: SparkSession, d: str) -> DataFrame:
    """Rows, events and distinct events for every (segment, genre) pair, placeholders included."""
    return marts.segment_genre_matrix(_listings(spark, d))


def explore_events(spark: SparkSession, d: str, **filters) -> DataFrame:
    """Event explorer summary: events by segment, genre and city; filters are country, state, date_from, date_to."""
    return explore.explore_events(_listings(spark, d), **filters)


def explorer_mart(spark: SparkSession, d: str) -> DataFrame:
    """Table of events per region, day, class and city, from which the explorer's summary is answered."""
    root = fresh_dir(spark, "explorer_mart")
    summaries.replace_mart(spark, root, explore.EXPLORER_MART, explore.explorer_cells(_listings(spark, d)))
    return summaries.read_mart(spark, root, explore.EXPLORER_MART)


def explore_listing_rows(spark: SparkSession, d: str, **filters) -> DataFrame:
    """Event explorer table: the listing rows, soonest first; filters are country, state, date_from, date_to."""
    return explore.explore_listing_rows(_listings(spark, d), **filters)


def upcoming_in_regions(spark: SparkSession, d: str) -> DataFrame:
    """Listings of requested regions starting from tomorrow's cutoff, as the feed selects them."""
    return selection.upcoming_in_regions(_listings(spark, d), _regions(spark, d))


def next_events_per_region(spark: SparkSession, d: str) -> DataFrame:
    """The first 1,000 upcoming events of each requested region in feed order."""
    return selection.next_events_per_region(_listings(spark, d), _regions(spark, d))


def upcoming_window_counts(spark: SparkSession, d: str) -> DataFrame:
    """Per requested region, events starting within 7, 30 and 90 days of the cutoff."""
    return selection.upcoming_window_counts(_listings(spark, d), _regions(spark, d))


def events_by_region(spark: SparkSession, d: str) -> DataFrame:
    """Per venue region: rows, distinct events, music and presale rows, cities and venues."""
    return reports.events_by_region(_listings(spark, d))


def sale_lead_time(spark: SparkSession, d: str) -> DataFrame:
    """Days from public sale start to event start per segment: min, max, mean and exact median."""
    return reports.sale_lead_time(_listings(spark, d))


def presale_share_by_segment(spark: SparkSession, d: str) -> DataFrame:
    """Share of listings with a presale per venue country and segment."""
    return reports.presale_share_by_segment(_listings(spark, d))


def events_by_weekday_hour(spark: SparkSession, d: str) -> DataFrame:
    """Listings by ISO weekday and local start hour per segment."""
    return reports.events_by_weekday_hour(_listings(spark, d))


def venue_leaderboard(spark: SparkSession, d: str) -> DataFrame:
    """The ten busiest venues of each region by listed rows, ties kept."""
    return reports.venue_leaderboard(_listings(spark, d))


def promoter_leaderboard(spark: SparkSession, d: str) -> DataFrame:
    """The five leading named promoters per country by distinct events, ties kept."""
    return reports.promoter_leaderboard(_listings(spark, d))


def attractions_distribution(spark: SparkSession, d: str) -> DataFrame:
    """Listings by number of attractions per segment."""
    return reports.attractions_distribution(_listings(spark, d))


def on_sale_soon(spark: SparkSession, d: str) -> DataFrame:
    """Listings whose public sale opens in the seven days from 2026-05-25."""
    return reports.on_sale_soon(_listings(spark, d))


def weekly_calendar(spark: SparkSession, d: str) -> DataFrame:
    """Events per city and local calendar week (weeks start on Monday)."""
    return reports.weekly_calendar(_listings(spark, d))


def city_rollup(spark: SparkSession, d: str) -> DataFrame:
    """Listing counts rolled up from city to state to country to all."""
    return reports.city_rollup(_listings(spark, d))


def timezone_mismatch(spark: SparkSession, d: str) -> DataFrame:
    """Per region, listings whose own time zone is missing, NULL or differs from the venue's."""
    return reports.timezone_mismatch(_listings(spark, d))


def placeholder_share(spark: SparkSession, d: str) -> DataFrame:
    """Per region, the share of listings whose class drops out of the city mart."""
    return reports.placeholder_share(_listings(spark, d))


# Archive history ----------------------------------------------------------


def load_archive(spark: SparkSession, d: str) -> DataFrame:
    """The whole archive with typed dates, its snapshot keys and snapshot instant."""
    return history.load_archive(_snapshots(spark, d))


def event_first_last_seen(spark: SparkSession, d: str) -> DataFrame:
    """Per event id: first and last snapshot, number of snapshots, regions and rows."""
    return history.event_first_last_seen(_snapshots(spark, d))


def snapshot_sizes(spark: SparkSession, d: str) -> DataFrame:
    """Size and make-up of every archived snapshot."""
    return history.snapshot_sizes(_snapshots(spark, d))


def snapshot_diff(spark: SparkSession, d: str) -> DataFrame:
    """Per snapshot after a region's first: ids added, removed, changed and kept."""
    return history.snapshot_diff(_snapshots(spark, d))


def listing_change_history(spark: SparkSession, d: str) -> DataFrame:
    """Versions of each listed event per region with validity times, computed from the archive."""
    return history.listing_change_history(_snapshots(spark, d))


def reschedules(spark: SparkSession, d: str) -> DataFrame:
    """Moves of an event's local start date between its successive appearances in a region."""
    return history.reschedules(_snapshots(spark, d))


def vanished_events(spark: SparkSession, d: str) -> DataFrame:
    """Events dropped from a region's next snapshot while still inside its listed horizon."""
    return history.vanished_events(_snapshots(spark, d))


def music_genre_trend(spark: SparkSession, d: str) -> DataFrame:
    """The genre mart as it read at the end of each archived day."""
    return history.music_genre_trend(_snapshots(spark, d))


def top_genre_by_city_trend(spark: SparkSession, d: str) -> DataFrame:
    """The city mart as it read at the end of each archived day."""
    return history.top_genre_by_city_trend(_snapshots(spark, d))


def region_freshness(spark: SparkSession, d: str) -> DataFrame:
    """Per requested region: archived snapshots, the last one, and whether it is stale."""
    return history.region_freshness(_regions(spark, d), _snapshots(spark, d))


# Writing jobs -------------------------------------------------------------
#
# Each writes under a new folder of the session's shared work root, starting
# from a copy of the given listings table, and returns what it reads back.


def _workspace(spark: SparkSession, d: str, name: str, seed_listings: bool = True):
    paths = refresh.RefreshPaths.under(fresh_dir(spark, name))
    if seed_listings:
        sinks.create_listings_table(spark, paths.listings, _listings(spark, d))
    return paths


def refresh_regions(spark: SparkSession, d: str) -> DataFrame:
    """The whole refresh over all requested regions; returns the listings table afterwards."""
    paths = _workspace(spark, d, "refresh_regions")
    refresh.refresh_regions(spark, _regions(spark, d), _feed(spark, d), paths)
    return sinks.read_listings_table(spark, paths.listings)


def refresh_one_region(spark: SparkSession, d: str, country: str = "VR", state: str = "MG") -> DataFrame:
    """The refresh of one region (default VR/MG); returns the listings table afterwards."""
    paths = _workspace(spark, d, "refresh_one_region")
    one = spark.createDataFrame([(country, state, None)], "country string, state string, refresh_hour int")
    refresh.refresh_regions(spark, one, _feed(spark, d), paths)
    return sinks.read_listings_table(spark, paths.listings)


def refresh_restart(spark: SparkSession, d: str) -> DataFrame:
    """The refresh stopped after each step in turn and restarted, ending in a full run."""
    paths = _workspace(spark, d, "refresh_restart")
    regions, pages = _regions(spark, d), _feed(spark, d)
    for step in ["quarantine", "stage", "archive", "listings", "marts"]:
        try:
            refresh.refresh_regions(spark, regions, pages, paths, stop_after=step)
        except refresh.StopRequested:
            pass
    refresh.refresh_regions(spark, regions, pages, paths)
    return sinks.read_listings_table(spark, paths.listings)


def rebuild_marts(spark: SparkSession, d: str) -> DataFrame:
    """Rebuilds both marts from the whole listings table; returns rows and events written per mart."""
    root = fresh_dir(spark, "rebuild_marts")
    summaries.rebuild(spark, root, "all", _listings(spark, d))

    def summary(name: str) -> DataFrame:
        return summaries.read_mart(spark, root, name).agg(
            F.lit(name).alias("mart"),
            F.count("*").alias("row_count"),
            F.coalesce(F.sum("events"), F.lit(0)).cast("bigint").alias("events"),
        )

    return summary(marts.GENRE_MART).unionByName(summary(marts.CITY_MART))


def update_marts_after_refresh(spark: SparkSession, d: str) -> DataFrame:
    """A refresh whose marts are updated from the rows it removed and added; returns the city mart afterwards."""
    paths = _workspace(spark, d, "update_marts")
    # A first refresh of no region publishes the marts of the table as it is.
    refresh.refresh_regions(spark, _regions(spark, d).limit(0), _feed(spark, d), paths)
    refresh.refresh_regions(spark, _regions(spark, d), _feed(spark, d), paths, update_marts=True)
    return summaries.read_mart(spark, paths.marts, marts.CITY_MART)


def refresh_dry_run(spark: SparkSession, d: str) -> DataFrame:
    """What the next refresh would change in each region, by rows and event ids, without writing anything."""
    listings = _listings(spark, d)
    effective, batch = _effective_batch(spark, d)
    return refresh.refresh_effect(listings, refresh.refreshed_listings(listings, batch, effective))


def undo_refresh(spark: SparkSession, d: str, country: str = "VR", state: str = "MG") -> DataFrame:
    """A refresh of all requested regions with one region's part taken back (default VR/MG); returns the listings table."""
    paths = _workspace(spark, d, "undo_refresh")
    refresh.refresh_regions(spark, _regions(spark, d), _feed(spark, d), paths)
    undo.undo_region(spark, paths, country, state)
    return sinks.read_listings_table(spark, paths.listings)


def coverage_horizon(spark: SparkSession, d: str) -> DataFrame:
    """Per requested region, up to which start time its listings are complete after a refresh."""
    pages, regions = _feed(spark, d), _regions(spark, d)
    return coverage.coverage_horizon(pages, regions, *_effective_batch(spark, d))


def region_refresh_sla(spark: SparkSession, d: str, grace_minutes: int = 60) -> DataFrame:
    """Per scheduled region and day, whether a good run had landed within an hour of the scheduled hour."""
    return coverage.region_refresh_sla(_feed(spark, d), _regions(spark, d), grace_minutes)


def performer_dates(spark: SparkSession, d: str) -> DataFrame:
    """Each performer's coming shows across all requested regions, with the number and the next of their dates."""
    events = refresh.batch_events(_feed(spark, d), _effective_batch(spark, d)[0])
    return performers.performer_dates(events)


def refetch_incomplete_runs(spark: SparkSession, d: str) -> DataFrame:
    """The page requests to send again so that every incomplete run becomes complete, and why each page is missing."""
    return feed.refetch_incomplete_runs(_feed(spark, d))


def feed_schema_profile(spark: SparkSession, d: str) -> DataFrame:
    """Which fields and JSON types the feed's events hold, in how many events and since when."""
    return feed.schema_profile(feed.unnest_events(_feed(spark, d)))


def archive_snapshot(spark: SparkSession, d: str) -> DataFrame:
    """Archive every good run (complete, all events valid), then read the archive back."""
    path = f"{fresh_dir(spark, 'archive_snapshot')}/archive"
    archive.write_snapshots(_good_batches(spark, d), path, "run_id")
    return archive.read_archive(spark, path)


def _good_batches(spark: SparkSession, d: str) -> DataFrame:
    pages = _feed(spark, d)
    return refresh.flat_batch(pages, cut_lineage(refresh.assess_runs(pages)).where("good"))


def archive_compaction(spark: SparkSession, d: str) -> DataFrame:
    """The archive after its snapshots older than 30 days on 2026-06-01 were packed into few files."""
    path = f"{fresh_dir(spark, 'archive_compaction')}/archive"
    archive.write_snapshots(_snapshots(spark, d), path)
    archive.compact(spark, path, dt.datetime(2026, 6, 1))
    return archive.read_archive(spark, path)


def _effective_batch(spark: SparkSession, d: str) -> tuple[DataFrame, DataFrame]:
    """Each requested region's effective run, and the typed rows of all of them."""
    pages, regions = _feed(spark, d), _regions(spark, d)
    pages = pages.join(tables.requested_regions(regions), ["country", "state"], "left_semi")
    effective = cut_lineage(refresh.effective_runs(refresh.assess_runs(pages), regions))
    return effective, flatten.type_listings(refresh.flat_batch(pages, effective))[0]


def append_listings(spark: SparkSession, d: str) -> DataFrame:
    """Appends the typed batch of each region's effective run to a copy of the listings table."""
    paths = _workspace(spark, d, "append_listings")
    sinks.append_listings(_effective_batch(spark, d)[1], paths.listings)
    return sinks.read_listings_table(spark, paths.listings)


def delete_regions(spark: SparkSession, d: str) -> DataFrame:
    """Deletes the requested regions' partitions from a copy of the listings table."""
    paths = _workspace(spark, d, "delete_regions")
    wanted = [(r.country, r.state) for r in tables.requested_regions(_regions(spark, d)).collect()]
    sinks.clear_regions(spark, paths.listings, wanted)
    return sinks.read_listings_table(spark, paths.listings)


def replace_regions(spark: SparkSession, d: str) -> DataFrame:
    """Replace every archived region by its latest snapshot."""
    paths = _workspace(spark, d, "replace_regions")
    latest = history.latest_snapshots(_snapshots(spark, d))
    regions = [(r.country, r.state) for r in latest.select("country", "state").distinct().collect()]
    batch = flatten.cast_listing_text(latest)
    refresh.replace_regions(spark, batch, regions, paths.listings)
    return sinks.read_listings_table(spark, paths.listings)


def backfill_listings_from_archive(spark: SparkSession, d: str) -> DataFrame:
    """Recovers the listings table from each region's latest archived snapshot."""
    paths = _workspace(spark, d, "backfill_listings", seed_listings=False)
    sinks.create_listings_table(spark, paths.listings, history.backfill_listings(_snapshots(spark, d)))
    return sinks.read_listings_table(spark, paths.listings)


def request_region_check(spark: SparkSession, d: str) -> DataFrame:
    """The request list against the feed and warehouse: repeats, malformed codes, silent and unrequested regions."""
    return checks.request_region_check(_regions(spark, d), _feed(spark, d), _listings(spark, d))


# Approximate summaries, venue groups --------------------------------------


def approx_distinct_events_by_genre(spark: SparkSession, d: str) -> DataFrame:
    """Per genre: rows and an HLL estimate of distinct event ids over the whole archive."""
    return approx.approx_distinct_events_by_genre(_snapshots(spark, d))


def approx_sale_lead_quantiles(spark: SparkSession, d: str) -> DataFrame:
    """Approximate p50, p90 and p99 of sale lead days per segment over the whole archive."""
    return approx.approx_sale_lead_quantiles(_snapshots(spark, d))


def approx_top_promoters(spark: SparkSession, d: str) -> DataFrame:
    """Named promoters behind at least one percent of archived listing rows."""
    return approx.approx_top_promoters(_snapshots(spark, d))


def venue_alias_groups(spark: SparkSession, d: str) -> DataFrame:
    """Venue ids grouped transitively when they share a folded name and location."""
    return venues.venue_alias_groups(_listings(spark, d), _snapshots(spark, d))


def segment_fill_model(spark: SparkSession, d: str) -> DataFrame:
    """Suggested segment and genre for events listed as Undefined or NONE."""
    return classify.segment_fill_model(_listings(spark, d), _snapshots(spark, d))


# Streaming ----------------------------------------------------------------


def stream_landing_monitor(spark: SparkSession, d: str) -> DataFrame:
    """Landing health per region and UTC hour, maintained by a streaming aggregation."""
    root = fresh_dir(spark, "stream_landing_monitor")
    stream = source.read_table_stream(spark, d)
    monitor.start_landing_monitor(stream, f"{root}/result", f"{root}/checkpoint").awaitTermination()
    return monitor.read_landing_monitor(spark, f"{root}/result")


def stream_quarantine(spark: SparkSession, d: str) -> DataFrame:
    """Rejected events written to quarantine as landed pages stream in; returns the quarantine."""
    root = fresh_dir(spark, "stream_quarantine")
    paths = landed.StreamPaths.under(root)
    stream = source.read_table_stream(spark, d)
    landed.start_landed_processing(spark, stream, paths, f"{root}/checkpoint").awaitTermination()
    return sinks.read_quarantine(spark, paths.quarantine).select("run_id", "page_number", "pos", "event_tid", "rules")


def stream_refresh_regions(spark: SparkSession, d: str) -> DataFrame:
    """The refresh driven by landed pages arriving as a stream; returns the listings table."""
    root = fresh_dir(spark, "stream_refresh_regions")
    paths = landed.StreamPaths.under(root)
    sinks.create_listings_table(spark, paths.listings, _listings(spark, d))
    stream = source.read_table_stream(spark, d)
    landed.start_landed_processing(
        spark, stream, paths, f"{root}/checkpoint", regions=_regions(spark, d)
    ).awaitTermination()
    return sinks.read_listings_table(spark, paths.listings)


def live_feed_refresh(spark: SparkSession, d: str) -> DataFrame:
    """The refresh fed by the requested regions' fetched pages of all run dates; returns the listings table afterwards."""
    paths = _workspace(spark, d, "live_feed_refresh")
    regions = _regions(spark, d)
    pages = _feed(spark, d).join(tables.requested_regions(regions), ["country", "state"], "left_semi")
    refresh.refresh_regions(spark, regions, pages, paths)
    return sinks.read_listings_table(spark, paths.listings)


def listing_change_history_table(spark: SparkSession, d: str) -> DataFrame:
    """The history table built from the earlier half of the archive, then merged with the later half."""
    snaps = _snapshots(spark, d)
    bounds = snaps.agg(F.min("snapshot_ts"), F.max("snapshot_ts")).first()
    cut = (bounds[0] + bounds[1]) // 2 if bounds[0] is not None else 0
    path = f"{fresh_dir(spark, 'listing_change_history')}/history"
    history_table.merge_snapshots(spark, path, snaps.where(F.col("snapshot_ts") <= cut))
    history_table.merge_snapshots(spark, path, snaps.where(F.col("snapshot_ts") > cut))
    return history_table.read_history(spark, path)


def listing_change_history_merge(spark: SparkSession, d: str) -> DataFrame:
    """The history of the archive, extended by the snapshots of all good landed runs without rereading the archive."""
    path = f"{fresh_dir(spark, 'history_merge')}/history"
    history_table.merge_snapshots(spark, path, _snapshots(spark, d))
    history_table.merge_snapshots(spark, path, _good_batches(spark, d))
    return history_table.read_history(spark, path)


def region_history_sketches(spark: SparkSession, d: str, days: int = 30) -> DataFrame:
    """Distinct events per region and day, and over the 30 days up to it, estimated from stored daily sketches."""
    path = f"{fresh_dir(spark, 'region_sketches')}/sketches"
    sketches.add_days(spark, path, _snapshots(spark, d))
    return sketches.distinct_events(sketches.read_sketches(spark, path), days)


def canonical_events(spark: SparkSession, d: str) -> DataFrame:
    """Register of shows: the ids under which each is listed, over relistings, venue aliases and date changes."""
    return venues.canonical_events(_listings(spark, d), _snapshots(spark, d))


def stream_event_changes(spark: SparkSession, d: str) -> DataFrame:
    """Events that each new run of a region adds, drops or changes, kept right while pages land late and out of order."""
    root = fresh_dir(spark, "stream_event_changes")
    changes.start_event_changes(spark, source.read_table_stream(spark, d), root).awaitTermination()
    return changes.read_changes(spark, root)
