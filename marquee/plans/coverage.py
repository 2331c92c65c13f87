"""How far and how punctually the landed runs cover the requested regions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.plans.refresh import assess_runs
from marquee.schema import MAX_PAGES
from marquee.sources import feed
from marquee.sources.tables import requested_regions


def coverage_horizon(feed_pages: DataFrame, regions: DataFrame, effective: DataFrame, typed: DataFrame) -> DataFrame:
    """Per requested region, what its effective run holds and up to which start time it is complete.

    The feed gives events soonest first and a refresh reads only its first
    pages. Where there are more (``truncated``), events that start at or after
    ``complete_before``, the latest start received, may be missing. ``effective``
    and ``typed`` are the regions' runs and their typed rows. A region without a
    run has NULLs.
    """
    runs = effective.select("run_id")
    status = feed.run_status(feed.landed_pages(feed_pages.join(runs, "run_id", "left_semi")))
    latest = typed.groupBy("run_id").agg(F.max("event_start_utc_date_time").alias("latest"))
    truncated = F.coalesce(F.col("total_pages") > MAX_PAGES, F.lit(False))
    facts = status.join(latest, "run_id", "left").select(
        "country", "state", "run_id", "total_elements", "events_received", truncated.alias("truncated"),
        F.when(truncated, F.col("latest")).alias("complete_before"),
    )
    return requested_regions(regions).join(facts, ["country", "state"], "left")


def region_refresh_sla(feed_pages: DataFrame, regions: DataFrame, grace_minutes: int = 60) -> DataFrame:
    """Per scheduled region, hour and day, whether a good run of that day had landed in time.

    A run is good if it is complete and all its events are valid; it has landed
    with the last of the responses it consists of. It is due ``grace_minutes``
    after the scheduled hour, in UTC. Every day from the first to the last run
    date counts, so days without a run are missed.
    """
    schedules = regions.where(F.col("refresh_hour").isNotNull()).select("country", "state", "refresh_hour").distinct()
    pages = feed_pages.join(schedules, ["country", "state"], "left_semi")
    good = assess_runs(pages).where("good").select("run_id", "country", "state", "as_of", F.explode("pages.fetch_id").alias("fetch_id"))
    landings = good.join(pages.select("fetch_id", "fetched_at"), "fetch_id")
    runs = landings.groupBy("run_id", "country", "state", "as_of").agg(F.max("fetched_at").alias("landed_at"))
    first = runs.groupBy("country", "state", F.col("as_of").alias("day")).agg(F.min("landed_at").alias("landed_at"))

    start, end = feed_pages.agg(F.min("as_of"), F.max("as_of")).first()
    every_day = F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date")))
    due = F.timestamp_seconds(F.unix_date("day") * 86400 + F.col("refresh_hour") * 3600 + grace_minutes * 60)
    return schedules.select("*", every_day.alias("day")).join(first, ["country", "state", "day"], "left").select(
        "country", "state", "refresh_hour", "day", due.alias("due_at"), "landed_at",
        F.coalesce(F.col("landed_at") <= due, F.lit(False)).alias("on_time"),
    )
