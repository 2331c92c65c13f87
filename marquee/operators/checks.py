"""Checks of the request list against the feed and the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources import feed

REGION = ["country", "state"]


def well_formed(c: str):
    """Both codes non-empty, without blanks or lower-case letters."""
    return F.col(c).isNotNull() & F.col(c).rlike(r"^[^\s\p{Z}\p{Ll}]+\z")


def request_region_check(regions: DataFrame, feed_pages: DataFrame, listings: DataFrame) -> DataFrame:
    """Per (country, state) requested or landed: requests, form, runs, runs with events, listing rows."""
    requests = regions.groupBy(*REGION).agg(F.count("*").alias("requests"))
    runs = feed_pages.groupBy(*REGION).agg(F.count_distinct("run_id").alias("runs"))
    pages = feed.landed_pages(feed_pages.where(F.col("page_number") == 0))
    with_events = (
        pages.where(F.col("total_elements") > 0).groupBy(*REGION).agg(F.count_distinct("run_id").alias("runs_with_events"))
    )
    rows = listings.groupBy(
        F.col("venue_country_code").alias("country"), F.col("venue_state_code").alias("state")
    ).agg(F.count("*").alias("listing_rows"))
    keys = requests.select(*REGION).unionByName(runs.select(*REGION)).distinct()
    zero = F.lit(0).cast("bigint")
    return (
        keys.join(requests, REGION, "left")
        .join(runs, REGION, "left")
        .join(with_events, REGION, "left")
        .join(rows, REGION, "left")
        .select(
            *REGION,
            F.coalesce("requests", zero).alias("requests"),
            (well_formed("country") & well_formed("state")).alias("well_formed"),
            F.coalesce("runs", zero).alias("runs"),
            F.coalesce("runs_with_events", zero).alias("runs_with_events"),
            F.coalesce("listing_rows", zero).alias("listing_rows"),
        )
    )
