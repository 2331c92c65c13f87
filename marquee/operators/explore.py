"""The event explorer: optional region and date filters over listings.

Each supplied filter is one ``where`` on a plain column, so Catalyst pushes it
into the Parquet scan (and prunes region partitions of a partitioned table).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXPLORER_COLUMNS = [
    "event_name",
    "event_tid",
    "event_start_local_date",
    "event_start_local_time",
    "segment",
    "genre",
    "promoter",
    "venue_name",
    "venue_city_name",
    "venue_state_code",
    "venue_country_code",
]


def explore_filter(
    listings: DataFrame,
    country: str | None = None,
    state: str | None = None,
    date_from: dt.date | None = None,
    date_to: dt.date | None = None,
) -> DataFrame:
    """Rows passing every supplied filter; bounds on the local date are inclusive."""
    out = listings
    if country is not None:
        out = out.where(F.col("venue_country_code") == F.lit(country))
    if state is not None:
        out = out.where(F.col("venue_state_code") == F.lit(state))
    if date_from is not None:
        out = out.where(F.col("event_start_local_date") >= F.lit(date_from))
    if date_to is not None:
        out = out.where(F.col("event_start_local_date") <= F.lit(date_to))
    return out


def explore_events(listings: DataFrame, **filters) -> DataFrame:
    """Events by (segment, genre, city) among the filtered rows."""
    return (
        explore_filter(listings, **filters)
        .groupBy("segment", "genre", "venue_city_name")
        .agg(F.count("event_tid").alias("events"))
    )


#: What the explorer filters by and what it groups by.
CELL_COLUMNS = [
    "venue_country_code", "venue_state_code", "event_start_local_date", "segment", "genre", "venue_city_name"
]
EXPLORER_MART = "explorer_events"


def explorer_cells(listings: DataFrame) -> DataFrame:
    """Events per region, day, class and city: all that the explorer's summary needs, whatever its filters.

    Sorted by region and day, so that a filtered read skips most of a written table.
    """
    return listings.groupBy(*CELL_COLUMNS).agg(F.count("event_tid").alias("events")).orderBy(*CELL_COLUMNS[:3])


def explore_cells(cells: DataFrame, **filters) -> DataFrame:
    """The rows of :func:`explore_events` with the same filters, from :func:`explorer_cells` alone."""
    return explore_filter(cells, **filters).groupBy("segment", "genre", "venue_city_name").agg(F.sum("events").alias("events"))


EXPLORER_CELLS_SQL = """
select venue_country_code, venue_state_code, event_start_local_date, segment, genre, venue_city_name,
  count(event_tid) as events from listings group by all
"""


EXPLORE_EVENTS_SQL = """
select segment, genre, venue_city_name, count(event_tid) as events from listings group by all
"""


def explore_listing_rows(listings: DataFrame, soonest_first: bool = True, **filters) -> DataFrame:
    """The filtered rows themselves, soonest first when asked (a range-partitioned sort)."""
    out = explore_filter(listings, **filters).select(*EXPLORER_COLUMNS)
    if soonest_first:
        out = out.orderBy(
            F.col("event_start_local_date").asc_nulls_last(), F.col("event_start_local_time").asc_nulls_last()
        )
    return out


EXPLORE_LISTING_ROWS_SQL = """
select event_name, event_tid, event_start_local_date, event_start_local_time, segment, genre, promoter,
  venue_name, venue_city_name, venue_state_code, venue_country_code from listings
"""
