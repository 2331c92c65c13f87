"""The feed's own selection applied to bulk listings, and the page request plan.

The feed returns, per region, events starting from tomorrow 00:00 UTC, soonest
first, in at most five pages of 200. These operators apply the same rules to
the warehouse data and build the requests of one refresh.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee.schema import LISTING_COLUMNS, MAX_PAGES, PAGE_SIZE, SORT_ORDER
from marquee.session import cut_lineage, work_root
from marquee.sources.feed import landed_pages
from marquee.sources.tables import requested_regions

DEFAULT_AS_OF = dt.date(2026, 6, 1)
VENUE_REGION = ["venue_country_code", "venue_state_code"]


def cutoff(as_of: dt.date) -> Column:
    """Tomorrow at 00:00, zone-free: the feed's ``startDateTime``."""
    return F.lit(as_of + dt.timedelta(days=1)).cast("timestamp_ntz")


def in_regions(listings: DataFrame, regions: DataFrame) -> DataFrame:
    """Rows whose venue codes equal a requested (country, state) exactly."""
    wanted = (
        requested_regions(regions).withColumnsRenamed(
            {"country": "venue_country_code", "state": "venue_state_code"}
        )
    )
    return listings.join(wanted, VENUE_REGION, "left_semi")


def upcoming_in_regions(listings: DataFrame, regions: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return in_regions(listings.where(F.col("event_start_utc_date_time") >= cutoff(as_of)), regions).select(
        *LISTING_COLUMNS
    )


UPCOMING_IN_REGIONS_SQL = """
select l.* from listings l
where l.event_start_utc_date_time >= timestamp '2026-06-02 00:00:00'
  and exists (select 1 from regions r
              where r.country = l.venue_country_code and r.state = l.venue_state_code)
"""


def next_events_per_region(
    listings: DataFrame, regions: DataFrame, as_of: dt.date = DEFAULT_AS_OF, n: int | None = 1000
) -> DataFrame:
    """The first ``n`` upcoming events per venue region in feed order (``None``: all).

    ``row_number() <= n`` becomes a WindowGroupLimit below the region shuffle
    for n up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by
    default), so each map task ships at most n rows per region.
    """
    order = [
        "event_start_utc_date_time",
        F.col("event_tid").asc_nulls_last(),
        F.col("event_name").asc_nulls_last(),
    ]
    upcoming = upcoming_in_regions(listings, regions, as_of)
    if n is not None:
        w = Window.partitionBy(*VENUE_REGION).orderBy(*order)
        ranked = upcoming.withColumn("position_no", F.row_number().over(w).cast("bigint"))
        return ranked.where(F.col("position_no") <= n)
    return number_in_order(upcoming, VENUE_REGION, order, "position_no")


def number_in_order(df: DataFrame, keys: list[str], order: list, name: str) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each ``keys`` group in ``order``, however large a group is.

    Rows are range-partitioned on (keys, order), so a hot group spreads over
    several partitions in order. Rows are numbered within each (partition,
    group) and shifted by the counts of the same group in lower partitions,
    taken from a small table of per-partition counts.
    """
    spark = df.sparkSession
    work_root(spark)
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(k).asc_nulls_first() for k in keys] + [
        c if not isinstance(c, str) else F.col(c).asc_nulls_first() for c in order
    ]
    ranged = df.repartitionByRange(n_parts, *sort_cols).withColumn("part", F.spark_partition_id())
    within = Window.partitionBy("part", *keys).orderBy(*order)
    # Materialised once, so partition ids and counts come from the same pass.
    local = cut_lineage(ranged.withColumn("rn", F.row_number().over(within)))
    counts = local.groupBy("part", *keys).agg(F.count("*").alias("c"))
    before = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col("part").alias("o_part"),
        *[F.col(k).alias(f"o_{k}") for k in keys],
        F.coalesce(F.sum("c").over(before), F.lit(0)).alias("offset"),
    )
    same = F.col("part") == F.col("o_part")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"o_{k}"))
    return local.join(offsets, same).select(
        *df.columns, (F.col("offset") + F.col("rn")).cast("bigint").alias(name)
    )


def request_plan(regions: DataFrame, feed_pages: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One request row per requested region and page of a refresh on ``as_of``.

    The page count of a region comes from page 0 of its latest run on that
    date with a usable page 0; without one a single page 0 is requested.
    """
    pages = landed_pages(feed_pages.where((F.col("as_of") == F.lit(as_of)) & (F.col("page_number") == 0)))
    latest = (
        pages.where(F.col("page_number") == 0)
        .groupBy("country", "state")
        .agg(F.max_by("total_pages", F.struct("run_ts", "run_id")).alias("total_pages"))
    )
    n_pages = F.greatest(
        F.lit(1), F.least(F.lit(MAX_PAGES), F.coalesce(F.col("total_pages"), F.lit(0)).cast("int"))
    )
    start = (as_of + dt.timedelta(days=1)).strftime("%Y-%m-%dT00:00:00Z")
    return (
        requested_regions(regions)
        .join(latest, ["country", "state"], "left")
        .select(
            "country",
            "state",
            F.explode(F.sequence(F.lit(0), n_pages - 1)).alias("page_number"),
            F.lit(start).alias("start_date_time"),
            F.lit(PAGE_SIZE).alias("page_size"),
            F.lit(SORT_ORDER).alias("sort"),
        )
    )


def upcoming_window_counts(
    listings: DataFrame, regions: DataFrame, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Per requested region, rows starting within 7, 30 and 90 days of the cutoff."""
    start = F.col("event_start_utc_date_time")
    c = cutoff(as_of)

    def within(days: int) -> Column:
        return F.count_if((start >= c) & (start < c + F.make_dt_interval(F.lit(days)))).alias(f"next_{days}")

    counts = (
        in_regions(listings.where(start >= c), regions)
        .groupBy(*VENUE_REGION)
        .agg(within(7), within(30), within(90))
        .withColumnsRenamed({"venue_country_code": "country", "venue_state_code": "state"})
    )
    zero = F.lit(0).cast("bigint")
    return requested_regions(regions).join(counts, ["country", "state"], "left").select(
        "country",
        "state",
        *[F.coalesce(f"next_{d}", zero).alias(f"next_{d}") for d in (7, 30, 90)],
    )


UPCOMING_WINDOW_COUNTS_SQL = """
with r as (select distinct country, state from regions)
select r.country, r.state,
  count(*) filter (where l.event_start_utc_date_time >= timestamp '2026-06-02' and l.event_start_utc_date_time < timestamp '2026-06-09') as next_7,
  count(*) filter (where l.event_start_utc_date_time >= timestamp '2026-06-02' and l.event_start_utc_date_time < timestamp '2026-07-02') as next_30,
  count(*) filter (where l.event_start_utc_date_time >= timestamp '2026-06-02' and l.event_start_utc_date_time < timestamp '2026-08-31') as next_90
from r left join listings l on l.venue_country_code = r.country and l.venue_state_code = r.state
group by r.country, r.state
"""


REQUEST_PLAN_SQL = """
with p0 as (
  select country, state, run_id, run_ts, fetched_at, fetch_id,
    try_cast(json_extract(body, '$.page.totalPages') as bigint) as total_pages
  from feed_pages
  where as_of = date '2026-06-01' and page_number = 0 and http_status = 200 and coalesce(json_valid(body), false)),
usable as (
  select *, row_number() over (partition by run_id order by fetched_at desc, fetch_id desc) as rn from p0),
latest as (
  select country, state, total_pages,
    row_number() over (partition by country, state order by run_ts desc, run_id desc) as rn
  from usable where rn = 1),
r as (select distinct country, state from regions)
select r.country, r.state, cast(unnest(range(0, greatest(1, least(5, coalesce(l.total_pages, 0))))) as int) as page_number,
  '2026-06-02T00:00:00Z' as start_date_time, 200 as page_size, 'date,asc' as sort
from r left join latest l on l.country = r.country and l.state = r.state and l.rn = 1
"""
