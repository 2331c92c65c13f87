"""Summary reports over the listings table for the dashboard and for operators.

Each report is one aggregation (partial aggregation, one shuffle on its key)
and, for leaderboards, a rank over already-aggregated groups, so no window ever
holds raw rows. Counts of events are counts of non-NULL ``event_tid``; row
counts include repeated rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee.operators.flatten import TIME_PATTERN
from marquee.schema import GENRE_PLACEHOLDERS, NOT_SPECIFIED, SEGMENT_PLACEHOLDERS

VENUE_REGION = ["venue_country_code", "venue_state_code"]


def events_by_region(listings: DataFrame) -> DataFrame:
    return listings.groupBy(*VENUE_REGION).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("event_tid").alias("distinct_events"),
        F.count_if(F.col("segment") == "Music").alias("music_rows"),
        F.count_if("presale").alias("presale_rows"),
        F.count_distinct("venue_city_name").alias("cities"),
        F.count_distinct("venue_tid").alias("venues"),
    )


EVENTS_BY_REGION_SQL = """
select venue_country_code, venue_state_code, count(*) as row_count,
  count(distinct event_tid) as distinct_events,
  count(*) filter (where segment = 'Music') as music_rows,
  count(*) filter (where presale) as presale_rows,
  count(distinct venue_city_name) as cities, count(distinct venue_tid) as venues
from listings group by all
"""


def _lead_seconds(sale: Column, start: Column) -> Column:
    return F.timestamp_diff("SECOND", sale, start)


def exact_median(values: DataFrame, key: str, value: str, bucket_width: int = 86400) -> DataFrame:
    """Exact median of integer ``value`` per ``key``; an even count averages the middle pair.

    Two passes keep every task bounded however large or skewed a group is:
    rows are counted per (key, value // bucket_width), a running count over
    those buckets locates the buckets holding the middle positions, and only
    the rows of those (at most two) buckets per key are ranked by exact value.
    """
    bucketed = values.select(key, value, F.floor(F.col(value) / bucket_width).alias("bucket"))
    per_bucket = bucketed.groupBy(key, "bucket").agg(F.count("*").alias("c"))
    upto = Window.partitionBy(key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = per_bucket.select(
        key, "bucket",
        (F.sum("c").over(upto) - F.col("c")).alias("below"),
        F.sum("c").over(upto).alias("upto"),
        F.sum("c").over(Window.partitionBy(key)).alias("n"),
    )
    lo = F.floor((F.col("n") + 1) / 2)
    hi = F.floor(F.col("n") / 2) + 1

    def covers(k: Column, lower: str = "below", upper: str = "upto") -> Column:
        return (F.col(lower) < k) & (F.col(upper) >= k)

    middle = cum.where(covers(lo) | covers(hi)).select(
        F.col(key).alias("m_key"), F.col("bucket").alias("m_bucket"), "below", "n"
    )
    same = F.col(key).eqNullSafe(F.col("m_key")) & (F.col("bucket") == F.col("m_bucket"))
    inside = bucketed.join(middle, same).groupBy(key, "bucket", "below", "n", value).agg(
        F.count("*").alias("c")
    )
    within = Window.partitionBy(key, "bucket").orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = inside.select(
        key, value, "n",
        (F.col("below") + F.sum("c").over(within) - F.col("c")).alias("vbelow"),
        (F.col("below") + F.sum("c").over(within)).alias("vupto"),
    )
    return ranked.groupBy(key).agg(
        (
            (F.max(F.when(covers(lo, "vbelow", "vupto"), F.col(value)))
             + F.max(F.when(covers(hi, "vbelow", "vupto"), F.col(value)))) / 2
        ).alias("median")
    )


def sale_lead_time(listings: DataFrame) -> DataFrame:
    """Days from public sale start to event start per segment: min, max, mean, exact median."""
    leads = listings.where(
        F.col("public_sale_start_date_time").isNotNull() & F.col("event_start_utc_date_time").isNotNull()
    ).select(
        "segment",
        _lead_seconds(F.col("public_sale_start_date_time"), F.col("event_start_utc_date_time")).alias("lead_s"),
    )
    stats = leads.groupBy("segment").agg(
        F.count("*").alias("row_count"),
        (F.min("lead_s") / 86400).alias("min_days"),
        (F.max("lead_s") / 86400).alias("max_days"),
        (F.avg("lead_s") / 86400).alias("mean_days"),
    )
    med = exact_median(leads, "segment", "lead_s")
    return stats.join(med, stats.segment.eqNullSafe(med.segment)).select(
        stats.segment, "row_count", "min_days", "max_days", "mean_days",
        (F.col("median") / 86400).cast("double").alias("median_days"),
    )


SALE_LEAD_TIME_SQL = """
with l as (select segment, epoch(event_start_utc_date_time) - epoch(public_sale_start_date_time) as s
           from listings where public_sale_start_date_time is not null and event_start_utc_date_time is not null)
select segment, count(*) as row_count, min(s) / 86400 as min_days, max(s) / 86400 as max_days,
       avg(s) / 86400 as mean_days, median(s) / 86400 as median_days
from l group by segment
"""


def presale_share_by_segment(listings: DataFrame) -> DataFrame:
    return (
        listings.groupBy("venue_country_code", "segment")
        .agg(F.count("*").alias("row_count"), F.count_if("presale").alias("presale_rows"))
        .withColumn("share", (F.col("presale_rows") / F.col("row_count")).cast("double"))
    )


PRESALE_SHARE_BY_SEGMENT_SQL = """
select venue_country_code, segment, count(*) as row_count,
  count(*) filter (where presale) as presale_rows,
  (count(*) filter (where presale)) / count(*) as share
from listings group by all
"""


def events_by_weekday_hour(listings: DataFrame) -> DataFrame:
    t = F.col("event_start_local_time")
    return (
        listings.where(F.col("event_start_local_date").isNotNull() & t.rlike(TIME_PATTERN))
        .groupBy(
            "segment",
            (F.weekday("event_start_local_date") + 1).alias("weekday"),
            F.substring(t, 1, 2).cast("int").alias("start_hour"),
        )
        .agg(F.count("*").alias("row_count"))
    )


EVENTS_BY_WEEKDAY_HOUR_SQL = """
select segment, cast(isodow(event_start_local_date) as int) as weekday,
  cast(substr(event_start_local_time, 1, 2) as int) as start_hour, count(*) as row_count
from listings
where event_start_local_date is not null
  and regexp_full_match(event_start_local_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
group by all
"""


def venue_leaderboard(listings: DataFrame, k: int = 10) -> DataFrame:
    counts = (
        listings.where(F.col("venue_tid").isNotNull())
        .groupBy(*VENUE_REGION, "venue_tid")
        .agg(F.count("*").alias("row_count"))
    )
    w = Window.partitionBy(*VENUE_REGION).orderBy(F.col("row_count").desc())
    return counts.withColumn("rank_no", F.rank().over(w).cast("bigint")).where(F.col("rank_no") <= k)


VENUE_LEADERBOARD_SQL = """
select * from (
  select venue_country_code, venue_state_code, venue_tid, count(*) as row_count,
    rank() over (partition by venue_country_code, venue_state_code order by count(*) desc) as rank_no
  from listings where venue_tid is not null group by venue_country_code, venue_state_code, venue_tid
) where rank_no <= 10
"""


def promoter_leaderboard(listings: DataFrame, k: int = 5) -> DataFrame:
    counts = (
        listings.where(F.col("promoter").isNotNull() & (F.col("promoter") != NOT_SPECIFIED))
        .groupBy("venue_country_code", "promoter")
        .agg(F.count_distinct("event_tid").alias("events"))
    )
    w = Window.partitionBy("venue_country_code").orderBy(F.col("events").desc())
    return counts.withColumn("rank_no", F.rank().over(w).cast("bigint")).where(F.col("rank_no") <= k)


PROMOTER_LEADERBOARD_SQL = """
select * from (
  select venue_country_code, promoter, count(distinct event_tid) as events,
    rank() over (partition by venue_country_code order by count(distinct event_tid) desc) as rank_no
  from listings where promoter is not null and promoter <> 'NOT SPECIFIED' group by venue_country_code, promoter
) where rank_no <= 5
"""


def attractions_distribution(listings: DataFrame) -> DataFrame:
    return listings.groupBy("segment", "number_of_attractions").agg(F.count("*").alias("row_count"))


ATTRACTIONS_DISTRIBUTION_SQL = """
select segment, number_of_attractions, count(*) as row_count from listings group by all
"""


def on_sale_soon(listings: DataFrame, as_of: dt.date = dt.date(2026, 5, 25), days: int = 7) -> DataFrame:
    lo = F.lit(as_of).cast("timestamp_ntz")
    hi = F.lit(as_of + dt.timedelta(days=days)).cast("timestamp_ntz")
    sale = F.col("public_sale_start_date_time")
    return listings.where((sale >= lo) & (sale < hi)).select(
        "event_tid",
        "event_name",
        "public_sale_start_date_time",
        "event_start_local_date",
        "venue_name",
        "venue_country_code",
        "venue_state_code",
        "presale",
    )


ON_SALE_SOON_SQL = """
select event_tid, event_name, public_sale_start_date_time, event_start_local_date, venue_name,
  venue_country_code, venue_state_code, presale
from listings
where public_sale_start_date_time >= timestamp '2026-05-25' and public_sale_start_date_time < timestamp '2026-06-01'
"""


def weekly_calendar(listings: DataFrame) -> DataFrame:
    d = F.col("event_start_local_date")
    return (
        listings.where(d.isNotNull())
        .groupBy(*VENUE_REGION, "venue_city_name", F.date_sub(d, F.weekday(d)).alias("week_start"))
        .agg(F.count("event_tid").alias("events"), F.count_distinct("event_tid").alias("distinct_events"))
    )


WEEKLY_CALENDAR_SQL = """
select venue_country_code, venue_state_code, venue_city_name,
  cast(event_start_local_date - (isodow(event_start_local_date) - 1) * interval 1 day as date) as week_start,
  count(event_tid) as events, count(distinct event_tid) as distinct_events
from listings where event_start_local_date is not null group by all
"""


def city_rollup(listings: DataFrame) -> DataFrame:
    """Counts at city, state, country and overall level in one aggregation."""
    return (
        listings.rollup(*VENUE_REGION, "venue_city_name")
        .agg(
            F.grouping_id().alias("gid"),
            F.count("*").alias("row_count"),
            F.count_distinct("event_tid").alias("distinct_events"),
        )
        .select(
            (F.lit(3) - F.bit_count("gid")).cast("int").alias("rollup_level"),
            *VENUE_REGION,
            "venue_city_name",
            "row_count",
            "distinct_events",
        )
    )


CITY_ROLLUP_SQL = """
select cast(3 - bit_count(grouping(venue_country_code, venue_state_code, venue_city_name)) as int) as rollup_level,
  venue_country_code, venue_state_code, venue_city_name,
  count(*) as row_count, count(distinct event_tid) as distinct_events
from listings group by rollup (venue_country_code, venue_state_code, venue_city_name)
"""


def timezone_mismatch(listings: DataFrame) -> DataFrame:
    ev, ve = F.col("event_timezone"), F.col("venue_timezone")
    return listings.groupBy(*VENUE_REGION).agg(
        F.count("*").alias("row_count"),
        F.count_if(ev == "NONE").alias("none_rows"),
        F.count_if(ev.isNull()).alias("null_rows"),
        F.count_if(ev.isNotNull() & ve.isNotNull() & (ev != "NONE") & (ev != ve)).alias("differing_rows"),
    )


TIMEZONE_MISMATCH_SQL = """
select venue_country_code, venue_state_code, count(*) as row_count,
  count(*) filter (where event_timezone = 'NONE') as none_rows,
  count(*) filter (where event_timezone is null) as null_rows,
  count(*) filter (where event_timezone is not null and venue_timezone is not null
                   and event_timezone <> 'NONE' and event_timezone <> venue_timezone) as differing_rows
from listings group by all
"""


def is_placeholder_class(segment: Column, genre: Column) -> Column:
    return (
        segment.isNull()
        | segment.isin(SEGMENT_PLACEHOLDERS)
        | genre.isNull()
        | genre.isin(GENRE_PLACEHOLDERS)
    )


def placeholder_share(listings: DataFrame) -> DataFrame:
    return (
        listings.groupBy(*VENUE_REGION)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_placeholder_class(F.col("segment"), F.col("genre"))).alias("placeholder_rows"),
        )
        .withColumn("share", (F.col("placeholder_rows") / F.col("row_count")).cast("double"))
    )


PLACEHOLDER_SHARE_SQL = """
select venue_country_code, venue_state_code, count(*) as row_count,
  count(*) filter (where segment is null or segment in ('NONE', 'Undefined', 'Miscellaneous')
                   or genre is null or genre in ('NONE', 'Undefined', 'Miscellaneous', 'Other')) as placeholder_rows,
  placeholder_rows / count(*) as share
from listings group by all
"""
