"""The two summary marts and the dashboard numbers built on them.

* Genre mart: music events per genre over all listings. Placeholder and NULL
  genres stay as their own groups; duplicates count.
* City mart: per city (by place names, not codes) the (segment, genre) with
  the most events, after dropping placeholder segments and genres.

Both count non-NULL ``event_tid`` values, so repeated rows and reused ids each
count, and a group of only NULL ids has 0 events.

Plan shape: scan with the filter pushed into Parquet, partial aggregation,
one shuffle on the group key, final aggregation. The city ranking adds a
window partitioned by city; ``row_number() <= k`` lets Spark insert a
WindowGroupLimit before that shuffle, so only k rows per city and map task
cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee.schema import GENRE_PLACEHOLDERS, SEGMENT_PLACEHOLDERS

GENRE_MART, CITY_MART = "music_events_by_genre", "top_event_segment_genre_by_city"
PLACE = ["venue_city_name", "venue_state_name", "venue_country_name"]


def music_events_by_genre(listings: DataFrame) -> DataFrame:
    return (
        listings.where(F.col("segment") == "Music")
        .groupBy("genre")
        .agg(F.count("event_tid").alias("events"))
    )


MUSIC_EVENTS_BY_GENRE_SQL = """
select genre, count(event_tid) as events
from listings where segment = 'Music' group by genre
"""


def classified(listings: DataFrame) -> DataFrame:
    """Rows the city mart keeps: no placeholder or NULL segment or genre."""
    return listings.where(
        F.col("segment").isNotNull()
        & ~F.col("segment").isin(SEGMENT_PLACEHOLDERS)
        & F.col("genre").isNotNull()
        & ~F.col("genre").isin(GENRE_PLACEHOLDERS)
    )


def city_genre_counts(listings: DataFrame) -> DataFrame:
    return (
        classified(listings)
        .groupBy(*PLACE, "segment", "genre")
        .agg(F.count("event_tid").alias("events"))
    )


_CLASSIFIED_WHERE = """
segment is not null and segment not in ('Undefined', 'Miscellaneous', 'NONE')
and genre is not null and genre not in ('Undefined', 'Miscellaneous', 'NONE', 'Other')
"""

CITY_GENRE_COUNTS_SQL = f"""
select venue_city_name, venue_state_name, venue_country_name, segment, genre,
       count(event_tid) as events
from listings where {_CLASSIFIED_WHERE}
group by all
"""


def leading_groups(counts: DataFrame) -> DataFrame:
    """The (segment, genre) with most events of each city, from :func:`city_genre_counts`."""
    w = Window.partitionBy(*PLACE).orderBy(F.col("events").desc(), "segment", "genre")
    return counts.withColumn("row_num", F.row_number().over(w).cast("bigint")).where(F.col("row_num") == 1)


def top_genre_by_city(listings: DataFrame) -> DataFrame:
    """City mart: one row per city, the leading (segment, genre), ``row_num`` = 1.

    Ties for first go to the lowest (segment, genre), a stable choice among the
    valid answers.
    """
    return leading_groups(city_genre_counts(listings))


def class_counts(listings: DataFrame) -> DataFrame:
    """Rows and events of every (city, segment, genre): all that both marts need, and small."""
    return listings.groupBy(*PLACE, "segment", "genre").agg(
        F.count("*").alias("row_count"), F.count("event_tid").alias("events")
    )


def changed_counts(counts: DataFrame, removed: DataFrame, added: DataFrame) -> DataFrame:
    """:func:`class_counts` after listing rows were removed and added, repeats counted.

    A group whose last row is removed disappears; one left with only NULL ids
    stays, with 0 events.
    """
    gone = class_counts(removed).withColumns({c: -F.col(c) for c in ("row_count", "events")})
    summed = counts.unionByName(class_counts(added)).unionByName(gone).groupBy(*PLACE, "segment", "genre").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("row_count", "events")]
    )
    return summed.where(F.col("row_count") > 0)


def marts_of_counts(counts: DataFrame) -> dict[str, DataFrame]:
    """Both marts, by name, from :func:`class_counts`."""
    genres = counts.where(F.col("segment") == "Music").groupBy("genre").agg(F.sum("events").cast("bigint").alias("events"))
    cities = leading_groups(classified(counts).select(*PLACE, "segment", "genre", "events"))
    return {GENRE_MART: genres, CITY_MART: cities}


TOP_GENRE_BY_CITY_SQL = f"""
select * from (
  select venue_city_name, venue_state_name, venue_country_name, segment, genre,
         count(event_tid) as events,
         row_number() over (partition by venue_city_name, venue_state_name, venue_country_name
                            order by count(event_tid) desc, segment, genre) as row_num
  from listings where {_CLASSIFIED_WHERE}
  group by venue_city_name, venue_state_name, venue_country_name, segment, genre
) where row_num = 1
"""


def top_k_genres_by_city(listings: DataFrame, k: int = 3) -> DataFrame:
    """The k leading groups per city; ``rank_no`` = 1 + groups with strictly more events."""
    w = Window.partitionBy(*PLACE).orderBy(F.col("events").desc())
    return (
        city_genre_counts(listings)
        .withColumn("rank_no", F.rank().over(w).cast("bigint"))
        .where(F.col("rank_no") <= k)
    )


TOP_K_GENRES_BY_CITY_SQL = f"""
select * from (
  select venue_city_name, venue_state_name, venue_country_name, segment, genre,
         count(event_tid) as events,
         rank() over (partition by venue_city_name, venue_state_name, venue_country_name
                      order by count(event_tid) desc) as rank_no
  from listings where {_CLASSIFIED_WHERE}
  group by venue_city_name, venue_state_name, venue_country_name, segment, genre
) where rank_no <= 3
"""


def music_genre_share(listings: DataFrame) -> DataFrame:
    """Genre mart plus each genre's share of all music events (NULL if none).

    The total is a one-row aggregate joined back, so no window pulls every
    genre into one partition.
    """
    mart = music_events_by_genre(listings)
    total = mart.agg(F.sum("events").alias("total"))
    return mart.crossJoin(F.broadcast(total)).select(
        "genre", "events", F.try_divide(F.col("events"), F.nullif("total", F.lit(0))).cast("double").alias("share")
    )


MUSIC_GENRE_SHARE_SQL = """
with m as (select genre, count(event_tid) as events from listings where segment = 'Music' group by genre)
select genre, events, events / nullif(sum(events) over (), 0) as share from m
"""


def genre_share_by_country(listings: DataFrame) -> DataFrame:
    """Music events per (country code, genre) and the genre's share within the country."""
    per = (
        listings.where(F.col("segment") == "Music")
        .groupBy("venue_country_code", "genre")
        .agg(F.count("event_tid").alias("events"))
    )
    totals = per.groupBy(F.col("venue_country_code").alias("total_country")).agg(F.sum("events").alias("total"))
    return per.join(totals, F.col("venue_country_code").eqNullSafe(F.col("total_country"))).select(
        "venue_country_code",
        "genre",
        "events",
        F.try_divide(F.col("events"), F.nullif("total", F.lit(0))).cast("double").alias("share"),
    )


GENRE_SHARE_BY_COUNTRY_SQL = """
with m as (select venue_country_code, genre, count(event_tid) as events
           from listings where segment = 'Music' group by all)
select venue_country_code, genre, events,
       events / nullif(sum(events) over (partition by venue_country_code), 0) as share
from m
"""


def segment_genre_matrix(listings: DataFrame) -> DataFrame:
    return listings.groupBy("segment", "genre").agg(
        F.count("*").alias("row_count"),
        F.count("event_tid").alias("events"),
        F.count_distinct("event_tid").alias("distinct_events"),
    )


SEGMENT_GENRE_MATRIX_SQL = """
select segment, genre, count(*) as row_count, count(event_tid) as events,
       count(distinct event_tid) as distinct_events
from listings group by all
"""


REBUILD_MARTS_SQL = f"""
with g as ({MUSIC_EVENTS_BY_GENRE_SQL}), c as ({TOP_GENRE_BY_CITY_SQL})
select 'music_events_by_genre' as mart, count(*) as row_count, coalesce(sum(events), 0) as events from g
union all
select 'top_event_segment_genre_by_city', count(*), coalesce(sum(events), 0) from c
"""
