"""History from the archive of snapshots.

A snapshot is the set of archive rows with one (country, state, snapshot_ts);
a region's snapshots are ordered by ``snapshot_ts``. Consecutive snapshots are
paired through a small per-region list of snapshot keys (one row per snapshot,
never per event), and event-level comparisons are equi-joins on
(region, snapshot, event_tid), so no step ever gathers a region's events into
one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee.operators import marts
from marquee.operators.flatten import cast_listing_text
from marquee.schema import LISTING_COLUMNS, SNAPSHOT_KEYS

REGION = ["country", "state"]


def utc_day(epoch_seconds: Column) -> Column:
    """UTC calendar day of epoch seconds, independent of the session zone."""
    return F.date_from_unix_date(F.floor(epoch_seconds / 86400).cast("int"))


def load_archive(snapshots: DataFrame) -> DataFrame:
    """Every archive row with typed dates, its snapshot keys and the snapshot instant."""
    return cast_listing_text(snapshots, SNAPSHOT_KEYS).withColumn(
        "snapshot_time", F.timestamp_seconds("snapshot_ts")
    )


def snapshot_list(snapshots: DataFrame) -> DataFrame:
    """One row per snapshot with its position and neighbours in the region's order."""
    w = Window.partitionBy(*REGION).orderBy("snapshot_ts")
    return (
        snapshots.select(*SNAPSHOT_KEYS)
        .distinct()
        .select(
            *SNAPSHOT_KEYS,
            F.row_number().over(w).alias("idx"),
            F.lag("snapshot_ts").over(w).alias("prev_snapshot_ts"),
            F.lead("snapshot_ts").over(w).alias("next_snapshot_ts"),
        )
    )


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Rows of each region's snapshot with the greatest snapshot_ts."""
    latest = snapshots.groupBy(*REGION).agg(F.max("snapshot_ts").alias("snapshot_ts"))
    return snapshots.join(latest, SNAPSHOT_KEYS, "left_semi")


def backfill_listings(snapshots: DataFrame) -> DataFrame:
    """The listings table as each region's latest refresh left it, typed."""
    return cast_listing_text(latest_snapshots(snapshots))


def event_first_last_seen(snapshots: DataFrame) -> DataFrame:
    return (
        snapshots.where(F.col("event_tid").isNotNull())
        .groupBy("event_tid")
        .agg(
            F.min("snapshot_ts").alias("first_seen_ts"),
            F.max("snapshot_ts").alias("last_seen_ts"),
            F.count_distinct(*SNAPSHOT_KEYS).alias("snapshots"),
            F.count_distinct(*REGION).alias("regions"),
            F.count("*").alias("row_count"),
        )
    )


EVENT_FIRST_LAST_SEEN_SQL = """
select event_tid, min(snapshot_ts) as first_seen_ts, max(snapshot_ts) as last_seen_ts,
  count(distinct (country, state, snapshot_ts)) as snapshots, count(distinct (country, state)) as regions,
  count(*) as row_count
from listing_snapshots where event_tid is not null group by event_tid
"""


def snapshot_sizes(snapshots: DataFrame) -> DataFrame:
    stray = ~(
        F.col("venue_country_code").eqNullSafe(F.col("country"))
        & F.col("venue_state_code").eqNullSafe(F.col("state"))
    )
    return snapshots.groupBy(*SNAPSHOT_KEYS).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("event_tid").alias("distinct_events"),
        F.count_if(F.col("segment") == "Music").alias("music_rows"),
        F.count_if("presale").alias("presale_rows"),
        F.count_if(stray).alias("stray_rows"),
        F.count_if(F.col("event_tid").isNull()).alias("null_id_rows"),
    )


SNAPSHOT_SIZES_SQL = """
select country, state, snapshot_ts, count(*) as row_count, count(distinct event_tid) as distinct_events,
  count(*) filter (where segment = 'Music') as music_rows, count(*) filter (where presale) as presale_rows,
  count(*) filter (where venue_country_code is distinct from country or venue_state_code is distinct from state) as stray_rows,
  count(*) filter (where event_tid is null) as null_id_rows
from listing_snapshots group by all
"""


def _row_fingerprint() -> Column:
    """Fingerprint of a row's 21 listing columns, NULLs told apart by position."""
    return F.xxhash64(F.to_json(F.struct(*LISTING_COLUMNS)))


def snapshot_diff(snapshots: DataFrame) -> DataFrame:
    """Per snapshot after a region's first: ids added, removed, changed and kept."""
    content = (
        snapshots.where(F.col("event_tid").isNotNull())
        .groupBy(*SNAPSHOT_KEYS, "event_tid")
        .agg(F.array_sort(F.collect_set(_row_fingerprint())).alias("content"))
    )
    snaps = snapshot_list(snapshots)
    moved = (
        content.join(snaps.where(F.col("next_snapshot_ts").isNotNull()), SNAPSHOT_KEYS)
        .select(*REGION, F.col("next_snapshot_ts").alias("snapshot_ts"), "event_tid",
                F.col("content").alias("prev_content"))
    )
    paired = content.join(moved, [*SNAPSHOT_KEYS, "event_tid"], "full_outer")
    counts = paired.groupBy(*SNAPSHOT_KEYS).agg(
        F.count_if(F.col("prev_content").isNull()).alias("added"),
        F.count_if(F.col("content").isNull()).alias("removed"),
        F.count_if(F.col("content").isNotNull() & F.col("prev_content").isNotNull()
                   & (F.col("content") != F.col("prev_content"))).alias("changed"),
        F.count_if(F.col("content") == F.col("prev_content")).alias("kept"),
    )
    zero = F.lit(0).cast("bigint")
    return (
        snaps.where(F.col("prev_snapshot_ts").isNotNull())
        .join(counts, SNAPSHOT_KEYS, "left")
        .select(
            *SNAPSHOT_KEYS,
            "prev_snapshot_ts",
            *[F.coalesce(c, zero).alias(c) for c in ("added", "removed", "changed", "kept")],
        )
    )


HISTORY_ATTRIBUTES = [
    "event_name",
    "event_start_utc_date_time",
    "event_start_local_date",
    "event_start_local_time",
    "segment",
    "genre",
    "sub_genre",
    "promoter",
    "venue_tid",
]


def listing_change_history(snapshots: DataFrame) -> DataFrame:
    """Versions of each (region, event id): maximal runs of consecutive snapshots with one tuple.

    A snapshot where the id is missing, or shows several tuples, closes the
    version; ``valid_to`` is the region's next snapshot after the version's last.
    """
    per = (
        snapshots.where(F.col("event_tid").isNotNull())
        .groupBy(*SNAPSHOT_KEYS, "event_tid")
        .agg(
            F.count_distinct(F.to_json(F.struct(*HISTORY_ATTRIBUTES))).alias("tuples"),
            F.first(F.struct(*HISTORY_ATTRIBUTES)).alias("attrs"),
        )
        .withColumn("key", F.to_json("attrs"))
    )
    snaps = snapshot_list(snapshots)
    per = per.join(snaps.select(*SNAPSHOT_KEYS, "idx"), SNAPSHOT_KEYS)
    w = Window.partitionBy(*REGION, "event_tid").orderBy("idx")
    single = F.col("tuples") == 1
    starts = (
        ~F.coalesce(F.lag(single).over(w), F.lit(False))
        | (F.lag("idx").over(w) != F.col("idx") - 1)
        | (F.lag("key").over(w) != F.col("key"))
    )
    marked = per.withColumn("starts", starts.cast("int")).withColumn(
        "version", F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    versions = (
        marked.where(single)
        .groupBy(*REGION, "event_tid", "version")
        .agg(
            F.min("snapshot_ts").alias("valid_from"),
            F.max("idx").alias("last_idx"),
            F.first("attrs").alias("attrs"),
        )
    )
    after = snaps.select(*REGION, (F.col("idx") - 1).alias("last_idx"), F.col("snapshot_ts").alias("valid_to"))
    return versions.join(after, [*REGION, "last_idx"], "left").select(
        *REGION,
        "event_tid",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        *[F.col(f"attrs.{a}").alias(a) for a in HISTORY_ATTRIBUTES],
    )


def reschedules(snapshots: DataFrame) -> DataFrame:
    """Moves of an event's local start date between its successive appearances in a region."""
    per = (
        snapshots.where(F.col("event_tid").isNotNull())
        .groupBy(*SNAPSHOT_KEYS, "event_tid")
        .agg(
            F.count_distinct("event_start_local_date").alias("dates"),
            F.max("event_start_local_date").alias("local_date"),
        )
        .where(F.col("dates") == 1)
    )
    w = Window.partitionBy(*REGION, "event_tid").orderBy("snapshot_ts")
    moved = per.withColumn("from_date", F.lag("local_date").over(w)).where(
        F.col("from_date").isNotNull() & (F.col("from_date") != F.col("local_date"))
    )
    return moved.select(
        *REGION,
        "event_tid",
        "from_date",
        F.col("local_date").alias("to_date"),
        F.col("snapshot_ts").alias("seen_ts"),
        F.date_diff(F.try_to_date("local_date", "yyyy-MM-dd"), F.try_to_date("from_date", "yyyy-MM-dd"))
        .cast("bigint")
        .alias("days_moved"),
    )


RESCHEDULES_SQL = """
with per as (
  select country, state, snapshot_ts, event_tid, max(event_start_local_date) as d
  from listing_snapshots where event_tid is not null
  group by all having count(distinct event_start_local_date) = 1),
l as (select *, lag(d) over (partition by country, state, event_tid order by snapshot_ts) as p from per)
select country, state, event_tid, p as from_date, d as to_date, snapshot_ts as seen_ts,
  date_diff('day', cast(p as date), cast(d as date)) as days_moved
from l where p is not null and p <> d
"""


def vanished_events(snapshots: DataFrame) -> DataFrame:
    """Ids that drop out of a region's next snapshot while still inside its listed horizon."""
    start = F.col("event_start_utc_date_time")
    per = (
        snapshots.where(F.col("event_tid").isNotNull())
        .groupBy(*SNAPSHOT_KEYS, "event_tid")
        .agg(F.max(start).alias("last_start"))
    )
    snaps = snapshot_list(snapshots).where(F.col("next_snapshot_ts").isNotNull())
    horizon = snapshots.groupBy(*SNAPSHOT_KEYS).agg(F.max(start).alias("n_max_start"))
    nxt = snaps.join(
        horizon.withColumnRenamed("snapshot_ts", "next_snapshot_ts"), [*REGION, "next_snapshot_ts"]
    ).withColumn(
        "n_cutoff",
        F.concat(F.date_format(F.date_add(utc_day(F.col("next_snapshot_ts")), 1), "yyyy-MM-dd"), F.lit(" 00:00:00")),
    )
    candidates = per.join(nxt, SNAPSHOT_KEYS).where(
        (F.col("last_start") >= F.col("n_cutoff")) & (F.col("last_start") <= F.col("n_max_start"))
    )
    present = per.select(*REGION, F.col("snapshot_ts").alias("next_snapshot_ts"), "event_tid")
    return candidates.join(present, [*REGION, "next_snapshot_ts", "event_tid"], "left_anti").select(
        *REGION,
        "event_tid",
        F.col("next_snapshot_ts").alias("missing_from_ts"),
        F.col("snapshot_ts").alias("last_seen_ts"),
        "last_start",
    )


VANISHED_EVENTS_SQL = """
with per as (
  select country, state, snapshot_ts, event_tid, max(event_start_utc_date_time) as last_start
  from listing_snapshots where event_tid is not null group by all),
snaps as (
  select country, state, snapshot_ts,
    lead(snapshot_ts) over (partition by country, state order by snapshot_ts) as n
  from (select distinct country, state, snapshot_ts from listing_snapshots)),
hz as (select country, state, snapshot_ts, max(event_start_utc_date_time) as m from listing_snapshots group by all)
select p.country, p.state, p.event_tid, s.n as missing_from_ts, p.snapshot_ts as last_seen_ts, p.last_start
from per p join snaps s using (country, state, snapshot_ts)
join hz h on h.country = p.country and h.state = p.state and h.snapshot_ts = s.n
where p.last_start >= strftime(cast(to_timestamp(s.n) at time zone 'UTC' as date) + 1, '%Y-%m-%d') || ' 00:00:00'
  and p.last_start <= h.m
  and not exists (select 1 from per q where q.country = p.country and q.state = p.state
                  and q.snapshot_ts = s.n and q.event_tid = p.event_tid)
"""


def _valid_days(snapshots: DataFrame) -> DataFrame:
    """Per snapshot, the UTC days on which it is its region's latest snapshot."""
    snaps = snapshot_list(snapshots)
    last_day = snaps.agg(F.max(utc_day(F.col("snapshot_ts"))).alias("last_day"))
    until = F.coalesce(F.date_sub(utc_day(F.col("next_snapshot_ts")), 1), F.col("last_day"))
    return (
        snaps.crossJoin(F.broadcast(last_day))
        .withColumn("first", utc_day(F.col("snapshot_ts")))
        .withColumn("until", until)
        .where(F.col("until") >= F.col("first"))
        .select(*SNAPSHOT_KEYS, F.explode(F.sequence("first", "until")).alias("snapshot_day"))
    )


def music_genre_trend(snapshots: DataFrame) -> DataFrame:
    """The genre mart as it read at the end of each archived day.

    Counts are taken per snapshot first and only those small counts are
    spread over the days each snapshot was current, then summed per day.
    """
    per = (
        snapshots.where(F.col("segment") == "Music")
        .groupBy(*SNAPSHOT_KEYS, "genre")
        .agg(F.count("event_tid").alias("events"))
    )
    return (
        per.join(_valid_days(snapshots), SNAPSHOT_KEYS)
        .groupBy("snapshot_day", "genre")
        .agg(F.sum("events").cast("bigint").alias("events"))
    )


def top_genre_by_city_trend(snapshots: DataFrame) -> DataFrame:
    """The city mart as it read at the end of each archived day."""
    per = (
        marts.classified(snapshots)
        .groupBy(*SNAPSHOT_KEYS, *marts.PLACE, "segment", "genre")
        .agg(F.count("event_tid").alias("events"))
    )
    daily = (
        per.join(_valid_days(snapshots), SNAPSHOT_KEYS)
        .groupBy("snapshot_day", *marts.PLACE, "segment", "genre")
        .agg(F.sum("events").cast("bigint").alias("events"))
    )
    w = Window.partitionBy("snapshot_day", *marts.PLACE).orderBy(F.col("events").desc(), "segment", "genre")
    return (
        daily.withColumn("rn", F.row_number().over(w))
        .where(F.col("rn") == 1)
        .select("snapshot_day", *marts.PLACE, "segment", "genre", "events")
    )


def region_freshness(
    regions: DataFrame, snapshots: DataFrame, now: dt.datetime = dt.datetime(2026, 6, 1), stale_hours: float = 36
) -> DataFrame:
    """Per requested region: archived snapshots, the last one, and whether it is stale.

    ``now`` is a UTC wall-clock time.
    """
    now_s = int(now.replace(tzinfo=dt.timezone.utc).timestamp())
    stats = snapshots.groupBy(*REGION).agg(
        F.count_distinct("snapshot_ts").alias("snapshots"), F.max("snapshot_ts").alias("last_snapshot_ts")
    )
    hours = ((F.lit(now_s) - F.col("last_snapshot_ts")) / 3600).cast("double")
    return (
        regions.select(*REGION)
        .distinct()
        .join(stats, REGION, "left")
        .select(
            *REGION,
            F.coalesce("snapshots", F.lit(0).cast("bigint")).alias("snapshots"),
            "last_snapshot_ts",
            hours.alias("hours_since"),
            (F.col("last_snapshot_ts").isNull() | (hours > stale_hours)).alias("stale"),
        )
    )


REGION_FRESHNESS_SQL = """
with r as (select distinct country, state from regions),
s as (select country, state, count(distinct snapshot_ts) as snapshots, max(snapshot_ts) as last_snapshot_ts
      from listing_snapshots group by all)
select r.country, r.state, coalesce(s.snapshots, 0) as snapshots, s.last_snapshot_ts,
  (epoch(timestamptz '2026-06-01 00:00:00+00') - s.last_snapshot_ts) / 3600.0 as hours_since,
  s.last_snapshot_ts is null or (epoch(timestamptz '2026-06-01 00:00:00+00') - s.last_snapshot_ts) / 3600.0 > 36 as stale
from r left join s using (country, state)
"""

MUSIC_GENRE_TREND_SQL = """
with snaps as (
  select country, state, snapshot_ts,
    lead(snapshot_ts) over (partition by country, state order by snapshot_ts) as n
  from (select distinct country, state, snapshot_ts from listing_snapshots)),
bounds as (select max(cast(to_timestamp(snapshot_ts) at time zone 'UTC' as date)) as last_day from listing_snapshots),
days as (
  select s.country, s.state, s.snapshot_ts, unnest(generate_series(
    cast(to_timestamp(s.snapshot_ts) at time zone 'UTC' as date),
    coalesce(cast(to_timestamp(s.n) at time zone 'UTC' as date) - 1, b.last_day), interval 1 day)) as d
  from snaps s, bounds b)
select cast(d as date) as snapshot_day, genre, count(event_tid) as events
from days join listing_snapshots l using (country, state, snapshot_ts)
where l.segment = 'Music' group by all
"""


_TYPED_TEXT_COLUMNS = """
  event_name, event_tid,
  try_strptime(public_sale_start_date_time, '%Y-%m-%d %H:%M:%S') as public_sale_start_date_time,
  presale,
  try_strptime(event_start_utc_date_time, '%Y-%m-%d %H:%M:%S') as event_start_utc_date_time,
  cast(try_strptime(event_start_local_date, '%Y-%m-%d') as date) as event_start_local_date,
  event_start_local_time, event_timezone, segment, genre, sub_genre, promoter, venue_name, venue_tid,
  venue_timezone, venue_city_name, venue_state_name, venue_state_code, venue_country_name,
  venue_country_code, number_of_attractions
"""

LOAD_ARCHIVE_SQL = f"""
select {_TYPED_TEXT_COLUMNS}, country, state, snapshot_ts, to_timestamp(snapshot_ts) as snapshot_time
from listing_snapshots
"""

BACKFILL_LISTINGS_SQL = f"""
select {_TYPED_TEXT_COLUMNS} from listing_snapshots s
where snapshot_ts = (select max(snapshot_ts) from listing_snapshots t
                     where t.country = s.country and t.state = s.state)
"""

REPLACE_REGIONS_SQL = f"""
with latest as ({BACKFILL_LISTINGS_SQL.replace("select ", "select s.country as r_country, s.state as r_state, ", 1)})
select * exclude (r_country, r_state) from latest
union all
select * from listings l
where not exists (select 1 from latest b where b.r_country = l.venue_country_code and b.r_state = l.venue_state_code)
"""

DELETE_REGIONS_SQL = """
select * from listings l
where not exists (select 1 from regions r where r.country = l.venue_country_code and r.state = l.venue_state_code)
"""

_SNAPSHOTS_ORDERED = """
snaps as (
  select country, state, snapshot_ts,
    lag(snapshot_ts) over (partition by country, state order by snapshot_ts) as prev_ts,
    row_number() over (partition by country, state order by snapshot_ts) as idx
  from (select distinct country, state, snapshot_ts from listing_snapshots))
"""

SNAPSHOT_DIFF_SQL = f"""
with {_SNAPSHOTS_ORDERED},
content as (
  select country, state, snapshot_ts, event_tid,
    list_sort(list_distinct(list(to_json(struct_pack({", ".join(LISTING_COLUMNS)}))))) as c
  from listing_snapshots where event_tid is not null group by all),
pairs as (
  select s.country, s.state, s.snapshot_ts, s.prev_ts, cur.event_tid as cur_id, cur.c as cur_c,
         prv.event_tid as prev_id, prv.c as prev_c
  from snaps s
  join content cur on cur.country = s.country and cur.state = s.state and cur.snapshot_ts = s.snapshot_ts
  left join content prv on prv.country = s.country and prv.state = s.state and prv.snapshot_ts = s.prev_ts
       and prv.event_tid = cur.event_tid
  where s.prev_ts is not null),
cur_counts as (
  select country, state, snapshot_ts, prev_ts,
    count(*) filter (where prev_id is null and cur_id is not null) as added,
    count(*) filter (where cur_id is not null and prev_id is not null and cur_c <> prev_c) as changed,
    count(*) filter (where cur_id is not null and prev_id is not null and cur_c = prev_c) as kept
  from pairs where snapshot_ts is not null group by all),
gone as (
  select s.country, s.state, s.snapshot_ts, count(prv.event_tid) as removed
  from snaps s join content prv on prv.country = s.country and prv.state = s.state and prv.snapshot_ts = s.prev_ts
  where not exists (select 1 from content cur where cur.country = s.country and cur.state = s.state
                    and cur.snapshot_ts = s.snapshot_ts and cur.event_tid = prv.event_tid)
  group by all)
select s.country, s.state, s.snapshot_ts, s.prev_ts as prev_snapshot_ts,
  coalesce(c.added, 0) as added, coalesce(g.removed, 0) as removed,
  coalesce(c.changed, 0) as changed, coalesce(c.kept, 0) as kept
from snaps s
left join cur_counts c on c.country = s.country and c.state = s.state and c.snapshot_ts = s.snapshot_ts
left join gone g on g.country = s.country and g.state = s.state and g.snapshot_ts = s.snapshot_ts
where s.prev_ts is not null
"""

LISTING_CHANGE_HISTORY_SQL = f"""
with {_SNAPSHOTS_ORDERED},
per as (
  select country, state, snapshot_ts, event_tid,
    count(distinct to_json(struct_pack({", ".join(HISTORY_ATTRIBUTES)}))) as tuples,
    min(to_json(struct_pack({", ".join(HISTORY_ATTRIBUTES)}))) as k
  from listing_snapshots where event_tid is not null group by all),
seq as (
  select p.*, s.idx,
    lag(p.tuples) over w as prev_tuples, lag(s.idx) over w as prev_idx, lag(p.k) over w as prev_k
  from per p join snaps s using (country, state, snapshot_ts)
  window w as (partition by p.country, p.state, p.event_tid order by s.idx)),
marked as (
  select *, sum(case when prev_tuples is distinct from 1 or prev_idx <> idx - 1 or prev_k <> k then 1 else 0 end)
    over (partition by country, state, event_tid order by idx rows between unbounded preceding and current row) as v
  from seq),
versions as (
  select country, state, event_tid, v, min(snapshot_ts) as valid_from, max(idx) as last_idx, any_value(k) as k
  from marked where tuples = 1 group by all)
select v.country, v.state, v.event_tid, v.valid_from, s.snapshot_ts as valid_to, s.snapshot_ts is null as is_current,
  json_extract_string(v.k, '$.event_name') as event_name,
  json_extract_string(v.k, '$.event_start_utc_date_time') as event_start_utc_date_time,
  json_extract_string(v.k, '$.event_start_local_date') as event_start_local_date,
  json_extract_string(v.k, '$.event_start_local_time') as event_start_local_time,
  json_extract_string(v.k, '$.segment') as segment, json_extract_string(v.k, '$.genre') as genre,
  json_extract_string(v.k, '$.sub_genre') as sub_genre, json_extract_string(v.k, '$.promoter') as promoter,
  json_extract_string(v.k, '$.venue_tid') as venue_tid
from versions v left join snaps s on s.country = v.country and s.state = v.state and s.idx = v.last_idx + 1
"""
