"""The refresh job: landed pages in, listings, archive, quarantine and marts out.

For every requested region (exact codes, case matters) the *effective run* is
its latest run, by (run_ts, run_id), that is complete and whose events all
pass validation. The job then

1. checks the request list and fails on a malformed request before any write;
2. assesses the runs of the requested regions and stores what it found, rejected
   events with their rules included; bodies are read again only for chosen runs.
   If the last assessment was of the same landed pages, it is taken as it is;
3. stages the flat batch of the effective runs, so all sinks read the same rows;
4. archives one snapshot per effective run;
5. replaces the refreshed regions in listings: rows whose venue region equals a
   refreshed region are removed and every batch row is added, including rows
   whose venue lies in another region;
6. brings both marts up to date.

Restarts: every step replaces what an earlier attempt wrote and touches nothing
else, so a stopped job is simply run again. Rows that a run brings into another
region have a partition of their own there (see :mod:`marquee.plans.sinks`):
they are never added twice, and the neighbour's rows are never rewritten. A list
of jobs says which have ended. A job that stopped is taken up again if no other
started since; otherwise the refresh starts anew, also when the same runs were
loaded before, so it restores a region whose rows went missing meanwhile.

Each job keeps its runs, the rows it removed and those it added. From these the
marts can be updated without reading the whole table, and a region's part of the
refresh can be taken back (see :mod:`marquee.plans.undo`).
"""

from __future__ import annotations

import dataclasses
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.variant import array_at, is_string, json_document, text
from marquee.operators import flatten
from marquee.operators.checks import well_formed
from marquee.plans import archive, sinks, summaries
from marquee.plans.archive import StopRequested
from marquee.schema import LISTING_COLUMNS, REGION_PARTITION
from marquee.sources import feed
from marquee.sources.tables import requested_regions

RUN_KEYS = ["run_id", "country", "state", "as_of", "run_ts"]
EVENT_KEYS = ["run_id", "page_number", "pos"]


@dataclasses.dataclass(frozen=True)
class RefreshPaths:
    listings: str
    archive: str
    quarantine: str
    marts: str
    work: str

    @classmethod
    def under(cls, root: str) -> RefreshPaths:
        root = root.rstrip("/")
        return cls(*(f"{root}/{name}" for name in ("listings", "archive", "quarantine", "marts", "work")))


# Planning -----------------------------------------------------------------


def malformed_requests(regions: DataFrame) -> DataFrame:
    """Requests whose codes are empty, contain blanks or lower-case letters."""
    return regions.where(~(well_formed("country") & well_formed("state")))


def assess_runs(feed_pages: DataFrame) -> DataFrame:
    """One row per run with a usable page 0: is it complete, are all its events valid, which responses hold it.

    Columns: RUN_KEYS, complete, good (complete and without rejected events),
    pages (page_number and fetch_id of the usable responses within the cap) and
    rejects (page_number, pos, event_tid, rules and fetch_id of each rejected
    event; a run has at most five pages of events).

    Bodies are shuffled once, by run, to choose each page's response; unnesting
    the events and summing them up per run needs no further shuffle.
    """
    listed = feed.pages_in_cap(feed.landed_pages(feed_pages)).select(
        *RUN_KEYS, "page_number", "fetch_id", "run_complete",
        F.posexplode_outer(array_at(F.col("doc"), "$._embedded.events")).alias("pos", "event"),
    )
    event = F.col("event")
    reject = F.struct(
        "page_number", F.col("pos").cast("int").alias("pos"),
        F.when(is_string(event, "$.id"), text(event, "$.id")).alias("event_tid"), "rules", "fetch_id",
    )
    broken = F.col("pos").isNotNull() & (F.array_size("rules") > 0)
    runs = flatten.with_rules(listed).groupBy("run_id").agg(
        F.first(F.when(F.col("page_number") == 0, F.struct(*RUN_KEYS[1:])), ignorenulls=True).alias("run"),
        F.first("run_complete").alias("complete"),
        F.array_sort(F.collect_set(F.struct("page_number", "fetch_id"))).alias("pages"),
        F.collect_list(F.when(broken, reject)).alias("rejects"),
    )
    good = F.col("complete") & (F.size("rejects") == 0)
    return runs.select("run_id", "run.*", "complete", good.alias("good"), "pages", "rejects")


def effective_runs(runs: DataFrame, regions: DataFrame) -> DataFrame:
    """Per requested region, its latest good run (run_ts, then run_id)."""
    good = runs.where("good").join(requested_regions(regions), ["country", "state"], "left_semi")
    return sinks.latest_of(good, ["country", "state"], F.struct("run_ts", "run_id"))


def batch_events(feed_pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Raw events (VARIANT) of the given assessed runs, with EVENT_KEYS and the snapshot keys.

    Only the responses that the runs consist of are read; copies of a response count once.
    """
    chosen = runs.select(
        "run_id", "country", "state", F.unix_seconds("run_ts").alias("snapshot_ts"), F.explode("pages").alias("page")
    ).select("run_id", "country", "state", "snapshot_ts", "page.*")
    bodies = feed_pages.select("fetch_id", "body").join(chosen, "fetch_id").dropDuplicates(["fetch_id"])
    keys = ["run_id", "page_number", "country", "state", "snapshot_ts"]
    docs = bodies.select(*keys, json_document(feed_pages.sparkSession, "body").alias("doc"))
    return docs.select(*keys, F.posexplode(array_at(F.col("doc"), "$._embedded.events")).alias("pos", "event"))


def flat_batch(feed_pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Flat rows (dates as text) of the given assessed runs, with EVENT_KEYS and the snapshot keys."""
    events = batch_events(feed_pages, runs)
    return events.select(*EVENT_KEYS, "country", "state", "snapshot_ts", *flatten.flat_columns(F.col("event")))


def refreshed_listings(listings: DataFrame, batch: DataFrame, refreshed: DataFrame) -> DataFrame:
    """The listings table as replacing the ``refreshed`` regions by the typed ``batch`` would leave it; nothing is written."""
    gone = refreshed.select(*[F.col(c).alias(k) for c, k in zip(("country", "state"), REGION_PARTITION)])
    return listings.join(gone, REGION_PARTITION, "left_anti").select(*LISTING_COLUMNS).unionByName(batch.select(*LISTING_COLUMNS))


def refresh_effect(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per venue region, how two states of the listings differ.

    Columns: country, state, rows_before, rows_after, then by distinct event id
    ids_added, ids_removed, ids_changed and ids_kept (an id is kept if it has the
    same set of distinct rows), and emptied. Rows are digested before they are
    shuffled, and summed up per id before they are summed up per region.
    """
    row = F.md5(F.to_json(F.struct(*LISTING_COLUMNS), {"ignoreNullFields": "false"}))
    both = [
        side.select(*[F.col(c).alias(k) for c, k in zip(REGION_PARTITION, ("country", "state"))], "event_tid", row.alias("row"), F.lit(late).alias("late"))
        for side, late in ((before, False), (after, True))
    ]
    late, counted = F.col("late"), ("rows_before", "rows_after")
    per_id = both[0].unionByName(both[1]).groupBy("country", "state", "event_tid").agg(
        F.count_if(~late).alias("rows_before"), F.count_if(late).alias("rows_after"),
        F.array_sort(F.collect_set(F.when(~late, F.col("row")))).alias("old"),
        F.array_sort(F.collect_set(F.when(late, F.col("row")))).alias("new"),
    )
    named, had, has = F.col("event_tid").isNotNull(), F.col("rows_before") > 0, F.col("rows_after") > 0
    same = F.col("old") == F.col("new")
    return per_id.groupBy("country", "state").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in counted],
        F.count_if(named & ~had).alias("ids_added"),
        F.count_if(named & ~has).alias("ids_removed"),
        F.count_if(named & had & has & ~same).alias("ids_changed"),
        F.count_if(named & had & has & same).alias("ids_kept"),
    ).withColumn("emptied", had & ~has)


# Running ------------------------------------------------------------------

JOBS_SCHEMA = "number bigint, job string, runs string, before string, ended boolean"


def _content(pages: DataFrame) -> str:
    """Names exactly these landed pages, in whatever order; bodies are hashed, not parsed."""
    hashes = [F.sum(h("*").cast("decimal(38,0)")) for h in (F.xxhash64, F.hash)]
    return str(tuple(pages.agg(F.count("*"), *hashes).first()))


def _take_up(spark: SparkSession, path: str, runs: str) -> tuple[int, str, str | None]:
    """(number, job, state before it): the last job if it stopped while loading the same runs, else a new one."""
    last = None
    if sinks.is_committed(spark, path):
        log = spark.read.schema(JOBS_SCHEMA).parquet(path)
        last = log.orderBy(F.desc("number"), F.desc("ended")).first()
    if last and not last.ended and last.runs == runs:
        return last.number, last.job, last.before
    before = last.job if last and last.ended else None
    job = (last.number + 1 if last else 1, uuid.uuid4().hex, before)
    _note(spark, path, *job[:2], runs, before, ended=False)
    return job


def _note(spark: SparkSession, path: str, number: int, job: str, runs: str, before: str | None, ended: bool) -> None:
    row = spark.createDataFrame([(number, job, runs, before, ended)], JOBS_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(path)


def refresh_regions(
    spark: SparkSession,
    regions: DataFrame,
    feed_pages: DataFrame,
    paths: RefreshPaths,
    stop_after: str | None = None,
    strict: bool = False,
    since=None,
    update_marts: bool = False,
) -> dict:
    """Run the whole refresh; return a summary of what was done.

    Malformed requests (empty codes, blanks, lower case) are reported in the
    summary; with ``strict`` they fail the job before anything is written.
    Either way codes are matched exactly, so a malformed request only ever
    refreshes the region it literally names.

    ``stop_after`` names a step ('quarantine', 'stage', 'archive', 'listings',
    'marts') after which the job raises :class:`StopRequested`, to exercise restarts.

    ``since`` (a date) limits the landed pages considered to runs dated on or
    after it; with landed pages partitioned by run date this prunes the scan to
    recent days instead of the whole landing history. By default every landed
    run is considered, which is exact whatever the age of a region's last run.

    With ``update_marts`` the marts are updated from the rows removed and added,
    where they show the table as the last job left it; otherwise, and by
    default, they are rebuilt from the whole table.
    """

    def done(step: str) -> None:
        if stop_after == step:
            raise StopRequested(step)

    # As many as the request list has.
    bad = [tuple(r) for r in malformed_requests(regions).select("country", "state").distinct().collect()]
    if bad and strict:
        raise ValueError(f"malformed region requests, nothing written: {bad}")
    pages = feed_pages if since is None else feed_pages.where(F.col("as_of") >= F.lit(since))
    pages = pages.join(requested_regions(regions), ["country", "state"], "left_semi")

    source = _content(pages)
    last = sinks.read_assessments(spark, paths.quarantine).agg(F.max(F.struct("assessment", "source")).alias("of")).first().of
    assessed = last.assessment if last else 0
    if not last or last.source != source:
        assessed += 1
        sinks.write_assessment(assess_runs(pages).withColumn("source", F.lit(source)), paths.quarantine, assessed)
    runs = sinks.read_assessments(spark, paths.quarantine).where(F.col("assessment") == assessed)
    done("quarantine")

    effective = effective_runs(runs, regions)
    eff_rows = effective.select("country", "state", "run_id").collect()  # one row per refreshed region
    content = effective.agg(F.count("*"), F.sum(F.xxhash64("country", "state", "run_id", "pages").cast("decimal(38,0)")))
    number, job, before = _take_up(spark, f"{paths.work}/jobs", f"{paths.listings} {tuple(content.first())}")
    stage = f"{paths.work}/{job}"

    if not sinks.is_committed(spark, f"{stage}/batch"):
        sinks.overwrite_table(effective.select("country", "state", "run_id"), f"{stage}/runs")
        sinks.overwrite_table(flat_batch(pages, effective), f"{stage}/batch")
    flat = spark.read.parquet(f"{stage}/batch")
    typed, type_rejects = flatten.type_listings(flat)
    sinks.overwrite_table(type_rejects, f"{stage}/type_rejects")
    done("stage")

    archive.write_snapshots(flat, paths.archive, "run_id")
    done("archive")

    refreshed = [(r.country, r.state) for r in eff_rows]
    replace_regions(spark, typed, refreshed, paths.listings, f"{stage}/removed", "run_id")
    done("listings")

    removed = sinks.read_stored_listings(spark, f"{stage}/removed")
    if not (update_marts and summaries.update(spark, paths.marts, job, before, removed, typed)):
        summaries.rebuild(spark, paths.marts, job, sinks.read_listings_table(spark, paths.listings))
    done("marts")
    _note(spark, f"{paths.work}/jobs", number, job, "", before, ended=True)
    return {"job": job, "regions": len(eff_rows), "malformed_requests": bad}


def part_within(regions: set[tuple[str, str]], run: str | None = None) -> Column:
    """Part of each batch row when the ``regions`` (as partition values) are replaced: their own, or that of ``run``."""
    within = F.concat_ws("/", *[sinks.code_key(c) for c in REGION_PARTITION]).isin(["/".join(r) for r in regions])
    return F.when(within, F.lit(sinks.OWN)).otherwise(F.col(run).cast("string") if run else F.lit("batch"))


def replace_regions(
    spark: SparkSession,
    batch: DataFrame,
    refreshed: list[tuple[str, str]],
    listings_path: str,
    removed_path: str | None = None,
    run: str | None = None,
) -> None:
    """Listings := listings without rows of ``refreshed`` venue regions, plus ``batch``.

    Rows with venues in other regions go to partitions of their own there, named
    after the value of the column ``run``; they replace what an earlier batch of
    that name brought. All batch rows are written first, then what they replace
    is cleared. With ``removed_path`` the rows that go are kept there; a
    repeated call keeps those of the first.
    """
    regions = {sinks.region_key(*r) for r in refreshed}
    keys, part = [sinks.code_key(c) for c in REGION_PARTITION], part_within(regions, run)
    new = {tuple(r) for r in batch.select(*keys, part).distinct().collect()}  # as many as regions, and runs with rows elsewhere
    old = {held for held in sinks.listing_parts(spark, listings_path) if held[:2] in regions or held in new}
    if removed_path and not sinks.is_committed(spark, removed_path):
        names = spark.createDataFrame(sorted(old), "country_key string, state_key string, part string")
        stored = spark.read.schema(sinks.STORED_LISTINGS).parquet(listings_path)
        sinks.overwrite_table(stored.join(names, sinks.LISTING_PARTS, "left_semi"), removed_path)
    sinks.write_parts(batch, part, listings_path)
    sinks.clear_parts(spark, listings_path, sorted(old - new))


# Reference SQL (DuckDB): effective runs and the refreshed listings table.
EFFECTIVE_RUNS_SQL_CTE = """
bad_runs as (select distinct run_id from ruled where len(rules) > 0),
good_runs as (
  select s.* from status s
  where s.complete and s.run_id not in (select run_id from bad_runs)
    and exists (select 1 from regions r where r.country = s.country and r.state = s.state)),
effective as (
  select * from (select *, row_number() over (partition by country, state order by run_ts desc, run_id desc) as rn
                 from good_runs) where rn = 1)
"""

REFRESH_REGIONS_SQL = flatten.feed_sql(
    "," + EFFECTIVE_RUNS_SQL_CTE.strip() + "\n"
    "select " + ", ".join(LISTING_COLUMNS) + " from listings l where not exists (select 1 from effective f "
    "where f.country = l.venue_country_code and f.state = l.venue_state_code)\n"
    "union all select " + ", ".join(LISTING_COLUMNS) + " from typed where run_id in (select run_id from effective)"
).replace("\n,", ",\n", 1)

APPEND_LISTINGS_SQL = flatten.feed_sql(
    "," + EFFECTIVE_RUNS_SQL_CTE.strip() + "\n"
    "select " + ", ".join(LISTING_COLUMNS) + " from listings\n"
    "union all select " + ", ".join(LISTING_COLUMNS) + " from typed where run_id in (select run_id from effective)"
).replace("\n,", ",\n", 1)

ARCHIVE_SNAPSHOT_SQL = flatten.feed_sql(
    ", good as (select run_id from status where complete and run_id not in "
    "(select distinct run_id from ruled where len(rules) > 0))\n"
    "select " + ", ".join(LISTING_COLUMNS) + ", country, state, cast(epoch(run_ts) as bigint) as snapshot_ts "
    "from flat where run_id in (select run_id from good)"
).replace("\n,", ",\n", 1)

REFRESH_ONE_REGION_SQL = REFRESH_REGIONS_SQL.replace(
    "from regions r where", "from (select 'VR' as country, 'MG' as state) r where"
)
