"""Landed feed pages: choose the usable response of every page and read its totals.

A page is fetched one or more times per refresh run. The usable response of
(run_id, page_number) is the attempt with HTTP 200 whose whole body is one JSON document;
among several, the latest ``fetched_at`` and then the highest ``fetch_id`` wins.
Only pages below ``max(1, min(5, totalPages of page 0))`` belong to a run, like
the five-page cap of the fetcher. A run is complete when each of those pages is
usable and holds ``_embedded.events``, or when page 0 reports 0 elements.

Plan: responses are repartitioned by ``run_id`` exactly once and then parsed into
VARIANT, so parsing is spread over all tasks even where a few files hold all
bodies. Unusable ones rank last and are dropped with the other attempts. Choosing the
attempt of each page and reading the run's page-0 totals are windows over that
same partitioning, so all of a run's decisions take one shuffle of the bodies.
A run holds a handful of pages, so no partition grows with a region's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee.functions.variant import array_at, json_document
from marquee.schema import MAX_PAGES
from marquee.session import cut_lineage

RUN_COLUMNS = ["run_id", "country", "state", "as_of", "run_ts"]


def landed_pages(feed_pages: DataFrame) -> DataFrame:
    """One row per (run_id, page_number) with a usable response, with its run's facts.

    Columns: run_id, country, state, as_of, run_ts, page_number, fetch_id,
    fetched_at, doc (VARIANT), total_pages, total_elements, has_events, events
    (this page's), has_page0, pages_expected, in_cap, run_complete.
    """
    ok = (
        feed_pages.where(F.col("http_status") == 200)
        .select(*RUN_COLUMNS, "page_number", "fetch_id", "fetched_at", "body")
        .repartition("run_id")
        .withColumn("doc", json_document(feed_pages.sparkSession, "body"))
        .drop("body")
    )
    latest = [F.col("doc").isNotNull().desc(), F.col("fetched_at").desc(), F.col("fetch_id").desc()]
    by_page = Window.partitionBy("run_id", "page_number").orderBy(*latest)
    chosen = ok.withColumn("rn", F.row_number().over(by_page)).where((F.col("rn") == 1) & F.col("doc").isNotNull()).drop("rn")
    events = array_at(F.col("doc"), "$._embedded.events")
    pages = chosen.select(
        "*",
        F.try_variant_get("doc", "$.page.totalPages", "bigint").alias("total_pages"),
        F.try_variant_get("doc", "$.page.totalElements", "bigint").alias("total_elements"),
        events.isNotNull().alias("has_events"),
        F.coalesce(F.array_size(events).cast("bigint"), F.lit(0).cast("bigint")).alias("events"),
    )
    run = Window.partitionBy("run_id")
    page0 = F.col("page_number") == 0
    p0_pages = F.max(F.when(page0, F.col("total_pages"))).over(run)
    p0_elements = F.max(F.when(page0, F.col("total_elements"))).over(run)
    expected = F.greatest(
        F.lit(1).cast("bigint"),
        F.least(F.lit(MAX_PAGES).cast("bigint"), F.coalesce(p0_pages, F.lit(0).cast("bigint"))),
    )
    facts = pages.select(
        "*",
        F.max(page0).over(run).alias("has_page0"),
        expected.alias("pages_expected"),
        p0_elements.alias("p0_total_elements"),
    ).withColumn("in_cap", F.col("page_number") < F.col("pages_expected"))
    with_events = F.sum(F.when(F.col("in_cap") & F.col("has_events"), 1).otherwise(0)).over(run)
    complete = (with_events == F.col("pages_expected")) | F.coalesce(F.col("p0_total_elements") == 0, F.lit(False))
    return facts.withColumn("run_complete", F.col("has_page0") & complete)


def run_status(landed: DataFrame) -> DataFrame:
    """Per run with a usable page 0: page-0 totals, cap, pages and events received, completeness.

    ``landed`` is :func:`landed_pages`; the aggregation reuses its run_id
    partitioning, so it adds no shuffle.
    """
    return (
        landed.where("has_page0")
        .groupBy("run_id")
        .agg(
            F.first(F.when(F.col("page_number") == 0, F.struct(*RUN_COLUMNS[1:])), ignorenulls=True).alias("r"),
            F.max(F.when(F.col("page_number") == 0, F.col("total_pages"))).alias("total_pages"),
            F.max(F.when(F.col("page_number") == 0, F.col("total_elements"))).alias("total_elements"),
            F.first("pages_expected").alias("pages_expected"),
            F.count_if("in_cap").alias("pages_usable"),
            F.coalesce(F.sum(F.when(F.col("in_cap"), F.col("events"))), F.lit(0)).cast("bigint").alias(
                "events_received"
            ),
            F.first("run_complete").alias("complete"),
        )
        .select("run_id", *[F.col(f"r.{c}").alias(c) for c in RUN_COLUMNS[1:]], "total_pages",
                "total_elements", "pages_expected", "pages_usable", "events_received", "complete")
    )


def pages_in_cap(landed: DataFrame) -> DataFrame:
    """Usable pages of runs with a usable page 0, below their run's page cap."""
    return landed.where(F.col("has_page0") & F.col("in_cap"))


def land_pages(feed_pages: DataFrame) -> DataFrame:
    """One row per usable page within its run's cap, with totals and completeness."""
    attempts = feed_pages.groupBy("run_id", "page_number").agg(F.count("*").alias("attempts"))
    return (
        pages_in_cap(landed_pages(feed_pages))
        .join(attempts, ["run_id", "page_number"])
        .select(
            "run_id",
            "country",
            "state",
            "as_of",
            "run_ts",
            "page_number",
            "fetch_id",
            "attempts",
            "total_pages",
            "total_elements",
            "events",
            "run_complete",
        )
    )


def unparsable_responses(feed_pages: DataFrame) -> DataFrame:
    """Landed 200 responses whose body is missing or is not valid JSON."""
    return feed_pages.where(
        (F.col("http_status") == 200) & json_document(feed_pages.sparkSession, "body").isNull()
    ).select("fetch_id", "run_id", "country", "state", "page_number", "attempt", "fetched_at")


def page_metadata(feed_pages: DataFrame) -> DataFrame:
    """Per run: what page 0 announced and what was received within the cap."""
    return run_status(landed_pages(feed_pages)).select(
        "run_id",
        "country",
        "state",
        "run_ts",
        "total_pages",
        "total_elements",
        "pages_expected",
        "pages_usable",
        "events_received",
        "complete",
    )


def unnest_events(feed_pages: DataFrame) -> DataFrame:
    """One row per raw event of every usable page within the cap, all runs.

    Keeps the requested region, the page and the 0-based position; an event
    listed on two pages gives two rows. ``event`` is the element as VARIANT.
    """
    return (
        pages_in_cap(landed_pages(feed_pages))
        .select(
            "run_id",
            "country",
            "state",
            "as_of",
            "run_ts",
            "page_number",
            "run_complete",
            F.posexplode(array_at(F.col("doc"), "$._embedded.events")).alias("pos", "event"),
        )
    )


def unnest_events_json(feed_pages: DataFrame) -> DataFrame:
    """:func:`unnest_events` with each event re-serialised as JSON text."""
    return unnest_events(feed_pages).select(
        "run_id",
        "country",
        "state",
        "run_ts",
        "page_number",
        F.col("pos").cast("int").alias("pos"),
        F.to_json("event").alias("event_json"),
    )


def run_audit(feed_pages: DataFrame, late_after_hours: int = 1) -> DataFrame:
    """Per run: attempts, failures, unparsable bodies, repeats, late rows, completeness."""
    late = F.col("fetched_at") > F.col("run_ts") + F.make_dt_interval(F.lit(0), F.lit(late_after_hours))
    counts = feed_pages.groupBy("run_id").agg(
        F.first("country").alias("country"),
        F.first("state").alias("state"),
        F.first("run_ts").alias("run_ts"),
        F.count("*").alias("attempts"),
        F.count_if(F.col("http_status") != 200).alias("failed"),
        F.count_if((F.col("http_status") == 200) & json_document(feed_pages.sparkSession, "body").isNull()).alias(
            "unparsable"
        ),
        (F.count("*") - F.count_distinct("fetch_id")).alias("repeated"),
        F.count_if(late).alias("late"),
    )
    status = run_status(landed_pages(feed_pages)).select("run_id", "pages_usable", "complete")
    return (
        counts.join(status, "run_id", "left")
        .select(
            "run_id",
            "country",
            "state",
            "run_ts",
            "attempts",
            "failed",
            "unparsable",
            "repeated",
            "late",
            F.coalesce("pages_usable", F.lit(0).cast("bigint")).alias("pages_usable"),
            F.coalesce("complete", F.lit(False)).alias("complete"),
        )
    )


def refetch_incomplete_runs(feed_pages: DataFrame, most_attempts: int = 4) -> DataFrame:
    """The page requests to send again so that incomplete runs become complete.

    A run needs the pages that page 0 announces, within the cap, or just page 0
    while that isn't usable. ``reason`` says why a page is missing from the run:
    'missing' (nothing landed), 'no_events' (usable, but without an event list),
    'failed' or 'unreadable' (its latest response had another status than 200,
    or a body that isn't one JSON document). ``retry`` is false once a page has
    had ``most_attempts`` requests.
    """
    landed = landed_pages(feed_pages)
    usable = landed.select("run_id", "page_number", "has_events")
    status = run_status(landed).select("run_id", "complete", "pages_expected")
    tried = feed_pages.groupBy("run_id", "page_number").agg(
        F.count_distinct("fetch_id").alias("attempts"),
        F.max_by("http_status", F.struct("fetched_at", "fetch_id")).alias("last_status"),
    )
    runs = feed_pages.groupBy("run_id").agg(*[F.first(c).alias(c) for c in ("country", "state", "as_of")])
    expected = F.coalesce("pages_expected", F.lit(1)).cast("int")
    needed = (
        runs.join(status, "run_id", "left")
        .where(~F.coalesce("complete", F.lit(False)))
        .withColumn("page_number", F.explode(F.sequence(F.lit(0), expected - 1)))
    )
    reason = (
        F.when(F.col("attempts").isNull(), "missing").when(F.col("has_events").isNotNull(), "no_events")
        .when(F.col("last_status") == 200, "unreadable").otherwise("failed")
    )
    attempts = F.coalesce("attempts", F.lit(0)).cast("bigint")
    page = ["run_id", "page_number"]
    return needed.join(usable, page, "left").join(tried, page, "left").where(~F.coalesce("has_events", F.lit(False))).select(
        *page, "country", "state",
        F.concat(F.date_format(F.date_add("as_of", 1), "yyyy-MM-dd"), F.lit("T00:00:00Z")).alias("start_date_time"),
        reason.alias("reason"), attempts.alias("attempts"), (attempts < most_attempts).alias("retry"),
    )


def schema_profile(events: DataFrame) -> DataFrame:
    """Every path and JSON type found in ``events`` (run_id, page_number, pos, run_ts, event), with its number of events.

    Documents are walked level by level, all events at once: one round for each
    level of nesting, in which objects and arrays are unpacked into their values.
    Columns: path, kind, events, first_run_ts, last_run_ts.
    """
    spark, keys = events.sparkSession, ["run_id", "page_number", "pos", "run_ts"]
    type_name = F.schema_of_variant("value")
    kind = F.when(type_name.startswith("OBJECT"), "object").when(type_name.startswith("ARRAY"), "array")
    for name, value in (("STRING", "string"), ("BOOLEAN", "boolean"), ("VOID", "null")):
        kind = kind.when(type_name == name, value)
    level = events.select(*keys, F.lit("$").alias("path"), F.col("event").alias("value"))
    found = None
    while True:
        level = cut_lineage(level.withColumn("kind", kind.otherwise("number")))
        seen = level.select(*keys, "path", "kind").distinct().groupBy("path", "kind").agg(
            F.count("*").alias("events"), F.min("run_ts").alias("first_run_ts"), F.max("run_ts").alias("last_run_ts")
        )
        found = seen if found is None else found.unionByName(seen)
        inner = level.where(F.col("kind").isin("object", "array"))
        if inner.isEmpty():
            return found
        parts = inner.alias("outer").lateralJoin(spark.tvf.variant_explode(F.col("value").outer()).alias("part"))
        step = F.when(F.col("outer.kind") == "array", "[]").otherwise(F.concat(F.lit("."), F.col("part.key")))
        level = parts.select(
            *[F.col(f"outer.{k}").alias(k) for k in keys], F.concat("outer.path", step).alias("path"), F.col("part.value").alias("value")
        )


def late_landings(feed_pages: DataFrame) -> DataFrame:
    """Responses that landed after a newer run of the same region had already landed.

    A 200 response (one per fetch_id) is late when some 200 response of the
    same region belongs to a run with a greater run_ts and landed earlier.

    Plan: per region, runs sorted by run_ts give, for each run_ts, the earliest
    landing of any strictly newer run (a window over runs, not pages); rows that
    landed after it are the late ones. All their newer runs landed between that
    first landing and the row's own, so the count joins runs on (region, UTC day
    of first landing) over the days of that span: a bucketed range join whose
    pairs grow with the lateness, never with all runs of a region. It doesn't
    matter when the newer runs claim to have started.
    """
    ok = feed_pages.where(F.col("http_status") == 200).dropDuplicates(["fetch_id"])
    runs = ok.groupBy("country", "state", "run_id").agg(
        F.max("run_ts").alias("run_ts"), F.min("fetched_at").alias("first_landing")
    )
    by_ts = runs.groupBy("country", "state", "run_ts").agg(
        F.min("first_landing").alias("ts_first_landing")
    )
    newer_first = Window.partitionBy("country", "state").orderBy(F.col("run_ts").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    bound = by_ts.select(
        "country", "state", "run_ts",
        F.min("ts_first_landing").over(newer_first).alias("newer_first_landing"),
    )
    late = ok.join(bound, ["country", "state", "run_ts"]).where(
        F.col("newer_first_landing") < F.col("fetched_at")
    )
    late = late.withColumn(
        "day", F.explode(F.sequence(_utc_day("newer_first_landing"), _utc_day("fetched_at")))
    )
    other = runs.select(
        "country", "state",
        _utc_day("first_landing").alias("day"),
        F.col("run_id").alias("o_run"),
        F.col("run_ts").alias("o_ts"),
        F.col("first_landing").alias("o_first"),
    )
    return (
        late.join(other, ["country", "state", "day"])
        .where((F.col("o_ts") > F.col("run_ts")) & (F.col("o_first") < F.col("fetched_at")))
        .groupBy("fetch_id", "run_id", "country", "state", "page_number", "run_ts", "fetched_at")
        .agg(F.count_distinct("o_run").alias("newer_runs"))
    )


def _utc_day(c: str):
    """Days since 1970-01-01 of an instant, in UTC whatever the session zone."""
    return F.floor(F.unix_seconds(F.col(c)) / 86400).cast("int")


# Reference SQL (DuckDB) for the landed-page rules. ``json_type`` is NULL for
# an absent path and 'NULL' for an explicit JSON null, which mirrors the
# VARIANT reading above.
LANDED_SQL_CTES = """
usable as (
  select * from (
    select fetch_id, run_id, country, state, as_of, run_ts, page_number, fetched_at, body,
      row_number() over (partition by run_id, page_number order by fetched_at desc, fetch_id desc) as rn
    from feed_pages where http_status = 200 and coalesce(json_valid(body), false))
  where rn = 1),
facts as (
  select *,
    try_cast(json_extract(body, '$.page.totalPages') as bigint) as total_pages,
    try_cast(json_extract(body, '$.page.totalElements') as bigint) as total_elements,
    coalesce(json_type(body, '$._embedded.events') = 'ARRAY', false) as has_events,
    coalesce(case when json_type(body, '$._embedded.events') = 'ARRAY'
                  then cast(json_array_length(body, '$._embedded.events') as bigint) end, 0) as events
  from usable),
page0 as (
  select run_id, country, state, as_of, run_ts, total_pages as p0_pages, total_elements as p0_elements,
    greatest(1, least(5, coalesce(total_pages, 0))) as pages_expected
  from facts where page_number = 0),
capped as (
  select f.*, p.pages_expected from facts f join page0 p using (run_id) where f.page_number < p.pages_expected),
status as (
  select p.run_id, p.country, p.state, p.as_of, p.run_ts, p.p0_pages as total_pages, p.p0_elements as total_elements,
    p.pages_expected, count(c.run_id) as pages_usable, coalesce(sum(c.events), 0) as events_received,
    count(c.run_id) filter (where c.has_events) = p.pages_expected or coalesce(p.p0_elements = 0, false) as complete
  from page0 p left join capped c using (run_id)
  group by p.run_id, p.country, p.state, p.as_of, p.run_ts, p.p0_pages, p.p0_elements, p.pages_expected),
raw_events as (
  select c.run_id, c.country, c.state, c.as_of, c.run_ts, c.page_number, c.fetch_id, s.complete as run_complete,
    cast(t.i as int) as pos, json_extract(c.body, '$._embedded.events[' || t.i || ']') as e
  from capped c join status s using (run_id), range(0, c.events) t(i))
"""

LAND_PAGES_SQL = f"""
with {LANDED_SQL_CTES},
attempts as (select run_id, page_number, count(*) as attempts from feed_pages group by all)
select c.run_id, c.country, c.state, c.as_of, c.run_ts, c.page_number, c.fetch_id, a.attempts,
  c.total_pages, c.total_elements, c.events, s.complete as run_complete
from capped c join status s using (run_id) join attempts a using (run_id, page_number)
"""

PAGE_METADATA_SQL = f"""
with {LANDED_SQL_CTES}
select run_id, country, state, run_ts, total_pages, total_elements, pages_expected, pages_usable,
  events_received, complete
from status
"""

RUN_AUDIT_SQL = f"""
with {LANDED_SQL_CTES},
counts as (
  select run_id, any_value(country) as country, any_value(state) as state, any_value(run_ts) as run_ts,
    count(*) as attempts, count(*) filter (where http_status <> 200) as failed,
    count(*) filter (where http_status = 200 and not coalesce(json_valid(body), false)) as unparsable,
    count(*) - count(distinct fetch_id) as repeated,
    count(*) filter (where fetched_at > run_ts + interval 1 hour) as late
  from feed_pages group by run_id)
select c.*, coalesce(s.pages_usable, 0) as pages_usable, coalesce(s.complete, false) as complete
from counts c left join status s using (run_id)
"""

UNPARSABLE_RESPONSES_SQL = """
select fetch_id, run_id, country, state, page_number, attempt, fetched_at from feed_pages
where http_status = 200 and not coalesce(json_valid(body), false)
"""
