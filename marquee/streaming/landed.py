"""Streaming quarantine and refresh over landed pages arriving in any order.

Each micro-batch is handled in ``foreachBatch``. What it finds out is written
under the batch's number, and readers take the latest word on each run or
region, so a batch replayed after a restart from the checkpoint replaces its own
writes and changes nothing twice:

1. *Stage*: the batch's answered requests (HTTP 200) are kept with their bodies.
2. *Assess*: only runs that received pages are judged again, from all their
   pages so far, by the rules of the batch job. That also gives their rejected
   events, so the quarantine always equals the batch validation.
3. *Refresh*: the best good run of every requested region is compared with the
   one applied to it. A region takes new rows if a newer run became good, if a
   later response changed the applied run, or if it spoilt that run; with no
   good run left it gets back the rows it had before the stream. Rows that a run
   lists in other regions lie in partitions named after the run and leave with
   it. Applied runs are archived.

The listings end up as the batch refresh on the same pages leaves them.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import flatten
from marquee.plans import archive, refresh, sinks
from marquee.schema import FEED_PAGES_SCHEMA, LISTING_COLUMNS, REGION_PARTITION
from marquee.sources.tables import requested_regions

REGION = ["country", "state"]
APPLIED_SCHEMA = "country string, state string, run_id bigint, content bigint, batch_id bigint"


@dataclasses.dataclass(frozen=True)
class StreamPaths:
    staged: str
    quarantine: str
    archive: str
    listings: str
    applied: str
    base: str

    @classmethod
    def under(cls, root: str, listings: str | None = None) -> StreamPaths:
        root = root.rstrip("/")
        places = {f.name: f"{root}/{f.name}" for f in dataclasses.fields(cls)}
        return cls(**places | ({"listings": listings} if listings else {}))


def absorb(spark: SparkSession, batch: DataFrame, batch_id: int, staged: str, quarantine: str) -> DataFrame:
    """Keep a micro-batch's answered requests and judge its runs again; returns all pages staged so far."""
    answered = batch.where(F.col("http_status") == 200).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    sinks.replace_partitions(answered, staged, ["batch_id"])
    pages = spark.read.schema(f"{FEED_PAGES_SCHEMA}, batch_id bigint").parquet(staged)
    touched = pages.where(F.col("batch_id") == batch_id).select("run_id").distinct()
    pages = pages.drop("batch_id")
    sinks.write_assessment(refresh.assess_runs(pages.join(touched, "run_id", "left_semi")), quarantine, batch_id)
    return pages


def latest_runs(spark: SparkSession, quarantine: str) -> DataFrame:
    """Every run as it was judged last, without its rejected events."""
    return sinks.latest_of(sinks.read_assessments(spark, quarantine).drop("rejects"), "run_id", "assessment")


def refresh_batch(spark: SparkSession, paths: StreamPaths, regions: DataFrame, pages: DataFrame, batch_id: int) -> None:
    """Bring the listings of every region whose best good run has changed up to date."""
    content = F.xxhash64("run_id", "pages").alias("content")
    best = refresh.effective_runs(latest_runs(spark, paths.quarantine), regions)
    applied = spark.createDataFrame([], APPLIED_SCHEMA)
    if sinks.exists(spark, paths.applied):
        applied = spark.read.schema(APPLIED_SCHEMA).parquet(paths.applied).where(F.col("batch_id") < batch_id)
    old = sinks.latest_of(applied, REGION, "batch_id").select(
        *REGION, F.col("run_id").alias("old_run"), F.col("content").alias("old_content")
    )
    changed = (
        best.select(*REGION, "run_id", content).join(old, REGION, "full_outer")
        .where(~F.col("content").eqNullSafe(F.col("old_content")))
        .collect()  # at most one row per requested region
    )
    if not changed:
        return
    loaded = best.join(spark.createDataFrame([(r.run_id,) for r in changed], "run_id bigint"), "run_id", "left_semi")
    flat = refresh.flat_batch(pages, loaded).persist()
    archive.write_snapshots(flat, paths.archive, "run_id")

    typed, _ = flatten.type_listings(flat)
    left = [(r.country, r.state) for r in changed if r.run_id is None]
    restored = sinks.read_listings_table(spark, paths.base).join(
        spark.createDataFrame(left, ", ".join(f"{c} string" for c in REGION_PARTITION)), REGION_PARTITION, "left_semi"
    )
    rows = typed.select(*LISTING_COLUMNS, sinks.part_of_run().alias("part")).unionByName(
        restored.select(*LISTING_COLUMNS, F.lit(sinks.OWN).alias("part"))
    )
    new = {tuple(r) for r in rows.select(*[sinks.code_key(c) for c in REGION_PARTITION], "part").distinct().collect()}
    own = {(*sinks.region_key(r.country, r.state), sinks.OWN) for r in changed}
    former = {str(r.old_run) for r in changed if r.old_run is not None}
    replaced = {p for p in sinks.listing_parts(spark, paths.listings) if p in own or p[2] in former}
    sinks.write_parts(rows, F.col("part"), paths.listings)
    sinks.clear_parts(spark, paths.listings, sorted(replaced - new))
    flat.unpersist()

    now = [(r.country, r.state, r.run_id, r.content, batch_id) for r in changed]
    sinks.replace_partitions(spark.createDataFrame(now, APPLIED_SCHEMA), paths.applied, ["batch_id"])


def start_landed_processing(
    spark: SparkSession,
    landed_stream: DataFrame,
    paths: StreamPaths,
    checkpoint: str,
    regions: DataFrame | None = None,
    available_now: bool = True,
):
    """Start the stream: stage, assess and (when ``regions`` is given) refresh per micro-batch.

    The listings as they are at the first start are copied, so that regions can get their rows back.
    """
    wanted = requested_regions(regions) if regions is not None else None
    if wanted is not None:
        sinks.create_listings_table(spark, paths.listings)
        sinks.create_listings_table(spark, paths.base, sinks.read_listings_table(spark, paths.listings))

    def handle(batch: DataFrame, batch_id: int) -> None:
        pages = absorb(spark, batch, batch_id, paths.staged, paths.quarantine)
        if wanted is not None:
            refresh_batch(spark, paths, wanted, pages, batch_id)

    return start_batches(landed_stream, handle, checkpoint, available_now)


def start_batches(stream: DataFrame, handle, checkpoint: str, available_now: bool = True):
    """Hand every micro-batch to ``handle``: all that is there now, or new arrivals every minute."""
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
