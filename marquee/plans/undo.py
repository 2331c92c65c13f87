"""Take back one region's part of the latest refresh, as if the region had not been requested.

A refresh keeps its runs, its batch and the rows it removed. From these, and the
list of regions taken back so far, follows what every partition that such a
region had a part in must hold. So an undo that stopped can be repeated, and the
order in which regions are taken back makes no difference. Other partitions are
not touched.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import flatten
from marquee.plans import sinks, summaries
from marquee.plans.refresh import JOBS_SCHEMA, RefreshPaths, part_within
from marquee.schema import LISTING_COLUMNS, REGION_PARTITION

TAKEN_BACK_SCHEMA = "country string, state string"


def undo_region(spark: SparkSession, paths: RefreshPaths, country: str, state: str) -> bool:
    """Undo what the latest refresh did for one region; False, and nothing done, if it didn't refresh that region.

    The rows it removed come back and those its run added leave, also those with
    venues in other regions. Both marts are rebuilt. The refresh must have ended;
    rows appended to the region since then are lost. The archive keeps the run's
    snapshot.
    """
    if not sinks.is_committed(spark, f"{paths.work}/jobs"):
        return False
    last = spark.read.schema(JOBS_SCHEMA).parquet(f"{paths.work}/jobs").orderBy(F.desc("number"), F.desc("ended")).first()
    if not last.ended:
        raise ValueError("the latest refresh has not ended; run it again first")
    stage = f"{paths.work}/{last.job}"
    runs = {(r.country, r.state): r.run_id for r in spark.read.parquet(f"{stage}/runs").collect()}  # one for each region
    if (country, state) not in runs:
        return False
    taken = {(country, state)}
    if sinks.is_committed(spark, f"{stage}/taken_back"):
        taken |= {tuple(r) for r in spark.read.schema(TAKEN_BACK_SCHEMA).parquet(f"{stage}/taken_back").collect()}
    spark.createDataFrame([(country, state)], TAKEN_BACK_SCHEMA).coalesce(1).write.mode("append").parquet(f"{stage}/taken_back")
    _restore(spark, paths.listings, stage, runs, taken)
    summaries.rebuild(spark, paths.marts, uuid.uuid4().hex, sinks.read_listings_table(spark, paths.listings))
    return True


def _parts(rows: DataFrame, part: Column) -> set[tuple[str, str, str]]:
    """Partitions that the rows belong to: as many as regions, and runs with rows elsewhere."""
    return {tuple(r) for r in rows.select(*[sinks.code_key(c) for c in REGION_PARTITION], part).distinct().collect()}


def _restore(spark: SparkSession, path: str, stage: str, runs: dict, taken: set[tuple[str, str]]) -> None:
    """Give the partitions that the ``taken`` regions had a part in the rows they would have without them."""
    back = {sinks.region_key(*r) for r in taken}
    refreshed = {sinks.region_key(*r) for r in runs}
    theirs = F.col("run_id").isin([runs[r] for r in taken])
    batch = flatten.type_listings(spark.read.parquet(f"{stage}/batch"))[0]
    others, removed = batch.where(~theirs), sinks.read_stored_listings(spark, f"{stage}/removed")
    part = part_within(refreshed - back, "run_id")

    added, wanted = _parts(batch.where(theirs), part_within(refreshed, "run_id")), _parts(others, part)
    before = _parts(removed, F.col("part"))
    held = sinks.listing_parts(spark, path)
    concerned = added | {p for p in wanted | before | held if p[:2] in back}
    # What the other regions' refresh replaces stays replaced.
    returning = {p for p in before & concerned if p[:2] not in refreshed - back} - wanted

    def within(rows: DataFrame, part: Column, parts: set) -> DataFrame:
        names = spark.createDataFrame(sorted(parts), "country_key string, state_key string, part string")
        keys = {k: sinks.code_key(c) for k, c in zip(sinks.REGION_KEYS, REGION_PARTITION)}
        return rows.select(*LISTING_COLUMNS, *[c.alias(k) for k, c in keys.items()], part.alias("part")).join(
            names, sinks.LISTING_PARTS, "left_semi"
        )

    rows = within(others, part, wanted & concerned).unionByName(within(removed, F.col("part"), returning))
    sinks.write_parts(rows, F.col("part"), path)
    sinks.clear_parts(spark, path, sorted((held & concerned) - wanted - returning))
