"""Streaming change feed: what each new run of a region adds, drops or changes.

Runs are judged as in :mod:`marquee.streaming.landed`, again whenever pages of
theirs land. After each micro-batch, every good run of the regions concerned is
held against the good run before it, and compared anew if either of the two has
changed or another run has come between them. The result of a comparison is one
row for the run, which holds all its changes and replaces earlier results, so a
late run corrects what was reported around it and the order of arrival doesn't
matter. A replayed batch replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from marquee.plans import refresh, sinks
from marquee.schema import LISTING_COLUMNS
from marquee.streaming.landed import REGION, absorb, latest_runs, start_batches

CHANGE = "event_tid: string, change: string, old_date: string, new_date: string"
COMPARED_SCHEMA = (
    "run_id bigint, country string, state string, previous_run_id bigint, versions string, "
    f"changes array<struct<{CHANGE}>>, batch_id bigint"
)
CONTENTS_SCHEMA = "run_id bigint, event_tid string, content array<string>, date string, batch_id bigint"


def event_contents(flat: DataFrame) -> DataFrame:
    """Per run and event id: the distinct rows, as digests, and the earliest local date."""
    row = F.md5(F.to_json(F.struct(*LISTING_COLUMNS), {"ignoreNullFields": "false"}))
    return flat.where(F.col("event_tid").isNotNull()).groupBy("run_id", "event_tid").agg(
        F.array_sort(F.collect_set(row)).alias("content"), F.min("event_start_local_date").alias("date")
    )


def compare_runs(pairs: DataFrame, contents: DataFrame) -> DataFrame:
    """``pairs`` (run_id, version, previous_run_id, previous_version, ...) with the changes from one run to the next."""
    facts = F.struct("content", "date")
    held = contents.select(F.col("run_id").alias("held_run"), F.col("batch_id").alias("held_version"), "event_tid", facts.alias("facts"))

    def side(run: str, version: str, name: str) -> DataFrame:
        same = (F.col(run) == F.col("held_run")) & (F.col(version) == F.col("held_version"))
        return pairs.where("previous_run_id is not null").join(held, same).select("run_id", "event_tid", F.col("facts").alias(name))

    both = side("run_id", "version", "new").unionByName(side("previous_run_id", "previous_version", "old"), allowMissingColumns=True)
    met = both.groupBy("run_id", "event_tid").agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("old", "new")])
    kind = (
        F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
        .when(F.col("old.content") != F.col("new.content"), "changed")
    )
    change = F.struct("event_tid", kind.alias("change"), F.col("old.date").alias("old_date"), F.col("new.date").alias("new_date"))
    # Two runs list at most 2,000 events together.
    found = met.where(kind.isNotNull()).groupBy("run_id").agg(F.collect_list(change).alias("changes"))
    return pairs.join(found, "run_id", "left").withColumn("changes", F.coalesce("changes", F.array().cast(f"array<struct<{CHANGE}>>")))


def compare_batch(spark: SparkSession, root: str, pages: DataFrame, batch_id: int) -> None:
    """Compare the runs whose own or previous content this micro-batch has changed."""
    runs = latest_runs(spark, f"{root}/quarantine").withColumnRenamed("assessment", "version")
    touched = runs.where(F.col("version") == batch_id)
    contents = event_contents(refresh.flat_batch(pages, touched.where("good"))).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    sinks.replace_partitions(contents, f"{root}/contents", ["batch_id"])
    contents = spark.read.schema(CONTENTS_SCHEMA).parquet(f"{root}/contents")

    order = Window.partitionBy(*REGION).orderBy("run_ts", "run_id")
    concerned = runs.join(touched.select(*REGION).distinct(), REGION, "left_semi")
    pairs = concerned.where("good").select(
        "run_id", *REGION, "version",
        F.lag("run_id").over(order).alias("previous_run_id"), F.lag("version").over(order).alias("previous_version"),
    ).unionByName(concerned.where("not good").select("run_id", *REGION), allowMissingColumns=True)
    pairs = pairs.withColumn("versions", F.concat_ws(",", "previous_run_id", "previous_version", "version"))
    known = read_compared(spark, root, before=batch_id).select("run_id", F.col("versions").alias("known"))
    new = pairs.join(known, "run_id", "left").where(~F.coalesce(F.col("known"), F.lit("")).eqNullSafe(F.col("versions"))).drop("known")
    compared = compare_runs(new, contents).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    sinks.replace_partitions(compared.select(*StructType.fromDDL(COMPARED_SCHEMA).names), f"{root}/compared", ["batch_id"])


def read_compared(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """Each run's latest comparison, or the latest made before a micro-batch."""
    if not sinks.exists(spark, f"{root}/compared"):
        return spark.createDataFrame([], COMPARED_SCHEMA)
    rows = spark.read.schema(COMPARED_SCHEMA).parquet(f"{root}/compared")
    return sinks.latest_of(rows if before is None else rows.where(F.col("batch_id") < before), "run_id", "batch_id")


def read_changes(spark: SparkSession, root: str) -> DataFrame:
    """The change feed: one row for every event that a run adds, removes or changes."""
    return read_compared(spark, root).select(
        "run_id", "previous_run_id", *REGION, F.explode("changes").alias("one")
    ).select("run_id", "one.event_tid", "previous_run_id", *REGION, "one.change", "one.old_date", "one.new_date")


def start_event_changes(spark: SparkSession, landed_stream: DataFrame, root: str, available_now: bool = True):
    """Start the change feed under ``root``, where it also keeps its checkpoint."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        pages = absorb(spark, batch, batch_id, f"{root}/staged", f"{root}/quarantine")
        compare_batch(spark, root, pages, batch_id)

    return start_batches(landed_stream, handle, f"{root}/checkpoint", available_now)
