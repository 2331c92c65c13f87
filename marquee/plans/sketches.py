"""Daily sketches of event ids per region, from which distinct events of any period are estimated.

A sketch has a few kilobytes at most, and the union of sketches is the sketch of
all their ids, each counted once. So a period is estimated from the stored days
alone, and adding a day again, or days in another order, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee.operators.approx import HLL_LG_K, event_key
from marquee.operators.history import REGION, utc_day
from marquee.plans.sinks import exists, replace_partitions
from marquee.session import cut_lineage, work_root

SCHEMA = "country string, state string, sketch binary, snapshot_day date"


def read_sketches(spark: SparkSession, path: str) -> DataFrame:
    """One row per region and day with archived rows: country, state, sketch, snapshot_day."""
    if not exists(spark, path):
        return spark.createDataFrame([], SCHEMA)
    return spark.read.schema(SCHEMA).parquet(path)


def add_days(spark: SparkSession, path: str, snapshots: DataFrame) -> None:
    """Add archive rows to the sketches of their days; of the stored days only these are read."""
    work_root(spark)
    new = cut_lineage(
        snapshots.groupBy(*REGION, utc_day(F.col("snapshot_ts")).alias("snapshot_day")).agg(
            F.hll_sketch_agg(event_key(), HLL_LG_K).alias("sketch")
        )
    )
    days = [r.snapshot_day for r in new.select("snapshot_day").distinct().collect()]
    known = read_sketches(spark, path).where(F.col("snapshot_day").isin(days))
    merged = new.unionByName(known).groupBy(*REGION, "snapshot_day").agg(F.hll_union_agg("sketch").alias("sketch"))
    replace_partitions(cut_lineage(merged.select(*REGION, "sketch", "snapshot_day")), path, ["snapshot_day"])


def distinct_events(sketches: DataFrame, days: int = 30) -> DataFrame:
    """Per region and stored day: distinct events of that day, and of the ``days`` calendar days that end with it.

    Estimates have a standard error of about 0.8 percent.
    """
    number = F.unix_date("snapshot_day")
    period = Window.partitionBy(*REGION).orderBy(number).rangeBetween(1 - days, 0)
    return sketches.select(
        *REGION, "snapshot_day",
        F.hll_sketch_estimate("sketch").cast("double").alias("day_events"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(period)).cast("double").alias("period_events"),
    )
