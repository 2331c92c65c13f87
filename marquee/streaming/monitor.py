"""Hourly health of landed responses, maintained by a streaming aggregation.

Windows are UTC clock hours of ``fetched_at``. There is no watermark, so a row
that lands days late still updates its hour: the state keeps one small row per
(hour, region). The query runs in update mode; each micro-batch writes the
windows it changed into its own ``batch_id`` partition of the result table,
replacing that partition if the batch is replayed after a restart, so the
table never double counts. Reading takes the newest version of each window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import conf

KEYS = ["window_start", "country", "state"]


def landing_counts(landed: DataFrame, late_after_hours: int = 1) -> DataFrame:
    late = F.col("fetched_at") > F.col("run_ts") + F.make_dt_interval(F.lit(0), F.lit(late_after_hours))
    return landed.groupBy(F.window("fetched_at", "1 hour").start.alias("window_start"), "country", "state").agg(
        F.count("*").alias("attempts"),
        F.count_if(F.col("http_status") != 200).alias("failed"),
        F.count_if(late).alias("late"),
    )


def _write_versions(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )

    return write


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_landing_monitor(
    landed_stream: DataFrame, result_path: str, checkpoint: str, available_now: bool = True, rocksdb: bool = True
):
    """Start the monitor; returns the StreamingQuery.

    With ``rocksdb`` the window state lives in RocksDB on local disk instead of
    the JVM heap, since without a watermark it keeps every (hour, region).
    """
    spark = landed_stream.sparkSession
    if rocksdb:
        with conf(spark, {"spark.sql.streaming.stateStore.providerClass": ROCKSDB}):
            return _start(landed_stream, result_path, checkpoint, available_now)
    return _start(landed_stream, result_path, checkpoint, available_now)


def _start(landed_stream: DataFrame, result_path: str, checkpoint: str, available_now: bool):
    writer = (
        landing_counts(landed_stream)
        .writeStream.outputMode("update")
        .foreachBatch(_write_versions(result_path))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_landing_monitor(spark: SparkSession, result_path: str) -> DataFrame:
    """Latest counts of every (hour, region) window."""
    rows = spark.read.schema(
        "window_start timestamp, country string, state string, attempts bigint, failed bigint, late bigint, "
        "batch_id bigint"
    ).parquet(result_path)
    latest = rows.groupBy(*KEYS).agg(
        F.max_by(F.struct("attempts", "failed", "late"), "batch_id").alias("v")
    )
    return latest.select(*KEYS, "v.attempts", "v.failed", "v.late")


LANDING_MONITOR_SQL = """
select time_bucket(interval 1 hour, fetched_at, timestamptz '1970-01-01 00:00:00+00') as window_start, country, state,
  count(*) as attempts, count(*) filter (where http_status <> 200) as failed,
  count(*) filter (where fetched_at > run_ts + interval 1 hour) as late
from feed_pages group by all
"""
