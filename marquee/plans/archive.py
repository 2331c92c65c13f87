"""The archive of flat batches: one partition for each region and snapshot, old ones packed together.

Snapshots are written under the UTC day of their run: (period, country, state,
snapshot), where the snapshot's name holds its run time and run, so two runs of
one second stay apart and archiving a run again replaces it. One file or more
for every run piles up small files, so :func:`compact` rewrites old snapshots as
packs, partitions with one file for each region.

A small log says which packs are complete and which partitions they stand for.
Readers skip those partitions and packs that the log doesn't name yet, so every
row counts once whatever step a compaction stopped at; the next one finishes it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marquee.plans.sinks import clear_partitions, code_key, is_committed, key_code, replace_partitions
from marquee.schema import LISTING_COLUMNS, SNAPSHOTS_SCHEMA

KEYS = ["period", "country_key", "state_key", "snapshot"]
STORED = StructType(
    [f for f in SNAPSHOTS_SCHEMA.fields if f.name not in ("country", "state")] + [StructField(k, StringType()) for k in KEYS]
)
LOG_SCHEMA = "pack string, covers array<string>, cleared boolean"


def write_snapshots(rows: DataFrame, path: str, run: str | None = None) -> None:
    """Archive flat batches (21 text columns, country, state, snapshot_ts), leaving other snapshots alone.

    ``run`` names the column that tells runs of the same second apart. A
    snapshot that is archived again is replaced, so repeated jobs add nothing.
    """
    ts = F.col("snapshot_ts")
    keys = {
        "period": F.date_format(F.date_from_unix_date(F.floor(ts / 86400).cast("int")), "yyyy-MM-dd"),
        "country_key": code_key("country"),
        "state_key": code_key("state"),
        "snapshot": F.concat_ws("-", ts.cast("string"), *([F.col(run).cast("string")] if run else [])),
    }
    finish_clearing(rows.sparkSession, path)
    stored = rows.select(*LISTING_COLUMNS, "snapshot_ts", *[c.alias(k) for k, c in keys.items()])
    replace_partitions(stored, path, KEYS, compression="gzip")


def _log(spark: SparkSession, path: str) -> dict[str, tuple[list[str], bool]]:
    """Complete packs: the partitions that each stands for, and whether those are gone. One entry for every compaction."""
    log = f"{path}-packs"
    rows = spark.read.schema(LOG_SCHEMA).parquet(log).collect() if is_committed(spark, log) else []
    return {r.pack: (r.covers, any(x.cleared for x in rows if x.pack == r.pack)) for r in rows}


def _note(spark: SparkSession, path: str, pack: str, covers: list[str], cleared: bool) -> None:
    spark.createDataFrame([(pack, covers, cleared)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}-packs")


def _live(stored: DataFrame, log: dict) -> DataFrame:
    """Rows that count: those of complete packs, and of partitions that no pack stands for."""
    replaced = [c for covers, cleared in log.values() if not cleared for c in covers]
    place = F.concat_ws("/", "period", "snapshot")
    complete = ~F.col("period").startswith("pack-") | F.col("period").isin(list(log))
    return stored.where(complete & ~F.col("period").isin(replaced) & ~place.isin(replaced))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive's rows with the 21 text columns, country, state and snapshot_ts."""
    codes = {"country": key_code("country_key").alias("country"), "state": key_code("state_key").alias("state")}
    rows = _live(spark.read.schema(STORED).parquet(path), _log(spark, path))
    return rows.select(*[codes.get(f.name, F.col(f.name)) for f in SNAPSHOTS_SCHEMA.fields])


class StopRequested(RuntimeError):
    """Raised after a named step when a caller asks a job to stop there."""


def compact(
    spark: SparkSession, path: str, now: dt.datetime, min_age_days: int = 30, most_packs: int = 12, stop_after: str | None = None
) -> None:
    """Pack all snapshots at least ``min_age_days`` old at ``now`` (UTC wall clock) into one file for each region.

    Younger snapshots keep their files. Once there are ``most_packs`` packs they
    are packed again with the rest. The steps, after which ``stop_after`` can
    stop the job, are 'write' (the new pack, not yet counted), 'log' (it counts,
    and what it replaces doesn't) and 'clear' (the replaced partitions are empty).
    """
    finish_clearing(spark, path)
    log = _log(spark, path)
    packs = sorted(set(log) - {c for covers, _ in log.values() for c in covers})
    limit = int(now.replace(tzinfo=dt.timezone.utc).timestamp()) - min_age_days * 86400
    stored = spark.read.schema(STORED).parquet(path)
    loose = stored.where(~F.col("period").startswith("pack-"))
    # One row for each archived day, and for the snapshots of the one day that the limit may cut.
    days = loose.groupBy("period").agg(F.min("snapshot_ts").alias("first"), F.max("snapshot_ts").alias("last"))
    days = days.where(F.col("first") <= limit).collect()
    covers = [d.period for d in days if d.last <= limit]
    cut = [d.period for d in days if d.last > limit]
    some = loose.where(F.col("period").isin(cut) & (F.col("snapshot_ts") <= limit)).select("period", "snapshot").distinct()
    covers += [f"{r.period}/{r.snapshot}" for r in some.collect()] if cut else []
    if not covers:
        return
    covers += packs if len(packs) >= most_packs else []
    pack = f"pack-{len(log):06d}"
    old = stored.where(F.col("period").isin(covers) | F.concat_ws("/", "period", "snapshot").isin(covers))
    replace_partitions(old.withColumns({"period": F.lit(pack), "snapshot": F.lit("all")}), path, KEYS, compression="gzip")
    _stop("write", stop_after)
    _note(spark, path, pack, covers, cleared=False)
    _stop("log", stop_after)
    _clear(spark, path, pack, covers)
    _stop("clear", stop_after)


def _stop(step: str, stop_after: str | None) -> None:
    if step == stop_after:
        raise StopRequested(step)


def finish_clearing(spark: SparkSession, path: str) -> None:
    """Empty what complete packs stand for, where an earlier compaction stopped before that.

    Done before anything is written, so that no new snapshot lands in a partition that is to be emptied.
    """
    for pack, (covers, cleared) in _log(spark, path).items():
        if not cleared:
            _clear(spark, path, pack, covers)


def _clear(spark: SparkSession, path: str, pack: str, covers: list[str]) -> None:
    """Empty the partitions that a pack stands for, whole days at once, and note that they are gone."""
    whole = [(c,) for c in covers if "/" not in c]
    places = F.concat_ws("/", "period", "snapshot")
    some = spark.read.schema(STORED).parquet(path).where(places.isin([c for c in covers if "/" in c]))
    parts = [tuple(r) for r in some.select(*KEYS).distinct().collect()] if len(whole) < len(covers) else []
    clear_partitions(spark, path, KEYS, whole + parts)
    _note(spark, path, pack, covers, cleared=True)
