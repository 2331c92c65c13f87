"""The history of listings as a table that new snapshots are merged into.

The table holds, per region and event id, *spans*: stretches of consecutive
snapshots in which the id showed the same attributes, or several at once (no
version then, but it has to be known when more rows for a snapshot turn up). A
span without an id stands for a snapshot itself, so a region's list of snapshots
and its spans are always replaced together.

A merge reads the new archive rows and the spans of their regions, never the
archive. Spans are cut where a new snapshot lies inside them, and only there;
the pieces and the new snapshots' own rows are then joined up again wherever they
are neighbours and alike. So snapshots can come in any order and grouping, split
versions when they are older than known ones, and change nothing when merged again.

Each merge writes the whole history of the regions it changes under its own
number. Readers take a region's highest number, so a merge that stops halfway
leaves every region with either its old or its new history, and can be repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee.operators.history import HISTORY_ATTRIBUTES, REGION
from marquee.plans.sinks import REGION_KEYS, clear_partitions, code_key, exists, key_code, overwrite_table, replace_partitions
from marquee.session import cut_lineage, fresh_dir

KEYS = ["merge", *REGION_KEYS]
ATTRIBUTES = ", ".join(f"{a}: string" for a in HISTORY_ATTRIBUTES)
SPAN = f"event_tid string, first_ts bigint, last_ts bigint, next_ts bigint, attrs struct<{ATTRIBUTES}>"
SPAN_COLUMNS = ["event_tid", "first_ts", "last_ts", "next_ts", "attrs"]
STORED = f"{SPAN}, merge bigint, country_key string, state_key string"


def _spans(spark: SparkSession, path: str) -> DataFrame:
    """Current spans of every region, with country, state and the merge that wrote them."""
    if not exists(spark, path):
        return spark.createDataFrame([], STORED).select(key_code("country_key").alias("country"), key_code("state_key").alias("state"), "*")
    rows = spark.read.schema(STORED).parquet(path)
    latest = rows.groupBy(*REGION_KEYS).agg(F.max("merge").alias("merge"))
    return rows.join(F.broadcast(latest), KEYS, "left_semi").select(key_code("country_key").alias("country"), key_code("state_key").alias("state"), "*")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """One row per version, with the columns of :func:`marquee.operators.history.listing_change_history`."""
    return _spans(spark, path).where("event_tid is not null and attrs is not null").select(
        *REGION, "event_tid", F.col("first_ts").alias("valid_from"), F.col("next_ts").alias("valid_to"),
        F.col("next_ts").isNull().alias("is_current"), "attrs.*",
    )


def merge_snapshots(spark: SparkSession, path: str, new_rows: DataFrame) -> None:
    """Merge archive rows into the history at ``path``, which is created if missing.

    Rows of a snapshot that is known already add to it.
    """
    tuples = F.collect_set(F.struct(*HISTORY_ATTRIBUTES))
    seen = new_rows.groupBy(*REGION, "snapshot_ts", "event_tid").agg(
        F.when(F.size(tuples) == 1, tuples[0]).alias("attrs")
    )
    # Read several times below: what the new rows are made from is worked out once.
    staged = fresh_dir(spark, "new_snapshots")
    overwrite_table(seen, staged)
    seen = spark.read.schema(seen.schema).parquet(staged)
    number = (spark.read.schema(STORED).parquet(path).agg(F.max("merge")).first()[0] or 0) + 1 if exists(spark, path) else 1
    spans = spliced(_spans(spark, path).select(*REGION, *SPAN_COLUMNS), seen)
    stored = spans.select(
        *SPAN_COLUMNS, F.lit(number).cast("bigint").alias("merge"),
        code_key("country").alias("country_key"), code_key("state").alias("state_key"),
    )
    replace_partitions(stored, path, KEYS)
    # Merges of which no region's current history is left; one row for every region and merge.
    kept = spark.read.schema(STORED).parquet(path).select(*KEYS).distinct().collect()
    newest = {tuple(region): merge for merge, *region in sorted(kept, key=lambda r: r.merge)}
    clear_partitions(spark, path, KEYS, [(m,) for m in sorted({r.merge for r in kept} - set(newest.values()))])


def spliced(spans: DataFrame, seen: DataFrame) -> DataFrame:
    """The new spans of every region in ``seen``.

    ``spans`` are the known ones; ``seen`` has a row for each new snapshot and id
    (also for a NULL id), with attrs NULL where the id showed several tuples.

    The list of snapshots, a row for each region and run, is sent to all tasks.
    Spans and new rows are dealt out by event id, so no task gets a whole region.
    """
    regions = seen.select(*REGION).distinct()
    spans = spans.join(F.broadcast(regions), REGION, "left_semi")
    new = seen.select(*REGION, F.col("snapshot_ts").alias("ts")).distinct().withColumn("new", F.lit(True))
    known = spans.where("event_tid is null").select(*REGION, F.col("first_ts").alias("ts"), F.lit(True).alias("known"))
    # All snapshots of a region, numbered in their order, and how many new ones there are up to each.
    order = Window.partitionBy(*REGION).orderBy("ts")
    snaps = cut_lineage(known.join(new, [*REGION, "ts"], "full_outer").select(
        *REGION, "ts", F.col("known").isNotNull().alias("known"), F.col("new").isNotNull().alias("new"),
        F.row_number().over(order).alias("at"), F.lead("ts").over(order).alias("next_ts"),
        F.count("new").over(order).cast("int").alias("upto"),
    ))
    cuts = snaps.where("new").groupBy(*REGION).agg(F.array_sort(F.collect_list(F.struct("at", "known"))).alias("cuts"))

    def numbered(rows: DataFrame, ts: str, name: str, *more: Column) -> DataFrame:
        places = snaps.select(*REGION, F.col("ts").alias(ts), F.col("at").alias(name), *more)
        return rows.join(F.broadcast(places), [*REGION, ts])

    before = (F.col("upto") - F.col("new").cast("int")).alias("before")
    placed = numbered(numbered(spans.where("event_tid is not null"), "first_ts", "first", before), "last_ts", "last", F.col("upto"))
    inside = F.slice("cuts", F.col("before") + 1, F.col("upto") - F.col("before"))
    placed = placed.join(F.broadcast(cuts), REGION).select(*REGION, "event_tid", "attrs", "first", "last", inside.alias("inside"))
    edges = F.concat(F.array(F.col("first") - 1), F.transform("inside", lambda c: c["at"]), F.array(F.col("last") + 1))
    between = F.transform(
        F.sequence(F.lit(0), F.size("inside")),
        lambda i: F.struct((F.get("edges", i) + 1).alias("first"), (F.get("edges", i + 1) - 1).alias("last")),
    )
    # What a span says about a new snapshot inside it holds only if that was part of the history before.
    points = F.transform(F.filter("inside", lambda c: c["known"]), lambda c: F.struct(c["at"].alias("first"), c["at"].alias("last")))
    whole = F.filter(between, lambda p: p["first"] <= p["last"])
    names = [*REGION, "event_tid", "first", "last", "attrs"]
    pieces = placed.withColumn("edges", edges).select(*REGION, "event_tid", "attrs", F.explode(F.concat(whole, points)).alias("p")).select(
        *REGION, "event_tid", "p.first", "p.last", "attrs"
    )
    found = numbered(seen.where("event_tid is not null").withColumnRenamed("snapshot_ts", "ts"), "ts", "first").withColumn("last", F.col("first"))
    # At a new snapshot, old and new rows count together; a row without attrs had several tuples already.
    tuples = F.collect_set("attrs")
    met = pieces.unionByName(found.select(*names)).repartition(*REGION, "event_tid").groupBy(*REGION, "event_tid", "first", "last").agg(
        F.when((F.size(tuples) == 1) & (F.count("attrs") == F.count("*")), tuples[0]).alias("attrs")
    )
    return _joined_up(met, snaps).unionByName(
        snaps.select(*REGION, F.lit(None).cast("string").alias("event_tid"), F.col("ts").alias("first_ts"), F.col("ts").alias("last_ts"),
                     "next_ts", F.lit(None).cast(f"struct<{ATTRIBUTES}>").alias("attrs"))
    )


def _joined_up(pieces: DataFrame, snaps: DataFrame) -> DataFrame:
    """Join neighbouring pieces that are alike, and turn snapshot numbers into times."""
    order = Window.partitionBy(*REGION, "event_tid").orderBy("first")

    def before(c: str) -> Column:
        return F.lag(c).over(order)

    apart = before("last").isNull() | (before("last") + 1 != F.col("first")) | ~before("attrs").eqNullSafe(F.col("attrs"))
    spans = pieces.withColumn("span", apart.cast("int")).withColumn("span", F.sum("span").over(order)).groupBy(
        *REGION, "event_tid", "span"
    ).agg(F.min("first").alias("first"), F.max("last").alias("last"), F.first("attrs").alias("attrs"))
    start = snaps.select(*REGION, F.col("at").alias("first"), F.col("ts").alias("first_ts"))
    end = snaps.select(*REGION, F.col("at").alias("last"), F.col("ts").alias("last_ts"), "next_ts")
    return spans.join(F.broadcast(start), [*REGION, "first"]).join(F.broadcast(end), [*REGION, "last"]).select(
        *REGION, "event_tid", "first_ts", "last_ts", "next_ts", "attrs"
    )
