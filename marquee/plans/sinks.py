"""Table sinks on plain Parquet datasets.

* Listings: partitioned by the venue region, which is also the delete key, and
  within it by ``part``: a region's own rows, and apart from them the rows that
  the run of another region brought in. Replacing a region rewrites its own rows
  and leaves its neighbours' files alone. Rows are replaced by dynamic partition
  overwrite (a failed write leaves the old rows); partitions that must end up
  empty are overwritten with no rows.
* Archive: see :mod:`marquee.plans.archive`.
* Assessed runs: what validation found out about each run, rejected events
  included. The latest assessment of a run counts, so repeating one changes nothing.

Region codes are kept in partition values that tell NULL, the empty string and
texts such as ``01`` apart; readers turn them back into the codes.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marquee.schema import LISTING_COLUMNS, LISTINGS_SCHEMA, REGION_PARTITION

DATA_COLUMNS = [c for c in LISTING_COLUMNS if c not in REGION_PARTITION]
REGION_KEYS = ["country_key", "state_key"]
#: The part of a region's own rows; other parts are named after the run that brought them.
OWN = "own"


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its _SUCCESS marker is there)."""
    try:
        spark.read.text(path + "/_SUCCESS")
    except AnalysisException:
        return False
    return True


def exists(spark: SparkSession, path: str) -> bool:
    """True when there is a dataset at ``path``; replacing partitions leaves no _SUCCESS marker."""
    try:
        spark.read.schema("marker int").parquet(path)
    except AnalysisException:
        return False
    return True


def code_key(code: Column | str) -> Column:
    """A code as a partition value: ``null`` for NULL, else the code after an underscore."""
    code = F.col(code) if isinstance(code, str) else code
    return F.when(code.isNull(), F.lit("null")).otherwise(F.concat(F.lit("_"), code))


def key_code(key: str) -> Column:
    """The code that a partition value stands for."""
    return F.when(F.col(key) != "null", F.substring(F.col(key), 2, 2**31 - 1))


def replace_partitions(rows: DataFrame, path: str, keys: list[str], **options: str) -> None:
    """Replace exactly those partitions of a dataset that ``rows`` has rows for."""
    (
        rows.hint("rebalance", *keys)
        .write.mode("overwrite")
        .options(partitionOverwriteMode="dynamic", **options)
        .partitionBy(*keys)
        .parquet(path)
    )


def partition_path(path: str, keys: list[str], part: tuple) -> str:
    """Folder of a partition, named as Spark names it; ``part`` may hold only the first of the ``keys``."""
    special = r"""[\x01-\x1F\x7F"#%'*/:=?\\{\[\]^]"""
    names = [re.sub(special, lambda m: f"%{ord(m[0]):02X}", str(value)) for value in part]
    return "/".join([path, *(f"{k}={name}" for k, name in zip(keys, names))])


def clear_partitions(spark: SparkSession, path: str, keys: list[str], parts: list[tuple]) -> None:
    """Delete every row of the given partitions; a tuple may hold only the first of the ``keys``.

    Spark replaces each partition's files by none: it writes no file for a
    partitioned dataset without rows. A few partitions are cleared at a time.
    """
    nothing = spark.range(0).select("id", F.col("id").alias("none"))

    def clear(part: tuple) -> None:
        writer = nothing.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("none")
        writer.parquet(partition_path(path, keys, part))

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(clear, parts))


# Listings -----------------------------------------------------------------

LISTING_PARTS = [*REGION_KEYS, "part"]
STORED_LISTINGS = StructType(
    [f for f in LISTINGS_SCHEMA.fields if f.name in DATA_COLUMNS] + [StructField(k, StringType()) for k in LISTING_PARTS]
)


def _stored(rows: DataFrame, part: Column) -> DataFrame:
    keys = [code_key(c).alias(k) for c, k in zip(REGION_PARTITION, REGION_KEYS)]
    return rows.select(*DATA_COLUMNS, *keys, part.alias("part"))


def create_listings_table(spark: SparkSession, path: str, initial: DataFrame | None = None) -> None:
    """Create the listings dataset at ``path`` if it is missing (with ``initial`` rows)."""
    if is_committed(spark, path):
        return
    rows = initial if initial is not None else spark.createDataFrame([], LISTINGS_SCHEMA)
    stored = _stored(rows, F.lit(OWN)).hint("rebalance", *LISTING_PARTS)
    stored.write.mode("errorifexists").partitionBy(*LISTING_PARTS).parquet(path)


def read_stored_listings(spark: SparkSession, path: str) -> DataFrame:
    """The 21 listing columns with the partition values of each row."""
    codes = {c: key_code(k).alias(c) for c, k in zip(REGION_PARTITION, REGION_KEYS)}
    stored = spark.read.schema(STORED_LISTINGS).parquet(path)
    return stored.select(*[codes.get(c, F.col(c)) for c in LISTING_COLUMNS], *LISTING_PARTS)


def read_listings_table(spark: SparkSession, path: str) -> DataFrame:
    """The listings dataset with its 21 columns in table order; filters on the venue codes prune partitions."""
    return read_stored_listings(spark, path).select(*LISTING_COLUMNS)


def append_listings(batch: DataFrame, path: str) -> None:
    """Append rows as they are: no deduplication and no region check."""
    stored = _stored(batch, F.lit(OWN)).hint("rebalance", *LISTING_PARTS)
    stored.write.mode("append").partitionBy(*LISTING_PARTS).parquet(path)


def part_of_run(run: str = "run_id") -> Column:
    """Where a run's row belongs: with its region's own rows, or in the run's own part if its venue lies elsewhere."""
    here = F.col(REGION_PARTITION[0]).eqNullSafe(F.col("country")) & F.col(REGION_PARTITION[1]).eqNullSafe(F.col("state"))
    return F.when(here, F.lit(OWN)).otherwise(F.col(run).cast("string"))


def write_parts(rows: DataFrame, part: Column, path: str) -> None:
    """Replace the parts that ``rows`` belong to."""
    replace_partitions(_stored(rows, part), path, LISTING_PARTS)


def listing_parts(spark: SparkSession, path: str) -> set[tuple[str, str, str]]:
    """(country key, state key, part) of every partition with rows: as many as there are regions, and runs with strays."""
    return {tuple(r) for r in spark.read.schema(STORED_LISTINGS).parquet(path).select(*LISTING_PARTS).distinct().collect()}


def clear_parts(spark: SparkSession, path: str, parts: list[tuple]) -> None:
    """Delete every row of the given (country key, state key[, part]) partitions."""
    clear_partitions(spark, path, LISTING_PARTS, parts)


def region_key(country: str | None, state: str | None) -> tuple[str, str]:
    """The partition values of a region's codes, as :func:`code_key` makes them."""
    return tuple("null" if c is None else f"_{c}" for c in (country, state))


def clear_regions(spark: SparkSession, path: str, regions: list[tuple[str, str]]) -> None:
    """Delete every row of the given (country code, state code) regions that have any."""
    held = {part[:2] for part in listing_parts(spark, path)}
    clear_parts(spark, path, sorted(held & {region_key(*r) for r in regions}))


# Whole tables -------------------------------------------------------------


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


# Assessed runs and their rejected events ------------------------------------

REJECT = "page_number: int, pos: int, event_tid: string, rules: array<string>, fetch_id: bigint"
ASSESSED_SCHEMA = (
    "run_id bigint, country string, state string, as_of date, run_ts timestamp, complete boolean, good boolean, "
    f"pages array<struct<page_number: int, fetch_id: bigint>>, rejects array<struct<{REJECT}>>, source string, assessment bigint"
)


def write_assessment(runs: DataFrame, path: str, assessment: int) -> None:
    """Store what an assessment found; a repeated one replaces itself."""
    replace_partitions(runs.withColumn("assessment", F.lit(assessment).cast("bigint")), path, ["assessment"])


def read_assessments(spark: SparkSession, path: str) -> DataFrame:
    """All assessments; none if nothing was assessed yet."""
    if not exists(spark, path):
        return spark.createDataFrame([], ASSESSED_SCHEMA)
    return spark.read.schema(ASSESSED_SCHEMA).parquet(path)


def latest_of(rows: DataFrame, key: str | list[str], version: Column | str) -> DataFrame:
    """Of the rows with equal ``key`` the one with the highest ``version``."""
    key = [key] if isinstance(key, str) else key
    whole = F.max_by(F.struct(*rows.columns), version).alias("row")
    return rows.groupBy(*[F.col(k).alias(f"k_{k}") for k in key]).agg(whole).select("row.*")


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Rejected events with the rules they break, as each run's latest assessment found them."""
    latest = latest_of(read_assessments(spark, path), "run_id", "assessment")
    return latest.select("run_id", "country", "state", "as_of", F.explode("rejects").alias("reject")).select(
        "run_id", "reject.page_number", "reject.pos", "reject.event_tid", "reject.rules", "country", "state",
        "reject.fetch_id", "as_of",
    )
