"""Read the project's tables with fixed schemas.

Every reader passes an explicit schema, so a state code such as ``01`` stays
text and timestamps keep their zone-free or instant meaning whatever the files
or the session say.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.schema import (
    FEED_PAGES_SCHEMA,
    LISTINGS_SCHEMA,
    REGIONS_SCHEMA,
    SNAPSHOTS_SCHEMA,
)


def table_path(tables_dir: str, name: str) -> str:
    """Path of one table in a folder holding ``<name>.parquet`` files."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_regions(spark: SparkSession, path: str) -> DataFrame:
    """Request list: one row per requested (country, state); may repeat."""
    return spark.read.schema(REGIONS_SCHEMA).parquet(path)


def read_feed_pages(spark: SparkSession, path: str) -> DataFrame:
    """Landed responses: one row per fetch attempt of one results page."""
    return spark.read.schema(FEED_PAGES_SCHEMA).parquet(path)


def read_listings(spark: SparkSession, path: str) -> DataFrame:
    """The warehouse listings table, 21 typed columns."""
    return spark.read.schema(LISTINGS_SCHEMA).parquet(path)


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """The archive: flat batches (dates as text) with their snapshot keys."""
    return spark.read.schema(SNAPSHOTS_SCHEMA).parquet(path)


def requested_regions(regions: DataFrame) -> DataFrame:
    """Distinct exact (country, state) pairs of the request list."""
    return regions.select("country", "state").distinct()
