"""Landed feed pages as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.schema import FEED_PAGES_SCHEMA


def read_feed_stream(
    spark: SparkSession, directory: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files of landed responses arriving in ``directory``, read with a fixed schema."""
    reader = spark.readStream.schema(FEED_PAGES_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(directory)


def read_table_stream(spark: SparkSession, tables_dir: str, name: str = "feed_pages") -> DataFrame:
    """The landed pages of a table folder as a stream, whether the table is one file or a folder of part files.

    A stream can't start from a single file's path, but from a pattern, which
    matches either.
    """
    return spark.readStream.schema(FEED_PAGES_SCHEMA).parquet(f"{tables_dir.rstrip('/')}/{name}.parque[t]")
