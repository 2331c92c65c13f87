"""Both marts, published together as states of the listings table.

A state is a folder with the counts per city and class, and the two marts made
from them. It counts once its name is in the list of published states, so both
marts always show the same listings, and a rebuild that fails leaves the
earlier marts readable. A state can also be made from the one before it and the
listing rows removed and added since. The state's name says which change it
holds; publishing it again changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import marts
from marquee.plans.sinks import is_committed, overwrite_table

STATES_SCHEMA = "number bigint, state string"


def published(spark: SparkSession, root: str) -> tuple[int, str | None]:
    """Number and name of the current state."""
    if not is_committed(spark, f"{root}/states"):
        return 0, None
    last = spark.read.schema(STATES_SCHEMA).parquet(f"{root}/states").orderBy("number", ascending=False).first()
    return last.number, last.state


def read_mart(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A mart as currently published."""
    return spark.read.parquet(f"{root}/{published(spark, root)[1]}/{name}")


def _publish(spark: SparkSession, root: str, state: str, counts: DataFrame) -> None:
    overwrite_table(counts, f"{root}/{state}/counts")
    written = spark.read.schema(counts.schema).parquet(f"{root}/{state}/counts")
    for name, mart in marts.marts_of_counts(written).items():
        overwrite_table(mart.coalesce(1), f"{root}/{state}/{name}")
    _announce(spark, root, state)


def _announce(spark: SparkSession, root: str, state: str) -> None:
    number = published(spark, root)[0] + 1
    spark.createDataFrame([(number, state)], STATES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/states")


def rebuild(spark: SparkSession, root: str, state: str, listings: DataFrame) -> None:
    """Publish the marts of a whole listings table."""
    _publish(spark, root, state, marts.class_counts(listings))


def update(spark: SparkSession, root: str, state: str, before: str | None, removed: DataFrame, added: DataFrame) -> bool:
    """Publish the marts after a change of the listings that the state ``before`` shows.

    Returns False, and does nothing, if the current marts show some other state,
    from which this change alone does not lead on. If they show ``state``
    already, the change isn't counted again.
    """
    current = published(spark, root)[1]
    if current == state:
        return True
    if current is None or current != before:
        return False
    counts = spark.read.parquet(f"{root}/{before}/counts")
    _publish(spark, root, state, marts.changed_counts(counts, removed, added))
    return True


def replace_mart(spark: SparkSession, root: str, name: str, mart: DataFrame) -> None:
    """Publish a single mart under a root of its own; the one before stays readable until the new one is whole."""
    state = uuid.uuid4().hex
    overwrite_table(mart, f"{root}/{state}/{name}")
    _announce(spark, root, state)
