"""Session helpers: the shared work folder and scoped configuration."""

from __future__ import annotations

import contextlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for staging, ledgers and lineage cuts.

    It is the cluster's checkpoint folder (``spark.checkpoint.dir`` or the one
    set on the SparkContext), which every executor can reach. When neither is
    set, a folder under the session's warehouse directory is used and made the
    checkpoint folder too.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError("no shared work folder: set spark.checkpoint.dir")
        root = warehouse.rstrip("/") + "/_marquee_work"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared work root."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextlib.contextmanager
def conf(spark: SparkSession, settings: dict[str, str]):
    """Set SQL settings for the duration of a block and restore them after."""
    keys = {k: str(v) for k, v in settings.items()}
    old = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k, v in keys.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared checkpoint folder.

    A reliable checkpoint survives the loss of executors, unlike a cache.
    """
    return df.checkpoint(eager=True)
