"""Approximate summaries of the whole archive, computed in one pass.

Sketches are built map-side and merged in the shuffle, so each group sends a
fixed-size sketch instead of its values: HLL sketches for distinct counts,
percentile_approx digests for quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.flatten import parse_timestamp_ntz
from marquee.schema import NOT_SPECIFIED

# 2^14 registers: about 0.8% standard error for the distinct counts.
HLL_LG_K = 14
# Rank error about 1/10,000 of the group size for the quantiles.
QUANTILE_ACCURACY = 10_000


def event_key():
    """The event id with a prefix, since sketches pass over empty strings."""
    return F.concat(F.lit("id:"), F.col("event_tid"))


def approx_distinct_events_by_genre(snapshots: DataFrame) -> DataFrame:
    """Per genre: exact row count and an HLL estimate of distinct event ids."""
    return snapshots.groupBy("genre").agg(
        F.count("*").alias("row_count"),
        F.coalesce(
            F.hll_sketch_estimate(F.hll_sketch_agg(event_key(), HLL_LG_K)), F.lit(0)
        ).cast("bigint").alias("distinct_events"),
    )


def genre_event_sketches(snapshots: DataFrame) -> DataFrame:
    """Per (snapshot, genre) an HLL sketch of event ids, to store and merge later.

    ``hll_union_agg`` over stored sketches gives the distinct count of any
    range of snapshots without reading their rows again.
    """
    return snapshots.groupBy("country", "state", "snapshot_ts", "genre").agg(
        F.hll_sketch_agg(event_key(), HLL_LG_K).alias("event_sketch")
    )


def approx_sale_lead_quantiles(snapshots: DataFrame) -> DataFrame:
    """Approximate p50, p90 and p99 of days from sale start to event start, per segment."""
    sale = parse_timestamp_ntz(F.col("public_sale_start_date_time"))
    start = parse_timestamp_ntz(F.col("event_start_utc_date_time"))
    leads = (
        snapshots.select("segment", sale.alias("sale"), start.alias("start"))
        .where(F.col("sale").isNotNull() & F.col("start").isNotNull())
        .select("segment", (F.timestamp_diff("SECOND", F.col("sale"), F.col("start")) / 86400).alias("lead_days"))
    )
    q = F.percentile_approx("lead_days", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return leads.groupBy("segment").agg(F.count("*").alias("row_count"), q.alias("q")).select(
        "segment",
        "row_count",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def approx_top_promoters(snapshots: DataFrame, share: float = 0.01) -> DataFrame:
    """Named promoters behind at least ``share`` of the named listing rows.

    Counts per promoter come from one partially aggregated shuffle; the total
    is summed from those counts, not from a second scan.
    """
    named = snapshots.where(F.col("promoter").isNotNull() & (F.col("promoter") != NOT_SPECIFIED))
    counts = named.groupBy("promoter").agg(F.count("*").alias("approx_rows"))
    total = counts.agg(F.sum("approx_rows").alias("total"))
    return (
        counts.crossJoin(F.broadcast(total))
        .where(F.col("approx_rows") >= F.col("total") * share)
        .select("promoter", "approx_rows")
    )
