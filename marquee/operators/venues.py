"""Which venue ids denote one place, and which event ids one show.

Venue ids are linked by a shared key (folded name, city, state code, country
code), event ids by a shared name, date, time and place. Both kinds of group are
transitive, however long the chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import folded_name, with_key
from marquee.operators.groups import linked_groups
from marquee.session import cut_lineage

VENUE_KEY = ["venue_city_name", "venue_state_code", "venue_country_code"]


def venue_alias_groups(listings: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per venue id: group_tid, the smallest id of the same place, and how many ids it has."""
    cols = ["venue_tid", "venue_name", *VENUE_KEY]
    rows = listings.select(*cols).unionByName(snapshots.select(*cols)).where(F.col("venue_tid").isNotNull())
    nodes = rows.select(F.col("venue_tid").alias("node")).distinct()
    named = rows.where(F.col("venue_name").isNotNull()).distinct()
    keyed = with_key(named, "venue_name", "name_key", folded_name)
    edges = keyed.select(
        F.col("venue_tid").alias("node"), F.xxhash64(F.to_json(F.struct("name_key", *VENUE_KEY))).alias("key")
    ).distinct()
    labels = linked_groups(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count("*").alias("group_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("venue_tid"), F.col("label").alias("group_tid"), "group_size"
    )


def canonical_events(listings: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Register of shows: per (event_tid, name_key) the smallest id of its show, and how many ids the show has.

    An id that stands for shows of different names has an entry for each. Two
    entries are one show if some rows of theirs agree in folded name, local date
    and time and in the place, whatever venue id it has. Rows without a date,
    time or venue link nothing.
    """
    cols = ["event_tid", "event_name", "event_start_local_date", "event_start_local_time", "venue_tid"]
    day = F.col("event_start_local_date")
    current = listings.select(*cols)
    archived = snapshots.select(*cols).withColumn("event_start_local_date", F.when(day.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_date(day, "yyyy-MM-dd")))
    rows = current.unionByName(archived).where("event_tid is not null and event_name is not null").distinct()
    rows = cut_lineage(with_key(rows, "event_name", "name_key", folded_name).withColumn("node", F.struct("event_tid", "name_key")))
    places = venue_alias_groups(listings, snapshots).select("venue_tid", "group_tid")
    when = rows.where("event_start_local_date is not null and event_start_local_time is not null")
    edges = when.join(places, "venue_tid").select(
        "node", F.struct("name_key", "event_start_local_date", "event_start_local_time", "group_tid").alias("key")
    ).distinct()
    labels = linked_groups(rows.select("node").distinct(), edges)
    shows = labels.groupBy("label").agg(
        F.min("node.event_tid").alias("canonical_tid"), F.count_distinct("node.event_tid").alias("ids")
    )
    return labels.join(shows, "label").select("node.event_tid", "node.name_key", "canonical_tid", "ids")
