"""Performers of listed events, who are named only in the raw feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee.functions.text import folded_name, sorted_set, with_key
from marquee.functions.variant import array_at, is_string, text
from marquee.operators import flatten

SHOW = ["event_start_local_date", "event_start_local_time", "venue_tid", "venue_city_name"]


def performer_dates(events: DataFrame) -> DataFrame:
    """One row per performer and show, with the number of the date among the performer's dates and the next one.

    ``events`` has raw events in the column ``event``. Performers are told apart
    by name without regard to case and blanks; those without a name are left out.
    Events at the same place, date and time are one show, whatever their ids.
    """
    event = F.col("event")
    names = F.transform(array_at(event, "$._embedded.attractions"), lambda a: F.when(is_string(a, "$.name"), text(a, "$.name")))
    typed, _ = flatten.type_listings(events.select(*flatten.flat_columns(event), names.alias("names")))
    named = with_key(typed.select("event_tid", *SHOW, F.explode("names").alias("name")), "name", "performer", folded_name)
    shows = named.where(F.col("performer") != "").groupBy("performer", *SHOW).agg(sorted_set("event_tid").alias("event_tids"))
    # A performer has at most one row for each day here, however many shows there are.
    day = SHOW[0]
    in_order = Window.partitionBy("performer").orderBy(day)
    dates = shows.where(F.col(day).isNotNull()).select("performer", day).distinct().select(
        "performer", day, F.row_number().over(in_order).cast("bigint").alias("date_no"), F.lead(day).over(in_order).alias("next_date")
    )
    return shows.join(dates, ["performer", day], "left").select("performer", *SHOW, "event_tids", "date_no", "next_date")
