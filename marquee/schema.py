"""Column lists, schemas and fixed values shared by every operator."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The 21 listing columns, in table order.
LISTING_COLUMNS = [
    "event_name",
    "event_tid",
    "public_sale_start_date_time",
    "presale",
    "event_start_utc_date_time",
    "event_start_local_date",
    "event_start_local_time",
    "event_timezone",
    "segment",
    "genre",
    "sub_genre",
    "promoter",
    "venue_name",
    "venue_tid",
    "venue_timezone",
    "venue_city_name",
    "venue_state_name",
    "venue_state_code",
    "venue_country_name",
    "venue_country_code",
    "number_of_attractions",
]

_TYPED = {
    "public_sale_start_date_time": TimestampNTZType(),
    "presale": BooleanType(),
    "event_start_utc_date_time": TimestampNTZType(),
    "event_start_local_date": DateType(),
    "number_of_attractions": LongType(),
}

_TEXT = {
    "presale": BooleanType(),
    "number_of_attractions": LongType(),
}

# Warehouse table: two zone-free timestamps, one date, the local time as text.
LISTINGS_SCHEMA = StructType(
    [StructField(c, _TYPED.get(c, StringType()), True) for c in LISTING_COLUMNS]
)

# Flat batch as flattened from the feed: dates and times still text.
FLAT_SCHEMA = StructType(
    [StructField(c, _TEXT.get(c, StringType()), True) for c in LISTING_COLUMNS]
)

# Archive of flat batches, keyed by requested region and run time.
SNAPSHOT_KEYS = ["country", "state", "snapshot_ts"]
SNAPSHOTS_SCHEMA = StructType(
    FLAT_SCHEMA.fields
    + [
        StructField("country", StringType(), True),
        StructField("state", StringType(), True),
        StructField("snapshot_ts", LongType(), True),
    ]
)

REGIONS_SCHEMA = "country string, state string, refresh_hour int"

FEED_PAGES_SCHEMA = (
    "fetch_id bigint, run_id bigint, country string, state string, as_of date, "
    "run_ts timestamp, page_number int, attempt int, fetched_at timestamp, "
    "http_status int, body string"
)

# Listings partition columns: the venue region, which is also the delete key.
REGION_PARTITION = ["venue_country_code", "venue_state_code"]

# Defaults the flattening writes for absent keys.
NONE = "NONE"
NOT_SPECIFIED = "NOT SPECIFIED"
MIDNIGHT = "00:00:00"

# Classification values the city mart drops; the genre list adds 'Other'.
SEGMENT_PLACEHOLDERS = ["Undefined", "Miscellaneous", "NONE"]
GENRE_PLACEHOLDERS = ["Undefined", "Miscellaneous", "NONE", "Other"]

# Feed paging: at most five pages of 200 events per run, soonest first.
PAGE_SIZE = 200
MAX_PAGES = 5
SORT_ORDER = "date,asc"
