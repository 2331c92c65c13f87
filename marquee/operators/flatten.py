"""Validate raw events, flatten them into the 21 listing columns, and type them.

All three steps are native column expressions over the VARIANT event, so they
run inside whole-stage code generation in the same stage as the page explode,
with no shuffle and no Python.

Validation rules (an event breaking any of them cannot be flattened):

* V1 a required key is absent: ``name``, ``id``, ``sales.public``,
  ``dates.start.localDate`` and, in the first venue, ``name``, ``id``,
  ``timezone``, ``city.name``, ``state.name``, ``state.stateCode``,
  ``country.name``, ``country.countryCode``;
* V2 a date key is present but not a JSON string (null included);
* V3 a key read as an object is present but is not one (null included);
* V4 ``_embedded.attractions`` is present but not an array;
* V5 ``classifications`` is present but not a non-empty array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.variant import array_at, has, is_array, is_object, is_string, opt, text
from marquee.schema import LISTING_COLUMNS, MIDNIGHT, NONE, NOT_SPECIFIED

VENUE = "$._embedded.venues[0]"
CLASS = "$.classifications[0]"

REQUIRED_PATHS = [
    "$.name",
    "$.id",
    "$.sales.public",
    "$.dates.start.localDate",
    f"{VENUE}.name",
    f"{VENUE}.id",
    f"{VENUE}.timezone",
    f"{VENUE}.city.name",
    f"{VENUE}.state.name",
    f"{VENUE}.state.stateCode",
    f"{VENUE}.country.name",
    f"{VENUE}.country.countryCode",
]
STRING_PATHS = ["$.dates.start.localDate", "$.dates.start.dateTime", "$.sales.public.startDateTime"]
OBJECT_PATHS = [
    "$.sales.public",
    "$.promoter",
    CLASS,
    f"{CLASS}.segment",
    f"{CLASS}.genre",
    f"{CLASS}.subGenre",
]
ARRAY_PATHS = ["$._embedded.attractions"]


def _present_but_not(v: Column, path: str, test) -> Column:
    return has(v, path) & ~F.coalesce(test(v, path), F.lit(False))


def rule_breaks(v: Column) -> Column:
    """Sorted distinct ids of the rules the event breaks; empty when valid."""
    v1 = F.lit(False)
    for p in REQUIRED_PATHS:
        v1 = v1 | ~has(v, p)
    v2 = F.lit(False)
    for p in STRING_PATHS:
        v2 = v2 | _present_but_not(v, p, is_string)
    v3 = F.lit(False)
    for p in OBJECT_PATHS:
        v3 = v3 | _present_but_not(v, p, is_object)
    v4 = F.lit(False)
    for p in ARRAY_PATHS:
        v4 = v4 | _present_but_not(v, p, is_array)
    v5 = has(v, "$.classifications") & ~(
        F.coalesce(is_array(v, "$.classifications"), F.lit(False)) & has(v, f"$.classifications[0]")
    )
    flags = [(v1, "V1"), (v2, "V2"), (v3, "V3"), (v4, "V4"), (v5, "V5")]
    return F.array_compact(F.array(*[F.when(c, F.lit(n)) for c, n in flags]))


def _iso(c: Column) -> Column:
    return F.replace(F.replace(c, F.lit("T"), F.lit(" ")), F.lit("Z"), F.lit(""))


def flat_columns(v: Column) -> list[Column]:
    """The 21 listing columns of one event, dates still as text."""
    local_date = text(v, "$.dates.start.localDate")
    midnight = F.concat(local_date, F.lit("T00:00:00Z"))
    attractions = array_at(v, "$._embedded.attractions")
    cols = {
        "event_name": text(v, "$.name"),
        "event_tid": text(v, "$.id"),
        "public_sale_start_date_time": _iso(opt(v, "$.sales.public.startDateTime", midnight)),
        "presale": has(v, "$.sales.presales"),
        "event_start_utc_date_time": _iso(opt(v, "$.dates.start.dateTime", midnight)),
        "event_start_local_date": local_date,
        "event_start_local_time": opt(v, "$.dates.start.localTime", MIDNIGHT),
        "event_timezone": opt(v, "$.dates.timezone", NONE),
        "segment": opt(v, f"{CLASS}.segment.name", NONE),
        "genre": opt(v, f"{CLASS}.genre.name", NONE),
        "sub_genre": opt(v, f"{CLASS}.subGenre.name", NONE),
        "promoter": opt(v, "$.promoter.name", NOT_SPECIFIED),
        "venue_name": text(v, f"{VENUE}.name"),
        "venue_tid": text(v, f"{VENUE}.id"),
        "venue_timezone": text(v, f"{VENUE}.timezone"),
        "venue_city_name": text(v, f"{VENUE}.city.name"),
        "venue_state_name": text(v, f"{VENUE}.state.name"),
        "venue_state_code": text(v, f"{VENUE}.state.stateCode"),
        "venue_country_name": text(v, f"{VENUE}.country.name"),
        "venue_country_code": text(v, f"{VENUE}.country.countryCode"),
        "number_of_attractions": F.coalesce(F.array_size(attractions), F.lit(0)).cast("bigint"),
    }
    return [cols[c].alias(c) for c in LISTING_COLUMNS]


def with_rules(events: DataFrame) -> DataFrame:
    """Add ``rules``: the rule ids each event (column ``event``) breaks."""
    return events.withColumn("rules", rule_breaks(F.col("event")))


def validate_events(events: DataFrame, keys: list[str]) -> DataFrame:
    """Rejected events: ``keys``, event_tid (id when it is text) and the rules broken."""
    v = F.col("event")
    return (
        with_rules(events)
        .where(F.array_size("rules") > 0)
        .select(
            *keys,
            F.when(is_string(v, "$.id"), text(v, "$.id")).alias("event_tid"),
            "rules",
        )
    )


def flatten_events(events: DataFrame, keys: list[str]) -> DataFrame:
    """Valid events flattened into ``keys`` plus the 21 listing columns (dates as text)."""
    return (
        with_rules(events)
        .where(F.array_size("rules") == 0)
        .select(*keys, *flat_columns(F.col("event")))
    )


# Strict text forms of the temporal columns.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
TIME_PATTERN = r"^([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def parse_timestamp_ntz(c: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' as a zone-free timestamp; NULL when it does not parse.

    Built from its parts, so no session time zone can shift it (a local-time
    parser would move values that fall in a daylight-saving gap).
    """
    def part(start: int, length: int) -> Column:
        return F.substring(c, start, length).cast("int")

    sec = F.substring(c, 18, 2).cast("decimal(8,6)")
    built = F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), sec
    )
    return F.when(c.rlike(TIMESTAMP_PATTERN) & (F.substring(c, 18, 2) < F.lit("60")), built)


def parse_date(c: Column) -> Column:
    """'yyyy-MM-dd' as a date; NULL when it does not parse."""
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def typed_columns(flat: DataFrame) -> dict[str, Column]:
    return {
        "public_sale_start_date_time": parse_timestamp_ntz(F.col("public_sale_start_date_time")),
        "event_start_utc_date_time": parse_timestamp_ntz(F.col("event_start_utc_date_time")),
        "event_start_local_date": parse_date(F.col("event_start_local_date")),
    }


def type_listings(flat: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Type flattened rows for the warehouse; return (typed rows, rejected rows).

    A present value that does not parse, or a local time not 'HH:mm:ss', sends
    the row to the rejects with the names of the failing columns. NULL stays NULL.
    """
    parsed = typed_columns(flat)
    bad = [
        F.when(F.col(c).isNotNull() & parsed[c].isNull(), F.lit(c)) for c in parsed
    ] + [
        F.when(
            F.col("event_start_local_time").isNotNull()
            & ~F.col("event_start_local_time").rlike(TIME_PATTERN),
            F.lit("event_start_local_time"),
        )
    ]
    checked = flat.withColumn("type_errors", F.array_compact(F.array(*bad)))
    good = checked.where(F.array_size("type_errors") == 0).select(
        *[parsed[c].alias(c) if c in parsed else F.col(c) for c in flat.columns]
    )
    rejected = checked.where(F.array_size("type_errors") > 0)
    return good, rejected


def cast_listing_text(flat: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Type the archive's text dates; values that do not parse become NULL."""
    parsed = typed_columns(flat)
    cols = [parsed[c].alias(c) if c in parsed else F.col(c) for c in LISTING_COLUMNS]
    return flat.select(*cols, *[F.col(c) for c in (extra or [])])


# Reference SQL (DuckDB) over the events of LANDED_SQL_CTES; ``e`` is one event.
def _sql_has(path: str) -> str:
    return f"(json_type(e, '{path}') is not null)"


def _sql_opt(path: str, default: str) -> str:
    return f"case when {_sql_has(path)} then json_extract_string(e, '{path}') else {default} end"


def _sql_iso(x: str) -> str:
    return f"replace(replace({x}, 'T', ' '), 'Z', '')"


_SQL_RULES = " , ".join(
    [
        "case when not (" + " and ".join(_sql_has(p) for p in REQUIRED_PATHS) + ") then 'V1' end",
        "case when " + " or ".join(f"({_sql_has(p)} and json_type(e, '{p}') <> 'VARCHAR')" for p in STRING_PATHS)
        + " then 'V2' end",
        "case when " + " or ".join(f"({_sql_has(p)} and json_type(e, '{p}') <> 'OBJECT')" for p in OBJECT_PATHS)
        + " then 'V3' end",
        f"case when {_sql_has(ARRAY_PATHS[0])} and json_type(e, '{ARRAY_PATHS[0]}') <> 'ARRAY' then 'V4' end",
        f"case when {_sql_has('$.classifications')} and not (json_type(e, '$.classifications') = 'ARRAY' "
        f"and {_sql_has('$.classifications[0]')}) then 'V5' end",
    ]
)
_SQL_MIDNIGHT = "json_extract_string(e, '$.dates.start.localDate') || 'T00:00:00Z'"
_SQL_FLAT = {
    "event_name": "json_extract_string(e, '$.name')",
    "event_tid": "json_extract_string(e, '$.id')",
    "public_sale_start_date_time": _sql_iso(_sql_opt("$.sales.public.startDateTime", _SQL_MIDNIGHT)),
    "presale": _sql_has("$.sales.presales"),
    "event_start_utc_date_time": _sql_iso(_sql_opt("$.dates.start.dateTime", _SQL_MIDNIGHT)),
    "event_start_local_date": "json_extract_string(e, '$.dates.start.localDate')",
    "event_start_local_time": _sql_opt("$.dates.start.localTime", "'00:00:00'"),
    "event_timezone": _sql_opt("$.dates.timezone", "'NONE'"),
    "segment": _sql_opt(f"{CLASS}.segment.name", "'NONE'"),
    "genre": _sql_opt(f"{CLASS}.genre.name", "'NONE'"),
    "sub_genre": _sql_opt(f"{CLASS}.subGenre.name", "'NONE'"),
    "promoter": _sql_opt("$.promoter.name", "'NOT SPECIFIED'"),
    "venue_name": f"json_extract_string(e, '{VENUE}.name')",
    "venue_tid": f"json_extract_string(e, '{VENUE}.id')",
    "venue_timezone": f"json_extract_string(e, '{VENUE}.timezone')",
    "venue_city_name": f"json_extract_string(e, '{VENUE}.city.name')",
    "venue_state_name": f"json_extract_string(e, '{VENUE}.state.name')",
    "venue_state_code": f"json_extract_string(e, '{VENUE}.state.stateCode')",
    "venue_country_name": f"json_extract_string(e, '{VENUE}.country.name')",
    "venue_country_code": f"json_extract_string(e, '{VENUE}.country.countryCode')",
    "number_of_attractions": "cast(coalesce(case when json_type(e, '$._embedded.attractions') = 'ARRAY' "
    "then json_array_length(e, '$._embedded.attractions') end, 0) as bigint)",
}
_SQL_TYPED = {
    "public_sale_start_date_time": "try_strptime(public_sale_start_date_time, '%Y-%m-%d %H:%M:%S')",
    "event_start_utc_date_time": "try_strptime(event_start_utc_date_time, '%Y-%m-%d %H:%M:%S')",
    "event_start_local_date": "cast(try_strptime(event_start_local_date, '%Y-%m-%d') as date)",
}

EVENTS_SQL_CTES = (
    "ruled as (select *, list_filter([" + _SQL_RULES + "], lambda x: x is not null) as rules from raw_events),\n"
    "flat as (select run_id, country, state, as_of, run_ts, page_number, pos, fetch_id, run_complete, "
    + ", ".join(f"{v} as {k}" for k, v in _SQL_FLAT.items())
    + " from ruled where len(rules) = 0),\n"
    "typed as (select run_id, country, state, as_of, run_ts, page_number, pos, fetch_id, run_complete, "
    + ", ".join(f"{_SQL_TYPED[c]} as {c}" if c in _SQL_TYPED else c for c in LISTING_COLUMNS)
    + " from flat where (public_sale_start_date_time is null or "
    + _SQL_TYPED["public_sale_start_date_time"] + " is not null) and (event_start_utc_date_time is null or "
    + _SQL_TYPED["event_start_utc_date_time"] + " is not null) and (event_start_local_date is null or ("
    + _SQL_TYPED["event_start_local_date"] + " is not null and regexp_full_match(event_start_local_date, "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2}'))) and (event_start_local_time is null or regexp_full_match("
    "event_start_local_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')))"
)


def feed_sql(select: str) -> str:
    """A DuckDB statement over the landed-page and event CTEs."""
    from marquee.sources.feed import LANDED_SQL_CTES

    return f"with {LANDED_SQL_CTES},\n{EVENTS_SQL_CTES}\n{select}"


VALIDATE_EVENTS_SQL = feed_sql(
    "select run_id, page_number, pos, case when json_type(e, '$.id') = 'VARCHAR' then json_extract_string(e, '$.id') "
    "end as event_tid, rules from ruled where len(rules) > 0"
)
FLATTEN_EVENTS_SQL = feed_sql("select run_id, page_number, pos, " + ", ".join(LISTING_COLUMNS) + " from flat")
TYPED_LISTINGS_SQL = feed_sql("select run_id, page_number, pos, " + ", ".join(LISTING_COLUMNS) + " from typed")
STRAY_VENUE_REPORT_SQL = feed_sql(
    "select run_id, page_number, pos, country, state, event_tid, venue_country_code, venue_state_code from flat "
    "where run_complete and (venue_country_code is distinct from country or venue_state_code is distinct from state)"
)
BATCH_PREVIEW_SQL = feed_sql(
    "select run_id, country, state, page_number, pos, event_name, event_tid, event_start_utc_date_time from ("
    "select *, row_number() over (partition by run_id order by page_number, pos) as rn from flat where run_complete) "
    "where rn <= 10"
)
VALIDATION_SUMMARY_SQL = feed_sql(
    "select run_id, country, state, rule, count(*) as events from (select run_id, country, state, unnest(rules) as rule "
    "from ruled where len(rules) > 0) group by all"
)

TYPING_REJECTS_SQL = feed_sql(
    "select f.run_id, f.page_number, f.pos, f.event_tid, f.public_sale_start_date_time, f.event_start_utc_date_time, "
    "f.event_start_local_date, f.event_start_local_time, list_filter(["
    "case when public_sale_start_date_time is not null and "
    + _SQL_TYPED["public_sale_start_date_time"] + " is null then 'public_sale_start_date_time' end, "
    "case when event_start_utc_date_time is not null and "
    + _SQL_TYPED["event_start_utc_date_time"] + " is null then 'event_start_utc_date_time' end, "
    "case when event_start_local_date is not null and (" + _SQL_TYPED["event_start_local_date"]
    + " is null or not regexp_full_match(event_start_local_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')) "
    "then 'event_start_local_date' end, "
    "case when event_start_local_time is not null and not regexp_full_match(event_start_local_time, "
    "'([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') then 'event_start_local_time' end], lambda x: x is not null) "
    "as type_errors from flat f "
    "where not exists (select 1 from typed t where t.run_id = f.run_id and t.page_number = f.page_number "
    "and t.pos = f.pos)"
)
