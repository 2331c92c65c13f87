"""Plain-Python versions of the landed-page rules, for checking the Spark jobs.

Slow and single-machine on purpose: it reads the small test tables with DuckDB
and applies each rule literally, row by row.
"""

from __future__ import annotations

import json
from collections import defaultdict

import duckdb

MISSING = object()

LISTING_COLUMNS = [
    "event_name", "event_tid", "public_sale_start_date_time", "presale", "event_start_utc_date_time",
    "event_start_local_date", "event_start_local_time", "event_timezone", "segment", "genre", "sub_genre",
    "promoter", "venue_name", "venue_tid", "venue_timezone", "venue_city_name", "venue_state_name",
    "venue_state_code", "venue_country_name", "venue_country_code", "number_of_attractions",
]


def feed_rows(d: str) -> list[dict]:
    rel = duckdb.sql(f"select * from '{d}/feed_pages.parquet'")
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()]


def parse(body):
    if body is None:
        return None
    try:
        return json.loads(body)
    except ValueError:
        return None


def get(obj, path):
    """Follow keys and list indexes; MISSING when any step is absent."""
    cur = obj
    for p in path:
        if isinstance(p, int):
            if not isinstance(cur, list) or p >= len(cur):
                return MISSING
            cur = cur[p]
        else:
            if not isinstance(cur, dict) or p not in cur:
                return MISSING
            cur = cur[p]
    return cur


def usable_pages(rows):
    best = {}
    for r in rows:
        if r["http_status"] != 200:
            continue
        doc = parse(r["body"])
        if doc is None:
            continue
        k = (r["run_id"], r["page_number"])
        rank = (r["fetched_at"], r["fetch_id"])
        if k not in best or rank > best[k][0]:
            best[k] = (rank, r, doc)
    return {k: (v[1], v[2]) for k, v in best.items()}


def runs(rows):
    """run_id -> dict(country, state, run_ts, as_of, complete, pages: {page: (row, doc)})."""
    pages = usable_pages(rows)
    out = {}
    for (run, page), (row, doc) in pages.items():
        if page != 0:
            continue
        tp = get(doc, ["page", "totalPages"])
        te = get(doc, ["page", "totalElements"])
        tp = tp if isinstance(tp, int) else 0
        cap = max(1, min(5, tp))
        kept = {p: pages[(run, p)] for p in range(cap) if (run, p) in pages}
        holds = all(p in kept and isinstance(get(kept[p][1], ["_embedded", "events"]), list) for p in range(cap))
        out[run] = dict(country=row["country"], state=row["state"], run_ts=row["run_ts"], as_of=row["as_of"],
                        complete=holds or te == 0, pages=kept)
    return out


def kind(v):
    if v is MISSING:
        return None
    if v is None:
        return "null"
    if isinstance(v, str):
        return "string"
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    return "other"


VENUE = ["_embedded", "venues", 0]
REQUIRED = [["name"], ["id"], ["sales", "public"], ["dates", "start", "localDate"]] + [
    VENUE + p for p in (["name"], ["id"], ["timezone"], ["city", "name"], ["state", "name"],
                        ["state", "stateCode"], ["country", "name"], ["country", "countryCode"])
]
STRINGS = [["dates", "start", "localDate"], ["dates", "start", "dateTime"], ["sales", "public", "startDateTime"]]
OBJECTS = [["sales", "public"], ["promoter"], ["classifications", 0], ["classifications", 0, "segment"],
           ["classifications", 0, "genre"], ["classifications", 0, "subGenre"]]


def rules(e) -> list[str]:
    out = []
    if any(get(e, p) is MISSING for p in REQUIRED):
        out.append("V1")
    if any(kind(get(e, p)) not in (None, "string") for p in STRINGS):
        out.append("V2")
    if any(kind(get(e, p)) not in (None, "object") for p in OBJECTS):
        out.append("V3")
    if kind(get(e, ["_embedded", "attractions"])) not in (None, "array"):
        out.append("V4")
    c = get(e, ["classifications"])
    if c is not MISSING and not (isinstance(c, list) and len(c) > 0):
        out.append("V5")
    return out


def _opt(e, path, default):
    v = get(e, path)
    return default if v is MISSING else v


def _iso(s):
    return None if s is None else s.replace("T", " ").replace("Z", "")


def flat(e) -> dict:
    day = get(e, ["dates", "start", "localDate"])
    midnight = f"{day}T00:00:00Z"
    att = get(e, ["_embedded", "attractions"])
    return {
        "event_name": get(e, ["name"]),
        "event_tid": get(e, ["id"]),
        "public_sale_start_date_time": _iso(_opt(e, ["sales", "public", "startDateTime"], midnight)),
        "presale": get(e, ["sales", "presales"]) is not MISSING,
        "event_start_utc_date_time": _iso(_opt(e, ["dates", "start", "dateTime"], midnight)),
        "event_start_local_date": day,
        "event_start_local_time": _opt(e, ["dates", "start", "localTime"], "00:00:00"),
        "event_timezone": _opt(e, ["dates", "timezone"], "NONE"),
        "segment": _opt(e, ["classifications", 0, "segment", "name"], "NONE"),
        "genre": _opt(e, ["classifications", 0, "genre", "name"], "NONE"),
        "sub_genre": _opt(e, ["classifications", 0, "subGenre", "name"], "NONE"),
        "promoter": _opt(e, ["promoter", "name"], "NOT SPECIFIED"),
        "venue_name": get(e, VENUE + ["name"]),
        "venue_tid": get(e, VENUE + ["id"]),
        "venue_timezone": get(e, VENUE + ["timezone"]),
        "venue_city_name": get(e, VENUE + ["city", "name"]),
        "venue_state_name": get(e, VENUE + ["state", "name"]),
        "venue_state_code": get(e, VENUE + ["state", "stateCode"]),
        "venue_country_name": get(e, VENUE + ["country", "name"]),
        "venue_country_code": get(e, VENUE + ["country", "countryCode"]),
        "number_of_attractions": len(att) if isinstance(att, list) else 0,
    }


def events(run_map):
    """(run_id, page, pos, event) of every usable page within the cap."""
    for run, info in run_map.items():
        for page, (_, doc) in info["pages"].items():
            evs = get(doc, ["_embedded", "events"])
            if isinstance(evs, list):
                for pos, e in enumerate(evs):
                    yield run, page, pos, e


def effective_runs(run_map, requested: set) -> dict:
    bad = defaultdict(int)
    for run, _, _, e in events(run_map):
        if rules(e):
            bad[run] += 1
    best = {}
    for run, info in run_map.items():
        region = (info["country"], info["state"])
        if region not in requested or not info["complete"] or bad[run]:
            continue
        rank = (info["run_ts"], run)
        if region not in best or rank > best[region][0]:
            best[region] = (rank, run)
    return {region: run for region, (_, run) in best.items()}
