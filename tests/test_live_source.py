"""The live feed source: paging, the page cap, retries and giving up; replay through Spark."""

from __future__ import annotations

import datetime as dt
import json
import sys

from pyspark import cloudpickle

from marquee import queries
from marquee.sources import live
from marquee.sources.tables import table_path
from tests.conftest import data_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class MadeUpService:
    """A made-up listings service: `pages` total pages, failing the first `fail` calls of each page."""

    def __init__(self, pages: int, fail: int = 0):
        self.pages, self.fail, self.calls = pages, fail, []

    def __call__(self, country, state, start, page):
        self.calls.append(page)
        if self.calls.count(page) <= self.fail:
            return 503, '{"fault":"busy"}'
        return 200, json.dumps({"page": {"totalPages": self.pages, "totalElements": self.pages * 2},
                                "_embedded": {"events": [{"id": f"{page}-{i}"} for i in range(2)]}})


def _reader(**options):
    opts = {"regions": json.dumps([["CA", "ON"]]), "as_of": "2026-06-01", "pause_seconds": "0",
            "retry_seconds": "0", "retries": "3"}
    opts.update(options)
    return live.ListingsFeedReader(opts)


def test_pages_are_capped_at_five():
    svc = MadeUpService(pages=9)
    rows = list(_reader()._region(svc, "CA", "ON"))
    assert [r[6] for r in rows] == [0, 1, 2, 3, 4]
    assert {r[9] for r in rows} == {200}
    assert rows[0][10] and json.loads(rows[0][10])["page"]["totalPages"] == 9


def test_zero_pages_still_reads_page_zero():
    rows = list(_reader()._region(MadeUpService(pages=0), "CA", "ON"))
    assert [r[6] for r in rows] == [0]


def test_retries_then_succeeds():
    rows = list(_reader()._region(MadeUpService(pages=2, fail=3), "CA", "ON"))
    assert [(r[6], r[7], r[9]) for r in rows] == [
        (0, 1, 503), (0, 2, 503), (0, 3, 503), (0, 4, 200),
        (1, 1, 503), (1, 2, 503), (1, 3, 503), (1, 4, 200),
    ]


def test_gives_up_after_retries():
    rows = list(_reader()._region(MadeUpService(pages=2, fail=4), "CA", "ON"))
    assert [(r[6], r[7], r[9]) for r in rows] == [(0, 1, 503), (0, 2, 503), (0, 3, 503), (0, 4, 503)]


def test_unreadable_answers_are_fetched_again():
    """A made-up service whose first two answers for each page are cut short or empty, with status 200."""
    whole = MadeUpService(pages=2)

    def service(country, state, start, page):
        status, body = whole(country, state, start, page)
        return status, {1: body[:-5], 2: None}.get(whole.calls.count(page), body)

    rows = list(_reader()._region(service, "CA", "ON"))
    assert [(r[6], r[7]) for r in rows] == [(0, 1), (0, 2), (0, 3), (1, 1), (1, 2), (1, 3)]
    assert [live.parsed(r[10]) is not None for r in rows] == [False, False, True] * 2


def test_url_carries_region_and_paging():
    url = live.page_url("https://example.invalid/events", "k&y", "CA", "ON", "2026-06-02T00:00:00Z", 3, 200)
    assert "countryCode=CA" in url and "stateCode=ON" in url and "page=3" in url and "size=200" in url
    assert "apikey=k%26y" in url and "sort=date%2Casc" in url


_REPLAY_CACHE: dict = {}


class ReplayTransport:
    """Answers from landed responses: the latest usable one of the region, page and run date.

    The responses of the run date are indexed once per worker process.
    """

    def __init__(self, path: str, as_of: dt.date):
        key = (path, as_of)
        if key not in _REPLAY_CACHE:
            _REPLAY_CACHE[key] = self._index(path, as_of)
        self.answers = _REPLAY_CACHE[key]

    @staticmethod
    def _index(path: str, as_of: dt.date) -> dict:
        import pyarrow.parquet as pq

        cols = ["country", "state", "page_number", "run_ts", "fetched_at", "fetch_id", "body"]
        rows = pq.read_table(path, filters=[("http_status", "=", 200), ("as_of", "=", as_of)], columns=cols)
        best: dict = {}
        for row in rows.to_pylist():
            if row["body"] is None:
                continue
            try:
                json.loads(row["body"])
            except ValueError:
                continue
            k = (row["country"], row["state"], row["page_number"])
            rank = (row["run_ts"], row["fetched_at"], row["fetch_id"])
            if k not in best or rank > best[k][0]:
                best[k] = (rank, row["body"])
        return {k: v[1] for k, v in best.items()}

    def __call__(self, country, state, start, page):
        body = self.answers.get((country, state, page))
        return (200, body) if body is not None else (404, '{"fault":"not found"}')


class ReplayReader(live.ListingsFeedReader):
    def _transport(self):
        return ReplayTransport(self.options["landed"], self.as_of)


class ReplaySource(live.ListingsFeedSource):
    @classmethod
    def name(cls):
        return "replayed_feed"

    def reader(self, schema):
        return ReplayReader(self.options)


def test_replay_through_spark(spark):
    d = data_dir("sf0.01")
    spark.dataSource.register(ReplaySource)
    pages = spark.read.format("replayed_feed").options(
        regions=json.dumps([["VR", "MG"], ["TQ", "HW"]]), as_of="2026-06-01", landed=table_path(d, "feed_pages"),
        pause_seconds="0", retry_seconds="0", num_partitions="2",
    ).load()
    rows = pages.collect()
    assert {(r.country, r.state) for r in rows} <= {("VR", "MG"), ("TQ", "HW")}
    assert all(r.as_of == dt.date(2026, 6, 1) for r in rows)
    assert pages.columns[:4] == ["fetch_id", "run_id", "country", "state"]


def test_refresh_uses_pages_of_all_run_dates(spark):
    d = data_dir("sf0.001")
    fed, whole = queries.live_feed_refresh(spark, d), queries.refresh_regions(spark, d)
    assert fed.exceptAll(whole).isEmpty() and whole.exceptAll(fed).isEmpty()
