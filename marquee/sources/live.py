"""Live listings feed as a Spark data source: pages of every region fetched on executors.

``spark.read.format("listings_feed")`` returns rows shaped like landed pages
(one row per fetch attempt), so the refresh consumes live and landed pages
alike. Regions are spread over ``num_partitions`` input partitions; a region's pages are fetched in
order, ``pause_seconds`` apart, page 0 first; its ``totalPages`` caps the run at
``max_pages``. An attempt that failed, or whose body isn't a JSON document (a
cut-off answer, for instance), is kept as a row and retried up to ``retries``
times, ``retry_seconds`` apart. The API key is read from an environment
variable on the executor at fetch time and never lands in a column.

Options: ``regions`` (JSON list of [country, state]), ``as_of`` (yyyy-MM-dd;
the feed lists events from the next day), ``base_url`` (the events endpoint of
the listings service, required for HTTP), ``api_key_env``,
``num_partitions``
(regions are spread over that many tasks, which bounds concurrent requests), ``max_pages``,
``page_size``, ``pause_seconds``, ``retries``, ``retry_seconds``.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import sys
import time
import urllib.error
import urllib.parse
import urllib.request

from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from marquee.schema import FEED_PAGES_SCHEMA, MAX_PAGES, PAGE_SIZE, SORT_ORDER


# The reader travels to Python workers by value, so executors need not have
# this package installed to fetch pages.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class RegionPartition(InputPartition):
    """The regions one task fetches, one after the other."""

    def __init__(self, regions: list[tuple[str, str]]):
        super().__init__(regions)
        self.regions = regions


def _id(*parts) -> int:
    digest = hashlib.sha256("\x1f".join(map(str, parts)).encode()).digest()
    return int.from_bytes(digest[:7], "big")


def page_url(base_url: str, api_key: str, country: str, state: str, start: str, page: int, size: int) -> str:
    query = urllib.parse.urlencode(
        {
            "apikey": api_key,
            "locale": "en-us",
            "startDateTime": start,
            "size": size,
            "page": page,
            "sort": SORT_ORDER,
            "countryCode": country,
            "stateCode": state,
        }
    )
    return f"{base_url}?{query}"


def parsed(body: str | None):
    """The document that a response holds; None if the body is missing or isn't JSON as a whole."""
    try:
        return json.loads(body)
    except (TypeError, ValueError):
        return None


class HttpTransport:
    def __init__(self, base_url: str, api_key_env: str, size: int):
        self.base_url, self.api_key_env, self.size = base_url, api_key_env, size

    def __call__(self, country, state, start, page):
        url = page_url(self.base_url, os.environ.get(self.api_key_env, ""), country, state, start, page, self.size)
        try:
            with urllib.request.urlopen(url, timeout=30) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", "replace")
        except OSError as e:
            return 599, str(e)


class ListingsFeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options
        self.regions = [tuple(r) for r in json.loads(options.get("regions", "[]"))]
        self.as_of = dt.date.fromisoformat(options["as_of"])
        self.max_pages = int(options.get("max_pages", MAX_PAGES))
        self.size = int(options.get("page_size", PAGE_SIZE))
        self.pause = float(options.get("pause_seconds", 3))
        self.retries = int(options.get("retries", 3))
        self.retry_wait = float(options.get("retry_seconds", 5))

    def partitions(self):
        n = max(1, min(len(self.regions), int(self.options.get("num_partitions", len(self.regions) or 1))))
        return [RegionPartition(self.regions[i::n]) for i in range(n)]

    def _transport(self):
        if "base_url" not in self.options:
            raise ValueError("the live source needs the base_url option of the listings service")
        return HttpTransport(self.options["base_url"], self.options.get("api_key_env", "LISTINGS_API_KEY"), self.size)

    def read(self, partition: RegionPartition):
        fetch = self._transport()
        for country, state in partition.regions:
            yield from self._region(fetch, country, state)

    def _region(self, fetch, country: str, state: str):
        start = (self.as_of + dt.timedelta(days=1)).strftime("%Y-%m-%dT00:00:00Z")
        run_ts = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
        run_id = _id(country, state, self.as_of, run_ts.isoformat())
        page, last = 0, 0
        while page <= last:
            if page > 0 and self.pause > 0:
                time.sleep(self.pause)
            for attempt in range(1, self.retries + 2):
                status, body = fetch(country, state, start, page)
                fetched = dt.datetime.now(dt.timezone.utc)
                yield (_id(run_id, page, attempt, fetched.isoformat()), run_id, country, state, self.as_of, run_ts,
                       page, attempt, fetched, status, body)
                answer = parsed(body) if status == 200 else None
                if answer is not None:
                    break
                if attempt <= self.retries and self.retry_wait > 0:
                    time.sleep(self.retry_wait)
            else:
                return
            if page == 0:
                try:
                    total = int(answer["page"]["totalPages"])
                except (ValueError, KeyError, TypeError):
                    return
                last = max(1, min(self.max_pages, total)) - 1
            page += 1


class ListingsFeedSource(DataSource):
    @classmethod
    def name(cls):
        return "listings_feed"

    def schema(self):
        return FEED_PAGES_SCHEMA

    def reader(self, schema):
        return ListingsFeedReader(self.options)


def read_live_pages(spark, regions: list[tuple[str, str]], as_of: dt.date, **options):
    """Fetch the pages of ``regions`` for a refresh on ``as_of``; one row per attempt."""
    spark.dataSource.register(ListingsFeedSource)
    opts = {"regions": json.dumps([list(r) for r in regions]), "as_of": as_of.isoformat()}
    opts.update({k: str(v) for k, v in options.items()})
    return spark.read.format("listings_feed").options(**opts).load()
