"""Fetching the feeds over HTTP as a distributed job.

The request table (one row per site and feed, with its URL) is spread over the
executors and each task sends its requests through one transport, so a fleet of
sites is polled in parallel. Every request yields a row with its status, body,
error and duration: a failed request is recorded, never raised, and an error page is
kept with its status rather than mistaken for data.

A transport is any picklable callable ``url -> (status, body)`` that may raise; it
is created once per task from ``transport_factory``. Credentials belong to the
transport (added when sending), so no table ever holds them.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions import build_request_url

FETCH_SCHEMA = ("site_id bigint, feed string, url string, http_status int, body string, error string, "
                "duration_ms int")

Transport = Callable[[str], tuple[int, str]]


class UrlTransport:
    """HTTP GET with the standard library; adds ``key_param=key`` to each URL when sending."""

    def __init__(self, timeout: float = 30.0, key_param: str | None = None, key: str | None = None):
        self.timeout, self.key_param, self.key = timeout, key_param, key

    def __call__(self, url: str) -> tuple[int, str]:
        if self.key_param and self.key:
            sep = "&" if "?" in url else "?"
            url = f"{url}{sep}{urllib.parse.urlencode({self.key_param: self.key})}"
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as exc:
            return exc.code, exc.read().decode("utf-8", errors="replace")


def request_table(windows: DataFrame, sites: DataFrame, templates: dict[str, str]) -> DataFrame:
    """URLs for every site and feed.

    ``windows``: (site_id, feed, window_start, window_end) for the readings feeds;
    readings templates take ``site_id, window_start, window_end``. Forecast feeds are
    the other keys of ``templates`` and take ``latitude, longitude``.
    """
    readings = windows.where(F.col("feed").isin(*templates)).select(
        "site_id", "feed",
        F.coalesce(*[F.when(F.col("feed") == f, build_request_url(t, "site_id", "window_start", "window_end"))
                     for f, t in templates.items()]).alias("url"))
    reading_feeds = {r for r in ("energy", "power") if r in templates}
    forecast_feeds = [f for f in templates if f not in reading_feeds]
    forecast = sites.select("site_id", "latitude", "longitude",
                            F.explode(F.array(*[F.lit(f) for f in forecast_feeds])).alias("feed"))
    forecast = forecast.select("site_id", "feed", F.coalesce(*[
        F.when(F.col("feed") == f, build_request_url(templates[f], "latitude", "longitude"))
        for f in forecast_feeds]).alias("url"))
    return readings.unionByName(forecast) if forecast_feeds else readings


def fetch(requests: DataFrame, transport_factory: Callable[[], Transport], tasks: int | None = None) -> DataFrame:
    """Send every request once; one row per request with its outcome.

    ``tasks`` sets how many parallel tasks share the requests (default: the session's
    parallelism). The responses are not recomputed lazily by later actions if the
    caller lands them first, which it should, since a recomputation would fetch again.
    """
    n = tasks or requests.sparkSession.sparkContext.defaultParallelism

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        for batch in batches:
            out = []
            for site_id, feed, url in zip(batch["site_id"], batch["feed"], batch["url"]):
                start = time.monotonic()
                status, body, error = None, None, None
                try:
                    status, body = transport(url)
                    if status != 200:
                        error = f"HTTP {status}"
                except Exception as exc:  # recorded per request; the job goes on
                    # the text of an error may hold the URL with its key, so only kinds are kept
                    reason = getattr(exc, "reason", None)
                    error = type(exc).__name__ + (f": {type(reason).__name__}" if isinstance(reason, Exception) else "")
                out.append((site_id, feed, url, status, body, error, int((time.monotonic() - start) * 1000)))
            yield pd.DataFrame(out, columns=["site_id", "feed", "url", "http_status", "body", "error", "duration_ms"])

    return requests.select("site_id", "feed", "url").repartition(n).mapInPandas(run, FETCH_SCHEMA)
