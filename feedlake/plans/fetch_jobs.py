"""Polling the providers of every site."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from feedlake.plans import inputs
from feedlake.plans.reading_jobs import rolling_request_windows
from feedlake.session import new_work_dir
from feedlake.sinks import tables
from feedlake.sources import fetch

#: URL templates by feed, replaced by the settings ``feedlake.url.<feed>`` of the session. The names never resolve.
URLS = {
    "energy": "https://monitoring.invalid/energy?site=%s&start=%s&end=%s",
    "power": "https://monitoring.invalid/power?site=%s&start=%s&end=%s",
    "five_day": "https://weather.invalid/five_day?lat=%s&lon=%s",
    "daily": "https://weather.invalid/daily?lat=%s&lon=%s",
}


def feed_fetch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Send today's energy, power and forecast requests of every site; one row per request with its outcome.

    A request that gets no answer is recorded with the kind of error. ``feedlake.key_param`` and
    ``feedlake.key`` name a credential that is added when sending and never stored. The responses are
    landed once, so later reads do not fetch again.
    """
    templates = {feed: spark.conf.get(f"feedlake.url.{feed}", url) for feed, url in URLS.items()}
    key_param, key = spark.conf.get("feedlake.key_param", None), spark.conf.get("feedlake.key", None)
    sites = inputs.sites(spark, base_dir)
    requests = fetch.request_table(rolling_request_windows(sites, dt.date.today()), sites, templates)
    path = f"{new_work_dir(spark, 'feed_fetch')}/responses"
    tables.stage_overwrite(fetch.fetch(requests, lambda: fetch.UrlTransport(10.0, key_param, key)), path)
    return spark.read.parquet(path)
