"""The distributed fetch records each request's outcome; the transport here is a made-up stand-in."""

import datetime as dt

from feedlake.plans.reading_jobs import rolling_request_windows
from feedlake.sources import fetch


class FakeTransport:
    """Answers from the URL alone: site 3 (at 0, 0) times out, power returns an error page."""

    def __call__(self, url):
        if "site=3" in url or "lat=0.0" in url:
            raise TimeoutError("no answer")
        if "/power" in url:
            return 503, "<html>busy</html>"
        return 200, f'{{"echo": "{url}"}}'


def test_fetch_records_every_request(spark):
    sites = spark.createDataFrame([(1, 10.0, 20.0), (2, -5.5, 100.25), (3, 0.0, 0.0)],
                                  "site_id bigint, latitude double, longitude double")
    templates = {"energy": "https://example.invalid/energy?site=%s&start=%s&end=%s",
                 "power": "https://example.invalid/power?site=%s&start=%s&end=%s",
                 "daily": "https://example.invalid/daily?lat=%s&lon=%s"}
    windows = rolling_request_windows(sites, dt.date(2024, 3, 9))
    requests = fetch.request_table(windows, sites, templates)
    rows = fetch.fetch(requests, FakeTransport, tasks=3).collect()
    assert len(rows) == 9
    by = {(r.site_id, r.feed): r for r in rows}
    assert by[(1, "energy")].http_status == 200 and by[(1, "energy")].error is None
    assert "start=2024-02-08" in by[(1, "energy")].url and "end=2024-03-09" in by[(1, "energy")].url
    assert "2024-02-12+00%3A00%3A00" in by[(2, "power")].url
    assert by[(2, "power")].http_status == 503 and by[(2, "power")].error == "HTTP 503"
    assert by[(3, "daily")].http_status is None and "TimeoutError" in by[(3, "daily")].error
    assert all("key" not in r.url for r in rows)
