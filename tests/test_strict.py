"""Input that does not convert: strict reads fail, whole polls are set aside, broken bodies are rejected."""

import datetime as dt

import pytest

from feedlake.operators.readings import strict_readings
from feedlake.plans import reading_jobs
from feedlake.sources.payloads import parse_payloads

NOON = dt.datetime(2025, 1, 1, 12)


def test_strict_readings_fail_on_a_time_that_does_not_convert(spark):
    rows = [(1, "2025-01-01 00:15:00"), (2, "2025-02-30 00:00:00")]
    frame = spark.createDataFrame(rows, "site_id long, reading_time string")
    assert strict_readings(frame.where("site_id = 1")).first().reading_time == dt.datetime(2025, 1, 1, 0, 15)
    with pytest.raises(Exception, match="does not convert: 2025-02-30"):
        strict_readings(frame).collect()


def test_inferred_columns_have_the_types_and_values_of_the_staged_rows(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    got = reading_jobs.csv_scan_inferred(spark, base)
    assert dict(got.dtypes) == {"site_id": "int", "request_id": "bigint", "date": "timestamp", "value": "double"}
    want = reading_jobs.latest_poll_rows(spark.read.parquet(f"{base}/energy_readings.parquet"), "energy").drop("feed")
    assert sorted((r.site_id, r.request_id, f"{r.date:%Y-%m-%d %H:%M:%S}", r.value) for r in got.collect()) == sorted(map(tuple, want.collect()))


def test_bodies_that_break_out_of_their_place_are_not_json(spark):
    # made-up bodies, among them ones that would close the text put around them
    good = '{"DailyForecasts":[]}'
    bodies = [good, f" {good}\n", good + '],"x":[1', good + '],"x":[{}', good + '],"bodies":[{}', good + good, good + ",{}", good + "]}", good[:-1], "[]", ""]
    rows = [(k, 1, "five_day", NOON, 200, body) for k, body in enumerate(bodies)]
    parsed = parse_payloads(spark.createDataFrame(rows, "request_id long, site_id long, provider string, run_ts timestamp_ntz, http_status int, body string"))
    assert [r.reason for r in sorted(parsed.collect())] == [None, None] + ["not_json"] * (len(bodies) - 2)
