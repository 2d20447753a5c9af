"""Inputs at the edge of what a load may use, and upserts; all payloads here are made up for the test."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from feedlake.functions import parse_local_timestamp
from feedlake.operators import forecasts
from feedlake.sinks import tables
from feedlake.sources import payloads
from feedlake.sources.landing import read_landing

DAY = {"dt": 1700000000, "sunrise": 1699990000, "sunset": 1700030000, "temp": {"min": 280.0, "max": 290.0},
       "weather": [{"main": "Clear", "description": "clear sky"}], "clouds": 40}
BODY = {"timezone": "Europe/Berlin", "timezone_offset": 3600, "daily": [DAY]}


def _body(**day):
    return json.dumps(BODY | {"daily": [DAY | day]})


CASES = [
    (json.dumps(BODY), None), ("\n" + json.dumps(BODY) + "\r\n", None), (json.dumps(BODY) * 2, "not_json"),
    (json.dumps(BODY) + " x}", "not_json"), (json.dumps(BODY) + "," + json.dumps(BODY), "not_json"), ("[" + json.dumps(BODY) + "]", "not_json"),
    (json.dumps(BODY)[:-3], "not_json"), ("<html></html>", "not_json"), ("", "not_json"), ("null", "not_json"),
    (_body(rain="heavy"), None), (_body(rain={"1h": 2.0}), None), (_body(rain=None), None), (_body(rain=1.5), None),
    (_body(clouds=40.0), None), (_body(clouds=None), "missing_field"),
]


def test_payload_reasons(spark):
    rows = [(k, 1, "daily", dt.datetime(2024, 1, 1), 200, body) for k, (body, _) in enumerate(CASES)]
    parsed = payloads.parse_payloads(spark.createDataFrame(
        rows, "request_id long, site_id long, provider string, run_ts timestamp_ntz, http_status int, body string"))
    assert [r.reason for r in parsed.orderBy("request_id").collect()] == [reason for _, reason in CASES]
    flat = {r.request_id: r for r in forecasts.flatten_daily_forecast(payloads.usable(parsed, "daily")).collect()}
    assert flat[14].cloud_pct == 40 and flat[13].rain == 1.5 and flat[10].rain == flat[11].rain == 0.0


def test_time_has_nothing_after_it(spark):
    texts = ["2024-03-09 00:15:00", "2024-03-09 00:15:00\n", "2024-03-09 00:15:00\r", "2024-02-30 00:00:00", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_local_timestamp("t").isNotNull()).collect()
    assert [r[0] for r in got] == [True, False, False, False, False]


def test_upsert_of_named_columns(spark, tmp_path):
    schema = "id long, day date, seen long, a string, b string"
    day, path = dt.date(2024, 1, 1), str(tmp_path / "table")
    def upsert(rows, name, **kw):
        return tables.upsert_table(spark, path, spark.createDataFrame(rows, schema), ["id"], ["seen"], "day", str(tmp_path / name), **kw)
    assert upsert([(1, day, 1, "a1", "b1"), (2, dt.date(2024, 1, 2), 1, "a", "b")], "c1") == 2
    assert upsert([(1, day, 2, "a2", "b2"), (3, day, 2, "a3", "b3")], "c2", update=["a"]) == 2
    got = {r.id: (r.seen, r.a, r.b) for r in spark.read.parquet(path).collect()}
    assert got == {1: (2, "a2", "b1"), 2: (1, "a", "b"), 3: (2, "a3", "b3")}
    with pytest.raises(ValueError, match="more than once"):
        upsert([(1, day, 3, "x", "x"), (1, day, 4, "y", "y")], "c3")


def test_upsert_reads_only_the_days_of_the_batch(spark, tmp_path):
    table = spark.createDataFrame([(k, dt.date(2024, 1, k)) for k in range(1, 10)], "id long, day date")
    table.write.partitionBy("day").parquet(str(tmp_path / "days"))
    part = tables.in_partitions(spark.read.parquet(str(tmp_path / "days")), "day", [dt.date(2024, 1, 3)])
    assert len(part.inputFiles()) >= 1 and part.count() == 1
    plan = part._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "2024-01-03" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_stream_reads_a_table_stored_as_a_folder(spark, data_dir, tmp_path):
    from feedlake.streaming import jobs
    base = f"{data_dir}/sf0.001"
    log = read_landing(spark, base, "fetch_log")
    log.repartition(3).write.parquet(str(tmp_path / "fetch_log.parquet"))
    want = {tuple(r) for r in jobs.stream_request_volume(spark, base).collect()}
    assert want and {tuple(r) for r in jobs.stream_request_volume(spark, str(tmp_path)).collect()} == want
