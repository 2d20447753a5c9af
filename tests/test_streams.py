"""Stream jobs over landing folders split into several files equal the batch jobs."""

import glob
import os
from datetime import datetime

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from feedlake.plans import forecast_jobs, reading_jobs
from feedlake.plans.cycle import Store
from feedlake.streaming import jobs, sinks
from tests.sql_check import normalise


def land_in_pieces(src_dir, name, dest, pieces, reverse=False, order=None, whole_polls=True):
    """Copy a landing table into ``pieces`` files ordered by poll time (made-up arrival).

    Files are cut between requests, or with ``whole_polls=False`` at any row.
    """
    table = pq.read_table(f"{src_dir}/{name}.parquet")
    table = table.take(pc.sort_indices(table, sort_keys=[("run_ts", "ascending"), ("request_id", "ascending")]))
    n = table.num_rows
    ids = table.column("request_id").to_pylist()
    bounds = [0]
    for i in range(1, pieces):
        b = max(round(i * n / pieces), bounds[-1])
        while whole_polls and 0 < b < n and ids[b] == ids[b - 1]:
            b += 1
        bounds.append(b)
    bounds.append(n)
    if order is None:
        order = list(range(pieces))[::-1] if reverse else list(range(pieces))
    for k, i in enumerate(order):
        path = f"{dest}/{name}-{i:04d}.parquet"
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
        os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))


def same(a, b):
    return normalise(a.columns, [tuple(r) for r in a.collect()], a.columns) == \
        normalise(b.columns, [tuple(r) for r in b.select(*a.columns).collect()], a.columns)


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def test_energy_upsert_any_order(spark, small, tmp_path):
    land_in_pieces(small, "energy_readings", tmp_path, 4, reverse=True)
    streamed = jobs.stream_energy_upsert(spark, str(tmp_path), max_files_per_trigger=1)
    assert same(streamed, reading_jobs.energy_current_upsert(spark, small))


def test_reading_streams_with_polls_cut_anywhere(spark, data_dir, tmp_path):
    odd = os.path.join(data_dir, "odd")
    land_in_pieces(odd, "energy_readings", tmp_path, 5, whole_polls=False)
    assert same(jobs.stream_energy_upsert(spark, str(tmp_path), max_files_per_trigger=1), reading_jobs.energy_current_upsert(spark, odd))
    assert same(jobs.stream_lookback_append(spark, str(tmp_path), max_files_per_trigger=1), reading_jobs.production_log_append(spark, odd))


def test_second_part_of_a_poll(spark, tmp_path):
    # made-up readings: the second part contradicts 02:00 and brings an hour the first part lacked
    def part(*rows):
        schema = "site_id long, request_id long, run_ts timestamp_ntz, reading_time string, value double"
        return spark.createDataFrame([(1, 7, datetime(2025, 1, 2), f"2025-01-01 {t}:00", v) for t, v in rows], schema)
    parts = [part(("02:00", 1.0)), part(("02:00", 2.0)), part(("03:00", 5.0))]
    store = Store(str(tmp_path / "store"))
    upsert, log = sinks.CurrentStateUpsert(store, "solar_values", "value", "reading_time", "value"), sinks.LookbackAppend(store)
    stored = []
    for number, rows in enumerate(parts):
        upsert(rows, number)
        log(rows, number)
        stored.append([r["value"] for r in upsert.table(spark).read().collect()])
    assert stored == [[1.0], [], [5.0]]
    assert sorted(r["value"] for r in upsert.ambiguous(spark).read().collect()) == [1.0, 2.0]
    assert sorted(r["production"] for r in spark.read.parquet(store.target("solar_production")).collect()) == [1.0, 2.0, 5.0]


def test_power_upsert(spark, small, tmp_path):
    land_in_pieces(small, "power_readings", tmp_path, 3, reverse=True)
    streamed = jobs.stream_power_upsert(spark, str(tmp_path), max_files_per_trigger=1)
    assert same(streamed, reading_jobs.power_current_upsert(spark, small))


def test_lookback_append_in_poll_order(spark, small, tmp_path):
    land_in_pieces(small, "energy_readings", tmp_path, 4)
    streamed = jobs.stream_lookback_append(spark, str(tmp_path), max_files_per_trigger=1)
    assert same(streamed, reading_jobs.production_log_append(spark, small))


def test_combined_refresh(spark, small, tmp_path):
    land_in_pieces(small, "forecast_payloads", tmp_path, 3)
    streamed = jobs.stream_combined_refresh(spark, str(tmp_path), max_files_per_trigger=1)
    assert same(streamed, forecast_jobs.combined_weather_increment(spark, small))


def test_snapshot_ingest_once_per_payload(spark, small, tmp_path):
    land_in_pieces(small, "forecast_payloads", tmp_path, 3)
    log = jobs.stream_snapshot_ingest(spark, str(tmp_path), max_files_per_trigger=1)
    rejects = forecast_jobs.forecast_payload_validation(spark, small).count()
    total = pq.read_table(f"{small}/forecast_payloads.parquet").num_rows
    assert log.count() == log.select("request_id").distinct().count() == total - rejects
    rows = log.groupBy().sum("rows_appended").first()[0]
    assert rows == (forecast_jobs.five_day_history_append(spark, small).count()
                    + forecast_jobs.daily_forecast_history(spark, small).count())


def test_failure_streaks_any_order(spark, small, tmp_path):
    land_in_pieces(small, "fetch_log", tmp_path, 5, reverse=True)
    streamed = jobs.stream_failure_streaks(spark, str(tmp_path), max_files_per_trigger=2)
    log = spark.read.parquet(f"{small}/fetch_log.parquet")
    assert same(streamed, sinks.failure_runs(log))


def test_failure_streaks_scrambled_arrival(spark, data_dir, tmp_path):
    # made-up arrival order: late pieces land before, between and after stored runs
    odd = os.path.join(data_dir, "odd")
    land_in_pieces(odd, "fetch_log", tmp_path, 7, order=[3, 0, 6, 1, 5, 2, 4])
    streamed = jobs.stream_failure_streaks(spark, str(tmp_path), max_files_per_trigger=1)
    log = spark.read.parquet(f"{odd}/fetch_log.parquet")
    assert same(streamed, sinks.failure_runs(log))


def test_request_volume_counts_every_row_once(spark, small, tmp_path):
    land_in_pieces(small, "fetch_log", tmp_path, 4, reverse=True)
    streamed = jobs.stream_request_volume(spark, str(tmp_path), max_files_per_trigger=1)
    total = pq.read_table(f"{small}/fetch_log.parquet").num_rows
    assert streamed.groupBy().sum("requests").first()[0] == total


def test_reading_dedup(spark, small, tmp_path):
    land_in_pieces(small, "energy_readings", tmp_path, 3)
    streamed = jobs.stream_reading_dedup(spark, str(tmp_path), max_files_per_trigger=1)
    raw = spark.read.parquet(f"{small}/energy_readings.parquet")
    assert same(streamed, raw.distinct())


def test_replayed_micro_batch_changes_nothing(spark, small, tmp_path):
    store = Store(str(tmp_path / "store"))
    raw = spark.read.parquet(f"{small}/energy_readings.parquet")
    handler = sinks.CurrentStateUpsert(store, "solar_values", "value", "reading_time", "value")
    handler(raw, 0)
    before = handler.table(spark).read().collect()
    handler(raw, 0)
    after = handler.table(spark).read().collect()
    assert sorted(map(tuple, before)) == sorted(map(tuple, after))
    log = sinks.LookbackAppend(store)
    log(raw, 1)
    n = spark.read.parquet(store.target("solar_production")).count()
    log(raw, 1)
    assert spark.read.parquet(store.target("solar_production")).count() == n
    assert glob.glob(store.target("solar_production") + "/*")
