"""The history of stored values and the plan of repeated requests, on readings made up for the tests."""

import datetime as dt

from feedlake.operators.energy import clock_shift, fleet_output, incomplete_windows
from feedlake.operators.readings import value_history

NOON = dt.datetime(2024, 5, 1, 12)


def _hour(k):
    return dt.datetime(2024, 5, 2, k)


def test_value_history_keeps_returning_values_and_nulls(spark):
    polls = [(1, 5.0), (2, 5.0), (3, None), (4, 0.0), (5, 5.0), (5, 7.0)]
    rows = [(1, f"r{n}", _hour(hour), NOON, value) for n, (hour, value) in enumerate(polls)]
    rows += [(1, "s", _hour(6), NOON, 1.0), (1, "s", _hour(6), NOON, 2.0), rows[0]]
    typed = spark.createDataFrame(rows, "site_id long, request_id string, run_ts timestamp_ntz, reading_time timestamp_ntz, value double")
    got = sorted((r.valid_from, r.value, r.valid_to) for r in value_history(typed).collect())
    assert got == [(_hour(1), 5.0, _hour(3)), (_hour(3), None, _hour(4)), (_hour(4), 0.0, _hour(5)), (_hour(5), 7.0, None)]
    assert value_history(typed.limit(0)).count() == 0


def test_incomplete_days_join_to_windows(spark):
    first = dt.date(2024, 5, 1)
    slots = [dt.datetime(2024, 5, 1) + dt.timedelta(minutes=15 * k) for k in range(96 * 5)]
    held = [s for s in slots if s.day in (1, 4) or (s.day == 3 and s.hour)] + [dt.datetime(2024, 5, 3, 0, 7)]
    stored = spark.createDataFrame([(1, s, None) for s in held] + [(3, s, 1.0) for s in slots] + [(9, slots[0], 1.0)],
                                   "site_id long, reading_time timestamp_ntz, value double")
    sites = spark.createDataFrame([(1,), (2,), (3,)], "site_id long")
    got = {tuple(r) for r in incomplete_windows(stored, sites, first, dt.date(2024, 5, 5)).collect()}
    assert got == {(1, "2024-05-02", "2024-05-03", 2, 100), (1, "2024-05-05", "2024-05-05", 1, 96),
                   (2, "2024-05-01", "2024-05-05", 5, 480)}


def test_fleet_output_over_clock_changes(spark):
    sites = spark.createDataFrame([(1, "Europe/Berlin", 10.0), (2, "Europe/Berlin", 30.0), (3, "UTC", 10.0), (4, "UTC", None)],
                                  "site_id long, timezone string, capacity_kw double")
    twice, skipped, utc = dt.datetime(2025, 10, 26, 2, 30), dt.datetime(2025, 3, 30, 2, 30), dt.datetime(2025, 10, 26, 0, 30)
    rows = [(1, twice, 1e6), (1, skipped, 5e6), (3, utc, 2e6), (4, utc, 9e6), (2, utc, None), (3, skipped, 0.0)]
    stored = spark.createDataFrame(rows, "site_id long, reading_time timestamp_ntz, value double")
    got = {r.utc_time: (r.reported_mwh, r.estimated_mwh, r.coverage) for r in fleet_output(stored, sites).collect()}
    assert got == {utc: (3.0, 6.0, 0.4), skipped: (0.0, 0.0, 0.2)}


def test_clock_shift_against_the_sun(spark):
    slots = [dt.datetime(2024, 5, 1) + dt.timedelta(minutes=15 * k) for k in range(96)]
    rows = [(site, s, float(max(0, 20 - abs(k - 47.5 - late)))) for site, late in ((1, 0), (2, 4)) for k, s in enumerate(slots)]
    stored = spark.createDataFrame(rows + [(3, s, 1.0) for s in slots[1:]], "site_id long, reading_time timestamp_ntz, value double")
    sites = spark.createDataFrame([(k, "UTC", 0.0) for k in (1, 2, 3)], "site_id long, timezone string, longitude double")
    got = {r.site_id: (r.days, round(r.shift_minutes, 6), r.suspect) for r in clock_shift(stored, sites).collect()}
    assert got == {1: (1, 0.0, False), 2: (1, 60.0, True)}
