"""Small hand-built cases for the operators; all rows here are made up for the tests."""

import datetime as dt
import glob
import json

import pytest
from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.functions import daylight_hours, kelvin_to_fahrenheit, ntz, round_to_int, valid_local_time
from feedlake.operators import forecasts, readings
from feedlake.sinks import tables
from feedlake.sources import payloads as pl

T = dt.datetime

FIVE_DAY_BODY = json.dumps({"DailyForecasts": [
    {"Date": "2024-03-09T07:00:00-05:00", "Temperature": {"Minimum": {"Value": 30.5}, "Maximum": {"Value": 44.4}},
     "Day": {"IconPhrase": "Showers, then sun", "HasPrecipitation": True, "PrecipitationType": "Rain",
             "PrecipitationIntensity": "Light"}},
    {"Date": "2024-03-10T23:00:00-04:00", "Temperature": {"Minimum": {"Value": -2.5}, "Maximum": {"Value": 20}},
     "Day": {"IconPhrase": "Sunny", "HasPrecipitation": False}},
    {"Date": "2024-03-11T07:00:00-04:00", "Temperature": {"Minimum": {"Value": 25}, "Maximum": {"Value": 33}},
     "Day": {"IconPhrase": "Flurries", "HasPrecipitation": True, "PrecipitationType": "Snow"}},
]})

DAILY_BODY = json.dumps({"timezone": "America/New_York", "timezone_offset": -18000, "daily": [
    {"dt": 1710003600, "sunrise": 1709982900, "sunset": 1710025200, "temp": {"min": 273.15, "max": 300},
     "clouds": 75, "rain": 2.5, "weather": [{"main": "Clouds", "description": "overcast"},
                                            {"main": "Rain", "description": "light rain"}]},
    {"dt": 1710090000, "sunrise": 1710069180, "sunset": 1710117000, "temp": {"min": 278.15, "max": 283.15},
     "clouds": 0, "snow": 1.25, "weather": []},
]})


def payload_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.FORECAST_PAYLOADS)


def test_five_day_flatten_keeps_text_and_blanks_pairs(spark):
    p = pl.parse_payloads(payload_frame(spark, [(1, 7, "five_day", T(2024, 3, 9, 10, 25), 200, FIVE_DAY_BODY)]))
    rows = {r.the_date[:10]: r for r in forecasts.flatten_five_day(pl.usable(p, pl.FIVE_DAY)).collect()}
    assert rows["2024-03-09"].day_phrase == "Showers, then sun"
    assert (rows["2024-03-09"].day_precip_type, rows["2024-03-09"].day_precip_intensity) == ("Rain", "Light")
    assert rows["2024-03-10"].the_date == "2024-03-10T23:00:00-04:00"
    assert (rows["2024-03-11"].day_precip_type, rows["2024-03-11"].day_precip_intensity) == ("", "")
    snap = forecasts.five_day_snapshot(forecasts.flatten_five_day(pl.usable(p, pl.FIVE_DAY))).collect()
    assert sorted(r.the_date for r in snap) == [dt.date(2024, 3, 9), dt.date(2024, 3, 10), dt.date(2024, 3, 11)]


def test_daily_flatten_last_condition_carry_and_units(spark):
    p = pl.parse_payloads(payload_frame(spark, [(2, 7, "daily", T(2024, 3, 9, 10, 25), 200, DAILY_BODY)]))
    rows = sorted(forecasts.flatten_daily_forecast(pl.usable(p, pl.DAILY)).collect(), key=lambda r: r.forecast_date)
    assert rows[0].weather_main == "Rain" and rows[0].weather_description == "light rain"
    assert rows[1].weather_main == "Rain"
    assert rows[0].max_temp == 80.33000000000004 and rows[0].min_temp == 32.0
    assert (rows[0].rain, rows[0].snow, rows[1].rain, rows[1].snow) == (2.5, 0.0, 0.0, 1.25)
    assert rows[0].sunrise == "2024-03-09 06:15:00" and rows[0].sunset == "2024-03-09 18:00:00"
    assert rows[1].sunset == "2024-03-10 19:30:00"


def test_daily_first_day_without_weather_is_null(spark):
    body = json.dumps({"timezone": "UTC", "timezone_offset": 0, "daily": [
        {"dt": 0, "sunrise": 1, "sunset": 2, "temp": {"min": 280, "max": 290}, "clouds": 1, "weather": [],
         "rain": None}]})
    p = pl.parse_payloads(payload_frame(spark, [(3, 7, "daily", T(2024, 1, 1), 200, body)]))
    row = forecasts.flatten_daily_forecast(pl.usable(p, pl.DAILY)).collect()[0]
    assert row.weather_main is None and row.rain == 0.0


@pytest.mark.parametrize("status,body,provider,reason", [
    (503, "<html>busy</html>", "five_day", "http_error"),
    (None, "", "daily", "http_error"),
    (200, '{"DailyForecasts": [{"Date": "2024', "five_day", "not_json"),
    (200, "<html>oops</html>", "daily", "not_json"),
    (200, '{"DailyForecasts": [{"Date": "2024-01-01T07:00:00-05:00", "Day": {"IconPhrase": "x", '
          '"HasPrecipitation": false}}]}', "five_day", "missing_field"),
    (200, '{"timezone": "UTC", "timezone_offset": null, "daily": []}', "daily", "missing_field"),
    (200, json.dumps({"DailyForecasts": [json.loads(FIVE_DAY_BODY)["DailyForecasts"][0]] * 2}), "five_day",
     "duplicate_date"),
    (200, '{"DailyForecasts": []}', "five_day", None),
    (200, '{"timezone": "UTC", "timezone_offset": 0, "daily": []}', "daily", None),
])
def test_payload_validation_reasons(spark, status, body, provider, reason):
    p = pl.parse_payloads(payload_frame(spark, [(4, 7, provider, T(2024, 1, 1), status, body)]))
    assert p.collect()[0].reason == reason


def test_round_and_daylight(spark):
    df = spark.createDataFrame([(30.5, -2.5, 2.5)], "a double, b double, c double")
    r = df.select(round_to_int("a").alias("a"), round_to_int("b").alias("b"), round_to_int("c").alias("c")).first()
    assert (r.a, r.b, r.c) == (31, -3, 3)
    r = spark.range(1).select(daylight_hours(ntz("2024-03-10 06:13:00"), ntz("2024-03-10 19:30:00")).alias("d")).first()
    assert r.d == 13.283333333333333
    assert spark.range(1).select(kelvin_to_fahrenheit(F.lit(300.0))).first()[0] == 80.33000000000004


def test_valid_local_time(spark):
    texts = ["2024-03-09 07:45:00", "2024-02-30 00:00:00", "2024-03-09 24:00:00", "2024-03-09 7:45:00",
             "2024-03-09 07", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r.ok for r in df.select(valid_local_time("t").alias("ok")).collect()] == [True, False, False, False,
                                                                                   False, False]


def test_combined_weather_example(spark):
    t1, t2 = T(2024, 3, 9, 9, 25), T(2024, 3, 9, 10, 25)
    five = spark.createDataFrame([
        (7, t2, dt.date(2024, 3, 9), 30.5, 44.4, "Showers, then sun", True, "Rain", "Light"),
        (7, t2, dt.date(2024, 3, 10), -2.5, 20.0, "Sunny", False, "", ""),
        (7, t2, dt.date(2024, 3, 11), 25.0, 33.0, "Flurries", True, "", ""),
        (7, t1, dt.date(2024, 3, 9), 31.0, 45.0, "Old", False, "", ""),
    ], "site_id bigint, time_recorded timestamp_ntz, the_date date, min_temp double, max_temp double, "
       "day_phrase string, day_precip boolean, day_precip_type string, day_precip_intensity string")
    daily = spark.createDataFrame([
        (7, t2, dt.date(2024, 3, 9), T(2024, 3, 9, 6, 15), T(2024, 3, 9, 18, 0)),
        (7, t2, dt.date(2024, 3, 10), T(2024, 3, 10, 6, 13), T(2024, 3, 10, 19, 30)),
        (7, t1, dt.date(2024, 3, 9), T(2024, 3, 9, 6, 14), T(2024, 3, 9, 17, 59)),
        (7, T(2024, 3, 9, 8, 25), dt.date(2024, 3, 9), T(2024, 3, 9, 6, 16), T(2024, 3, 9, 18, 2)),
    ], "site_id bigint, time_recorded timestamp_ntz, forecast_date date, sunrise timestamp_ntz, sunset timestamp_ntz")
    rows = {r.the_date: r for r in forecasts.combined_weather(five, daily).collect()}
    assert set(rows) == {dt.date(2024, 3, 9), dt.date(2024, 3, 10)}
    a, b = rows[dt.date(2024, 3, 9)], rows[dt.date(2024, 3, 10)]
    assert (a.time_recorded, a.min_temp, a.max_temp, a.daylight) == (t2, 31, 44, 11.8)
    assert (a.sunrise, a.sunset) == (T(2024, 3, 9, 6, 14), T(2024, 3, 9, 18, 2))
    assert (b.min_temp, b.max_temp, b.daylight) == (-3, 20, 13.283333333333333)
    dup = five.unionByName(five.where(F.col("time_recorded") == t2).where(F.col("the_date") == dt.date(2024, 3, 9)))
    assert forecasts.combined_weather(dup, daily).count() == 3


def test_null_aware_not_in(spark):
    rows = spark.createDataFrame([(1, T(2024, 1, 1)), (1, T(2024, 1, 2)), (2, T(2024, 1, 1)), (3, T(2024, 1, 1)),
                                  (3, None)], "site_id bigint, time_recorded timestamp_ntz")
    stored = spark.createDataFrame([(1, T(2024, 1, 1)), (2, None), (2, T(2024, 1, 5))],
                                   "site_id bigint, time_recorded timestamp_ntz")
    kept = forecasts.unseen_snapshots(rows, stored, ["site_id", "time_recorded"], null_aware=True).collect()
    assert {(r.site_id, r.time_recorded) for r in kept} == {(1, T(2024, 1, 2)), (3, T(2024, 1, 1)), (3, None)}
    plain = forecasts.unseen_snapshots(rows, stored, ["site_id", "time_recorded"]).count()
    assert plain == 4


READING_COLS = "site_id bigint, request_id bigint, run_ts timestamp_ntz, reading_time string, value double"


def test_current_state_rules(spark):
    rows = spark.createDataFrame([
        (7, 1, T(2024, 3, 8, 12), "2024-03-08 12:00:00", 400.0),
        (7, 2, T(2024, 3, 9, 13), "2024-03-08 12:00:00", None),       # a NULL overwrites
        (7, 2, T(2024, 3, 9, 13), "2024-03-09 08:00:00", 11.0),
        (7, 2, T(2024, 3, 9, 13), "2024-03-09 08:00:00", 11.0),       # landed twice
        (7, 2, T(2024, 3, 9, 13), "2024-03-09 02:00:00", 1.0),        # clock change: two values
        (7, 2, T(2024, 3, 9, 13), "2024-03-09 02:00:00", 2.0),
        (7, 1, T(2024, 3, 8, 12), "2024-03-09 02:00:00", 5.0),
        (7, 2, T(2024, 3, 9, 13), "2024-03-09 12", 3.0),              # cut short
        (8, 3, T(2024, 3, 9, 13), "2024-03-09 08:00:00", 9.0),
    ], READING_COLS)
    state = {(r.site_id, str(r.reading_time)): (r.value, r.request_id)
             for r in readings.current_state(readings.typed_readings(rows, distinct=False)).collect()}
    assert state[(7, "2024-03-08 12:00:00")] == (None, 2)
    assert state[(7, "2024-03-09 08:00:00")] == (11.0, 2)
    assert state[(7, "2024-03-09 02:00:00")] == (5.0, 1)
    assert state[(8, "2024-03-09 08:00:00")] == (9.0, 3)
    assert len(state) == 4



def _state_by_loop(rows):
    """Current state written as a plain loop: per key, the newest poll with one value."""
    import math
    polls = {}
    for site, req, run, t, v in rows:
        key = "nan" if isinstance(v, float) and math.isnan(v) else v
        polls.setdefault((site, t), {}).setdefault((run, req), set()).add(key)
    out = {}
    for key, by_poll in polls.items():
        for (run, req) in sorted(by_poll, reverse=True):
            values = by_poll[(run, req)]
            if len(values) == 1:
                out[key] = (values.pop(), req)
                break
    return out


def test_current_state_matches_loop(spark):
    import math
    import random
    rnd = random.Random(11)
    # made-up polls: repeated rows, NULLs, NaN, ties in run time, and polls that give one
    # quarter hour several values (some keys have only such polls)
    rows = []
    for req in range(1, 41):
        site = rnd.choice([1, 2, None])
        run = T(2024, 3, 9, rnd.randint(0, 5))
        for q in rnd.sample(range(12), 6):
            t = f"2024-03-09 {q // 4:02d}:{(q % 4) * 15:02d}:00"
            v = rnd.choice([None, float("nan"), 1.0, 2.0, 3.0])
            rows += [(site, req, run, t, v)] * rnd.choice([1, 1, 2, 5])
            if rnd.random() < 0.3:
                rows.append((site, req, run, t, rnd.choice([None, float("nan"), 1.0, 4.0])))
    df = spark.createDataFrame(rows, READING_COLS)
    got = {}
    for r in readings.current_state(readings.typed_readings(df, distinct=False)).collect():
        v = "nan" if isinstance(r.value, float) and math.isnan(r.value) else r.value
        got[(r.site_id, str(r.reading_time))] = (v, r.request_id)
    assert got == _state_by_loop(rows)

def _log_by_loop(rows, lookback=dt.timedelta(hours=4)):
    """Poll-by-poll production log, written as a plain loop for comparison."""
    polls = {}
    for site, req, run, t, v in set(rows):
        if v is not None and t is not None:
            polls.setdefault((site, run, req), []).append((t, v))
    marks, out = {}, []
    for (site, run, req) in sorted(polls):
        mark = marks.get(site)
        added = [(t, v) for t, v in polls[(site, run, req)] if mark is None or t >= mark - lookback]
        out += [(site, t, v, run) for t, v in added]
        if added:
            marks[site] = max([t for t, _ in added] + ([mark] if mark else []))
    return sorted(out)


def test_production_log_equals_poll_loop(spark):
    base = T(2024, 3, 9)
    q = dt.timedelta(minutes=15)
    rows = []
    # made-up polls: overlapping windows, a late poll, NULLs, zeros, a repeated row and repeated times
    for k, (run_h, first, last) in enumerate([(10, 0, 40), (14, 30, 56), (15, 10, 20), (22, 50, 88), (23, 0, 90)]):
        for i in range(first, last):
            v = None if i % 11 == 0 else float(i % 7)
            rows.append((1, 100 + k, base + dt.timedelta(hours=run_h), base + i * q, v))
    rows.append(rows[3])
    rows.append((1, 104, base + dt.timedelta(hours=23), base + 60 * q, 99.0))
    rows += [(2, 200, base + dt.timedelta(hours=5), base + i * q, 1.0) for i in range(5)]
    df = spark.createDataFrame([(s, r, run, t.strftime("%Y-%m-%d %H:%M:%S"), v) for s, r, run, t, v in rows],
                               READING_COLS)
    got = sorted((r.site_id, r.production_time, r.production, r.time_inserted)
                 for r in readings.production_log(readings.typed_readings(df, distinct=False)).collect())
    assert got == _log_by_loop(rows)
    none = readings.production_log(readings.typed_readings(df, distinct=False), on_empty="none").count()
    assert none == 0


def test_lookback_filter_fixture(spark):
    marks = spark.createDataFrame([(7, T(2024, 3, 9, 12, 0))], "site_id bigint, mark timestamp_ntz")
    batch = spark.createDataFrame([
        (7, 2, T(2024, 3, 9, 13), T(2024, 3, 9, 7, 45), 5.0),
        (7, 2, T(2024, 3, 9, 13), T(2024, 3, 9, 8, 0), 11.0),
        (7, 2, T(2024, 3, 9, 13), T(2024, 3, 9, 12, 0), None),
        (7, 2, T(2024, 3, 9, 13), T(2024, 3, 9, 12, 15), 420.5),
        (9, 3, T(2024, 3, 9, 13), T(2024, 3, 9, 1, 0), 1.0),
    ], "site_id bigint, request_id bigint, run_ts timestamp_ntz, reading_time timestamp_ntz, value double")
    kept = sorted((r.site_id, r.value) for r in readings.lookback_filter(batch, marks).collect())
    assert kept == [(7, 11.0), (7, 420.5), (9, 1.0)]
    assert readings.lookback_filter(batch, marks, on_empty="none").count() == 2


def test_upsert_table_is_idempotent_and_order_aware(spark, tmp_path):
    path, changes = str(tmp_path / "t"), str(tmp_path / "c")
    schema = "site_id bigint, reading_time timestamp_ntz, value double, updated_at timestamp_ntz, request_id bigint, day date"
    first = spark.createDataFrame([(1, T(2024, 1, 1, 10), 1.0, T(2024, 1, 2), 5, dt.date(2024, 1, 1)),
                                   (1, T(2024, 1, 3, 10), 3.0, T(2024, 1, 3), 6, dt.date(2024, 1, 3))], schema)
    keys, order = ["site_id", "reading_time"], ["updated_at", "request_id"]
    assert tables.upsert_table(spark, path, first, keys, order, "day", changes + "1") == 2
    assert tables.upsert_table(spark, path, first, keys, order, "day", changes + "2") == 0
    older = spark.createDataFrame([(1, T(2024, 1, 1, 10), 9.0, T(2024, 1, 1), 4, dt.date(2024, 1, 1)),
                                   (1, T(2024, 1, 1, 11), None, T(2024, 1, 1), 4, dt.date(2024, 1, 1))], schema)
    assert tables.upsert_table(spark, path, older, keys, order, "day", changes + "3") == 1
    newer = spark.createDataFrame([(1, T(2024, 1, 1, 10), None, T(2024, 1, 5), 7, dt.date(2024, 1, 1))], schema)
    assert tables.upsert_table(spark, path, newer, keys, order, "day", changes + "4") == 1
    got = {(str(r.reading_time), r.value) for r in spark.read.parquet(path).collect()}
    assert got == {("2024-01-01 10:00:00", None), ("2024-01-01 11:00:00", None), ("2024-01-03 10:00:00", 3.0)}
