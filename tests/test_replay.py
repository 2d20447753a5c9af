"""The one-plan replay of the hourly guarded load equals running the load hour by hour."""

import datetime as dt

from pyspark.sql import functions as F

from feedlake.functions import ntz
from feedlake.operators import forecasts

T = dt.datetime
D = dt.date
FIVE = ("site_id bigint, time_recorded timestamp_ntz, the_date date, min_temp double, max_temp double, "
        "day_phrase string, day_precip boolean, day_precip_type string, day_precip_intensity string")
DAILY = "site_id bigint, time_recorded timestamp_ntz, forecast_date date, sunrise timestamp_ntz, sunset timestamp_ntz"


def histories(spark):
    # made-up snapshots: two sites, a date whose sunrise arrives hours after its forecast,
    # a later stamp that supersedes a date, a tie on one stamp, and a stamp polled on the hour
    five = [
        (1, T(2024, 1, 1, 0, 25), D(2024, 1, 1), 1.5, 10.5, "Sunny", False, "", ""),
        (1, T(2024, 1, 1, 0, 25), D(2024, 1, 2), 2.0, 11.0, "Cloudy", False, "", ""),
        (1, T(2024, 1, 1, 0, 25), D(2024, 1, 3), 3.0, 12.0, "Rain", True, "Rain", "Light"),
        (1, T(2024, 1, 1, 3, 0), D(2024, 1, 2), 2.5, 11.5, "Cloudy", False, "", ""),
        (1, T(2024, 1, 1, 3, 0), D(2024, 1, 3), 3.5, 12.5, "Snow", True, "Snow", "Heavy"),
        (1, T(2024, 1, 1, 3, 0), D(2024, 1, 3), 3.5, 12.5, "Snow", True, "Snow", "Heavy"),
        (1, T(2024, 1, 1, 6, 40), D(2024, 1, 3), 4.0, 13.0, "Sunny", False, "", ""),
        (2, T(2024, 1, 1, 1, 10), D(2024, 1, 1), -2.5, 2.5, "Fog", False, "", ""),
        (2, T(2024, 1, 1, 1, 10), D(2024, 1, 4), -1.0, 3.0, "Fog", False, "", ""),
    ]
    daily = [
        (1, T(2024, 1, 1, 0, 26), D(2024, 1, 1), T(2024, 1, 1, 7, 0), T(2024, 1, 1, 17, 0)),
        (1, T(2024, 1, 1, 0, 26), D(2024, 1, 2), T(2024, 1, 2, 7, 1), T(2024, 1, 2, 17, 1)),
        (1, T(2024, 1, 1, 2, 5), D(2024, 1, 2), T(2024, 1, 2, 6, 59), T(2024, 1, 2, 17, 2)),
        (1, T(2024, 1, 1, 4, 30), D(2024, 1, 3), T(2024, 1, 3, 7, 2), T(2024, 1, 3, 17, 3)),
        (1, T(2024, 1, 1, 5, 0), D(2024, 1, 3), T(2024, 1, 3, 7, 0), T(2024, 1, 3, 17, 5)),
        (2, T(2024, 1, 1, 1, 15), D(2024, 1, 1), T(2024, 1, 1, 8, 0), T(2024, 1, 1, 16, 0)),
    ]
    return spark.createDataFrame(five, FIVE), spark.createDataFrame(daily, DAILY)


def test_replay_equals_hour_by_hour(spark):
    five, daily = histories(spark)
    hours = [T(2024, 1, 1, h) for h in range(1, 9)]
    stored, expected = [], []
    for h in hours:
        c = forecasts.combined_weather(five.where(F.col("time_recorded") < ntz(h)),
                                       daily.where(F.col("time_recorded") < ntz(h))).collect()
        stamps = {(r.site_id, r.time_recorded) for r in stored}
        new = [r for r in c if (r.site_id, r.time_recorded) not in stamps]
        stored += new
        expected += [tuple(r) + (h,) for r in new]
    empty = spark.createDataFrame([], "site_id bigint, time_recorded timestamp_ntz")
    got = forecasts.combined_increment(five, daily, empty, ntz(hours[0]), ntz(hours[-1])).collect()
    assert sorted(map(tuple, got)) == sorted(expected)
    assert len(expected) > 0


def test_replay_skips_stored_stamps_and_reruns_add_nothing(spark):
    five, daily = histories(spark)
    empty = spark.createDataFrame([], "site_id bigint, time_recorded timestamp_ntz")
    first = forecasts.combined_increment(five, daily, empty, ntz(T(2024, 1, 1, 1)), ntz(T(2024, 1, 1, 4)))
    stamps = first.select("site_id", "time_recorded")
    rest = forecasts.combined_increment(five, daily, stamps, ntz(T(2024, 1, 1, 1)), ntz(T(2024, 1, 1, 8))).collect()
    whole = forecasts.combined_increment(five, daily, empty, ntz(T(2024, 1, 1, 1)), ntz(T(2024, 1, 1, 8))).collect()
    assert sorted(map(tuple, first.collect() + rest)) == sorted(map(tuple, whole))
    again = forecasts.combined_increment(five, daily, first.unionByName(spark.createDataFrame(rest, first.schema))
                                         .select("site_id", "time_recorded"),
                                         ntz(T(2024, 1, 1, 1)), ntz(T(2024, 1, 1, 8)))
    assert again.count() == 0
