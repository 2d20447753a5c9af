"""What was known when: forecasts and current-state energy as they stood at the start of past days.

A poll is known on a day if it ran before the day began on the site's own clock. All days are
answered in one plan, from the polls themselves, so nothing has to be stored per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions import daylight_hours
from feedlake.functions.aggregates import exact_sum
from feedlake.operators.energy import with_day


def poll_day(run_ts: str | Column, timezone: str | Column) -> Column:
    """The site's date when a poll ran; the poll is known on every later day."""
    return F.to_date(F.convert_timezone(F.lit("UTC"), timezone, run_ts))


def newest_known(days: DataFrame, snapshots: DataFrame, order: list[str], values: list[str]) -> DataFrame:
    """For each site_id and day: ``values`` of the newest snapshot of that day that was known, by ``order``.

    ``snapshots`` has site_id, day, ``known_from`` (the date of the poll) and the columns of
    ``order``. Days without a known snapshot are left out.
    """
    known = snapshots.join(days.select("site_id", "day"), ["site_id", "day"]).where(F.col("known_from") < F.col("day"))
    newest = F.max_by(F.struct(*values), F.struct(*order))
    return known.groupBy("site_id", "day").agg(newest.alias("_n")).select("site_id", "day", "_n.*")


def recent_energy(polls: DataFrame, days_back: int = 7) -> DataFrame:
    """Per site_id and day: ``past_kwh``, the mean daily energy of the days before, as known when the day began.

    ``polls`` has one unambiguous row per site, reading_time and poll, with its value and
    ``known_from``. A past day's energy differs from one day to the next while corrections
    arrive, so each quarter hour keeps its newest value as of each of the ``days_back`` days
    that look back on it, in one aggregation.
    """
    row = F.struct("run_ts", "request_id", "value")
    ahead = range(1, days_back + 1)
    as_of = [F.max(F.when(F.col("known_from") < F.date_add("day", k), row)).alias(f"v{k}") for k in ahead]
    slots = with_day(polls).groupBy("site_id", "day", "reading_time").agg(*as_of)
    totals = slots.groupBy("site_id", F.col("day").alias("past")).agg(*[(exact_sum(F.col(f"v{k}.value")) / F.lit(1000.0)).alias(f"e{k}") for k in ahead])
    seen = F.explode(F.array(*[F.struct(F.date_add("past", k).alias("day"), F.col(f"e{k}").alias("kwh")) for k in ahead]))
    return (totals.select("site_id", seen.alias("s")).select("site_id", "s.*")
            .groupBy("site_id", "day").agg(F.avg("kwh").alias("past_kwh")))


def model_input(daily: DataFrame, polls: DataFrame, five_day: DataFrame, daily_forecast: DataFrame, sites: DataFrame) -> DataFrame:
    """Each site day's final energy beside the forecasts and past energy that were known when it began.

    ``five_day`` and ``daily_forecast`` are flattened forecasts with ``lead``, the place of a day in
    its payload, and ``day``; ``polls`` as in ``recent_energy`` but without ``known_from``. Rows
    landed later change only ``energy_kwh`` and ``completeness``. Sites that are not registered
    are left out.
    """
    zones = sites.select("site_id", "timezone")
    days = daily.join(zones.select("site_id"), "site_id", "left_semi").select("site_id", "day", "energy_kwh", "completeness")

    def dated(rows: DataFrame) -> DataFrame:
        return rows.drop("timezone").join(zones, "site_id").withColumn("known_from", poll_day("run_ts", "timezone"))
    order = ["run_ts", "request_id", "lead"]
    five = newest_known(days, dated(five_day).withColumn("five_day_run", F.col("run_ts")), order,
                        ["five_day_run", "min_temp", "max_temp", "day_precip"])
    sun = daylight_hours(F.col("sunrise").cast("timestamp_ntz"), F.col("sunset").cast("timestamp_ntz"))
    cloud = newest_known(days, dated(daily_forecast).withColumn("daily_run", F.col("run_ts")).withColumn("daylight", sun), order,
                         ["daily_run", "cloud_pct", "rain", "snow", "daylight"])
    keys = ["site_id", "day"]
    return days.join(five, keys, "left").join(cloud, keys, "left").join(recent_energy(dated(polls)), keys, "left")
