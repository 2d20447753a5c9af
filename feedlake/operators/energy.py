"""Energy and power reports over the current-state tables.

``E`` is the current-state energy table (site_id, reading_time, value, ...), ``P``
the current-state power table (site_id, time_recorded, watts, ...). Days are local
dates: the date part of the local reading time. Tables that come with their ``day`` are
already shuffled by site and day, so it is used where it exists. Every report is a grouped
aggregation or a window partitioned by site (and day); none collects a group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions import daylight_hours, floor_hour
from feedlake.functions.aggregates import EXACT_SUM_TYPE, exact_sum

QUARTER_HOURS_PER_DAY = 96.0
QUARTER_HOUR_SECONDS = 900


def with_day(rows: DataFrame, time: str = "reading_time") -> DataFrame:
    """The rows with ``day``, the local date of ``time``."""
    return rows if "day" in rows.columns else rows.withColumn("day", F.to_date(time))


def daily_energy(E: DataFrame) -> DataFrame:
    """Per site and local day: kWh, quarter hours with and without a value, completeness."""
    v = F.col("value")
    return (with_day(E).groupBy("site_id", "day")
            .agg((exact_sum(v) / F.lit(1000.0)).alias("energy_kwh"),
                 F.count(v).alias("slots_with_value"),
                 (F.count(F.lit(1)) - F.count(v)).alias("slots_null"))
            .withColumn("completeness", F.col("slots_with_value") / F.lit(QUARTER_HOURS_PER_DAY)))


def specific_yield(daily: DataFrame, sites: DataFrame) -> DataFrame:
    """Daily kWh per installed kW for sites with a known positive capacity."""
    cap = sites.where(F.col("capacity_kw") > 0).select("site_id", "capacity_kw")
    return (daily.where(F.col("energy_kwh").isNotNull()).join(cap, "site_id", "inner")
            .select("site_id", "day", "energy_kwh", "capacity_kw",
                    (F.col("energy_kwh") / F.col("capacity_kw")).alias("specific_yield")))


def incomplete_windows(E: DataFrame, sites: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Runs of consecutive days from ``first`` to ``last`` on which a site lacks quarter hours, as request windows.

    A stored NULL is not lacking; times off the quarter hour do not count. Readings are reduced to one count per site
    and day before they meet the calendar of the sites.
    """
    time = F.col("reading_time")
    on_quarter = (F.minute(time) % 15 == 0) & (F.second(time) == 0)
    held = (with_day(E).where(on_quarter & (F.col("day") >= F.lit(first)) & (F.col("day") <= F.lit(last)))
            .groupBy("site_id", "day").agg(F.count(F.lit(1)).alias("_held")))
    days = sites.select("site_id").distinct().withColumn("day", F.explode(F.sequence(F.lit(first), F.lit(last))))
    lacking = (days.join(held, ["site_id", "day"], "left")
               .withColumn("_slots", F.lit(int(QUARTER_HOURS_PER_DAY)) - F.coalesce("_held", F.lit(0))).where("_slots > 0"))
    place = F.row_number().over(Window.partitionBy("site_id").orderBy("day"))
    return (lacking.withColumn("_run", F.date_sub("day", place)).groupBy("site_id", "_run")
            .agg(F.min("day").cast("string").alias("window_start"), F.max("day").cast("string").alias("window_end"),
                 F.count(F.lit(1)).alias("days"), F.sum("_slots").alias("missing_slots")).drop("_run"))


def fleet_output(E: DataFrame, sites: DataFrame) -> DataFrame:
    """The fleet's energy at each instant in UTC: as reported, and scaled up for the sites without a value.

    Each zone's part is scaled by its own capacity, since sites of one zone see the sun at the same time. A clock time
    that occurs twice means the earlier instant; one that the zone skips is left out. Sites without a capacity above 0
    are not of the fleet. Values meet in one row per instant and zone, which combines before its shuffle.
    """
    fleet = sites.where(F.col("capacity_kw") > 0).select("site_id", "timezone", "capacity_kw")
    zones = (fleet.groupBy("timezone").agg(exact_sum(F.col("capacity_kw")).alias("_zone"))
             .withColumn("_fleet", F.sum(F.col("_zone").cast(EXACT_SUM_TYPE)).over(Window.partitionBy()).cast("double")))
    utc, local = F.lit("UTC"), F.col("reading_time")
    parts = (E.where(F.col("value").isNotNull()).join(fleet, "site_id")
             .withColumn("utc_time", F.convert_timezone(F.col("timezone"), utc, local))
             .where(F.convert_timezone(utc, F.col("timezone"), F.col("utc_time")) == local)
             .groupBy("utc_time", "timezone")
             .agg(exact_sum(F.col("value")).alias("_part"), exact_sum(F.col("capacity_kw")).alias("_seen")))
    scaled = parts.join(zones, "timezone").withColumn("_scaled", F.col("_part") * (F.col("_zone") / F.col("_seen")))
    return scaled.groupBy("utc_time").agg(
        (exact_sum(F.col("_part")) / F.lit(1000000.0)).alias("reported_mwh"),
        (exact_sum(F.col("_scaled")) / F.lit(1000000.0)).alias("estimated_mwh"),
        (exact_sum(F.col("_seen")) / F.max("_fleet")).alias("coverage"))


def clock_shift(E: DataFrame, sites: DataFrame, suspect_minutes: int = 45) -> DataFrame:
    """How many minutes each site's output lies after the sun, by the median over its complete days.

    A day's output is centred where its energy balances; the sun's noon follows from longitude and time zone. A shift of
    ``suspect_minutes`` or more either way suggests a wrong time zone, longitude or logger clock.
    """
    time, power = F.col("reading_time"), F.when(F.col("value") > 0, F.col("value"))
    minute = F.hour(time) * 60 + F.minute(time) + 7.5
    days = (with_day(E).where((F.minute(time) % 15 == 0) & (F.second(time) == 0)).groupBy("site_id", "day")
            .agg(F.count(F.lit(1)).alias("_held"), (F.sum(power * minute) / F.sum(power)).alias("_centre"))
            .where((F.col("_held") == int(QUARTER_HOURS_PER_DAY)) & F.col("_centre").isNotNull()))
    noon = F.timestamp_add("HOUR", F.lit(12), F.col("day").cast("timestamp_ntz"))
    ahead = F.timestamp_diff("MINUTE", F.convert_timezone(F.col("timezone"), F.lit("UTC"), noon), noon)
    difference = F.col("_centre") - (720 - 4 * F.col("longitude") + ahead)
    return (days.join(sites.select("site_id", "timezone", "longitude"), "site_id")
            .withColumn("_shift", difference - 1440 * F.round(difference / 1440))
            .groupBy("site_id").agg(F.count(F.lit(1)).alias("days"), F.median("_shift").alias("shift_minutes"))
            .withColumn("suspect", F.abs("shift_minutes") >= suspect_minutes))


def _valued_neighbours(E: DataFrame) -> DataFrame:
    """Each valued quarter hour with the previous valued one of the same site and day."""
    w = Window.partitionBy("site_id", "day").orderBy("reading_time")
    return (with_day(E).where(F.col("value").isNotNull())
            .withColumn("_prev_time", F.lag("reading_time").over(w))
            .withColumn("_prev_value", F.lag("value").over(w))
            .withColumn("_slots", (F.timestamp_diff("SECOND", F.col("_prev_time"), F.col("reading_time"))
                                   / F.lit(QUARTER_HOUR_SECONDS)).cast("long") - 1))


def reading_gaps(E: DataFrame) -> DataFrame:
    """Runs of missing quarter hours between the first and last valued quarter hour of a day.

    A run lies between two consecutive valued quarter hours of a site and day, so it
    is found with one ``lag`` instead of expanding every quarter hour of the day.
    """
    n = _valued_neighbours(E).where(F.col("_slots") > 0)
    return n.select("site_id",
                    F.timestamp_add("MINUTE", F.lit(15), F.col("_prev_time")).alias("gap_start"),
                    F.timestamp_add("MINUTE", F.lit(-15), F.col("reading_time")).alias("gap_end"),
                    F.col("_slots").alias("slots"))


def gap_fill(E: DataFrame) -> DataFrame:
    """Straight-line values for the missing quarter hours of each gap (known values not repeated)."""
    n = _valued_neighbours(E).where(F.col("_slots") > 0)
    k = F.col("_k")
    filled = n.select("site_id", "_prev_time", "_prev_value", "value", "_slots",
                      F.explode(F.sequence(F.lit(1).cast("long"), F.col("_slots"))).alias("_k"))
    return filled.select(
        "site_id",
        F.timestamp_add("MINUTE", k * 15, F.col("_prev_time")).alias("reading_time"),
        (F.col("_prev_value") + (F.col("value") - F.col("_prev_value")) * k / (F.col("_slots") + 1)).alias("value"))


def late_arrivals(per_poll: DataFrame) -> DataFrame:
    """Quarter hours first sent empty and filled by a later poll, with the wait in hours.

    ``per_poll``: one row per (site_id, reading_time, poll) with its value and run_ts,
    ambiguous pairs already removed.
    """
    slot = ["site_id", "day", "reading_time"]
    w = Window.partitionBy(*slot)
    rows = with_day(per_poll).withColumn("_first_null", F.min(F.when(F.col("value").isNull(), F.col("run_ts"))).over(w))
    later = F.when(F.col("value").isNotNull() & (F.col("run_ts") > F.col("_first_null")), F.col("run_ts"))
    out = (rows.groupBy(*slot)
           .agg(F.min("_first_null").alias("first_null_run"), F.min(later).alias("first_value_run"))
           .where(F.col("first_value_run").isNotNull()).drop("day"))
    return out.withColumn("wait_hours", daylight_hours("first_null_run", "first_value_run"))


def revision_stats(per_poll: DataFrame) -> DataFrame:
    """Per site and day: quarter hours whose polls sent different values, the largest change, polls."""
    valued = with_day(per_poll).where(F.col("value").isNotNull())
    slots = (valued.groupBy("site_id", "day", "reading_time")
             .agg((F.max("value") - F.min("value")).alias("_change"))
             .where(F.col("_change") > 0)
             .groupBy("site_id", "day")
             .agg(F.count(F.lit(1)).alias("revised_slots"), F.max("_change").alias("max_change")))
    polls = (valued.select("site_id", "day", "request_id").distinct()
             .groupBy("site_id", "day").agg(F.count(F.lit(1)).alias("polls")))
    return slots.join(polls, ["site_id", "day"], "inner")


def hourly_energy(E: DataFrame) -> DataFrame:
    """Energy per site and local hour (tumbling one-hour windows of the wall clock)."""
    return (E.where(F.col("value").isNotNull())
            .groupBy("site_id", floor_hour("reading_time").alias("hour_start"))
            .agg(exact_sum("value").alias("energy_wh"), F.count(F.lit(1)).alias("slots")))


def _day_number(c: str) -> F.Column:
    return F.datediff(F.col(c), F.lit("1970-01-01").cast("date"))


def rolling_energy(daily: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day energy per site for each day it reported (calendar days)."""
    w = Window.partitionBy("site_id").orderBy(_day_number("day")).rangeBetween(-(days - 1), 0)
    d = daily.where(F.col("energy_kwh").isNotNull())
    return d.select("site_id", "day",
                    F.sum(F.col("energy_kwh").cast("decimal(38,10)")).over(w).cast("double").alias("kwh_7d"),
                    F.count(F.lit(1)).over(w).alias("days_present"))


def clear_sky_ratio(daily: DataFrame, half_window: int = 7) -> DataFrame:
    """Each day's energy relative to the site's best day within ``half_window`` days either side."""
    w = Window.partitionBy("site_id").orderBy(_day_number("day")).rangeBetween(-half_window, half_window)
    d = daily.where(F.col("energy_kwh").isNotNull()).withColumn("best_kwh", F.max("energy_kwh").over(w))
    return d.select("site_id", "day", "best_kwh",
                    F.when(F.col("best_kwh") != 0, F.col("energy_kwh") / F.col("best_kwh")).alias("ratio"))


def daily_peak_power(P: DataFrame) -> DataFrame:
    """Highest quarter-hour power per site and day, and the earliest time it occurred."""
    best = F.min(F.struct((-F.col("watts")).alias("neg"), F.col("time_recorded").alias("t")))
    return (with_day(P, "time_recorded").where(F.col("watts").isNotNull())
            .groupBy("site_id", "day")
            .agg(F.max("watts").alias("peak_watts"), best.alias("_b"))
            .select("site_id", "day", "peak_watts", F.col("_b.t").alias("peak_time")))


def night_consumption(P: DataFrame) -> DataFrame:
    """Energy drawn at night (negative power) per site and day, as positive Wh."""
    return (with_day(P, "time_recorded").where(F.col("watts") < 0)
            .groupBy("site_id", "day")
            .agg(F.count(F.lit(1)).alias("negative_slots"),
                 exact_sum(-F.col("watts") * F.lit(0.25)).alias("consumed_wh")))


def power_energy_consistency(E: DataFrame, P: DataFrame, tolerance: float = 0.1, floor_wh: float = 10.0) -> DataFrame:
    """Per site: quarter hours where energy and mean power disagree by more than ``tolerance``."""
    e = E.where(F.col("value").isNotNull()).select("site_id", "reading_time", "value")
    p = (P.where(F.col("watts").isNotNull())
         .select("site_id", F.col("time_recorded").alias("reading_time"), "watts"))
    m = e.join(p, ["site_id", "reading_time"], "inner").withColumn("implied", F.col("watts") * F.lit(0.25))
    big = F.greatest("value", "implied")
    diff = F.abs(F.col("value") - F.col("implied"))
    disagrees = (diff > F.lit(tolerance) * big) & (big >= F.lit(floor_wh))
    worst = F.min(F.when(disagrees, F.struct((-diff).alias("neg"), F.col("reading_time").alias("t"))))
    return (m.groupBy("site_id")
            .agg(F.count(F.lit(1)).alias("matched"), F.count(F.when(disagrees, 1)).alias("disagreeing"),
                 worst.alias("_w"))
            .select("site_id", "matched", "disagreeing", F.col("_w.t").alias("worst_time")))


def production_span_vs_daylight(E: DataFrame, sun: DataFrame) -> DataFrame:
    """Hours between the first and last producing quarter hour of each day, beside forecast daylight."""
    produced = (with_day(E).where(F.col("value") > 0)
                .groupBy("site_id", "day")
                .agg(F.min("reading_time").alias("first_output"), F.max("reading_time").alias("last_output")))
    produced = produced.withColumn("produced_hours",
                                   daylight_hours("first_output", "last_output") + F.lit(0.25))
    s = sun.select("site_id", F.col("forecast_date").alias("day"),
                   daylight_hours("sunrise", "sunset").alias("daylight"))
    return (produced.join(s, ["site_id", "day"], "left")
            .withColumn("difference", F.col("daylight") - F.col("produced_hours")))


def fleet_daily_summary(daily: DataFrame, yields: DataFrame) -> DataFrame:
    """Per day: sites reporting, total MWh and the exact median specific yield."""
    d = (daily.where(F.col("energy_kwh").isNotNull()).groupBy("day")
         .agg(F.count(F.lit(1)).alias("sites_reporting"),
              (exact_sum("energy_kwh") / F.lit(1000.0)).alias("total_mwh")))
    y = yields.groupBy("day").agg(F.percentile("specific_yield", F.lit(0.5)).alias("median_yield"))
    return d.join(y, "day", "left")


def top_sites_by_yield(yields: DataFrame, sites: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` sites with the highest summed specific yield (ties by site id)."""
    totals = (yields.groupBy("site_id")
              .agg(exact_sum("energy_kwh").alias("total_kwh"), exact_sum("specific_yield").alias("total_yield"),
                   F.count(F.lit(1)).alias("days")))
    top = totals.orderBy(F.col("total_yield").desc(), F.col("site_id").asc()).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("total_yield").desc(), F.col("site_id").asc())).cast("int"))
    return (ranked.join(sites.select("site_id", "site_name"), "site_id", "left")
            .select("rank", "site_id", "site_name", "total_kwh", "total_yield", "days"))


def approx_yield_quantiles(yields: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of specific yield per day."""
    q = F.percentile_approx("specific_yield", [0.1, 0.5, 0.9], accuracy)
    return (yields.groupBy("day").agg(F.count(F.lit(1)).alias("sites"), q.alias("_q"))
            .select("day", "sites", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p90")))
