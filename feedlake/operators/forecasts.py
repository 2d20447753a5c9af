"""Forecast flattening, snapshot histories and the combined weather table.

Five-day and daily forecasts arrive as whole JSON documents. They are flattened to
one row per forecast day, stamped with the poll time (``time_recorded``) and kept as
append-only histories with two time axes: when a forecast was taken and which date
it is for. The combined table joins, for every site and date, the newest five-day
forecast to the widest sunrise-to-sunset span seen over all daily forecasts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.functions import (
    date_prefix,
    daylight_hours,
    default_missing,
    epoch_to_local,
    floor_hour,
    kelvin_to_fahrenheit,
    last_array_element,
    micros,
    paired_default,
    round_to_int,
    truncate_varchar,
)

_WALL_CLOCK = "yyyy-MM-dd HH:mm:ss"


# ---------------------------------------------------------------- flattening
def flatten_five_day(usable_five_day: DataFrame, with_position: bool = False) -> DataFrame:
    """One raw row per ``DailyForecasts`` element, values as the provider sent them.

    ``the_date`` keeps the text of ``Date`` (with its offset); temperatures stay in
    degrees Fahrenheit. The two optional precipitation strings are blanked together
    when either is missing. ``with_position`` adds ``lead``, the 0-based index of the
    day in its payload.
    """
    days = usable_five_day.select("site_id", "request_id", "run_ts",
                                  F.posexplode("five_day.DailyForecasts").alias("lead", "d"))
    precip_type, precip_intensity = paired_default(F.col("d.Day.PrecipitationType"),
                                                   F.col("d.Day.PrecipitationIntensity"))
    cols = [
        "site_id", "request_id", "run_ts",
        F.col("d.Date").alias("the_date"),
        F.col("d.Temperature.Minimum.Value").alias("min_temp"),
        F.col("d.Temperature.Maximum.Value").alias("max_temp"),
        F.col("d.Day.IconPhrase").alias("day_phrase"),
        F.col("d.Day.HasPrecipitation").alias("day_precip"),
        precip_type.alias("day_precip_type"),
        precip_intensity.alias("day_precip_intensity"),
    ]
    if with_position:
        cols.append(F.col("lead").cast("int").alias("lead"))
    return days.select(*cols)


def _with_carried_weather(days: Column) -> Column:
    """Attach to each day the weather list of the nearest day at or before it that has one.

    This runs inside the payload's own array, so it needs no shuffle: for day ``i`` it
    looks at days ``1..i+1`` and takes the last one whose weather is not empty.
    """
    return F.transform(days, lambda d, i: F.struct(
        d.alias("d"),
        last_array_element(F.filter(F.slice(days, F.lit(1), i + 1),
                                    lambda x: F.size(x["weather"]) > 0)).alias("w")))


def flatten_daily_forecast(usable_daily: DataFrame, with_position: bool = False) -> DataFrame:
    """One raw row per ``daily`` element.

    Local times are epoch seconds plus the payload's single ``timezone_offset`` (the
    same offset for every day, even across a clock change), as wall-clock text. The
    condition is the last listed ``weather`` entry; a day with no entry takes the
    nearest earlier day's, else NULL. Temperatures are converted from kelvin to
    Fahrenheit, and a missing rain or snow amount is 0.0. ``with_position`` adds ``lead``,
    the 0-based index of the day in its payload.
    """
    p = usable_daily.select("site_id", "request_id", "run_ts",
                            F.col("daily.timezone").alias("timezone"),
                            F.col("daily.timezone_offset").alias("timezone_offset"),
                            F.posexplode(_with_carried_weather(F.col("daily.daily"))).alias("lead", "x"))
    off = F.col("timezone_offset")
    last_weather = last_array_element(F.col("x.w.weather"))
    return p.select(
        "site_id", "request_id", "run_ts", "timezone", "timezone_offset",
        F.date_format(epoch_to_local(F.col("x.d.dt"), off), _WALL_CLOCK).alias("forecast_date"),
        F.date_format(epoch_to_local(F.col("x.d.sunrise"), off), _WALL_CLOCK).alias("sunrise"),
        F.date_format(epoch_to_local(F.col("x.d.sunset"), off), _WALL_CLOCK).alias("sunset"),
        last_weather["main"].alias("weather_main"),
        last_weather["description"].alias("weather_description"),
        kelvin_to_fahrenheit(F.col("x.d.temp.min")).alias("min_temp"),
        kelvin_to_fahrenheit(F.col("x.d.temp.max")).alias("max_temp"),
        F.round(F.col("x.d.clouds").try_cast("double")).cast("int").alias("cloud_pct"),
        default_missing(F.col("x.d.rain").try_cast("double")).alias("rain"),
        default_missing(F.col("x.d.snow").try_cast("double")).alias("snow"),
        *([F.col("lead").cast("int").alias("lead")] if with_position else []),
    )


# ---------------------------------------------------------------- snapshots
def five_day_snapshot(flat_five_day: DataFrame, text_limit: int | None = None) -> DataFrame:
    """Typed five-day snapshot rows, stamped with the poll time.

    ``the_date`` is the date as written (first ten characters), even where the UTC
    date differs. With ``text_limit`` the precipitation strings are cut to that many
    characters. ``request_id`` is kept as the row's lineage.
    """
    def cut(c: str) -> Column:
        col = F.coalesce(F.col(c), F.lit(""))
        return (truncate_varchar(col, text_limit) if text_limit else col).alias(c)

    return flat_five_day.select(
        "site_id", F.col("run_ts").alias("time_recorded"), date_prefix("the_date").alias("the_date"),
        "min_temp", "max_temp", "day_phrase", "day_precip",
        cut("day_precip_type"), cut("day_precip_intensity"), "request_id")


def daily_snapshot(flat_daily: DataFrame, text_limit: int | None = None) -> DataFrame:
    """Typed daily snapshot rows, stamped with the poll time.

    ``forecast_date`` is the date part of the local forecast time; sunrise and sunset
    become zone-less timestamps with the same wall-clock value. With ``text_limit`` the
    zone name and condition texts are cut to that many characters.
    """
    def cut(c: str) -> Column:
        return (truncate_varchar(c, text_limit) if text_limit else F.col(c)).alias(c)

    return flat_daily.select(
        "site_id", F.col("run_ts").alias("time_recorded"), cut("timezone"), "timezone_offset",
        date_prefix("forecast_date").alias("forecast_date"),
        F.col("sunrise").cast("timestamp_ntz").alias("sunrise"),
        F.col("sunset").cast("timestamp_ntz").alias("sunset"),
        cut("weather_main"), cut("weather_description"),
        "min_temp", "max_temp", "cloud_pct", "rain", "snow", "request_id")


# ---------------------------------------------------------------- latest and envelope
def latest_per_key(rows: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Rows whose ``order_col`` equals the greatest for their key; tied rows all stay.

    Rows with a NULL key or order value drop out. ``rank`` (not ``row_number``) keeps
    ties; Catalyst turns the ``rank == 1`` filter into a per-partition group limit, so
    only the top rows of each key leave the map side.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    not_null = F.lit(True)
    for c in [*keys, order_col]:
        not_null = not_null & F.col(c).isNotNull()
    return (rows.where(not_null)
            .withColumn("_rank", F.rank().over(w))
            .where(F.col("_rank") == 1)
            .drop("_rank"))


def newest_snapshot_time(five_day_history: DataFrame) -> DataFrame:
    """Newest stamp per site and forecast date."""
    return (five_day_history.groupBy("site_id", "the_date")
            .agg(F.max("time_recorded").alias("max_time")))


def sun_envelope(daily_history: DataFrame) -> DataFrame:
    """Least sunrise and greatest sunset per site and date over all snapshots.

    The two ends may come from different snapshots; ``snapshots`` counts the rows.
    """
    return (daily_history.groupBy("site_id", "forecast_date")
            .agg(F.min("sunrise").alias("sunrise"), F.max("sunset").alias("sunset"),
                 F.count(F.lit(1)).alias("snapshots")))


def combined_projection(joined: DataFrame, *extra: Column) -> DataFrame:
    """The combined table's columns: whole-degree temperatures and hours of daylight."""
    return joined.select(
        "site_id", "time_recorded", "the_date",
        round_to_int("min_temp").alias("min_temp"), round_to_int("max_temp").alias("max_temp"),
        "day_phrase", "day_precip", "day_precip_type", "day_precip_intensity",
        "sunrise", "sunset", daylight_hours("sunrise", "sunset").alias("daylight"), *extra)


def combined_weather(five_day_history: DataFrame, daily_history: DataFrame) -> DataFrame:
    """Newest five-day forecast per site and date, with that date's sun envelope.

    Dates missing from the daily history are dropped. Both sides are shuffled once on
    ``(site_id, the_date)``, which is also the join key, so the join adds no exchange.
    """
    latest = latest_per_key(five_day_history, ["site_id", "the_date"], "time_recorded")
    sun = (sun_envelope(daily_history).withColumnRenamed("forecast_date", "the_date")
           .select("site_id", "the_date", "sunrise", "sunset"))
    return combined_projection(latest.join(sun, ["site_id", "the_date"], "inner"))


# ---------------------------------------------------------------- guarded load
def unseen_snapshots(rows: DataFrame, stored: DataFrame, keys: list[str],
                     null_aware: bool = False) -> DataFrame:
    """Rows whose key is not among the stored keys (an anti-join).

    With ``null_aware`` the last key column follows SQL ``NOT IN`` logic within the
    groups given by the other keys: a group whose stored values include NULL keeps
    nothing, a group with no stored values keeps everything, and a row whose own value
    is NULL is kept only when its group has no stored values.
    """
    if not null_aware:
        return rows.join(stored.select(*keys).dropDuplicates(), keys, "left_anti")
    group, value = keys[:-1], keys[-1]
    stored = stored.select(*keys)
    flags = (stored.groupBy(*group)
             .agg(F.max(F.col(value).isNull().cast("int")).alias("_has_null")))
    kept = (rows.join(stored.where(F.col(value).isNotNull()).dropDuplicates(), keys, "left_anti")
            .join(flags, group, "left"))
    return (kept.where(F.col("_has_null").isNull()
                       | ((F.col("_has_null") == 0) & F.col(value).isNotNull()))
            .drop("_has_null"))


def combined_increment(five_day_history: DataFrame, daily_history: DataFrame,
                       stored_stamps: DataFrame, first_hour: Column, last_hour: Column) -> DataFrame:
    """Rows the hourly guarded load appends for every whole hour in ``[first_hour, last_hour]``.

    The load at hour ``h`` computes the combined table over payloads polled before
    ``h`` and appends the rows whose ``(site_id, time_recorded)`` the table does not
    hold yet. Running it hour by hour would be one job per hour; this computes the same
    result for the whole range in one plan:

    * a five-day row (stamp ``s``, date ``d``) is the newest for ``d`` at hours
      ``s < h <= s_next``, where ``s_next`` is the next stamp listing ``d``;
    * the daily history has ``d`` from the end of the hour of its first snapshot on;
    * so the row is in the combined table from ``first_h`` (the first hour after both)
      until ``s_next``, and its stamp is stored at the least such hour of any of its
      rows; only the stamp's rows that are in the table at that hour are appended;
    * sunrise and sunset are the envelope of the daily snapshots polled before that
      hour, found by an as-of lookup over each date's running envelope.

    ``stored_stamps`` holds ``(site_id, time_recorded)`` of rows already in the table;
    those stamps are never appended again, which makes a rerun append nothing.
    Output: the combined columns plus ``appended_at``.
    """
    hist = five_day_history.where(F.col("site_id").isNotNull() & F.col("the_date").isNotNull()
                                  & F.col("time_recorded").isNotNull())
    by_date = Window.partitionBy("site_id", "the_date")
    later = by_date.orderBy(micros("time_recorded")).rangeBetween(1, Window.unboundedFollowing)
    hist = hist.withColumn("_s_next", F.min("time_recorded").over(later))

    first_sun = (daily_history.groupBy("site_id", F.col("forecast_date").alias("the_date"))
                 .agg(F.min("time_recorded").alias("_t_sun")))
    rows = hist.join(first_sun, ["site_id", "the_date"], "inner")
    start = F.timestamp_add("HOUR", F.lit(1), floor_hour(F.greatest("time_recorded", "_t_sun")))
    rows = rows.withColumn("_first_h", F.greatest(start, first_hour))
    valid = (F.col("_first_h") <= last_hour) & (F.col("_s_next").isNull() | (F.col("_first_h") <= F.col("_s_next")))

    rows = unseen_snapshots(rows, stored_stamps, ["site_id", "time_recorded"])
    by_stamp = Window.partitionBy("site_id", "time_recorded")
    rows = rows.withColumn("_h_star", F.min(F.when(valid, F.col("_first_h"))).over(by_stamp))
    appended = rows.where(F.col("_h_star").isNotNull() & (F.col("_first_h") <= F.col("_h_star"))
                          & (F.col("_s_next").isNull() | (F.col("_h_star") <= F.col("_s_next"))))

    # As-of lookup: each date's running envelope after every daily snapshot, and for
    # each appended row the last envelope step polled strictly before its hour.
    steps = (daily_history.groupBy("site_id", F.col("forecast_date").alias("the_date"),
                                   F.col("time_recorded").alias("_t"))
             .agg(F.min("sunrise").alias("_rise"), F.max("sunset").alias("_set")))
    running = by_date.orderBy("_t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = steps.select("site_id", "the_date", "_t", F.lit(1).alias("_kind"),
                         F.min("_rise").over(running).alias("_rise"),
                         F.max("_set").over(running).alias("_set"))
    probes = appended.select(*schemas.FIVE_DAY_COLUMNS,
                             F.col("_h_star").alias("_t"), F.lit(0).alias("_kind"))
    timeline = probes.unionByName(steps, allowMissingColumns=True)
    asof = by_date.orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    looked_up = (timeline
                 .withColumn("sunrise", F.last("_rise", ignorenulls=True).over(asof))
                 .withColumn("sunset", F.last("_set", ignorenulls=True).over(asof))
                 .where(F.col("_kind") == 0))
    return combined_projection(looked_up, F.col("_t").alias("appended_at"))


def open_snapshots(five_day_history: DataFrame, next_hour: Column) -> DataFrame:
    """Five-day rows that the guarded load at ``next_hour`` or later can still see as a date's newest."""
    later = Window.partitionBy("site_id", "the_date").orderBy(micros("time_recorded")).rangeBetween(1, Window.unboundedFollowing)
    return (five_day_history.withColumn("_s_next", F.min("time_recorded").over(later))
            .where(F.col("_s_next").isNull() | (F.col("_s_next") >= next_hour)).drop("_s_next"))


def merged_sun_times(daily_history: DataFrame, next_hour: Column) -> DataFrame:
    """Daily rows that give the guarded load at ``next_hour`` or later the same sun times as the whole history.

    Rows polled before that hour become one per site and date: it keeps the first poll's time
    and the widest span.
    """
    early = F.col("time_recorded") < next_hour
    return (daily_history.groupBy("site_id", "forecast_date", F.when(~early, F.col("time_recorded")).alias("_own"))
            .agg(F.min("time_recorded").alias("time_recorded"), F.min("sunrise").alias("sunrise"), F.max("sunset").alias("sunset"))
            .drop("_own"))
