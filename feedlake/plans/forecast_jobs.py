"""Forecast jobs: validation, flattening, snapshot loads and the combined weather table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.functions import ntz
from feedlake.operators import forecasts
from feedlake.operators.readings import newest_per_key
from feedlake.plans import inputs
from feedlake.session import new_work_dir
from feedlake.sinks import tables
from feedlake.sources import payloads as pl

# The hours replayed by the guarded combined load: every whole hour of the span.
REPLAY_FIRST_HOUR = "2025-10-06 01:00:00"
REPLAY_LAST_HOUR = "2025-11-04 01:00:00"
# Stored stamps of the NOT IN example: history before this instant, plus a NULL stamp
# for every site whose id is divisible by NULL_STAMP_MODULUS.
STORED_BEFORE = "2025-10-20 00:00:00"
NULL_STAMP_MODULUS = 7


def forecast_payload_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unusable forecast responses, one row each with the first failing reason."""
    return pl.payload_rejects(inputs.parsed_payloads(spark, base_dir))


def flatten_five_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw five-day rows, one per forecast day of each usable payload."""
    return inputs.five_day_flat(spark, base_dir)


def flatten_daily_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw daily rows, one per forecast day of each usable payload."""
    return inputs.daily_flat(spark, base_dir)


def _append_and_read(spark: SparkSession, rows: DataFrame, name: str, partition_col: str) -> DataFrame:
    path = f"{new_work_dir(spark, name)}/{name}"
    tables.append_rows(rows, path, [partition_col])
    return spark.read.parquet(path)


def five_day_history_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append every five-day payload as a stamped snapshot to the history; return the history."""
    hist = _append_and_read(spark, inputs.five_day_history(spark, base_dir),
                            "accuweather_five_day_forecast", "the_date")
    return hist.select(*schemas.FIVE_DAY_COLUMNS)


def daily_forecast_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append every daily payload as a stamped snapshot, text uncut; return the history."""
    hist = _append_and_read(spark, inputs.daily_history(spark, base_dir), "openweather_forecast", "forecast_date")
    return hist.select(*schemas.DAILY_COLUMNS)


def daily_forecast_bounded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append every daily payload to the fall-back store with text cut to 100 characters."""
    hist = _append_and_read(spark, inputs.daily_history(spark, base_dir, text_limit=100), "forecast",
                            "forecast_date")
    return hist.select(*schemas.DAILY_COLUMNS)


def five_day_snapshot_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert five-day snapshots on (site, load time, date); precipitation text cut to 50."""
    flat = inputs.five_day_flat(spark, base_dir)
    snap = forecasts.five_day_snapshot(flat, text_limit=50).withColumn("run_ts", F.col("time_recorded"))
    keys = ["site_id", "time_recorded", "the_date"]
    batch = forecasts_newest(snap, keys)
    work = new_work_dir(spark, "forecast_accu")
    tables.upsert_table(spark, f"{work}/forecast_accu", batch, keys, ["run_ts", "request_id"], "the_date",
                        f"{work}/_changes")
    return spark.read.parquet(f"{work}/forecast_accu").select(*schemas.FIVE_DAY_COLUMNS)


def forecasts_newest(snap: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: the row of the newest load by (run_ts, request_id)."""
    values = [c for c in snap.columns if c not in keys and c not in ("run_ts", "request_id")]
    return newest_per_key(snap, keys, values)


def latest_five_day_per_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the newest five-day snapshot per site and date, ties kept."""
    hist = inputs.five_day_history(spark, base_dir)
    return forecasts.latest_per_key(hist, ["site_id", "the_date"], "time_recorded").select(*schemas.FIVE_DAY_COLUMNS)


def latest_daily_forecast_per_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the newest daily snapshot per site and forecast date, ties kept."""
    hist = inputs.daily_history(spark, base_dir)
    return forecasts.latest_per_key(hist, ["site_id", "forecast_date"], "time_recorded").select(*schemas.DAILY_COLUMNS)


def sun_envelope(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least sunrise and greatest sunset per site and date over all daily snapshots."""
    return forecasts.sun_envelope(inputs.daily_history(spark, base_dir))


def newest_snapshot_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest five-day stamp per site and date."""
    return forecasts.newest_snapshot_time(inputs.five_day_history(spark, base_dir))


def combined_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest five-day forecast per site and date with the date's sun envelope and daylight."""
    return forecasts.combined_weather(inputs.five_day_history(spark, base_dir),
                                      inputs.daily_history(spark, base_dir))


def combined_weather_increment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay the hourly guarded load over the whole span into an empty combined table.

    The appended rows are computed for all hours in one plan, written to the combined
    table through the stamp guard, and read back.
    """
    five, daily = inputs.five_day_history(spark, base_dir), inputs.daily_history(spark, base_dir)
    path = f"{new_work_dir(spark, 'combined_weather')}/combined_weather"
    rows = forecasts.combined_increment(five, daily, stored_stamps(spark, path),
                                        ntz(REPLAY_FIRST_HOUR), ntz(REPLAY_LAST_HOUR))
    tables.append_rows(rows, path)
    return spark.read.parquet(path)


def stored_stamps(spark: SparkSession, combined_path: str) -> DataFrame:
    """``(site_id, time_recorded)`` already in the combined table (empty if it does not exist)."""
    if tables.path_exists(spark, combined_path):
        return spark.read.parquet(combined_path).select("site_id", "time_recorded")
    return spark.createDataFrame([], "site_id bigint, time_recorded timestamp_ntz")


def unseen_snapshots_null_aware(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-day rows whose stamp is NOT IN the site's stored stamps, with SQL NULL logic."""
    hist = inputs.five_day_history(spark, base_dir).select(*schemas.FIVE_DAY_COLUMNS)
    before = hist.where(F.col("time_recorded") < ntz(STORED_BEFORE)).select("site_id", "time_recorded")
    null_stamps = (hist.select("site_id").distinct()
                   .where(F.col("site_id") % NULL_STAMP_MODULUS == 0)
                   .select("site_id", F.lit(None).cast("timestamp_ntz").alias("time_recorded")))
    stored = before.unionByName(null_stamps)
    return forecasts.unseen_snapshots(hist, stored, ["site_id", "time_recorded"], null_aware=True)
