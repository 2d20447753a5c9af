"""Reading jobs: scans, validation, current-state upserts and the production revision log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.functions import format_window_bound, ntz, shift_days
from feedlake.operators import energy, forecasts, readings
from feedlake.plans import inputs
from feedlake.session import new_work_dir
from feedlake.sinks import tables
from feedlake.sources import readings_csv

# Poll cut of the lookback example: the target log holds the polls before it, the
# batch is each site's first poll at or after it.
LOOKBACK_CUT = "2025-10-20 00:00:00"
LOOKBACK_HOURS = 4
# As-of date of the request windows example.
WINDOWS_AS_OF = dt.date(2025, 11, 4)
# Local dates that the plan of repeated requests covers.
REFETCH_FIRST, REFETCH_LAST = dt.date(2025, 10, 7), dt.date(2025, 11, 2)


def readings_csv_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed distinct energy readings; rows whose time does not parse go to a quarantine table."""
    typed, bad = readings_csv.scan_readings(inputs.raw_energy(spark, base_dir))
    work = new_work_dir(spark, "readings_scan")
    tables.stage_overwrite(bad, f"{work}/quarantine")
    return typed.select("site_id", "request_id", "run_ts", "reading_time", "value")


def readings_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed energy or power row that a load must not use, with the reason."""
    return readings_csv.readings_validation(inputs.raw_energy(spark, base_dir), inputs.raw_power(spark, base_dir))


def _current_upsert(spark: SparkSession, raw: DataFrame, name: str, time_name: str, value_name: str) -> DataFrame:
    typed = readings.typed_readings(raw, distinct=False)
    work = new_work_dir(spark, name)
    tables.stage_overwrite(readings_csv.readings_validation(raw, raw.limit(0)).drop("feed")
                           .where(F.col("reason") != "duplicate"), f"{work}/quarantine")
    batch = readings.current_state(typed, time_name, value_name)
    path = f"{work}/{name}"
    tables.upsert_table(spark, path, batch, ["site_id", time_name], ["updated_at", "request_id"], "day",
                        f"{work}/_changes")
    return spark.read.parquet(path).select("site_id", time_name, value_name, "updated_at")


def energy_current_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current-state energy table: per site and quarter hour, the newest poll's value."""
    return _current_upsert(spark, inputs.raw_energy(spark, base_dir), "solar_values", "reading_time", "value")


def energy_value_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every value each quarter hour of energy ever had, so that a report of any past moment can be made again."""
    typed = readings.typed_readings(inputs.raw_energy(spark, base_dir), distinct=False)
    path = f"{new_work_dir(spark, 'solar_value_history')}/solar_value_history"
    tables.append_rows(readings.value_history(typed).withColumn("day", F.to_date("reading_time")), path, ["day"])
    return spark.read.parquet(path).drop("day")


def power_current_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current-state power table: per site and quarter hour, the newest poll's watts."""
    return _current_upsert(spark, inputs.raw_power(spark, base_dir), "solar_power_values", "time_recorded", "watts")


def production_log_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the production revision log in an append-only table and return it."""
    log = inputs.production_log(spark, base_dir).withColumn("day", F.to_date("production_time"))
    path = f"{new_work_dir(spark, 'solar_production')}/solar_production"
    tables.append_rows(log, path, ["day"])
    return spark.read.parquet(path).select(*schemas.PRODUCTION_LOG_COLUMNS)


def production_log_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current value per site and quarter hour from the revision log: newest insertion, ties kept."""
    log = inputs.production_log(spark, base_dir)
    return (forecasts.latest_per_key(log, ["site_id", "production_time"], "time_inserted")
            .select(*schemas.PRODUCTION_LOG_COLUMNS))


def high_water_mark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest logged production time per site (NULL for sites with no log rows)."""
    return readings.high_water_mark(inputs.production_log(spark, base_dir), inputs.sites(spark, base_dir))


def lookback_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of each site's first poll after the cut that a lookback append would add."""
    typed = readings.typed_readings(inputs.raw_energy(spark, base_dir))
    cut = ntz(LOOKBACK_CUT)
    marks = readings.high_water_mark(readings.production_log(typed.where(F.col("run_ts") < cut)))
    after = typed.where(F.col("run_ts") >= cut)
    first = (after.groupBy("site_id").agg(F.min(F.struct("run_ts", "request_id")).alias("_p"))
             .select("site_id", F.col("_p.request_id").alias("request_id")))
    batch = after.join(first, ["site_id", "request_id"], "left_semi")
    return (readings.lookback_filter(batch, marks, LOOKBACK_HOURS)
            .select("site_id", "request_id", F.col("reading_time").alias("production_time"),
                    F.col("value").alias("production")))


def latest_poll_rows(raw: DataFrame, feed: str) -> DataFrame:
    """Distinct rows of each site's newest poll, as text (no validation)."""
    newest = (raw.groupBy("site_id").agg(F.max(F.struct("run_ts", "request_id")).alias("_p"))
              .select("site_id", F.col("_p.request_id").alias("request_id")))
    return (raw.join(newest, ["site_id", "request_id"], "left_semi").dropDuplicates()
            .select("site_id", F.lit(feed).alias("feed"), "request_id",
                    F.col("reading_time").alias("date"), "value"))


def stage_latest_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the readings staging table with each site's newest energy and power poll."""
    staged = (latest_poll_rows(inputs.raw_energy(spark, base_dir), "energy")
              .unionByName(latest_poll_rows(inputs.raw_power(spark, base_dir), "power")))
    path = f"{new_work_dir(spark, 'raw_solar')}/raw_solar"
    tables.stage_overwrite(staged, path)
    return spark.read.parquet(path)


def rolling_request_windows(sites: DataFrame, as_of: dt.date, energy_days: int = 30, power_days: int = 26) -> DataFrame:
    """Each site's request windows for the energy and power feeds from an as-of date.

    Energy: ``as_of - energy_days`` to ``as_of`` as dates. Power: ``as_of - power_days``
    at 00:00:00 to the next day at 11:59:59.
    """
    day = F.lit(as_of.isoformat()).cast("date")
    windows = F.array(
        F.struct(F.lit("energy").alias("feed"), format_window_bound(shift_days(day, -energy_days)).alias("window_start"),
                 format_window_bound(day).alias("window_end")),
        F.struct(F.lit("power").alias("feed"),
                 format_window_bound(shift_days(day, -power_days), " 00:00:00").alias("window_start"),
                 format_window_bound(shift_days(day, 1), " 11:59:59").alias("window_end")),
    )
    return sites.select("site_id", F.inline(windows))


def request_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rolling energy and power request windows for every site."""
    return rolling_request_windows(inputs.sites(spark, base_dir), WINDOWS_AS_OF)


def csv_scan_inferred(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage the newest energy polls as CSV with a header and read them back with inferred types."""
    staged = latest_poll_rows(inputs.raw_energy(spark, base_dir), "energy").drop("feed")
    path = f"{new_work_dir(spark, 'raw_solar_energy_csv')}/raw_solar_energy"
    staged.write.mode("overwrite").option("header", "true").option("escape", '"').csv(path)
    return readings_csv.read_csv_inferred(spark, path)


def strict_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load each poll whole or not at all into the current-state tables; report what became of every poll.

    A poll with a bad row leaves no trace in the tables, and the other polls load all the same.
    """
    folder, poll, reports = new_work_dir(spark, "strict_load"), ["site_id", "request_id", "run_ts"], []
    for feed, raw in (("energy", inputs.raw_energy(spark, base_dir)), ("power", inputs.raw_power(spark, base_dir))):
        verdicts_path, path = f"{folder}/{feed}_polls", f"{folder}/{feed}_current"
        tables.append_rows(readings.poll_verdicts(raw), verdicts_path)
        verdicts = spark.read.parquet(verdicts_path)
        whole = raw.join(verdicts.where("bad_rows = 0"), poll, "left_semi")
        current = readings.newest_per_key(readings.strict_readings(whole), ["site_id", "reading_time"], ["value"])
        tables.append_rows(current.withColumn("day", F.to_date("reading_time")), path, ["day"])
        stored = spark.read.schema(current.schema).parquet(path).groupBy(*poll).agg(F.count(F.lit(1)).alias("current_rows"))
        reports.append(verdicts.join(stored, poll, "left").select(
            F.lit(feed).alias("feed"), *poll, (F.col("bad_rows") == 0).alias("loaded"), "bad_rows",
            F.coalesce("current_rows", F.lit(0)).cast("long").alias("current_rows")))
    return reports[0].unionByName(reports[1])


def refetch_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Energy requests that would fill the days left incomplete by outages, failed polls and short windows."""
    return energy.incomplete_windows(inputs.energy_current(spark, base_dir), inputs.sites(spark, base_dir), REFETCH_FIRST, REFETCH_LAST)


def fleet_output_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole fleet's output at each instant, across time zones, with an estimate for sites whose values are missing."""
    return energy.fleet_output(inputs.energy_current(spark, base_dir), inputs.sites(spark, base_dir))


def site_clock_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sites whose time zone, longitude or logger clock disagrees with the sun, and by how many minutes."""
    return energy.clock_shift(inputs.energy_current(spark, base_dir), inputs.sites(spark, base_dir))
