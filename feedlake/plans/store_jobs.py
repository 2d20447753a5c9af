"""Jobs that keep and compare stored tables: log compaction, the site day report, reconciliation and the model's input."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlake.operators import energy, forecast_reports, forecasts, known, readings, stores
from feedlake.plans import inputs
from feedlake.session import new_work_dir
from feedlake.sinks import tables
from feedlake.sinks.versioned import VersionedTable

COMPACTION_CUT = dt.datetime(2025, 10, 28)
MIN_COMPLETENESS = 0.9

REPORT_SCHEMA = """site_id bigint, day date, energy_kwh double, energy_updated_at timestamp_ntz, peak_watts double,
power_updated_at timestamp_ntz, min_temp double, max_temp double, day_phrase string, forecast_updated_at timestamp_ntz,
forecast_request_id bigint"""


def production_log_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the production log, drop superseded insertions of its old days, and report each day's rows before and after."""
    schema = "site_id bigint, production_time timestamp_ntz, production double, time_inserted timestamp_ntz, request_id bigint, day date"
    table = VersionedTable(spark, f"{new_work_dir(spark, 'log_compaction')}/solar_production", StructType.fromDDL(schema), "day")
    table.append(inputs.production_log(spark, base_dir).withColumn("day", F.to_date("production_time")))
    whole = table.version()
    stores.compact_log(table, COMPACTION_CUT)
    return stores.compaction_report(table.read(version=whole), table.read())


def site_day_loads(spark: SparkSession, base_dir: str) -> dict[str, tuple[DataFrame, list[str], list[str]]]:
    """What the three loads write to the site day report: rows, the columns they own, and those that order their updates."""
    current = inputs.energy_current(spark, base_dir)
    updated = current.groupBy("site_id", "day").agg(F.max("updated_at").alias("energy_updated_at"))
    power = (inputs.power_current(spark, base_dir).groupBy("site_id", "day")
             .agg(F.max("watts").alias("peak_watts"), F.max("updated_at").alias("power_updated_at")))
    five, _ = inputs.dated_forecasts(spark, base_dir)
    forecast = readings.newest_per_key(five, ["site_id", "day"], ["min_temp", "max_temp", "day_phrase"]).withColumnsRenamed(
        {"run_ts": "forecast_updated_at", "request_id": "forecast_request_id"})
    return {
        "energy": (energy.daily_energy(current).join(updated, ["site_id", "day"]), ["energy_kwh", "energy_updated_at"], ["energy_updated_at"]),
        "power": (power, ["peak_watts", "power_updated_at"], ["power_updated_at"]),
        "forecast": (forecast, ["min_temp", "max_temp", "day_phrase", "forecast_updated_at", "forecast_request_id"],
                     ["forecast_updated_at", "forecast_request_id"]),
    }


def site_day_report_upsert(spark: SparkSession, base_dir: str, order: tuple[str, ...] = ("energy", "power", "forecast")) -> DataFrame:
    """One stored row per site and day that the energy, power and forecast loads update, each its own columns."""
    table = VersionedTable(spark, f"{new_work_dir(spark, 'site_day_report')}/site_days", StructType.fromDDL(REPORT_SCHEMA), "day")
    loads = site_day_loads(spark, base_dir)
    for name in order:
        rows, own, newest = loads[name]
        stores.upsert_own_columns(table, rows, ["site_id", "day"], own, newest)
    return table.read().drop("forecast_request_id")


def store_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per site and day, where the current-state energy table and the production log agree, and the energy that the log lacks."""
    folder = new_work_dir(spark, "store_reconciliation")
    current = inputs.energy_current(spark, base_dir).where("value is not null").select(
        "site_id", F.col("reading_time").alias("time"), "value", "day")
    log = forecasts.latest_per_key(inputs.production_log(spark, base_dir), ["site_id", "production_time"], "time_inserted").select(
        "site_id", F.col("production_time").alias("time"), F.col("production").alias("value"), F.to_date("production_time").alias("day"))
    stored = []
    for name, rows in (("current", current), ("log", log)):
        tables.append_rows(rows, f"{folder}/{name}")
        stored.append(spark.read.schema(rows.schema).parquet(f"{folder}/{name}"))
    return stores.reconcile_production(*stored)


def model_input_as_known(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each site day's energy beside the forecasts and past energy that were known when the day began on the site's clock."""
    polls = readings.unambiguous_polls(readings.typed_readings(inputs.raw_energy(spark, base_dir), distinct=False))
    five, daily = inputs.dated_forecasts(spark, base_dir)
    days = energy.daily_energy(inputs.energy_current(spark, base_dir))
    return known.model_input(days, polls, five, daily, inputs.sites(spark, base_dir))


def forecast_skill_by_provider(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per provider and lead, how well cloud cover, temperature and condition explain the yield that followed."""
    daily = energy.daily_energy(inputs.energy_current(spark, base_dir)).where(F.col("completeness") >= MIN_COMPLETENESS)
    mean = F.avg("specific_yield").over(Window.partitionBy("site_id"))
    yields = (energy.specific_yield(daily, inputs.sites(spark, base_dir)).withColumn("mean", mean).where("mean != 0")
              .select("site_id", "day", (F.col("specific_yield") / F.col("mean")).alias("y")))
    return forecast_reports.forecast_skill(yields, *inputs.dated_forecasts(spark, base_dir))
