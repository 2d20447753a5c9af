"""One load cycle: landed rows of a period to all eight target tables.

A cycle stages the period's landed rows (replacing the staging tables), keeps the
rows and payloads a load must not use in reject tables, then updates the targets in
dependency order:

==============================  ==========================================  =========
target                          rule                                        write
==============================  ==========================================  =========
``solar_values``                newest unambiguous energy value per key     upsert
``solar_power_values``          newest unambiguous watts per key            upsert
``solar_production``            lookback append from the stored mark        append
``forecast_accu``               five-day snapshot keyed by load and date    upsert
``accuweather_five_day_forecast``  five-day snapshot history               append
``forecast``                    daily snapshots, text cut to 100            append
``openweather_forecast``        daily snapshot history                      append
``combined_weather``            guarded hourly combined load                append
==============================  ==========================================  =========

Every write reads from the staged copy of the batch, not from the landing tables,
so a lost executor recomputes from committed files. Appends skip requests already
stored, and the upserts only apply strictly newer polls, so running the same cycle
twice writes nothing new.

A cycle costs what its batch costs, however old the targets are. Repeated requests are
looked for in the partitions that the batch's own rows fall into. How far each site's
production log reaches, each date's newest forecast and its sun times stand in small
tables by day, of which a cycle reads and replaces the batch's days.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlake import schemas
from feedlake.operators import forecasts, readings
from feedlake.sinks import tables
from feedlake.sinks.versioned import VersionedTable
from feedlake.sources import payloads as pl
from feedlake.sources.readings_csv import readings_validation

TARGETS = ["solar_values", "solar_power_values", "solar_production", "forecast_accu",
           "accuweather_five_day_forecast", "forecast", "openweather_forecast", "combined_weather"]

_STAGED_READINGS = "site_id bigint, request_id bigint, run_ts timestamp_ntz, reading_time string, value double"


@dataclass(frozen=True)
class Store:
    """Folder layout of the targets, staging and reject tables below ``root``."""

    root: str

    def target(self, name: str) -> str:
        return f"{self.root}/targets/{name}"

    def staging(self, name: str) -> str:
        return f"{self.root}/staging/{name}"

    def rejects(self, name: str) -> str:
        return f"{self.root}/rejects/{name}"

    def seen(self, name: str) -> str:
        return f"{self.root}/seen/{name}"

    def index(self, name: str) -> str:
        return f"{self.root}/index/{name}"

    def scratch(self, name: str, cycle: str) -> str:
        return f"{self.root}/scratch/{cycle}/{name}"


def append_new(rows: DataFrame, path: str, partition_col: str) -> int:
    """Append rows of requests the table does not hold yet; returns the rows appended.

    A request's rows always fall into the same partitions, so only those of ``rows`` are read.
    """
    spark = rows.sparkSession
    if tables.path_exists(spark, path):
        values = [row[0] for row in rows.select(partition_col).distinct().collect()]
        stored = tables.in_partitions(spark.read.schema(rows.schema).parquet(path), partition_col, values)
        rows = rows.join(stored.select("request_id").distinct(), "request_id", "left_anti")
    n = rows.count()
    if n:
        tables.append_rows(rows, path, [partition_col])
    return n


def poll_index(spark: SparkSession, store: Store) -> VersionedTable:
    """Per day of polls: each poll's greatest production time, and how far each site's log reached before that day."""
    schema = "site_id bigint, request_id bigint, time_inserted timestamp_ntz, run_day date, production_time timestamp_ntz"
    return VersionedTable(spark, store.index("production_polls"), StructType.fromDDL(schema), "run_day")


def extend_production_log(spark: SparkSession, store: Store, energy: DataFrame, stage: str, lookback_hours: int = 4) -> int:
    """Append what the polls in ``energy`` add to the production log; returns the rows appended.

    The polls are measured from the index of their days. Rows already logged are left out by
    comparing with the log's partitions of the same days, so a repeated batch adds nothing and
    the rest of a partly logged poll is added.
    """
    path, index = store.target("solar_production"), poll_index(spark, store)
    typed = readings.typed_readings(energy, distinct=False)
    tops = readings.poll_tops(typed)
    days = [row[0] for row in tops.select("run_day").distinct().collect()]
    if not days:
        return 0
    known = [dt.date.fromisoformat(day) for day in index.partitions()]
    later = [day for day in known if day >= min(days)]
    before = [max(day for day in known if day < min(days))] if len(later) < len(known) else []
    indexed = index.read(before + later)

    rows = readings.production_log(typed, indexed, lookback_hours).withColumn("day", F.to_date("production_time"))
    tables.stage_overwrite(rows, stage)
    rows = spark.read.schema(rows.schema).parquet(stage)
    if tables.path_exists(spark, path):
        logged_days = [row[0] for row in rows.select("day").distinct().collect()]
        log = spark.read.schema(rows.schema).parquet(path)
        rows = rows.subtract(tables.in_partitions(log, "day", logged_days))
    n = rows.count()
    if n:
        tables.append_rows(rows, path, ["day"])
    # what later days carried from earlier ones is worked out again
    own = F.col("run_day").isin(before) | (F.to_date("time_inserted") == F.col("run_day"))
    replaced = sorted({*days, *later})
    index.replace(readings.with_carried_tops(indexed.where(own).unionByName(tops), replaced), replaced)
    return n


def stage_batch(spark: SparkSession, store: Store, energy: DataFrame, power: DataFrame,
                payloads: DataFrame) -> dict[str, DataFrame]:
    """Replace the staging tables with the batch and return them read back from storage."""
    tables.stage_overwrite(energy.select(*readings.RAW_COLUMNS, "value"), store.staging("raw_solar_energy"))
    tables.stage_overwrite(readings.as_value(power, "watts"), store.staging("raw_solar_power"))
    tables.stage_overwrite(payloads.select(*[f.name for f in schemas.FORECAST_PAYLOADS.fields]),
                           store.staging("forecast_payloads"))
    return {
        "energy": spark.read.schema(_STAGED_READINGS).parquet(store.staging("raw_solar_energy")),
        "power": spark.read.schema(_STAGED_READINGS).parquet(store.staging("raw_solar_power")),
        "payloads": spark.read.schema(schemas.FORECAST_PAYLOADS).parquet(store.staging("forecast_payloads")),
    }


def load_readings(spark: SparkSession, store: Store, energy: DataFrame, power: DataFrame, cycle: str) -> dict[str, int]:
    """Quarantine unusable rows, upsert both current-state tables and grow the production log."""
    bad = readings_validation(energy, power).where(F.col("reason") != "duplicate").withColumn("cycle", F.lit(cycle))
    tables.append_rows(bad, store.rejects("readings"))
    written: dict[str, int] = {}
    for name, raw, time_name, value_name in [("solar_values", energy, "reading_time", "value"),
                                             ("solar_power_values", power, "time_recorded", "watts")]:
        batch = readings.current_state(readings.typed_readings(raw, distinct=False), time_name, value_name)
        written[name] = tables.upsert_table(spark, store.target(name), batch, ["site_id", time_name],
                                            ["updated_at", "request_id"], "day", store.scratch(name, cycle))
    written["solar_production"] = extend_production_log(spark, store, energy, store.scratch("solar_production", cycle))
    return written


def load_forecasts(spark: SparkSession, store: Store, payloads: DataFrame, cycle: str,
                   first_hour: Column | None, last_hour: Column) -> dict[str, int]:
    """Reject unusable payloads, load the four snapshot targets, then the guarded combined load."""
    parsed = pl.parse_payloads(payloads)
    tables.append_rows(pl.payload_rejects(parsed).withColumn("cycle", F.lit(cycle)), store.rejects("forecast_payloads"))
    flat5 = forecasts.flatten_five_day(pl.usable(parsed, pl.FIVE_DAY))
    flatd = forecasts.flatten_daily_forecast(pl.usable(parsed, pl.DAILY))
    tables.stage_overwrite(flat5, store.staging("raw_five_day"))
    tables.stage_overwrite(flatd, store.staging("raw_openweather"))
    flat5 = spark.read.schema(flat5.schema).parquet(store.staging("raw_five_day"))
    flatd = spark.read.schema(flatd.schema).parquet(store.staging("raw_openweather"))

    written: dict[str, int] = {}
    keys = ["site_id", "time_recorded", "the_date"]
    accu = forecasts.five_day_snapshot(flat5, text_limit=50).withColumn("run_ts", F.col("time_recorded"))
    values = [c for c in accu.columns if c not in (*keys, "run_ts", "request_id")]
    written["forecast_accu"] = tables.upsert_table(
        spark, store.target("forecast_accu"), readings.newest_per_key(accu, keys, values), keys,
        ["run_ts", "request_id"], "the_date", store.scratch("forecast_accu", cycle))
    five, daily = forecasts.five_day_snapshot(flat5), forecasts.daily_snapshot(flatd)
    written["accuweather_five_day_forecast"] = append_new(five, store.target("accuweather_five_day_forecast"), "the_date")
    written["forecast"] = append_new(forecasts.daily_snapshot(flatd, text_limit=100), store.target("forecast"), "forecast_date")
    written["openweather_forecast"] = append_new(daily, store.target("openweather_forecast"), "forecast_date")
    written["combined_weather"] = load_combined(spark, store, five, daily, cycle, first_hour, last_hour)
    return written


def load_combined(spark: SparkSession, store: Store, five: DataFrame, daily: DataFrame, cycle: str,
                  first_hour: Column | None, last_hour: Column) -> int:
    """The guarded combined load for every hour in ``[first_hour, last_hour]``, after new snapshots ``five`` and ``daily``.

    A new row can only come from a site and date that a new snapshot touches: any other newest
    forecast with sun times was stored before. So the load reads the forecasts and sun times that
    are still open, for the snapshots' dates and those since two days before, and the stored
    stamps of the same forecasts. Snapshots arrive in the order of their hours; repeated ones
    add nothing. Without ``first_hour`` all hours up to the last count.
    """
    newest = VersionedTable(spark, store.index("newest_five_day"), five.schema, "the_date")
    sun_columns = ["site_id", "time_recorded", "forecast_date", "sunrise", "sunset"]
    daily = daily.select(*sun_columns)
    sun = VersionedTable(spark, store.index("sun_times"), daily.schema, "forecast_date")
    if first_hour is None:
        first_hour = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

    snapshots = (five.select("the_date", "time_recorded").unionByName(daily.select(F.col("forecast_date").alias("the_date"), "time_recorded"))
                 .groupBy("the_date").agg(F.min("time_recorded").alias("first")).collect())
    polled = min((row.first for row in snapshots if row.first), default=None) or spark.range(1).select(last_hour).first()[0]
    since = str(polled.date() - dt.timedelta(days=2))
    dates = sorted({str(row.the_date) for row in snapshots if row.the_date}
                   | {day for table in (newest, sun) for day in table.partitions() if day is not None and day >= since})
    if not dates:
        return 0
    kept = newest.read(dates)
    five = kept.unionByName(five.where("the_date is not null").join(kept.select("request_id", "the_date"), ["request_id", "the_date"], "left_anti"))
    daily = sun.read(dates).unionByName(daily.where("forecast_date is not null"))

    path = store.target("combined_weather")
    stamps = spark.createDataFrame([], "site_id bigint, time_recorded timestamp_ntz")
    if tables.path_exists(spark, path):
        days = [row[0] for row in five.select(F.to_date("time_recorded")).distinct().collect()]
        stored = spark.read.schema("site_id bigint, time_recorded timestamp_ntz, stamp_day date").parquet(path)
        stamps = tables.in_partitions(stored, "stamp_day", days).select("site_id", "time_recorded")
    rows = forecasts.combined_increment(five, daily, stamps, first_hour, last_hour).withColumn("stamp_day", F.to_date("time_recorded"))
    tables.stage_overwrite(rows, store.scratch("combined_weather", cycle))
    staged = spark.read.schema(rows.schema).parquet(store.scratch("combined_weather", cycle))
    n = staged.count()
    if n:
        tables.append_rows(staged, path, ["stamp_day"])
    next_hour = F.timestamp_add("HOUR", F.lit(1), last_hour)
    newest.replace(forecasts.open_snapshots(five, next_hour), dates)
    sun.replace(forecasts.merged_sun_times(daily, next_hour), dates)
    return n


def run_cycle(spark: SparkSession, store: Store, energy: DataFrame, power: DataFrame, payloads: DataFrame,
              cycle: str, first_hour: Column | None, last_hour: Column) -> dict[str, int]:
    """Stage the batch and update all eight targets; returns rows written per target.

    The combined load runs for the whole hours from ``first_hour`` (or the first of all) to ``last_hour``.
    """
    staged = stage_batch(spark, store, energy, power, payloads)
    written = load_readings(spark, store, staged["energy"], staged["power"], cycle)
    written.update(load_forecasts(spark, store, staged["payloads"], cycle, first_hour, last_hour))
    return {name: written[name] for name in TARGETS}


def target_rows(spark: SparkSession, store: Store) -> dict[str, int]:
    """Rows each target holds (0 for a target not written yet)."""
    out = {}
    for name in TARGETS:
        path = store.target(name)
        out[name] = spark.read.parquet(path).count() if tables.path_exists(spark, path) else 0
    return out
