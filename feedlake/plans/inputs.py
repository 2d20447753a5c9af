"""Inputs shared by the jobs, derived from the landing tables in ``base_dir``.

Each function returns a lazy DataFrame; nothing is computed until a job writes or
returns its result, so Catalyst sees (and prunes) the whole plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlake.functions import date_prefix
from feedlake.operators import forecasts, readings
from feedlake.sources import payloads as pl
from feedlake.sources.landing import read_landing


def sites(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_landing(spark, base_dir, "sites")


def fetch_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_landing(spark, base_dir, "fetch_log")


def parsed_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    return pl.parse_payloads(read_landing(spark, base_dir, "forecast_payloads"))


def five_day_flat(spark: SparkSession, base_dir: str, with_position: bool = False) -> DataFrame:
    return forecasts.flatten_five_day(pl.usable(parsed_payloads(spark, base_dir), pl.FIVE_DAY), with_position)


def daily_flat(spark: SparkSession, base_dir: str, with_position: bool = False) -> DataFrame:
    return forecasts.flatten_daily_forecast(pl.usable(parsed_payloads(spark, base_dir), pl.DAILY), with_position)


def dated_forecasts(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Both providers' forecast days with ``lead``, their place in the payload, and ``day``, read as in the histories."""
    return (five_day_flat(spark, base_dir, with_position=True).withColumn("day", date_prefix("the_date")),
            daily_flat(spark, base_dir, with_position=True).withColumn("day", date_prefix("forecast_date")))


def five_day_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five-day snapshot history over every usable payload (with ``request_id``)."""
    return forecasts.five_day_snapshot(five_day_flat(spark, base_dir))


def daily_history(spark: SparkSession, base_dir: str, text_limit: int | None = None) -> DataFrame:
    """The daily snapshot history over every usable payload (with ``request_id``)."""
    return forecasts.daily_snapshot(daily_flat(spark, base_dir), text_limit)


def raw_energy(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_landing(spark, base_dir, "energy_readings")


def raw_power(spark: SparkSession, base_dir: str) -> DataFrame:
    """Power rows with ``watts`` renamed to ``value``, so both feeds share the operators."""
    return readings.as_value(read_landing(spark, base_dir, "power_readings"), "watts")


def energy_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current-state energy: site_id, reading_time, value, updated_at, request_id, day."""
    return readings.current_state(readings.typed_readings(raw_energy(spark, base_dir), distinct=False))


def power_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current-state power: site_id, time_recorded, watts, updated_at, request_id, day."""
    return readings.current_state(readings.typed_readings(raw_power(spark, base_dir), distinct=False),
                                  time_name="time_recorded", value_name="watts")


def production_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The production revision log built from every energy poll."""
    return readings.production_log(readings.typed_readings(raw_energy(spark, base_dir), distinct=False))
