"""Whole-cycle jobs: a full refresh from empty targets and one scheduled hourly cycle."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions import ntz
from feedlake.plans.cycle import Store, run_cycle, target_rows
from feedlake.plans.forecast_jobs import REPLAY_FIRST_HOUR, REPLAY_LAST_HOUR
from feedlake.session import new_work_dir
from feedlake.sources.landing import read_landing

HOURLY_CYCLE_AT = dt.datetime(2025, 10, 20, 12, 0, 0)


def _landed(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_landing(spark, base_dir, "energy_readings"), read_landing(spark, base_dir, "power_readings"),
            read_landing(spark, base_dir, "forecast_payloads"))


def _report(spark: SparkSession, counts: dict[str, int], column: str) -> DataFrame:
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()], f"target string, {column} bigint")


def full_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load all landed data into empty targets; report the rows each target holds."""
    store = Store(new_work_dir(spark, "full_refresh"))
    energy, power, payloads = _landed(spark, base_dir)
    run_cycle(spark, store, energy, power, payloads, "full",
              ntz(REPLAY_FIRST_HOUR), ntz(REPLAY_LAST_HOUR))
    return _report(spark, target_rows(spark, store), "rows")


def hourly_cycle(spark: SparkSession, base_dir: str, at: dt.datetime = HOURLY_CYCLE_AT) -> DataFrame:
    """Run the cycle scheduled at ``at`` over targets that already hold everything older.

    The targets are first brought to their state before the hour (all polls before
    ``at - 1 hour``), then the hour's polls are loaded; the report gives the rows each
    target took from the hour's cycle.
    """
    store = Store(new_work_dir(spark, "hourly_cycle"))
    energy, power, payloads = _landed(spark, base_dir)
    start, end = ntz(at - dt.timedelta(hours=1)), ntz(at)

    def before(df: DataFrame) -> DataFrame:
        return df.where(F.col("run_ts") < start)

    def within(df: DataFrame) -> DataFrame:
        return df.where((F.col("run_ts") >= start) & (F.col("run_ts") < end))

    run_cycle(spark, store, before(energy), before(power), before(payloads), "before",
              ntz(REPLAY_FIRST_HOUR), start)
    written = run_cycle(spark, store, within(energy), within(power), within(payloads), "hour", end, end)
    return _report(spark, written, "rows_written")


