"""Versioned tables, and loads whose cost does not follow the age of their targets."""

import datetime as dt
import glob
import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlake.functions import ntz
from feedlake.plans import cycle
from feedlake.plans.cycle import Store
from feedlake.sinks.versioned import VersionedTable
from feedlake.sources.landing import read_landing
from feedlake.streaming import sinks

SCHEMA = "id long, day date"
D = dt.date


def spoil(*patterns):
    """Overwrite stored files with bytes that no reader accepts; a job that opens one fails."""
    paths = [path for pattern in patterns for path in glob.glob(pattern, recursive=True)]
    assert paths
    for path in paths:
        with open(path, "wb") as file:
            file.write(b"unreadable " * 10)
        for checksum in glob.glob(f"{path.rpartition('/')[0]}/.{path.rpartition('/')[2]}.crc"):
            with open(checksum, "wb") as file:
                file.write(b"crc")


def rows_of(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_versions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), StructType.fromDDL(SCHEMA), "day")
    assert table.version() == 0 and table.read().count() == 0 and table.partitions() == []
    a, b, c = (1, D(2024, 1, 1)), (2, D(2024, 1, 2)), (3, None)
    table.append(spark.createDataFrame([a, b, c], SCHEMA))
    table.append(spark.createDataFrame([a], SCHEMA))
    assert rows_of(table.read()) == sorted([a, a, b, c], key=str) and table.partitions() == ["2024-01-01", "2024-01-02", None]
    assert rows_of(table.read([D(2024, 1, 1), D(2030, 1, 1)])) == [a, a] and rows_of(table.read([None])) == [c]
    # a replacement may read the partitions that it replaces, and drops those that it leaves empty
    table.replace(table.read([a[1]]).distinct(), [a[1], b[1]])
    assert rows_of(table.read()) == sorted([a, c], key=str) and table.version() == 3
    assert rows_of(table.read(version=2)) == sorted([a, a, b, c], key=str)


def test_a_failed_replacement_leaves_the_table_as_it_was(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), StructType.fromDDL(SCHEMA), "day")
    table.append(spark.range(40).select("id", F.lit(D(2024, 1, 1)).alias("day")))
    failing = spark.range(40).select(F.when(F.col("id") == 39, F.raise_error(F.lit("lost"))).otherwise(F.col("id")).cast("long").alias("id"),
                                     F.lit(D(2024, 1, 1)).alias("day"))
    with pytest.raises(Exception, match="lost"):
        table.replace(failing, [D(2024, 1, 1)])
    assert table.version() == 1 and table.read().count() == 40
    with pytest.raises(RuntimeError, match="another writer"):
        table._publish({}, 1)
    assert table.read().count() == 40


def test_micro_batches_in_order_read_no_earlier_rows(spark, tmp_path):
    # made-up polls: each sends the whole day again
    def poll(number):
        return spark.createDataFrame([(1, number, dt.datetime(2025, 1, 1, number), f"2025-01-01 {hour:02}:00:00", float(number))
                                      for hour in range(number)], "site_id long, request_id long, run_ts timestamp_ntz, reading_time string, value double")
    store = Store(str(tmp_path / "store"))
    handler = sinks.CurrentStateUpsert(store, "solar_values", "value", "reading_time", "value")
    for number in (2, 3):
        handler(poll(number), number)
    spoil(f"{store.seen('solar_values')}/**/*.parquet")
    handler(poll(4), 4)
    assert [r.value for r in handler.table(spark).read().collect()] == [4.0] * 4
    with pytest.raises(Exception):
        handler(poll(1), 5)  # an older poll may be the rest of one seen before, so the rows seen are needed


def test_a_cycle_reads_no_history_outside_its_days(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.001"
    landed = [read_landing(spark, base, name) for name in ("energy_readings", "power_readings", "forecast_payloads")]
    last = dt.datetime(2025, 10, 20, 14)
    # a made-up power reading, as the hour may have none
    landed[1] = landed[1].unionByName(spark.createDataFrame(
        [(1, 1, last - dt.timedelta(minutes=30), "2025-10-20 09:00:00", 5.0)], landed[1].schema))

    def run(store, name, start, end, first):
        parts = [table.where((F.col("run_ts") >= ntz(start)) & (F.col("run_ts") < ntz(end))) for table in landed]
        return cycle.run_cycle(spark, store, *parts, name, first and ntz(first), ntz(end))
    old, new = Store(str(tmp_path / "old")), Store(str(tmp_path / "new"))
    run(old, "before", dt.datetime(2025, 1, 1), last - dt.timedelta(hours=1), None)
    shutil.copytree(old.root, new.root)
    # readings reach back to the start of the window, forecasts and logged readings to the days before
    spoil(*[f"{old.target(name)}/{column}=2025-10-0*/*.parquet" for name, column in (
        ("solar_production", "day"), ("accuweather_five_day_forecast", "the_date"), ("openweather_forecast", "forecast_date"),
        ("forecast", "forecast_date"), ("forecast_accu", "the_date"), ("combined_weather", "stamp_day"))])
    spoil(f"{old.index('production_polls')}/data/*/run_day=2025-10-0*/*.parquet",
          f"{old.index('newest_five_day')}/data/*/the_date=2025-10-0*/*.parquet",
          f"{old.index('sun_times')}/data/*/forecast_date=2025-10-0*/*.parquet")
    written = [run(store, "hour", last - dt.timedelta(hours=1), last, last) for store in (old, new)]
    assert written[0] == written[1] and all(written[0].values())
