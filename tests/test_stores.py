"""Laws of the stored tables: compaction, a report table with three writers, and two stores compared."""

import datetime as dt
import itertools

from pyspark.sql.types import StructType

from feedlake.operators import readings, stores
from feedlake.plans.store_jobs import REPORT_SCHEMA, site_day_loads
from feedlake.sinks.versioned import VersionedTable

LOG = "site_id long, production_time timestamp_ntz, production double, time_inserted timestamp_ntz, request_id long, day date"
T = dt.datetime


def rows_of(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_compaction_keeps_what_the_log_says(spark, tmp_path):
    # made-up insertions: revised, tied and single ones, before, on and after the cut inside a day
    def row(time, value, inserted, request):
        return (1, time, value, inserted, request, time.date())
    day, cut = T(2025, 1, 1), T(2025, 1, 2, 12)
    rows = [row(day, 1.0, day, 1), row(day, 2.0, T(2025, 1, 3), 2), row(day, 3.0, T(2025, 1, 3), 3), row(T(2025, 1, 1, 1), 5.0, day, 1),
            row(T(2025, 1, 2, 11), 1.0, day, 1), row(T(2025, 1, 2, 11), 2.0, T(2025, 1, 3), 2),
            row(cut, 1.0, day, 1), row(cut, 2.0, T(2025, 1, 3), 2), row(T(2025, 1, 3), 1.0, day, 1), row(T(2025, 1, 3), 2.0, T(2025, 1, 3), 2),
            row(T(2024, 12, 31), 4.0, day, 1)]
    table = VersionedTable(spark, str(tmp_path / "log"), StructType.fromDDL(LOG), "day")
    table.append(spark.createDataFrame(rows, LOG))
    assert stores.compact_log(table, cut) == ["2025-01-01", "2025-01-02"]
    assert rows_of(table.read()) == sorted([r for r in rows if r not in (rows[0], rows[4])], key=str)
    assert stores.compact_log(table, cut) == [] and table.version() == 2
    # a later poll is measured from the same time as without compaction
    poll = spark.createDataFrame([(1, 9, T(2025, 1, 4), T(2025, 1, 2, 19), 1.0), (1, 9, T(2025, 1, 4), T(2025, 1, 2, 21), 1.0)],
                                 "site_id long, request_id long, run_ts timestamp_ntz, reading_time timestamp_ntz, value double")
    added = [rows_of(readings.production_log(poll, table.read(version=v))) for v in (1, 2)]
    assert added[0] == added[1] and len(added[0]) == 1


def test_writers_of_one_table_in_any_order(spark, data_dir, tmp_path):
    loads = {name: (rows.cache(), own, order) for name, (rows, own, order) in site_day_loads(spark, f"{data_dir}/sf0.001").items()}
    results = set()
    for k, names in enumerate([*itertools.islice(itertools.permutations(loads), 0, None, 2), ("power", "energy", "power", "forecast", "energy")]):
        table = VersionedTable(spark, str(tmp_path / str(k)), StructType.fromDDL(REPORT_SCHEMA), "day")
        for name in names:
            rows, own, order = loads[name]
            stores.upsert_own_columns(table, rows, ["site_id", "day"], own, order)
        results.add(str(rows_of(table.read())))
    assert len(results) == 1


def test_a_late_batch_changes_neither_newer_values_nor_other_columns(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), StructType.fromDDL("id long, day date, a double, a_at long, b double, b_at long"), "day")
    day = dt.date(2025, 1, 1)
    for name, value, at in (("a", 2.0, 2), ("b", 7.0, 1), ("a", 1.0, 1), ("a", None, 3)):
        batch = spark.createDataFrame([(1, day, value, at)], f"id long, day date, {name} double, {name}_at long")
        stores.upsert_own_columns(table, batch, ["id", "day"], [name, f"{name}_at"], [f"{name}_at"])
        if at == 1 and name == "a":
            assert rows_of(table.read()) == [(1, day, 2.0, 2, 7.0, 1)]
    assert rows_of(table.read()) == [(1, day, None, 3, 7.0, 1)]


def test_stores_compared_by_hand(spark):
    day, schema = dt.date(2025, 1, 1), "site_id long, time timestamp_ntz, value double, day date"

    def rows(site, *values):
        return [(site, T(2025, 1, 1, hour), value, day) for hour, value in values]
    current = rows(1, (0, 1.0), (1, 0.0)) + rows(2, (0, 1.0), (1, 2.0), (2, 3000.0), (3, 4.0)) + rows(3, (0, 5.0))
    log = rows(1, (1, 0.0), (0, 1.0)) + rows(2, (0, 1.0), (0, 1.0), (1, 2.0), (1, 9.0), (3, 5.0), (4, 1.0)) + rows(4, (0, 1.0))
    got = stores.reconcile_production(spark.createDataFrame(current, schema), spark.createDataFrame(log, schema))
    assert rows_of(got) == [(1, day, 2, 0, 0, 0, 0.0), (2, day, 1, 2, 1, 1, 3.0), (3, day, 0, 0, 1, 0, 0.005), (4, day, 0, 0, 0, 1, 0.0)]
