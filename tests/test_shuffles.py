"""How often the reading jobs move and compute their rows."""

import datetime as dt

import pytest

from feedlake.operators import energy, readings
from feedlake.plans import report_jobs
from feedlake.plans.cycle import Store
from feedlake.sinks import tables
from feedlake.sources.readings_csv import readings_validation
from feedlake.streaming import sinks


@pytest.fixture
def polls(spark):
    # made-up polls: two sites send the same two days twice, the second time with other values
    rows = [(site, 10 * site + poll, dt.datetime(2025, 1, 3, poll), f"2025-01-0{day} {hour:02}:00:00", float(poll + hour))
            for site in (1, 2) for poll in (1, 2) for day in (1, 2) for hour in range(24)]
    return spark.createDataFrame(rows, "site_id long, request_id long, run_ts timestamp_ntz, reading_time string, value double")


def plan_of(rows):
    """The plan as text, the last step first."""
    return rows._jdf.queryExecution().executedPlan().toString()


def test_daily_energy_shuffles_readings_once(polls):
    daily = energy.daily_energy(readings.current_state(readings.typed_readings(polls, distinct=False)))
    assert plan_of(daily).count("Exchange ") == 1
    assert {(r.site_id, r.day.day, r.energy_kwh) for r in daily.collect()} == {(s, d, (48 + 276) / 1000) for s in (1, 2) for d in (1, 2)}


def test_current_state_holds_readings_once_in_a_task(polls):
    current = readings.current_state(readings.typed_readings(polls, distinct=False))
    plan = plan_of(current)
    assert plan.count("Sort [") == 1 and "HashAggregate" not in plan
    assert {(r.value, r.updated_at.hour) for r in current.collect()} == {(float(2 + hour), 2) for hour in range(24)}


@pytest.mark.parametrize("values, ambiguous", [([1.0, 1.0], False), ([None, None], False), ([0.0, -0.0], False), ([1.0, 2.0], True), ([1.0, None], True)])
def test_a_poll_is_ambiguous_when_its_values_differ(spark, values, ambiguous):
    # made-up rows of one quarter hour in one poll
    rows = [(1, 1, dt.datetime(2025, 1, 3), dt.datetime(2025, 1, 2), value) for value in values]
    typed = spark.createDataFrame(rows, "site_id long, request_id long, run_ts timestamp_ntz, reading_time timestamp_ntz, value double")
    assert [(r.value, r.ambiguous) for r in readings.poll_values(typed).collect()] == [(max((v for v in values if v is not None), default=None), ambiguous)]


@pytest.mark.parametrize("report", [energy.fleet_output, energy.clock_shift])
def test_reports_hold_no_table_of_quarter_hours(spark, polls, report):
    sites = spark.createDataFrame([(1, "UTC", 0.0, 5.0), (2, "UTC", 0.0, 5.0)], "site_id long, timezone string, longitude double, capacity_kw double")
    plan = plan_of(report(readings.current_state(readings.typed_readings(polls, distinct=False)), sites))
    grouped = [line for line in plan.splitlines() if "Aggregate(key" in line and "reading_time" in line.split("functions")[0]]
    assert grouped and all("SortAggregate" in line for line in grouped)


def test_tasks_grow_with_the_readings(polls, monkeypatch):
    per_task = polls.count() // 20
    monkeypatch.setattr(readings, "TASK_ROWS", per_task)
    current = readings.current_state(readings.typed_readings(polls, distinct=False))
    assert "REPARTITION_BY_NUM" in plan_of(current) and f", {polls.count() // per_task + 1})" in plan_of(current)
    assert current.count() == 96


def test_revisions_shuffle_readings_before_they_are_grouped(polls):
    per_poll = readings.unambiguous_polls(readings.typed_readings(polls, distinct=False))
    stats = energy.revision_stats(per_poll)
    assert "Aggregate" not in plan_of(stats).rsplit("Exchange ", 1)[1]
    assert {(r.revised_slots, r.max_change, r.polls) for r in stats.collect()} == {(24, 1.0, 2)}


def test_distinct_readings_are_shuffled_before_they_are_compared(polls):
    typed = readings.typed_readings(polls.union(polls))
    assert "Aggregate" not in plan_of(typed).rsplit("Exchange ", 1)[1]
    assert typed.count() == polls.count()


def test_validation_deals_polls_over_a_fixed_number_of_tasks(polls):
    found = readings_validation(polls.union(polls), polls.limit(0))
    assert plan_of(found).count("Exchange ") == plan_of(found).count("REPARTITION_BY_NUM") == 1
    assert {(r.reason, r.copies) for r in found.collect()} == {("duplicate", 2)} and found.count() == polls.count()


def test_production_log_shuffles_readings_once(polls):
    log = readings.production_log(readings.typed_readings(polls, distinct=False))
    plan = plan_of(log)
    assert plan.count("REPARTITION_BY_NUM") == plan.count("Scan ")


def test_production_log_joins_readings_where_they_are(spark, polls, tmp_path):
    polls.write.parquet(str(tmp_path / "polls"))
    log = readings.production_log(readings.typed_readings(spark.read.parquet(str(tmp_path / "polls")), distinct=False))
    assert plan_of(log).split("Join ")[0].endswith("ShuffledHash")
    assert log.count() == 2 * (48 + 5)


def test_first_upsert_compares_with_nothing(spark, polls, tmp_path, monkeypatch):
    compared = []
    monkeypatch.setattr(tables, "upsert_changes", lambda *args, whole=tables.upsert_changes: compared.append(1) or whole(*args))
    state = readings.current_state(readings.typed_readings(polls, distinct=False))
    written = [tables.upsert_table(spark, str(tmp_path / "table"), state, ["site_id", "reading_time"], ["updated_at", "request_id"],
                                   "day", str(tmp_path / f"changes{k}")) for k in range(2)]
    assert written == [96, 0] and len(compared) == 1
    assert spark.read.parquet(str(tmp_path / "table")).count() == spark.read.parquet(str(tmp_path / "changes0")).count() == 96


def test_clusters_read_stored_profiles(spark, data_dir):
    clusters = report_jobs.site_profile_clusters(spark, f"{data_dir}/sf0.001")
    assert clusters.inputFiles() and all("site_profiles" in name for name in clusters.inputFiles())


def test_distinct_append_compares_with_its_own_days(spark, polls, tmp_path):
    store = Store(str(tmp_path / "store"))
    handler = sinks.DistinctAppend(store, "distinct")
    # a made-up row without a value, and one of another day
    later = polls.limit(1).selectExpr("site_id", "request_id", "run_ts + interval 1 day run_ts", "reading_time", "cast(null as double) value")
    handler(polls.union(polls), 0)
    handler(polls.union(later), 1)
    handler(polls.union(later), 1)
    handler(later, 2)
    assert handler.read(spark, polls.schema).count() == polls.count() + 1


@pytest.mark.parametrize("job", [report_jobs.daily_energy_forecast_model, report_jobs.generation_outlook])
def test_forecasts_of_energy_group_readings_once(spark, data_dir, monkeypatch, job):
    grouped = []
    monkeypatch.setattr(tables, "stored", lambda df, name, whole=tables.stored: grouped.append((name, plan_of(df))) or whole(df, name))
    assert "REPARTITION_BY_NUM" not in plan_of(job(spark, f"{data_dir}/sf0.001"))
    assert [name for name, plan in grouped if "REPARTITION_BY_NUM" in plan] == ["daily_energy"]
