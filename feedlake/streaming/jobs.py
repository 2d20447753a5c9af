"""Stream jobs: each reads a landing table as a stream, drains it and returns the result table.

Every job keeps its checkpoint and tables in one fresh folder below
``spark.checkpoint.dir``. It runs the stream to the end of the available input
(``availableNow``), then starts it again from the checkpoint; the second run finds
nothing new, so the result shows that a restart neither loses nor repeats work. In
production the same handlers run under a ``processingTime`` trigger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.plans.cycle import Store
from feedlake.session import new_work_dir
from feedlake.sinks import tables
from feedlake.sources.landing import table_path
from feedlake.streaming import sinks


def read_landing_stream(spark: SparkSession, base_dir: str, name: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """A landing table as a streaming DataFrame.

    The table is the folder ``{name}.parquet``, or the files ``{name}*.parquet`` in ``base_dir``.
    New files dropped there (for example ``energy_readings-0042.parquet``) are picked up
    by later micro-batches.
    """
    reader = spark.readStream.schema(schemas.LANDING[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if tables.is_folder(spark, table_path(base_dir, name)):
        return reader.parquet(table_path(base_dir, name))
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(base_dir)


def run_foreach_batch(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                      name: str, trigger: dict | None = None) -> None:
    """Run ``handler`` on every micro-batch until the available input is drained."""
    query = (stream.writeStream.queryName(name).foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(**(trigger or {"availableNow": True})).start())
    query.awaitTermination()


def _drain_twice(spark: SparkSession, base_dir: str, table: str, handler, store: Store, name: str,
                 max_files_per_trigger: int | None = None) -> None:
    for _ in range(2):
        stream = read_landing_stream(spark, base_dir, table, max_files_per_trigger)
        run_foreach_batch(stream, handler, f"{store.root}/checkpoints/{name}", name)


def stream_energy_upsert(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Current-state energy table kept up to date from the energy landing stream."""
    store = Store(new_work_dir(spark, "stream_energy_upsert"))
    handler = sinks.CurrentStateUpsert(store, "solar_values", "value", "reading_time", "value")
    _drain_twice(spark, base_dir, "energy_readings", handler, store, "energy_upsert", max_files_per_trigger)
    return handler.table(spark).read().select(*schemas.ENERGY_CURRENT_COLUMNS)


def stream_power_upsert(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Current-state power table kept up to date from the power landing stream."""
    store = Store(new_work_dir(spark, "stream_power_upsert"))
    handler = sinks.CurrentStateUpsert(store, "solar_power_values", "watts", "time_recorded", "watts")
    _drain_twice(spark, base_dir, "power_readings", handler, store, "power_upsert", max_files_per_trigger)
    return handler.table(spark).read().select(*schemas.POWER_CURRENT_COLUMNS)


def stream_lookback_append(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Production revision log grown from the energy landing stream."""
    store = Store(new_work_dir(spark, "stream_lookback_append"))
    _drain_twice(spark, base_dir, "energy_readings", sinks.LookbackAppend(store), store, "lookback_append",
                 max_files_per_trigger)
    return spark.read.parquet(store.target("solar_production")).select(*schemas.PRODUCTION_LOG_COLUMNS)


def stream_snapshot_ingest(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Forecast payloads appended to the histories as they land; returns the ingest log."""
    store = Store(new_work_dir(spark, "stream_snapshot_ingest"))
    _drain_twice(spark, base_dir, "forecast_payloads", sinks.SnapshotIngest(store), store, "snapshot_ingest",
                 max_files_per_trigger)
    return spark.read.parquet(store.target("ingest_log")).select("request_id", "provider", "time_recorded",
                                                                 "rows_appended")


def stream_combined_refresh(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Combined weather table extended after each batch of landed payloads."""
    store = Store(new_work_dir(spark, "stream_combined_refresh"))
    handler = sinks.CombinedRefresh(store)
    _drain_twice(spark, base_dir, "forecast_payloads", handler, store, "combined_refresh", max_files_per_trigger)
    newest = spark.read.parquet(store.target("ingest_log")).agg(F.max("time_recorded")).first()[0]
    handler.complete(spark, newest)
    return spark.read.parquet(store.target("combined_weather")).select(*schemas.COMBINED_COLUMNS, "appended_at")


def stream_failure_streaks(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One alert per run of two or more consecutive failed requests of a site's feed."""
    store = Store(new_work_dir(spark, "stream_failure_streaks"))
    handler = sinks.FailureStreaks(store)
    _drain_twice(spark, base_dir, "fetch_log", handler, store, "failure_streaks", max_files_per_trigger)
    return handler.alerts(spark).read().select(
        "site_id", "feed", "first_failed", "last_failed", "failures", "first_request_id")


def stream_request_volume(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly request and failure counts per feed from the fetch-log stream."""
    store = Store(new_work_dir(spark, "stream_request_volume"))
    _drain_twice(spark, base_dir, "fetch_log", sinks.RequestVolume(store), store, "request_volume",
                 max_files_per_trigger)
    return sinks.request_volume(spark.read.parquet(store.target("request_volume_partials")))


def stream_reading_dedup(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Energy rows with later-arriving identical copies dropped.

    The table itself tells which rows were seen, so a restart emits no row twice and the
    checkpoint holds no copy of them.
    """
    store = Store(new_work_dir(spark, "stream_reading_dedup"))
    handler = sinks.DistinctAppend(store, "energy_readings_dedup")
    _drain_twice(spark, base_dir, "energy_readings", handler, store, "reading_dedup", max_files_per_trigger)
    return handler.read(spark, schemas.ENERGY_READINGS)


