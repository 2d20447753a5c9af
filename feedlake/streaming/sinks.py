"""Micro-batch handlers for ``foreachBatch``.

Each handler keeps its state in the tables it writes, so a restart from the
checkpoint, or a replay of a micro-batch after a failure, leaves the same result:

* current-state tables take over newer polls, and a poll that proves contradictory is undone;
* appends skip rows or requests already stored;
* per-batch outputs are written to a ``batch_id`` partition with dynamic overwrite.

Every handler first writes the micro-batch to a staging folder and works from that
copy, so the batch is read from the source once and its lineage is cut.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlake.functions import floor_hour, ntz
from feedlake.operators import forecasts, readings
from feedlake.operators.quality import failed
from feedlake.plans.cycle import Store, append_new, extend_production_log, load_combined
from feedlake.sinks import tables
from feedlake.sinks.versioned import VersionedTable
from feedlake.sources import payloads as pl


def _stage(batch: DataFrame, path: str) -> DataFrame:
    tables.stage_overwrite(batch, path)
    return batch.sparkSession.read.schema(batch.schema).parquet(path)


def _write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


class CurrentStateUpsert:
    """Keep a current-state table up to date from micro-batches of reading rows.

    Neither the order of arrival nor the cut between micro-batches matters, even inside a poll.
    The state of a time is one row: the newest poll that gave it one value. A micro-batch is
    compared with the states of its own days, so it costs the same after a year as on the first
    day. All rows seen are kept by day, but read again for two kinds of times only:

    * those whose newest poll turns out to give a second value and is withdrawn, which happens
      on clock-change nights;
    * those for which a micro-batch brings a poll older than the state, which may be the rest
      of a poll seen before.

    Rows with an unusable time are rejected per micro-batch; values of ambiguous times go to a
    reject table by day.
    """

    def __init__(self, store: Store, name: str, value_col: str, time_name: str, value_name: str):
        self.store, self.name, self.value_col = store, name, value_col
        self.time_name, self.value_name = time_name, value_name

    def table(self, spark: SparkSession) -> VersionedTable:
        """The current-state table."""
        schema = (f"site_id bigint, {self.time_name} timestamp_ntz, {self.value_name} double, updated_at timestamp_ntz, "
                  "request_id bigint, day date")
        return VersionedTable(spark, self.store.target(self.name), StructType.fromDDL(schema), "day")

    def ambiguous(self, spark: SparkSession) -> VersionedTable:
        """Rows of polls that gave a time several values."""
        schema = "site_id bigint, request_id bigint, run_ts timestamp_ntz, reading_time timestamp_ntz, value double, day date"
        return VersionedTable(spark, self.store.rejects(f"{self.name}_ambiguous"), StructType.fromDDL(schema), "day")

    def _seen(self, spark: SparkSession, keys: DataFrame) -> DataFrame:
        """All rows seen so far of the given sites and times (and polls, if ``keys`` names them)."""
        days = [row[0] for row in keys.select(F.to_date("reading_time")).distinct().collect()]
        schema = "site_id bigint, request_id bigint, run_ts timestamp_ntz, reading_time timestamp_ntz, value double, day date"
        rows = tables.in_partitions(spark.read.schema(schema).parquet(self.store.seen(self.name)), "day", days)
        return rows.join(keys.distinct(), keys.columns, "left_semi").select(*readings.RAW_COLUMNS, "value")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        raw = _stage(readings.as_value(batch, self.value_col), self.store.scratch("batch", f"{self.name}-{batch_id}"))
        _write_batch_partition(readings.bad_rows(raw).withColumn("reason", F.lit("bad_time")), self.store.rejects(self.name), batch_id)
        # copies of a row need no comparison here: they count once wherever the rows are used
        rows = readings.typed_readings(raw, distinct=False).withColumn("day", F.to_date("reading_time"))
        days = [row[0] for row in rows.select("day").distinct().collect()]
        if not days:
            return
        (rows.withColumn("batch_id", F.lit(batch_id)).hint("rebalance", "day").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(self.store.seen(self.name)))

        key, poll = ["site_id", "reading_time"], ["site_id", "request_id", "reading_time"]
        table, ambiguous = self.table(spark), self.ambiguous(spark)
        state = table.read(days).select("site_id", F.col(self.time_name).alias("reading_time"), F.col(self.value_name).alias("_value"),
                                        F.struct(F.col("updated_at").alias("run_ts"), "request_id").alias("_newest"))
        known = ambiguous.read(days)
        position = F.struct("run_ts", "request_id")
        polls = (readings.poll_values(rows).join(state, key, "left")
                 .join(known.select(*poll, F.lit(True).alias("_known")).distinct(), poll, "left")
                 .withColumn("contradicts", F.coalesce((position == F.col("_newest")) & ~F.col("value").eqNullSafe(F.col("_value")), F.lit(False)))
                 .withColumn("late", F.coalesce(position < F.col("_newest"), F.lit(False)) & F.col("_known").isNull()))
        polls = _stage(polls, self.store.scratch("polls", f"{self.name}-{batch_id}"))

        rejected = rows.join(polls.where(F.col("ambiguous") | F.col("_known") | F.col("contradicts")).select(*poll), poll, "left_semi")
        rejected = rejected.unionByName(polls.where("contradicts").select(*readings.RAW_COLUMNS, F.col("_value").alias("value"),
                                                                          F.to_date("reading_time").alias("day")))
        late = polls.where("late").select(*poll)
        if not late.isEmpty():
            rejected = rejected.unionByName(readings.ambiguous_rows(self._seen(spark, late)).withColumn("day", F.to_date("reading_time")))
        rejected = rejected.select(*known.columns).distinct().join(known, [F.equal_null(rejected[c], known[c]) for c in known.columns], "left_anti")
        new_days = [row[0] for row in rejected.select("day").distinct().collect()]
        if new_days:
            ambiguous.append(rejected)

        withdrawn = polls.where("contradicts").select(*key).distinct()
        newer = polls.where(~F.col("ambiguous") & F.col("_known").isNull() & (F.col("_newest").isNull() | (position > F.col("_newest"))))
        newest = _stage(readings.newest_per_key(newer, key, ["value"]), self.store.scratch("newest", f"{self.name}-{batch_id}"))
        changes = newest.join(withdrawn, key, "left_anti").select("site_id", F.col("reading_time").alias(self.time_name), F.col("value").alias(self.value_name),
                                 F.col("run_ts").alias("updated_at"), "request_id", F.to_date("reading_time").alias("day"))
        touched = newest.select(*key)
        if not withdrawn.isEmpty():
            changes = changes.unionByName(readings.current_state(self._seen(spark, withdrawn), self.time_name, self.value_name))
            touched = touched.union(withdrawn).distinct()
        touched = touched.withColumnRenamed("reading_time", self.time_name)
        changed_days = [row[0] for row in touched.select(F.to_date(self.time_name)).distinct().collect()]
        if changed_days:
            kept = table.read(changed_days).join(touched, ["site_id", self.time_name], "left_anti")
            table.replace(kept.unionByName(changes), changed_days)


class DistinctAppend:
    """Append the rows of each micro-batch that no earlier one held, each once.

    Rows are copies if they are equal in every column, NULL equal to NULL. Copies share the day
    of their poll, so a micro-batch is compared with the stored rows of its own days. It writes
    under its batch id and leaves that out of the comparison, so a replay writes the same again.
    """

    def __init__(self, store: Store, name: str):
        self.store, self.name = store, name

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """The distinct rows so far, with the columns of ``schema``."""
        path = self.store.target(self.name)
        if not tables.path_exists(spark, path):
            return spark.createDataFrame([], schema)
        stored = StructType([*schema.fields, *StructType.fromDDL("run_day date, batch_id bigint").fields])
        return spark.read.schema(stored).parquet(path).select(*schema.names)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, path = batch.sparkSession, self.store.target(self.name)
        rows = readings.distinct_rows(batch).withColumn("run_day", F.to_date("run_ts"))
        if tables.path_exists(spark, path):
            days = [row[0] for row in batch.select(F.to_date("run_ts")).distinct().collect()]
            stored = StructType([*rows.schema.fields, *StructType.fromDDL("batch_id bigint").fields])
            seen = tables.in_partitions(spark.read.schema(stored).parquet(path), "run_day", days).where(F.col("batch_id") != batch_id)
            rows = rows.join(seen, [F.equal_null(rows[c], seen[c]) for c in rows.columns], "left_anti")
        (rows.withColumn("batch_id", F.lit(batch_id)).hint("rebalance", "run_day").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("run_day", "batch_id").parquet(path))


class LookbackAppend:
    """Grow the production log from each micro-batch of energy polls.

    Each poll is measured from the polls before it in (run_ts, request_id) order, logged or in
    the micro-batch, so a poll may be cut anywhere. Rows already in the log are skipped
    (replay). Polls are expected to arrive in that order across micro-batches.
    """

    def __init__(self, store: Store, lookback_hours: int = 4):
        self.store, self.lookback_hours = store, lookback_hours

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        raw = _stage(batch.select(*readings.RAW_COLUMNS, "value"), self.store.scratch("batch", f"log-{batch_id}"))
        extend_production_log(batch.sparkSession, self.store, raw, self.store.scratch("log_rows", str(batch_id)), self.lookback_hours)


class SnapshotIngest:
    """Append each micro-batch of forecast payloads to the two histories.

    Unusable payloads go to the rejects table; every usable payload is recorded once in
    an ingest log (request_id, provider, time_recorded, rows_appended).
    """

    def __init__(self, store: Store):
        self.store = store

    def ingest(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Returns the micro-batch's five-day and daily snapshots."""
        staged = _stage(batch, self.store.scratch("batch", f"payloads-{batch_id}"))
        parsed = pl.parse_payloads(staged)
        _write_batch_partition(pl.payload_rejects(parsed), self.store.rejects("forecast_payloads"), batch_id)
        five, daily = pl.usable(parsed, pl.FIVE_DAY), pl.usable(parsed, pl.DAILY)
        log = (five.select("request_id", "provider", F.col("run_ts").alias("time_recorded"),
                           F.size("five_day.DailyForecasts").cast("long").alias("rows_appended"))
               .unionByName(daily.select("request_id", "provider", F.col("run_ts").alias("time_recorded"),
                                         F.size("daily.daily").cast("long").alias("rows_appended"))))
        five = _stage(forecasts.five_day_snapshot(forecasts.flatten_five_day(five)), self.store.scratch("five_day_rows", str(batch_id)))
        daily = _stage(forecasts.daily_snapshot(forecasts.flatten_daily_forecast(daily)), self.store.scratch("daily_rows", str(batch_id)))
        append_new(five, self.store.target("accuweather_five_day_forecast"), "the_date")
        append_new(daily, self.store.target("openweather_forecast"), "forecast_date")
        append_new(_stage(log.withColumn("run_day", F.to_date("time_recorded")), self.store.scratch("ingest", str(batch_id))),
                   self.store.target("ingest_log"), "run_day")
        return five, daily

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.ingest(batch, batch_id)


class CombinedRefresh(SnapshotIngest):
    """Ingest a micro-batch of payloads, then run the guarded combined load for the hours that are over.

    An hour is over once a payload of a later hour has arrived, so a micro-batch may end
    anywhere inside an hour: its newest snapshots wait for the next one, or for ``complete``.
    """

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        five, daily = self.ingest(batch, batch_id)
        newest = batch.agg(F.max("run_ts")).first()[0]
        if newest is not None:
            load_combined(batch.sparkSession, self.store, five, daily, f"combined-{batch_id}", None, ntz(_hour(newest)))

    def complete(self, spark: SparkSession, newest: dt.datetime) -> None:
        """Load the hour of ``newest`` too, when no more of its payloads are to come."""
        history, sun = (spark.read.parquet(self.store.target(name)).limit(0)
                        for name in ("accuweather_five_day_forecast", "openweather_forecast"))
        end = _hour(newest) + dt.timedelta(hours=1)
        load_combined(spark, self.store, history, sun, f"combined-until-{end:%Y%m%d%H}", None, ntz(end))


def _hour(time: dt.datetime) -> dt.datetime:
    return time.replace(minute=0, second=0, microsecond=0)


def failure_runs(requests: DataFrame, min_failures: int = 2) -> DataFrame:
    """Maximal runs of consecutive failed requests per site and feed (by run_ts, request_id).

    Consecutive failures share the count of successes seen before them, which labels
    each run without a self-join.
    """
    order = Window.partitionBy("site_id", "feed").orderBy("run_ts", "request_id")
    is_failed = failed(F.col("http_status"))
    labelled = requests.withColumn("_failed", is_failed).withColumn(
        "_run", F.sum(F.when(F.col("_failed"), 0).otherwise(1)).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    first = F.min(F.struct("run_ts", "request_id"))
    runs = (labelled.where("_failed").groupBy("site_id", "feed", "_run")
            .agg(first.alias("_first"), F.max("run_ts").alias("last_failed"), F.count(F.lit(1)).alias("failures")))
    return (runs.where(F.col("failures") >= min_failures)
            .select("site_id", "feed", F.col("_first.run_ts").alias("first_failed"), "last_failed", "failures",
                    F.col("_first.request_id").alias("first_request_id")))


class FailureStreaks:
    """Keep the alert table of failure runs current as fetch-log rows arrive in any order.

    Requests are stored once each. For every (site, feed) the batch touches, the anchor
    is the last stored success before the batch's earliest request of that key; runs
    after the anchor are recomputed from the stored requests and replace that key's
    alerts from the anchor on, while alerts before it stand. In-order arrival thus
    recomputes only the open tail of each key; a late success splits an alert into its
    parts, and a replay repeats nothing. Alerts are rare next to requests, so each batch
    publishes the alerts of its feeds anew; readers see the old ones until then.
    """

    def __init__(self, store: Store):
        self.store = store

    def alerts(self, spark: SparkSession) -> VersionedTable:
        schema = ("site_id bigint, feed string, first_failed timestamp_ntz, last_failed timestamp_ntz, failures bigint, "
                  "first_request_id bigint")
        return VersionedTable(spark, self.store.target("failure_alerts"), StructType.fromDDL(schema), "feed")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        keys = ["site_id", "feed"]
        req_path, alerts = self.store.target("requests"), self.alerts(spark)
        staged = _stage(batch, self.store.scratch("batch", f"requests-{batch_id}"))
        append_new(staged, req_path, "feed")
        pos = F.struct("run_ts", "request_id")
        first_new = staged.groupBy(*keys).agg(F.min(pos).alias("_new"))
        history = spark.read.parquet(req_path).join(first_new, keys)
        anchors = (history.where(~failed(F.col("http_status")) & (pos < F.col("_new")))
                   .groupBy(*keys).agg(F.max(pos).alias("_anchor")))
        touched = _stage(first_new.join(anchors, keys, "left").select(*keys, "_anchor"),
                         self.store.scratch("touched", str(batch_id)))
        tail = (history.drop("_new").join(touched, keys)
                .where(F.col("_anchor").isNull() | (pos > F.col("_anchor"))).drop("_anchor"))
        fresh = _stage(failure_runs(tail), self.store.scratch("alerts", str(batch_id)))
        first = F.struct(F.col("first_failed").alias("run_ts"), F.col("first_request_id").alias("request_id"))
        feeds = [row[0] for row in touched.select("feed").distinct().collect()]
        kept = (alerts.read(feeds).join(touched.withColumn("_touched", F.lit(True)), keys, "left")
                .where(F.col("_touched").isNull() | (F.col("_anchor").isNotNull() & (first < F.col("_anchor")))))
        alerts.replace(kept.select(*fresh.columns).unionByName(fresh), feeds)


class RequestVolume:
    """Per micro-batch, partial hourly counts per feed, written under the batch id.

    The final counts are the sums over all batches, so a late row simply adds to its
    hour, and a replayed batch overwrites its own partition instead of adding twice.
    """

    def __init__(self, store: Store):
        self.store = store

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        part = (batch.groupBy(floor_hour("run_ts").alias("window_start"), "feed")
                .agg(F.count(F.lit(1)).alias("requests"),
                     F.count(F.when(failed(F.col("http_status")), 1)).alias("failures"),
                     F.sum("duration_ms").cast("long").alias("duration_sum"),
                     F.count("duration_ms").alias("duration_n")))
        _write_batch_partition(part, self.store.target("request_volume_partials"), batch_id)


def request_volume(partials: DataFrame) -> DataFrame:
    """Final hourly counts from the per-batch partials."""
    return (partials.groupBy("window_start", "feed")
            .agg(F.sum("requests").cast("long").alias("requests"), F.sum("failures").cast("long").alias("failures"),
                 (F.sum("duration_sum") / F.sum("duration_n")).cast("double").alias("mean_duration_ms")))
