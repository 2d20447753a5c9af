"""Upkeep of stored tables: compaction of the production log, a report table with several
writers, and the comparison of two stores that should hold the same production.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions import ntz
from feedlake.functions.aggregates import exact_sum
from feedlake.operators.forecasts import latest_per_key
from feedlake.sinks.versioned import VersionedTable


# ---------------------------------------------------------------- compaction
def compact_log(table: VersionedTable, cut: dt.datetime) -> list[str]:
    """Keep only the newest insertion per site and time of production times before ``cut``.

    Rows tied at the newest insertion all stay. The log is partitioned by day of production.
    Only days that hold superseded rows are rewritten, in one new version of the table, so a
    second run changes nothing and a failed one leaves the log as it was. Every site keeps its
    greatest production time, from which the next poll's lookback is measured. Returns the days
    rewritten.
    """
    old_days = [day for day in table.partitions() if day is not None and day <= str(cut.date())]
    rows = table.read(old_days)
    old = F.col("production_time") < ntz(cut)
    kept = latest_per_key(rows.where(old), ["site_id", "production_time"], "time_inserted")
    superseded = (rows.where(old).groupBy("day").agg(F.count(F.lit(1)).alias("rows"))
                  .join(kept.groupBy("day").agg(F.count(F.lit(1)).alias("kept")), "day").where("kept < rows").select("day"))
    days = sorted(str(row.day) for row in superseded.collect())
    if days:
        chosen = table.read(days)
        kept = latest_per_key(chosen.where(old), ["site_id", "production_time"], "time_inserted")
        table.replace(kept.unionByName(chosen.where(~old)), days)
    return days


def compaction_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows per day of two versions of the production log, and the energy in the later one's rows."""
    counts = before.groupBy("day").agg(F.count(F.lit(1)).alias("rows_before"))
    left = after.groupBy("day").agg(F.count(F.lit(1)).alias("rows_after"), (exact_sum("production") / F.lit(1000.0)).alias("kwh_after"))
    return counts.join(left, "day", "left").select("day", "rows_before", F.coalesce("rows_after", F.lit(0)).cast("long").alias("rows_after"), "kwh_after")


# ---------------------------------------------------------------- several writers
def upsert_own_columns(table: VersionedTable, batch: DataFrame, keys: Sequence[str], own: Sequence[str], order: Sequence[str]) -> None:
    """Insert new keys and update the columns ``own`` of stored ones; columns of other writers stay as they are.

    ``batch`` holds at most one row per key, with the columns ``own``, which include those of
    ``order``. A stored key is updated unless its own columns come from a newer batch row by
    ``order``, so late and repeated batches do no harm and writers may come in any sequence.
    The table's partition column is one of the keys; only the batch's partitions are read.
    """
    partitions = [row[0] for row in batch.select(table.partition_col).distinct().collect()]
    if not partitions:
        return
    stored, incoming = table.read(partitions).alias("s"), batch.select(*keys, *own).withColumn("_new", F.lit(True)).alias("b")
    joined = stored.join(incoming, list(keys), "full_outer")
    first = F.col(f"s.{order[0]}").isNull()
    newer = F.struct(*[F.col(f"b.{c}") for c in order]) >= F.struct(*[F.col(f"s.{c}") for c in order])
    take = F.col("_new").isNotNull() & (first | newer)
    merged = joined.select(*keys, *[F.when(take, F.col(f"b.{c}")).otherwise(F.col(f"s.{c}")).alias(c) if c in own else F.col(f"s.{c}")
                                    for c in table.schema.names if c not in keys])
    table.replace(merged, partitions)


# ---------------------------------------------------------------- two stores
def _digests(rows: DataFrame, name: str) -> DataFrame:
    """Per site and day: the number of rows, and 128 bits that differ unless times and values are the same."""
    hashed = [F.bit_xor(F.xxhash64("time", "value", F.lit(salt))).alias(f"{name}_{salt}") for salt in (1, 2)]
    return rows.groupBy("site_id", "day").agg(F.count(F.lit(1)).alias(f"{name}_rows"), *hashed)


def reconcile_production(current: DataFrame, log: DataFrame) -> DataFrame:
    """Per site and day: how many quarter hours two stores agree on, and the energy that the log lacks.

    ``current`` has one valued row per site_id and ``time``, ``log`` one or more (tied insertions),
    both with ``value`` and ``day``. The stores are first compared by digests of their site days;
    only site days whose digests differ are compared row by row. A time counts as ``agreeing``
    if every row of the log has the current value, as ``different`` if one has not, and else as
    ``only_fallback`` (in ``current`` alone) or ``only_log``.
    """
    both = _digests(current, "a").join(_digests(log, "b"), ["site_id", "day"], "full_outer")
    equal = F.col("a_rows").eqNullSafe(F.col("b_rows")) & F.col("a_1").eqNullSafe(F.col("b_1")) & F.col("a_2").eqNullSafe(F.col("b_2"))
    zero = F.lit(0).cast("long")
    same = both.where(equal).select("site_id", "day", F.col("a_rows").alias("agreeing"), zero.alias("different"), zero.alias("only_fallback"),
                                    zero.alias("only_log"), F.lit(0.0).alias("missed_kwh"))

    open_days = both.where(~equal).select("site_id", "day")
    times = ["site_id", "day", "time"]
    logged = (log.join(open_days, ["site_id", "day"], "left_semi").groupBy(*times)
              .agg(F.min("value").alias("least"), F.max("value").alias("greatest")))
    rows = current.join(open_days, ["site_id", "day"], "left_semi").select(*times, "value").join(logged, times, "full_outer")
    value, known = F.col("value"), F.col("least").isNotNull()
    agrees = (value == F.col("least")) & (value == F.col("greatest"))
    missed = value.isNotNull() & ~known
    compared = rows.groupBy("site_id", "day").agg(
        F.count_if(agrees).alias("agreeing"), F.count_if(~agrees).alias("different"), F.count_if(missed).alias("only_fallback"),
        F.count_if(value.isNull()).alias("only_log"), F.coalesce(exact_sum(F.when(missed, value)) / F.lit(1000.0), F.lit(0.0)).alias("missed_kwh"))
    return same.unionByName(compared)
