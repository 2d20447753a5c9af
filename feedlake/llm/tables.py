"""Helpers shared by the text operators: stored intermediate tables, id lookups and running totals over a global order."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.session import new_work_dir

#: Slots of the fixed-size table of ids (16 MB).
ID_SLOTS = 1 << 27


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table ``name`` (a Parquet file or folder) of a data folder."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps then neither recompute it nor depend on the executors that made it.
    """
    path = f"{new_work_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def id_finder(ids: DataFrame) -> Callable[[pa.Array], pa.Array]:
    """A function for use in tasks that tells for each id whether it may be among the column ``id`` of ``ids``.

    Every id of ``ids`` is found, whatever their number, and few others. NULL counts as 0.
    """
    slot = F.pmod(F.col("id"), F.lit(ID_SLOTS))
    words = ids.groupBy(F.floor(slot / 32).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, int(pmod(id, {ID_SLOTS}) % 32))")).alias("bits"))
    table, found = np.zeros(ID_SLOTS // 32, dtype=np.uint32), words.toArrow()
    table[found["word"].to_numpy()] = found["bits"].to_numpy().astype(np.uint32)
    bits = ids.sparkSession.sparkContext.broadcast(table)

    def may_hold(column: pa.Array) -> pa.Array:
        slots = column.fill_null(0).to_numpy(zero_copy_only=False) % ID_SLOTS
        return pa.array((bits.value[slots // 32] >> (slots % 32).astype(np.uint32)) & 1 == 1)
    return may_hold


def with_running_totals(df: DataFrame, order: list[str], sums: dict[str, str], name: str) -> DataFrame:
    """Add the running and whole number of rows and sums of columns, over one order of all rows.

    Adds ``rows_before`` and ``rows_total``, and for each entry ``{"bytes": "size"}`` of ``sums`` the columns
    ``bytes_before`` and ``bytes_total`` of the column ``size``, which holds no NULLs. Rows equal in all of
    ``order`` follow each other in an order fixed when the table is stored. Rows are dealt into sorted ranges
    and summed there; only one total per range meets in a single task. ``df`` must not hold the columns
    ``range_id`` and ``range_row``.
    """
    ranged = df.withColumn("range_row", F.monotonically_increasing_id())
    ranged = stored(ranged.repartitionByRange(*order, "range_row").withColumn("range_id", F.spark_partition_id()), name)
    counted = {"rows": F.lit(1), **{new: F.col(old) for new, old in sums.items()}}
    within = Window.partitionBy("range_id").orderBy(*order, "range_row").rowsBetween(Window.unboundedPreceding, -1)
    inside = ranged.select("*", *[F.coalesce(F.sum(v).over(within), F.lit(0)).alias(f"{k}_before") for k, v in counted.items()])
    per_range = ranged.groupBy("range_id").agg(*[F.sum(v).alias(k) for k, v in counted.items()])
    earlier = Window.orderBy("range_id").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select("range_id", *[F.coalesce(F.sum(k).over(earlier), F.lit(0)).alias(f"{k}_earlier") for k in counted],
                               *[F.sum(k).over(Window.partitionBy()).alias(f"{k}_total") for k in counted])
    return inside.join(offsets, "range_id").select(
        *df.columns, *[(F.col(f"{k}_before") + F.col(f"{k}_earlier")).alias(f"{k}_before") for k in counted],
        *[f"{k}_total" for k in counted])
