"""Table writes on Parquet folders.

* ``stage_overwrite`` replaces a table's rows and schema.
* ``append_rows`` adds rows, never merging.
* ``upsert_table`` inserts new keys and overwrites the listed columns of existing
  keys when the incoming row is newer; other rows are untouched. It rewrites only
  the partitions the batch touches (dynamic partition overwrite), so its cost is
  that of the batch's days, not of the table.
* ``fan_out`` writes one computed batch to several stores.

Writes are synchronous; each function returns when its files are committed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.session import new_work_dir


def _file_system(spark: SparkSession, path: str):
    """The path and its file system, as Hadoop objects of the session."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _file_system(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    hpath, fs = _file_system(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def stage_overwrite(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the whole table at ``path``, schema included."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder and read it back, for steps that use it several times."""
    path = f"{new_work_dir(df.sparkSession, name)}/table"
    stage_overwrite(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _rebalanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rows grouped by the output partitions before a partitioned write.

    Adaptive execution sizes the rebalance from the data: small partitions share a
    task and large ones are split, so each date gets few files and no task writes a
    whole large date alone.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def append_rows(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to the table at ``path`` (created on first use)."""
    writer = _rebalanced(df, partition_by).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_or_empty(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The table at ``path``, or an empty frame with ``like``'s schema if it does not exist."""
    if path_exists(spark, path):
        return spark.read.schema(like.schema).parquet(path)
    return spark.createDataFrame([], like.schema)


def upsert_changes(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                   order: Sequence[str]) -> DataFrame:
    """The batch rows that an upsert applies: new keys, or keys whose stored row is older.

    ``batch`` holds at most one row per key. Rows are compared by the ``order``
    columns (for example the poll's ``updated_at`` then ``request_id``): a batch row
    wins only when strictly newer, so applying the same batch twice changes nothing
    and a late, older batch never overwrites newer values. Pure; no I/O.
    """
    stored = target.select(*keys, F.struct(*[F.col(c) for c in order]).alias("_stored"))
    incoming = F.struct(*[F.col(c) for c in order])
    joined = batch.join(stored, list(keys), "left")
    return joined.where(F.col("_stored").isNull() | (incoming > F.col("_stored"))).drop("_stored")


def merge_changes(target: DataFrame, changes: DataFrame, keys: Sequence[str], update: Sequence[str] | None = None) -> DataFrame:
    """Target rows with the changes applied: whole rows, or only the columns ``update`` of keys already stored."""
    kept = target.join(changes.select(*keys), list(keys), "left_anti")
    if update is not None:
        others = [c for c in target.columns if c not in keys and c not in update]
        stored = target.select(*keys, F.struct(*others).alias("_stored")) if others else None
        if stored is not None:
            changes = changes.join(stored, list(keys), "left")
            found = F.col("_stored").isNotNull()
            changes = changes.select(*keys, *update, *[F.when(found, F.col("_stored")[c]).otherwise(F.col(c)).alias(c) for c in others])
    return kept.unionByName(changes.select(*target.columns))


def in_partitions(table: DataFrame, column: str, values: list) -> DataFrame:
    """Rows of the named partitions; the values are literals, so other partitions are not listed or read."""
    known = [v for v in values if v is not None]
    condition = F.col(column).isin(known) if known else F.lit(False)
    return table.where(condition | F.col(column).isNull() if None in values else condition)


def upsert_table(spark: SparkSession, path: str, batch: DataFrame, keys: Sequence[str],
                 order: Sequence[str], partition_col: str, changes_path: str, update: Sequence[str] | None = None) -> int:
    """Upsert ``batch`` into the Parquet table at ``path``; returns the number of keys applied.

    ``partition_col`` must be derived from the key (for example the reading's date),
    so a key always lives in one partition. The batch is computed once and its days are
    read off it (few values, whatever the table's size); only those partitions are read
    and rebuilt from their stored rows and the changes. The applied rows stay at
    ``changes_path``, an audit of the upsert. With ``update`` only those columns (and ``order``)
    of keys already stored are replaced. A key repeated within the batch raises ``ValueError``.
    """
    staged_path = f"{changes_path}-batch"
    stage_overwrite(batch, staged_path)
    staged = spark.read.schema(batch.schema).parquet(staged_path)
    repeated = staged.groupBy(*keys).count().where("count > 1").select(*keys).first()
    if repeated is not None:
        raise ValueError(f"the batch holds a key more than once: {repeated.asDict()}")
    exists = path_exists(spark, path)
    days = [row[0] for row in staged.select(partition_col).distinct().collect()] if exists else []
    target = in_partitions(spark.read.schema(batch.schema).parquet(path), partition_col, days) if exists else None
    # every row of a first batch is new: nothing to shuffle and compare
    stage_overwrite(upsert_changes(target, staged, keys, order) if exists else staged, changes_path)
    changes = spark.read.schema(batch.schema).parquet(changes_path)
    n_changed = changes.count()
    if n_changed == 0:
        return 0
    if not exists:
        _rebalanced(changes, [partition_col]).write.mode("overwrite").partitionBy(partition_col).parquet(path)
        return n_changed
    changed_days = [row[0] for row in changes.select(partition_col).distinct().collect()]
    columns = None if update is None else [*update, *[c for c in order if c not in update]]
    merged = merge_changes(in_partitions(target, partition_col, changed_days), changes, keys, columns)
    (_rebalanced(merged, [partition_col]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))
    return n_changed


def replace_partitions(df: DataFrame, path: str, partition_col: str, values: Sequence, stage_path: str) -> None:
    """Make ``df`` the whole content of the partitions ``values``; a partition it has no rows for ends up empty."""
    stage_overwrite(df, stage_path)
    staged = df.sparkSession.read.schema(df.schema).parquet(stage_path)
    filled = {row[0] for row in staged.select(partition_col).distinct().collect()}
    if filled:
        (_rebalanced(staged, [partition_col]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition_col).parquet(path))
    for value in set(values) - filled:
        staged.where(F.lit(False)).drop(partition_col).write.mode("overwrite").parquet(f"{path}/{partition_col}={value}")


def fan_out(df: DataFrame, sinks: Sequence[tuple[str, str]], stage_path: str,
            partition_by: Sequence[str] = ()) -> dict[str, str]:
    """Compute ``df`` once and append it to every ``(name, path)`` store.

    The batch is first written to ``stage_path`` and each store is appended from
    that copy, so the computation is not repeated and a failure while writing one
    store cannot change what another already holds. Returns ``{name: error}`` for
    stores that failed (empty when all succeeded); the primary store is written first.
    """
    stage_overwrite(df, stage_path)
    staged = df.sparkSession.read.schema(df.schema).parquet(stage_path)
    errors: dict[str, str] = {}
    for name, path in sinks:
        try:
            append_rows(staged, path, partition_by)
        except Exception as exc:  # a failing store must not undo the others
            errors[name] = str(exc)
    return errors
