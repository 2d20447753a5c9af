"""Landing tables, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlake import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_landing(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One landing table (``sites``, ``energy_readings``, ...) from ``base_dir``.

    The schema is declared, so the scan never infers and filters and column
    selections made later are pushed into the Parquet reader.
    """
    return spark.read.schema(schemas.LANDING[name]).parquet(table_path(base_dir, name))
