"""Landing of raw forecast responses, so later loads can be replayed without fetching again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlake import schemas
from feedlake.sinks.tables import append_rows, path_exists


def land_raw_payloads(spark: SparkSession, responses: DataFrame, path: str) -> int:
    """Append responses whose ``request_id`` the landing folder does not hold yet.

    Bodies are stored unchanged (error pages and cut-off bodies included), partitioned
    by provider. Landing the same responses again adds nothing, so the folder keeps one
    copy per request. Returns the number of responses added.
    """
    cols = [f.name for f in schemas.FORECAST_PAYLOADS.fields]
    new = responses.select(*cols).dropDuplicates(["request_id"])
    if path_exists(spark, path):
        landed = spark.read.schema(schemas.FORECAST_PAYLOADS).parquet(path).select("request_id")
        new = new.join(landed, "request_id", "left_anti")
    stage = f"{path.rstrip('/')}_staging"
    new.write.mode("overwrite").parquet(stage)
    staged = spark.read.schema(schemas.FORECAST_PAYLOADS).parquet(stage)
    n = staged.count()
    if n:
        append_rows(staged, path, ["provider"])
    return n


def read_landed_payloads(spark: SparkSession, path: str) -> DataFrame:
    """The landing folder as a table with the landing schema."""
    return spark.read.schema(schemas.FORECAST_PAYLOADS).parquet(path)
