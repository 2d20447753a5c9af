"""Reading CSV files and rows: declared-schema scans and the inferred staging scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.functions import valid_local_time
from feedlake.operators import readings

# The provider's CSV as landed per poll: the poll's identity, then the reading's text.
READINGS_CSV = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("run_ts", T.TimestampNTZType()),
    T.StructField("date", T.StringType()),
    T.StructField("value", T.DoubleType()),
])


def read_readings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Landed reading CSV files with a header, read with a declared schema (no inference).

    The time stays text here (column ``date``), so rows whose time does not parse are
    kept for the quarantine rather than lost in the reader. An empty value field is NULL.
    """
    return (spark.read.schema(READINGS_CSV).option("header", "true").option("mode", "PERMISSIVE")
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
            .csv(path).withColumnRenamed("date", "reading_time"))


def scan_readings(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed rows into (typed distinct valid rows, distinct bad rows)."""
    return readings.typed_readings(raw), readings.bad_rows(raw)


def read_csv_inferred(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """Any staged CSV with a header, each column's type inferred from its values.

    Inference costs an extra pass over the sampled rows; lower ``sampling_ratio`` on
    large inputs.
    """
    return (spark.read.option("header", "true").option("inferSchema", "true")
            .option("samplingRatio", str(sampling_ratio)).option("escape", '"').csv(path))


def readings_validation(energy: DataFrame, power: DataFrame) -> DataFrame:
    """Every landed reading row a load must not use, with its reason and number of copies.

    ``energy`` and ``power`` have columns site_id, request_id, run_ts, reading_time,
    value. Reasons, first match wins: ``bad_time``, ``ambiguous_time`` (the poll gives
    its valid time two or more different values), ``duplicate`` (landed more than once
    identically; ``copies`` counts the occurrences). The rows are shuffled once, by poll,
    which serves the copy count and the ambiguity check alike. Rows of one poll resemble
    each other, so they stay small on the way.
    """
    rows = readings.spread(energy.withColumn("feed", F.lit("energy")).unionByName(power.withColumn("feed", F.lit("power"))),
                           "feed", "site_id", "request_id")
    keys = ["feed", "site_id", "request_id", "reading_time"]
    counted = rows.groupBy(*keys, "run_ts", "value").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*keys)
    v = F.col("value")
    n_values = F.count(v).over(w)
    ambiguous = F.coalesce((F.min(v).over(w) < F.max(v).over(w))
                           | ((n_values > 0) & (n_values < F.count(F.lit(1)).over(w))), F.lit(False))
    valid = valid_local_time("reading_time")
    reason = (F.when(~valid, F.lit("bad_time"))
              .when(ambiguous, F.lit("ambiguous_time"))
              .when(F.col("n") > 1, F.lit("duplicate")))
    out = counted.select(*keys, "value", reason.alias("reason"),
                         F.when(reason == "duplicate", F.col("n")).otherwise(F.lit(1)).cast("long").alias("copies"))
    return (out.where(F.col("reason").isNotNull())
            .select("feed", "site_id", "request_id", "reading_time", "value", "reason", "copies"))
