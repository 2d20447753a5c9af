"""Profile clusters, fitted with Spark ML, and rule-based anomaly flags."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.operators.energy import with_day


def hourly_profiles(E: DataFrame) -> DataFrame:
    """Per site, the share of its energy produced in each local hour of the day (24 values)."""
    by_hour = (E.where(F.col("value").isNotNull())
               .groupBy("site_id", F.hour("reading_time").alias("h")).agg(F.avg("value").alias("v")))
    total = Window.partitionBy("site_id")
    shares = by_hour.withColumn("share", F.when(F.sum("v").over(total) > 0, F.col("v") / F.sum("v").over(total))
                                .otherwise(F.lit(0.0)))
    slots = F.array(*[F.lit(h) for h in range(24)])
    grid = by_hour.select("site_id").distinct().select("site_id", F.explode(slots).alias("h"))
    full = grid.join(shares.select("site_id", "h", "share"), ["site_id", "h"], "left").na.fill({"share": 0.0})
    return full.groupBy("site_id").agg(F.sort_array(F.collect_list(F.struct("h", "share"))).alias("_p")).select(
        "site_id", F.transform("_p", lambda x: x["share"]).alias("profile"))


def profile_clusters(profiles: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """KMeans over the normalised hourly profiles; output site_id, cluster, peak_hour, profile."""
    n = profiles.count()
    vec = profiles.select("site_id", "profile", *[F.col("profile")[h].alias(f"h{h}") for h in range(24)])
    assembled = VectorAssembler(inputCols=[f"h{h}" for h in range(24)], outputCol="features").transform(vec)
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features", predictionCol="cluster").fit(assembled)
    peak = F.array_position("profile", F.array_max("profile")) - 1
    return model.transform(assembled).select("site_id", F.col("cluster").cast("int").alias("cluster"),
                                             peak.cast("int").alias("peak_hour"), "profile")


def solar_day_bounds(day: Column, latitude: Column, longitude: Column, timezone: Column) -> tuple[Column, Column]:
    """Approximate local sunrise and sunset (zone-less wall clock) of a date at a position.

    Uses the solar declination and the sunrise hour angle (no equation of time or
    refraction, so within about 20 minutes); the UTC instants are moved to the
    site's wall clock with its IANA zone. Polar day and night clamp to the whole day
    or to solar noon.
    """
    doy = F.dayofyear(day)
    decl = F.radians(F.lit(23.44) * F.sin(F.radians(F.lit(360.0 / 365.0) * (doy - 81))))
    cos_h = F.least(F.lit(1.0), F.greatest(F.lit(-1.0), -F.tan(F.radians(latitude)) * F.tan(decl)))
    half_day_h = F.degrees(F.acos(cos_h)) / 15.0
    noon_utc_h = F.lit(12.0) - longitude / 15.0
    midnight = day.cast("timestamp_ntz")

    def local(hours: Column) -> Column:
        utc = F.timestamp_add("SECOND", (hours * 3600).cast("long"), midnight)
        return F.convert_timezone(F.lit("UTC"), timezone, utc)

    return local(noon_utc_h - half_day_h), local(noon_utc_h + half_day_h)


def anomaly_flags(E: DataFrame, sites: DataFrame, over_capacity: float = 1.2,
                  night_margin_hours: int = 1, spike_factor: float = 3.0) -> DataFrame:
    """Quarter-hour energy readings that are implausible, with the first reason that applies.

    * ``negative``: energy below zero;
    * ``over_capacity``: more than ``over_capacity`` times what the nameplate gives in 15 minutes;
    * ``night_output``: energy in a quarter hour ending more than ``night_margin_hours``
      before the computed local sunrise or starting more than that after sunset;
    * ``spike``: more than ``spike_factor`` times both neighbouring quarter hours and more
      than 5% of the nameplate quarter hour.
    """
    w = Window.partitionBy("site_id", "day").orderBy("reading_time")
    rows = (with_day(E).where(F.col("value").isNotNull())
            .withColumn("prev", F.lag("value").over(w)).withColumn("next", F.lead("value").over(w))
            .join(sites.select("site_id", "capacity_kw", "latitude", "longitude", "timezone"), "site_id", "left"))
    rise, set_ = solar_day_bounds(F.to_date("reading_time"), F.col("latitude"), F.col("longitude"), F.col("timezone"))
    rows = rows.withColumn("sunrise", rise).withColumn("sunset", set_)
    quarter_wh = F.col("capacity_kw") * F.lit(250.0)
    v, t = F.col("value"), F.col("reading_time")
    night = ((F.timestamp_add("MINUTE", F.lit(15), t) < F.timestamp_add("HOUR", F.lit(-night_margin_hours), F.col("sunrise")))
             | (t > F.timestamp_add("HOUR", F.lit(night_margin_hours), F.col("sunset"))))
    reason = (F.when(v < 0, F.lit("negative"))
              .when(quarter_wh.isNotNull() & (v > quarter_wh * over_capacity), F.lit("over_capacity"))
              .when(F.col("sunrise").isNotNull() & (v > 0) & night, F.lit("night_output"))
              .when(F.col("prev").isNotNull() & F.col("next").isNotNull() & quarter_wh.isNotNull()
                    & (v > F.greatest("prev", "next") * spike_factor) & (v > quarter_wh * 0.05), F.lit("spike")))
    return rows.select("site_id", "reading_time", "value", reason.alias("reason")).where(F.col("reason").isNotNull())
