"""Reports over the forecast histories and the combined weather table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions import date_prefix
from feedlake.functions.aggregates import exact_avg


def forecast_revision_spread(five_day_history: DataFrame) -> DataFrame:
    """How far the maximum-temperature forecast for each site and date moved across snapshots."""
    final = F.max(F.struct("time_recorded", "max_temp")).alias("_final")
    return (five_day_history.groupBy("site_id", "the_date")
            .agg(F.count(F.lit(1)).alias("snapshots"), F.min("time_recorded").alias("first_recorded"),
                 F.max("time_recorded").alias("last_recorded"), F.min("max_temp").alias("low_max"),
                 F.max("max_temp").alias("high_max"), final)
            .select("site_id", "the_date", "snapshots", "first_recorded", "last_recorded", "low_max", "high_max",
                    (F.col("high_max") - F.col("low_max")).alias("spread"), F.col("_final.max_temp").alias("final_max")))


def provider_temperature_agreement(latest_five_day: DataFrame, latest_daily: DataFrame) -> DataFrame:
    """The two providers' latest maximum temperatures per site and date, side by side (°F)."""
    a = latest_five_day.groupBy("site_id", F.col("the_date").alias("date")).agg(
        exact_avg("max_temp").alias("five_day_max"))
    b = latest_daily.groupBy("site_id", F.col("forecast_date").alias("date")).agg(
        exact_avg("max_temp").alias("daily_max"))
    j = a.join(b, ["site_id", "date"], "inner").withColumn("difference", F.col("five_day_max") - F.col("daily_max"))
    return j.withColumn("abs_difference", F.abs("difference"))


def forecast_convergence_by_lead(flat_with_lead: DataFrame) -> DataFrame:
    """Distance of earlier forecasts from each date's final forecast, by lead (days ahead)."""
    rows = flat_with_lead.withColumn("_date", date_prefix("the_date"))
    w = Window.partitionBy("site_id", "_date")
    rows = rows.withColumn("_final", F.max(F.struct("run_ts", "max_temp")).over(w)["max_temp"])
    diff = F.abs(F.col("max_temp") - F.col("_final"))
    return (rows.groupBy("lead")
            .agg(F.count(F.lit(1)).alias("pairs"), exact_avg(diff).alias("mean_abs_diff"),
                 F.max(diff).alias("max_abs_diff")))


def condition_frequency_top(combined: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most frequent day phrases per site (ties by phrase, in code-point order)."""
    counts = combined.groupBy("site_id", "day_phrase").agg(F.count(F.lit(1)).alias("days"))
    w = Window.partitionBy("site_id").orderBy(F.col("days").desc(), F.col("day_phrase").asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
            .select("site_id", "rank", "day_phrase", "days"))


def energy_vs_weather(daily: DataFrame, combined: DataFrame, sites: DataFrame) -> DataFrame:
    """Each site's daily energy beside the date's latest forecast and hours of daylight."""
    c = combined.select("site_id", F.col("the_date").alias("day"), "time_recorded", "min_temp", "max_temp",
                        "day_phrase", "day_precip", "daylight")
    return (daily.join(c, ["site_id", "day"], "left")
            .join(sites.select("site_id", "site_name"), "site_id", "left")
            .select("site_id", "site_name", "day", "energy_kwh", "completeness", "time_recorded", "min_temp",
                    "max_temp", "day_phrase", "day_precip", "daylight"))


def forecast_skill(yields: DataFrame, five_day: DataFrame, daily: DataFrame) -> DataFrame:
    """How closely each provider's forecasts, by lead, explain the yield that followed.

    ``yields`` has site_id, day and ``y``, the day's yield relative to the site's mean; the
    forecasts are flattened days with ``lead`` and ``day``. ``cloud_error`` and ``temp_error`` are the
    root mean square distances of ``y`` from its least-squares straight line over cloud cover and
    maximum temperature, ``condition_error`` that from the mean ``y`` of the same condition text.
    A line over a forecast that never varies is the mean. All fits follow from sums that are
    gathered per condition text and added up, in one pass over the pairs. NULLs are left out of
    a line's fit; they count as one condition text.
    """
    pairs = (five_day.select("site_id", "day", F.lit("five_day").alias("provider"), "lead", F.lit(None).cast("double").alias("cloud"),
                             (F.col("max_temp") - 50).alias("temp"), F.col("day_phrase").alias("condition"))
             .unionByName(daily.select("site_id", "day", F.lit("daily").alias("provider"), "lead", (F.col("cloud_pct") / 100.0 - 0.5).alias("cloud"),
                                       (F.col("max_temp") - 50).alias("temp"), F.col("weather_main").alias("condition")))
             .join(yields.select("site_id", "day", (F.col("y") - 1).alias("y")), ["site_id", "day"]))
    y = F.col("y")
    sums = {"n": F.count(y), "y": F.sum(y), "yy": F.sum(y * y)}
    for x in ("cloud", "temp"):
        both = F.when(F.col(x).isNotNull(), y)
        sums |= {f"{x}_n": F.count(x), f"{x}_x": F.sum(x), f"{x}_xx": F.sum(F.col(x) * F.col(x)), f"{x}_y": F.sum(both),
                 f"{x}_yy": F.sum(both * both), f"{x}_xy": F.sum(F.col(x) * y)}
    ends = {f"{x}_{end.__name__}": end(x) for x in ("cloud", "temp") for end in (F.min, F.max)}
    texts = pairs.groupBy("provider", "lead", "condition").agg(*[v.alias(k) for k, v in (sums | ends).items()])
    within = F.sum(F.greatest(F.col("yy") - F.col("y") * F.col("y") / F.col("n"), F.lit(0.0)))
    total = texts.groupBy("provider", "lead").agg(
        within.alias("within"), *[F.sum(k).alias(k) for k in sums],
        *[(F.min if k.endswith("_min") else F.max)(k).alias(k) for k in ends])

    def line_error(x: str) -> Column:
        n = F.col(f"{x}_n")
        spread = F.col(f"{x}_yy") - F.col(f"{x}_y") * F.col(f"{x}_y") / n
        across = F.col(f"{x}_xx") - F.col(f"{x}_x") * F.col(f"{x}_x") / n
        along = F.col(f"{x}_xy") - F.col(f"{x}_x") * F.col(f"{x}_y") / n
        left = F.when(F.col(f"{x}_min") < F.col(f"{x}_max"), spread - along * along / across).otherwise(spread)
        return F.when(n > 0, F.sqrt(F.greatest(left, F.lit(0.0)) / n))
    return total.select("provider", "lead", F.col("n").alias("pairs"), line_error("cloud").alias("cloud_error"),
                        line_error("temp").alias("temp_error"), F.sqrt(F.col("within") / F.col("n")).alias("condition_error"))
