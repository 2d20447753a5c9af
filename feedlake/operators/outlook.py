"""Expected solar generation of site days, with a likely range, from forecasts known days before.

A day's energy is taken as the site's size times the sun's path over its latitude times the
weather. The weather factor is learnt over all sites at once, apart for each number of days
ahead: a straight line in the forecast cloud cover and in what each condition text used to mean,
both from the newest known forecast and from the mean of all known ones. Every fit comes from
sums over the labelled days, gathered in one aggregation.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.sinks import tables

#: Forecasts reach this many days ahead at most.
DAYS_AHEAD = 10
SIGNALS = ["cloud_newest", "cloud_mean", "condition_newest", "condition_mean"]
#: Parts of past errors below and above the likely range.
OUTSIDE = 0.1
RIDGE = 1e-3


def sun_factor(day: str | Column, latitude: str | Column) -> Column:
    """Sunlight that reaches a level square above the air on a date, relative to the equator at equinox."""
    turn = F.radians(F.lit(360.0 / 365.0) * (F.dayofyear(day) - 81))
    tilt, north = F.radians(F.lit(23.44) * F.sin(turn)), F.radians(latitude)
    half_day = F.acos(F.least(F.lit(1.0), F.greatest(F.lit(-1.0), -F.tan(north) * F.tan(tilt))))
    return F.greatest(F.cos(north) * F.cos(tilt) * F.sin(half_day) + half_day * F.sin(north) * F.sin(tilt), F.lit(0.01))


def _known_signal(snapshots: DataFrame, name: str) -> DataFrame:
    """Per site, day and days ahead: the newest value and the mean of all values known then, and the newest one's age."""
    lead = F.datediff("day", F.to_date("run_ts"))
    known = (snapshots.where(F.col("value").isNotNull() & lead.between(1, DAYS_AHEAD))
             .select("site_id", "day", "run_ts", "request_id", "value", lead.alias("lead"), F.explode(F.sequence(F.lit(1), lead)).alias("ahead")))
    return known.groupBy("site_id", "day", "ahead").agg(
        F.max_by("value", F.struct("run_ts", "request_id")).alias(f"{name}_newest"), F.avg("value").alias(f"{name}_mean"),
        F.min("lead").alias(f"{name}_lead"))


def _fit(rows: DataFrame) -> dict[int, np.ndarray]:
    """Ridge regression of ``weather`` on the signals, one for each number of days ahead."""
    terms = [F.lit(1.0), *[F.col(c) for c in SIGNALS]]
    size = len(terms)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    sums = rows.groupBy("ahead").agg(*[F.sum(terms[i] * terms[j]).alias(f"s{i}_{j}") for i, j in pairs],
                                     *[F.sum(terms[i] * F.col("weather")).alias(f"t{i}") for i in range(size)])
    fitted = {}
    for row in sums.collect():
        matrix = np.zeros((size, size))
        for i, j in pairs:
            matrix[i, j] = matrix[j, i] = row[f"s{i}_{j}"]
        penalty = RIDGE * row["s0_0"] * np.diag([0.0, *np.ones(size - 1)])
        fitted[row["ahead"]] = np.linalg.solve(matrix + penalty, [row[f"t{i}"] for i in range(size)])
    return fitted


def expected_generation(labels: DataFrame, targets: DataFrame, five_day: DataFrame, daily: DataFrame, sites: DataFrame) -> DataFrame:
    """For every target: predicted_kwh, low_kwh and high_kwh, never NULL or negative and in this order.

    ``labels`` has site_id, day and ``energy_kwh`` of past days to learn from; ``targets`` has site_id,
    day and ``ahead``, and only forecasts from at least so many days before the day are used.
    ``five_day`` and ``daily`` are flattened forecasts with ``day``. A target without a known forecast
    is expected to be an average day; a site without labels to yield as much per installed kW as
    the others, or, without a known capacity, as the average site. Sites that are not registered
    count as lying on the equator, where the season matters least.
    """
    five_day = tables.stored(five_day.select("site_id", "day", "run_ts", "request_id", "day_phrase"), "forecast_conditions")
    latitudes = (sites.select("site_id", "latitude", "capacity_kw")
                 .join(labels.select("site_id").union(targets.select("site_id")).distinct(), "site_id", "right").na.fill({"latitude": 0.0}))
    size = F.avg(F.col("energy_kwh") / F.col("sun")).over(Window.partitionBy("site_id"))
    days = tables.stored(labels.where("energy_kwh is not null").join(latitudes, "site_id").withColumn("sun", sun_factor("day", "latitude"))
            .withColumn("size", size).where("size > 0").withColumn("weather", F.col("energy_kwh") / (F.col("size") * F.col("sun")))
            .select("site_id", "day", "energy_kwh", "sun", "weather", "capacity_kw"), "labelled_days")

    meant = (five_day.where(F.datediff("day", F.to_date("run_ts")).between(1, 3)).join(days, ["site_id", "day"])
             .groupBy("day_phrase").agg(F.avg("weather").alias("value")))
    signals = tables.stored(_known_signal(daily.withColumn("value", F.col("cloud_pct") / 100.0), "cloud")
               .join(_known_signal(five_day.join(meant, "day_phrase"), "condition"), ["site_id", "day", "ahead"], "full_outer")
               .withColumn("lead", F.least("cloud_lead", "condition_lead"))
               .select("site_id", "day", "ahead", "lead", *SIGNALS), "forecast_signals")
    # the newest forecast of a training row is exactly so old: older ones are rows of their own
    training = signals.where("lead = ahead").join(days, ["site_id", "day"])
    means = training.agg(*[F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in SIGNALS]).first()
    centred = {c: F.coalesce(F.col(c) - F.lit(means[c]), F.lit(0.0)) for c in SIGNALS}
    fitted = _fit(training.withColumns(centred))
    average = np.array([1.0, *np.zeros(len(SIGNALS))])
    weights = [fitted.get(k, average) for k in range(1, DAYS_AHEAD + 1)]

    def weather(rows: DataFrame) -> DataFrame:
        own = F.element_at(F.lit([[float(x) for x in w] for w in weights]), F.coalesce("lead", F.lit(1)))
        value = sum((own[k + 1] * F.col(c) for k, c in enumerate(SIGNALS)), own[0])
        return rows.withColumns(centred).withColumn("expected", F.when(F.col("lead").isNull(), F.lit(1.0)).otherwise(F.greatest(value, F.lit(0.05))))

    # sizes once more, now that the weather of the labelled days is known
    explained = weather(days.join(signals.where("ahead = 1"), ["site_id", "day"], "left"))
    sizes = explained.groupBy("site_id").agg((F.sum("energy_kwh") / F.sum(F.col("sun") * F.col("expected"))).alias("size"))
    known = sizes.join(latitudes, "site_id")
    per_kw, mean_size = known.agg(F.sum(F.when(F.col("capacity_kw") > 0, F.col("size"))) / F.sum(F.when(F.col("capacity_kw") > 0, F.col("capacity_kw"))),
                                  F.avg("size")).first()
    size = F.coalesce("size", F.when(F.col("capacity_kw") > 0, F.col("capacity_kw")) * F.lit(per_kw), F.lit(mean_size), F.lit(0.0))

    errors = (weather(training).join(sizes, "site_id").withColumn("error", F.col("energy_kwh") / (F.col("size") * F.col("sun")) - F.col("expected"))
              .groupBy("ahead").agg(F.percentile_approx("error", [OUTSIDE, 1 - OUTSIDE], 10000).alias("range")).collect())
    ranges = {row["ahead"]: row["range"] for row in errors}
    widest = [min((r[0] for r in ranges.values()), default=0.0), max((r[1] for r in ranges.values()), default=0.0)]
    likely = F.element_at(F.lit([ranges.get(k, widest) for k in range(1, DAYS_AHEAD + 1)]), F.coalesce("lead", "ahead"))

    rows = weather(targets.join(signals, ["site_id", "day", "ahead"], "left").join(latitudes, "site_id").join(sizes, "site_id", "left"))
    full = size * sun_factor("day", "latitude")
    predicted = full * F.col("expected")
    low, high = (F.greatest(full * (F.col("expected") + likely[k]), F.lit(0.0)) for k in (0, 1))
    return rows.select("site_id", "day", predicted.alias("predicted_kwh"), F.least(low, predicted).alias("low_kwh"),
                       F.greatest(high, predicted).alias("high_kwh"))
