"""Predicted generation: only forecasts known in time are used, and held-out days are met."""

import os

import pytest
from pyspark.sql import functions as F

from feedlake.operators import energy, outlook, readings
from feedlake.plans import inputs, report_jobs
from tests.sql_check import normalise


def complete_days(spark, base, before=None):
    raw = inputs.raw_energy(spark, base)
    raw = raw if before is None else raw.where(F.col("run_ts") < before)
    daily = energy.daily_energy(readings.current_state(readings.typed_readings(raw, distinct=False)))
    return daily.where("completeness >= 0.9").select("site_id", "day", "energy_kwh")


def relative_error(predicted, labels, means):
    """The mean error relative to each site's mean, as a share of that of predicting the mean itself; the days inside the range."""
    rows = predicted.join(labels, ["site_id", "day"]).join(means, "site_id", "left").where("mean > 0")
    return rows.agg((F.avg(F.abs(F.col("predicted_kwh") - F.col("energy_kwh")) / F.col("mean"))
                     / F.avg(F.abs(F.col("mean") - F.col("energy_kwh")) / F.col("mean"))).alias("error"), F.count(F.lit(1)).alias("n"),
                    *([F.avg(F.col("energy_kwh").between(F.col("low_kwh"), F.col("high_kwh")).cast("double")).alias("inside")]
                      if "low_kwh" in predicted.columns else [])).first()


def test_predictions_ignore_forecasts_from_the_day_on(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    days = complete_days(spark, base)
    labels, targets = days.where("day < '2025-10-27'"), days.where("day >= '2025-10-27'").select("site_id", "day", F.lit(1).alias("ahead"))
    five, daily = inputs.dated_forecasts(spark, base)

    def later_copies(forecasts, changes):
        # made-up snapshots taken at the very start of the forecast date, with changed values
        return forecasts.unionByName(forecasts.withColumn("run_ts", F.col("day").cast("timestamp_ntz")).withColumns(changes))
    padded = (later_copies(five, {"day_phrase": F.lit("Dreary")}), later_copies(daily, {"cloud_pct": F.lit(100)}))
    results = [outlook.expected_generation(labels, targets, *forecasts, inputs.sites(spark, base)) for forecasts in ((five, daily), padded)]
    assert targets.count() > 0
    assert len({str(sorted(normalise(r.columns, [tuple(row) for row in r.collect()], r.columns).items())) for r in results}) == 1


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_daily_model_beats_the_site_mean_on_held_out_days(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    labels = complete_days(spark, base)
    train, held = labels.where("day < '2025-10-27'"), labels.where("day >= '2025-10-27'")
    predicted = report_jobs.daily_energy_forecast_model(spark, base)
    assert predicted.count() == held.count() == predicted.join(held, ["site_id", "day"]).where("predicted_kwh >= 0").count()
    overall = train.agg(F.avg("energy_kwh")).first()[0]
    means = held.select("site_id").distinct().join(train.groupBy("site_id").agg(F.avg("energy_kwh").alias("mean")), "site_id", "left").na.fill({"mean": overall})
    assert relative_error(predicted, held, means).error <= 0.6


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_outlook_meets_the_coming_days(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    got = report_jobs.generation_outlook(spark, base)
    sites = inputs.sites(spark, base).count()
    assert got.count() == 5 * sites == got.where("0 <= low_kwh and low_kwh <= predicted_kwh and predicted_kwh <= high_kwh").count()
    known = complete_days(spark, base, before=F.lit("2025-10-29 00:00:00").cast("timestamp_ntz")).where("day < '2025-10-29'")
    found = relative_error(got, complete_days(spark, base), known.groupBy("site_id").agg(F.avg("energy_kwh").alias("mean")))
    assert found.n >= 40 and found.error <= 0.75 and 0.6 <= found.inside <= 0.95
