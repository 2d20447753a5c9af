"""Report jobs over the current-state tables, the fetch log and the forecast histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions import floor_hour, ntz
from feedlake.operators import energy, forecast_reports, forecasts, geo, models, outlook, quality, readings
from feedlake.plans import inputs
from feedlake.session import new_work_dir
from feedlake.sinks import tables
from feedlake.sources.landing import read_landing

STALE_AS_OF = "2025-11-04 00:00:00"
HEAVY_SHARE = 0.01
PROXIMITY_KM = 25.0
# The energy model trains on days before the cut and predicts the rest; a day is a
# label only when nearly all its quarter hours have a value.
MODEL_CUT_DAY = "2025-10-27"
MODEL_MIN_COMPLETENESS = 0.9
OUTLOOK_AS_OF = "2025-10-29 00:00:00"
OUTLOOK_DAYS = 5


def _daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return energy.daily_energy(inputs.energy_current(spark, base_dir))


def _yields(spark: SparkSession, base_dir: str) -> DataFrame:
    return energy.specific_yield(_daily(spark, base_dir), inputs.sites(spark, base_dir))


def _per_poll(spark: SparkSession, base_dir: str) -> DataFrame:
    return readings.unambiguous_polls(readings.typed_readings(inputs.raw_energy(spark, base_dir), distinct=False))


def _combined(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecasts.combined_weather(inputs.five_day_history(spark, base_dir), inputs.daily_history(spark, base_dir))


def fetch_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests, failures and last success per site and feed."""
    return quality.fetch_health(inputs.fetch_log(spark, base_dir))


def stale_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Site feeds without a success in the 24 hours before the as-of time."""
    return quality.stale_feeds(inputs.fetch_log(spark, base_dir), inputs.sites(spark, base_dir), ntz(STALE_AS_OF))


def duplicate_landings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reading requests landed more than once."""
    return quality.duplicate_landings(inputs.raw_energy(spark, base_dir), inputs.raw_power(spark, base_dir))


def request_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Successful reading requests beside the rows they landed."""
    return quality.request_reconciliation(inputs.fetch_log(spark, base_dir), inputs.raw_energy(spark, base_dir),
                                          inputs.raw_power(spark, base_dir))


def orphan_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed rows whose site or request is unknown or not a success."""
    return quality.orphan_references(inputs.sites(spark, base_dir), inputs.fetch_log(spark, base_dir),
                                     inputs.raw_energy(spark, base_dir), inputs.raw_power(spark, base_dir),
                                     read_landing(spark, base_dir, "forecast_payloads"))


def site_registry_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sites with attributes the loads and reports cannot use."""
    return quality.site_registry_check(inputs.sites(spark, base_dir))


def daily_energy_per_site(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily energy per site and local date, with value coverage."""
    return _daily(spark, base_dir)


def specific_yield_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily energy per installed kilowatt."""
    return _yields(spark, base_dir)


def reading_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of missing quarter hours inside each producing day."""
    return energy.reading_gaps(inputs.energy_current(spark, base_dir))


def gap_fill_interpolation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Straight-line fill of the missing quarter hours inside each producing day."""
    return energy.gap_fill(inputs.energy_current(spark, base_dir))


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarter hours first sent empty and filled by a later poll."""
    return energy.late_arrivals(_per_poll(spark, base_dir))


def revision_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per site and day, the quarter hours whose value changed between polls."""
    return energy.revision_stats(_per_poll(spark, base_dir))


def hourly_energy_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly energy per site in local time."""
    return energy.hourly_energy(inputs.energy_current(spark, base_dir))


def rolling_7day_energy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven-day trailing energy per site and reported day."""
    return energy.rolling_energy(_daily(spark, base_dir))


def clear_sky_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each day's energy relative to the best day of the surrounding fortnight."""
    return energy.clear_sky_ratio(_daily(spark, base_dir))


def daily_peak_power(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest quarter-hour power per site and day."""
    return energy.daily_peak_power(inputs.power_current(spark, base_dir))


def night_consumption(spark: SparkSession, base_dir: str) -> DataFrame:
    """Energy drawn at night per site and day."""
    return energy.night_consumption(inputs.power_current(spark, base_dir))


def power_energy_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Agreement of quarter-hour energy with mean power, per site."""
    return energy.power_energy_consistency(inputs.energy_current(spark, base_dir), inputs.power_current(spark, base_dir))


def production_span_vs_daylight(spark: SparkSession, base_dir: str) -> DataFrame:
    """Producing hours per day beside the forecast hours of daylight."""
    return energy.production_span_vs_daylight(inputs.energy_current(spark, base_dir),
                                              forecasts.sun_envelope(inputs.daily_history(spark, base_dir)))


def fleet_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fleet-wide production per local date."""
    return energy.fleet_daily_summary(_daily(spark, base_dir), _yields(spark, base_dir))


def top_sites_by_yield(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten sites with the highest total specific yield."""
    return energy.top_sites_by_yield(_yields(spark, base_dir), inputs.sites(spark, base_dir))


def approx_yield_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of daily specific yield per day."""
    return energy.approx_yield_quantiles(_yields(spark, base_dir))


def approx_reporting_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct sites sending an energy value per hour of poll time."""
    rows = inputs.raw_energy(spark, base_dir).where(F.col("value").isNotNull())
    return (rows.groupBy(floor_hour("run_ts").alias("run_hour"))
            .agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("site_id", 0.01).alias("approx_sites")))


def approx_heavy_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sites holding at least one percent of all landed energy rows.

    Per-site counts combine on the map side, so the shuffle carries one row per site
    and task; the total is a scalar subquery, not a driver round trip.
    """
    rows = inputs.raw_energy(spark, base_dir).select("site_id")
    total = rows.agg(F.count(F.lit(1))).scalar()
    counts = rows.groupBy("site_id").agg(F.count(F.lit(1)).alias("approx_rows"))
    return counts.where(F.col("approx_rows") >= F.lit(HEAVY_SHARE) * total)


def forecast_revision_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movement of the maximum-temperature forecast across snapshots, per site and date."""
    return forecast_reports.forecast_revision_spread(inputs.five_day_history(spark, base_dir))


def provider_temperature_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two providers' latest maximum temperatures per site and date."""
    five = forecasts.latest_per_key(inputs.five_day_history(spark, base_dir), ["site_id", "the_date"], "time_recorded")
    daily = forecasts.latest_per_key(inputs.daily_history(spark, base_dir), ["site_id", "forecast_date"],
                                     "time_recorded")
    return forecast_reports.provider_temperature_agreement(five, daily)


def forecast_convergence_by_lead(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance of forecasts made days ahead from the final one, by lead."""
    return forecast_reports.forecast_convergence_by_lead(inputs.five_day_flat(spark, base_dir, with_position=True))


def condition_frequency_top3(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three most frequent latest-forecast phrases per site."""
    return forecast_reports.condition_frequency_top(_combined(spark, base_dir), 3)


def energy_vs_weather_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily energy beside the date's latest forecast and daylight."""
    return forecast_reports.energy_vs_weather(_daily(spark, base_dir), _combined(spark, base_dir),
                                              inputs.sites(spark, base_dir))


def site_proximity_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of sites chained by neighbours within 25 km."""
    return geo.proximity_groups(inputs.sites(spark, base_dir), PROXIMITY_KM)


def daily_energy_forecast_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict each site's daily energy from forecasts known before the day, for the last days of the span."""
    daily = tables.stored(_daily(spark, base_dir), "daily_energy")  # labels, targets and sites are read off it
    labels = daily.where(F.col("completeness") >= MODEL_MIN_COMPLETENESS).select("site_id", "day", "energy_kwh")
    cut = F.lit(MODEL_CUT_DAY).cast("date")
    targets = labels.where(F.col("day") >= cut).select("site_id", "day", F.lit(1).alias("ahead"))
    expected = outlook.expected_generation(labels.where(F.col("day") < cut), targets, *inputs.dated_forecasts(spark, base_dir),
                                           inputs.sites(spark, base_dir))
    return expected.select("site_id", "day", "predicted_kwh")


def generation_outlook(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected energy of every site on the five days from the as-of time on, from what had landed by then."""
    as_of = ntz(OUTLOOK_AS_OF)
    polls = inputs.raw_energy(spark, base_dir).where(F.col("run_ts") < as_of)
    daily = tables.stored(energy.daily_energy(readings.current_state(readings.typed_readings(polls, distinct=False))), "daily_energy")
    labels = daily.where((F.col("completeness") >= MODEL_MIN_COMPLETENESS) & (F.col("day") < F.to_date(as_of)))
    sites, days_ahead = inputs.sites(spark, base_dir), F.explode(F.sequence(F.lit(1), F.lit(OUTLOOK_DAYS)))
    targets = sites.select("site_id", days_ahead.alias("ahead")).withColumn("day", F.date_add(F.to_date(as_of), F.col("ahead") - 1))
    known = [rows.where(F.col("run_ts") < as_of) for rows in inputs.dated_forecasts(spark, base_dir)]
    return outlook.expected_generation(labels.select("site_id", "day", "energy_kwh"), targets, *known, sites)


def site_profile_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clusters of sites with similar normalised hour-of-day production profiles."""
    path = f"{new_work_dir(spark, 'site_profiles')}/profiles"
    profiles = models.hourly_profiles(inputs.energy_current(spark, base_dir))
    tables.stage_overwrite(profiles, path)  # the clustering reads them many times
    return models.profile_clusters(spark.read.schema(profiles.schema).parquet(path))


def reading_anomaly_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarter-hour energy readings implausible for the site's capacity, the time of day or their neighbours."""
    return models.anomaly_flags(inputs.energy_current(spark, base_dir), inputs.sites(spark, base_dir))
