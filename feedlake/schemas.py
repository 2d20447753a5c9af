"""Declared schemas of the landing tables, the forecast payloads and the stored targets.

Nothing is inferred: every read passes one of these, and every write binds by name.
"""

from __future__ import annotations

from pyspark.sql import types as T

# ---------------------------------------------------------------- landing tables
SITES = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("site_name", T.StringType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("capacity_kw", T.DoubleType()),
    T.StructField("commissioned_on", T.DateType()),
])

ENERGY_READINGS = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("run_ts", T.TimestampNTZType()),
    T.StructField("reading_time", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

POWER_READINGS = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("run_ts", T.TimestampNTZType()),
    T.StructField("reading_time", T.StringType()),
    T.StructField("watts", T.DoubleType()),
])

FORECAST_PAYLOADS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("provider", T.StringType()),
    T.StructField("run_ts", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

FETCH_LOG = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("run_ts", T.TimestampNTZType()),
    T.StructField("window_start", T.StringType()),
    T.StructField("window_end", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("duration_ms", T.IntegerType()),
])

LANDING = {
    "sites": SITES,
    "energy_readings": ENERGY_READINGS,
    "power_readings": POWER_READINGS,
    "forecast_payloads": FORECAST_PAYLOADS,
    "fetch_log": FETCH_LOG,
}

# ---------------------------------------------------------------- payloads
# Only the fields the loads read; the rest of each body is skipped by the parser.
FIVE_DAY_BODY = T.StructType([
    T.StructField("DailyForecasts", T.ArrayType(T.StructType([
        T.StructField("Date", T.StringType()),
        T.StructField("Temperature", T.StructType([
            T.StructField("Minimum", T.StructType([T.StructField("Value", T.DoubleType())])),
            T.StructField("Maximum", T.StructType([T.StructField("Value", T.DoubleType())])),
        ])),
        T.StructField("Day", T.StructType([
            T.StructField("IconPhrase", T.StringType()),
            T.StructField("HasPrecipitation", T.BooleanType()),
            T.StructField("PrecipitationType", T.StringType()),
            T.StructField("PrecipitationIntensity", T.StringType()),
        ])),
    ]))),
])

DAILY_BODY = T.StructType([
    T.StructField("timezone", T.StringType()),
    T.StructField("timezone_offset", T.IntegerType()),
    T.StructField("daily", T.ArrayType(T.StructType([
        T.StructField("dt", T.LongType()),
        T.StructField("sunrise", T.LongType()),
        T.StructField("sunset", T.LongType()),
        T.StructField("temp", T.StructType([
            T.StructField("min", T.DoubleType()),
            T.StructField("max", T.DoubleType()),
        ])),
        T.StructField("weather", T.ArrayType(T.StructType([
            T.StructField("main", T.StringType()),
            T.StructField("description", T.StringType()),
        ]))),
        T.StructField("clouds", T.StringType()),  # text, so that 40, 40.0 and "40" all load
        T.StructField("rain", T.StringType()),
        T.StructField("snow", T.StringType()),
    ]))),
])

# ---------------------------------------------------------------- stored tables
RAW_FIVE_DAY = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("run_ts", T.TimestampNTZType()),
    T.StructField("the_date", T.StringType()),
    T.StructField("min_temp", T.DoubleType()),
    T.StructField("max_temp", T.DoubleType()),
    T.StructField("day_phrase", T.StringType()),
    T.StructField("day_precip", T.BooleanType()),
    T.StructField("day_precip_type", T.StringType()),
    T.StructField("day_precip_intensity", T.StringType()),
])

FIVE_DAY_COLUMNS = ["site_id", "time_recorded", "the_date", "min_temp", "max_temp", "day_phrase",
                    "day_precip", "day_precip_type", "day_precip_intensity"]

DAILY_COLUMNS = ["site_id", "time_recorded", "timezone", "timezone_offset", "forecast_date", "sunrise",
                 "sunset", "weather_main", "weather_description", "min_temp", "max_temp", "cloud_pct",
                 "rain", "snow"]

COMBINED_COLUMNS = ["site_id", "time_recorded", "the_date", "min_temp", "max_temp", "day_phrase",
                    "day_precip", "day_precip_type", "day_precip_intensity", "sunrise", "sunset",
                    "daylight"]

ENERGY_CURRENT_COLUMNS = ["site_id", "reading_time", "value", "updated_at"]
POWER_CURRENT_COLUMNS = ["site_id", "time_recorded", "watts", "updated_at"]
PRODUCTION_LOG_COLUMNS = ["site_id", "production_time", "production", "time_inserted"]
