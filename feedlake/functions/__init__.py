"""Column expressions used across the loads; all are built-in Spark functions."""

from feedlake.functions import columns
from feedlake.functions.columns import (
    build_request_url,
    daylight_hours,
    date_prefix,
    default_missing,
    epoch_to_local,
    floor_hour,
    format_window_bound,
    kelvin_to_fahrenheit,
    last_array_element,
    micros,
    ntz,
    paired_default,
    parse_local_timestamp,
    round_to_int,
    shift_days,
    shift_hours,
    truncate_varchar,
    valid_local_time,
)

__all__ = [
    "columns", "build_request_url", "daylight_hours", "date_prefix", "default_missing", "epoch_to_local", "floor_hour", "format_window_bound", "kelvin_to_fahrenheit", "last_array_element",
    "micros", "ntz", "paired_default", "parse_local_timestamp",
    "round_to_int", "shift_days", "shift_hours", "truncate_varchar", "valid_local_time",
]
