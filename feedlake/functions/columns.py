"""Scalar Column expressions.

Every function returns a ``Column`` built from ``pyspark.sql.functions`` so that it
compiles into whole-stage code; none is a Python UDF. Times are kept zone-less
(``TIMESTAMP_NTZ``) throughout, so no result depends on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# The text form of a reading time as the provider sends it.
LOCAL_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
_EPOCH = "1970-01-01 00:00:00"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(value: str | _dt.datetime | _dt.date) -> Column:
    """A ``TIMESTAMP_NTZ`` literal with exactly the given wall-clock value.

    ``lit(datetime)`` would give a zoned timestamp, so the literal is cast from text.
    """
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, _dt.date):
        value = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(value).cast("timestamp_ntz")


def shift_days(date: ColumnOrName, days: int | Column) -> Column:
    """Date plus (or minus, for negative ``days``) whole days."""
    return F.date_add(_col(date), days if isinstance(days, Column) else F.lit(int(days)))


def format_window_bound(date: ColumnOrName, suffix: str | None = None) -> Column:
    """``yyyy-MM-dd``, optionally followed by a fixed time of day such as ``' 00:00:00'``."""
    text = F.date_format(_col(date), "yyyy-MM-dd")
    return F.concat(text, F.lit(suffix)) if suffix else text


def build_request_url(template: str, *cols: ColumnOrName) -> Column:
    """Fill a ``printf``-style URL template with URL-encoded column values.

    Credentials are never part of the template: the transport adds them when it sends.
    """
    return F.format_string(template, *[F.url_encode(_col(c).cast("string")) for c in cols])


def epoch_to_local(epoch_seconds: ColumnOrName, offset_seconds: ColumnOrName) -> Column:
    """Epoch seconds shifted by a UTC offset, as a zone-less wall-clock time.

    One offset is applied as given; no zone rules are consulted.
    """
    total = _col(epoch_seconds).cast("long") + _col(offset_seconds).cast("long")
    return F.timestamp_add("SECOND", total, ntz(_EPOCH))


def kelvin_to_fahrenheit(kelvin: ColumnOrName) -> Column:
    """``1.8 * (K - 273.15) + 32`` in double arithmetic, in that order, unrounded."""
    return F.lit(1.8) * (_col(kelvin) - F.lit(273.15)) + F.lit(32.0)


def last_array_element(array: ColumnOrName) -> Column:
    """The last element of an array, NULL for an empty or NULL array."""
    return F.try_element_at(_col(array), F.lit(-1))


def default_missing(value: ColumnOrName, default: float = 0.0) -> Column:
    """A missing (or explicit JSON null) number becomes ``default``."""
    return F.coalesce(_col(value), F.lit(float(default)))


def paired_default(first: ColumnOrName, second: ColumnOrName) -> tuple[Column, Column]:
    """If either of two optional strings is missing, both become ``''``."""
    both = _col(first).isNotNull() & _col(second).isNotNull()
    return (F.when(both, _col(first)).otherwise(F.lit("")),
            F.when(both, _col(second)).otherwise(F.lit("")))


def date_prefix(text: ColumnOrName) -> Column:
    """The date as written in the first ten characters, ignoring any time and offset."""
    return F.substring(_col(text), 1, 10).try_cast("date")


def valid_local_time(text: ColumnOrName) -> Column:
    """True when the text is exactly ``yyyy-MM-dd HH:mm:ss`` and names a real date and time."""
    c = _col(text)
    return F.coalesce(c.rlike(LOCAL_TIME_PATTERN) & c.try_cast("timestamp_ntz").isNotNull(), F.lit(False))


def parse_local_timestamp(text: ColumnOrName) -> Column:
    """Text to a zone-less timestamp with the same wall-clock value; NULL when it is not valid."""
    c = _col(text)
    return F.when(valid_local_time(c), c.try_cast("timestamp_ntz"))


def truncate_varchar(text: ColumnOrName, length: int) -> Column:
    """Keep the first ``length`` characters (not bytes); NULL stays NULL."""
    return F.substring(_col(text), 1, int(length))


def round_to_int(value: ColumnOrName) -> Column:
    """Round to a whole number, halves away from zero (2.5 gives 3, -2.5 gives -3)."""
    return F.round(_col(value)).cast("long")


def shift_hours(ts: ColumnOrName, hours: int | Column) -> Column:
    """Timestamp plus a signed number of hours; the type (NTZ or not) is kept."""
    return F.timestamp_add("HOUR", hours if isinstance(hours, Column) else F.lit(int(hours)), _col(ts))


def daylight_hours(sunrise: ColumnOrName, sunset: ColumnOrName) -> Column:
    """Seconds from sunrise to sunset divided by 3600.0, as a double."""
    return F.timestamp_diff("SECOND", _col(sunrise), _col(sunset)) / F.lit(3600.0)


def floor_hour(ts: ColumnOrName) -> Column:
    """A zone-less timestamp truncated to the hour (``date_trunc`` would return a zoned one)."""
    c = _col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def micros(ts: ColumnOrName) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zone-less timestamp, for range frames."""
    return F.timestamp_diff("MICROSECOND", ntz(_EPOCH), _col(ts))
