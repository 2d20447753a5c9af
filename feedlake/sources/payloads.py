"""Forecast responses: parse each body once and decide whether a load may use it.

A payload is unusable for the first of these reasons:

* ``http_error`` - the status is not 200;
* ``not_json`` - the body is not one complete JSON object (error pages, cut-off bodies);
* ``missing_field`` - a required field is absent or JSON null;
* ``duplicate_date`` - a five-day payload lists the same date twice.

The rejects are kept as a table of their own so that no load ever fails on a bad
payload. Bodies are parsed with a narrow declared schema, so only the fields the
loads read are materialised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake import schemas

FIVE_DAY = "five_day"
DAILY = "daily"
REJECT_COLUMNS = ["request_id", "site_id", "provider", "run_ts", "http_status", "reason"]
_CORRUPT = "_corrupt_record"


def _parse(body: Column, schema: T.StructType) -> Column:
    """The body as a one-element list inside an object, so that text after the first value is an error too."""
    wrapped = T.StructType([T.StructField("bodies", T.ArrayType(schema)), T.StructField(_CORRUPT, T.StringType())])
    return F.from_json(F.concat(F.lit('{"bodies":['), body, F.lit("]}")), wrapped,
                       {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT})


def _is_object(parsed: Column, body: Column) -> Column:
    """Exactly one complete JSON object, with white space around it or not.

    A body could close the list that is put around it for parsing. Such a body is no value of a
    plain field, so it is tried as one too.
    """
    as_field = F.json_object_keys(F.concat(F.lit('{"body":'), body, F.lit("}")))
    return F.coalesce(parsed[_CORRUPT].isNull() & (F.size(parsed["bodies"]) == 1) & F.get(parsed["bodies"], F.lit(0)).isNotNull()
                      & body.rlike(r"^\s*\{") & as_field.isNotNull(), F.lit(False))


def _five_day_missing(p: Column) -> Column:
    days = p["DailyForecasts"]
    return days.isNull() | F.exists(days, lambda d: (
        d.isNull() | d["Date"].isNull()
        | d["Temperature"]["Minimum"]["Value"].isNull()
        | d["Temperature"]["Maximum"]["Value"].isNull()
        | d["Day"]["IconPhrase"].isNull()
        | d["Day"]["HasPrecipitation"].isNull()))


def _daily_missing(p: Column) -> Column:
    days = p["daily"]
    return (p["timezone"].isNull() | p["timezone_offset"].isNull() | days.isNull()
            | F.exists(days, lambda d: (
                d.isNull() | d["dt"].isNull() | d["sunrise"].isNull() | d["sunset"].isNull()
                | d["temp"]["min"].isNull() | d["temp"]["max"].isNull()
                | d["clouds"].try_cast("double").isNull() | d["weather"].isNull())))


def _duplicate_date(p: Column) -> Column:
    dates = F.transform(p["DailyForecasts"], lambda d: F.substring(d["Date"], 1, 10))
    return F.size(F.array_distinct(dates)) < F.size(dates)


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Every forecast response with its parsed body and its reject ``reason`` (NULL when usable).

    Output columns: request_id, site_id, provider, run_ts, http_status, five_day, daily, reason.
    ``five_day`` is set only for five-day responses and ``daily`` only for daily ones.
    """
    body = F.col("body")
    is_five = F.col("provider") == F.lit(FIVE_DAY)
    is_daily = F.col("provider") == F.lit(DAILY)
    # The parse is wrapped in a one-element explode: the generator is an optimizer
    # barrier, so each body is parsed once instead of once per check that reads it.
    both = F.struct(
        F.when(is_five & (F.col("http_status") == 200), _parse(body, schemas.FIVE_DAY_BODY)).alias("five_day"),
        F.when(is_daily & (F.col("http_status") == 200), _parse(body, schemas.DAILY_BODY)).alias("daily"))
    parsed = (payloads.select("request_id", "site_id", "provider", "run_ts", "http_status", "body",
                              F.explode(F.array(both)).alias("_p"))
              .select("request_id", "site_id", "provider", "run_ts", "http_status", "body",
                      "_p.five_day", "_p.daily"))
    five_parsed, daily_parsed = F.col("five_day"), F.col("daily")
    five, daily = F.get(five_parsed["bodies"], F.lit(0)), F.get(daily_parsed["bodies"], F.lit(0))
    reason = (
        F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), F.lit("http_error"))
        .when(is_five & ~_is_object(five_parsed, body), F.lit("not_json"))
        .when(is_daily & ~_is_object(daily_parsed, body), F.lit("not_json"))
        .when(is_five & _five_day_missing(five), F.lit("missing_field"))
        .when(is_daily & _daily_missing(daily), F.lit("missing_field"))
        .when(is_five & _duplicate_date(five), F.lit("duplicate_date"))
        .when(~(is_five | is_daily), F.lit("unknown_provider"))
    )
    return parsed.select("request_id", "site_id", "provider", "run_ts", "http_status",
                         five.alias("five_day"),
                         daily.alias("daily"),
                         reason.alias("reason"))


def payload_rejects(parsed: DataFrame) -> DataFrame:
    """One row per unusable payload with the first failing reason."""
    return parsed.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def usable(parsed: DataFrame, provider: str) -> DataFrame:
    """The usable payloads of one provider."""
    return parsed.where(F.col("reason").isNull() & (F.col("provider") == F.lit(provider)))
