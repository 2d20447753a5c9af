"""Reference SQL (DuckDB dialect) for the jobs, used as independent checks in the tests.

Each constant is one complete statement over the landing tables registered as
views under their names (``sites``, ``energy_readings``, ``power_readings``,
``forecast_payloads``, ``fetch_log``). The statements are written differently from
the Spark jobs on purpose: JSON is read with path functions, "newest" uses
``row_number``/``max`` and self-joins, the hourly combined load is evaluated hour by
hour, and the production log is built by a recursive walk over the polls.
"""

# ---------------------------------------------------------------- shared fragments
_VALID_TIME = (r"regexp_full_match(reading_time, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') "
               "AND TRY_CAST(reading_time AS TIMESTAMP) IS NOT NULL")

_CHECKED = """
checked AS (
  SELECT *,
    CASE
      WHEN http_status IS NULL OR http_status <> 200 THEN 'http_error'
      WHEN NOT json_valid(body) OR json_type(body::JSON) <> 'OBJECT' THEN 'not_json'
      WHEN provider = 'five_day' AND (
           json_type(body::JSON, '$.DailyForecasts') IS DISTINCT FROM 'ARRAY'
           OR coalesce(list_bool_or([
                (d->>'Date') IS NULL
                OR (d->'Temperature'->'Minimum'->>'Value') IS NULL
                OR (d->'Temperature'->'Maximum'->>'Value') IS NULL
                OR (d->'Day'->>'IconPhrase') IS NULL
                OR (d->'Day'->>'HasPrecipitation') IS NULL
                FOR d IN json_extract(body::JSON, '$.DailyForecasts[*]')]), false)) THEN 'missing_field'
      WHEN provider = 'daily' AND (
           (body::JSON->>'timezone') IS NULL OR (body::JSON->>'timezone_offset') IS NULL
           OR json_type(body::JSON, '$.daily') IS DISTINCT FROM 'ARRAY'
           OR coalesce(list_bool_or([
                (d->>'dt') IS NULL OR (d->>'sunrise') IS NULL OR (d->>'sunset') IS NULL
                OR (d->'temp'->>'min') IS NULL OR (d->'temp'->>'max') IS NULL
                OR (d->>'clouds') IS NULL OR (d->>'weather') IS NULL
                FOR d IN json_extract(body::JSON, '$.daily[*]')]), false)) THEN 'missing_field'
      WHEN provider = 'five_day' AND
           len(list_distinct([left(d->>'Date', 10) FOR d IN json_extract(body::JSON, '$.DailyForecasts[*]')]))
           < len(json_extract(body::JSON, '$.DailyForecasts[*]')) THEN 'duplicate_date'
    END AS reason
  FROM forecast_payloads)"""

_FLAT5 = _CHECKED + """,
five_days AS (
  SELECT site_id, request_id, run_ts,
         unnest(json_extract(body::JSON, '$.DailyForecasts[*]')) AS d,
         generate_subscripts(json_extract(body::JSON, '$.DailyForecasts[*]'), 1) - 1 AS lead
  FROM checked WHERE reason IS NULL AND provider = 'five_day'),
flat5 AS (
  SELECT site_id, request_id, run_ts, lead,
    d->>'Date' AS the_date,
    CAST(d->'Temperature'->'Minimum'->>'Value' AS DOUBLE) AS min_temp,
    CAST(d->'Temperature'->'Maximum'->>'Value' AS DOUBLE) AS max_temp,
    d->'Day'->>'IconPhrase' AS day_phrase,
    CAST(d->'Day'->>'HasPrecipitation' AS BOOLEAN) AS day_precip,
    CASE WHEN (d->'Day'->>'PrecipitationType') IS NOT NULL AND (d->'Day'->>'PrecipitationIntensity') IS NOT NULL
         THEN d->'Day'->>'PrecipitationType' ELSE '' END AS day_precip_type,
    CASE WHEN (d->'Day'->>'PrecipitationType') IS NOT NULL AND (d->'Day'->>'PrecipitationIntensity') IS NOT NULL
         THEN d->'Day'->>'PrecipitationIntensity' ELSE '' END AS day_precip_intensity
  FROM five_days),
hist5 AS (
  SELECT site_id, run_ts AS time_recorded, CAST(left(the_date, 10) AS DATE) AS the_date, min_temp, max_temp,
         day_phrase, day_precip, day_precip_type, day_precip_intensity
  FROM flat5)"""

_FLATD = _CHECKED + """,
daily_days AS (
  SELECT site_id, request_id, run_ts, body::JSON->>'timezone' AS timezone,
         CAST(body::JSON->>'timezone_offset' AS INTEGER) AS timezone_offset,
         unnest(json_extract(body::JSON, '$.daily[*]')) AS d,
         generate_subscripts(json_extract(body::JSON, '$.daily[*]'), 1) AS pos
  FROM checked WHERE reason IS NULL AND provider = 'daily'),
daily_w AS (
  SELECT *,
    CASE WHEN json_array_length(d->'weather') > 0 THEN json_extract(d, '$.weather[' || (json_array_length(d->'weather') - 1) || ']') END AS w
  FROM daily_days),
daily_carried AS (
  SELECT *, last_value(w IGNORE NULLS) OVER (PARTITION BY request_id ORDER BY pos
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wc
  FROM daily_w),
flatd AS (
  SELECT site_id, request_id, run_ts, timezone, timezone_offset, pos - 1 AS lead,
    strftime(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(d->>'dt' AS BIGINT) + timezone_offset), '%Y-%m-%d %H:%M:%S') AS forecast_date,
    strftime(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(d->>'sunrise' AS BIGINT) + timezone_offset), '%Y-%m-%d %H:%M:%S') AS sunrise,
    strftime(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(d->>'sunset' AS BIGINT) + timezone_offset), '%Y-%m-%d %H:%M:%S') AS sunset,
    wc->>'main' AS weather_main, wc->>'description' AS weather_description,
    1.8::DOUBLE * (CAST(d->'temp'->>'min' AS DOUBLE) - 273.15::DOUBLE) + 32::DOUBLE AS min_temp,
    1.8::DOUBLE * (CAST(d->'temp'->>'max' AS DOUBLE) - 273.15::DOUBLE) + 32::DOUBLE AS max_temp,
    CAST(d->>'clouds' AS INTEGER) AS cloud_pct,
    coalesce(CAST(d->>'rain' AS DOUBLE), 0.0::DOUBLE) AS rain,
    coalesce(CAST(d->>'snow' AS DOUBLE), 0.0::DOUBLE) AS snow
  FROM daily_carried),
histd AS (
  SELECT site_id, run_ts AS time_recorded, timezone, timezone_offset, CAST(left(forecast_date, 10) AS DATE) AS forecast_date,
         CAST(sunrise AS TIMESTAMP) AS sunrise, CAST(sunset AS TIMESTAMP) AS sunset, weather_main, weather_description,
         min_temp, max_temp, cloud_pct, rain, snow
  FROM flatd)"""

_FORECASTS = _FLAT5 + """,
""" + _FLATD.replace(_CHECKED + ",", "", 1)

_COMBINED = """,
newest5 AS (SELECT site_id, the_date, max(time_recorded) AS t FROM hist5 GROUP BY ALL),
latest5 AS (SELECT h.* FROM hist5 h JOIN newest5 n ON h.site_id = n.site_id AND h.the_date = n.the_date AND h.time_recorded = n.t),
sun AS (SELECT site_id, forecast_date AS the_date, min(sunrise) AS sunrise, max(sunset) AS sunset FROM histd GROUP BY ALL),
combined AS (
  SELECT l.site_id, l.time_recorded, l.the_date, CAST(round(l.min_temp) AS BIGINT) AS min_temp,
         CAST(round(l.max_temp) AS BIGINT) AS max_temp, l.day_phrase, l.day_precip, l.day_precip_type,
         l.day_precip_intensity, s.sunrise, s.sunset, date_diff('second', s.sunrise, s.sunset) / 3600.0::DOUBLE AS daylight
  FROM latest5 l JOIN sun s ON l.site_id = s.site_id AND l.the_date = s.the_date)"""

_ENERGY_VALID = """
valid AS (
  SELECT site_id, request_id, run_ts, CAST(reading_time AS TIMESTAMP) AS reading_time, value
  FROM energy_readings WHERE """ + _VALID_TIME + """)"""

_POWER_VALID = """
valid AS (
  SELECT site_id, request_id, run_ts, CAST(reading_time AS TIMESTAMP) AS reading_time, watts AS value
  FROM power_readings WHERE """ + _VALID_TIME + """)"""

_CURRENT = """,
poll_sets AS (
  SELECT site_id, reading_time, run_ts, request_id, count(DISTINCT coalesce(CAST(value AS VARCHAR), '<null>')) AS n_values,
         max(value) AS value
  FROM valid GROUP BY ALL),
current AS (
  SELECT site_id, reading_time, value, run_ts AS updated_at FROM poll_sets WHERE n_values = 1
  QUALIFY row_number() OVER (PARTITION BY site_id, reading_time ORDER BY run_ts DESC, request_id DESC) = 1)"""

_DAILY_ENERGY = _ENERGY_VALID + _CURRENT + """,
daily AS (
  SELECT site_id, CAST(reading_time AS DATE) AS day,
         CAST(sum(CAST(value AS DECIMAL(38,10))) AS DOUBLE) / 1000.0::DOUBLE AS energy_kwh,
         count(value) AS slots_with_value, count(*) - count(value) AS slots_null,
         count(value) / 96.0::DOUBLE AS completeness
  FROM current GROUP BY ALL),
yields AS (
  SELECT d.site_id, d.day, d.energy_kwh, s.capacity_kw, d.energy_kwh / s.capacity_kw AS specific_yield
  FROM daily d JOIN sites s ON d.site_id = s.site_id
  WHERE d.energy_kwh IS NOT NULL AND s.capacity_kw > 0)"""

# The production log, poll by poll: a recursive walk over each site's polls in order,
# carrying the greatest logged time.
_PRODUCTION_LOG = _ENERGY_VALID + """,
cand AS (SELECT DISTINCT site_id, request_id, run_ts, reading_time, value FROM valid WHERE value IS NOT NULL),
polls AS (
  SELECT site_id, request_id, run_ts,
         row_number() OVER (PARTITION BY site_id ORDER BY run_ts, request_id) AS k
  FROM (SELECT DISTINCT site_id, request_id, run_ts FROM cand)),
walk AS MATERIALIZED (
  WITH RECURSIVE w(site_id, k, mark_before, mark_after) AS (
    SELECT p.site_id, p.k, CAST(NULL AS TIMESTAMP),
           (SELECT max(c.reading_time) FROM cand c WHERE c.request_id = p.request_id AND c.site_id = p.site_id)
    FROM polls p WHERE p.k = 1
    UNION ALL
    SELECT p.site_id, p.k, w.mark_after,
           greatest(w.mark_after, coalesce((SELECT max(c.reading_time) FROM cand c
                                            WHERE c.request_id = p.request_id AND c.site_id = p.site_id
                                              AND c.reading_time >= w.mark_after - INTERVAL 4 HOUR), w.mark_after))
    FROM w JOIN polls p ON p.site_id = w.site_id AND p.k = w.k + 1)
  SELECT * FROM w),
log AS (
  SELECT c.site_id, c.reading_time AS production_time, c.value AS production, c.run_ts AS time_inserted
  FROM cand c JOIN polls p ON c.site_id = p.site_id AND c.request_id = p.request_id
  JOIN walk w ON w.site_id = p.site_id AND w.k = p.k
  WHERE w.mark_before IS NULL OR c.reading_time >= w.mark_before - INTERVAL 4 HOUR)"""

# ---------------------------------------------------------------- forecasts
FORECAST_PAYLOAD_VALIDATION = "WITH " + _CHECKED + """
SELECT request_id, site_id, provider, run_ts, http_status, reason FROM checked WHERE reason IS NOT NULL"""

FLATTEN_FIVE_DAY = "WITH " + _FLAT5 + """
SELECT site_id, request_id, run_ts, the_date, min_temp, max_temp, day_phrase, day_precip, day_precip_type,
       day_precip_intensity FROM flat5"""

FLATTEN_DAILY_FORECAST = "WITH " + _FLATD + """
SELECT site_id, request_id, run_ts, timezone, timezone_offset, forecast_date, sunrise, sunset, weather_main,
       weather_description, min_temp, max_temp, cloud_pct, rain, snow FROM flatd"""

FIVE_DAY_HISTORY = "WITH " + _FLAT5 + "\nSELECT * FROM hist5"

FIVE_DAY_SNAPSHOT_UPSERT = "WITH " + _FLAT5 + """
SELECT site_id, run_ts AS time_recorded, CAST(left(the_date, 10) AS DATE) AS the_date, min_temp, max_temp,
       day_phrase, day_precip, left(day_precip_type, 50) AS day_precip_type,
       left(day_precip_intensity, 50) AS day_precip_intensity
FROM flat5
QUALIFY row_number() OVER (PARTITION BY site_id, run_ts, CAST(left(the_date, 10) AS DATE)
                           ORDER BY run_ts DESC, request_id DESC) = 1"""

DAILY_FORECAST_HISTORY = "WITH " + _FLATD + "\nSELECT * FROM histd"

DAILY_FORECAST_BOUNDED = "WITH " + _FLATD + """
SELECT site_id, time_recorded, left(timezone, 100) AS timezone, timezone_offset, forecast_date, sunrise, sunset,
       left(weather_main, 100) AS weather_main, left(weather_description, 100) AS weather_description,
       min_temp, max_temp, cloud_pct, rain, snow FROM histd"""

LATEST_FIVE_DAY_PER_DATE = "WITH " + _FLAT5 + """
SELECT h.* FROM hist5 h
WHERE h.time_recorded = (SELECT max(x.time_recorded) FROM hist5 x WHERE x.site_id = h.site_id AND x.the_date = h.the_date)"""

LATEST_DAILY_FORECAST_PER_DATE = "WITH " + _FLATD + """
SELECT h.* FROM histd h
WHERE h.time_recorded = (SELECT max(x.time_recorded) FROM histd x
                         WHERE x.site_id = h.site_id AND x.forecast_date = h.forecast_date)"""

SUN_ENVELOPE = "WITH " + _FLATD + """
SELECT site_id, forecast_date, min(sunrise) AS sunrise, max(sunset) AS sunset, count(*) AS snapshots
FROM histd GROUP BY ALL"""

NEWEST_SNAPSHOT_TIME = "WITH " + _FLAT5 + """
SELECT site_id, the_date, max(time_recorded) AS max_time FROM hist5 GROUP BY ALL"""

COMBINED_WEATHER = "WITH " + _FORECASTS + _COMBINED + "\nSELECT * FROM combined"

# Hour by hour: the combined table over payloads polled before each hour; a stamp is
# appended at the first hour its rows appear, with that hour's rows.
COMBINED_WEATHER_INCREMENT = "WITH " + _FORECASTS + """,
hours AS (SELECT unnest(generate_series(TIMESTAMP '2025-10-06 01:00:00', TIMESTAMP '2025-11-04 01:00:00', INTERVAL 1 HOUR)) AS h),
latest_at AS (
  SELECT hr.h, x.* FROM hours hr JOIN hist5 x ON x.time_recorded < hr.h
  QUALIFY rank() OVER (PARTITION BY hr.h, x.site_id, x.the_date ORDER BY x.time_recorded DESC) = 1),
sun_at AS (
  SELECT hr.h, d.site_id, d.forecast_date AS the_date, min(d.sunrise) AS sunrise, max(d.sunset) AS sunset
  FROM hours hr JOIN histd d ON d.time_recorded < hr.h GROUP BY ALL),
combined_at AS (
  SELECT l.h, l.site_id, l.time_recorded, l.the_date, CAST(round(l.min_temp) AS BIGINT) AS min_temp,
         CAST(round(l.max_temp) AS BIGINT) AS max_temp, l.day_phrase, l.day_precip, l.day_precip_type,
         l.day_precip_intensity, s.sunrise, s.sunset, date_diff('second', s.sunrise, s.sunset) / 3600.0::DOUBLE AS daylight
  FROM latest_at l JOIN sun_at s ON l.h = s.h AND l.site_id = s.site_id AND l.the_date = s.the_date),
first_hour AS (SELECT site_id, time_recorded, min(h) AS h FROM combined_at GROUP BY ALL)
SELECT c.site_id, c.time_recorded, c.the_date, c.min_temp, c.max_temp, c.day_phrase, c.day_precip, c.day_precip_type,
       c.day_precip_intensity, c.sunrise, c.sunset, c.daylight, c.h AS appended_at
FROM combined_at c JOIN first_hour f ON c.site_id = f.site_id AND c.time_recorded = f.time_recorded AND c.h = f.h"""

UNSEEN_SNAPSHOTS_NULL_AWARE = "WITH " + _FLAT5 + """,
stored AS (
  SELECT site_id, time_recorded FROM hist5 WHERE time_recorded < TIMESTAMP '2025-10-20 00:00:00'
  UNION ALL
  SELECT DISTINCT site_id, CAST(NULL AS TIMESTAMP) FROM hist5 WHERE site_id % 7 = 0)
SELECT h.* FROM hist5 h
WHERE h.time_recorded NOT IN (SELECT s.time_recorded FROM stored s WHERE s.site_id = h.site_id)"""

# ---------------------------------------------------------------- readings
READINGS_CSV_SCAN = "WITH " + _ENERGY_VALID + "\nSELECT DISTINCT * FROM valid"

ENERGY_CURRENT_UPSERT = "WITH " + _ENERGY_VALID + _CURRENT + "\nSELECT * FROM current"

ENERGY_VALUE_HISTORY = "WITH " + _ENERGY_VALID + _CURRENT + """,
states AS (
  SELECT site_id, reading_time, run_ts, arg_max(struct_pack(v := value), request_id) AS state
  FROM poll_sets WHERE n_values = 1 GROUP BY ALL),
changes AS (
  SELECT s.* FROM states s ASOF LEFT JOIN states b
  ON s.site_id = b.site_id AND s.reading_time = b.reading_time AND s.run_ts > b.run_ts
  WHERE b.run_ts IS NULL OR s.state.v IS DISTINCT FROM b.state.v)
SELECT c.site_id, c.reading_time, c.state.v AS value, c.run_ts AS valid_from, min(n.run_ts) AS valid_to
FROM changes c LEFT JOIN changes n ON c.site_id = n.site_id AND c.reading_time = n.reading_time AND n.run_ts > c.run_ts
GROUP BY ALL"""

REFETCH_PLAN = "WITH " + _ENERGY_VALID + _CURRENT + """,
slots AS (
  SELECT s.site_id, t.slot FROM (SELECT DISTINCT site_id FROM sites) s,
    range(TIMESTAMP '2025-10-07', TIMESTAMP '2025-11-03', INTERVAL 15 MINUTE) t(slot)),
lacking AS (
  SELECT site_id, CAST(slot AS DATE) AS day, count(*) AS n FROM slots
  ANTI JOIN current ON slots.site_id = current.site_id AND slots.slot = current.reading_time GROUP BY ALL),
starts AS (
  SELECT l.*, (SELECT max(a.day) FROM lacking a WHERE a.site_id = l.site_id AND a.day <= l.day AND NOT EXISTS (
    SELECT 1 FROM lacking b WHERE b.site_id = a.site_id AND b.day = a.day - 1)) AS first_day
  FROM lacking l)
SELECT site_id, strftime(first_day, '%Y-%m-%d') AS window_start, strftime(max(day), '%Y-%m-%d') AS window_end,
       count(*) AS days, CAST(sum(n) AS BIGINT) AS missing_slots
FROM starts GROUP BY site_id, first_day"""

FLEET_OUTPUT_CURVE = "WITH " + _ENERGY_VALID + _CURRENT + """,
fleet AS (SELECT site_id, timezone AS tz, capacity_kw AS kw FROM sites WHERE capacity_kw > 0),
late AS (
  SELECT f.*, c.value, c.reading_time AS clock, timezone('UTC', timezone(f.tz, c.reading_time)) AS u
  FROM current c JOIN fleet f ON c.site_id = f.site_id WHERE c.value IS NOT NULL),
instants AS (
  SELECT *, CASE WHEN timezone(tz, timezone('UTC', u - INTERVAL 1 HOUR)) = clock THEN u - INTERVAL 1 HOUR ELSE u END AS utc_time
  FROM late WHERE timezone(tz, timezone('UTC', u)) = clock),
parts AS (SELECT utc_time, tz, sum(value) AS part, sum(kw) AS seen FROM instants GROUP BY ALL)
SELECT utc_time, sum(part) / 1000000.0::DOUBLE AS reported_mwh,
       sum(part * (SELECT sum(kw) FROM fleet f WHERE f.tz = p.tz) / seen) / 1000000.0::DOUBLE AS estimated_mwh,
       sum(seen) / (SELECT sum(kw) FROM fleet) AS coverage
FROM parts p GROUP BY utc_time"""

SITE_CLOCK_CHECK = "WITH " + _ENERGY_VALID + _CURRENT + """,
quarters AS (
  SELECT site_id, CAST(reading_time AS DATE) AS day, greatest(coalesce(value, 0), 0) AS v,
         date_diff('minute', date_trunc('day', reading_time), reading_time) + 7.5::DOUBLE AS m
  FROM current WHERE epoch(reading_time) % 900 = 0),
centres AS (
  SELECT site_id, day, sum(v * m) / sum(v) AS centre FROM quarters GROUP BY ALL HAVING count(*) = 96 AND sum(v) > 0),
differences AS (
  SELECT s.site_id, c.centre - 720 + 4 * s.longitude
         - date_diff('minute', timezone('UTC', timezone(s.timezone, c.day + INTERVAL 12 HOUR)), c.day + INTERVAL 12 HOUR) AS d
  FROM centres c JOIN sites s ON c.site_id = s.site_id),
shifts AS (
  SELECT site_id, count(*) AS days,
         median(CASE WHEN d > 720 THEN d - 1440 WHEN d < -720 THEN d + 1440 ELSE d END) AS shift_minutes
  FROM differences GROUP BY ALL)
SELECT *, shift_minutes >= 45 OR shift_minutes <= -45 AS suspect FROM shifts"""

POWER_CURRENT_UPSERT = "WITH " + _POWER_VALID + _CURRENT + """
SELECT site_id, reading_time AS time_recorded, value AS watts, updated_at FROM current"""

READINGS_VALIDATION = """WITH raw AS (
  SELECT 'energy' AS feed, site_id, request_id, run_ts, reading_time, value FROM energy_readings
  UNION ALL
  SELECT 'power', site_id, request_id, run_ts, reading_time, watts FROM power_readings),
counted AS (
  SELECT feed, site_id, request_id, reading_time, value, count(*) AS n,
         """ + _VALID_TIME + """ AS ok
  FROM raw GROUP BY feed, site_id, request_id, run_ts, reading_time, value),
amb AS (
  SELECT feed, site_id, request_id, reading_time FROM counted
  GROUP BY ALL HAVING count(DISTINCT coalesce(CAST(value AS VARCHAR), '<null>')) > 1)
SELECT c.feed, c.site_id, c.request_id, c.reading_time, c.value,
       CASE WHEN NOT c.ok THEN 'bad_time' WHEN a.request_id IS NOT NULL THEN 'ambiguous_time' ELSE 'duplicate' END AS reason,
       CASE WHEN c.ok AND a.request_id IS NULL THEN c.n ELSE 1 END AS copies
FROM counted c LEFT JOIN amb a ON c.feed = a.feed AND c.site_id = a.site_id AND c.request_id = a.request_id
  AND c.reading_time = a.reading_time
WHERE NOT c.ok OR a.request_id IS NOT NULL OR c.n > 1"""

PRODUCTION_LOG_APPEND = "WITH " + _PRODUCTION_LOG + "\nSELECT * FROM log"

PRODUCTION_LOG_CURRENT = "WITH " + _PRODUCTION_LOG + """
SELECT * FROM log l WHERE l.time_inserted = (
  SELECT max(x.time_inserted) FROM log x WHERE x.site_id = l.site_id AND x.production_time = l.production_time)"""

HIGH_WATER_MARK = "WITH " + _PRODUCTION_LOG + """,
marks AS (SELECT site_id, max(production_time) AS mark FROM log GROUP BY ALL)
SELECT coalesce(s.site_id, m.site_id) AS site_id, m.mark FROM sites s FULL OUTER JOIN marks m ON s.site_id = m.site_id"""

STAGE_LATEST_BATCH = """WITH raw AS (
  SELECT 'energy' AS feed, site_id, request_id, run_ts, reading_time, value FROM energy_readings
  UNION ALL
  SELECT 'power', site_id, request_id, run_ts, reading_time, watts FROM power_readings),
newest AS (
  SELECT DISTINCT feed, site_id, first_value(request_id) OVER (PARTITION BY feed, site_id ORDER BY run_ts DESC, request_id DESC) AS request_id
  FROM raw)
SELECT DISTINCT r.site_id, r.feed, r.request_id, r.reading_time AS date, r.value
FROM raw r JOIN newest n ON r.feed = n.feed AND r.site_id = n.site_id AND r.request_id = n.request_id"""

REQUEST_WINDOWS = """
SELECT site_id, 'energy' AS feed, strftime(DATE '2025-11-04' - INTERVAL 30 DAY, '%Y-%m-%d') AS window_start,
       '2025-11-04' AS window_end FROM sites
UNION ALL
SELECT site_id, 'power', strftime(DATE '2025-11-04' - INTERVAL 26 DAY, '%Y-%m-%d') || ' 00:00:00',
       strftime(DATE '2025-11-04' + INTERVAL 1 DAY, '%Y-%m-%d') || ' 11:59:59' FROM sites"""

# ---------------------------------------------------------------- fetch log and registry
FETCH_HEALTH = """
SELECT site_id, feed, count(*) AS requests,
       count(*) FILTER (WHERE http_status IS NULL OR http_status <> 200) AS failures,
       (count(*) FILTER (WHERE http_status IS NULL OR http_status <> 200)) / count(*)::DOUBLE AS failure_rate,
       max(run_ts) FILTER (WHERE http_status = 200) AS last_success, max(duration_ms) AS max_duration_ms
FROM fetch_log GROUP BY ALL"""

STALE_FEEDS = """WITH expected AS (
  SELECT s.site_id, f.feed FROM sites s, (VALUES ('energy'), ('five_day'), ('daily')) f(feed)
  UNION
  SELECT DISTINCT l.site_id, 'power' FROM fetch_log l JOIN sites s ON s.site_id = l.site_id WHERE l.feed = 'power'),
last AS (
  SELECT site_id, feed, max(run_ts) AS last_success FROM fetch_log
  WHERE http_status = 200 AND run_ts < TIMESTAMP '2025-11-04 00:00:00' GROUP BY ALL)
SELECT e.site_id, e.feed, l.last_success,
       date_diff('second', l.last_success, TIMESTAMP '2025-11-04 00:00:00') / 3600.0::DOUBLE AS hours_stale
FROM expected e LEFT JOIN last l ON e.site_id = l.site_id AND e.feed = l.feed
WHERE l.last_success IS NULL OR l.last_success < TIMESTAMP '2025-11-03 00:00:00'"""

DUPLICATE_LANDINGS = """WITH raw AS (
  SELECT 'energy' AS feed, site_id, request_id, run_ts, reading_time, value FROM energy_readings
  UNION ALL
  SELECT 'power', site_id, request_id, run_ts, reading_time, watts FROM power_readings),
per_request AS (
  SELECT feed, request_id,
         (SELECT site_id FROM raw r3 WHERE r3.feed = r.feed AND r3.request_id = r.request_id
          GROUP BY site_id ORDER BY count(*) DESC, site_id LIMIT 1) AS site_id, count(*) AS rows_total,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM raw r2 WHERE r2.feed = r.feed AND r2.request_id = r.request_id)) AS rows_distinct
  FROM raw r GROUP BY feed, request_id)
SELECT feed, request_id, site_id, rows_total, rows_distinct, rows_total - rows_distinct AS excess
FROM per_request WHERE rows_total > rows_distinct"""

REQUEST_RECONCILIATION = """WITH raw AS (
  SELECT DISTINCT 'energy' AS feed, site_id, request_id, run_ts, reading_time, value FROM energy_readings
  UNION ALL
  SELECT DISTINCT 'power', site_id, request_id, run_ts, reading_time, watts FROM power_readings),
landed AS (
  SELECT feed, request_id, count(*) AS n,
         min(reading_time) FILTER (WHERE """ + _VALID_TIME + """) AS first_reading,
         max(reading_time) FILTER (WHERE """ + _VALID_TIME + """) AS last_reading
  FROM raw GROUP BY ALL)
SELECT l.request_id, l.site_id, l.feed, l.window_start, l.window_end, coalesce(d.n, 0) AS rows_landed,
       d.first_reading, d.last_reading, coalesce(d.n, 0) = 0 AS empty
FROM fetch_log l LEFT JOIN landed d ON d.feed = l.feed AND d.request_id = l.request_id
WHERE l.feed IN ('energy', 'power') AND l.http_status = 200"""

ORPHAN_REFERENCES = """WITH refs AS (
  SELECT 'energy' AS source, request_id, site_id FROM energy_readings
  UNION ALL SELECT 'power', request_id, site_id FROM power_readings
  UNION ALL SELECT provider, request_id, site_id FROM forecast_payloads),
per AS (SELECT DISTINCT source, request_id, site_id, count(*) OVER (PARTITION BY source, request_id) AS rows FROM refs),
flags AS (
  SELECT p.source, p.request_id, p.site_id,
         NOT EXISTS (SELECT 1 FROM sites s WHERE s.site_id = p.site_id) AS unknown_site,
         NOT EXISTS (SELECT 1 FROM fetch_log l WHERE l.request_id = p.request_id AND l.site_id = p.site_id
                     AND l.feed = p.source) AS unknown_request,
         p.source IN ('energy', 'power') AND EXISTS (
           SELECT 1 FROM fetch_log l WHERE l.request_id = p.request_id AND l.site_id = p.site_id
           AND l.feed = p.source AND (l.http_status IS NULL OR l.http_status <> 200)) AS not_success,
         p.rows
  FROM per p)
SELECT * FROM flags WHERE unknown_site OR unknown_request OR not_success"""

SITE_REGISTRY_CHECK = r"""WITH f AS (
  SELECT site_id,
         capacity_kw IS NULL OR capacity_kw <= 0 AS no_capacity,
         latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180 AS bad_position,
         site_name <> regexp_replace(regexp_replace(site_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS untidy_name,
         length(site_name) > 100 AS long_name,
         commissioned_on IS NULL AS no_commission_date
  FROM sites)
SELECT * FROM f WHERE no_capacity OR bad_position OR untidy_name OR long_name OR no_commission_date"""

# ---------------------------------------------------------------- energy reports
DAILY_ENERGY_PER_SITE = "WITH " + _DAILY_ENERGY + "\nSELECT * FROM daily"

SPECIFIC_YIELD_DAILY = "WITH " + _DAILY_ENERGY + "\nSELECT * FROM yields"

# Every quarter hour between a day's first and last valued quarter hour, then runs of
# missing ones by the gaps-and-islands difference of row numbers.
READING_GAPS = "WITH " + _ENERGY_VALID + _CURRENT + """,
bounds AS (
  SELECT site_id, CAST(reading_time AS DATE) AS day, min(reading_time) AS lo, max(reading_time) AS hi
  FROM current WHERE value IS NOT NULL GROUP BY ALL),
slots AS (
  SELECT b.site_id, unnest(generate_series(b.lo, b.hi, INTERVAL 15 MINUTE)) AS t FROM bounds b),
missing AS (
  SELECT s.site_id, s.t FROM slots s LEFT JOIN current c ON c.site_id = s.site_id AND c.reading_time = s.t
  WHERE c.value IS NULL),
runs AS (
  SELECT site_id, t, epoch(t) / 900 - row_number() OVER (PARTITION BY site_id ORDER BY t) AS grp FROM missing)
SELECT site_id, min(t) AS gap_start, max(t) AS gap_end, count(*) AS slots FROM runs GROUP BY site_id, grp"""

GAP_FILL_INTERPOLATION = READING_GAPS.replace(
    "SELECT site_id, min(t) AS gap_start, max(t) AS gap_end, count(*) AS slots FROM runs GROUP BY site_id, grp",
    """, gaps AS (SELECT site_id, min(t) AS gap_start, max(t) AS gap_end, count(*) AS n FROM runs GROUP BY site_id, grp)
SELECT r.site_id, r.t AS reading_time,
       v0.value + (v1.value - v0.value) * (date_diff('minute', g.gap_start, r.t) / 15 + 1) / (g.n + 1) AS value
FROM runs r JOIN gaps g ON r.site_id = g.site_id AND r.t BETWEEN g.gap_start AND g.gap_end
JOIN current v0 ON v0.site_id = g.site_id AND v0.reading_time = g.gap_start - INTERVAL 15 MINUTE
JOIN current v1 ON v1.site_id = g.site_id AND v1.reading_time = g.gap_end + INTERVAL 15 MINUTE""")

LATE_ARRIVALS = "WITH " + _ENERGY_VALID + _CURRENT + """,
clean AS (SELECT site_id, reading_time, run_ts, value FROM poll_sets WHERE n_values = 1),
first_null AS (SELECT site_id, reading_time, min(run_ts) AS first_null_run FROM clean WHERE value IS NULL GROUP BY ALL),
filled AS (
  SELECT f.site_id, f.reading_time, f.first_null_run, min(c.run_ts) AS first_value_run
  FROM first_null f JOIN clean c ON c.site_id = f.site_id AND c.reading_time = f.reading_time
   AND c.value IS NOT NULL AND c.run_ts > f.first_null_run
  GROUP BY ALL)
SELECT *, date_diff('second', first_null_run, first_value_run) / 3600.0::DOUBLE AS wait_hours FROM filled"""

REVISION_STATS = "WITH " + _ENERGY_VALID + _CURRENT + """,
clean AS (SELECT * FROM poll_sets WHERE n_values = 1 AND value IS NOT NULL),
slot AS (
  SELECT site_id, CAST(reading_time AS DATE) AS day, reading_time, max(value) - min(value) AS change
  FROM clean GROUP BY ALL HAVING count(DISTINCT value) > 1),
per_day AS (SELECT site_id, day, count(*) AS revised_slots, max(change) AS max_change FROM slot GROUP BY ALL),
polls AS (SELECT site_id, CAST(reading_time AS DATE) AS day, count(DISTINCT request_id) AS polls FROM clean GROUP BY ALL)
SELECT p.site_id, p.day, p.revised_slots, p.max_change, q.polls
FROM per_day p JOIN polls q ON p.site_id = q.site_id AND p.day = q.day"""

HOURLY_ENERGY_ROLLUP = "WITH " + _ENERGY_VALID + _CURRENT + """
SELECT site_id, date_trunc('hour', reading_time) AS hour_start,
       CAST(sum(CAST(value AS DECIMAL(38,10))) AS DOUBLE) AS energy_wh, count(*) AS slots
FROM current WHERE value IS NOT NULL GROUP BY ALL"""

ROLLING_7DAY_ENERGY = "WITH " + _DAILY_ENERGY + """
SELECT a.site_id, a.day, CAST(sum(CAST(b.energy_kwh AS DECIMAL(38,10))) AS DOUBLE) AS kwh_7d, count(*) AS days_present
FROM daily a JOIN daily b ON a.site_id = b.site_id AND b.day BETWEEN a.day - 6 AND a.day
WHERE a.energy_kwh IS NOT NULL AND b.energy_kwh IS NOT NULL GROUP BY a.site_id, a.day"""

CLEAR_SKY_RATIO = "WITH " + _DAILY_ENERGY + """,
best AS (
  SELECT a.site_id, a.day, a.energy_kwh, max(b.energy_kwh) AS best_kwh
  FROM daily a JOIN daily b ON a.site_id = b.site_id AND b.day BETWEEN a.day - 7 AND a.day + 7
  WHERE a.energy_kwh IS NOT NULL AND b.energy_kwh IS NOT NULL GROUP BY ALL)
SELECT site_id, day, best_kwh, CASE WHEN best_kwh <> 0 THEN energy_kwh / best_kwh END AS ratio FROM best"""

DAILY_PEAK_POWER = "WITH " + _POWER_VALID + _CURRENT + """,
p AS (SELECT site_id, CAST(reading_time AS DATE) AS day, reading_time, value FROM current WHERE value IS NOT NULL),
peak AS (SELECT site_id, day, max(value) AS peak_watts FROM p GROUP BY ALL)
SELECT k.site_id, k.day, k.peak_watts, min(p.reading_time) AS peak_time
FROM peak k JOIN p ON p.site_id = k.site_id AND p.day = k.day AND p.value = k.peak_watts GROUP BY ALL"""

NIGHT_CONSUMPTION = "WITH " + _POWER_VALID + _CURRENT + """
SELECT site_id, CAST(reading_time AS DATE) AS day, count(*) AS negative_slots,
       CAST(sum(CAST(-value * 0.25::DOUBLE AS DECIMAL(38,10))) AS DOUBLE) AS consumed_wh
FROM current WHERE value < 0 GROUP BY ALL"""

POWER_ENERGY_CONSISTENCY = """WITH e AS (WITH """ + _ENERGY_VALID + _CURRENT + """ SELECT * FROM current),
p AS (WITH """ + _POWER_VALID + _CURRENT + """ SELECT * FROM current),
m AS (
  SELECT e.site_id, e.reading_time, e.value, p.value * 0.25::DOUBLE AS implied
  FROM e JOIN p ON e.site_id = p.site_id AND e.reading_time = p.reading_time
  WHERE e.value IS NOT NULL AND p.value IS NOT NULL),
f AS (
  SELECT *, abs(value - implied) AS diff,
         abs(value - implied) > 0.1::DOUBLE * greatest(value, implied) AND greatest(value, implied) >= 10 AS bad
  FROM m)
SELECT site_id, count(*) AS matched, count(*) FILTER (WHERE bad) AS disagreeing,
       arg_min(reading_time, (-diff, reading_time)) FILTER (WHERE bad) AS worst_time
FROM f GROUP BY ALL"""

PRODUCTION_SPAN_VS_DAYLIGHT = "WITH " + _FLATD + """, e AS (WITH """ + _ENERGY_VALID + _CURRENT + """ SELECT * FROM current),
produced AS (
  SELECT site_id, CAST(reading_time AS DATE) AS day, min(reading_time) AS first_output, max(reading_time) AS last_output
  FROM e WHERE value > 0 GROUP BY ALL),
sun AS (SELECT site_id, forecast_date, min(sunrise) AS sunrise, max(sunset) AS sunset FROM histd GROUP BY ALL)
SELECT p.site_id, p.day, p.first_output, p.last_output,
       date_diff('second', p.first_output, p.last_output) / 3600.0::DOUBLE + 0.25::DOUBLE AS produced_hours,
       date_diff('second', s.sunrise, s.sunset) / 3600.0::DOUBLE AS daylight,
       date_diff('second', s.sunrise, s.sunset) / 3600.0::DOUBLE
         - (date_diff('second', p.first_output, p.last_output) / 3600.0::DOUBLE + 0.25::DOUBLE) AS difference
FROM produced p LEFT JOIN sun s ON s.site_id = p.site_id AND s.forecast_date = p.day"""

FLEET_DAILY_SUMMARY = "WITH " + _DAILY_ENERGY + """,
d AS (SELECT day, count(*) AS sites_reporting, CAST(sum(CAST(energy_kwh AS DECIMAL(38,10))) AS DOUBLE) / 1000.0::DOUBLE AS total_mwh
      FROM daily WHERE energy_kwh IS NOT NULL GROUP BY ALL),
y AS (SELECT day, quantile_cont(specific_yield, 0.5) AS median_yield FROM yields GROUP BY ALL)
SELECT d.day, d.sites_reporting, d.total_mwh, y.median_yield FROM d LEFT JOIN y ON d.day = y.day"""

TOP_SITES_BY_YIELD = "WITH " + _DAILY_ENERGY + """,
t AS (SELECT site_id, CAST(sum(CAST(energy_kwh AS DECIMAL(38,10))) AS DOUBLE) AS total_kwh,
             CAST(sum(CAST(specific_yield AS DECIMAL(38,10))) AS DOUBLE) AS total_yield, count(*) AS days
      FROM yields GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY t.total_yield DESC, t.site_id) AS INTEGER) AS rank, t.site_id, s.site_name,
       t.total_kwh, t.total_yield, t.days
FROM t LEFT JOIN sites s ON s.site_id = t.site_id
ORDER BY t.total_yield DESC, t.site_id LIMIT 10"""

# ---------------------------------------------------------------- forecast reports
FORECAST_REVISION_SPREAD = "WITH " + _FLAT5 + """
SELECT site_id, the_date, count(*) AS snapshots, min(time_recorded) AS first_recorded, max(time_recorded) AS last_recorded,
       min(max_temp) AS low_max, max(max_temp) AS high_max, max(max_temp) - min(max_temp) AS spread,
       arg_max(max_temp, (time_recorded, max_temp)) AS final_max
FROM hist5 GROUP BY ALL"""

PROVIDER_TEMPERATURE_AGREEMENT = "WITH " + _FORECASTS + """,
a AS (SELECT site_id, the_date AS date, CAST(avg(CAST(max_temp AS DECIMAL(38,10))) AS DOUBLE) AS five_day_max FROM hist5 h
      WHERE time_recorded = (SELECT max(x.time_recorded) FROM hist5 x WHERE x.site_id = h.site_id AND x.the_date = h.the_date)
      GROUP BY ALL),
b AS (SELECT site_id, forecast_date AS date, CAST(avg(CAST(max_temp AS DECIMAL(38,10))) AS DOUBLE) AS daily_max FROM histd h
      WHERE time_recorded = (SELECT max(x.time_recorded) FROM histd x WHERE x.site_id = h.site_id AND x.forecast_date = h.forecast_date)
      GROUP BY ALL)
SELECT a.site_id, a.date, a.five_day_max, b.daily_max, a.five_day_max - b.daily_max AS difference,
       abs(a.five_day_max - b.daily_max) AS abs_difference
FROM a JOIN b ON a.site_id = b.site_id AND a.date = b.date"""

FORECAST_CONVERGENCE_BY_LEAD = "WITH " + _FLAT5 + """,
r AS (SELECT *, CAST(left(the_date, 10) AS DATE) AS d FROM flat5),
fin AS (SELECT site_id, d, arg_max(max_temp, (run_ts, max_temp)) AS final FROM r GROUP BY ALL)
SELECT CAST(r.lead AS INTEGER) AS lead, count(*) AS pairs,
       CAST(avg(CAST(abs(r.max_temp - f.final) AS DECIMAL(38,10))) AS DOUBLE) AS mean_abs_diff,
       max(abs(r.max_temp - f.final)) AS max_abs_diff
FROM r JOIN fin f ON r.site_id = f.site_id AND r.d = f.d GROUP BY r.lead"""

CONDITION_FREQUENCY_TOP3 = "WITH " + _FORECASTS + _COMBINED + """,
counts AS (SELECT site_id, day_phrase, count(*) AS days FROM combined GROUP BY ALL)
SELECT site_id, CAST(rank AS INTEGER) AS rank, day_phrase, days FROM (
  SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY days DESC, day_phrase) AS rank FROM counts)
WHERE rank <= 3"""

ENERGY_VS_WEATHER_DAILY = "WITH " + _FORECASTS + _COMBINED + """, dd AS (WITH """ + _DAILY_ENERGY + """ SELECT * FROM daily)
SELECT d.site_id, s.site_name, d.day, d.energy_kwh, d.completeness, c.time_recorded, c.min_temp, c.max_temp,
       c.day_phrase, c.day_precip, c.daylight
FROM dd d LEFT JOIN combined c ON c.site_id = d.site_id AND c.the_date = d.day
LEFT JOIN sites s ON s.site_id = d.site_id"""

LOOKBACK_FILTER = """WITH """ + _ENERGY_VALID.replace("valid AS", "valid_all AS") + """,
valid AS (SELECT * FROM valid_all WHERE run_ts < TIMESTAMP '2025-10-20 00:00:00'),
""" + _PRODUCTION_LOG.split(_ENERGY_VALID + ",", 1)[1] + """,
marks AS (SELECT site_id, max(production_time) AS mark FROM log GROUP BY ALL),
later AS (SELECT DISTINCT * FROM valid_all WHERE run_ts >= TIMESTAMP '2025-10-20 00:00:00'),
first_poll AS (
  SELECT DISTINCT site_id, first_value(request_id) OVER (PARTITION BY site_id ORDER BY run_ts, request_id) AS request_id
  FROM later)
SELECT b.site_id, b.request_id, b.reading_time AS production_time, b.value AS production
FROM later b JOIN first_poll f ON b.site_id = f.site_id AND b.request_id = f.request_id
LEFT JOIN marks m ON m.site_id = b.site_id
WHERE b.value IS NOT NULL AND (m.mark IS NULL OR b.reading_time >= m.mark - INTERVAL 4 HOUR)"""

# ---------------------------------------------------------------- sinks, streams and cycle counts
LAND_RAW_PAYLOADS = "SELECT request_id, site_id, provider, run_ts, http_status, body FROM forecast_payloads"

MULTI_SINK_FANOUT = "WITH " + _FLAT5 + """
SELECT 'primary' AS store, * FROM hist5
UNION ALL
SELECT 'fallback', * FROM hist5"""

STREAM_SNAPSHOT_INGEST = "WITH " + _CHECKED + """
SELECT request_id, provider, run_ts AS time_recorded,
       CAST(CASE provider WHEN 'five_day' THEN json_array_length(body::JSON->'DailyForecasts')
                          ELSE json_array_length(body::JSON->'daily') END AS BIGINT) AS rows_appended
FROM checked WHERE reason IS NULL AND provider IN ('five_day', 'daily')"""

# Runs of failures by the difference of two row numbers (gaps and islands).
STREAM_FAILURE_STREAKS = """WITH o AS (
  SELECT *, http_status IS NULL OR http_status <> 200 AS failed,
         row_number() OVER (PARTITION BY site_id, feed ORDER BY run_ts, request_id) AS rn
  FROM fetch_log),
f AS (SELECT *, rn - row_number() OVER (PARTITION BY site_id, feed ORDER BY run_ts, request_id) AS grp
      FROM o WHERE failed)
SELECT site_id, feed, min(run_ts) AS first_failed, max(run_ts) AS last_failed, count(*) AS failures,
       arg_min(request_id, (run_ts, request_id)) AS first_request_id
FROM f GROUP BY site_id, feed, grp HAVING count(*) >= 2"""

STREAM_REQUEST_VOLUME = """
SELECT date_trunc('hour', run_ts) AS window_start, feed, count(*) AS requests,
       count(*) FILTER (WHERE http_status IS NULL OR http_status <> 200) AS failures,
       avg(duration_ms)::DOUBLE AS mean_duration_ms
FROM fetch_log GROUP BY ALL"""

STREAM_READING_DEDUP = "SELECT DISTINCT * FROM energy_readings"

APPROX_HEAVY_SITES = """WITH c AS (SELECT site_id, count(*) AS approx_rows FROM energy_readings GROUP BY ALL)
SELECT * FROM c WHERE approx_rows >= 0.01::DOUBLE * (SELECT count(*) FROM energy_readings)"""

# Every pair within 25 km, then reachability by a recursive walk.
SITE_PROXIMITY_GROUPS = """WITH ok AS (
  SELECT site_id, latitude, longitude FROM sites
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
e AS (
  SELECT a.site_id AS a, b.site_id AS b FROM ok a JOIN ok b ON a.site_id <> b.site_id
  WHERE 2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) <= 25.0),
reach AS (
  WITH RECURSIVE r(a, b) AS (
    SELECT site_id, site_id FROM sites
    UNION
    SELECT r.a, e.b FROM r JOIN e ON r.b = e.a)
  SELECT * FROM r)
SELECT a AS site_id, min(b) AS group_id, count(DISTINCT b) AS group_size FROM reach GROUP BY a"""


def _count(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS target, (SELECT count(*) FROM ({sql})) AS rows"


FULL_REFRESH = "\nUNION ALL\n".join([
    _count("solar_values", ENERGY_CURRENT_UPSERT),
    _count("solar_power_values", POWER_CURRENT_UPSERT),
    _count("solar_production", PRODUCTION_LOG_APPEND),
    _count("forecast_accu", FIVE_DAY_SNAPSHOT_UPSERT),
    _count("accuweather_five_day_forecast", FIVE_DAY_HISTORY),
    _count("forecast", DAILY_FORECAST_BOUNDED),
    _count("openweather_forecast", DAILY_FORECAST_HISTORY),
    _count("combined_weather", COMBINED_WEATHER_INCREMENT),
])

# Stream jobs drain to the same tables as their batch counterparts.
# ---------------------------------------------------------------- stored tables compared and kept
PRODUCTION_LOG_COMPACTION = "WITH " + _PRODUCTION_LOG + """,
left_over AS (
  SELECT * FROM log l WHERE production_time >= TIMESTAMP '2025-10-28' OR NOT EXISTS (
    SELECT 1 FROM log m WHERE m.site_id = l.site_id AND m.production_time = l.production_time AND m.time_inserted > l.time_inserted)),
kept AS (SELECT CAST(production_time AS DATE) AS day, count(*) AS rows_after,
                CAST(sum(CAST(production AS DECIMAL(38,10))) AS DOUBLE) / 1000.0::DOUBLE AS kwh_after FROM left_over GROUP BY ALL)
SELECT day, rows_before, rows_after, kwh_after
FROM (SELECT CAST(production_time AS DATE) AS day, count(*) AS rows_before FROM log GROUP BY ALL) JOIN kept USING (day)"""

STORE_RECONCILIATION = "WITH " + _PRODUCTION_LOG + _CURRENT + """,
newest_logged AS (SELECT * FROM log QUALIFY rank() OVER (PARTITION BY site_id, production_time ORDER BY time_inserted DESC) = 1),
times AS (
  SELECT coalesce(e.site_id, l.site_id) AS site_id, coalesce(e.reading_time, l.production_time) AS t,
         any_value(e.value) AS v, count(l.site_id) AS logged, count(*) FILTER (l.production = e.value) AS equal
  FROM (SELECT * FROM current WHERE value IS NOT NULL) e
  FULL JOIN newest_logged l ON e.site_id = l.site_id AND e.reading_time = l.production_time GROUP BY ALL)
SELECT site_id, CAST(t AS DATE) AS day,
       count(*) FILTER (v IS NOT NULL AND logged > 0 AND equal = logged) AS agreeing,
       count(*) FILTER (v IS NOT NULL AND logged > 0 AND equal < logged) AS different,
       count(*) FILTER (v IS NOT NULL AND logged = 0) AS only_fallback,
       count(*) FILTER (v IS NULL) AS only_log,
       coalesce(sum(v) FILTER (logged = 0), 0) / 1000.0::DOUBLE AS missed_kwh
FROM times GROUP BY ALL"""

SITE_DAY_REPORT_UPSERT = "WITH " + _FLAT5 + ", " + _DAILY_ENERGY + """,
energy_days AS (SELECT site_id, CAST(reading_time AS DATE) AS day, max(updated_at) AS energy_updated_at FROM current GROUP BY ALL),
power_sets AS (
  SELECT site_id, reading_time AS t, run_ts, request_id, max(watts) AS watts
  FROM power_readings WHERE """ + _VALID_TIME + """ GROUP BY ALL HAVING count(DISTINCT coalesce(CAST(watts AS VARCHAR), '<null>')) = 1),
power_now AS (SELECT * FROM power_sets QUALIFY row_number() OVER (PARTITION BY site_id, t ORDER BY run_ts DESC, request_id DESC) = 1),
power_days AS (SELECT site_id, CAST(CAST(t AS TIMESTAMP) AS DATE) AS day, max(watts) AS peak_watts, max(run_ts) AS power_updated_at FROM power_now GROUP BY ALL),
forecast_days AS (
  SELECT site_id, CAST(left(the_date, 10) AS DATE) AS day, min_temp, max_temp, day_phrase, run_ts AS forecast_updated_at FROM flat5
  QUALIFY row_number() OVER (PARTITION BY site_id, left(the_date, 10) ORDER BY run_ts DESC, request_id DESC) = 1)
SELECT site_id, day, energy_kwh, energy_updated_at, peak_watts, power_updated_at, min_temp, max_temp, day_phrase, forecast_updated_at
FROM daily JOIN energy_days USING (site_id, day) FULL JOIN power_days USING (site_id, day) FULL JOIN forecast_days USING (site_id, day)"""

# Every day asks anew what its polls would have given: the current state is built once per day looked back on.
MODEL_INPUT_AS_KNOWN = "WITH " + _FORECASTS + ", " + _DAILY_ENERGY + """,
starts AS (
  SELECT d.site_id, d.day, d.energy_kwh, d.completeness,
         CAST(CAST(d.day AS TIMESTAMP) AT TIME ZONE s.timezone AT TIME ZONE 'UTC' AS TIMESTAMP) AS start
  FROM daily d JOIN sites s ON s.site_id = d.site_id),
five AS (
  SELECT s.site_id, s.day, f.run_ts AS five_day_run, f.min_temp, f.max_temp, f.day_precip
  FROM starts s JOIN flat5 f ON f.site_id = s.site_id AND left(f.the_date, 10) = CAST(s.day AS VARCHAR) AND f.run_ts < s.start
  QUALIFY row_number() OVER (PARTITION BY s.site_id, s.day ORDER BY f.run_ts DESC, f.request_id DESC) = 1),
sky AS (
  SELECT s.site_id, s.day, f.run_ts AS daily_run, f.cloud_pct, f.rain, f.snow,
         date_diff('second', CAST(f.sunrise AS TIMESTAMP), CAST(f.sunset AS TIMESTAMP)) / 3600.0::DOUBLE AS daylight
  FROM starts s JOIN flatd f ON f.site_id = s.site_id AND left(f.forecast_date, 10) = CAST(s.day AS VARCHAR) AND f.run_ts < s.start
  QUALIFY row_number() OVER (PARTITION BY s.site_id, s.day ORDER BY f.run_ts DESC, f.request_id DESC, f.lead DESC) = 1),
looked_back AS (
  SELECT s.site_id, s.day, CAST(p.reading_time AS DATE) AS past, p.value
  FROM starts s JOIN poll_sets p ON p.site_id = s.site_id AND p.n_values = 1 AND p.run_ts < s.start
   AND CAST(p.reading_time AS DATE) >= s.day - 7 AND CAST(p.reading_time AS DATE) < s.day
  QUALIFY row_number() OVER (PARTITION BY s.site_id, s.day, p.reading_time ORDER BY p.run_ts DESC, p.request_id DESC) = 1),
past AS (
  SELECT site_id, day, avg(kwh) AS past_kwh FROM (
    SELECT site_id, day, past, CAST(sum(CAST(value AS DECIMAL(38,10))) AS DOUBLE) / 1000.0::DOUBLE AS kwh FROM looked_back GROUP BY ALL)
  GROUP BY ALL)
SELECT s.site_id, s.day, energy_kwh, completeness, five_day_run, min_temp, max_temp, day_precip, daily_run, cloud_pct, rain, snow, daylight, past_kwh
FROM starts s LEFT JOIN five USING (site_id, day) LEFT JOIN sky USING (site_id, day) LEFT JOIN past USING (site_id, day)"""

FORECAST_SKILL_BY_PROVIDER = "WITH " + _FORECASTS + ", " + _DAILY_ENERGY + """,
truth AS (
  SELECT y.site_id, y.day, y.specific_yield / avg(y.specific_yield) OVER (PARTITION BY y.site_id) AS y
  FROM yields y JOIN daily d ON d.site_id = y.site_id AND d.day = y.day WHERE d.completeness >= 0.9
  QUALIFY avg(y.specific_yield) OVER (PARTITION BY y.site_id) <> 0),
pairs AS (
  SELECT provider, lead, c, t, text, y FROM (
    SELECT 'five_day' AS provider, site_id, left(the_date, 10) AS day, lead, CAST(NULL AS DOUBLE) AS c, max_temp AS t, day_phrase AS text FROM flat5
    UNION ALL
    SELECT 'daily', site_id, left(forecast_date, 10), lead, cloud_pct, max_temp, weather_main FROM flatd) f
  JOIN truth ON truth.site_id = f.site_id AND CAST(truth.day AS VARCHAR) = f.day),
by_text AS (SELECT provider, lead, count(*) * var_pop(y) AS within FROM pairs GROUP BY provider, lead, text)
SELECT provider, CAST(lead AS INTEGER) AS lead, count(*) AS pairs,
       CASE WHEN count(c) > 0 THEN sqrt(var_pop(y) - CASE WHEN min(c) < max(c) THEN covar_pop(y, c) ^ 2 / var_pop(c) ELSE 0 END) END AS cloud_error,
       sqrt(var_pop(y) - CASE WHEN min(t) < max(t) THEN covar_pop(y, t) ^ 2 / var_pop(t) ELSE 0 END) AS temp_error,
       sqrt((SELECT sum(within) FROM by_text b WHERE b.provider = pairs.provider AND b.lead = pairs.lead) / count(*)) AS condition_error
FROM pairs GROUP BY provider, lead"""

STRICT_LOAD = """
WITH raw AS (
  SELECT DISTINCT 'energy' AS feed, site_id, request_id, run_ts, reading_time, value FROM energy_readings
  UNION ALL SELECT DISTINCT 'power', site_id, request_id, run_ts, reading_time, watts FROM power_readings),
marked AS (
  SELECT *, coalesce(NOT (""" + _VALID_TIME + """), true)
            OR count(*) OVER (PARTITION BY feed, site_id, request_id, run_ts, reading_time) > 1 AS bad FROM raw),
polls AS (SELECT feed, site_id, request_id, run_ts, count(*) FILTER (bad) AS bad_rows FROM marked GROUP BY ALL),
stored AS (
  SELECT feed, site_id, request_id, run_ts, count(*) AS current_rows FROM (
    SELECT m.* FROM marked m JOIN polls p USING (feed, site_id, request_id, run_ts) WHERE p.bad_rows = 0
    QUALIFY row_number() OVER (PARTITION BY feed, site_id, reading_time ORDER BY run_ts DESC, request_id DESC) = 1) GROUP BY ALL)
SELECT feed, site_id, request_id, run_ts, bad_rows = 0 AS loaded, bad_rows, coalesce(current_rows, 0) AS current_rows
FROM polls LEFT JOIN stored USING (feed, site_id, request_id, run_ts)"""

BY_QUERY = {
    "forecast_payload_validation": FORECAST_PAYLOAD_VALIDATION,
    "flatten_five_day": FLATTEN_FIVE_DAY,
    "flatten_daily_forecast": FLATTEN_DAILY_FORECAST,
    "five_day_history_append": FIVE_DAY_HISTORY,
    "five_day_snapshot_upsert": FIVE_DAY_SNAPSHOT_UPSERT,
    "daily_forecast_history": DAILY_FORECAST_HISTORY,
    "daily_forecast_bounded": DAILY_FORECAST_BOUNDED,
    "latest_five_day_per_date": LATEST_FIVE_DAY_PER_DATE,
    "latest_daily_forecast_per_date": LATEST_DAILY_FORECAST_PER_DATE,
    "sun_envelope": SUN_ENVELOPE,
    "newest_snapshot_time": NEWEST_SNAPSHOT_TIME,
    "combined_weather": COMBINED_WEATHER,
    "combined_weather_increment": COMBINED_WEATHER_INCREMENT,
    "unseen_snapshots_null_aware": UNSEEN_SNAPSHOTS_NULL_AWARE,
    "approx_heavy_sites": APPROX_HEAVY_SITES,
    "site_proximity_groups": SITE_PROXIMITY_GROUPS,
    "full_refresh": FULL_REFRESH,
    "readings_csv_scan": READINGS_CSV_SCAN,
    "readings_validation": READINGS_VALIDATION,
    "energy_current_upsert": ENERGY_CURRENT_UPSERT,
    "energy_value_history": ENERGY_VALUE_HISTORY,
    "refetch_plan": REFETCH_PLAN,
    "fleet_output_curve": FLEET_OUTPUT_CURVE,
    "site_clock_check": SITE_CLOCK_CHECK,
    "power_current_upsert": POWER_CURRENT_UPSERT,
    "production_log_append": PRODUCTION_LOG_APPEND,
    "production_log_current": PRODUCTION_LOG_CURRENT,
    "high_water_mark": HIGH_WATER_MARK,
    "lookback_filter": LOOKBACK_FILTER,
    "stage_latest_batch": STAGE_LATEST_BATCH,
    "request_windows": REQUEST_WINDOWS,
    "fetch_health": FETCH_HEALTH,
    "stale_feeds": STALE_FEEDS,
    "duplicate_landings": DUPLICATE_LANDINGS,
    "request_reconciliation": REQUEST_RECONCILIATION,
    "orphan_references": ORPHAN_REFERENCES,
    "site_registry_check": SITE_REGISTRY_CHECK,
    "daily_energy_per_site": DAILY_ENERGY_PER_SITE,
    "specific_yield_daily": SPECIFIC_YIELD_DAILY,
    "reading_gaps": READING_GAPS,
    "gap_fill_interpolation": GAP_FILL_INTERPOLATION,
    "late_arrivals": LATE_ARRIVALS,
    "revision_stats": REVISION_STATS,
    "hourly_energy_rollup": HOURLY_ENERGY_ROLLUP,
    "rolling_7day_energy": ROLLING_7DAY_ENERGY,
    "clear_sky_ratio": CLEAR_SKY_RATIO,
    "daily_peak_power": DAILY_PEAK_POWER,
    "night_consumption": NIGHT_CONSUMPTION,
    "power_energy_consistency": POWER_ENERGY_CONSISTENCY,
    "production_span_vs_daylight": PRODUCTION_SPAN_VS_DAYLIGHT,
    "fleet_daily_summary": FLEET_DAILY_SUMMARY,
    "top_sites_by_yield": TOP_SITES_BY_YIELD,
    "forecast_revision_spread": FORECAST_REVISION_SPREAD,
    "provider_temperature_agreement": PROVIDER_TEMPERATURE_AGREEMENT,
    "forecast_convergence_by_lead": FORECAST_CONVERGENCE_BY_LEAD,
    "condition_frequency_top3": CONDITION_FREQUENCY_TOP3,
    "energy_vs_weather_daily": ENERGY_VS_WEATHER_DAILY,
    "strict_load": STRICT_LOAD,
    "production_log_compaction": PRODUCTION_LOG_COMPACTION,
    "store_reconciliation": STORE_RECONCILIATION,
    "site_day_report_upsert": SITE_DAY_REPORT_UPSERT,
    "model_input_as_known": MODEL_INPUT_AS_KNOWN,
    "forecast_skill_by_provider": FORECAST_SKILL_BY_PROVIDER,
    "stream_energy_upsert": ENERGY_CURRENT_UPSERT,
    "stream_power_upsert": POWER_CURRENT_UPSERT,
    "stream_lookback_append": PRODUCTION_LOG_APPEND,
    "stream_combined_refresh": COMBINED_WEATHER_INCREMENT,
    "stream_snapshot_ingest": STREAM_SNAPSHOT_INGEST,
    "stream_failure_streaks": STREAM_FAILURE_STREAKS,
    "stream_request_volume": STREAM_REQUEST_VOLUME,
    "stream_reading_dedup": STREAM_READING_DEDUP,
}
BY_QUERY = {k: v for k, v in BY_QUERY.items() if v}
