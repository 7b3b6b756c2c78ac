"""DuckDB SQL stating what the weather jobs return, over views ``weather_responses`` and
``locations``.

Validity is stated with DuckDB's JSON type inspection rather than a parse against a schema:
a response is usable when its status is 200, its body is a JSON object, every required member
is present and non-null with the right JSON type, and ``visibility`` is absent, null or an
integer.  This is an independent formulation of the rule the Spark jobs implement.
"""

_STRINGS = ["$.name", "$.sys.country", "$.weather[0].main", "$.weather[0].description"]
_INTEGERS = ["$.timezone", "$.dt", "$.sys.sunrise", "$.sys.sunset", "$.main.pressure",
             "$.main.humidity", "$.clouds.all"]
_NUMBERS = ["$.main.temp", "$.main.feels_like", "$.main.temp_min", "$.main.temp_max", "$.wind.speed"]
_OBJECTS = ["$.sys", "$.main", "$.wind", "$.clouds", "$.weather[0]"]

_INT_TYPES = "('BIGINT', 'UBIGINT')"
_NUM_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def _t(path: str) -> str:
    return f"json_type(body, '{path}')"


def _wrong(path: str, allowed: str) -> str:
    return f"({_t(path)} IS NOT NULL AND {_t(path)} <> 'NULL' AND {_t(path)} NOT IN {allowed})"


def _missing(path: str) -> str:
    return f"({_t(path)} IS NULL OR {_t(path)} = 'NULL')"


_WRONG_TYPE = " OR ".join(
    [_wrong(p, "('VARCHAR')") for p in _STRINGS]
    + [_wrong(p, _INT_TYPES) for p in _INTEGERS + ["$.visibility"]]
    + [_wrong(p, _NUM_TYPES) for p in _NUMBERS]
    + [_wrong(p, "('OBJECT')") for p in _OBJECTS]
    + [_wrong("$.weather", "('ARRAY')")])

_MISSING = " OR ".join([_missing(p) for p in _STRINGS + _INTEGERS + _NUMBERS])

REASON = f"""CASE
  WHEN status IS NULL OR status <> 200 THEN 'http_status'
  WHEN body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'malformed'
  WHEN {_WRONG_TYPE} THEN 'malformed'
  WHEN {_MISSING} THEN 'missing_field'
END"""


def _num(path: str) -> str:
    return f"CAST(json_extract(body, '{path}') AS DOUBLE)"


def _int(path: str) -> str:
    return f"CAST(json_extract(body, '{path}') AS BIGINT)"


def _fahrenheit(path: str) -> str:
    return f"CAST(printf('%.2f', ({_num(path)} - CAST(273.15 AS DOUBLE)) * 9 / 5 + 32) AS DOUBLE)"


_TZ = _int("$.timezone")
_OFFSET = (f"(CASE WHEN {_TZ} < 0 THEN '-' ELSE '+' END || lpad(CAST(abs({_TZ}) // 3600 AS VARCHAR), 2, '0')"
           f" || ':' || lpad(CAST((abs({_TZ}) % 3600) // 60 AS VARCHAR), 2, '0')"
           f" || CASE WHEN abs({_TZ}) % 60 <> 0 THEN ':' || lpad(CAST(abs({_TZ}) % 60 AS VARCHAR), 2, '0') ELSE '' END)")


def _local(path: str) -> str:
    return f"(strftime(make_timestamp(({_int(path)} + {_TZ}) * 1000000), '%Y-%m-%d %H:%M:%S') || {_OFFSET})"


FLAT_COLUMNS = f"""
  response_id, strftime(timezone('UTC', requested_at), '%Y%m%d_%H%M%S') AS run_stamp,
  json_extract_string(body, '$.name') AS city, json_extract_string(body, '$.sys.country') AS country,
  json_extract_string(body, '$.weather[0].main') AS weather,
  json_extract_string(body, '$.weather[0].description') AS description,
  {_fahrenheit('$.main.temp')} AS temperature_f, {_fahrenheit('$.main.feels_like')} AS feels_like_f,
  {_fahrenheit('$.main.temp_min')} AS min_temp_f, {_fahrenheit('$.main.temp_max')} AS max_temp_f,
  {_int('$.main.pressure')} AS pressure, {_int('$.main.humidity')} AS humidity,
  {_num('$.wind.speed')} AS wind_speed, {_int('$.clouds.all')} AS cloudiness,
  {_int('$.visibility')} AS visibility,
  {_local('$.dt')} AS recorded_at, {_local('$.sys.sunrise')} AS sunrise, {_local('$.sys.sunset')} AS sunset"""

# Usable responses with their flat values and the raw numbers later queries need.
VALID = f"""valid AS (
  SELECT {FLAT_COLUMNS}, location_id, requested_at, received_at,
         {_int('$.dt')} AS dt, CAST({_TZ} AS INTEGER) AS tz,
         {_int('$.sys.sunrise')} AS sunrise_s, {_int('$.sys.sunset')} AS sunset_s, body,
         json_type(body, '$.visibility') IS NULL OR json_type(body, '$.visibility') = 'NULL' AS no_visibility
  FROM (SELECT *, {REASON} AS reason FROM weather_responses) WHERE reason IS NULL)"""

# One row per observation (location_id, dt), values from the greatest response_id.
OBS = VALID + """,
obs AS (
  SELECT location_id, dt, arg_max(temperature_f, response_id) AS temperature_f,
         arg_max(tz, response_id) AS tz, arg_max(weather, response_id) AS condition,
         arg_max(country, response_id) AS country, arg_max(humidity, response_id) AS humidity,
         arg_max(wind_speed, response_id) AS wind_speed,
         arg_max(sunrise_s, response_id) AS sunrise_s, arg_max(sunset_s, response_id) AS sunset_s,
         arg_max(city, response_id) AS city, arg_max(description, response_id) AS description,
         arg_max(feels_like_f, response_id) AS feels_like_f, arg_max(pressure, response_id) AS pressure,
         arg_max(cloudiness, response_id) AS cloudiness,
         arg_max_null(visibility, response_id) AS visibility,
         COUNT(DISTINCT response_id) AS responses, MIN(requested_at) AS first_requested_at,
         MAX(requested_at) AS last_requested_at
  FROM valid GROUP BY location_id, dt)"""

WEATHER_SNAPSHOT = f"WITH {VALID} SELECT {', '.join(['response_id', 'run_stamp', 'city', 'country', 'weather', 'description', 'temperature_f', 'feels_like_f', 'min_temp_f', 'max_temp_f', 'pressure', 'humidity', 'wind_speed', 'cloudiness', 'visibility', 'recorded_at', 'sunrise', 'sunset'])} FROM valid"

WEATHER_REJECTS = f"""
SELECT response_id, location_id, requested_at, status, reject_reason
FROM (SELECT *, {REASON} AS reject_reason FROM weather_responses) WHERE reject_reason IS NOT NULL
"""

OBSERVATION_DEDUP = f"""WITH {OBS}
SELECT location_id, to_timestamp(dt) AS observed_at, responses, first_requested_at,
       last_requested_at, temperature_f FROM obs
"""

DAILY_CITY_TEMPERATURE = f"""WITH {OBS}
SELECT location_id, CAST(make_timestamp((dt + tz) * 1000000) AS DATE) AS local_date,
       COUNT(*) AS observations, MIN(temperature_f) AS min_temp_f, MAX(temperature_f) AS max_temp_f,
       AVG(temperature_f) AS avg_temp_f
FROM obs GROUP BY 1, 2
"""

HOURLY_CITY_TEMPERATURE = f"""WITH {OBS}
SELECT location_id, to_timestamp(dt - dt % 3600) AS hour_start, COUNT(*) AS observations,
       AVG(temperature_f) AS avg_temp_f, AVG(humidity) AS avg_humidity, MAX(wind_speed) AS max_wind_speed
FROM obs GROUP BY 1, 2
"""

CONDITION_FREQUENCY = f"""WITH {OBS}
SELECT location_id, condition, COUNT(*) AS observations,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY location_id) AS share
FROM obs GROUP BY 1, 2
"""

COUNTRY_DAILY_SUMMARY = f"""WITH {OBS}
SELECT country, CAST(make_timestamp(dt * 1000000) AS DATE) AS utc_date, COUNT(*) AS observations,
       COUNT(DISTINCT location_id) AS locations, AVG(temperature_f) AS avg_temp_f
FROM obs GROUP BY 1, 2
"""

TEMPERATURE_CHANGE = f"""WITH {OBS}
SELECT location_id, to_timestamp(dt) AS observed_at, temperature_f,
       to_timestamp(LAG(dt) OVER w) AS prev_observed_at, temperature_f - LAG(temperature_f) OVER w AS delta_f
FROM obs WINDOW w AS (PARTITION BY location_id ORDER BY dt)
"""

OBSERVATION_GAPS = f"""WITH {OBS},
p AS (SELECT location_id, dt, LAG(dt) OVER (PARTITION BY location_id ORDER BY dt) AS prev FROM obs)
SELECT location_id, to_timestamp(prev) AS gap_start, to_timestamp(dt) AS gap_end, dt - prev AS gap_s
FROM p WHERE dt - prev > 1800
"""

TIMEZONE_CHANGES = f"""WITH {OBS},
p AS (SELECT location_id, dt, tz, LAG(tz) OVER (PARTITION BY location_id ORDER BY dt) AS prev FROM obs)
SELECT location_id, to_timestamp(dt) AS changed_at, prev AS old_offset_s, tz AS new_offset_s
FROM p WHERE prev IS NOT NULL AND prev <> tz
"""

WEATHER_EPISODES = f"""WITH {OBS},
p AS (SELECT location_id, dt, condition,
             LAG(dt) OVER (PARTITION BY location_id ORDER BY dt) AS prev_dt,
             LAG(condition) OVER (PARTITION BY location_id ORDER BY dt) AS prev_c FROM obs),
s AS (SELECT *, SUM(CASE WHEN prev_dt IS NULL OR condition <> prev_c OR dt - prev_dt > 1800 THEN 1 ELSE 0 END)
                 OVER (PARTITION BY location_id ORDER BY dt) AS episode FROM p)
SELECT location_id, MIN(condition) AS condition, to_timestamp(MIN(dt)) AS episode_start,
       to_timestamp(MAX(dt)) AS episode_end, COUNT(*) AS observations
FROM s GROUP BY location_id, episode
"""

DAY_LENGTH = f"""WITH {OBS},
d AS (SELECT location_id, CAST(make_timestamp((dt + tz) * 1000000) AS DATE) AS local_date,
             arg_max(tz, dt) AS tz, arg_max(sunrise_s, dt) AS sr, arg_max(sunset_s, dt) AS ss
      FROM obs GROUP BY 1, 2)
SELECT location_id, local_date,
       strftime(make_timestamp((sr + tz) * 1000000), '%Y-%m-%d %H:%M:%S') || (CASE WHEN tz < 0 THEN '-' ELSE '+' END || lpad(CAST(abs(tz) // 3600 AS VARCHAR), 2, '0') || ':' || lpad(CAST((abs(tz) % 3600) // 60 AS VARCHAR), 2, '0')) AS sunrise_local,
       strftime(make_timestamp((ss + tz) * 1000000), '%Y-%m-%d %H:%M:%S') || (CASE WHEN tz < 0 THEN '-' ELSE '+' END || lpad(CAST(abs(tz) // 3600 AS VARCHAR), 2, '0') || ':' || lpad(CAST((abs(tz) % 3600) // 60 AS VARCHAR), 2, '0')) AS sunset_local,
       ss - sr AS day_length_s
FROM d
"""

TEMPERATURE_ANOMALIES = f"""WITH {OBS},
s AS (SELECT location_id, AVG(temperature_f) AS mean_f, stddev_pop(temperature_f) AS stddev_f FROM obs GROUP BY 1)
SELECT o.location_id, to_timestamp(dt) AS observed_at, temperature_f, mean_f, stddev_f,
       (temperature_f - mean_f) / stddev_f AS z
FROM obs o JOIN s USING (location_id)
WHERE stddev_f > 0 AND abs(temperature_f - mean_f) > 3 * stddev_f
"""

FETCH_STATUS_SUMMARY = """
SELECT location_id, COUNT(*) AS fetches, COUNT(*) FILTER (WHERE status = 200) AS ok,
       COUNT(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
       COUNT(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
       COUNT(*) FILTER (WHERE status IS NULL) AS timeouts,
       COUNT(*) FILTER (WHERE attempts > 1) AS retried, AVG(attempts) AS avg_attempts
FROM (SELECT DISTINCT ON (response_id) * FROM weather_responses) GROUP BY location_id
"""

LATE_ARRIVALS = """
SELECT DISTINCT response_id, location_id, status, requested_at, received_at,
       (epoch_us(received_at) - epoch_us(requested_at)) // 1000000 AS delay_s
FROM weather_responses WHERE epoch_us(received_at) - epoch_us(requested_at) > 3600000000
"""

STALE_OBSERVATIONS = f"""WITH {VALID}
SELECT DISTINCT response_id, location_id, requested_at, to_timestamp(dt) AS observed_at,
       epoch_us(requested_at) // 1000000 - dt AS age_s
FROM valid WHERE epoch_us(requested_at) // 1000000 - dt > 1800
"""

ERROR_STREAKS = """
WITH f AS (SELECT DISTINCT ON (response_id) response_id, location_id, requested_at, status
           FROM weather_responses),
n AS (SELECT *, (status IS NULL OR status <> 200) AS failed,
             SUM(CASE WHEN status = 200 THEN 1 ELSE 0 END) OVER (
               PARTITION BY location_id ORDER BY requested_at, response_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS successes FROM f)
SELECT location_id, MIN(requested_at) AS streak_start, MAX(requested_at) AS streak_end,
       COUNT(*) AS fetches, arg_max_null(status, (requested_at, response_id)) AS last_status
FROM n WHERE failed GROUP BY location_id, successes HAVING COUNT(*) >= 3
"""

DUPLICATE_LOCATION_CONFIGS = r"""
SELECT lower(regexp_replace(query, '^\s+|\s+$', '', 'g')) AS query_key,
       list_sort(list(location_id)) AS location_ids, COUNT(*) AS configs,
       COUNT(*) FILTER (WHERE enabled) AS enabled_configs
FROM locations GROUP BY 1 HAVING COUNT(*) >= 2
"""

LOCATION_COVERAGE = f"""WITH {VALID},
f AS (SELECT location_id, COUNT(DISTINCT response_id) AS fetches FROM weather_responses GROUP BY 1),
v AS (SELECT location_id, COUNT(DISTINCT dt) AS observations, MIN(dt) AS first_dt, MAX(dt) AS last_dt
      FROM valid GROUP BY 1),
m AS (SELECT location_id, AVG(CASE WHEN no_visibility THEN 1.0 ELSE 0.0 END) AS missing_visibility_share
      FROM (SELECT DISTINCT ON (response_id) location_id, no_visibility FROM valid) GROUP BY 1)
SELECT l.location_id, l.enabled, COALESCE(f.fetches, 0) AS fetches,
       COALESCE(v.observations, 0) AS observations, to_timestamp(v.first_dt) AS first_observed_at,
       to_timestamp(v.last_dt) AS last_observed_at, m.missing_visibility_share
FROM locations l LEFT JOIN f USING (location_id) LEFT JOIN v USING (location_id)
LEFT JOIN m USING (location_id)
"""

SILENT_LOCATIONS = f"""WITH {VALID},
f AS (SELECT location_id, COUNT(DISTINCT response_id) AS fetches,
             arg_max_null(status, (requested_at, response_id)) AS last_status
      FROM weather_responses GROUP BY 1)
SELECT l.location_id, l.query, COALESCE(f.fetches, 0) AS fetches, f.last_status
FROM locations l LEFT JOIN f USING (location_id)
WHERE l.enabled AND l.location_id NOT IN (SELECT location_id FROM valid)
"""

ARCHIVE_COMPACTION = f"""WITH {VALID}
SELECT body, MIN(location_id) AS location_id, COUNT(*) AS copies, MIN(received_at) AS first_received_at
FROM valid GROUP BY body
"""

LATEST_OBSERVATION_UPSERT = f"""WITH {VALID}
SELECT location_id, to_timestamp(dt) AS observed_at, response_id, city, country, weather, description,
       temperature_f, feels_like_f, humidity, pressure, wind_speed, visibility, recorded_at
FROM valid
QUALIFY ROW_NUMBER() OVER (PARTITION BY location_id ORDER BY dt DESC, received_at DESC, response_id DESC) = 1
"""

CITY_HOURLY_STREAM = f"""WITH {OBS}
SELECT location_id, to_timestamp(dt - dt % 3600) AS window_start,
       to_timestamp(dt - dt % 3600 + 3600) AS window_end, COUNT(*) AS observations,
       AVG(temperature_f) AS avg_temp_f
FROM obs GROUP BY 1, 2, 3
"""

RESPONSE_LANDING = "SELECT DISTINCT ON (response_id) * FROM weather_responses"

OBSERVATION_HISTORY_TABLE = f"""WITH {OBS}
SELECT location_id, to_timestamp(dt) AS observed_at, CAST(make_timestamp((dt + tz) * 1000000) AS DATE) AS local_date,
       tz AS offset_s, city, country, condition AS weather, description, temperature_f, feels_like_f,
       pressure, humidity, wind_speed, cloudiness, visibility
FROM obs
"""

_SNAPSHOT_COLUMNS = ("response_id, run_stamp, city, country, weather, description, temperature_f, "
                     "feels_like_f, min_temp_f, max_temp_f, pressure, humidity, wind_speed, cloudiness, "
                     "visibility, recorded_at, sunrise, sunset")

WEATHER_ARCHIVE = f"""WITH {VALID}
SELECT {_SNAPSHOT_COLUMNS}, TIMESTAMPTZ '2026-04-01 00:00:00+00' AS created_at FROM valid
"""

# Catch-up from 2026-01-01 00:00 UTC up to the latest request time, in 5-minute slices.
CATCHUP_SLICES = """
WITH b AS (SELECT epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') AS s0, MAX(requested_at) AS now
           FROM weather_responses),
k AS (SELECT r.response_id, r.location_id, r.requested_at,
             b.s0 + ((epoch_us(r.requested_at) - b.s0) // 300000000) * 300000000 AS slice_us
      FROM weather_responses r, b
      WHERE r.requested_at <= b.now AND epoch_us(r.requested_at) >=
            b.s0 + ((epoch_us(b.now) - b.s0) // 300000000) * 300000000)
SELECT response_id, location_id, requested_at, make_timestamptz(slice_us) AS slice_start,
       make_timestamptz(slice_us + 300000000) AS slice_end
FROM k
"""

SNAPSHOT_BACKFILL = f"""WITH {VALID}
SELECT response_id,
       strftime(make_timestamp(epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00')
         + ((epoch_us(requested_at) - epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00')) // 300000000) * 300000000),
         '%Y%m%d_%H%M%S') AS run_stamp,
       city, country, weather, description, temperature_f, feels_like_f, min_temp_f, max_temp_f,
       pressure, humidity, wind_speed, cloudiness, visibility, recorded_at, sunrise, sunset
FROM valid WHERE requested_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
"""

SPLIT_INVALID = f"""
SELECT response_id, location_id, status, {REASON} AS reject_reason FROM weather_responses
"""

RUN_STAMP = """
SELECT response_id, requested_at, strftime(timezone('UTC', requested_at), '%Y%m%d_%H%M%S') AS run_stamp
FROM weather_responses
"""

RAW_DOCUMENT_APPEND = f"WITH {VALID} SELECT response_id, location_id, body FROM valid"

FETCH_RETRY_SUMMARY = """
SELECT status, COUNT(*) AS requests, COUNT(*) FILTER (attempts > 1) AS retried,
       COUNT(*) FILTER (attempts >= 3 AND status IS DISTINCT FROM 200) AS failed_after_last_retry
FROM (SELECT DISTINCT ON (response_id) * FROM weather_responses) GROUP BY status
"""

# Periods with a fetch, and one mark on either side of the schedule; what lies between two marks is missed.
MISSED_RUNS = """
WITH f AS (SELECT DISTINCT location_id, (epoch_us(requested_at) - epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00')) // 300000000 AS k
           FROM weather_responses WHERE requested_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00'),
marks AS (SELECT location_id, k FROM f UNION ALL SELECT location_id, -1 FROM locations
          UNION ALL SELECT location_id, (SELECT MAX(k) + 1 FROM f) FROM locations),
gaps AS (SELECT location_id, k + 1 AS k, LEAD(k) OVER (PARTITION BY location_id ORDER BY k) AS n FROM marks)
SELECT location_id, query, to_timestamp(1767225600 + k * 300) AS missed_from,
       to_timestamp(1767225600 + n * 300) AS missed_until, n - k AS runs
FROM gaps JOIN locations USING (location_id) WHERE enabled AND n > k
"""

_RUN = "floor((epoch_us(requested_at) - epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00')) / 300000000.0)"
STRICT_SNAPSHOT = f"""WITH {VALID},
failed AS (SELECT DISTINCT {_RUN} AS run FROM weather_responses WHERE status = 200 AND {REASON} IS NOT NULL)
SELECT response_id, strftime(make_timestamp(CAST(1767225600 + {_RUN} * 300 AS BIGINT) * 1000000), '%Y%m%d_%H%M%S') AS run_stamp,
       city, country, weather, description, temperature_f, feels_like_f, min_temp_f, max_temp_f,
       pressure, humidity, wind_speed, cloudiness, visibility, recorded_at, sunrise, sunset
FROM valid WHERE {_RUN} NOT IN (SELECT run FROM failed)
"""


def _number_or_null(path: str) -> str:
    return f"CASE WHEN {_t(path)} IN {_NUM_TYPES} THEN {_num(path)} END"


DOCUMENT_ARCHIVE = f"""WITH {VALID}
SELECT response_id, body, {_number_or_null('$.wind.gust')} AS wind_gust, {_number_or_null('$.rain.1h')} AS rain_1h,
       {_number_or_null('$.snow.1h')} AS snow_1h FROM valid
"""

NEIGHBOUR_TEMPERATURE_CHECK = f"""WITH {OBS},
h AS (SELECT location_id, to_timestamp(dt - dt % 3600) AS hour_start, AVG(temperature_f) AS avg_temp_f FROM obs GROUP BY 1, 2),
near AS (SELECT DISTINCT a.location_id AS a, b.location_id AS b FROM locations a JOIN locations b ON a.location_id <> b.location_id
  AND acos(least(1, greatest(-1, sin(radians(a.lat)) * sin(radians(b.lat))
        + cos(radians(a.lat)) * cos(radians(b.lat)) * cos(radians(a.lon - b.lon))))) * 6371 <= 500)
SELECT h.location_id, h.hour_start, h.avg_temp_f, COUNT(*) AS neighbours, AVG(o.avg_temp_f) AS neighbour_avg_f,
       h.avg_temp_f - AVG(o.avg_temp_f) AS difference_f
FROM h JOIN near ON near.a = h.location_id JOIN h o ON o.location_id = near.b AND o.hour_start = h.hour_start
GROUP BY h.location_id, h.hour_start, h.avg_temp_f
"""

RUN_CONDITIONS = f"""
WITH runs AS (SELECT DISTINCT location_id, time_bucket(INTERVAL 5 MINUTE, requested_at) AS run_start FROM weather_responses),
known AS (SELECT DISTINCT location_id, received_at, response_id, {_int('$.dt')} AS dt, json_extract_string(body, '$.weather[0].main') AS weather,
                 {_fahrenheit('$.main.temp')} AS temperature_f
          FROM (SELECT *, {REASON} AS reason FROM weather_responses) WHERE reason IS NULL)
SELECT r.location_id, r.run_start, k.response_id, to_timestamp(k.dt) AS observed_at, k.weather, k.temperature_f,
       CAST(epoch(r.run_start) AS BIGINT) + 300 - k.dt AS age_s
FROM runs r LEFT JOIN known k ON k.location_id = r.location_id AND k.received_at < r.run_start + INTERVAL 5 MINUTE
QUALIFY row_number() OVER (PARTITION BY r.location_id, r.run_start ORDER BY k.dt DESC NULLS LAST, k.received_at DESC, k.response_id DESC) = 1
"""
