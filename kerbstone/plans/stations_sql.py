"""DuckDB SQL for the daily mean queries."""

from kerbstone.plans.vehicles_sql import to_utc

SERIES_KEYS = "location, measurement, field"
START = "TIMESTAMP '2026-02-08 15:00:00'"
STOP = "TIMESTAMP '2026-03-16 13:00:00'"

READINGS = f"""
WITH usable AS (
  SELECT DISTINCT {SERIES_KEYS}, timezone('UTC', {to_utc("ts")}) AS zoned, {to_utc("ts")} AS ts, value
  FROM station_readings WHERE isfinite(value))"""


def _filled_daily_mean_sql(first_boundary: str) -> str:
    return f"""{READINGS},
windows AS (
  SELECT {SERIES_KEYS}, greatest(boundary, {START}) AS window_start,
         least(boundary + INTERVAL 1 DAY, {STOP}) AS window_stop
  FROM (SELECT *, unnest(range({first_boundary}, {STOP}, INTERVAL 1 DAY)) AS boundary
        FROM (SELECT DISTINCT {SERIES_KEYS} FROM usable WHERE ts >= {START} AND ts < {STOP})))
SELECT w.*, count(value) AS readings, avg(value) AS mean_value
FROM windows w LEFT JOIN usable r
  ON (w.location, w.measurement, w.field) = (r.location, r.measurement, r.field)
 AND ts >= window_start AND ts < window_stop
GROUP BY ALL"""


DAILY_MEAN_UTC = f"""{READINGS}
SELECT {SERIES_KEYS}, ts::DATE::TIMESTAMP AS window_start, (ts::DATE + 1)::TIMESTAMP AS window_stop,
       count(*) AS readings, avg(value) AS mean_value
FROM usable GROUP BY ALL"""

DAILY_MEAN_FILLED = _filled_daily_mean_sql("TIMESTAMP '2026-02-08'")

DAILY_MEAN_OFFSET = f"""
SELECT {SERIES_KEYS}, window_start, window_stop, (window_start + INTERVAL 9 HOUR)::DATE AS local_date,
       readings, mean_value
FROM ({_filled_daily_mean_sql(START)})"""

DAILY_MEAN_TIME_ZONE = f"""{READINGS},
dated AS (
  SELECT *, timezone(time_zone, zoned)::DATE AS local_date
  FROM (SELECT *, unnest(['Asia/Seoul', 'America/Los_Angeles']) AS time_zone FROM usable)),
days AS (
  SELECT {SERIES_KEYS}, time_zone,
         unnest(generate_series(min(local_date), max(local_date), INTERVAL 1 DAY))::DATE local_date
  FROM dated GROUP BY {SERIES_KEYS}, time_zone)
SELECT {SERIES_KEYS}, time_zone, local_date,
       {to_utc("timezone(time_zone, local_date::TIMESTAMP)")} AS window_start,
       {to_utc("timezone(time_zone, (local_date + 1)::TIMESTAMP)")} AS window_stop,
       count(value) AS readings, avg(value) AS mean_value
FROM days LEFT JOIN dated USING ({SERIES_KEYS}, time_zone, local_date) GROUP BY ALL"""

DAILY_MEAN_STREAM = f"""{READINGS}
SELECT {SERIES_KEYS}, timezone('Asia/Seoul', zoned)::DATE AS local_date, count(*) AS readings,
       avg(value) AS mean_value
FROM usable GROUP BY ALL"""

DAILY_MEAN_ZONE_GAP = f"""
SELECT {SERIES_KEYS}, calendar_date, utc_mean, local_mean,
       coalesce(abs(utc_mean - local_mean) > 1e-6, true) AS differs
FROM (SELECT *, window_start::DATE AS calendar_date, mean_value AS utc_mean FROM ({DAILY_MEAN_UTC}))
FULL JOIN (SELECT *, local_date AS calendar_date, mean_value AS local_mean
           FROM ({DAILY_MEAN_STREAM})) USING ({SERIES_KEYS}, calendar_date)"""
