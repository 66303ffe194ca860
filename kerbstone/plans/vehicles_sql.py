"""DuckDB SQL for the raw telemetry queries, plus shared SQL fragments.

All timestamps are timezone-naive and in UTC.
"""

NOW = "TIMESTAMP '2026-03-16 00:00:00'"


def to_utc(column: str) -> str:
    return f"make_timestamp(epoch_us({column}))"


def floor_timestamp(column: str, seconds: int | str) -> str:
    return f"time_bucket(to_seconds({seconds}), {column}, TIMESTAMP '1970-01-01')"


def trim_sql(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def instant(expr: str) -> str:
    iso_pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
    zoned = rf"""CASE WHEN regexp_full_match({expr}, '{iso_pattern}') THEN {expr} || 'Z'
                      WHEN regexp_full_match({expr}, '{iso_pattern}(Z|[+-]\d\d:\d\d)') THEN {expr} END"""
    return to_utc(f"TRY_CAST({zoned} AS TIMESTAMPTZ)")


def json_object(expr: str) -> str:
    return f"CASE WHEN json_valid({expr}) THEN if(json_type({expr}) = 'OBJECT', {expr}, NULL) END"


def json_text(document: str, path: str) -> str:
    return f"if(json_type({document}, '{path}') = 'VARCHAR', {document} ->> '{path}', NULL)"


def json_number(document: str, path: str) -> str:
    numeric_text = (
        rf"regexp_extract({document} ->> '{path}', '^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?$')"
    )
    return f"TRY_CAST({numeric_text} AS DOUBLE)"


def is_nonempty_object(document: str, path: str) -> str:
    return f"coalesce(len(json_keys({document}, '{path}')) > 0, false)"


def _sensor_field(*aliases: str) -> str:
    paths = [f"$.sensor_data.{name}" for name in aliases]
    cases = (
        f"WHEN json_exists(doc, '{path}') THEN {json_number('doc', path)}"
        for path in paths
    )
    return f"CASE {' '.join(cases)} ELSE 0 END"


POINTS = f"""
SELECT DISTINCT vehicle_id, {to_utc("ts")} AS ts, field, if(isfinite(value), value, NULL) AS value,
       {to_utc("written_at")} AS written_at
FROM sensor_points WHERE measurement = 'vehicle-sensors'"""


def wide_readings_sql(points_sql: str) -> str:
    return f"""
SELECT vehicle_id, ts,
       any_value(value) FILTER (field = 'speed') AS speed,
       any_value(value) FILTER (field = 'acceleration') AS acceleration,
       any_value(value) FILTER (field = 'obstacle_distance') AS obstacle_distance,
       trunc(any_value(value) FILTER (field = 'lidar_points'))::BIGINT AS lidar_points
FROM ({points_sql}) WHERE field IN ('speed', 'acceleration', 'obstacle_distance', 'lidar_points')
GROUP BY vehicle_id, ts"""


SENSOR_READINGS_WIDE = wide_readings_sql(POINTS)

ENVELOPES = f"""
SELECT *, {instant("timestamp_text")} AS ts FROM (
  SELECT *, coalesce({json_text("doc", "$.event_id")}, 'unknown') AS event_id,
         coalesce({json_text("doc", "$.vehicle_id")}, 'unknown') AS vehicle_id,
         {json_text("doc", "$.timestamp")} AS timestamp_text,
         {is_nonempty_object("doc", "$.sensor_data")} AS has_sensor,
         {is_nonempty_object("doc", "$.media_data.camera_frames")} AS has_images,
         {is_nonempty_object("doc", "$.media_data.audio")} AS has_audio
  FROM (SELECT *, {json_object("value")} AS doc FROM vehicle_messages))"""

SENSOR_INGEST_STREAM = f"""
SELECT vehicle_id, ts,
       {_sensor_field("speed", "speed_kmh")} AS speed,
       {_sensor_field("acceleration", "acceleration_mps2")} AS acceleration,
       {_sensor_field("obstacle_distance", "obstacle_distance_m")} AS obstacle_distance,
       trunc({_sensor_field("lidar_points")})::BIGINT AS lidar_points,
       message_id
FROM ({ENVELOPES}) WHERE ts IS NOT NULL AND has_sensor
QUALIFY row_number() OVER (
  PARTITION BY vehicle_id, ts ORDER BY received_at DESC, message_id DESC) = 1"""

# Stored media documents. The formatting of `body` may vary, so it is compared as parsed JSON.
MEDIA_DOCUMENTS = f"""
SELECT concat_ws('/', media_type, vehicle_id, replace(timestamp_text[:10], '-', '/'),
                 event_id || '.json') AS object_key,
       media_type, vehicle_id, event_id, timestamp_text, message_id,
       json_object('event_id', event_id, 'vehicle_id', vehicle_id, 'timestamp', timestamp_text,
                   'media_type', media_type,
                   member, json_extract(doc, '$.media_data.' || member))::VARCHAR AS body
FROM (WITH envelopes AS ({ENVELOPES})
      SELECT *, 'images' AS media_type, 'camera_frames' AS member FROM envelopes WHERE has_images
      UNION ALL SELECT *, 'audio', 'audio' FROM envelopes WHERE has_audio)
WHERE ts IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY object_key ORDER BY received_at DESC, message_id DESC) = 1"""

# All messages with a valid event id and timestamp. Deduplication may keep any one per event.
EVENT_MESSAGES = f"""
SELECT event_id, vehicle_id, ts, message_id, value FROM ({ENVELOPES})
WHERE ts IS NOT NULL AND json_type(doc, '$.event_id') = 'VARCHAR'"""

EVENT_ENVELOPE_PARSE = f"""
SELECT message_id, event_id, vehicle_id,
       coalesce({json_text("doc", "$.scenario")}, 'normal') AS scenario, ts,
       {json_number("doc", "$.sensor_data.gps.latitude")} AS latitude,
       {json_number("doc", "$.sensor_data.gps.longitude")} AS longitude,
       {json_text("doc", "$.context.weather")} AS weather,
       coalesce(list_sort(list_where(
         json_keys(doc, '$.sensor_data.sensor_status'),
         [status IS NOT DISTINCT FROM 'failed'
          FOR status IN json_extract_string(doc, '$.sensor_data.sensor_status.*')])),
         []) AS failed_sensors,
       coalesce(list_sort(json_keys(doc, '$.media_data.camera_frames')), []) AS cameras,
       has_sensor, has_audio
FROM ({ENVELOPES}) WHERE doc IS NOT NULL"""

INGEST_OUTCOME_REPORT = f"""
SELECT message_key, count(*) AS messages, count(*) - count(doc) AS bad_json,
       count(doc) - count(ts) AS bad_time, count(ts) AS accepted,
       count(ts) FILTER (has_sensor) AS with_sensor,
       count(ts) FILTER (has_images) AS with_images,
       count(ts) FILTER (has_audio) AS with_audio
FROM ({ENVELOPES}) GROUP BY message_key"""

EVENT_PUBLISH_ROUNDTRIP = f"""
SELECT vehicle_id AS message_key, vehicle_id || '@' || epoch_us(ts) AS event_id, *
FROM ({SENSOR_READINGS_WIDE})"""

BACKFILL_GRID = f"""
SELECT vehicle_id, ts, row_number() OVER (ORDER BY ts, vehicle_id) - 1 AS slot,
       ['normal', 'heavy_traffic', 'pedestrian_nearby', 'sensor_missing',
        'emergency_vehicle'][slot % 5 + 1] AS scenario
FROM (SELECT vehicle_id,
             unnest(generate_series({NOW} - INTERVAL 1 DAY, {NOW}, INTERVAL 10 MINUTE)) AS ts
      FROM (SELECT DISTINCT {trim_sql("message_key")} AS vehicle_id FROM vehicle_messages)
      WHERE vehicle_id <> '')"""

BACKFILL_PUBLISH_JOB = f"""
SELECT vehicle_id, count(*) AS planned, count(*) AS published, 0::BIGINT AS failed,
       min(ts) AS first_ts, max(ts) AS last_ts,
       sum([42, 18, 24, 32, 55][slot % 5 + 1])::DOUBLE AS speed_sum,
       sum([0.2, -0.8, -1.8, 0, -2.5][slot % 5 + 1])::DOUBLE AS acceleration_sum,
       sum([65, 9, 6.5, 22, 18][slot % 5 + 1])::DOUBLE AS obstacle_distance_sum,
       sum([1300, 980, 1050, 0, 1180][slot % 5 + 1])::BIGINT AS lidar_points_sum
FROM ({BACKFILL_GRID}) GROUP BY vehicle_id"""

_NON_NULL_POINTS = f"SELECT DISTINCT vehicle_id, field, ts, value FROM ({POINTS}) WHERE value IS NOT NULL"

SENSOR_RANGE_SCAN = f"""
SELECT *, (row_number() OVER (PARTITION BY vehicle_id, field ORDER BY ts))::INT AS point_number
FROM ({_NON_NULL_POINTS}) WHERE ts >= {NOW} - INTERVAL 7 DAY AND ts < {NOW}
QUALIFY point_number <= 1000"""

# The exact counts that the daily activity report approximates.
EXACT_DAILY_ACTIVITY = f"""
SELECT {to_utc("ts")}::DATE AS event_date, count(*) AS row_count,
       count(DISTINCT vehicle_id) AS vehicles, count(DISTINCT (vehicle_id, ts)) AS readings
FROM sensor_points WHERE measurement = 'vehicle-sensors' GROUP BY event_date"""

RAW_STORE_STATUS = f"""
SELECT count(*) AS sensor_values, count(DISTINCT (vehicle_id, ts)) AS sensor_readings,
       count(*) FILTER (ts >= {NOW} - INTERVAL 1 HOUR AND ts < {NOW}) AS sensor_values_last_hour,
       (SELECT count(*) FROM media_objects WHERE object_path ^@ 'raw/images/') AS image_objects,
       (SELECT count(*) FROM media_objects WHERE object_path ^@ 'raw/audio/') AS audio_objects
FROM ({_NON_NULL_POINTS})"""

LISTED_OBJECTS = r"""
SELECT split_part(object_path, '/', 2) AS media_type, split_part(object_path, '/', 3) AS vehicle_id,
       object_path[5:] AS uri, body
FROM media_objects WHERE regexp_full_match(object_path, 'raw/(images|audio)/[^/]+/.*\.json', 's')"""

MEDIA_METADATA_RESOLVE = f"""
WITH listed AS (SELECT uri, split_part(uri, '/', -1) AS file FROM ({LISTED_OBJECTS})),
candidates AS (
  SELECT uri, unnest([1, 2, 3, 4, 5, 6]) AS priority,
         unnest(['raw/' || uri, 'features/' || uri, 'features/media_metadata/' || file,
                 'features/' || file, 'raw/metadata/' || file, 'raw/' || file]) AS resolved_path
  FROM listed),
winners AS (
  SELECT uri, priority, resolved_path, body
  FROM candidates JOIN media_objects ON object_path = resolved_path
  WHERE {is_nonempty_object(json_object("body"), "$")}
  QUALIFY row_number() OVER (PARTITION BY uri ORDER BY priority) = 1)
SELECT uri, priority, resolved_path, body FROM listed LEFT JOIN winners USING (uri)"""
