"""DuckDB SQL for building feature views and retrieving features."""

from kerbstone.plans.vehicles_sql import (
    LISTED_OBJECTS,
    NOW,
    POINTS,
    SENSOR_READINGS_WIDE,
    floor_timestamp,
    is_nonempty_object,
    instant,
    json_number,
    json_object,
    json_text,
    trim_sql,
    to_utc,
    wide_readings_sql,
)

VIEW_FEATURES = {
    "sensor": [
        "avg_speed_10s",
        "accel_std_10s",
        "obstacle_distance_min",
        "lidar_point_count",
        "sensor_missing_rate",
    ],
    "image": ["object_count", "pedestrian_count", "lane_detect_score"],
    "audio": ["noise_level", "siren_detected"],
}
FEATURE_TO_VIEW = {
    name: view for view, names in VIEW_FEATURES.items() for name in names
}
FEATURE_COLUMNS = ", ".join(FEATURE_TO_VIEW)


def _raw_windows_sql(readings: str) -> str:
    return f"""
SELECT vehicle_id, {floor_timestamp("ts", 10)} AS event_timestamp, avg(speed) AS avg_speed_10s,
       stddev_samp(acceleration) AS accel_std_10s, min(obstacle_distance) AS obstacle_distance_min,
       sum(lidar_points)::BIGINT AS lidar_point_count, count(*) AS readings,
       [count(speed), count(acceleration), count(obstacle_distance), count(lidar_points)] AS sent
FROM ({readings}) GROUP BY vehicle_id, event_timestamp"""


def sensor_view_sql(readings: str) -> str:
    return f"""
SELECT vehicle_id, event_timestamp, greatest(avg_speed_10s, 0) AS avg_speed_10s,
       greatest(accel_std_10s, 0) AS accel_std_10s,
       greatest(obstacle_distance_min, 0) AS obstacle_distance_min,
       greatest(lidar_point_count, 0) AS lidar_point_count,
       coalesce(list_avg([(readings - n) / readings FOR n IN sent IF n > 0]), 1)
         AS sensor_missing_rate
FROM ({_raw_windows_sql(readings)})"""


def _timestamped_documents_sql(documents: str, media_type: str) -> str:
    return f"""
SELECT *, {floor_timestamp(instant("stamp"), 10)} AS event_timestamp FROM (
  SELECT *, {json_text("doc", "$.timestamp")} AS stamp FROM (
    SELECT vehicle_id, uri, {json_object("body")} AS doc
    FROM ({documents}) WHERE media_type = '{media_type}'))"""


def image_view_sql(documents: str) -> str:
    def frame_values_sql(field: str, sql_func: str = "") -> str:
        return f"[{sql_func}(coalesce({json_number('f', '$.' + field)}, 0)) FOR f IN frames]"

    return f"""
SELECT vehicle_id, uri AS image_uri, event_timestamp,
       coalesce(if(aggregated, list_sum({frame_values_sql("objects_detected", "trunc")}),
                   json_array_length(doc, '$.detected_objects')), 0)::BIGINT AS object_count,
       coalesce(if(aggregated, list_sum({frame_values_sql("pedestrians", "trunc")}),
                   len([c FOR c IN json_extract_string(doc, '$.detected_objects[*].class')
                        IF c = 'pedestrian'])), 0)::BIGINT AS pedestrian_count,
       coalesce(CASE WHEN aggregated THEN list_avg({frame_values_sql("lane_confidence")})
                     WHEN json_type(doc, '$.lane_detection') = 'OBJECT'
                       THEN {json_number("doc", "$.lane_detection.confidence")}
                     ELSE {json_number("doc", "$.lane_confidence")} END, 0) AS lane_detect_score
FROM (SELECT *, {is_nonempty_object("doc", "$.camera_frames")} AS aggregated,
             [f FOR f IN json_extract(doc, '$.camera_frames.*') IF json_type(f) = 'OBJECT'] frames
      FROM ({_timestamped_documents_sql(documents, "images")}))
WHERE event_timestamp IS NOT NULL"""


def audio_view_sql(documents: str) -> str:
    return f"""
SELECT vehicle_id, uri AS audio_uri, event_timestamp,
       coalesce({json_number("doc", "$.noise_level")}, {json_number("doc", "$.audio.noise_level")},
                {json_number("doc", "$.audio.noise_level_db")}, 0) AS noise_level,
       coalesce(list_contains(json_extract_string(doc, '$.events_detected[*].class'), 'siren')
                OR json_extract(doc, '$.audio.siren_detected')::VARCHAR = 'true', false)
         AS siren_detected
FROM ({_timestamped_documents_sql(documents, "audio")}) WHERE event_timestamp IS NOT NULL"""


def view_ctes_sql(readings: str, documents: str) -> str:
    """Build the `sensor`, `image`, `audio`, `view_rows` and `timeline` CTEs."""
    return f"""
WITH sensor AS MATERIALIZED (SELECT *, '' AS sensor_uri FROM ({sensor_view_sql(readings)})),
image AS MATERIALIZED ({image_view_sql(documents)}),
audio AS MATERIALIZED ({audio_view_sql(documents)}),
view_rows AS (
  SELECT 'sensor_features' AS feature_view, vehicle_id, event_timestamp FROM sensor
  UNION ALL SELECT 'image_features', vehicle_id, event_timestamp FROM image
  UNION ALL SELECT 'audio_features', vehicle_id, event_timestamp FROM audio),
timeline AS (SELECT DISTINCT vehicle_id, event_timestamp FROM view_rows)"""


def as_of_join_sql(entity_rows: str, time_col: str, ttl_hours: int = 168) -> str:
    """Left join `entity_rows` to each view's latest row as of `time_col`, within `ttl_hours`."""
    joins, timestamp_exprs, feature_exprs = [], [], []
    for view, names in VIEW_FEATURES.items():
        joins.append(
            f"""
ASOF LEFT JOIN (SELECT * FROM {view} QUALIFY row_number() OVER (
                  PARTITION BY vehicle_id, event_timestamp ORDER BY {view}_uri DESC) = 1) {view}_row
  ON asked.vehicle_id = {view}_row.vehicle_id AND asked.{time_col} >= {view}_row.event_timestamp"""
        )
        within_ttl = f"{view}_row.event_timestamp >= asked.{time_col} - INTERVAL {ttl_hours} HOUR"
        timestamp_exprs.append(
            f"if({within_ttl}, {view}_row.event_timestamp, NULL) AS {view}_timestamp"
        )
        feature_exprs += [
            f"if({within_ttl}, {view}_row.{name}, NULL) AS {name}" for name in names
        ]
    return f"SELECT asked.*, {', '.join(timestamp_exprs + feature_exprs)} FROM ({entity_rows}) asked {''.join(joins)}"


def thinned(timeline: str, bucket_minutes: int) -> str:
    return f"""
SELECT vehicle_id, event_timestamp, count(*) OVER (PARTITION BY vehicle_id) > 5000 AS thinned
FROM ({timeline})
QUALIFY NOT thinned OR event_timestamp = max(event_timestamp) OVER (
  PARTITION BY vehicle_id, {floor_timestamp("event_timestamp", bucket_minutes * 60)})"""


VIEW_CTES = view_ctes_sql(SENSOR_READINGS_WIDE, LISTED_OBJECTS)
FLEET = f"SELECT vehicle_id FROM sensor_points UNION SELECT vehicle_id FROM ({LISTED_OBJECTS})"

SENSOR_FEATURES = sensor_view_sql(SENSOR_READINGS_WIDE)
SENSOR_FEATURES_LIVE = SENSOR_FEATURES
SENSOR_FEATURES_STREAM = SENSOR_FEATURES
IMAGE_FEATURES = image_view_sql(LISTED_OBJECTS)
AUDIO_FEATURES = audio_view_sql(LISTED_OBJECTS)

SENSOR_FEATURE_CORRECTIONS = f"""
SELECT * FROM (
  SELECT vehicle_id, event_timestamp,
         unnest(['avg_speed_10s', 'obstacle_distance_min', 'lidar_point_count']) AS feature,
         unnest([avg_speed_10s, obstacle_distance_min, lidar_point_count]) AS raw_value,
         0::DOUBLE AS corrected_value, readings
  FROM ({_raw_windows_sql(SENSOR_READINGS_WIDE)}))
WHERE raw_value < 0"""

FEATURE_DOWNSAMPLE = f"""
SELECT vehicle_id, bucket_start, event_timestamp, {", ".join(VIEW_FEATURES["sensor"])},
       count(*) OVER bucket AS source_rows
FROM (SELECT *, {floor_timestamp("event_timestamp", 600)} AS bucket_start FROM ({SENSOR_FEATURES}))
WINDOW bucket AS (PARTITION BY vehicle_id, bucket_start)
QUALIFY event_timestamp = max(event_timestamp) OVER bucket"""


def _vehicles_missing_media_sql(media_type: str) -> str:
    return f"""({FLEET}) EXCEPT SELECT vehicle_id FROM ({LISTED_OBJECTS})
               WHERE media_type = '{media_type}' AND {is_nonempty_object(json_object("body"), "$")}"""


MEDIA_FALLBACK_ROWS = f"""
SELECT vehicle_id, 'image_features' AS feature_view, 'mock_image' AS uri, {NOW} AS event_timestamp,
       5::BIGINT AS object_count, 2::BIGINT AS pedestrian_count, 0.85::DOUBLE AS lane_detect_score,
       NULL::DOUBLE AS noise_level, NULL::BOOLEAN AS siren_detected
FROM ({_vehicles_missing_media_sql("images")})
UNION ALL
SELECT vehicle_id, 'audio_features', 'mock_audio', {NOW}, NULL, NULL, NULL, 65, false
FROM ({_vehicles_missing_media_sql("audio")})"""

FEATURE_BUILD_JOB = f"""{VIEW_CTES},
stored AS (
  SELECT * FROM view_rows
  WHERE event_timestamp BETWEEN {NOW} - INTERVAL 168 HOUR AND {NOW}
    AND NOT (feature_view = 'sensor_features' AND event_timestamp = {NOW}))
SELECT vehicle_id, feature_view, count(event_timestamp) AS row_count,
       min(event_timestamp) AS first_timestamp, max(event_timestamp) AS last_timestamp,
       count(event_timestamp) > 0 AS built
FROM (SELECT vehicle_id,
             unnest(['sensor_features', 'image_features', 'audio_features']) AS feature_view
      FROM ({FLEET}))
LEFT JOIN stored USING (vehicle_id, feature_view)
GROUP BY vehicle_id, feature_view"""


def _nightly_build_sql(built_at: str) -> str:
    available_points = f"""SELECT * FROM ({POINTS}) WHERE written_at <= {built_at}
                AND ts >= {built_at} - INTERVAL 168 HOUR AND ts < {built_at}"""
    return f"SELECT *, {built_at} AS built_at FROM ({sensor_view_sql(wide_readings_sql(available_points))})"


FIRST_BUILD = _nightly_build_sql(f"({NOW} - INTERVAL 1 DAY)")
SECOND_BUILD = _nightly_build_sql(NOW)

FEATURE_REBUILD_MERGE = f"""
SELECT *, (count(*) OVER same_window)::INT AS builds FROM ({FIRST_BUILD} UNION ALL {SECOND_BUILD})
WINDOW same_window AS (PARTITION BY vehicle_id, event_timestamp)
QUALIFY built_at = max(built_at) OVER same_window"""

FEATURE_CATALOG_COVERAGE = VIEW_CTES + " UNION ALL ".join(f"""
SELECT '{view}_features' AS feature_view, 'vehicle' AS entity, 'vehicle_id' AS join_key,
       168 AS ttl_hours, {[f"{view}_features:{name}" for name in names]} AS feature_refs,
       count(*) AS row_count, count(DISTINCT vehicle_id) AS vehicle_count,
       min(event_timestamp) AS first_timestamp, max(event_timestamp) AS last_timestamp
FROM {view}""" for view, names in VIEW_FEATURES.items())

ENTITY_TIMELINE = VIEW_CTES + thinned("FROM timeline", 60)

_LATEST_DAY_TIMELINE = f"""
SELECT vehicle_id, event_timestamp FROM timeline
JOIN (SELECT vehicle_id, max(event_timestamp) AS newest FROM timeline
      WHERE event_timestamp BETWEEN {NOW} - INTERVAL 30 DAY AND {NOW} GROUP BY vehicle_id)
  USING (vehicle_id)
WHERE event_timestamp BETWEEN newest - INTERVAL 24 HOUR AND newest"""

HISTORICAL_FEATURES = f"""{VIEW_CTES}
SELECT vehicle_id, event_timestamp, {FEATURE_COLUMNS}
FROM ({as_of_join_sql(thinned(_LATEST_DAY_TIMELINE, 10), "event_timestamp")})"""

_HOURLY_GRID = f"""
SELECT vehicle_id,
       unnest(generate_series({NOW} - INTERVAL 1 DAY, {NOW}, INTERVAL 1 HOUR)) AS event_timestamp
FROM (SELECT DISTINCT vehicle_id FROM timeline)"""

HOURLY_FEATURE_GRID = f"""{VIEW_CTES}
SELECT vehicle_id, event_timestamp, {FEATURE_COLUMNS} FROM ({as_of_join_sql(_HOURLY_GRID, "event_timestamp")})
WHERE coalesce(sensor_timestamp, image_timestamp, audio_timestamp) IS NOT NULL"""

REQUEST_TIMES = f"""
SELECT request_id, vehicle_id, {to_utc("requested_at")} AS requested_at FROM feature_requests"""

POINT_IN_TIME_ALL_VIEWS = f"{VIEW_CTES} {as_of_join_sql(REQUEST_TIMES, 'requested_at')}"

POINT_IN_TIME_JOIN = f"""
SELECT request_id, vehicle_id, requested_at, sensor_timestamp AS feature_timestamp,
       {", ".join(VIEW_FEATURES["sensor"])}
FROM ({POINT_IN_TIME_ALL_VIEWS})"""

_UNPIVOTED_FEATURES = " UNION ALL ".join(
    f"""SELECT '{view}_features' AS feature_view, '{name}' AS feature,
               event_timestamp::DATE AS seen_on, {name}::DOUBLE AS value FROM {view}"""
    for name, view in FEATURE_TO_VIEW.items()
)

FEATURE_DRIFT_REPORT = f"""{VIEW_CTES}, cells AS ({_UNPIVOTED_FEATURES}),
compared AS (
  SELECT *, seen_on = event_date AS today
  FROM cells JOIN (SELECT DISTINCT feature, seen_on AS event_date FROM cells) USING (feature)
  WHERE event_date - seen_on BETWEEN 0 AND 7),
gaps AS (
  SELECT *, sum(today::INT) OVER below / sum(today::INT) OVER whole
            - sum(1 - today::INT) OVER below / nullif(sum(1 - today::INT) OVER whole, 0) AS gap
  FROM compared
  WINDOW whole AS (PARTITION BY event_date, feature),
         below AS (PARTITION BY event_date, feature ORDER BY round(value, 9)))
SELECT event_date, feature_view, feature, count(*) FILTER (today) AS day_rows,
       count(*) FILTER (NOT today) AS baseline_rows, avg(value) FILTER (today) AS day_mean,
       avg(value) FILTER (NOT today) AS baseline_mean, max(abs(gap)) AS distance
FROM gaps GROUP BY ALL"""

FEATURE_NULL_PROFILE = f"""
SELECT requested_at::DATE AS request_date, count(*) AS requests,
       count(sensor_timestamp) AS sensor_rows, count(image_timestamp) AS image_rows,
       count(audio_timestamp) AS audio_rows, count(*) FILTER (filled = 0) AS empty_rows,
       [{", ".join(f"count(*) - count({name})" for name in FEATURE_TO_VIEW)}] AS null_counts,
       min(filled) AS filled_min, median(filled)::DOUBLE AS filled_median, max(filled) AS filled_max
FROM (SELECT *, {" + ".join(f"({name} IS NOT NULL)::INT" for name in FEATURE_TO_VIEW)} AS filled
      FROM ({POINT_IN_TIME_ALL_VIEWS}))
GROUP BY request_date"""

FEATURE_DRILLDOWN = f"""
SELECT cells.* FROM (
  SELECT request_id, vehicle_id, requested_at,
         unnest({[f"{view}_features" for view in FEATURE_TO_VIEW.values()]}) AS feature_view,
         unnest({list(FEATURE_TO_VIEW)}) AS feature,
         unnest([{", ".join(f"{name}::DOUBLE" for name in FEATURE_TO_VIEW)}]) AS value
  FROM ({POINT_IN_TIME_ALL_VIEWS}) WHERE requested_at <= {NOW}) cells
JOIN feature_requests USING (request_id)
WHERE value IS NOT NULL AND (features IS NULL OR list_contains(features, feature)
                             OR list_contains(features, feature_view || ':' || feature))"""

REQUEST_VALIDATION = f"""
SELECT request_id, start_time, end_time, minutes AS interval_minutes,
       [name FOR name IN [
          if(coalesce({trim_sql("vehicle_id")}, '') = '', 'vehicle_blank', NULL),
          if(start_date <> '' AND start_time IS NULL, 'bad_start', NULL),
          if(end_date <> '' AND end_time IS NULL, 'bad_end', NULL),
          if(start_time > end_time, 'start_after_end', NULL),
          if(minutes < 1 OR minutes > 1440, 'bad_interval', NULL)
        ] IF name IS NOT NULL] AS violations,
       len(violations) = 0 AS valid
FROM (SELECT *, {instant("trim(start_date, ' ')")} AS start_time,
             {instant("trim(end_date, ' ')")} AS end_time, coalesce(interval_minutes, 10) AS minutes
      FROM feature_requests)"""

REQUEST_WINDOW_RESOLVE = f"""{VIEW_CTES},
ends AS (
  SELECT *, CASE
    WHEN end_time IS NOT NULL THEN end_time
    WHEN start_time IS NOT NULL THEN {floor_timestamp("requested_at", "interval_minutes * 60")}
    ELSE coalesce((SELECT max(event_timestamp) FROM timeline
                   WHERE vehicle_id = asked.vehicle_id AND event_timestamp
                     BETWEEN requested_at - INTERVAL 30 DAY AND requested_at), requested_at)
    END AS window_end
  FROM ({REQUEST_TIMES}) asked JOIN ({REQUEST_VALIDATION}) USING (request_id) WHERE valid),
windows AS (SELECT *, coalesce(start_time, window_end - INTERVAL 24 HOUR) AS window_start FROM ends)
SELECT request_id, window_start, window_end,
       (SELECT count(*) FROM timeline WHERE vehicle_id = windows.vehicle_id
          AND event_timestamp BETWEEN window_start AND window_end
          AND event_timestamp <= requested_at) AS timeline_rows
FROM windows"""
