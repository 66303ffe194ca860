"""DuckDB SQL for the online store, risk scoring and training dataset queries."""

from kerbstone.plans.features_sql import (
    FEATURE_REBUILD_MERGE,
    FEATURE_COLUMNS,
    FIRST_BUILD,
    FEATURE_TO_VIEW,
    POINT_IN_TIME_ALL_VIEWS,
    REQUEST_TIMES,
    SECOND_BUILD,
    VIEW_FEATURES,
    VIEW_CTES,
    as_of_join_sql,
    sensor_view_sql,
    thinned,
    view_ctes_sql,
)
from kerbstone.plans.vehicles_sql import (
    MEDIA_DOCUMENTS,
    NOW,
    POINTS,
    SENSOR_INGEST_STREAM,
    floor_timestamp,
    trim_sql,
    to_utc,
    wide_readings_sql,
)


def _risk_scores_sql(source_sql: str) -> str:
    return f"""
SELECT *,
       CASE WHEN avg_speed_10s > 60 THEN 0.25 WHEN avg_speed_10s > 40 THEN 0.15
            ELSE 0 END::DOUBLE AS speed_points,
       CASE WHEN obstacle_distance_min < 10 THEN 0.4 WHEN obstacle_distance_min < 20 THEN 0.25
            WHEN obstacle_distance_min < 30 THEN 0.1 ELSE 0 END::DOUBLE AS obstacle_points,
       coalesce(pedestrian_count * 0.15::DOUBLE, 0) AS pedestrian_points,
       if(siren_detected, 0.2, 0)::DOUBLE AS siren_points,
       coalesce(sensor_missing_rate * 0.3, 0) AS missing_points,
       least((speed_points + obstacle_points + pedestrian_points + siren_points + missing_points)
             / 1.5, 1) AS risk_score,
       CASE WHEN round(risk_score, 9) >= 0.7 THEN 'HIGH'
            WHEN round(risk_score, 9) >= 0.4 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
FROM ({source_sql})"""


def _predictions_sql(source_sql: str, passthrough_cols: str) -> str:
    inputs_sql = f"""
SELECT {passthrough_cols}, coalesce(avg_speed_10s, 0) AS avg_speed_10s,
       coalesce(obstacle_distance_min, 100) AS obstacle_distance_min,
       coalesce(sensor_missing_rate, 0) AS sensor_missing_rate,
       coalesce(pedestrian_count, 0) AS pedestrian_count,
       coalesce(siren_detected, false) AS siren_detected
FROM ({source_sql})"""
    return f"""
SELECT {passthrough_cols}, avg_speed_10s, obstacle_distance_min, sensor_missing_rate, pedestrian_count,
       siren_detected, round(risk_score::DECIMAL(18, 9), 4)::DOUBLE AS risk_score, risk_level
FROM ({_risk_scores_sql(inputs_sql)})"""


def _latest_view_rows_sql(lookback_hours: int) -> str:
    """Return SQL for the latest row per vehicle and view within `lookback_hours` before NOW."""
    vehicles_sql = f"SELECT DISTINCT vehicle_id, {NOW} AS now FROM timeline"
    return f"""
SELECT * EXCLUDE (now) FROM ({as_of_join_sql(vehicles_sql, "now", lookback_hours)})
WHERE coalesce(sensor_timestamp, image_timestamp, audio_timestamp) IS NOT NULL"""


MATERIALIZE_INCREMENTAL = VIEW_CTES + _latest_view_rows_sql(24 + 168)
MATERIALIZE_STREAM = VIEW_CTES + _latest_view_rows_sql(2000 * 8766)

ONLINE_FEATURE_LOOKUP = f"""
WITH catalog AS (
  SELECT unnest({list(FEATURE_TO_VIEW)}) AS name,
         unnest({[f"{view}_features:{name}" for name, view in FEATURE_TO_VIEW.items()]}) AS ref,
         unnest([0, 0, 100, 0, 0, NULL, NULL, NULL, NULL, NULL]) AS fallback),
items AS (
  SELECT request_id, vehicle_id, unnest(asked) AS item, unnest(range(len(asked))) AS item_index
  FROM (SELECT *, coalesce(features, {list(FEATURE_TO_VIEW)}) AS asked FROM feature_requests))
SELECT request_id, item_index::INT AS item_index, coalesce(ref, item) AS feature_ref,
       ref IS NOT NULL AS known, online.vehicle_id IS NOT NULL AS found,
       if(found, CASE name {" ".join(f"WHEN '{name}' THEN {name}::DOUBLE" for name in FEATURE_TO_VIEW)} END,
          fallback) AS value
FROM items LEFT JOIN catalog ON item IN (name, ref)
LEFT JOIN ({MATERIALIZE_INCREMENTAL}) online ON online.vehicle_id = items.vehicle_id"""

FEATURE_STORE_STATUS = f"""{VIEW_CTES}
SELECT vehicle_id,
       max(event_timestamp) FILTER (event_timestamp BETWEEN {NOW} - INTERVAL 24 HOUR AND {NOW})
         AS latest_timestamp,
       date_diff('second', latest_timestamp, {NOW}) AS age_seconds,
       CASE WHEN age_seconds > 600 THEN 'stale' WHEN age_seconds <= 600 THEN 'healthy'
            ELSE 'unknown' END AS freshness,
       bool_or(event_timestamp BETWEEN {NOW} - INTERVAL 192 HOUR AND {NOW}) AS online_available,
       {NOW} AS materialized_until
FROM timeline GROUP BY vehicle_id"""


def _latest_per_vehicle_sql(source_sql: str) -> str:
    return f"""SELECT * FROM ({source_sql})
               QUALIFY event_timestamp = max(event_timestamp) OVER (PARTITION BY vehicle_id)"""


_MATERIALIZED_ROWS = f"""{FIRST_BUILD} UNION ALL
SELECT * FROM ({SECOND_BUILD}) WHERE event_timestamp > {NOW} - INTERVAL 1 DAY"""

_FEATURES_DIFFER = " OR ".join(
    f"abs(offline.{f} - online.{f}) > 1e-6" for f in VIEW_FEATURES["sensor"]
)

ONLINE_OFFLINE_SKEW = f"""
SELECT vehicle_id, offline.event_timestamp AS offline_timestamp,
       online.event_timestamp AS online_timestamp,
       date_diff('second', online_timestamp, offline_timestamp) AS lag_seconds,
       CASE WHEN lag_seconds IS NULL THEN 'missing' WHEN lag_seconds > 0 THEN 'behind'
            WHEN {_FEATURES_DIFFER} THEN 'changed' ELSE 'equal' END AS status
FROM ({_latest_per_vehicle_sql(FEATURE_REBUILD_MERGE)}) offline
LEFT JOIN ({_latest_per_vehicle_sql(_MATERIALIZED_ROWS)}) online USING (vehicle_id)"""

RISK_RULE_SCORES = f"""
SELECT request_id, speed_points, obstacle_points, pedestrian_points, siren_points, missing_points,
       risk_score, risk_level
FROM ({_risk_scores_sql(POINT_IN_TIME_ALL_VIEWS)})"""

_KNOWN_OR_REQUESTED_VEHICLES = f"""
SELECT * FROM ({MATERIALIZE_INCREMENTAL})
FULL JOIN (SELECT DISTINCT vehicle_id FROM feature_requests WHERE {trim_sql("vehicle_id")} <> '')
  USING (vehicle_id)"""

RISK_PREDICT_BATCH = _predictions_sql(_KNOWN_OR_REQUESTED_VEHICLES, "vehicle_id")

RISK_PREDICT_STREAM = f"""
SELECT request_id, answers.*
FROM feature_requests JOIN ({RISK_PREDICT_BATCH}) answers USING (vehicle_id)
WHERE {trim_sql("vehicle_id")} <> ''"""

_FEATURES_FROM_EVENTS = f"""
{view_ctes_sql(SENSOR_INGEST_STREAM, f"SELECT *, object_key AS uri FROM ({MEDIA_DOCUMENTS})")}
SELECT *, greatest(sensor_timestamp, image_timestamp, audio_timestamp) AS latest_timestamp
FROM ({_latest_view_rows_sql(168)})"""

EVENTS_TO_RISK_END_TO_END = _predictions_sql(
    _FEATURES_FROM_EVENTS, "vehicle_id, latest_timestamp"
)


def _build_from_events_sql(built_at: str, arrival_filter: str) -> str:
    """Return SQL that builds all feature views from the messages matching `arrival_filter`."""
    start = f"{built_at} - INTERVAL 168 HOUR"
    readings_sql = (
        f"FROM ({SENSOR_INGEST_STREAM}) WHERE ts >= {start} AND ts < {built_at}"
    )
    return f"""
WITH vehicle_messages AS (FROM main.vehicle_messages WHERE {arrival_filter})
FROM ({view_ctes_sql(readings_sql, f"SELECT *, object_key AS uri FROM ({MEDIA_DOCUMENTS})")}
SELECT {built_at} AS built_at, feature_view, vehicle_id, event_timestamp,
       coalesce(image_uri, audio_uri) AS uri, {FEATURE_COLUMNS}
FROM (SELECT 'sensor_features' AS feature_view, * FROM sensor
      UNION ALL BY NAME SELECT 'image_features' AS feature_view, * FROM image
      UNION ALL BY NAME SELECT 'audio_features' AS feature_view, * FROM audio)
WHERE event_timestamp BETWEEN {start} AND {built_at})"""


_YESTERDAY = f"({NOW} - INTERVAL 1 DAY)"

CONSUMER_FEATURE_BUILD = f"""
({_build_from_events_sql(_YESTERDAY, f"{to_utc('received_at')} <= {_YESTERDAY}")})
UNION ALL ({_build_from_events_sql(NOW, "true")})"""


def _served_value_sql(view: str, column: str) -> str:
    return f"last({column} ORDER BY event_timestamp, uri) FILTER (feature_view = '{view}_features')"


_DEFAULTS = dict(zip(VIEW_FEATURES["sensor"], (0, 0, 100, 0, 0)))
_SERVED_TIMES = ", ".join(
    f"{_served_value_sql(v, 'event_timestamp')} AS {v}_timestamp" for v in VIEW_FEATURES
)
_SERVED_FEATURES = ", ".join(
    f"if(found, {_served_value_sql(view, name)}, {_DEFAULTS.get(name, 'NULL')}) AS {name}"
    for name, view in FEATURE_TO_VIEW.items()
)

ONLINE_STORE_SERVING = f"""
SELECT materialized_until, asked.vehicle_id, count(feature_view) > 0 AS found, {_SERVED_TIMES},
       {_SERVED_FEATURES}
FROM (SELECT DISTINCT vehicle_id, unnest([{_YESTERDAY}, {NOW}]) AS materialized_until
      FROM feature_requests WHERE {trim_sql("vehicle_id")} <> '') asked
LEFT JOIN (FROM ({CONSUMER_FEATURE_BUILD})
           WHERE built_at = {_YESTERDAY} OR event_timestamp > {_YESTERDAY}) taken
  ON asked.vehicle_id = taken.vehicle_id AND built_at <= materialized_until
GROUP BY materialized_until, asked.vehicle_id"""

_LAST_WEEK = (
    f"FROM timeline WHERE event_timestamp BETWEEN {NOW} - INTERVAL 168 HOUR AND {NOW}"
)

TRAINING_DATASET = f"""{VIEW_CTES}
SELECT vehicle_id, event_timestamp, {FEATURE_COLUMNS}, risk_score, risk_level,
       'synthetic_rule_v1' AS label_source
FROM ({_risk_scores_sql(as_of_join_sql(thinned(_LAST_WEEK, 60), "event_timestamp"))})"""

TRAINING_EXPORT_SUMMARY = f"""
SELECT risk_level, count(*) AS row_count, count(DISTINCT vehicle_id) AS vehicle_count,
       count(*) / sum(count(*)) OVER () AS share, avg(risk_score) AS mean_score,
       {" + ".join(f"count(*) - count({name})" for name in FEATURE_TO_VIEW)} AS null_cells,
       max(event_timestamp) AS last_timestamp
FROM ({TRAINING_DATASET}) GROUP BY risk_level"""


def _replay_ctes_sql(cte_name: str, source_filter: str) -> str:
    """Return CTEs ending in `cte_name` that score each request on rows matching `source_filter`."""
    request_points_sql = (
        f"SELECT * REPLACE (request_id AS vehicle_id) FROM {cte_name}_sensor"
    )
    as_of_ctes = "".join(
        f"""
{cte_name}_{view} AS (
  SELECT * FROM asked JOIN {view}_sources USING (vehicle_id)
  WHERE {source_filter} AND event_timestamp BETWEEN requested_at - INTERVAL 168 HOUR AND requested_at
  QUALIFY rank() OVER (PARTITION BY request_id ORDER BY event_timestamp DESC, uri DESC) = 1),"""
        for view in VIEW_FEATURES
    )
    features_sql = f"""
SELECT asked.request_id, {FEATURE_COLUMNS},
       {", ".join(f"{view[0]}.event_timestamp AS {view}_timestamp" for view in VIEW_FEATURES)}
FROM asked LEFT JOIN ({sensor_view_sql(wide_readings_sql(request_points_sql))}) s ON s.vehicle_id = asked.request_id
LEFT JOIN {cte_name}_image i USING (request_id) LEFT JOIN {cte_name}_audio a USING (request_id)"""
    return f"{as_of_ctes} {cte_name} AS ({_risk_scores_sql(features_sql)})"


def _documents_with_write_time_sql(view: str) -> str:
    return f"""SELECT {view}.*, {view}_uri AS uri, {to_utc("written_at")} AS written_at
               FROM {view} JOIN media_objects ON object_path = 'raw/' || {view}_uri"""


_LEAKAGE_CHECKS = ", ".join(
    f"""if(request_id IN (SELECT request_id FROM offline_{view} WHERE written_at > requested_at),
           ['{view}_features'], [])"""
    for view in VIEW_FEATURES
)

FEATURE_LEAKAGE_AUDIT = f"""{VIEW_CTES}, asked AS ({REQUEST_TIMES}),
sensor_sources AS (
  SELECT vehicle_id, ts, field, {floor_timestamp("ts", 10)} AS event_timestamp, '' AS uri,
         max(value) AS value, min(written_at) AS written_at
  FROM ({POINTS}) WHERE field IN ('speed', 'acceleration', 'obstacle_distance', 'lidar_points')
  GROUP BY ALL),
image_sources AS ({_documents_with_write_time_sql("image")}), audio_sources AS ({_documents_with_write_time_sql("audio")}),
{_replay_ctes_sql("known", "written_at <= requested_at")}, {_replay_ctes_sql("offline", "true")}
SELECT request_id, known.sensor_timestamp, known.image_timestamp, known.audio_timestamp,
       flatten([{_LEAKAGE_CHECKS}]) AS leaked_views,
       known.risk_score AS known_score, known.risk_level AS known_level,
       offline.risk_score AS offline_score, offline.risk_level AS offline_level
FROM known JOIN offline USING (request_id)"""
