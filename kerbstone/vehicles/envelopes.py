"""Parse JSON envelopes from the vehicle event topic and split them by payload type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from kerbstone.functions.json_text import (
    COUNT,
    OBJECT_KEYS,
    NUMBER,
    OBJECT,
    TEXT,
    JsonField,
    parse_json_fields,
)
from kerbstone.functions.times import instant
from kerbstone.vehicles.readings import FIELD_TYPES

# The names producers use for each sensor field, in order of precedence.
FIELD_ALIASES = {
    "speed": ("speed", "speed_kmh"),
    "acceleration": ("acceleration", "acceleration_mps2"),
    "obstacle_distance": ("obstacle_distance", "obstacle_distance_m"),
    "lidar_points": ("lidar_points",),
}

ENVELOPE_FIELDS = (
    JsonField("sent_event_id", "$.event_id", TEXT),
    JsonField("sent_vehicle_id", "$.vehicle_id", TEXT),
    JsonField("sent_scenario", "$.scenario", TEXT),
    JsonField("timestamp_text", "$.timestamp", TEXT),
    JsonField("sensor_data", "$.sensor_data", OBJECT_KEYS),
    *(
        JsonField(
            f"sent_{name}",
            f"$.sensor_data.{name}",
            COUNT if data_type == "bigint" else NUMBER,
        )
        for field, data_type in FIELD_TYPES.items()
        for name in FIELD_ALIASES[field]
    ),
    JsonField("latitude", "$.sensor_data.gps.latitude", NUMBER),
    JsonField("longitude", "$.sensor_data.gps.longitude", NUMBER),
    JsonField("sensor_status", "$.sensor_data.sensor_status", MapType(TEXT, TEXT)),
    JsonField("camera_frames", "$.media_data.camera_frames", OBJECT),
    JsonField("camera_names", "$.media_data.camera_frames", OBJECT_KEYS),
    JsonField("audio", "$.media_data.audio", OBJECT),
    JsonField("audio_names", "$.media_data.audio", OBJECT_KEYS),
    JsonField("weather", "$.context.weather", TEXT),
)


def parse_envelopes(messages: DataFrame) -> DataFrame:
    """Add the parsed envelope fields and a `rejection` reason, which is null for valid messages.

    Consumers select what they need and Spark prunes the other conversions.
    """
    return (
        parse_json_fields(messages, "value", ENVELOPE_FIELDS)
        .withColumn("ts", instant("timestamp_text"))
        .selectExpr(
            "*",
            "coalesce(sent_event_id, 'unknown') AS event_id",
            "coalesce(sent_vehicle_id, 'unknown') AS vehicle_id",
            "coalesce(sent_scenario, 'normal') AS scenario",
            "(size(sensor_data) > 0) IS TRUE AS has_sensor",
            "(size(camera_names) > 0) IS TRUE AS has_images",
            "(size(audio_names) > 0) IS TRUE AS has_audio",
            "CASE WHEN NOT is_object THEN 'bad_json' WHEN ts IS NULL THEN 'bad_time' END rejection",
        )
    )


def extract_event_details(envelopes: DataFrame, *extra_cols: str) -> DataFrame:
    """Select each envelope's position, sensor health, cameras and context, plus `extra_cols`."""
    return envelopes.selectExpr(
        "message_id",
        "event_id",
        "vehicle_id",
        "scenario",
        "ts",
        "latitude",
        "longitude",
        "weather",
        """coalesce(sort_array(map_keys(map_filter(sensor_status, (k, v) -> v = 'failed'))),
                    array()) AS failed_sensors""",
        "coalesce(sort_array(camera_names), array()) AS cameras",
        "has_sensor",
        "has_audio",
        *extra_cols,
    )


def with_sensor_fields(envelopes: DataFrame) -> DataFrame:
    """Add the four sensor fields. Missing fields default to 0; null or invalid values are null."""

    def build_value_expr(name: str, data_type: str) -> str:
        if data_type == "bigint":
            return f"sent_{name}"
        # Parsed numbers are decimals, which have no -0.0, so re-parse zeros from the raw JSON.
        signed = f"try_cast(get_json_object(value, '$.sensor_data.{name}') AS double)"
        return f"if(sent_{name} = 0 AND {signed} = 0, {signed}, sent_{name})"

    def resolve_aliases(field: str, data_type: str) -> str:
        cases = " ".join(
            f"WHEN array_contains(sensor_data, '{name}') THEN {build_value_expr(name, data_type)}"
            for name in FIELD_ALIASES[field]
        )
        return f"CASE {cases} ELSE 0 END AS {field}"

    return envelopes.selectExpr(
        "*", *(resolve_aliases(*field) for field in FIELD_TYPES.items())
    )


def with_documents(envelopes: DataFrame) -> DataFrame:
    """Add `documents`, an array of each envelope's camera and audio metadata documents.

    Object keys use the date reported by the vehicle, without converting it to UTC.
    """

    def build_doc_expr(media_type: str, field: str) -> str:
        date_path = "replace(left(timestamp_text, 10), '-', '/')"
        header = f"""to_json(struct(event_id, vehicle_id, timestamp_text AS timestamp,
                                  '{media_type}' AS media_type))"""
        return f"""if(has_{media_type}, struct(
            concat_ws('/', '{media_type}', vehicle_id, {date_path}, event_id || '.json') AS object_key,
            '{media_type}' AS media_type,
            try_cast(left(timestamp_text, 10) AS date) AS day,
            trim(TRAILING '}}' FROM {header}) || ',"{field}":' || {field} || '}}' AS body), NULL)"""

    documents = f"array({build_doc_expr('images', 'camera_frames')}, {build_doc_expr('audio', 'audio')})"
    return envelopes.selectExpr("*", f"array_compact({documents}) AS documents")


def build_outcome_report(envelopes: DataFrame) -> DataFrame:
    """Per message key, count rejected messages by reason and accepted messages by payload type."""
    is_accepted = "rejection IS NULL"
    return envelopes.groupBy("message_key").agg(
        F.expr("count(*) AS messages"),
        F.expr("count_if(rejection = 'bad_json') AS bad_json"),
        F.expr("count_if(rejection = 'bad_time') AS bad_time"),
        F.expr(f"count_if({is_accepted}) AS accepted"),
        *(
            F.expr(
                f"count_if({is_accepted} AND has_{payload_type}) AS with_{payload_type}"
            )
            for payload_type in ("sensor", "images", "audio")
        ),
    )
