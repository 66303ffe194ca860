"""Extract image and audio features from metadata documents in either of two layouts.

The aggregated layout has `camera_frames` or `audio`; the per-frame layout lists detections.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType

from kerbstone.features.registry import (
    AUDIO,
    IMAGE,
    ENTITY_KEY,
    MEDIA_VIEWS,
    TIME,
    WINDOW,
    FeatureView,
    to_sql_literal,
)
from kerbstone.functions.json_text import (
    COUNT,
    FLAG,
    NUMBER,
    TEXT,
    JsonField,
    parse_json_fields,
    struct_type,
)
from kerbstone.functions.times import at, floor_time, instant
from kerbstone.vehicles.media import with_readable_flag

FRAME_SCHEMA = struct_type(
    objects_detected=COUNT, pedestrians=COUNT, lane_confidence=NUMBER
)
DETECTIONS_SCHEMA = ArrayType(struct_type(**{"class": TEXT}))
TIMESTAMP = JsonField("timestamp_text", "$.timestamp", TEXT)

IMAGE_FIELDS = (
    TIMESTAMP,
    JsonField("camera_frames", "$.camera_frames", MapType(TEXT, FRAME_SCHEMA)),
    JsonField("detected_objects", "$.detected_objects", DETECTIONS_SCHEMA),
    JsonField("lane_detection", "$.lane_detection", struct_type(confidence=NUMBER)),
    JsonField("lane_confidence", "$.lane_confidence", NUMBER),
)
AUDIO_FIELDS = (
    TIMESTAMP,
    JsonField("flat_noise_level", "$.noise_level", NUMBER),
    JsonField("block_noise_level", "$.audio.noise_level", NUMBER),
    JsonField("block_noise_level_db", "$.audio.noise_level_db", NUMBER),
    JsonField("block_siren", "$.audio.siren_detected", FLAG),
    JsonField("events_detected", "$.events_detected", DETECTIONS_SCHEMA),
)


def _parse_image_features(documents: DataFrame) -> DataFrame:
    def sum_frames_sql(field: str, zero: str) -> str:
        return f"aggregate(frames.{field}, {zero}, (sum, x) -> try_add(sum, coalesce(x, 0)))"

    return (
        parse_json_fields(documents, "body", IMAGE_FIELDS)
        .selectExpr(
            "*",
            "size(camera_frames) > 0 AS aggregated",
            "array_compact(map_values(camera_frames)) AS frames",
            "coalesce(detected_objects.class, array()) AS classes",
        )
        .selectExpr(
            "*",
            f"if(aggregated, {sum_frames_sql('objects_detected', '0L')}, size(classes)) AS object_count",
            f"""if(aggregated, {sum_frames_sql("pedestrians", "0L")},
                   size(filter(classes, c -> c = 'pedestrian'))) AS pedestrian_count""",
            f"""coalesce(CASE
                  WHEN aggregated THEN try_divide({sum_frames_sql("lane_confidence", "0D")}, size(frames))
                  WHEN lane_detection IS NOT NULL THEN lane_detection.confidence
                  ELSE lane_confidence END, 0) AS lane_detect_score""",
        )
    )


def _parse_audio_features(documents: DataFrame) -> DataFrame:
    return parse_json_fields(documents, "body", AUDIO_FIELDS).selectExpr(
        "*",
        "coalesce(flat_noise_level, block_noise_level, block_noise_level_db, 0) AS noise_level",
        """(array_contains(events_detected.class, 'siren') OR block_siren) IS TRUE
           AS siren_detected""",
    )


_PARSERS = {IMAGE: _parse_image_features, AUDIO: _parse_audio_features}


def parse_and_validate_features(
    documents: DataFrame, view: FeatureView, *extra_cols: str
) -> DataFrame:
    """Return each document's view columns and `extra_cols`, with a `rejection` reason if invalid."""
    view_documents = documents.filter(f"media_type = '{view.media_type}'")
    # Use a generator so the timestamp is parsed once, not again by each filter on `rejection`.
    parsed_time = F.explode(F.array(instant("timestamp_text")))
    return (
        _PARSERS[view](
            view_documents.selectExpr(
                ENTITY_KEY, f"uri AS {view.uri}", "body", *extra_cols
            )
        )
        .withColumn("ts", parsed_time)
        .withColumn(TIME, floor_time("ts", WINDOW))
        .selectExpr(
            *view.columns,
            *extra_cols,
            """CASE WHEN NOT is_object THEN 'unreadable'
                    WHEN ts IS NULL THEN 'bad_time' END AS rejection""",
        )
    )


def extract_media_features(
    documents: DataFrame, view: FeatureView, *extra_cols: str
) -> DataFrame:
    """Return one row of image or audio features per valid document."""
    return (
        parse_and_validate_features(documents, view, *extra_cols)
        .filter("rejection IS NULL")
        .drop("rejection")
    )


def fallback_rows(
    vehicles: DataFrame, documents: DataFrame, now: datetime
) -> DataFrame:
    """Return a fallback row for each vehicle and media view that has no readable documents.

    `vehicles` may contain duplicate IDs. Vehicles that appear in `documents` are always considered.
    """
    document_coverage = with_readable_flag(documents).selectExpr(
        ENTITY_KEY, "if(readable, media_type, NULL) AS covered"
    )
    vehicle_coverage = (
        vehicles.select(ENTITY_KEY)
        .unionByName(document_coverage, allowMissingColumns=True)
        .groupBy(ENTITY_KEY)
        .agg(
            *(
                F.expr(f"any(covered <=> '{v.media_type}') AS has_{v.kind}")
                for v in MEDIA_VIEWS
            )
        )
    )

    def build_fallback_sql(view: FeatureView) -> str:
        values = ", ".join(
            f"{to_sql_literal(f.fallback if media_view is view else None, f.data_type)} AS {f.name}"
            for media_view in MEDIA_VIEWS
            for f in media_view.features
        )
        return f"""struct(NOT has_{view.kind} AS needed, '{view.name}' AS feature_view,
                          'mock_{view.kind}' AS uri, struct({values}) AS features)"""

    return (
        vehicle_coverage.selectExpr(
            ENTITY_KEY,
            f"inline(array({', '.join(map(build_fallback_sql, MEDIA_VIEWS))}))",
        )
        .filter("needed")
        .select(ENTITY_KEY, "feature_view", "uri", at(now).alias(TIME), "features.*")
    )
