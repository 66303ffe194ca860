"""Read camera and audio metadata from the object store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.json_text import OBJECT_KEYS, JsonField, parse_json_fields
from kerbstone.operators.skew import salted_join
from kerbstone.sources.scratch import checkpointed

# Current objects are stored under raw/<media type>/<vehicle>/ and end in .json.
IS_CURRENT_OBJECT = r"object_path RLIKE r'(?s)^raw/(images|audio)/[^/]+/.*\.json\z'"

# Legacy metadata locations, in lookup order.
LEGACY_LOCATIONS = (
    ("features/", "uri"),
    ("features/media_metadata/", "file_name"),
    ("features/", "file_name"),
    ("raw/metadata/", "file_name"),
    ("raw/", "file_name"),
)


def select_current_documents(objects: DataFrame, *extra_cols: str) -> DataFrame:
    """Select `media_type`, `vehicle_id`, `uri`, `body` and `extra_cols` for current objects."""
    return objects.filter(
        f"startswith(object_path, 'raw/') AND {IS_CURRENT_OBJECT}"
    ).selectExpr(
        "split_part(object_path, '/', 2) AS media_type",
        "split_part(object_path, '/', 3) AS vehicle_id",
        "substring(object_path, 5) AS uri",
        "body",
        *extra_cols,
    )


def with_readable_flag(df: DataFrame) -> DataFrame:
    """Add `readable`, which is true if `body` is a non-empty JSON object."""
    parsed = parse_json_fields(df, "body", [JsonField("members", "$", OBJECT_KEYS)])
    return parsed.selectExpr(*df.columns, "(size(members) > 0) IS TRUE AS readable")


def get_distinct_vehicles(points: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the distinct vehicle ids across the sensor and media stores."""
    return points.select("vehicle_id").union(documents.select("vehicle_id")).distinct()


def resolve_metadata(objects: DataFrame) -> DataFrame:
    """Resolve each current object's body, falling back to the first readable legacy location.

    Nearly all objects are readable and are never shuffled. A second scan finds the unreadable ones
    and the readable legacy objects. Their join is salted because many may share a file name.
    """
    current = with_readable_flag(select_current_documents(objects))
    readable_current = current.filter("readable").selectExpr(
        "uri", "1 AS priority", "'raw/' || uri AS resolved_path", "body"
    )
    legacy_paths = ", ".join(
        f"'{prefix}' || {column}" for prefix, column in LEGACY_LOCATIONS
    )
    unreadable_or_legacy = checkpointed(
        with_readable_flag(objects.select("object_path", "body"))
        .filter(f"readable != ({IS_CURRENT_OBJECT})")
        .selectExpr("object_path", "readable", "if(readable, body, NULL) AS body")
    )
    candidates = (
        select_current_documents(unreadable_or_legacy)
        .selectExpr("uri", "substring_index(uri, '/', -1) AS file_name")
        .selectExpr("uri", f"posexplode(array({legacy_paths})) AS (place, object_path)")
    )
    readable_legacy = unreadable_or_legacy.filter("readable")
    match_expr = "if(readable, struct(place + 2 AS priority, object_path AS resolved_path, body), NULL)"
    fallbacks = (
        salted_join(
            candidates, readable_legacy, ["object_path"], spread_by=["uri"], how="left"
        )
        .groupBy("uri")
        .agg(F.expr(f"min({match_expr}) AS best"))
        .select("uri", "best.*")
    )
    return readable_current.unionByName(fallbacks)


def recover_documents(objects: DataFrame) -> DataFrame:
    """Like `select_current_documents`, but recover unreadable bodies from legacy locations."""
    resolved = resolve_metadata(objects)
    return select_current_documents(
        resolved.selectExpr("'raw/' || uri AS object_path", "body")
    )
