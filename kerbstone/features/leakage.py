"""Audit point-in-time feature retrieval for data leakage.

Retrieval uses event time. However, a sensor window is labelled with its start time and data can
arrive days late, so a training row may contain values that were not available at prediction time.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.features.media import extract_media_features
from kerbstone.features.registry import (
    ENTITY_KEY,
    MEDIA_VIEWS,
    PREDICTION_INPUTS,
    SENSOR,
    TIME,
    VIEWS,
    WINDOW,
    FeatureView,
    ViewFrames,
)
from kerbstone.features.risk import with_risk
from kerbstone.features.sensor import clean_measures, build_window_aggregates
from kerbstone.functions.times import floor_time, micros
from kerbstone.operators.as_of import with_running_max_as_of
from kerbstone.sources.scratch import checkpointed
from kerbstone.vehicles.media import select_current_documents
from kerbstone.vehicles.readings import FIELDS, to_sparse_readings

BASES = ("known", "offline")


def build_version_history(points: DataFrame, objects: DataFrame) -> ViewFrames:
    """Return every version of each view's rows, with its `written_at` time and a `final` flag.

    A sensor window has one version per distinct write time, computed from running aggregates.
    """
    window_spec = f"PARTITION BY {ENTITY_KEY}, {TIME} ORDER BY written_at, ts"
    sensor_versions = (
        _group_reading_writes(points)
        .withColumn(TIME, floor_time("ts", WINDOW))
        .select(
            ENTITY_KEY,
            TIME,
            "written_at",
            *build_window_aggregates(
                "opens_reading", f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
            ),
            F.expr(f"lead(written_at) OVER ({window_spec}) AS next_write"),
        )
        .filter("NOT written_at <=> next_write")
    )
    documents = select_current_documents(objects, "written_at")
    media_versions = {
        view: extract_media_features(documents, view, "written_at")
        for view in MEDIA_VIEWS
    }
    return {
        SENSOR: clean_measures(
            sensor_versions, "written_at", "next_write IS NULL AS final"
        ),
        **{
            view: df.withColumn("final", F.lit(True))
            for view, df in media_versions.items()
        },
    }


def audit_leakage(requests: DataFrame, versions: ViewFrames) -> DataFrame:
    """Compare the features available at each request time with those from offline retrieval.

    Returns one row per request with the event times of the available rows, `leaked_views`, and
    the risk computed from both sets of features. A view has leaked if the row returned by offline
    retrieval was finalized after the request.
    """
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    candidates = checkpointed(
        reduce(union, (_build_join_candidates(view, versions[view]) for view in VIEWS))
    )
    request_times = requests.selectExpr("request_id", ENTITY_KEY, "requested_at AS at")
    ttl_exprs = (
        f"""if(unix_micros(at) - unix_micros({basis}_{view.kind}.{TIME}) <= {micros(view.ttl)},
               {basis}_{view.kind}, NULL) AS {basis}_{view.kind}"""
        for basis in BASES
        for view in VIEWS
    )
    df = with_running_max_as_of(request_times, candidates, ENTITY_KEY, "at").selectExpr(
        "request_id", "at", *ttl_exprs
    )
    for basis in BASES:
        input_cols = (
            f"{basis}_{view.kind}.{name}"
            for view in VIEWS
            for name in _get_input_names(view)
        )
        df = with_risk(df.select("*", *input_cols)).selectExpr(
            *df.columns, f"risk_score AS {basis}_score", f"risk_level AS {basis}_level"
        )
    leaked_views_sql = ", ".join(
        f"if(offline_{v.kind}.written_at > at, '{v.name}', NULL)" for v in VIEWS
    )
    return df.selectExpr(
        "request_id",
        *(f"known_{view.kind}.{TIME} AS {view.timestamp}" for view in VIEWS),
        f"array_compact(array({leaked_views_sql})) AS leaked_views",
        *(f"{basis}_{metric}" for basis in BASES for metric in ("score", "level")),
    )


def _group_reading_writes(points: DataFrame) -> DataFrame:
    """Return one row per reading and write time, with only the fields written at that time.

    Duplicate points use the earliest write time. A reading's fields are aggregated into one row
    before the shuffle and exploded into several only if their write times differ.
    """
    agg_templates = (
        "max({0}) AS {0}",
        "any(field = '{0}') AS has_{0}",
        "min(if(field = '{0}', written_at, NULL)) AS {0}_written",
    )
    earliest_write = f"least({', '.join(f'{field}_written' for field in FIELDS)})"
    # Default missing fields to the earliest write time so they do not produce an extra row.
    write_times = ", ".join(
        f"if(has_{field}, {field}_written, {earliest_write})" for field in FIELDS
    )
    distinct_write_times = f"sort_array(array_distinct(array({write_times})))"
    return (
        to_sparse_readings(points)
        .groupBy(ENTITY_KEY, "ts")
        .agg(
            *(
                F.expr(template.format(field))
                for field in FIELDS
                for template in agg_templates
            )
        )
        .selectExpr(
            "*", f"posexplode({distinct_write_times}) AS (writes_before, written_at)"
        )
        .selectExpr(
            ENTITY_KEY,
            "ts",
            "written_at",
            "if(writes_before = 0, 1, NULL) AS opens_reading",
            *(
                f"if({field}_written <=> written_at, {field}, NULL) AS {field}"
                for field in FIELDS
            ),
        )
    )


def _build_join_candidates(view: FeatureView, versions: DataFrame) -> DataFrame:
    """Build a view's candidate rows for the as-of join, with their effective time in `at`.

    Every version is a `known` candidate from the later of its event time and write time. Final
    versions are also `offline` candidates from their event time.
    """
    order_cols = [TIME, *([view.uri] if view.uri else []), "written_at"]
    return (
        versions.selectExpr(
            "*", f"struct({', '.join(order_cols + _get_input_names(view))}) AS version"
        )
        .selectExpr(
            ENTITY_KEY,
            f"""stack(2, greatest({TIME}, written_at), version, NULL,
                         if(final, {TIME}, NULL), NULL, version)
                AS (at, known_{view.kind}, offline_{view.kind})""",
        )
        .filter("at IS NOT NULL")
    )


def _get_input_names(view: FeatureView) -> list[str]:
    return [feature.name for feature in view.features if feature in PREDICTION_INPUTS]
