"""Validate logged feature requests and resolve their time windows and requested features."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.features.registry import ENTITY_KEY, TIME, WINDOW, ViewFrames
from kerbstone.features.retrieval import (
    DEFAULT_SPAN,
    PROBE_SPAN,
    attach_features,
    get_feature_times,
)
from kerbstone.functions.strings import is_blank
from kerbstone.functions.times import MICROSECOND, instant, shift_time, in_time_range
from kerbstone.operators.as_of import History, as_of_join
from kerbstone.operators.intervals import count_within
from kerbstone.operators.validation import with_violations
from kerbstone.sources.scratch import checkpointed

DEFAULT_INTERVAL_MINUTES = 10
MAX_INTERVAL_MINUTES = 1440


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add `start_time`, `end_time`, `violations` and `valid`, and fill in the default interval."""
    parsed_requests = requests.withColumns(
        {
            "start_time": instant("trim(start_date)"),
            "end_time": instant("trim(end_date)"),
            "interval_minutes": F.expr(
                f"coalesce(interval_minutes, {DEFAULT_INTERVAL_MINUTES})"
            ),
        }
    )
    return with_violations(
        parsed_requests,
        {
            "vehicle_blank": is_blank(ENTITY_KEY),
            "bad_start": F.expr("start_date <> '' AND start_time IS NULL"),
            "bad_end": F.expr("end_date <> '' AND end_time IS NULL"),
            "start_after_end": F.expr("start_time > end_time"),
            "bad_interval": F.expr(
                f"interval_minutes NOT BETWEEN 1 AND {MAX_INTERVAL_MINUTES}"
            ),
        },
    )


def resolve_windows(requests: DataFrame, views: ViewFrames) -> DataFrame:
    """Resolve each valid request's time window and count its timeline rows as of the request time.

    A missing end defaults to the request time floored to its interval or, if the start is also
    missing, to the vehicle's latest event time. A missing start defaults to a day before the end.
    """
    timeline = checkpointed(get_feature_times(views).distinct())
    valid_requests = (
        validate_requests(requests)
        .filter("valid")
        .select(
            "request_id",
            ENTITY_KEY,
            "requested_at",
            "start_time",
            "end_time",
            "interval_minutes",
        )
    )
    history = History("newest", timeline, PROBE_SPAN)
    windows = (
        as_of_join(valid_requests, [history], ENTITY_KEY, "requested_at", TIME, WINDOW)
        .selectExpr(
            "*",
            f"""CASE
                  WHEN end_time IS NOT NULL THEN end_time
                  WHEN start_time IS NULL THEN coalesce(newest.{TIME}, requested_at)
                  ELSE timestamp_micros(unix_micros(requested_at)
                         - pmod(unix_micros(requested_at), interval_minutes * 60000000L))
                END AS window_end""",
        )
        .select(
            "request_id",
            ENTITY_KEY,
            F.coalesce("start_time", shift_time("window_end", -DEFAULT_SPAN)).alias(
                "window_start"
            ),
            "window_end",
            shift_time("least(window_end, requested_at)", MICROSECOND).alias("stop"),
        )
    )
    return count_within(
        windows, timeline, ENTITY_KEY, TIME, "window_start", "stop"
    ).selectExpr("request_id", "window_start", "window_end", "events AS timeline_rows")


def build_request_drilldown(
    requests: DataFrame, views: ViewFrames, now: datetime
) -> DataFrame:
    """Return one row per request and non-null requested feature, for requests up to `now`.

    Features are referenced as `feature` or `view:feature`; a null list selects all features.
    """
    past_requests = requests.filter(in_time_range("requested_at", None, now)).select(
        "request_id", ENTITY_KEY, "requested_at", "features"
    )
    stack_args = [
        f"'{view.name}', '{name}', double({name})"
        for view in views
        for name in view.feature_names
    ]
    return (
        attach_features(past_requests, views, "requested_at")
        .selectExpr(
            *past_requests.columns,
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (feature_view, feature, value)",
        )
        .filter(
            """value IS NOT NULL
               AND (features IS NULL
                    OR arrays_overlap(features, array(feature, feature_view || ':' || feature)))"""
        )
        .drop("features")
    )
