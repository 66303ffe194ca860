"""Point-in-time feature retrieval that prevents leakage of future values."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.features.offline import OfflineStore, TimeRange
from kerbstone.features.registry import (
    ENTITY_KEY,
    TIME,
    VIEWS,
    WINDOW,
    FeatureView,
    ViewFrames,
    get_views_by_name,
)
from kerbstone.functions.times import (
    MINUTE,
    as_utc,
    floor_instant,
    floor_time,
    micros,
    shift_time,
    in_time_range,
)
from kerbstone.operators.as_of import History, as_of_join, get_versions_as_of

log = logging.getLogger(__name__)

# Window length used when no start is given.
DEFAULT_SPAN = timedelta(hours=24)
# Lookback for finding the latest data when neither bound is given.
PROBE_SPAN = timedelta(days=30)


def get_feature_times(views: ViewFrames) -> DataFrame:
    """Return the vehicle and event time of every row in the views, including duplicates."""
    return reduce(
        DataFrame.union,
        (view_df.select(ENTITY_KEY, TIME) for view_df in views.values()),
    )


def entity_timeline(
    times_df: DataFrame, interval_minutes: int = 60, max_rows: int | None = None
) -> DataFrame:
    """Return the distinct event times for each vehicle.

    Vehicles with more than `max_rows` times are downsampled to the latest one per interval.
    """
    return _downsample_times(_bucket_times(times_df, interval_minutes), max_rows)


def attach_features(df: DataFrame, views: ViewFrames, time_column: str) -> DataFrame:
    """Add each view's event time and features as of `time_column`; unmatched rows get nulls."""
    joined_df = as_of_join(
        df, _build_histories(views), ENTITY_KEY, time_column, TIME, WINDOW
    )
    return joined_df.selectExpr(
        *df.columns,
        *(f"{view.kind}.{TIME} AS {view.timestamp}" for view in views),
        *_feature_columns(views),
    )


def get_historical_features(
    views: ViewFrames,
    now: datetime,
    start: datetime | None = None,
    end: datetime | None = None,
    interval_minutes: int = 10,
    max_rows: int | None = None,
) -> DataFrame:
    """Return point-in-time features at each vehicle's event times, up to `now`.

    Without bounds, each vehicle's window is the 24 hours up to its latest event. Every timestamp
    comes from a feature row, so no result row is empty. Vehicles that exceed `max_rows` are
    downsampled to the latest timestamp per interval, and the number of such vehicles is logged.
    """
    use_default_window = start is None and end is None
    start, end = _resolve_window(now, start, end, interval_minutes)
    buckets = _bucket_times(
        get_feature_times(views).filter(in_time_range(TIME, start, end)),
        interval_minutes,
    )
    timeline_df = _downsample_times(
        _filter_to_latest_day(buckets, now) if use_default_window else buckets, max_rows
    )
    if max_rows is not None and log.isEnabledFor(logging.INFO):
        downsampled_count = (
            timeline_df.filter("thinned").select(ENTITY_KEY).distinct().count()
        )
        log.info(
            "thinned %d vehicles that had more than %d moments",
            downsampled_count,
            max_rows,
        )
    joined_df = get_versions_as_of(
        timeline_df, _build_histories(views, start, end), ENTITY_KEY, TIME
    )
    return joined_df.selectExpr(ENTITY_KEY, TIME, *_feature_columns(views))


def load_historical_features(
    offline_store: OfflineStore,
    now: datetime,
    view_names: Sequence[str] | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    interval_minutes: int = 10,
    vehicles: Sequence[str] | None = None,
    max_rows: int | None = None,
) -> DataFrame:
    """Run `get_historical_features` on the store, skipping unknown views and corrupt files."""
    selected_views = get_views_by_name(view_names)
    time_range = get_required_time_range(
        now, start, end, interval_minutes, selected_views
    )
    if not selected_views:
        return offline_store.spark.createDataFrame(
            [], f"{ENTITY_KEY} string, {TIME} timestamp"
        )

    def retrieve_features(views: ViewFrames) -> DataFrame:
        return get_historical_features(
            views, now, start, end, interval_minutes, max_rows
        )

    return offline_store.retrieve(
        retrieve_features, selected_views, vehicles, time_range
    )


def get_required_time_range(
    now: datetime,
    start: datetime | None = None,
    end: datetime | None = None,
    interval_minutes: int = 10,
    views: Iterable[FeatureView] = VIEWS,
) -> TimeRange:
    """Return the event-time range to read, with the start extended by the TTL and window-aligned."""
    start, end = _resolve_window(now, start, end, interval_minutes)
    return (
        floor_instant(
            start - max((view.ttl for view in views), default=WINDOW), WINDOW
        ),
        end,
    )


def get_features_on_grid(
    views: ViewFrames,
    start: datetime,
    end: datetime,
    interval_minutes: int = 60,
    *,
    drop_empty: bool = True,
) -> DataFrame:
    """Sample vehicle features at fixed intervals from `start` to `end`, for charts and backtests."""
    start, end = _resolve_window(end, start, end, interval_minutes)
    steps_sql = f"sequence({micros(start)}L, {micros(end)}L, {micros(_interval(interval_minutes))}L)"
    grid_df = (
        get_feature_times(views)
        .select(ENTITY_KEY)
        .distinct()
        .selectExpr(ENTITY_KEY, f"explode({steps_sql}) AS step")
        .selectExpr(ENTITY_KEY, f"timestamp_micros(step) AS {TIME}")
    )
    joined_df = get_versions_as_of(
        grid_df, _build_histories(views, start, end), ENTITY_KEY, TIME
    )
    features = _feature_columns(views)
    if drop_empty:
        joined_df = joined_df.filter(
            " OR ".join(f"{feature} IS NOT NULL" for feature in features)
        )
    return joined_df.selectExpr(ENTITY_KEY, TIME, *features)


def _interval(minutes: int) -> timedelta:
    if minutes < 1:
        raise ValueError("the interval must be at least one minute")
    return minutes * MINUTE


def _bucket_times(times_df: DataFrame, interval_minutes: int) -> DataFrame:
    """Aggregate the distinct `times` and the `last_time` per vehicle and interval.

    Times are aligned to the feature grid, so the set size per bucket and the number of buckets in
    a vehicle's window partition are bounded by the time range, regardless of row count.
    """
    bucket = floor_time(TIME, _interval(interval_minutes)).alias("bucket")
    return times_df.groupBy(ENTITY_KEY, bucket).agg(
        F.expr(f"collect_set({TIME}) AS times"), F.expr(f"max({TIME}) AS last_time")
    )


def _filter_to_latest_day(buckets: DataFrame, now: datetime) -> DataFrame:
    """Keep each vehicle's latest 24 hours of data, dropping vehicles with none in `PROBE_SPAN`."""
    return (
        buckets.selectExpr(
            "*", f"max(last_time) OVER (PARTITION BY {ENTITY_KEY}) AS newest"
        )
        .withColumn("cutoff", shift_time("newest", -DEFAULT_SPAN))
        .filter(
            in_time_range("newest", now - PROBE_SPAN, None)
            & F.expr("last_time >= cutoff")
        )
        .withColumn("times", F.expr("filter(times, t -> t >= cutoff)"))
    )


def _downsample_times(buckets: DataFrame, max_rows: int | None) -> DataFrame:
    exceeds_max_rows = f"sum(size(times)) OVER (PARTITION BY {ENTITY_KEY}) > {max_rows}"
    flagged_df = buckets.withColumn(
        "thinned", F.expr("false" if max_rows is None else exceeds_max_rows)
    )
    return flagged_df.selectExpr(
        ENTITY_KEY, f"explode(if(thinned, array(last_time), times)) {TIME}", "thinned"
    )


def _resolve_window(
    now: datetime, start: datetime | None, end: datetime | None, interval_minutes: int
) -> tuple[datetime, datetime]:
    """Fill in missing window bounds and cap the end at `now`.

    Without bounds, the result covers every vehicle's default window.
    """
    if start and end and as_utc(start) > as_utc(end):
        raise ValueError("a window cannot start after its end")
    now = as_utc(now)
    interval = _interval(interval_minutes)
    if start is None and end is None:
        return now - PROBE_SPAN - DEFAULT_SPAN, now
    end = as_utc(end) if end else floor_instant(now, interval)
    return as_utc(start) if start else end - DEFAULT_SPAN, min(end, now)


def _build_histories(
    views: ViewFrames, start: datetime | None = None, end: datetime | None = None
) -> list[History]:
    """Build a `History` per view, pruning rows that cannot match between `start` and `end`."""
    return [
        History(
            view.kind,
            view_df.filter(in_time_range(TIME, start and start - view.ttl, end)),
            view.ttl,
            [view.uri] if view.uri else [],
        )
        for view, view_df in views.items()
    ]


def _feature_columns(views: ViewFrames) -> list[str]:
    return [f"{view.kind}.{name}" for view in views for name in view.feature_names]
