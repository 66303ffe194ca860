"""Build feature views from raw readings and documents and write them to the offline store."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.features.media import (
    parse_and_validate_features,
    fallback_rows,
    extract_media_features,
)
from kerbstone.features.offline import OfflineStore, TimeRange
from kerbstone.features.registry import (
    ENTITY_KEY,
    MEDIA_VIEWS,
    SENSOR,
    TIME,
    VIEWS,
    WINDOW,
    FeatureView,
    ViewFrames,
)
from kerbstone.features.sensor import sensor_features
from kerbstone.functions.strings import parse_list
from kerbstone.functions.times import (
    as_utc,
    at,
    floor_instant,
    parse_instant,
    in_time_range,
)
from kerbstone.session import cached, run_concurrently
from kerbstone.vehicles.readings import filter_vehicles

LOOKBACK = timedelta(hours=168)


@dataclass(frozen=True)
class Build:
    """The time range and vehicles for a build. `None` means an open bound or all vehicles.

    With `fallback`, vehicles without readable metadata get a placeholder row. This produces
    synthetic data, so it is disabled by default.
    """

    built_at: datetime
    start: datetime | None = None
    end: datetime | None = None
    vehicles: Sequence[str] | None = None
    fallback: bool = False

    def __post_init__(self):
        if self.start and self.end and as_utc(self.start) > as_utc(self.end):
            raise ValueError("a build cannot start after its end")

    @property
    def span(self) -> TimeRange:
        return self.start, self.end

    @classmethod
    def from_text(
        cls,
        now: datetime,
        vehicles: str | None = None,
        start: str | None = None,
        end: str | None = None,
        fallback: bool = False,
    ) -> Build:
        """Parse job parameters. `end` defaults to `now`, and `start` to `LOOKBACK` before the end.

        The default start is floored to a window boundary so that the first window is complete.
        """
        end_time = parse_instant(end) if end else now
        start_time = (
            parse_instant(start)
            if start
            else floor_instant(end_time - LOOKBACK, WINDOW)
        )
        return cls(now, start_time, end_time, parse_list(vehicles), fallback)


def compute_views(readings: DataFrame, documents: DataFrame) -> ViewFrames:
    """Compute all views from raw data without storing them, for jobs that read them only once."""
    media_views = {
        view: extract_media_features(documents, view) for view in MEDIA_VIEWS
    }
    return {SENSOR: sensor_features(readings), **media_views}


def build_views(
    store: OfflineStore, readings: DataFrame, documents: DataFrame, build: Build
) -> None:
    """Build and store all views concurrently, with one job per view covering all vehicles."""
    run_concurrently(
        store.spark,
        partial(build_sensor_view, store, readings, build),
        *(
            partial(build_media_view, store, v, documents, readings, build)
            for v in MEDIA_VIEWS
        ),
    )


def build_sensor_view(store: OfflineStore, readings: DataFrame, build: Build) -> None:
    """Compute and store sensor features for readings with start <= ts < end."""
    in_range_df = readings.filter(
        in_time_range("ts", build.start, build.end, include_end=False)
    )
    store.write(
        SENSOR, sensor_features(in_range_df), build.built_at, build.vehicles, build.span
    )


def build_media_view(
    store: OfflineStore,
    view: FeatureView,
    documents: DataFrame,
    vehicles: DataFrame,
    build: Build,
) -> None:
    """Store media features with start <= event_timestamp <= end and quarantine invalid documents."""
    with cached(
        parse_and_validate_features(filter_vehicles(documents, build.vehicles), view)
    ) as parsed_df:
        features_df = parsed_df.filter("rejection IS NULL").filter(
            in_time_range(TIME, build.start, build.end)
        )
        features_df = features_df.select(*view.columns)
        if build.fallback:
            fallback_df = fallback_rows(
                vehicles, documents, build.end or build.built_at
            )
            view_fallback_df = fallback_df.filter(f"feature_view = '{view.name}'")
            features_df = features_df.union(
                view_fallback_df.withColumnRenamed("uri", view.uri).select(
                    *view.columns
                )
            )
        store.write(view, features_df, build.built_at, build.vehicles, build.span)
        store.set_aside(view, parsed_df.filter("rejection IS NOT NULL"), build.built_at)


def build_report(store: OfflineStore, vehicles: DataFrame, build: Build) -> DataFrame:
    """Summarize the rows stored for the build date per vehicle and view, including zero counts."""
    expected_df = filter_vehicles(vehicles, build.vehicles).select(
        ENTITY_KEY,
        F.explode(F.lit([view.name for view in VIEWS])).alias("feature_view"),
        at(None),
    )
    stored_dfs = [
        store.read(view, build.vehicles, as_utc(build.built_at).date()).selectExpr(
            ENTITY_KEY, f"'{view.name}' AS feature_view", TIME
        )
        for view in VIEWS
    ]
    return (
        reduce(DataFrame.union, [*stored_dfs, expected_df])
        .groupBy(ENTITY_KEY, "feature_view")
        .agg(
            F.expr(f"count({TIME}) AS row_count"),
            F.expr(f"min({TIME}) AS first_timestamp"),
            F.expr(f"max({TIME}) AS last_timestamp"),
            F.expr(f"count({TIME}) > 0 AS built"),
        )
    )
