"""Feature view definitions: the single source of truth for builds, retrieval and serving."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

ENTITY = "vehicle"
ENTITY_KEY = "vehicle_id"
TIME = "event_timestamp"

# Every view's event_timestamp is aligned to a multiple of this duration since the epoch.
WINDOW = timedelta(seconds=10)

FeatureValue = float | int | bool


@dataclass(frozen=True)
class Feature:
    """A feature column and its default values for missing data.

    `prediction_default` is set if and only if the feature is a risk prediction input.
    `lookup_default` is served for vehicles missing from the online table. `fallback` populates the
    optional fallback row for a vehicle with no metadata.
    """

    name: str
    data_type: str
    description: str
    prediction_default: FeatureValue | None = None
    lookup_default: FeatureValue | None = None
    fallback: FeatureValue | None = None


@dataclass(frozen=True)
class FeatureView:
    """A group of features that are built together and expire `ttl` after their event time.

    A view with a `media_type` has one row per metadata document, identified by its URI; any other
    view has one row per vehicle and window.
    """

    kind: str
    features: tuple[Feature, ...]
    media_type: str | None = None
    ttl: timedelta = timedelta(hours=168)

    @property
    def name(self) -> str:
        return f"{self.kind}_features"

    @property
    def uri(self) -> str | None:
        return f"{self.kind}_uri" if self.media_type else None

    @property
    def timestamp(self) -> str:
        """Name of the view's event time column when joined with other views."""
        return f"{self.kind}_timestamp"

    @property
    def feature_names(self) -> list[str]:
        return [feature.name for feature in self.features]

    @property
    def refs(self) -> list[str]:
        return [f"{self.name}:{feature.name}" for feature in self.features]

    @property
    def row_key(self) -> list[str]:
        return [ENTITY_KEY, self.uri, TIME] if self.uri else [ENTITY_KEY, TIME]

    @property
    def columns(self) -> list[str]:
        return [*self.row_key, *self.feature_names]

    @property
    def schema(self) -> str:
        key_fields = [
            f"{name} {'timestamp' if name == TIME else 'string'}"
            for name in self.row_key
        ]
        return ", ".join(
            [*key_fields, *(f"{f.name} {f.data_type}" for f in self.features)]
        )


SENSOR = FeatureView(
    "sensor",
    (
        Feature(
            "avg_speed_10s",
            "double",
            "mean speed",
            prediction_default=0,
            lookup_default=0,
        ),
        Feature(
            "accel_std_10s",
            "double",
            "sample deviation of acceleration",
            lookup_default=0,
        ),
        Feature(
            "obstacle_distance_min",
            "double",
            "distance of the closest obstacle",
            prediction_default=100,
            lookup_default=100,
        ),
        Feature("lidar_point_count", "bigint", "lidar returns", lookup_default=0),
        Feature(
            "sensor_missing_rate",
            "double",
            "share of the expected values that were not sent",
            prediction_default=0,
            lookup_default=0,
        ),
    ),
)
IMAGE = FeatureView(
    "image",
    (
        Feature("object_count", "bigint", "objects seen by all cameras", fallback=5),
        Feature(
            "pedestrian_count",
            "bigint",
            "people seen",
            prediction_default=0,
            fallback=2,
        ),
        Feature(
            "lane_detect_score", "double", "confidence in the lane found", fallback=0.85
        ),
    ),
    media_type="images",
)
AUDIO = FeatureView(
    "audio",
    (
        Feature("noise_level", "double", "loudness around the vehicle", fallback=65.0),
        Feature(
            "siren_detected",
            "boolean",
            "any siren",
            prediction_default=False,
            fallback=False,
        ),
    ),
    media_type="audio",
)

VIEWS = (SENSOR, IMAGE, AUDIO)
MEDIA_VIEWS = tuple(view for view in VIEWS if view.media_type)
FEATURES = tuple(feature for view in VIEWS for feature in view.features)
FEATURE_NAMES = tuple(feature.name for feature in FEATURES)
PREDICTION_INPUTS = tuple(f for f in FEATURES if f.prediction_default is not None)

ViewFrames = Mapping[FeatureView, DataFrame]


def get_views_by_name(names: Iterable[str] | None) -> tuple[FeatureView, ...]:
    """Return the named views (all if `None`) in registry order, ignoring unknown names."""
    requested_names = None if names is None else set(names)
    return tuple(
        view
        for view in VIEWS
        if requested_names is None or view.name in requested_names
    )


def to_sql_literal(value: FeatureValue | None, data_type: str) -> str:
    """Format a feature value as a typed SQL literal."""
    return f"cast({'NULL' if value is None else value} AS {data_type})"
