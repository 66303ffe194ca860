"""Online store of each vehicle's latest features, and its incremental materialization job."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.features.offline import OfflineStore
from kerbstone.features.registry import (
    FEATURES,
    ENTITY_KEY,
    TIME,
    VIEWS,
    FeatureView,
    ViewFrames,
    to_sql_literal,
)
from kerbstone.functions.times import MICROSECOND, as_utc, parse_instant
from kerbstone.sources import files
from kerbstone.sources.bucketed import get_bucket_count, read_bucketed, write_bucketed
from kerbstone.sources.folders import list_completed_runs, read_folders

log = logging.getLogger(__name__)

_VALUES = ", ".join(f"{feature.name} {feature.data_type}" for feature in FEATURES)
_TIMES = ", ".join(f"{view.timestamp} timestamp" for view in VIEWS)
ONLINE_SCHEMA = f"{ENTITY_KEY} string, {_TIMES}, {_VALUES}"
STACKED_SCHEMA = (
    f"{ENTITY_KEY} string, feature_view string, {TIME} timestamp, uri string, {_VALUES}"
)
# Tie-breaker columns for rows with the same vehicle, view and event time.
TIE_BREAKS = tuple(view.uri for view in VIEWS if view.uri)

# The bucket count doubles when the average bucket grows beyond this size.
BUCKET_BYTES = 128 << 20


class OnlineStore:
    """One row per vehicle with the latest features of each view, bucketed and sorted by vehicle.

    Point lookups read only the matching buckets, and joins shuffle only the other side. Each
    upsert writes a new snapshot, so concurrent readers are unaffected. If `buckets` is not set,
    the initial bucket count is `spark.sql.shuffle.partitions`.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        self.table_path = f"{path}/latest"
        self.state_path = f"{path}/state"
        self.buckets = buckets

    def upsert(self, views: ViewFrames) -> None:
        """Upsert feature rows; an older row never replaces a newer one."""
        self.merge(pivot_latest_views(union_views(views)))

    def merge(self, offered: DataFrame) -> None:
        """Merge `pivot_latest_views` output into a new snapshot, keeping each view's newer values."""
        snapshots = list_completed_runs(self.spark, self.table_path)
        merged_df = (
            _merge_latest_views(self._read(snapshots[-1]), offered)
            if snapshots
            else offered
        )
        write_bucketed(
            merged_df,
            self.table_path,
            ENTITY_KEY,
            self.buckets or self._buckets_after(snapshots),
        )

    def read(self) -> DataFrame:
        """Return one row per vehicle, with columns for each view's event time and features."""
        if snapshots := list_completed_runs(self.spark, self.table_path):
            return self._read(snapshots[-1]).drop(*TIE_BREAKS)
        return read_folders(self.spark, self.table_path, [], ONLINE_SCHEMA)

    def superseded(self) -> list[str]:
        """List the folders of earlier snapshots, which a retention policy may delete."""
        return list_completed_runs(self.spark, self.table_path)[:-1]

    def materialized_until(self) -> datetime | None:
        """Return the last successful run's watermark, or `None` if it is missing or unreadable."""
        state_files = self._state_files()
        if not state_files:
            return None
        try:
            return parse_instant(
                json.loads(files.read_text(self.spark, state_files[-1]))["end"]
            )
        except (
            Py4JJavaError,
            ValueError,
            LookupError,
            TypeError,
            AttributeError,
        ) as error:
            log.warning("ignoring unreadable state %s: %s", state_files[-1], error)
            return None

    def record_end(self, end: datetime) -> None:
        """Record `end` as the watermark up to which all data has been materialized."""
        file_names = (path.rpartition("/")[2] for path in self._state_files())
        sequence_number = max((int(name[:9]) + 1 for name in file_names), default=0)
        path = f"{self.state_path}/{sequence_number:09d}-{uuid.uuid4().hex[:12]}.json"
        files.write_text(self.spark, path, json.dumps({"end": as_utc(end).isoformat()}))

    def _read(self, snapshot: str) -> DataFrame:
        schema = ", ".join([ONLINE_SCHEMA, *(f"{name} string" for name in TIE_BREAKS)])
        return read_bucketed(self.spark, snapshot, schema, ENTITY_KEY)

    def _buckets_after(self, snapshots: Sequence[str]) -> int:
        if not snapshots:
            return int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        buckets = get_bucket_count(self.spark, snapshots[-1])
        _, size_bytes = files.get_file_count_and_size(self.spark, snapshots[-1])
        return buckets << (size_bytes // (buckets * BUCKET_BYTES)).bit_length()

    def _state_files(self) -> list[str]:
        return files.glob(
            self.spark, f"{files.literal(self.state_path)}/{'[0-9]' * 9}-*.json"
        )


def union_views(views: ViewFrames) -> DataFrame:
    """Union all views into one DataFrame, filling the features of other views with nulls."""
    return reduce(
        DataFrame.union, (_align_view_schema(view, df) for view, df in views.items())
    )


def pivot_latest_views(df: DataFrame, *version_cols: str) -> DataFrame:
    """Pivot `union_views` output to one row per vehicle with the latest features of each view.

    The latest row is chosen by event time, then URI, then any `version_cols`.
    """
    latest_exprs = [
        F.expr(f"""max_by(struct({TIME} AS {view.timestamp}, uri AS {view.uri or "uri"},
                              {", ".join(view.feature_names)}),
                       struct({", ".join([TIME, "uri", *version_cols])}))
                FILTER (WHERE feature_view = '{view.name}') AS {view.kind}""")
        for view in VIEWS
    ]
    return _flatten_views(df.groupBy(ENTITY_KEY).agg(*latest_exprs))


def _merge_latest_views(stored: DataFrame, offered: DataFrame) -> DataFrame:
    def select_newer_sql(view: FeatureView) -> str:
        order_cols = [view.timestamp, *([view.uri] if view.uri else [])]
        old_sort_key, new_sort_key, old_values, new_values = (
            f"struct({', '.join(f'{side}.{name}' for name in columns)})"
            for columns in (order_cols, [*order_cols, *view.feature_names])
            for side in ("stored", "offered")
        )
        return f"if({old_sort_key} > {new_sort_key}, {old_values}, {new_values}) AS {view.kind}"

    joined_df = stored.alias("stored").join(
        offered.alias("offered"), ENTITY_KEY, "full"
    )
    return _flatten_views(
        joined_df.selectExpr(ENTITY_KEY, *map(select_newer_sql, VIEWS))
    )


def _flatten_views(views: DataFrame) -> DataFrame:
    return views.selectExpr(
        ENTITY_KEY,
        *(f"{view.kind}.{view.timestamp}" for view in VIEWS),
        *(f"{view.kind}.{name}" for view in VIEWS for name in view.feature_names),
        *(f"{view.kind}.{view.uri}" for view in VIEWS if view.uri),
    )


def _align_view_schema(view: FeatureView, df: DataFrame) -> DataFrame:
    return df.selectExpr(
        ENTITY_KEY,
        f"'{view.name}' AS feature_view",
        TIME,
        f"string({view.uri or 'NULL'}) AS uri",
        *(
            (
                f.name
                if f in view.features
                else f"{to_sql_literal(None, f.data_type)} AS {f.name}"
            )
            for f in FEATURES
        ),
    )


def materialize(
    offline_store: OfflineStore,
    online_store: OnlineStore,
    end: datetime | str,
    views: Iterable[FeatureView] = VIEWS,
) -> None:
    """Upsert offline rows after the last watermark, up to `end`, into the online store.

    The first run looks back by each view's TTL. The watermark is committed last and upserts are
    idempotent, so a run that failed at any point can safely be retried.
    """
    end = parse_instant(end) if isinstance(end, str) else as_utc(end)
    watermark = online_store.materialized_until()
    if watermark and end <= watermark:
        log.info("already materialized until %s", watermark.isoformat())
        return
    updates = {
        view: offline_store.read(
            view, span=(watermark + MICROSECOND if watermark else end - view.ttl, end)
        )
        for view in views
    }
    online_store.upsert(updates)
    online_store.record_end(end)
