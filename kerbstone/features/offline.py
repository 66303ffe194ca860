"""Offline feature store that persists every build of each feature view as Parquet."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.features.registry import (
    ENTITY_KEY,
    TIME,
    VIEWS,
    WINDOW,
    FeatureView,
    ViewFrames,
)
from kerbstone.functions.times import as_utc, at, floor_instant, micros, in_time_range
from kerbstone.operators.latest import latest_per_key
from kerbstone.session import run_concurrently
from kerbstone.sources import folders
from kerbstone.sources.scratch import checkpointed
from kerbstone.vehicles.readings import filter_vehicles

log = logging.getLogger(__name__)

# Inclusive (start, end) bounds; `None` means unbounded on that side.
TimeRange = tuple[datetime | None, datetime | None]
ALL_TIME = (None, None)


class OfflineStore:
    """Feature views partitioned by build date, one folder per build, sorted by vehicle and time.

    A build supersedes earlier builds of the same date only for the vehicles it covers. Builds of
    different dates overlap, so reads deduplicate to the latest build of each row, except that a
    window truncated by a build's time range never replaces a complete one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def set_aside(
        self, view: FeatureView, documents: DataFrame, built_at: datetime
    ) -> None:
        """Quarantine the documents rejected by a media view build, with their `rejection` reason."""
        rejected_df = documents.select(
            ENTITY_KEY, view.uri, "rejection", at(built_at).alias("built_at")
        )
        rejected_df.write.mode("append").parquet(f"{self.path}/quarantine/{view.name}")

    def quarantine(self, view: FeatureView) -> DataFrame:
        """Return the quarantined documents, each with its latest rejection reason."""
        schema = f"{ENTITY_KEY} string, {view.uri} string, rejection string, built_at timestamp"
        rejected_df = folders.read_or_empty(
            self.spark, f"{self.path}/quarantine/{view.name}", schema
        )
        return latest_per_key(rejected_df, [view.uri], ["built_at"])

    def write(
        self,
        view: FeatureView,
        rows: DataFrame,
        built_at: datetime,
        vehicles: Sequence[str] | None = None,
        span: TimeRange = ALL_TIME,
    ) -> None:
        """Write one build of a view, computed over `span`, for `vehicles` (default: all)."""
        build_date = as_utc(built_at).date()
        start, end = (bound and floor_instant(bound, WINDOW) for bound in span)
        partial_windows = [
            at(floored)
            for floored, bound in zip((start, end), span)
            if floored and floored != as_utc(bound)
        ]
        is_complete = (
            ~F.col(TIME).isin(partial_windows)
            if partial_windows and not view.uri
            else F.lit(True)
        )
        output_df = filter_vehicles(rows, vehicles).select(
            *view.columns, is_complete.alias("whole"), at(built_at).alias("built_at")
        )
        scope = {
            "vehicles": vehicles,
            "span": [bound and micros(bound) for bound in (start, span[1])],
        }
        folder = f"{self.path}/{view.name}/build_date={build_date}"
        folders.write_run(
            output_df.sortWithinPartitions(ENTITY_KEY, TIME),
            folder,
            note=json.dumps(scope),
        )

    def read(
        self,
        view: FeatureView,
        vehicles: Sequence[str] | None = None,
        build_date: date | None = None,
        skip_files: Sequence[str] = (),
        span: TimeRange = ALL_TIME,
    ) -> DataFrame:
        """Read the latest build of each row in `span`, with `built_at` and a `builds` count.

        Builds outside the time range are pruned from the scan.
        """
        builds = self._current_builds(view, build_date, span)
        df = self._scan(view, builds)
        if skip_files:
            df = df.filter(~F.col("_metadata.file_path").isin(list(skip_files)))
        for folder, rebuilt_vehicles in builds.items():
            if rebuilt_vehicles:
                build_filter = f"build_date = '{_parse_build_date(folder)}' AND run = {folders.parse_run_number(folder)}"
                df = df.filter(
                    ~(F.expr(build_filter) & F.col(ENTITY_KEY).isin(rebuilt_vehicles))
                )
        df = filter_vehicles(df.filter(in_time_range(TIME, *span)), vehicles)
        if len(builds) <= 1:
            return df.selectExpr(*view.columns, "built_at", "1 AS builds")
        order_cols = ["whole", "built_at"]
        latest_df = latest_per_key(
            df.select(*view.columns, *order_cols), view.row_key, order_cols, "builds"
        )
        return latest_df.selectExpr(*view.columns, "built_at", "int(builds) AS builds")

    def views(
        self,
        views: Iterable[FeatureView] = VIEWS,
        vehicles: Sequence[str] | None = None,
        *,
        span: TimeRange = ALL_TIME,
        skip_unreadable: bool = False,
    ) -> ViewFrames:
        """Read multiple views. Corrupt files fail the job unless `skip_unreadable` is set.

        When it is set, corrupt files are detected, logged and excluded up front. The read itself
        stays strict, because `ignoreCorruptFiles` would silently return part of a corrupt file.
        """
        views = tuple(views)
        corrupt_files = self.unreadable_files(views, span) if skip_unreadable else []
        for path in corrupt_files:
            log.warning("skipping unreadable feature file %s", path)
        return {
            view: self.read(view, vehicles, skip_files=corrupt_files, span=span).select(
                *view.columns
            )
            for view in views
        }

    def retrieve(
        self,
        query: Callable[[ViewFrames], DataFrame],
        views: Sequence[FeatureView] = VIEWS,
        vehicles: Sequence[str] | None = None,
        span: TimeRange = ALL_TIME,
    ) -> DataFrame:
        """Run a query on the views eagerly, retrying once without corrupt files if a read fails.

        A healthy store is therefore scanned only once, and only for the data the query needs.
        """
        try:
            return checkpointed(query(self.views(views, vehicles, span=span)))
        except (Py4JJavaError, PySparkException) as error:
            if "FAILED_READ_FILE" not in str(error):
                raise
        return checkpointed(
            query(self.views(views, vehicles, span=span, skip_unreadable=True))
        )

    def unreadable_files(
        self, views: Iterable[FeatureView] = VIEWS, span: TimeRange = ALL_TIME
    ) -> list[str]:
        """List the files that cannot be fully decoded in builds overlapping `span`."""
        lenient_scans = (
            self._scan(
                view, self._current_builds(view, span=span), ignoreCorruptFiles="true"
            )
            for view in views
        )
        checks = (partial(_find_corrupt_files, df) for df in lenient_scans)
        return [
            path
            for corrupt_files in run_concurrently(self.spark, *checks)
            for path in corrupt_files
        ]

    def superseded(self, view: FeatureView) -> list[str]:
        """List the build folders superseded by reruns, which a retention policy may delete."""
        current_builds = self._current_builds(view)
        return [folder for folder in self._builds(view) if folder not in current_builds]

    def _builds(self, view: FeatureView, build_date: date | None = None) -> list[str]:
        partition_glob = f"build_date={build_date or '*'}"
        return folders.list_completed_runs(
            self.spark, f"{self.path}/{view.name}", partition_glob
        )

    def _scan(
        self, view: FeatureView, builds: Iterable[str], **options: str
    ) -> DataFrame:
        schema = f"{view.schema}, whole boolean, built_at timestamp, build_date date, run int"
        path = f"{self.path}/{view.name}"
        return folders.read_folders(self.spark, path, list(builds), schema, **options)

    def _current_builds(
        self,
        view: FeatureView,
        build_date: date | None = None,
        span: TimeRange = ALL_TIME,
    ) -> dict[str, list[str]]:
        """Map each active build folder to the vehicles rebuilt by later runs of the same date."""
        builds: dict[str, list[str]] = {}
        rebuilt_by_date: dict[str, list[str]] = {}
        fully_rebuilt_dates: set[str] = set()
        for folder in reversed(self._builds(view, build_date)):
            if (day := _parse_build_date(folder)) in fully_rebuilt_dates:
                continue
            scope = json.loads(folders.read_run_note(self.spark, folder))
            if _ranges_overlap(
                scope["span"], [bound and micros(bound) for bound in span]
            ):
                builds[folder] = rebuilt_by_date.get(day, [])
            if scope["vehicles"] is None:
                fully_rebuilt_dates.add(day)
            else:
                rebuilt_by_date[day] = [
                    *rebuilt_by_date.get(day, []),
                    *scope["vehicles"],
                ]
        return builds


def _parse_build_date(build_folder: str) -> str:
    return build_folder.split("/")[-2].removeprefix("build_date=")


def _find_corrupt_files(rows: DataFrame) -> list[str]:
    """List files that have no Parquet footer or decode to fewer rows than the footer reports.

    `rows` must be read with `ignoreCorruptFiles` enabled.
    """
    input_files = {path.replace(":///", ":/", 1) for path in rows.inputFiles()}
    expected_rows = rows.selectExpr(
        "_metadata.file_path", "1 AS missing", "0L AS digest"
    )
    # The digest is only there to force Spark to decode every column.
    decoded_rows = rows.selectExpr(
        "_metadata.file_path", "-1 AS missing", "xxhash64(*) AS digest"
    )
    valid_files = (
        expected_rows.union(decoded_rows)
        .groupBy("file_path")
        .agg(F.expr("sum(missing) AS missing"), F.expr("max(digest) AS digest"))
        .filter("missing = 0")
    )
    if valid_files.selectExpr("count(*)", "max(digest)").first()[0] == len(input_files):
        return []
    return sorted(input_files - {row.file_path for row in valid_files.collect()})


def _ranges_overlap(left: Sequence[int | None], right: Sequence[int | None]) -> bool:
    bound_pairs = (left[0], right[1]), (right[0], left[1])
    return all(
        start is None or end is None or start <= end for start, end in bound_pairs
    )
