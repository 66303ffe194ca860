"""Build, write and summarize the labelled training set."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.features.offline import OfflineStore
from kerbstone.features.registry import (
    FEATURE_NAMES,
    FEATURES,
    ENTITY_KEY,
    TIME,
    ViewFrames,
    to_sql_literal,
)
from kerbstone.features.retrieval import (
    get_feature_times,
    get_historical_features,
    get_required_time_range,
)
from kerbstone.features.risk import with_risk
from kerbstone.functions.times import HOUR, in_time_range
from kerbstone.sources.exports import read_dataset, write_dataset

log = logging.getLogger(__name__)

LABEL_SOURCE = "synthetic_rule_v1"
DEFAULT_HOURS = 168
DEFAULT_INTERVAL_MINUTES = 60
SCHEMA = (
    f"{ENTITY_KEY} string, {TIME} timestamp, {', '.join(f'{f.name} {f.data_type}' for f in FEATURES)},"
    " risk_score double, risk_level string, label_source string"
)


class NoTrainingRows(RuntimeError):
    """Raised when the requested time range contains no feature rows."""


class TrainingSet(NamedTuple):
    """A training set read back from storage, with its total and per-label row counts."""

    rows: DataFrame
    row_count: int
    labels: dict[str, int]


def training_rows(
    views: ViewFrames,
    end: datetime,
    hours: int = DEFAULT_HOURS,
    interval_minutes: int = DEFAULT_INTERVAL_MINUTES,
    max_rows: int | None = None,
) -> DataFrame:
    """Return point-in-time features for the `hours` up to `end`, labelled by the risk rules.

    The schema is fixed; features from omitted views are null. Vehicles that exceed `max_rows` are
    downsampled to the latest row per interval.
    """
    if hours < 1:
        raise ValueError("a training set must cover at least one hour")
    history_df = get_historical_features(
        views, end, end - hours * HOUR, end, interval_minutes, max_rows
    )
    existing_columns = set(history_df.columns)
    missing_column_exprs = [
        f"{to_sql_literal(None, f.data_type)} {f.name}"
        for f in FEATURES
        if f.name not in existing_columns
    ]
    features_df = history_df.selectExpr("*", *missing_column_exprs)
    return with_risk(features_df).selectExpr(
        ENTITY_KEY,
        TIME,
        *FEATURE_NAMES,
        "risk_score",
        "risk_level",
        f"'{LABEL_SOURCE}' AS label_source",
    )


def write_training_set(
    offline_store: OfflineStore,
    output: str,
    end: datetime,
    hours: int = DEFAULT_HOURS,
    interval_minutes: int = DEFAULT_INTERVAL_MINUTES,
    vehicles: Sequence[str] | None = None,
    max_rows: int | None = None,
) -> TrainingSet:
    """Write the training set to a new `output` directory: CSV if it ends in `.csv`, else Parquet."""
    views = offline_store.views(
        vehicles=vehicles, span=get_required_time_range(end, end - hours * HOUR, end)
    )
    training_df = training_rows(views, end, hours, interval_minutes, max_rows)
    if (
        get_feature_times(views)
        .filter(in_time_range(TIME, end - hours * HOUR, end))
        .isEmpty()
    ):
        raise NoTrainingRows(
            f"no features in the {hours} hours up to {end.isoformat()}"
        )
    write_dataset(training_df, output)
    written_df = read_dataset(offline_store.spark, output, training_df.schema)
    label_counts = dict(sorted(written_df.groupBy("risk_level").count().collect()))
    log.info(
        "wrote %d training rows to %s: %s",
        sum(label_counts.values()),
        output,
        label_counts,
    )
    return TrainingSet(written_df, sum(label_counts.values()), label_counts)


def summarize_labels(training_df: DataFrame) -> DataFrame:
    """Return counts, share, mean score and completeness for each risk level present."""
    null_count_sql = " + ".join(f"int({name} IS NULL)" for name in FEATURE_NAMES)
    level_stats_df = training_df.groupBy("risk_level").agg(
        F.expr("count(*) AS row_count"),
        F.expr(f"count(DISTINCT {ENTITY_KEY}) AS vehicle_count"),
        F.expr("avg(risk_score) AS mean_score"),
        F.expr(f"sum({null_count_sql}) AS null_cells"),
        F.expr(f"max({TIME}) AS last_timestamp"),
    )
    # There are at most three levels, so collect them to get the total without a second scan.
    return (
        level_stats_df.selectExpr(
            "collect_list(struct(*)) AS levels", "sum(row_count) AS total"
        )
        .selectExpr("inline(levels)", "total")
        .selectExpr(
            "risk_level",
            "row_count",
            "vehicle_count",
            "row_count / total AS share",
            "mean_score",
            "null_cells",
            "last_timestamp",
        )
    )
