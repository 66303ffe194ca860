"""Measure feature drift by comparing each day's distribution with a trailing baseline."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.features.registry import TIME, FeatureView, ViewFrames
from kerbstone.functions.times import utc_date
from kerbstone.operators.ordering import with_running_totals
from kerbstone.operators.skew import Lookup
from kerbstone.sources.scratch import checkpointed

COMPARISON_KEYS = ("event_date", "feature_number")
RANGE_BUCKET_KEYS = (*COMPARISON_KEYS, "stretch")
SAMPLE_FILTERS = {"day": "later = 0", "baseline": "later > 0"}
SUBTOTAL_COLUMNS = ("rows", "total")
# Round values to this many decimal places so floating-point noise is not reported as drift.
DECIMALS = 9


def build_drift_report(views: ViewFrames, baseline_days: int = 7) -> DataFrame:
    """Report day and baseline counts, means and `distance` per feature and UTC day with data.

    `distance` is the exact Kolmogorov-Smirnov statistic (the maximum difference between the two
    empirical CDFs), or null without a baseline. Equal values are aggregated before the shuffle,
    and the counts for all days are range-partitioned into the same value buckets (`stretch`). Each
    bucket therefore holds both samples of every comparison and needs only the subtotals of the
    preceding buckets.
    """
    if baseline_days < 1:
        raise ValueError("the baseline must be at least one day long")
    # Encode each feature as its index in this list to keep rows narrow for sorting.
    features = [(view.name, name) for view in views for name in view.feature_names]
    values_df = reduce(
        DataFrame.union,
        (_unpivot_features(view, views[view], features) for view in views),
    )
    tasks = int(values_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    value_counts = checkpointed(
        values_df.groupBy(*COMPARISON_KEYS, F.expr(f"round(value, {DECIMALS}) AS step"))
        .agg(F.expr("count(*) AS rows"), F.expr("sum(value) AS total"))
        .repartitionByRange(tasks, "feature_number", "step")
        .withColumn("stretch", F.spark_partition_id())
    )
    running_total_cols = {
        f"{sample}_reached": f"{sample}_rows_here" for sample in SAMPLE_FILTERS
    }
    bucket_totals = with_running_totals(
        _compute_subtotals(value_counts, baseline_days),
        RANGE_BUCKET_KEYS,
        running_total_cols,
    ).selectExpr(
        "*",
        *(
            f"{sample}_reached - {sample}_rows_here AS {sample}_opening"
            for sample in SAMPLE_FILTERS
        ),
    )
    stat_exprs = {
        **{f"{sample}_rows": f"sum({sample}_rows_here)" for sample in SAMPLE_FILTERS},
        **{
            f"{s}_mean": f"try_divide(sum({s}_total_here), sum({s}_rows_here))"
            for s in SAMPLE_FILTERS
        },
    }
    stats_df = bucket_totals.groupBy(*COMPARISON_KEYS).agg(
        *(F.expr(f"{aggregate} AS {name}") for name, aggregate in stat_exprs.items()),
        *(
            F.expr(f"min({sample}_opening) AS {sample}_before")
            for sample in SAMPLE_FILTERS
        ),
    )
    cdf_diff = " - ".join(
        f"try_divide({s}_reached - {s}_before, {s}_rows)" for s in SAMPLE_FILTERS
    )
    name_structs = ", ".join(
        f"('{view}' AS feature_view, '{name}' AS feature)" for view, name in features
    )
    return (
        Lookup(stats_df.filter("day_rows > 0"), COMPARISON_KEYS)
        .attach(
            _compute_cumulative_counts(
                value_counts, bucket_totals, baseline_days, tasks
            ),
            spread_by=["step"],
        )
        .groupBy(*COMPARISON_KEYS, *stat_exprs)
        .agg(F.expr(f"max(abs({cdf_diff})) AS distance"))
        .withColumn("names", F.expr(f"array({name_structs})[feature_number]"))
        .select("event_date", "names.*", *stat_exprs, "distance")
    )


def _compute_subtotals(value_counts: DataFrame, baseline_days: int) -> DataFrame:
    """Compute the count and sum of each sample's values per comparison and range bucket."""
    daily_df = value_counts.groupBy(*RANGE_BUCKET_KEYS).agg(
        *(F.expr(f"sum({name}) AS {name}") for name in SUBTOTAL_COLUMNS)
    )
    subtotal_exprs = (
        F.expr(f"sum(if({predicate}, {name}, 0)) AS {sample}_{name}_here")
        for sample, predicate in SAMPLE_FILTERS.items()
        for name in SUBTOTAL_COLUMNS
    )
    return (
        _replicate_across_days(daily_df, baseline_days)
        .groupBy(*RANGE_BUCKET_KEYS)
        .agg(*subtotal_exprs)
    )


def _compute_cumulative_counts(
    value_counts: DataFrame, bucket_totals: DataFrame, baseline_days: int, tasks: int
) -> DataFrame:
    """Compute each sample's cumulative count at every distinct value (`step`) of each comparison.

    Counts are replicated across baseline days only after the shuffle. A comparison's offset row has
    a null `step`, so it sorts first in its bucket. Rows with equal `step` are accumulated together.
    """
    offsets_df = bucket_totals.select(
        *RANGE_BUCKET_KEYS, *(f"{sample}_opening" for sample in SAMPLE_FILTERS)
    )
    combined_df = value_counts.unionByName(offsets_df, allowMissingColumns=True)
    cumulative_exprs = (
        f"""sum(coalesce({sample}_opening, if({predicate}, rows, 0)))
            OVER (PARTITION BY {", ".join(RANGE_BUCKET_KEYS)} ORDER BY step) AS {sample}_reached"""
        for sample, predicate in SAMPLE_FILTERS.items()
    )
    partitioned_df = combined_df.repartitionById(tasks, "stretch")
    replicated_df = _replicate_across_days(
        partitioned_df, f"if(step IS NULL, 0, {baseline_days})"
    )
    return replicated_df.selectExpr(*COMPARISON_KEYS, "step", *cumulative_exprs)


def _replicate_across_days(df: DataFrame, days: int | str) -> DataFrame:
    """Emit each row for its own date and the next `days` dates, with the day offset in `later`."""
    replicated_df = df.selectExpr("*", f"explode(sequence(0, {days})) AS later")
    return replicated_df.withColumn("event_date", F.expr("date_add(event_date, later)"))


def _unpivot_features(
    view: FeatureView, df: DataFrame, features: list[tuple[str, str]]
) -> DataFrame:
    stack_args = ", ".join(
        f"{features.index((view.name, name))}, double({name})"
        for name in view.feature_names
    )
    values_df = df.withColumn("event_date", utc_date(TIME)).selectExpr(
        "event_date",
        f"stack({len(view.features)}, {stack_args}) AS (feature_number, value)",
    )
    return values_df.filter("value IS NOT NULL")
