"""Per-key event counts within time intervals, using a sweep line instead of a range join.

A range join would match every event of a hot key to every interval containing it. Instead, events
and interval endpoints are sorted together with a running event count. An interval's count is the
difference between the counts at its endpoints, which also identify its first and last event.

Interval rows must be distinct. Intervals are half-open, [start, end); a null end is unbounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.operators.ordering import with_running_total
from kerbstone.operators.skew import salted_join
from kerbstone.sources.scratch import checkpointed

MAX_LONG = 2**63 - 1


def count_within(
    intervals_df: DataFrame,
    events_df: DataFrame,
    key: str,
    time_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Add an `events` column counting the events with a matching key in each interval."""
    ranges_df = _get_event_index_ranges(
        _build_sweep_line(intervals_df, events_df, key, time_col, start_col, end_col)
    )
    return ranges_df.selectExpr("_interval.*", "_through - _before AS events")


def summarize_within(
    intervals_df: DataFrame,
    events_df: DataFrame,
    key: str,
    time_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Return the intervals that contain events, adding `events`, `first_event` and `last_event`."""
    sweep_df = _build_sweep_line(
        intervals_df, events_df, key, time_col, start_col, end_col
    )
    event_counts_df = sweep_df.filter("_events > 0")
    first_events_df = event_counts_df.selectExpr(
        "_seen - _events AS _before", "_at AS _first"
    )
    last_events_df = event_counts_df.selectExpr("_seen AS _through", "_at AS _last")
    # Salt the joins, since many intervals can share the same first or last event.
    non_empty_df = checkpointed(
        _get_event_index_ranges(sweep_df).filter("_through > _before")
    )
    with_first_df = salted_join(
        non_empty_df, first_events_df, ["_before"], spread_by=["_interval"]
    )
    return salted_join(
        with_first_df, last_events_df, ["_through"], spread_by=["_interval"]
    ).selectExpr(
        "_interval.*",
        "_through - _before AS events",
        "timestamp_micros(_first) AS first_event",
        "timestamp_micros(_last) AS last_event",
    )


def _build_sweep_line(
    intervals_df: DataFrame,
    events_df: DataFrame,
    key: str,
    time_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Union endpoints and event times with a running count, `_seen`; endpoints sort first on ties."""
    event_counts_df = (
        events_df.selectExpr(key, f"unix_micros({time_col}) AS _at")
        .dropna()
        .groupBy(key, "_at")
        .agg(F.expr("count(*) AS _events"))
    )
    start_expr = f"unix_micros({start_col})"
    end_expr = f"coalesce(unix_micros({end_col}), {MAX_LONG})"
    endpoints_df = intervals_df.selectExpr(
        key,
        f"explode(array({start_expr}, greatest({start_expr}, {end_expr}))) AS _at",
        "0L AS _events",
        f"struct({', '.join(intervals_df.columns)}) AS _interval",
    )
    combined_df = endpoints_df.unionByName(event_counts_df, allowMissingColumns=True)
    return with_running_total(
        combined_df, [key, "_at", "_events", "xxhash64(_interval)"], "_events", "_seen"
    )


def _get_event_index_ranges(sweep_df: DataFrame) -> DataFrame:
    return (
        sweep_df.filter("_events = 0")
        .groupBy("_interval")
        .agg(F.expr("min(_seen) AS _before"), F.expr("max(_seen) AS _through"))
    )
