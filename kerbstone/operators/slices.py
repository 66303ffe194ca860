"""Partition a key's history into time slices that window functions can process independently."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.times import micros


def with_slices(
    df: DataFrame, time_col: str, length: timedelta, overlap: timedelta = timedelta(0)
) -> DataFrame:
    """Add `slice_start`, the start of the row's time slice in epoch microseconds.

    Each row is also replicated into later slices that start within `overlap` of its timestamp.
    A window partitioned by key and slice can then look back that far, without any task having to
    process a key's full history.
    """
    step = micros(length)
    time_expr = f"unix_micros({time_col})"
    start_expr = f"{time_expr} - pmod({time_expr}, {step}L)"
    slices_expr = (
        f"explode(sequence({start_expr}, {time_expr} + {micros(overlap)}L, {step}L))"
        if overlap
        else start_expr
    )
    return df.selectExpr("*", f"{slices_expr} AS slice_start")


def with_next_time(
    df: DataFrame, key: str, time_col: str, length: timedelta, output_col: str
) -> DataFrame:
    """Add the key's next timestamp, or null if there is none.

    Equivalent to `lead` for rows that are unique by non-null key and timestamp. The last row of a
    slice uses the first timestamp of the key's next non-empty slice.
    """
    sliced_df = with_slices(df, time_col, length)
    next_slice_df = (
        sliced_df.groupBy(key, "slice_start")
        .agg(F.expr(f"min({time_col}) AS _first"))
        .selectExpr(
            key,
            "slice_start",
            f"lead(_first) OVER (PARTITION BY {key} ORDER BY slice_start) AS _beyond",
        )
    )
    lead_expr = (
        f"lead({time_col}) OVER (PARTITION BY {key}, slice_start ORDER BY {time_col})"
    )
    return sliced_df.join(next_slice_df, [key, "slice_start"]).selectExpr(
        *df.columns, f"coalesce({lead_expr}, _beyond) AS {output_col}"
    )
