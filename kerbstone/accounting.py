"""Exact totals and pay calculations that do not depend on Spark's aggregation order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Above this value, a double lacks the precision to represent cents.
MAX_PRICE = 1e15
SHIFT_MINUTES = 8 * 60


def integer_sums(df: DataFrame, column: str) -> DataFrame:
    """Return a 32-bit column's count and sum, plus the count and sum of squares of even values."""
    even_filter = f"FILTER (WHERE {column} % 2 = 0)"
    return df.selectExpr(
        f"count({column}) AS value_count",
        f"coalesce(sum(cast({column} AS decimal(38,0))), 0) AS total",
        f"count(*) {even_filter} AS even_count",
        f"""coalesce(sum(cast(bigint({column}) * {column} AS decimal(38,0))) {even_filter}, 0)
            AS even_square_sum""",
    )


def sum_gross_and_net(
    line_items: DataFrame, keys: Sequence[str], price_col: str, discount_col: str
) -> DataFrame:
    """Return the `gross` (before discount) and `net` (after discount) decimal totals per key.

    Both input columns are doubles, rounded to two places based on their string representation.
    Line items with an out-of-range price or a discount outside [0, 1] are excluded. Prices are
    pre-aggregated by discount, so the costly decimal multiplication runs per rate, not per row.
    """
    totals_by_discount = (
        line_items.filter(
            f"abs({price_col}) < {MAX_PRICE}D AND {discount_col} BETWEEN 0 AND 1"
        )
        .groupBy(*keys, discount_col)
        .agg(
            F.expr("count(*) AS lines"),
            F.expr(f"sum(cast({price_col} AS decimal(22,2))) AS gross"),
        )
    )
    net_expr = f"sum(gross * (1 - cast({discount_col} AS decimal(3,2))))"
    return totals_by_discount.groupBy(*keys).agg(
        F.expr("sum(lines) AS line_count"),
        F.expr("cast(sum(gross) AS decimal(38,2)) AS gross"),
        F.expr(f"cast({net_expr} AS decimal(38,4)) AS net"),
    )


def with_pay(shifts: DataFrame, rate: int) -> DataFrame:
    """Add pay columns computed from `work_date`, `minutes_worked` and the per-minute `rate`.

    Minutes beyond a regular shift, and all weekend minutes, are paid at 1.5 times the rate.
    """
    regular_minutes = f"if(weekday(work_date) < 5, {SHIFT_MINUTES}, 0)"
    return shifts.selectExpr(
        "*",
        f"minutes_worked * {rate} AS base_pay",
        f"greatest(minutes_worked - {regular_minutes}, 0) * {rate} div 2 AS overtime_pay",
    ).selectExpr("*", "base_pay + overtime_pay AS pay")
