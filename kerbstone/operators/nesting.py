"""Nest child rows in their parent rows as array columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Children are sorted in runs of 2^16 consecutive ids.
RUN_BITS = 16


def collect_sorted_lists(
    child_df: DataFrame, key: str, child_id_col: str, item_expr: str, output_col: str
) -> DataFrame:
    """Collect each key's non-null `item_expr` values into the sorted array `output_col`.

    `all_<output_col>` counts all child rows of the key. `item_expr` is a SQL expression that must
    sort in the same order as the integer column `child_id_col`. A key's runs of ids are sorted in
    parallel; only the final concatenation happens in a single task.
    """
    return (
        child_df.filter(f"{key} IS NOT NULL")
        .groupBy(key, F.expr(f"shiftright({child_id_col}, {RUN_BITS}) AS _run"))
        .agg(
            F.expr(f"sort_array(collect_list({item_expr})) AS _items"),
            F.expr("count(*) AS _rows"),
        )
        .groupBy(key)
        .agg(
            F.expr(
                f"flatten(sort_array(collect_list(struct(_run, _items)))._items) AS {output_col}"
            ),
            F.expr(f"sum(_rows) AS all_{output_col}"),
        )
    )


def nest_children(
    parent_df: DataFrame, lists_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join the arrays from `collect_sorted_lists` to their parent rows.

    Children are aggregated to one row per key before the join, so nesting several collections
    causes no fan-out. A `left` join gives childless parents an empty array; `inner` drops them.
    """
    key, list_col, _ = lists_df.columns
    return parent_df.join(lists_df, key, how).selectExpr(
        *parent_df.columns, f"coalesce({list_col}, array()) AS {list_col}"
    )
