"""Row numbers, running totals, pagination and top-N without a single-partition window.

Sort keys are column names or SQL expressions, ascending. They must define a total order, or the
order of tied rows is nondeterministic.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.operators.selection import select_rank_range
from kerbstone.operators.skew import salted_join
from kerbstone.sources.scratch import checkpointed

# Pages that end within this many rows are computed with a top-N query.
SHALLOW_ROWS = 10_000
SALTS = 64


def number_rows(
    df: DataFrame,
    order: Sequence[str],
    name: str,
    start: int = 1,
    total_col: str | None = None,
) -> DataFrame:
    """Add consecutive global row numbers and, optionally, the total row count.

    Rows are range-partitioned, sorted and checkpointed, which keeps the numbering stable even if
    an executor is lost. Only one summary row per partition is collected to the driver.
    """
    sorted_df = _range_partition_and_sort(df, order)
    partition_stats = (
        sorted_df.groupBy("_range")
        .agg(F.expr("count(*)"), F.expr("min(_serial)"))
        .collect()
    )
    offsets, total = {}, 0
    for partition_id, row_count, first_serial in sorted(partition_stats):
        offsets[partition_id] = start + total - first_serial
        total += row_count
    new_cols = {name: F.col("_serial") + _lookup_by_partition(offsets)}
    if total_col:
        new_cols[total_col] = F.expr(f"{total}L")
    return sorted_df.withColumns(new_cols).drop("_range", "_serial")


def number_within(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Number the rows of each non-null key from 1, distributing hot keys across tasks."""
    numbered_df = number_rows(df, [*keys, *order], "_place")
    offsets_df = numbered_df.groupBy(*keys).agg(F.expr("min(_place) AS _first"))
    return salted_join(numbered_df, offsets_df, keys, spread_by=["_place"]).selectExpr(
        *df.columns, f"_place - _first + 1 AS {name}"
    )


def with_running_total(
    df: DataFrame, order: Sequence[str], weight_col: str, name: str
) -> DataFrame:
    """Add the cumulative sum of the integer column `weight_col`, including the current row."""
    return with_running_totals(df, order, {name: weight_col})


def with_running_totals(
    df: DataFrame, order: Sequence[str], weights: Mapping[str, str]
) -> DataFrame:
    """Add several running totals with one sort; `weights` maps output names to input columns."""
    sorted_df = _range_partition_and_sort(df, order)
    sum_exprs = (
        F.expr(f"coalesce(sum({weight_col}), 0) {name}")
        for name, weight_col in weights.items()
    )
    subtotals = sorted(sorted_df.groupBy("_range").agg(*sum_exprs).collect())
    totals = {}
    for name, weight_col in weights.items():
        offsets = accumulate((row[name] for row in subtotals), initial=0)
        local_sum = F.expr(
            f"sum({weight_col}) OVER (PARTITION BY _range ORDER BY _serial ROWS UNBOUNDED PRECEDING)"
        )
        totals[name] = local_sum + _lookup_by_partition(
            dict(zip((row[0] for row in subtotals), offsets))
        )
    # Hash partitioning on the range id would put several ranges in one task and leave others empty.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned_df = sorted_df.repartitionById(
        max(num_partitions, len(subtotals)), "_range"
    )
    return repartitioned_df.withColumns(totals).drop("_range", "_serial")


def top_n_rows(df: DataFrame, order: Sequence[str], count: int, name: str) -> DataFrame:
    """Return the first `count` rows with 1-based ranks; each task shuffles only its local top N."""
    top_df = df.orderBy(*map(F.expr, order)).limit(count)
    entry_expr = f"struct(struct({', '.join(order)}) AS place, struct({', '.join(df.columns)}) AS row)"
    return (
        top_df.agg(F.expr(f"sort_array(collect_list({entry_expr})) AS _best"))
        .selectExpr("posexplode(_best.row) AS (_index, _row)")
        .selectExpr("_row.*", f"_index + 1L AS {name}")
    )


def page(df: DataFrame, order: Sequence[str], index: int, size: int) -> DataFrame:
    """Return page `index` (0-based) with `item_number` (1-based) and `total_items` columns.

    A deep page is first located by counting, so only the rows around it are sorted.
    """
    if index < 0 or size < 1:
        raise ValueError("a page needs an index of at least 0 and a size of at least 1")
    first, last = index * size + 1, (index + 1) * size
    if last <= SHALLOW_ROWS:
        total = df.agg(F.expr("count(*)")).scalar()
        numbered_df = top_n_rows(df, order, last, "item_number")
    else:
        rank_range = select_rank_range(df, order, first, last, spare=SHALLOW_ROWS)
        total = F.expr(f"{rank_range.total}L")
        numbered_df = number_rows(
            rank_range.rows, order, "item_number", start=rank_range.before + 1
        )
    page_df = numbered_df.filter(f"item_number BETWEEN {first} AND {last}")
    return page_df.withColumn("total_items", total)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], count: int, name: str
) -> DataFrame:
    """Return the first `count` rows per key with 1-based ranks.

    Up to its window group limit threshold, Spark applies the limit in each task before the shuffle.
    Above the threshold, a salted first pass provides the same reduction.
    """
    if count < 1:
        raise ValueError("the limit must be at least 1")
    keys_sql = ", ".join(keys)
    order_sql = ", ".join(order)

    def rank_and_limit(candidates_df: DataFrame, partition_sql: str) -> DataFrame:
        rank = F.expr(
            f"row_number() OVER (PARTITION BY {partition_sql} ORDER BY {order_sql})"
        )
        return candidates_df.withColumn(name, rank).filter(f"{name} <= {count}")

    if count > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = rank_and_limit(df, f"{keys_sql}, pmod(xxhash64({order_sql}), {SALTS})")
    return rank_and_limit(df, keys_sql)


def _range_partition_and_sort(df: DataFrame, order: Sequence[str]) -> DataFrame:
    sort_keys = [F.expr(expression) for expression in order]
    return checkpointed(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _serial",
        )
    )


def _lookup_by_partition(values: Mapping[int, int]) -> Column:
    """Look up a value by partition id, using a single literal regardless of the partition count."""
    dense_values = [values.get(index, 0) for index in range(max(values, default=0) + 1)]
    return F.expr(f"from_json('{json.dumps(dense_values)}', 'array<bigint>')[_range]")
