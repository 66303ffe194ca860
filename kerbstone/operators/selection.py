"""Select rows by rank without sorting or shuffling the table.

Sampled sort keys split the data into range buckets, and the bucket counts identify which ones
contain the requested ranks; see Floyd and Rivest, "Expected time bounds for selection" (1975). Both
passes read only the sort keys. The choice of splitters affects performance, not correctness.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from kerbstone.sources.scratch import checkpointed

SPLITTERS = 1023


class RankRange(NamedTuple):
    """A range of `size` consecutively ranked `rows`, at offset `before` within `total` rows."""

    rows: DataFrame
    size: int
    before: int
    total: int


def select_rank_range(
    df: DataFrame,
    order: Sequence[str],
    first: int,
    last: int,
    spare: int,
    splitters: int = SPLITTERS,
) -> RankRange:
    """Return the rows ranked `first` to `last` (1-based), plus some adjacent rows.

    Sort keys are column names or SQL expressions, ascending with nulls first. Each iteration
    checkpoints only the rows it retains, about one in `splitters`, as input for the next. It stops
    once at most `spare` extra rows remain or no rows are pruned, since equal keys are never split
    across buckets. Ranks beyond the row count yield no rows.
    """
    rank_range = _narrow_range(df, order, first, last, splitters)
    total = rank_range.total
    offset = rank_range.before
    while last - first + 1 + spare < rank_range.size < rank_range.total:
        rank_range = _narrow_range(
            rank_range.rows, order, first - offset, last - offset, splitters
        )
        offset += rank_range.before
    return rank_range._replace(before=offset, total=total)


def _narrow_range(
    df: DataFrame, order: Sequence[str], first: int, last: int, splitters: int
) -> RankRange:
    bucket_index = _range_bucket_index(df, order, splitters)
    selected_buckets = []
    size = 0
    offset = 0
    total = 0
    for bucket, count in sorted(
        df.select(bucket_index.alias("n")).groupBy("n").count().collect()
    ):
        if total + count < first:
            offset += count
        elif total < last:
            selected_buckets.append(bucket)
            size += count
        total += count
    selected_df = (
        checkpointed(df.filter(bucket_index.isin(selected_buckets)))
        if selected_buckets
        else df.limit(0)
    )
    return RankRange(selected_df, size, offset, total)


def _range_bucket_index(df: DataFrame, order: Sequence[str], count: int) -> Column:
    """Return each row's bucket index: the number of sampled keys at or below its sort key.

    Uses binary search over `count` sampled keys, embedded in the plan as a single literal.
    """
    sort_key = F.struct(*(F.expr(key).alias(f"key{i}") for i, key in enumerate(order)))
    sample_df = (
        df.select(sort_key.alias("place"), F.rand().alias("draw"))
        .orderBy("draw")
        .limit(count)
    )
    (sample_json,) = sample_df.selectExpr("to_json(collect_list(place))").first()
    splitters = F.sort_array(
        F.from_json(F.lit(sample_json), ArrayType(sample_df.schema[0].dataType))
    )

    def advance_index(index: Column, step: Column) -> Column:
        can_advance = F.get(splitters, index + step - 1) <= sort_key
        return F.when(can_advance, index + step).otherwise(index)

    steps = [1 << bit for bit in reversed(range(count.bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), advance_index)
