"""Keyset pagination: each page starts after the last key of the previous page, at any depth.

The cursor predicate is pushed down to the scan and each task shuffles at most one page, so no full
sort, row numbering or checkpoint is needed. Concurrent inserts and deletes never shift later pages.
The `keys` must uniquely identify a row; rows with a null key are excluded.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F


def get_page_after(
    df: DataFrame, keys: Sequence[str], cursor: Sequence[object] | None, page_size: int
) -> DataFrame:
    """Return the first `page_size` rows after `cursor` (if given), with a `has_more` flag."""
    if page_size < 1:
        raise ValueError("a page must hold at least one row")
    remaining_df = df.dropna(subset=list(keys)).filter(is_after_cursor(keys, cursor))
    entry_expr = f"struct(struct({', '.join(keys)}) AS place, struct({', '.join(df.columns)}) AS row)"
    comparator = (
        "(one, other) -> if(one.place < other.place, -1, int(one.place > other.place))"
    )
    return (
        remaining_df.orderBy(*keys)
        .limit(page_size + 1)
        .selectExpr(
            f"array_sort(collect_list({entry_expr}), {comparator}).row AS found"
        )
        .selectExpr(
            f"inline(slice(found, 1, {page_size}))",
            f"size(found) > {page_size} AS has_more",
        )
    )


def iter_pages(
    df: DataFrame,
    keys: Sequence[str],
    page_size: int,
    cursor: Sequence[object] | None = None,
) -> Iterator[list[Row]]:
    """Lazily collect and yield successive pages."""
    while page := get_page_after(df, keys, cursor, page_size).collect():
        yield page
        if not page[-1].has_more:
            return
        cursor = [page[-1][key] for key in keys]


def is_after_cursor(keys: Sequence[str], cursor: Sequence[object] | None) -> Column:
    """Build the predicate `keys > cursor` from simple comparisons that allow Parquet pushdown."""
    if cursor is None:
        return F.lit(True)
    predicate = F.lit(False)
    for key, value in reversed(list(zip(keys, cursor, strict=True))):
        predicate = (F.col(key) > value) | ((F.col(key) == value) & predicate)
    return predicate
