"""Tests for count-based selection of rank ranges."""

from __future__ import annotations

import pytest

from kerbstone.operators import ordering, selection
from kerbstone.operators.selection import select_rank_range
from tests.support import assert_rows_equal

# Sort keys with nulls, values that JSON rounds or cannot represent, and many duplicates.
EDGE_CASE_KEYS = {
    "text": "if(id % 5 = 0, NULL, array('', 'é', 'a b', 'Z')[id % 4] || id % 7)",
    "instant": "timestamp_micros(id * 7 % 311)",
    "number": "if(id % 9 = 0, double('NaN'), if(id % 9 = 1, double('-inf'), sin(id)))",
    "tie": "if(id % 3 = 0, 200, id)",
}


@pytest.mark.parametrize("kind", EDGE_CASE_KEYS)
def test_rank_range_is_contiguous_and_covers_requested_ranks(spark, kind):
    df = spark.range(0, 400, numPartitions=3).selectExpr(
        "id", f"{EDGE_CASE_KEYS[kind]} AS place"
    )
    sorted_ids = [row.id for row in df.orderBy("place").select("id").collect()]
    result = select_rank_range(df, ["place"], 181, 190, spare=20, splitters=12)
    assert (
        result.total == 400
        and result.before < 181
        and result.before + result.size >= 190
    )
    expected_ids = sorted_ids[result.before : result.before + result.size]
    assert_rows_equal(result.rows.select("id"), [(row_id,) for row_id in expected_ids])


def test_ties_are_not_split_and_out_of_range_ranks_return_no_rows(spark):
    df = spark.range(50).selectExpr("id", "1 AS same")
    assert select_rank_range(df, ["same"], 10, 12, spare=0)[1:] == (50, 0, 50)
    for input_df, row_count in ((df, 50), (df.filter("id < 0"), 0)):
        result = select_rank_range(input_df, ["id"], 51, 60, spare=0)
        assert result.rows.isEmpty() and result[1:] == (0, row_count, row_count)


def test_deep_pagination_checkpoints_and_sorts_only_nearby_rows(spark, monkeypatch):
    checkpointed_dfs = []
    original_checkpoint = selection.checkpointed

    def capture_checkpoint(df):
        checkpointed_dfs.append(original_checkpoint(df))
        return checkpointed_dfs[-1]

    for module in (ordering, selection):
        monkeypatch.setattr(module, "checkpointed", capture_checkpoint)
    df = spark.range(1_000_000).selectExpr("id % 2 AS half", "id")
    expected = [
        (1, 999_999 - 2 * n, 500_001 + n, 1_000_000) for n in range(200_000, 200_010)
    ]
    assert_rows_equal(ordering.page(df, ["half", "-id"], 70_000, 10), expected)
    assert max(df.count() for df in checkpointed_dfs) < 50_000
