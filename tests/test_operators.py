"""Compare the generic operators with brute-force references on multi-partition inputs."""

from __future__ import annotations

from datetime import timedelta
from random import Random

import pytest

from kerbstone.functions.times import HOUR, MINUTE
from kerbstone.operators import ordering
from kerbstone.operators.as_of import History, as_of_join
from kerbstone.operators.gaps import fill_gaps
from kerbstone.operators.intervals import count_within, summarize_within
from kerbstone.operators.skew import Lookup, grid_join, salted_join
from kerbstone.operators.slices import with_next_time
from tests.support import assert_rows_equal, make_df, relative_time

pytestmark = pytest.mark.usefixtures("many_partitions")


def skewed_key(rng: Random) -> str:
    return rng.choice(["hot", "hot", f"k{rng.randrange(9)}"])


@pytest.fixture
def items(spark):
    rng = Random(1)
    rows = [
        (skewed_key(rng), n, rng.randint(-3, 9)) for n in rng.sample(range(900), 300)
    ]
    return make_df(spark, "key string, n bigint, weight bigint", rows), sorted(rows)


def test_number_rows(items):
    df, sorted_rows = items
    expected = [
        (*row, row_number, 300) for row_number, row in enumerate(sorted_rows, 5)
    ]
    assert_rows_equal(
        ordering.number_rows(df, ["key", "n"], "place", 5, "total"), expected
    )


def test_number_rows_uses_reliable_checkpoint(items):
    numbered_df = ordering.number_rows(items[0], ["key", "n"], "place")
    lineage = numbered_df.rdd.toDebugString().decode()
    assert "ReliableCheckpointRDD" in lineage and "Shuffled" not in lineage


def reference_row_numbers(sorted_rows: list[tuple]) -> list[tuple]:
    keys = [key for key, *_ in sorted_rows]
    return [
        (*row, keys[: index + 1].count(row[0])) for index, row in enumerate(sorted_rows)
    ]


def test_number_within(items):
    df, sorted_rows = items
    assert_rows_equal(
        ordering.number_within(df, ["key"], ["n"], "place"),
        reference_row_numbers(sorted_rows),
    )


@pytest.mark.parametrize("threshold", ["1000", "2"])
def test_top_n_per_key_with_and_without_salting(items, settings, threshold):
    df, sorted_rows = items
    expected = [row for row in reference_row_numbers(sorted_rows) if row[-1] <= 12]
    with settings({"spark.sql.optimizer.windowGroupLimitThreshold": threshold}):
        assert_rows_equal(
            ordering.top_n_per_key(df, ["key"], ["n"], 12, "place"), expected
        )


def test_running_total(items):
    df, sorted_rows = items
    expected = [
        (*row, sum(r[2] for r in sorted_rows[: i + 1]))
        for i, row in enumerate(sorted_rows)
    ]
    assert_rows_equal(
        ordering.with_running_total(df, ["key", "n"], "weight", "total"), expected
    )


@pytest.mark.parametrize("index", [0, 3, 1500, 1714, 1715])
def test_pagination_handles_shallow_deep_partial_and_empty_pages(spark, index):
    offsets = range(index * 7, min(index * 7 + 7, 12_000))
    expected = [(11_999 - offset, offset + 1, 12_000) for offset in offsets]
    assert_rows_equal(ordering.page(spark.range(12_000), ["-id"], index, 7), expected)


@pytest.mark.parametrize(("index", "size"), [(-1, 10), (0, 0)])
def test_pagination_rejects_invalid_index_or_size(spark, index, size):
    with pytest.raises(ValueError):
        ordering.page(spark.range(3), ["id"], index, size)


def count_partitions_with_key(df, key: str | None) -> int:
    key_partitions = df.selectExpr("key", "spark_partition_id() AS task").collect()
    return len(
        {partition_id for row_key, partition_id in key_partitions if row_key == key}
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_distributes_hot_and_null_keys(
    spark, items, how
):
    fact_df = items[0].union(items[0].selectExpr("NULL", "n", "weight"))
    dim_df = make_df(
        spark, "key string, tag int", [("hot", 1), ("hot", 2), ("k1", 3), (None, 4)]
    )
    joined_df = salted_join(fact_df, dim_df, ["key"], ["n"], how, rows_per_share=10)
    assert_rows_equal(joined_df, fact_df.join(dim_df, "key", how))
    assert count_partitions_with_key(joined_df, "hot") > 3
    assert how == "inner" or count_partitions_with_key(joined_df, None) > 3


def test_salted_join_uses_precomputed_counts_and_skips_salting_when_broadcastable(
    items, settings
):
    fact_df = items[0]
    counts_df = fact_df.groupBy("key").count()
    joined_df = salted_join(
        fact_df, counts_df, ["key"], ["n"], rows_per_share=10, counted_as="count"
    )
    assert_rows_equal(joined_df, fact_df.join(counts_df, "key"))
    assert count_partitions_with_key(joined_df, "hot") > 3
    with settings({"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        assert salted_join(fact_df, counts_df, ["key"], ["n"]).sameSemantics(
            fact_df.join(counts_df, "key")
        )


@pytest.mark.parametrize(("left_rows", "right_rows"), [(1, 900), (900, 1), (40, 50)])
def test_grid_join_distributes_hot_key_on_either_side(spark, left_rows, right_rows):
    def make_skewed_df(hot_row_count: int, column: str):
        rows = [("hot", n) for n in range(hot_row_count)] + [
            ("cold", 1),
            ("cold", 2),
            (None, 3),
            (column, 4),
        ]
        return make_df(spark, f"key string, {column} int", rows)

    left_df = make_skewed_df(left_rows, "a")
    right_df = make_skewed_df(right_rows, "b")
    joined_df = grid_join(left_df, right_df, ["key"], rows_per_share=10)
    assert_rows_equal(joined_df, left_df.join(right_df, "key"))
    assert count_partitions_with_key(joined_df, "hot") > 3


@pytest.mark.parametrize("small_bytes", [0, 1000])
def test_lookup_is_broadcast_only_below_size_threshold(spark, items, small_bytes):
    dim_df = make_df(spark, "key string, tag int", [("hot", 1), ("k1", 3)])
    lookup = Lookup(dim_df, ["key"], small_bytes)
    assert lookup.is_small == (small_bytes > 0)
    assert_rows_equal(
        lookup.attach(items[0], ["n"], "left"), items[0].join(dim_df, "key", "left")
    )


def test_as_of_join_handles_slice_boundaries_ties_and_ttl(spark):
    rng = Random(2)
    versions = [
        (skewed_key(rng), relative_time(minutes=rng.randrange(0, 900, 5)), n, -n)
        for n in range(150)
    ]
    requests = [
        (
            n,
            rng.choice([skewed_key(rng), None]),
            relative_time(minutes=rng.randrange(0, 1000, 5)),
        )
        for n in range(300)
    ]
    requests += [
        (n + 300, key, ts + timedelta(microseconds=1)) for n, key, ts in requests
    ]
    ttls = {"short": 10 * MINUTE, "long": 45 * MINUTE}

    def lookup_as_of(key, ts, ttl):
        candidates = [v for v in versions if v[0] == key and ts - ttl <= v[1] <= ts]
        return (max(candidates)[1], max(candidates)[3]) if candidates else None

    history_df = make_df(
        spark, "key string, time timestamp, rank int, value int", versions
    )
    joined_df = as_of_join(
        make_df(spark, "id int, key string, asked timestamp", requests),
        [History(name, history_df, ttl, ["rank"]) for name, ttl in ttls.items()],
        "key",
        "asked",
        "time",
        MINUTE,
    )
    assert_rows_equal(
        joined_df,
        [
            (*req, *(lookup_as_of(*req[1:], ttl) for ttl in ttls.values()))
            for req in requests
        ],
    )


def test_next_time_crosses_empty_slices(spark):
    rng = Random(3)
    rows = list(
        {
            (skewed_key(rng), relative_time(minutes=rng.randrange(2000)))
            for _ in range(120)
        }
    )
    expected = [
        (key, ts, min((t for k, t in rows if k == key and t > ts), default=None))
        for key, ts in rows
    ]
    events_df = make_df(spark, "key string, ts timestamp", rows)
    assert_rows_equal(with_next_time(events_df, "key", "ts", HOUR, "next"), expected)


def test_events_within_open_empty_and_reversed_intervals(spark):
    rng = Random(4)

    def random_time():
        return relative_time(minutes=rng.randrange(30))

    events = [(skewed_key(rng), random_time()) for _ in range(200)]
    intervals = [
        (
            n,
            skewed_key(rng),
            random_time(),
            rng.choice([random_time(), random_time(), None]),
        )
        for n in range(150)
    ]
    times_by_interval = {
        interval: [
            t
            for k, t in events
            if k == interval[1]
            and interval[2] <= t < (interval[3] or relative_time(days=1))
        ]
        for interval in intervals
    }
    args = (
        make_df(
            spark, "id int, key string, start timestamp, stop timestamp", intervals
        ),
        make_df(spark, "key string, ts timestamp", events),
        *("key", "ts", "start", "stop"),
    )
    assert_rows_equal(
        count_within(*args),
        [(*interval, len(times)) for interval, times in times_by_interval.items()],
    )
    assert_rows_equal(
        summarize_within(*args),
        [
            (*interval, len(times), min(times), max(times))
            for interval, times in times_by_interval.items()
            if times
        ],
    )


def test_fill_gaps(spark):
    rows = [("a", 2, 20), ("a", 4, 40), (None, 1, 9)]
    df = make_df(spark, "key string, day int, value int", rows)
    filled_rows = [("a", 2, 20), ("a", 3, None), ("a", 4, 40), (None, 1, 9)]
    assert_rows_equal(fill_gaps(df, ["key"], "day"), filled_rows)
    padding_rows = [("a", 1, None), *((None, day, None) for day in (2, 3, 4))]
    assert_rows_equal(fill_gaps(df, ["key"], "day", (1, 4)), filled_rows + padding_rows)
