"""Tests for n-gram counting with bounded task size. All test text is synthetic."""

from __future__ import annotations

from collections import Counter
from random import Random

from kerbstone import words
from tests.support import assert_rows_equal, make_df


def test_ngram_partition_size_stays_bounded_as_input_grows(spark, monkeypatch):
    monkeypatch.setattr(words, "TASK_PHRASE_BYTES", 20_000, raising=False)
    rng, max_partition_sizes = Random(1), []
    for num_texts in (100, 400):
        texts = [
            ["of", "the", *map(hex, rng.sample(range(10**5), 30))]
            for _ in range(num_texts)
        ]
        texts += texts[:10]
        rows = [(None,), ("",), *((", ".join(tokens).upper(),) for tokens in texts)]
        ngram_counts_df = words.count_ngrams(
            make_df(spark, "text string", rows).coalesce(1), 3
        )
        expected = Counter(
            (" ".join(tokens[start : start + length]), length)
            for tokens in texts
            for length in (1, 2, 3)
            for start in range(len(tokens) - length + 1)
        )
        assert_rows_equal(
            ngram_counts_df,
            [(*key, occurrences) for key, occurrences in expected.items()],
        )
        partition_sizes_df = (
            ngram_counts_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
        )
        max_partition_sizes.append(
            max(row["count"] for row in partition_sizes_df.collect())
        )
    assert max_partition_sizes[1] < 1.5 * max_partition_sizes[0]
