from __future__ import annotations

from random import Random

import pytest

from kerbstone.llm import substring_dedup
from kerbstone.llm.substring_dedup import remove_repeated_passages, find_repeated_spans
from kerbstone.session import changed_settings
from tests.llm.corpus import (
    BLANK_TEXTS,
    TEXT_SCHEMA,
    apply_random_edits,
    reference_substring_dedup,
    random_words,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_rows_equal, make_df, collect_sorted_rows


def assert_matches_brute_force(spark, docs: list[tuple], min_words: int) -> None:
    result = remove_repeated_passages(
        make_df(spark, TEXT_SCHEMA, docs).repartition(3), min_words
    ).collect()
    actual = [(row.doc_id, words_of(row.text)) for row in result]
    assert sorted(actual, key=repr) == sorted(
        reference_substring_dedup(docs, min_words), key=repr
    )
    assert all(row.n_words - row.n_removed == len(words_of(row.text)) for row in result)


def test_keeps_first_occurrence_and_preserves_whitespace(spark):
    docs = [
        (2, "  x\ta b\nc  y\n\nb c d"),
        (1, "a b c d"),
        (3, "a b C d"),
        (4, "a  b  c"),
    ]
    assert_rows_equal(
        remove_repeated_passages(make_df(spark, TEXT_SCHEMA, docs), min_words=3),
        [
            (1, "a b c d", 4, 0, []),
            (2, "  x\ty\n\n", 8, 6, [(1, 4), (5, 8)]),
            (3, "a b C d", 4, 0, []),
            (4, "", 3, 3, [(0, 3)]),
        ],
    )


def test_near_threshold_passages_duplicates_and_periodic_text(spark, many_partitions):
    rng = Random(1)
    source = random_words(rng, 400)
    texts = [
        source,
        source,
        apply_random_edits(rng, source, 5),
        source[:49],
        source[100:150],
    ]
    for length in (48, 49, 50, 51, 99, 100, 250):
        start = rng.randrange(100)
        texts.append(
            [
                *random_words(rng, 30),
                *source[start : start + length],
                *random_words(rng, 9),
            ]
        )
    repeated_passage = random_words(rng, 70)
    texts += [
        repeated_passage * 3,
        ["la"] * 49,
        ["la"] * 300,
        ["la"] * 60,
        ["la", "di"] * 90,
        ["di", "la"] * 25,
    ]
    ids = rng.sample(range(-50, 50), len(texts))
    assert_matches_brute_force(spark, list(zip(ids, map(" ".join, texts))), 50)


@pytest.mark.parametrize("min_words", [1, 9])
def test_frequent_repeats_from_small_vocabulary(spark, min_words):
    rng = Random(min_words)
    docs = [
        (n, " ".join(random_words(rng, rng.randrange(60), 2 + n % 3)))
        for n in range(60)
    ]
    assert_matches_brute_force(spark, docs, min_words)


def test_shuffle_join_fallback_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "BROADCAST_SPANS", 0)
    rng = Random(7)
    docs = [(n, " ".join(random_words(rng, rng.randrange(60), 3))) for n in range(40)]
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_brute_force(
            spark, [*docs, *docs[30:], (None, docs[9][1]), (50, None)], 6
        )


def test_edge_case_rows_and_very_long_text(spark):
    rng = Random(2)
    long_text = " ".join(random_words(rng, 200_000))
    passage = " ".join(random_words(rng, 60))
    docs = [
        *enumerate(BLANK_TEXTS),
        (None, passage),
        (5, passage),
        (5, passage),
        (5, f"x {passage}"),
    ]
    docs += [
        (6, f"{passage} y"),
        (6, f"{passage} y"),
        (6, f"z z {passage}"),
        (7, long_text),
    ]
    docs += [
        (2**63 - 1, long_text[-3000:]),
        (-(2**63), long_text[:900]),
        (8, "x" * 2_000_000),
    ]
    assert_matches_brute_force(spark, docs, 50)


@pytest.mark.parametrize(
    ("crowded", "share"), [(0, 0.0), (10**6, 0.0), (0, 1.0), (128, 0.1)]
)
def test_spans_are_independent_of_sharding_config(
    spark, many_partitions, crowded, share
):
    rng = Random(3)
    passage = random_words(rng, 60)
    texts = [
        [*random_words(rng, n % 40), *passage, *random_words(rng, 20)]
        for n in range(150)
    ]
    docs_df = make_df(spark, TEXT_SCHEMA, list(enumerate(map(" ".join, texts))))
    spans_df = find_repeated_spans(
        docs_df, shard_bytes=2000, crowded_segments=crowded, sampled_share=share
    )
    assert_rows_equal(
        spans_df.drop("version"), [(n, n % 40, n % 40 + 60) for n in range(1, 150)]
    )


def test_common_boilerplate_and_near_duplicate_cluster(spark):
    rng = Random(4)
    boilerplate = random_words(rng, 70)
    original = random_words(rng, 120)
    texts = [
        [*random_words(rng, 9, 3), *boilerplate[n % 30 :], *random_words(rng, 9, 3)]
        for n in range(300)
    ]
    texts += [apply_random_edits(rng, original, n % 4) for n in range(300)]
    texts += [random_words(rng, 80) for _ in range(300)]
    assert_matches_brute_force(
        spark, list(zip(rng.sample(range(900), 900), map(" ".join, texts))), 50
    )


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs_df = with_conflicting_columns(
        make_df(spark, TEXT_SCHEMA, [(1, "a b"), (2, "a b c")])
    )
    result_df = remove_repeated_passages(docs_df, 2)
    assert result_df.columns == [*docs_df.columns, "n_removed", "removed_spans"]
    assert collect_sorted_rows(
        result_df.select("text", "n_words", "spans", "row", "`a.b`")
    ) == [
        ("a b", 2, "extra", "extra", "extra"),
        ("c", 3, "extra", "extra", "extra"),
    ]
    assert remove_repeated_passages(make_df(spark, TEXT_SCHEMA, [])).isEmpty()
