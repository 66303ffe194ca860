from __future__ import annotations

from contextlib import suppress
from itertools import pairwise
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import DataFrameWriter

from kerbstone.llm import frames
from kerbstone.llm.bottom_k import SimilarityConfig
from kerbstone.llm.components import connected_components
from kerbstone.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from tests.llm.corpus import (
    BLANK_TEXTS,
    TEXT_SCHEMA,
    apply_random_edits,
    reference_connected_components,
    reference_similarity_classes,
    random_words,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df


def run_near_dedup(spark, docs: list[tuple], *args):
    return cluster_near_duplicates(
        make_df(spark, TEXT_SCHEMA, docs).repartition(3), *args
    ).drop("version")


def assign_random_ids(rng: Random, texts: list[list[str]]) -> list[tuple]:
    return list(zip(rng.sample(range(-999, 9999), len(texts)), map(" ".join, texts)))


def test_pairs_at_threshold_are_clustered_transitively(spark):
    docs = [
        (4, "a b c d"),
        (3, "A B C D E"),
        (2, "b c d e"),
        (1, "c d e f"),
        (5, "É"),
        (6, "é"),
    ]
    expected = [(1, 4, 1, True), (2, 4, 2, True), (3, 5, 2, False), (4, 4, 2, False)]
    expected += [(5, 1, 5, True), (6, 1, 6, True)]
    assert_rows_equal(
        run_near_dedup(spark, docs, SimilarityConfig(shingle_words=1)), expected
    )


def test_sketches_do_not_miss_pairs_at_threshold(spark):
    texts = []
    for pair_id in range(300):
        one_fifth = 1 + pair_id % 150
        words = [f"{pair_id}-{n}" for n in range(5 * one_fifth)]
        num_unshared = one_fifth + (pair_id >= 150)
        start = (0, num_unshared // 2)[pair_id % 2]
        texts += [words[start:], words[: len(words) - (num_unshared - start)]]
    docs = list(enumerate(map(" ".join, texts)))
    duplicates_df = run_near_dedup(
        spark, docs, SimilarityConfig(shingle_words=1)
    ).filter("NOT kept")
    assert_rows_equal(
        duplicates_df.select("doc_id", "component_id"),
        [(2 * n + 1, 2 * n) for n in range(150)],
    )


@pytest.mark.parametrize(("width", "block_documents"), [(2, 8), (5, 128)])
def test_skewed_cluster_with_a_third_of_all_rows(
    spark, many_partitions, width, block_documents
):
    rng = Random(width)
    original = random_words(rng, 200)
    boilerplate = random_words(rng, 90)
    texts = [
        apply_random_edits(rng, original, rng.randrange(36 // width)) for _ in range(90)
    ]
    outliers = [apply_random_edits(rng, original, 30 // width) for _ in range(12)]
    texts += (
        outliers
        + [apply_random_edits(rng, outlier, 1) for outlier in outliers]
        + [original] * 10
    )
    texts += [boilerplate + random_words(rng, rng.randrange(5, 60)) for _ in range(80)]
    texts += [random_words(rng, rng.randrange(1, 9), 3) for _ in range(100)]
    for _ in range(40):
        texts.append(
            apply_random_edits(rng, texts[-1], 2)
            if len(texts[-1]) > 99
            else random_words(rng, 150)
        )
    docs = assign_random_ids(rng, texts)
    result_df = run_near_dedup(spark, docs, SimilarityConfig(width), block_documents)
    assert_rows_equal(result_df, reference_similarity_classes(docs, width))


def test_finds_near_duplicates_among_templated_documents(spark, many_partitions):
    rng = Random(6)
    templated_texts = [
        [
            f"field{n}-{rng.randrange(8)}" if n % 6 == 0 else f"word{n}"
            for n in range(300)
        ]
        for _ in range(400)
    ]
    edited_texts = [
        apply_random_edits(rng, text, rng.randrange(12, 22))
        for text in templated_texts[:60]
    ]
    docs = assign_random_ids(rng, templated_texts + edited_texts)
    expected = reference_similarity_classes(docs, 2)
    assert 10 < sum(not kept for *_, kept in expected) < 50
    assert_rows_equal(run_near_dedup(spark, docs, SimilarityConfig(2), 16), expected)


def test_custom_threshold_and_sketch_size(spark):
    rng = Random(3)
    docs = assign_random_ids(
        rng, [random_words(rng, rng.randrange(60), 90) for _ in range(120)]
    )
    result_df = run_near_dedup(
        spark, docs, SimilarityConfig(1, threshold=0.45, sketch_size=32)
    )
    assert_rows_equal(result_df, reference_similarity_classes(docs, 1, "0.45"))


def test_edge_case_rows_and_very_long_texts(spark):
    rng = Random(4)
    long_text = random_words(rng, 200_000)
    texts = [*BLANK_TEXTS * 2, "one", "ONE ", "one two", "two one", "x" * 2_000_000]
    docs = list(
        enumerate(
            [
                *texts,
                " ".join(long_text),
                " ".join(apply_random_edits(rng, long_text, 900)),
            ]
        )
    )
    assert_rows_equal(
        run_near_dedup(spark, [*docs, *docs[5:9], (None, "one")]),
        reference_similarity_classes(docs, 5),
    )


def test_deduplication_preserves_columns_and_rows_that_cannot_be_compared(spark):
    docs = [
        (2, "a b"),
        (1, "A b"),
        (1, "A b"),
        (None, "a b"),
        (3, "c"),
        (3, "d"),
        (4, None),
        (5, None),
    ]
    docs_df = with_conflicting_columns(make_df(spark, TEXT_SCHEMA, docs))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text", "version"),
        [(*doc, "extra") for doc in docs[2:]],
    )


def test_texts_without_candidate_pairs_are_not_shuffled(spark, settings, monkeypatch):
    rng = Random(8)
    texts = [random_words(rng, 10_000) for _ in range(100)]
    texts.append(apply_random_edits(rng, texts[0], 9))
    docs_df = make_df(spark, TEXT_SCHEMA, list(enumerate(map(" ".join, texts))))
    local_dirs = list(
        spark._jsc.env().blockManager().diskBlockManager().localDirsString()
    )
    file_sizes = {}
    original_write = DataFrameWriter.parquet

    def record_shuffle_file_sizes() -> None:
        for file in (
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                file_sizes[file] = file.stat().st_size

    def write_and_record(writer, path):
        original_write(writer, path)
        record_shuffle_file_sizes()

    record_shuffle_file_sizes()
    baseline_bytes = sum(file_sizes.values())
    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record)
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        duplicates_df = cluster_near_duplicates(docs_df).filter("NOT kept")
    assert_rows_equal(duplicates_df.select("doc_id", "component_id"), [(100, 0)])
    assert (
        0
        < sum(file_sizes.values()) - baseline_bytes
        < sum(len(" ".join(text)) for text in texts) / 4
    )


def test_saturated_filter_false_positives_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(frames, "FILTER_MASKS", 1)
    rng = Random(9)
    originals = [random_words(rng, 80) for _ in range(60)]
    docs = [
        (n % 150, " ".join(apply_random_edits(rng, rng.choice(originals), 1)))
        for n in range(300)
    ]
    versioned_df = make_df(spark, TEXT_SCHEMA, docs).selectExpr(
        "doc_id", "text", "xxhash64(text) AS version"
    )
    text_by_id = {
        row.doc_id: row.text
        for row in versioned_df.orderBy("version", ascending=False).collect()
    }
    assert_rows_equal(
        run_near_dedup(spark, docs, SimilarityConfig(2)),
        reference_similarity_classes(list(text_by_id.items()), 2),
    )


def test_empty_table(spark):
    assert run_near_dedup(spark, []).isEmpty()


def test_connected_components_on_long_path_star_and_degenerate_edges(spark):
    path = Random(5).sample(range(1000), 150)
    edges = [
        *pairwise(path),
        *((5000, leaf) for leaf in range(2000, 2300)),
        (7000, 7001),
        (7001, 7000),
    ]
    labels = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    edges_df = make_df(
        spark, "a bigint, b bigint", [*edges, (9000, 9000), (9001, None)]
    )
    assert_rows_equal(
        connected_components(edges_df),
        [pair for pair in labels.items() if pair[0] != pair[1]],
    )


def test_rejects_out_of_range_threshold():
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=80)
