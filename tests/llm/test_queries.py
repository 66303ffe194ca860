"""Tests for the predefined corpus queries, run against the sample tables."""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

from kerbstone.llm import queries, queries_sql
from kerbstone.llm.exact_search import exact_top_k
from kerbstone.llm.vector_search import recall
from tests.support import assert_rows_equal, run_sql


@pytest.fixture
def table(spark, sample_dir):
    return lambda name: queries.read_corpus_table(spark, sample_dir, name)


def share(df, condition: str) -> float:
    return df.selectExpr(f"avg(int({condition}))").first()[0]


@pytest.mark.parametrize(
    "name",
    [
        "substring_dedup",
        "exact_search",
        "near_duplicates",
        "phrase_collocations",
        "infilled_texts",
    ],
)
def test_matches_reference_sql(spark, sample_dir, name):
    actual = getattr(queries, name)(spark, sample_dir).toArrow()
    expected = run_sql(getattr(queries_sql, name.upper()), sample_dir)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows_equal(actual, expected)


def test_approximate_neighbours_meet_recall_target(spark, sample_dir, table):
    ground_truth_df = exact_top_k(
        table("embeddings"), table("embeddings").where("vec_id % 20 = 0"), 20
    )
    assert (
        recall(queries.approximate_neighbours(spark, sample_dir), ground_truth_df)
        >= 0.9
    )


def test_source_mix_meets_budget(spark, sample_dir):
    plan_df = queries.source_mix(spark, sample_dir)
    assert plan_df.selectExpr("sum(taken) / sum(size)").first()[0] == pytest.approx(
        1.5, abs=0.03
    )
    assert share(plan_df, "taken <= 2 * size AND target <= 2 * source_size") == 1


def test_urls_without_matching_rule_are_blocked_by_host_keywords(spark, sample_dir):
    unmatched_df = queries.url_verdicts(spark, sample_dir).where("rule IS NULL")
    assert (
        share(
            unmatched_df,
            "(verdict = 'block') = (host RLIKE 'pills|casino|bets|adult|spam|ads')",
        )
        == 1
    )


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir, table):
    predictions_df = queries.language_id(spark, sample_dir).join(
        table("documents"), "doc_id"
    )
    assert share(predictions_df, "held_out") == pytest.approx(1 / 3, abs=0.05)
    assert (
        share(predictions_df.where("held_out"), "lang_pred = lang AND NOT rejected")
        > 0.98
    )


def test_quality_recall_per_class_on_held_out_documents(spark, sample_dir, table):
    scored_df = (
        queries.quality_scores(spark, sample_dir)
        .where("held_out")
        .join(table("labels"), "doc_id")
    )
    for label in (0, 1):
        assert share(scored_df.where(f"quality = {label}"), "predicted = quality") > 0.9


def test_license_scan_finds_all_notices_without_false_positives(
    spark, sample_dir, table
):
    scanned_df = queries.license_scan(spark, sample_dir).join(
        table("documents"), "doc_id"
    )
    assert (
        share(
            scanned_df,
            "(license IS NOT NULL) = (text RLIKE '(?i)license|rights reserved')",
        )
        == 1
    )
    assert share(scanned_df, "license IS NOT NULL") > 0


def test_packed_piece_checksums(spark, small_dir):
    tokenizer = Tokenizer.from_str(queries.load_word_vocabulary().definition)
    token_ids = {
        doc["doc_id"]: np.array(
            [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 1], "<u4"
        )
        for doc in pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    }
    pieces = queries.packed_pieces(spark, small_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )


def test_best_fit_checksums_and_padding_overhead(spark, sample_dir):
    tokenizer = Tokenizer.from_str(queries.load_byte_vocabulary().definition)
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    encodings = tokenizer.encode_batch(docs["text"], add_special_tokens=False)
    token_ids = {
        doc_id: np.array([*encoding.ids, 0], "<u4")
        for doc_id, encoding in zip(docs["doc_id"], encodings)
    }
    pieces = queries.best_fit_pieces(spark, sample_dir).collect()
    assert sum(piece.length for piece in pieces) == (
        total_tokens := sum(map(len, token_ids.values()))
    )
    assert len({piece.sequence_id for piece in pieces}) < 1.005 * total_tokens / 2048
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )


@pytest.mark.parametrize("query", [queries.source_mix, queries.license_scan])
def test_native_queries_avoid_python_udfs_and_cross_joins(
    spark, small_dir, monkeypatch, query
):
    captured_dfs = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: (
            captured_dfs.append(writer._df),
            original_write(writer, path),
        ),
    )
    captured_dfs.append(query(spark, small_dir))
    for df in captured_dfs:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not re.search("Python|Pandas|Arrow|CartesianProduct|NestedLoop", plan)
