from __future__ import annotations

from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kerbstone.llm.frames import stored
from tests.llm.corpus import (
    BLANK_TEXTS,
    DOCUMENT_SCHEMA,
    SYLLABLES,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_arrow_table, make_df

CLEAN_DOC_IDS = set(range(90))
FOREIGN, COPY, NEAR_COPY, QUOTING, EXCERPT, LONG = range(200, 206)
UNIQUE_TEXT = random_text(Random(2), "aa", 40) + " lolololololo"


@pytest.fixture(scope="module")
def documents() -> list[tuple]:
    random = Random(1)
    texts = {
        n: (random_text(random, lang, 300), lang)
        for n, lang in enumerate(list(SYLLABLES) * 30)
    }
    excerpt = " ".join(texts[3][0].split()[100:160])
    texts |= {100 + n: (text, "aa") for n, text in enumerate([*BLANK_TEXTS, "1 2 3"])}
    texts |= {
        FOREIGN: ("совсем другой язык " * 9, None),
        COPY: texts[0],
        NEAR_COPY: (f"{texts[6][0]} kalo", "aa"),
        QUOTING: (f"{UNIQUE_TEXT} {excerpt} wewewewewe", "aa"),
        EXCERPT: (excerpt, "aa"),
        LONG: (random_text(random, "bb", 200_000), None),
        None: (random_text(random, "cc", 40), "cc"),
    }
    sources = ["web", "books", None]
    rows = [
        (n, *doc, sources[(n or 0) // 3 % 3], len(doc[0] or ""))
        for n, doc in texts.items()
    ]
    return rows + rows[:2]


@pytest.fixture(scope="module")
def results(spark, documents) -> dict:
    docs_df = input_df = with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, documents)
    )
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = stored(stage(spark, docs_df, ""))
        rows_by_stage[name] = docs_df.collect()
    return rows_by_stage


def ids(rows: list) -> set:
    return {row.doc_id for row in rows}


def test_each_filter_drops_only_its_target_documents(results):
    assert ids(results["language_id"]) == CLEAN_DOC_IDS | {
        COPY,
        NEAR_COPY,
        QUOTING,
        EXCERPT,
        LONG,
        None,
    }
    assert ids(results["near_dedup"]) == CLEAN_DOC_IDS | {QUOTING, EXCERPT, LONG, None}
    assert ids(results["substring_dedup"]) == CLEAN_DOC_IDS | {QUOTING, LONG, None}
    assert len(results["near_dedup"]) == len(ids(results["near_dedup"]))


def test_modifies_only_document_with_duplicate_substring(results, documents):
    expected_text = f"{UNIQUE_TEXT} wewewewewe"
    modified_rows = [
        row for row in results["substring_dedup"] if row[:5] not in documents
    ]
    assert [(row.text, row.n_chars) for row in modified_rows] == [
        (expected_text, len(expected_text))
    ]
    assert {value for row in results["source_mix"] for value in row[5:]} == {"extra"}


def test_packs_all_source_mix_rows_including_upsampled_copies(results):
    mixed = results["source_mix"]
    assert set(mixed) <= set(results["substring_dedup"]) and len(mixed) > len(
        set(mixed)
    )
    packed_doc_ids = [piece.doc_id for piece in results["packing"] if piece.start == 0]
    assert sorted(packed_doc_ids, key=str) == sorted(
        (row.doc_id for row in mixed), key=str
    )


def test_all_stages_tolerate_invalid_utf8(spark, documents, tmp_path):
    # Deliberately append invalid UTF-8 bytes.
    corrupted_text = F.expr("text || string(X'20ff20c3')")
    docs_df = make_df(spark, DOCUMENT_SCHEMA, documents[:6]).withColumn(
        "text", corrupted_text
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert ids(corpus_pipeline.run(spark, str(tmp_path)).collect()) >= {3, 4, 5}


def test_run_with_output_dir_resumes_after_last_completed_stage(
    spark, documents, tmp_path, monkeypatch
):
    def run_pipeline(first_stage, second_stage):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [("first", first_stage), ("second", second_stage)],
        )
        return corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "output"))

    pq.write_table(
        make_arrow_table(DOCUMENT_SCHEMA, documents[:5]), tmp_path / "documents.parquet"
    )
    with pytest.raises(ZeroDivisionError):
        run_pipeline(lambda _, df, __: df.filter("doc_id > 0"), lambda *_: 1 / 0)
    resumed_df = run_pipeline(
        lambda *_: 1 / 0, lambda _, df, __: df.filter("doc_id < 3")
    )
    assert ids(resumed_df.collect()) == {1, 2}


def test_empty_input_returns_no_pieces(spark, tmp_path):
    pq.write_table(
        make_arrow_table(DOCUMENT_SCHEMA, []), tmp_path / "documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
