from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from kerbstone.llm import batches, quality
from kerbstone.llm.arrays import mix64
from kerbstone.llm.batches import hash_strings
from kerbstone.llm.quality import SubwordModel, score_quality, train_quality_model
from tests.llm.corpus import (
    BLANK_TEXTS,
    TEXT_SCHEMA,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df

EXAMPLE_SCHEMA = "doc_id bigint, text string, quality int"


def examples(count: int, seed: int) -> list[tuple]:
    """Generate synthetic labelled texts. Low-quality texts have unique words with a common suffix."""
    rng, rows = Random(seed), []
    for doc_id in range(count):
        words, is_high_quality = (
            random_text(rng, "aa", rng.randint(20, 80)).split(),
            doc_id % 5 > 0,
        )
        suffix = "ness" if is_high_quality else "xxz"
        words[::3] = [f"{rng.randrange(10**6)}{suffix}" for _ in words[::3]]
        rows.append((doc_id, " ".join(words), int(is_high_quality)))
    return rows


@pytest.fixture(scope="module")
def model(spark) -> SubwordModel:
    examples_df = with_conflicting_columns(
        make_df(spark, EXAMPLE_SCHEMA, examples(1200, 1))
    )
    return train_quality_model(examples_df, examples_df)


def test_score_is_softmax_of_projected_mean_embedding():
    rng = np.random.default_rng(1)
    random_model = SubwordModel(rng.normal(size=(101, 4)), rng.normal(size=(4, 2)))
    features = ["ab", "<ab", "ab>", "<ab>", "é", "<é>"] + ["ab", "<ab", "ab>", "<ab>"]
    bigram_hashes = mix64(
        np.diff(hash_strings(pa.array(["ab", "é", "ab"])), prepend=np.uint64(0))
    )
    buckets = [
        0,
        *(
            np.concatenate((hash_strings(pa.array(features)), bigram_hashes)) % 100 + 1
        ).tolist(),
    ]
    exp_logits = np.exp(
        random_model.vectors[buckets].mean(axis=0) @ random_model.output
    )
    assert random_model.probabilities(pa.array(["ab é\nab"]))[0] == pytest.approx(
        exp_logits / exp_logits.sum()
    )


def reference_buckets(text: str, bucket_count: int) -> list[int]:
    """Return the hash bucket of each feature occurrence in the text."""
    words = text.split()
    features = words + [
        f"<{word}>"[i : i + size]
        for word in words
        for size in quality.NGRAM_SIZES
        for i in range(len(word) + 3 - size)
    ]
    bigram_hashes = mix64(np.diff(hash_strings(pa.array(words)), prepend=np.uint64(0)))
    hashes = [*hash_strings(pa.array(features)).tolist(), *bigram_hashes.tolist()]
    return [quality.END_MARKER, *(value % (bucket_count - 1) + 1 for value in hashes)]


def numerical_gradient(loss, weights: np.ndarray) -> np.ndarray:
    """Estimate the gradient of `loss` using central differences."""
    gradient = np.zeros_like(weights)
    for index in np.ndindex(weights.shape):
        delta = np.zeros_like(weights)
        delta[index] = 1e-6
        gradient[index] = (loss(weights + delta) - loss(weights - delta)) / 2e-6
    return gradient


def reference_sgd_step(
    model: SubwordModel, text: str, label: int, rate: float
) -> SubwordModel:
    buckets = reference_buckets(text, len(model.vectors))

    def loss(vectors: np.ndarray, output: np.ndarray) -> float:
        exp_logits = np.exp(vectors[buckets].mean(axis=0) @ output)
        return -np.log(exp_logits[label] / exp_logits.sum())

    bucket_freqs = np.bincount(buckets) / len(buckets)
    mean_embedding = model.vectors[buckets].mean(axis=0)
    grad_vectors = numerical_gradient(
        lambda vectors: loss(vectors, model.output), model.vectors
    )
    grad_output = numerical_gradient(
        lambda output: loss(model.vectors, output), model.output
    )
    return SubwordModel(
        model.vectors - rate / (1 + rate * bucket_freqs @ bucket_freqs) * grad_vectors,
        model.output
        - quality.OUTPUT_LEARNING_RATE
        * rate
        / (1 + mean_embedding @ mean_embedding)
        * grad_output,
    )


def test_sgd_matches_numerical_gradient_of_cross_entropy():
    rng = np.random.default_rng(2)
    initial_model = SubwordModel(
        *(rng.normal(size=shape).astype("f4") for shape in ((31, 3), (3, 2)))
    )
    shard = {"text": ["ab é ab", "kalo mi\tkalo kalo", "x"], "label": [1, 0, 1]}
    expected = SubwordModel(
        initial_model.vectors.astype("f8"), initial_model.output.astype("f8")
    )
    for text, label in 2 * list(zip(*shard.values(), strict=True)):
        expected = reference_sgd_step(expected, text, label, rate=2.0)
    (weights_batch,) = quality._run_gradient_descent(
        iter([pa.record_batch(shard)]), initial_model, rate=2.0, passes=2
    )
    actual = quality._average_parameters(
        weights_batch["weights"].to_pylist(), initial_model
    )
    assert actual.vectors == pytest.approx(expected.vectors, abs=1e-5)
    assert actual.output == pytest.approx(expected.output, abs=1e-5)


@pytest.mark.parametrize("portion_bytes", [1, 7, 40])
def test_preserves_bigrams_across_chunk_boundaries(monkeypatch, portion_bytes):
    rng = np.random.default_rng(3)
    random_model = SubwordModel(rng.normal(size=(101, 4)), rng.normal(size=(4, 2)))
    texts = pa.array(
        [
            random_text(Random(5), "aa", 40),
            None,
            "a" + " " * 99 + "b",
            " " * 99 + "c d",
            "",
        ]
    )
    expected = random_model.probabilities(texts)
    monkeypatch.setattr(batches, "PORTION_BYTES", portion_bytes)
    assert random_model.probabilities(texts) == pytest.approx(expected, rel=1e-12)


def test_subword_features_generalise_to_unseen_words(spark, model):
    scored_df = score_quality(make_df(spark, EXAMPLE_SCHEMA, examples(400, 2)), model)
    assert scored_df.filter("predicted = quality").count() >= 396


def test_detects_single_word_repetition_for_any_word(spark):
    rng = Random(4)
    texts = [
        random_text(rng, "bb", 60) if n % 4 else f"{random_text(rng, 'bb', 1)} " * 60
        for n in range(600)
    ]
    examples_df = make_df(
        spark,
        EXAMPLE_SCHEMA,
        [(n, text, min(n % 4, 1)) for n, text in enumerate(texts)],
    )
    model = train_quality_model(examples_df, examples_df.filter("doc_id < 400"))
    scored_df = score_quality(examples_df.filter("doc_id >= 400"), model)
    assert scored_df.filter("predicted = quality").count() >= 196


def test_training_on_capped_sample_is_independent_of_row_order(spark):
    rows = examples(300, 3)
    dfs = make_df(spark, EXAMPLE_SCHEMA, rows), make_df(
        spark, EXAMPLE_SCHEMA, rows[::-1] * 2
    ).repartition(5)
    baseline_model, reordered_model = (
        train_quality_model(df, df, max_examples=60) for df in dfs
    )
    assert np.array_equal(baseline_model.vectors, reordered_model.vectors)
    assert (
        score_quality(dfs[0], baseline_model).filter("predicted = quality").count()
        >= 290
    )


def test_scores_edge_case_texts(spark, model):
    docs = [
        *enumerate(BLANK_TEXTS),
        (None, "1xxz " * 500_000),
        (5, "x" * 1_500_000),
        (5, "😀"),
    ]
    scored_rows = score_quality(
        with_conflicting_columns(make_df(spark, TEXT_SCHEMA, docs * 2)), model
    ).collect()
    assert len(scored_rows) == 2 * len(docs)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    assert len({row.score for row in scored_rows if row.text in BLANK_TEXTS}) == 1
    assert {row.predicted for row in scored_rows if row.doc_id is None} == {0}


def test_trains_on_single_class_and_null_texts(spark):
    examples_df = make_df(spark, EXAMPLE_SCHEMA, [(1, None, 0), (2, "a", 0)])
    assert_rows_equal(
        score_quality(
            examples_df, train_quality_model(examples_df, examples_df)
        ).select("predicted"),
        [(0,)] * 2,
    )


def test_scores_default_to_one_half_without_valid_labels(spark):
    invalid_rows = [
        (1, "a", None),
        (2, "b", 7),
        (3, "c", 0),
        (3, "c", 1),
        (None, "d", 0),
    ]
    invalid_df = make_df(spark, EXAMPLE_SCHEMA, invalid_rows)
    empty_df = make_df(spark, EXAMPLE_SCHEMA, [])
    scored_df = score_quality(invalid_df, train_quality_model(invalid_df, invalid_df))
    assert_rows_equal(
        scored_df.select("score", "predicted"), [(0.5, 1)] * len(invalid_rows)
    )
    assert score_quality(empty_df, train_quality_model(empty_df, empty_df)).isEmpty()
