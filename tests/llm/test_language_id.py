from __future__ import annotations

import math
import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from kerbstone.llm import batches
from kerbstone.llm.kneser_ney import ShardCache, NGramLookups
from kerbstone.llm.language_id import identify_languages, train_language_models
from tests.llm.corpus import (
    BLANK_TEXTS,
    SYLLABLES,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df

LABELLED_SCHEMA = "lang string, text string"


def make_labelled_texts(languages, count: int, seed: int) -> list[tuple]:
    rng = Random(seed)
    return [
        (lang, random_text(rng, lang, rng.randint(8, 90)))
        for lang in list(languages) * count
    ]


@pytest.fixture(scope="module")
def models(spark):
    edge_cases = [
        (None, "unlabelled"),
        ("aa", None),
        ("aa", ""),
        ("letterless", "12 + 3"),
    ]
    return train_language_models(
        make_df(
            spark, LABELLED_SCHEMA, make_labelled_texts(SYLLABLES, 80, 1) + edge_cases
        )
    )


def trigrams(text: str) -> list[str]:
    padded = "  " + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + " "
    return [padded[i : i + 3] for i in range(len(padded) - 2)]


def reference_probability(counts: Counter, ngram: str, alphabet_size: int) -> float:
    if not ngram:
        return 1 / alphabet_size
    lower_order_prob = reference_probability(
        Counter(seen[1:] for seen in counts), ngram[1:], alphabet_size
    )
    successor_counts = [
        count for seen, count in counts.items() if seen[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    count_of_counts = Counter(counts.values())
    discount = (count_of_counts[1] + 1) / (
        count_of_counts[1] + 2 * count_of_counts[2] + 2
    )
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def test_cross_entropy_matches_kneser_ney_reference(spark):
    train_texts = ["The cat, the HAT;", "  that thin tin 42 can", "été then"]
    trained_models = train_language_models(
        make_df(spark, LABELLED_SCHEMA, [("x", text) for text in train_texts]), 3
    )
    counts = Counter(ngram for text in train_texts for ngram in trigrams(text))
    alphabet_size = len({ngram[-1] for ngram in counts}) + 1
    test_texts = ["the tan cat", "-Zebra!", "é"]
    entropies, char_counts = trained_models.cross_entropies(pa.array(test_texts))
    for text, (entropy,), count in zip(test_texts, entropies, char_counts, strict=True):
        bits = [
            -math.log2(reference_probability(counts, g, alphabet_size))
            for g in trigrams(text)
        ]
        assert (entropy, count) == (pytest.approx(sum(bits) / len(bits)), len(bits))


@pytest.mark.parametrize("context", ["ka", " l", "zz", "za"])
def test_probabilities_sum_to_one_for_any_context(models, context):
    alphabet = {
        ngram[-1]
        for _, text in make_labelled_texts(SYLLABLES, 80, 1)
        for ngram in trigrams(text)
    }
    ngrams = np.array(
        [[*map(ord, f" {context}{char}")] for char in [*alphabet, "?"]], np.uint32
    )
    for model in models.models.values():
        assert model.probabilities(
            NGramLookups(ngrams), ShardCache(0)
        ).sum() == pytest.approx(1)


@pytest.mark.parametrize("portion_bytes", [1, 7, 40])
def test_preserves_context_across_chunk_boundaries(models, monkeypatch, portion_bytes):
    text_with_gaps = "ka 12 34 56      78 é a lo"
    texts = pa.array(
        [
            random_text(Random(9), "aa", 40),
            None,
            text_with_gaps,
            "   1 2 3 4 5 ka",
            "",
            "a b c d e",
        ]
    )
    entropies, char_counts = models.cross_entropies(texts)
    monkeypatch.setattr(batches, "PORTION_BYTES", portion_bytes)
    chunked_entropies, chunked_char_counts = models.cross_entropies(texts)
    assert chunked_entropies == pytest.approx(entropies, rel=1e-12)
    assert chunked_char_counts.tolist() == char_counts.tolist()


def test_held_out_texts_are_identified_and_accepted(spark, models):
    docs = [
        *make_labelled_texts(SYLLABLES, 100, 3),
        ("bb", random_text(Random(4), "bb", 400_000).upper()),
    ]
    predictions_df = identify_languages(
        with_conflicting_columns(make_df(spark, LABELLED_SCHEMA, docs * 2)), models
    )
    assert predictions_df.filter(
        "lang_pred = lang AND NOT rejected AND score > 0.5"
    ).count() == 2 * len(docs)
    assert predictions_df.filter("score > 1").isEmpty()


def test_unknown_languages_get_a_prediction_but_are_rejected(spark, models):
    unknown_texts = [
        "Это совсем другой язык",
        "눈이 내리는 밤",
        "xqj zzvx qqwrty jkjk hhgfd",
        "the quick fox",
    ]
    predictions_df = identify_languages(
        make_df(spark, LABELLED_SCHEMA, [(None, text) for text in unknown_texts]),
        models,
    )
    assert all(
        r.rejected and r.score < 0.5 and r.lang_pred in SYLLABLES
        for r in predictions_df.collect()
    )


def test_texts_without_letters_are_undetermined(spark, models):
    docs = [("aa", text) for text in [*BLANK_TEXTS, "12 + 3 = 15", "😀 Ⅷ", "\u0301"]]
    predictions_df = identify_languages(
        make_df(spark, LABELLED_SCHEMA, docs).repartition(len(docs)), models
    )
    assert_rows_equal(predictions_df, [(*doc, "und", 0.0, None, True) for doc in docs])


def test_ties_are_broken_by_language_sort_order(spark):
    docs_df = make_df(spark, LABELLED_SCHEMA, [("y", "same text"), ("x", "same text")])
    assert_rows_equal(
        identify_languages(docs_df, train_language_models(docs_df)).select("lang_pred"),
        [("x",)] * 2,
    )


def test_models_with_small_shards_distinguish_languages(spark):
    docs_df = make_df(spark, LABELLED_SCHEMA, make_labelled_texts(SYLLABLES, 40, 5))
    predictions_df = identify_languages(
        docs_df, train_language_models(docs_df, shard_grams=300)
    )
    assert predictions_df.filter("lang_pred <> lang OR rejected").isEmpty()


def test_models_exceeding_memory_limit_retain_all_ngrams(spark):
    train_texts = [
        "The cat, the HAT;",
        "  that thin tin 42 can",
        "été then",
        "雪の降る夜の雪",
    ]
    labelled_df = make_df(
        spark, LABELLED_SCHEMA, [(lang, text) for lang in "yx" for text in train_texts]
    )
    trained_models = train_language_models(
        labelled_df, 3, shard_grams=5, memory_bytes=200
    )
    counts = Counter(ngram for text in train_texts for ngram in trigrams(text))
    alphabet_size = len({ngram[-1] for ngram in counts}) + 1
    test_docs = [(None, text) for text in ["the tan cat", "-Zebra!", "é", "夜の雪"]]
    predictions = identify_languages(
        make_df(spark, LABELLED_SCHEMA, test_docs), trained_models
    ).collect()
    assert [row.lang_pred for row in predictions] == ["x"] * len(test_docs)
    for row in predictions:
        probabilities = [
            reference_probability(counts, g, alphabet_size) for g in trigrams(row.text)
        ]
        assert row.bits_per_char == pytest.approx(-np.log2(probabilities).mean())


def test_in_memory_and_on_disk_models_give_same_results(spark):
    edge_cases = [("aa", None), ("letterless", "12 + 3"), ("rare", "눈이 내리는 밤")]
    labelled_df = make_df(
        spark, LABELLED_SCHEMA, make_labelled_texts(SYLLABLES, 40, 6) + edge_cases
    )
    in_memory = train_language_models(labelled_df)
    on_disk = train_language_models(labelled_df, shard_grams=50, memory_bytes=0)
    assert on_disk.thresholds == pytest.approx(in_memory.thresholds)

    texts = [
        *BLANK_TEXTS,
        "\u0301",
        "Это другой язык",
        random_text(Random(7), "bb", 400_000),
    ]
    test_docs = [
        *make_labelled_texts(SYLLABLES, 5, 8) * 2,
        *edge_cases,
        *((None, text) for text in texts),
    ]
    docs_df = make_df(
        spark,
        f"number int, {LABELLED_SCHEMA}",
        [(n, *doc) for n, doc in enumerate(test_docs)],
    )
    for subset_df in (docs_df, docs_df.filter("text IS NULL"), docs_df.limit(0)):
        actual, expected = (
            sorted(identify_languages(subset_df, m).collect())
            for m in (on_disk, in_memory)
        )
        assert [row.asDict() for row in actual] == [
            pytest.approx(row.asDict()) for row in expected
        ]


def test_shards_are_sorted_and_respect_size_and_cache_limits(spark, many_partitions):
    labelled_df = make_df(spark, LABELLED_SCHEMA, make_labelled_texts(["aa"], 40, 10))
    (model,) = train_language_models(labelled_df, shard_grams=100).models.values()
    cache = ShardCache(3000)
    shard_keys = [cache.arrays(shard)[0] for shard in model.shards]
    all_keys = np.concatenate(shard_keys)
    assert max(map(len, shard_keys)) <= 100 and (all_keys[:-1] < all_keys[1:]).all()
    assert 0 < len(cache.held) < len(model.shards)
    assert (
        sum(array.nbytes for arrays in cache.held.values() for array in arrays) <= 3000
    )


def test_scoring_avoids_shuffle_and_supports_streaming(spark, models, tmp_path):
    source, sink, checkpoint = (
        str(tmp_path / name) for name in ("docs", "guessed", "checkpoint")
    )
    make_df(
        spark, LABELLED_SCHEMA, make_labelled_texts(SYLLABLES, 5, 11)
    ).write.parquet(source)
    expected_df = identify_languages(spark.read.parquet(source), models)
    assert "Exchange" not in expected_df._jdf.queryExecution().executedPlan().toString()
    stream_df = spark.readStream.schema(LABELLED_SCHEMA).parquet(source)
    writer = identify_languages(stream_df, models).writeStream
    writer.trigger(availableNow=True).start(
        sink, checkpointLocation=checkpoint
    ).awaitTermination()
    assert sorted(spark.read.parquet(sink).collect()) == sorted(expected_df.collect())


def test_empty_tables(spark, models):
    empty_df = make_df(spark, LABELLED_SCHEMA, [])
    assert identify_languages(empty_df, models).isEmpty()
    predictions_df = identify_languages(
        make_df(spark, LABELLED_SCHEMA, [(None, "a")]), train_language_models(empty_df)
    )
    assert_rows_equal(predictions_df, [(None, "a", "und", 0.0, None, False)])
