"""A text classifier based on averaged subword embeddings, used to score document quality.

The features of a text are its words, their character n-grams, its word bigrams and an end marker.
Each feature is hashed to a learned embedding, and the mean embedding is passed through a linear
layer and a softmax. Training runs stochastic gradient descent (SGD) on each shard, one example at
a time, and averages the shards' parameters after every epoch.

See Joulin, Grave, Bojanowski and Mikolov, "Bag of tricks for efficient text classification" (2016).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.llm import frames
from kerbstone.llm.arrays import concat_ranges, mix64, sum_segments
from kerbstone.llm.batches import (
    hash_char_ngrams,
    iter_flagged_text_chunks,
    hash_strings,
    split_batches,
    split_words,
)

NGRAM_SIZES = (3, 4, 5)
END_MARKER = 0

EXAMPLES_PER_SHARD = 500

# Every step updates the whole output layer, so it uses this fraction of the base learning rate.
OUTPUT_LEARNING_RATE = 0.05

# Minimum SGD steps per epoch. A shard with few examples makes extra passes to reach it.
MIN_STEPS = 400


@dataclass(frozen=True)
class SubwordModel:
    """One embedding per hash bucket, and a linear layer mapping their mean to a logit per label."""

    vectors: np.ndarray
    output: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return class probabilities with shape (texts, labels).

        The output layer is linear, so it is applied once per bucket.
        """
        logits = self.vectors.astype(np.float64) @ self.output
        totals = np.tile(logits[END_MARKER], (len(texts), 1))
        counts = np.ones(len(texts))
        for rows, word_ids, bigrams, text_offsets, buckets, bucket_offsets in _features(
            texts, len(self.vectors)
        ):
            word_logits = sum_segments(
                logits.take(buckets, axis=0), bucket_offsets
            ).take(word_ids, axis=0)
            np.add.at(
                totals,
                rows,
                sum_segments(word_logits + logits.take(bigrams, axis=0), text_offsets),
            )
            np.add.at(
                counts,
                rows,
                sum_segments(np.diff(bucket_offsets)[word_ids] + 1, text_offsets),
            )
        return _softmax(totals / counts[:, None])


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8_000,
    epochs: int = 3,
    learning_rate: float = 10.0,
    buckets: int = 1 << 16,
    dimensions: int = 8,
    seed: int = 0,
) -> SubwordModel:
    """Train a classifier to predict `quality` (0 or 1) in `labels` from the full `text` in `docs`.

    The inputs are joined on `doc_id`, and at most `max_examples` labelled ids are sampled by hash.
    Other label values, null ids and ids with conflicting labels are ignored. Null text is treated
    as empty, and duplicate rows count once. With no examples, the model scores every text 0.5.
    """
    sampled_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.avg(F.col("quality").cast("int")).alias("label"))
        .filter("label IN (0, 1)")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = frames.select_versioned_text(docs).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    output_weights = np.random.default_rng(seed).normal(
        size=(dimensions, 2)
    ) / math.sqrt(dimensions)
    model = SubwordModel(
        np.zeros((buckets, dimensions), np.float32), output_weights.astype(np.float32)
    )
    with frames.intermediates(docs) as store:
        examples = store(frames.deduplicate_by_key(examples, ["doc_id", "version"]))
        if not (num_examples := examples.count()):
            return model
        num_shards = math.ceil(num_examples / EXAMPLES_PER_SHARD)
        passes = (
            math.ceil(MIN_STEPS * num_shards / num_examples) if num_shards == 1 else 1
        )
        for epoch in range(epochs):
            shuffle_key = F.xxhash64(F.lit(seed), F.lit(epoch), "doc_id", "version")
            rate = learning_rate * (1 - epoch / epochs)
            shard_weights = (
                examples.repartitionById(
                    num_shards, F.pmod(shuffle_key, F.lit(num_shards)).cast("int")
                )
                .sortWithinPartitions(shuffle_key)
                .mapInArrow(
                    partial(
                        _run_gradient_descent, model=model, rate=rate, passes=passes
                    ),
                    "weights binary",
                )
            )
            model = _average_parameters(
                [row.weights for row in shard_weights.collect()], model
            )
    return model


def score_quality(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Add `score` (the probability of label 1 given `text`) and `predicted` to each row of `docs`.

    `predicted` is 1 when the score is at least 0.5. Null or blank text is scored on the end marker
    alone. Texts are never truncated, and empty input gives empty output. Existing `score` and
    `predicted` columns are overwritten; all other columns pass through.
    """
    score_udf = F.arrow_udf(
        lambda texts: pa.array(model.probabilities(texts)[:, 1]), "double"
    )
    scored = docs.withColumn("score", score_udf(F.col("text").cast("string")))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


class _Features(NamedTuple):
    """Hashed features for a chunk of texts, stored as flat arrays with offsets.

    `words` holds each word's dictionary id, and `pairs` the bucket of the bigram ending at that
    word. The `bounds` offsets split both into word lists, and `rows` maps each list to its text.
    `buckets` holds the word and character n-gram buckets for each dictionary id, with offsets in
    `edges`.
    """

    rows: np.ndarray
    words: np.ndarray
    pairs: np.ndarray
    bounds: np.ndarray
    buckets: np.ndarray
    edges: np.ndarray


def _features(texts: pa.Array, num_buckets: int) -> Iterator[_Features]:
    """Yield hashed features for the full texts, in chunks of bounded size."""
    last_word_hash = np.uint64(0)
    for rows, is_text_start, chunk in iter_flagged_text_chunks(texts):
        words, text_offsets = split_words(chunk)
        words = words.dictionary_encode()
        word_ids = words.indices.to_numpy()
        hashes = hash_strings(words.dictionary)
        ngram_hashes, ngram_offsets = hash_char_ngrams(words.dictionary, NGRAM_SIZES)
        prev_hashes = np.insert(hashes[word_ids], 0, last_word_hash)
        prev_hashes[text_offsets[:-1][is_text_start]] = 0
        last_word_hash = prev_hashes[-1]
        # Hash bigrams by the difference of their word hashes, so all doubled words share a vector.
        feature_hashes = mix64(hashes[word_ids] - prev_hashes[:-1]), np.insert(
            ngram_hashes, ngram_offsets[:-1], hashes
        )
        bigrams, buckets = (
            (values % (num_buckets - 1)).astype(np.int32) + 1
            for values in feature_hashes
        )
        yield _Features(
            rows,
            word_ids,
            bigrams,
            text_offsets,
            buckets,
            ngram_offsets + np.arange(len(ngram_offsets)),
        )


def _build_feature_bags(
    texts: pa.Array, num_buckets: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct buckets and the number of features in each bucket."""
    bags = [(np.array([END_MARKER]), np.ones(1, np.int64))] * len(texts)
    for rows, word_ids, bigrams, text_offsets, buckets, bucket_offsets in _features(
        texts, num_buckets
    ):
        sizes = np.diff(bucket_offsets)
        for row, (start, stop) in zip(rows, pairwise(text_offsets), strict=True):
            row_buckets = buckets[
                concat_ranges(
                    bucket_offsets[word_ids[start:stop]], sizes[word_ids[start:stop]]
                )
            ]
            counts = np.bincount(
                np.concatenate((row_buckets, bigrams[start:stop])),
                minlength=num_buckets,
            )
            counts[bags[row][0]] += bags[row][1]
            nonzero_buckets = np.flatnonzero(counts > 0)
            bags[row] = nonzero_buckets, counts[nonzero_buckets]
    return bags


def _run_gradient_descent(
    batches: Iterator[pa.RecordBatch], model: SubwordModel, rate: float, passes: int
) -> Iterator[pa.RecordBatch]:
    vectors = model.vectors.copy()
    output_weights = model.output.copy()
    for batch in split_batches(batches, "text"):
        bags = _build_feature_bags(batch["text"], len(vectors))
        labels = batch["label"].to_pylist()
        for (buckets, counts), label in passes * list(zip(bags, labels, strict=True)):
            frequencies = (counts / counts.sum()).astype(np.float32)
            feature_vectors = vectors.take(buckets, axis=0)
            mean = frequencies @ feature_vectors
            errors = _softmax(mean @ output_weights)
            errors[int(label)] -= 1
            # Damp the step to avoid overshooting, e.g. on a text with few distinct features.
            step_size = rate / (1 + rate * (frequencies @ frequencies))
            vectors[buckets] = feature_vectors - np.outer(
                frequencies * step_size, output_weights @ errors
            )
            output_weights -= np.outer(
                mean * (OUTPUT_LEARNING_RATE * rate / (1 + mean @ mean)), errors
            )
    yield pa.record_batch({"weights": [vectors.tobytes() + output_weights.tobytes()]})


def _average_parameters(
    parameters: list[bytes], template: SubwordModel
) -> SubwordModel:
    mean = sum(np.frombuffer(shard, np.float32) for shard in parameters) / len(
        parameters
    )
    vectors, output_weights = np.split(mean, [template.vectors.size])
    return SubwordModel(
        vectors.reshape(template.vectors.shape),
        output_weights.reshape(template.output.shape),
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
