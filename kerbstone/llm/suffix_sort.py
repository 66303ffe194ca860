"""Count phrases within tasks by bucketing word suffixes and sorting them with multikey quicksort.

See Bentley and Sedgewick, "Fast algorithms for sorting and searching strings" (1997).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbstone.llm.arrays import (
    counts_to_offsets,
    find_run_offsets,
    mix64,
    sum_segments,
)
from kerbstone.llm.batches import (
    to_binary_array,
    flatten_bytes,
    hash_strings,
    split_batches,
    split_words,
    rebatch_by_group,
)

# Phrase delimiters: no phrase spans any of these characters.
BREAKS = b".,;:!?\n\v\f\r"

TEXT_AT_ONCE = 4 << 20
SUFFIXES_AT_ONCE = 1 << 20
SORTED_AT_ONCE = 8 << 20

# `take_census` reports a prefix when it starts more than 1 / NOTABLE of the suffixes in a batch.
NOTABLE = 4096

CENSUS = "lang string, prefix long, suffixes long"
# A packet holds serialized suffixes and their counts. Each suffix starts with a label giving its
# language and the number of words in its partition key. The label and each word end in a space.
PACKETS = "bucket int, text string, weights binary"
COUNTS = "lang string, phrase string, length int, count long"


class Suffixes(NamedTuple):
    """One suffix per word, truncated to the maximum depth. Each list has one array per depth.

    `words` holds indices into `dictionary`, whose first entry is the empty string used to pad short
    suffixes. Suffixes with the same language and prefix have equal `codes` within this batch, and
    equal `hashes` across all batches.
    """

    dictionary: pa.Array
    langs: pa.DictionaryArray
    words: list[np.ndarray]
    codes: list[np.ndarray]
    hashes: list[np.ndarray]


def take_census(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Yield word counts per language (null `prefix`) and suffix counts per frequent prefix."""
    for suffixes in _extract_suffixes(batches, max(depth - 1, 1)):
        langs, counts = suffixes.langs.dictionary_decode().value_counts().flatten()
        yield _build_prefix_count_batch(langs, pa.nulls(len(langs), pa.int64()), counts)
        for word_ids, codes, hashes in list(zip(*suffixes[2:], strict=True))[1:]:
            indices, counts = _count_by_code(codes, np.flatnonzero(word_ids))
            is_frequent = counts > max(len(codes) // NOTABLE, 1)
            prefixes = hashes[indices[is_frequent]].view(np.int64)
            yield _build_prefix_count_batch(
                pa.nulls(len(prefixes), pa.string()), prefixes, counts[is_frequent]
            )


def route(
    batches: Iterator[pa.RecordBatch], depth: int, buckets: int, crowded: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield packets of distinct suffixes, hash-partitioned into buckets by their leading words.

    Partitioning on a single word, or on a hot prefix listed in `crowded`, would cause skew. Only
    the count of such a prefix goes to its bucket; its suffixes are partitioned on one more word.
    """
    for suffixes in _extract_suffixes(batches, depth):
        entries = []
        pending = np.arange(len(suffixes.langs))
        for key_length in range(1, depth + 1):
            pending = pending[suffixes.words[key_length - 1][pending] > 0]
            if key_length > 1:
                is_hot = np.isin(suffixes.hashes[key_length - 1][pending], crowded)
                entries.append(
                    _build_suffix_entries(
                        suffixes, pending[~is_hot], key_length, depth, buckets
                    )
                )
                pending = pending[is_hot]
            entries.append(
                _build_suffix_entries(
                    suffixes, pending, key_length, key_length, buckets
                )
            )
        yield _serialize_buckets(
            suffixes, *map(np.concatenate, zip(*entries, strict=True))
        )


def count_phrases(
    batches: Iterator[pa.RecordBatch], depth: int, least: int
) -> Iterator[pa.RecordBatch]:
    """Yield counts of phrases occurring `least` or more times. Input must be sorted by bucket."""
    for packets, _ in rebatch_by_group(batches, ["bucket"], SORTED_AT_ONCE):
        text, weights = (
            flatten_bytes(packets[name])[0] for name in ("text", "weights")
        )
        words = pc.split_pattern(
            to_binary_array(text, np.array([0, len(text)])), " "
        ).flatten()
        words = words.dictionary_encode()
        word_ids = words.indices.to_numpy()
        keys = word_ids[:-1].reshape(-1, depth + 1)
        rows, lengths, counts = find_frequent_prefixes(
            keys, weights.view("<i4"), least, end=word_ids[-1]
        )
        labels, label_indices = np.unique(keys[rows, 0], return_inverse=True)
        labels = [
            label.split(b":") for label in words.dictionary.take(labels).to_pylist()
        ]
        langs = pa.array(
            [bytes.fromhex(lang.decode()) for lang, _ in labels], pa.string()
        )
        key_lengths = np.array([int(key_length) for _, key_length in labels])
        for length in range(1, depth + 1):
            # Skip phrases shorter than the partition key: this bucket has only a partial count.
            mask = (lengths == length + 1) & (key_lengths[label_indices] <= length)
            parts = [
                words.dictionary.take(column)
                for column in keys[rows[mask], 1 : length + 1].T
            ]
            phrases = pc.binary_join_element_wise(
                *parts, pa.scalar(b" ", pa.large_binary())
            )
            yield pa.record_batch(
                {
                    "lang": langs.take(label_indices[mask]),
                    "phrase": phrases.cast(pa.string()),
                    "length": np.full(len(phrases), length, np.int32),
                    "count": counts[mask],
                }
            )


def find_frequent_prefixes(
    keys: np.ndarray, weights: np.ndarray, least: int, end: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the row prefixes of `keys` whose total weight is `least` or more.

    Returns a representative row index, the length and the total weight of each prefix.

    Each iteration splits every partition of row pointers three ways around a pivot, in one
    vectorized step. The equal partition shares a prefix, so its pointers advance to the next key.
    Partitions below the weight threshold, or at the `end` sentinel, are pruned without sorting.
    """
    width = keys.shape[1]
    flat_keys = keys.ravel()
    rng = np.random.default_rng(0)
    flat_weights = np.repeat(weights.astype(np.int64), width)
    pointers = np.arange(0, flat_keys.size, width)
    sizes = np.array([len(keys)])
    results = [(pointers[:0], flat_weights[:0])]
    while len(pointers):
        offsets = counts_to_offsets(sizes)
        values = flat_keys[pointers]
        pivot_samples = np.sort(
            values[offsets[:-1] + rng.integers(sizes, size=(3, len(sizes)))], axis=0
        )
        pivots = np.repeat(pivot_samples[1], sizes)
        next_partitions = []
        for compare in (np.less, np.equal, np.greater):
            indices = np.flatnonzero(compare(values, pivots))
            split_pointers = pointers[indices]
            split_offsets = np.searchsorted(indices, offsets)
            totals = sum_segments(flat_weights[split_pointers], split_offsets)
            is_active = totals >= least
            if compare is np.equal:
                is_active &= pivot_samples[1] != end
                first_pointers = split_pointers[split_offsets[:-1]]
                results.append((first_pointers[is_active], totals[is_active]))
                is_active &= first_pointers % width < width - 1
                split_pointers += 1
            next_partitions.append(
                (
                    split_pointers[np.repeat(is_active, np.diff(split_offsets))],
                    np.diff(split_offsets)[is_active],
                )
            )
        pointers, sizes = map(np.concatenate, zip(*next_partitions, strict=True))
    prefix_ends, totals = map(np.concatenate, zip(*results, strict=True))
    return prefix_ends // width, prefix_ends % width + 1, totals


def _extract_suffixes(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[Suffixes]:
    normalization_table = (
        bytes(range(256))
        .lower()
        .translate(bytes.maketrans(BREAKS, b"\n" * len(BREAKS)))
    )
    for batch in split_batches(batches, "text", TEXT_AT_ONCE):
        data, text_offsets = flatten_bytes(batch["text"])
        data = np.frombuffer(data.tobytes().translate(normalization_table), np.uint8)
        clause_offsets = np.sort(
            np.concatenate((text_offsets, np.flatnonzero(data == ord("\n"))))
        )
        words, clause_word_offsets = split_words(
            to_binary_array(data, clause_offsets).view(pa.large_string())
        )
        words = words.dictionary_encode()
        langs = batch["lang"].dictionary_encode()
        dictionary = pa.concat_arrays(
            [pa.array([""], pa.large_string()), words.dictionary]
        )
        padded_ids = np.pad(words.indices.to_numpy() + 1, (0, depth))
        word_hashes = hash_strings(dictionary)
        word_to_clause = np.repeat(
            np.arange(len(clause_word_offsets) - 1, dtype=np.int32),
            np.diff(clause_word_offsets),
        )
        clause_to_text = np.searchsorted(text_offsets, clause_offsets[:-1], "right") - 1
        for chunk_start in range(0, len(words), SUFFIXES_AT_ONCE):
            starts = np.arange(
                chunk_start, min(chunk_start + SUFFIXES_AT_ONCE, len(words))
            )
            suffix_lengths = clause_word_offsets[word_to_clause[starts] + 1] - starts
            suffixes = Suffixes(
                dictionary,
                langs.take(clause_to_text[word_to_clause[starts]]),
                [],
                [],
                [],
            )
            codes = suffixes.langs.indices.to_numpy()
            hashes = hash_strings(langs.dictionary)[codes]
            for position in range(depth):
                word_ids = np.where(
                    suffix_lengths > position, padded_ids[starts + position], 0
                )
                prefix_keys = pa.array(
                    codes.astype(np.int64) * len(dictionary) + word_ids
                )
                codes = prefix_keys.dictionary_encode().indices.to_numpy()
                hashes = mix64(hashes + word_hashes[word_ids])
                for column, values in zip(
                    suffixes[2:], (word_ids, codes, hashes), strict=True
                ):
                    column.append(values)
            yield suffixes


def _count_by_code(
    codes: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group `indices` by code and return a representative index and a count for each group."""
    counts = np.bincount(selected_codes := codes[indices])
    representatives = np.empty(len(counts), np.int64)
    representatives[selected_codes] = indices
    return representatives[counts > 0], counts[counts > 0]


def _build_prefix_count_batch(langs: pa.Array, prefixes, counts) -> pa.RecordBatch:
    return pa.record_batch({"lang": langs, "prefix": prefixes, "suffixes": counts})


def _build_suffix_entries(
    suffixes: Suffixes,
    indices: np.ndarray,
    key_length: int,
    max_words: int,
    buckets: int,
) -> tuple:
    """Truncate suffixes to `max_words` words and deduplicate them.

    Returns the bucket, keys (label and word ids) and weight of each distinct suffix.
    """
    indices, weights = _count_by_code(suffixes.codes[max_words - 1], indices)
    label_offset = len(suffixes.dictionary) + (key_length - 1) * len(
        suffixes.langs.dictionary
    )
    word_columns = (
        word_ids[indices] * (position < max_words)
        for position, word_ids in enumerate(suffixes.words)
    )
    keys = np.column_stack(
        (label_offset + suffixes.langs.indices.to_numpy()[indices], *word_columns)
    )
    bucket_ids = (suffixes.hashes[key_length - 1][indices] % buckets).astype(
        np.min_scalar_type(buckets)
    )
    return bucket_ids, keys, weights.astype("<i4")


def _serialize_buckets(suffixes: Suffixes, *entries: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(entries[0], kind="stable")
    bucket_ids, keys, weights = (column.take(order, axis=0) for column in entries)
    langs = [lang.encode().hex() for lang in suffixes.langs.dictionary.to_pylist()]
    labels = [
        f"{lang}:{level + 1}" for level in range(len(suffixes.words)) for lang in langs
    ]
    vocabulary = pa.concat_arrays(
        [suffixes.dictionary, pa.array(labels, pa.large_string())]
    )
    empty, space = pa.array(["", " "], pa.large_string())
    text, token_offsets = flatten_bytes(
        pc.binary_join_element_wise(vocabulary, empty, space).take(keys.ravel())
    )
    bucket_offsets = find_run_offsets(bucket_ids)
    return pa.record_batch(
        {
            "bucket": bucket_ids[bucket_offsets[:-1]].astype(np.int32),
            "text": to_binary_array(
                text, token_offsets[bucket_offsets * keys.shape[1]]
            ).cast(pa.string()),
            "weights": to_binary_array(weights, bucket_offsets).cast(pa.binary()),
        }
    )
