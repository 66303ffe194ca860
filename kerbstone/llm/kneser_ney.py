"""Interpolated Kneser-Ney character models, stored as sorted arrays of n-gram hashes.

See Chen and Goodman, "An empirical study of smoothing techniques for language modeling" (1998).
Each n-gram is represented as a row of code points.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from numpy.lib.stride_tricks import sliding_window_view
from pyarrow.fs import FileSystem

from kerbstone.llm.arrays import GOLDEN_GAMMA, counts_to_offsets, sum_segments
from kerbstone.llm.batches import iter_flagged_text_chunks

BLANK = ord(" ")


@dataclass(frozen=True)
class NGrams:
    """The n-grams ending at each character in a batch of normalized texts.

    Normalization keeps letters and combining marks, lowercases them, and collapses each run of
    other characters into one space. Each text is padded with spaces on both sides. `last` is the
    final n-gram of the last text.
    """

    distinct: np.ndarray
    occurrences: np.ndarray
    bounds: np.ndarray
    has_letter: np.ndarray
    last: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, is_text_start: np.ndarray, prev_ngram: np.ndarray
    ) -> NGrams:
        """Extract n-grams from a chunk of strings.

        A string not flagged in `is_text_start` continues the previous string, or `prev_ngram` if
        it is the first in the chunk.
        """
        strings = texts.to_pylist()
        order = len(prev_ngram)
        code_points = np.frombuffer(" ".join([*strings, ""]).encode("utf-32-le"), "<u4")
        raw_offsets = counts_to_offsets([len(text) + 1 for text in strings])
        char_map, is_letter = _build_character_tables(code_points)
        characters = char_map[code_points]
        keep_mask = characters != BLANK
        keep_mask[1:] |= keep_mask[:-1].copy()
        offsets = counts_to_offsets(sum_segments(keep_mask, raw_offsets))

        # Left-pad each text with spaces as initial context; exclude n-grams ending in that padding.
        starts = order + np.repeat(offsets[:-1][is_text_start], order)
        padded = np.insert(
            np.concatenate((prev_ngram, characters[keep_mask])), starts, BLANK
        )
        in_text = np.insert(
            np.repeat([False, True], [order, offsets[-1]]), starts, False
        )[order - 1 :]
        windows = sliding_window_view(padded, order)
        encoded = pa.array(hash_ngrams(windows)[in_text]).dictionary_encode()
        occurrences = encoded.indices.to_numpy()
        distinct_indices = np.empty(len(encoded.dictionary), np.int64)
        distinct_indices[occurrences] = np.flatnonzero(in_text)
        has_letter = sum_segments(is_letter[code_points], raw_offsets) > 0
        return cls(
            windows[distinct_indices],
            occurrences,
            offsets,
            has_letter,
            windows[-1].copy(),
        )


def iter_ngram_chunks(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, NGrams]]:
    """Yield all n-grams of `texts` in size-bounded chunks, with each segment's source row index."""
    prev_ngram = np.full(order, BLANK, np.uint32)
    for rows, is_text_start, chunk in iter_flagged_text_chunks(texts):
        ngrams = NGrams.of(chunk, is_text_start, prev_ngram)
        prev_ngram = ngrams.last
        yield rows, ngrams


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Return a signed 64-bit hash of each n-gram. Leading zeros do not affect the hash."""
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes += column
        hashes *= GOLDEN_GAMMA
    return hashes.view(np.int64)


class NGramLookups:
    """The sorted lookup `keys` needed to score a batch of n-grams with any model.

    For each order, lowest first, `places` holds the indices in `keys` of each n-gram and its
    context. A context is hashed as an n-gram that ends in a zero.
    """

    def __init__(self, ngrams: np.ndarray):
        contexts, order = ngrams.copy(), ngrams.shape[1]
        contexts[:, -1] = 0
        suffixes = (
            rows[:, -size:]
            for size in range(1, order + 1)
            for rows in (ngrams, contexts)
        )
        encoded = [pa.array(hash_ngrams(part)).dictionary_encode() for part in suffixes]
        distinct = [part.dictionary.to_numpy() for part in encoded]
        self.keys, ranks = np.unique(np.concatenate(distinct), return_inverse=True)
        offsets = counts_to_offsets([len(part) for part in distinct])[:-1]
        key_indices = [
            ranks[offset:].take(part.indices.to_numpy())
            for offset, part in zip(offsets, encoded, strict=True)
        ]
        self.places = list(zip(key_indices[::2], key_indices[1::2], strict=True))


@dataclass(frozen=True)
class Shard:
    """A Parquet file sorted by `key`, with its count and follower column names and key range."""

    uri: str
    columns: tuple[str, str]
    least: int
    greatest: int

    def read(self) -> list[np.ndarray]:
        """Read the keys, counts and follower counts."""
        # Hadoop and Arrow use different URI schemes for the same object store.
        filesystem, path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", self.uri))
        with filesystem.open_input_file(path) as source:
            table = pq.ParquetFile(source).read(
                ["key", *self.columns], use_threads=False
            )
        return [table[name].to_numpy() for name in ("key", *self.columns)]


class ShardCache:
    """Per-task shard cache, limited to `memory_bytes`, that never evicts.

    Shards are accessed cyclically, so keeping the first ones saves more reads than evicting the
    oldest, which would be the next one needed.
    """

    def __init__(self, memory_bytes: int):
        self.room, self.held = memory_bytes, {}

    def arrays(self, shard: Shard) -> list[np.ndarray]:
        """Return the result of `shard.read()`, from the cache if available."""
        if shard in self.held:
            return self.held[shard]
        arrays = shard.read()
        if (size := sum(array.nbytes for array in arrays)) <= self.room:
            self.held[shard], self.room = arrays, self.room - size
        return arrays


@dataclass(frozen=True)
class CharacterModel:
    """Model for one language, with its count shards and one discount per order, lowest first."""

    shards: tuple[Shard, ...]
    discounts: tuple[float, ...]
    alphabet_size: int

    def probabilities(self, lookups: NGramLookups, cache: ShardCache) -> np.ndarray:
        """Return the probability of each n-gram's last character given its context."""
        counts, followers = self._look_up(lookups.keys, cache)
        prob = 1 / self.alphabet_size
        for discount, (ngrams, contexts) in zip(
            self.discounts, lookups.places, strict=True
        ):
            totals = counts[contexts]
            backoff_mass = discount * followers[contexts] * prob
            discounted = np.maximum(counts[ngrams] - discount, 0)
            prob = np.where(
                totals > 0, (discounted + backoff_mass) / np.maximum(totals, 1), prob
            )
        return prob

    def _look_up(self, query_keys: np.ndarray, cache: ShardCache) -> np.ndarray:
        """Return the counts and follower counts for sorted keys, or zero for unseen keys."""
        result = np.zeros((2, len(query_keys)))
        for shard in self.shards:
            start = query_keys.searchsorted(shard.least)
            key_slice = slice(start, query_keys.searchsorted(shard.greatest, "right"))
            if key_slice.start < key_slice.stop:
                keys, counts, followers = cache.arrays(shard)
                indices = keys.searchsorted(query_keys[key_slice])
                matched = keys[indices] == query_keys[key_slice]
                result[:, key_slice] = (
                    counts[indices] * matched,
                    followers[indices] * matched,
                )
        return result


def _build_character_tables(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables from each input code point to its normalized form and is-letter flag."""
    counts = np.bincount(code_points)
    char_map = np.full(len(counts), BLANK, np.uint32)
    is_letter = np.zeros(len(counts), bool)
    for code_point in np.flatnonzero(counts):
        char = chr(code_point)
        if unicodedata.category(char)[0] in "LM":
            char_map[code_point], is_letter[code_point] = (
                ord(char.lower()[0]),
                char.isalpha(),
            )
    return char_map, is_letter
