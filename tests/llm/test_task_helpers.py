"""Test the executor-side array helpers against plain Python reference implementations."""

from __future__ import annotations

from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbstone.llm import batches
from kerbstone.llm.arrays import RollingHash, counts_to_offsets
from kerbstone.llm.fm_index import FMIndex, WaveletTree
from tests.llm.corpus import words_of

PROPERTY_SETTINGS = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)
EDGE_CASE_TEXTS = st.lists(
    st.none() | st.text(" \t\n\x0b\x0c\r\x00\x1c\x85\xa0\u2003aB눈😀"), max_size=6
)
KEYED_SEQUENCES = st.lists(
    st.tuples(st.integers(-2, 3), st.lists(st.integers(0, 3), max_size=25)), min_size=1
)


def as_lists(values, offsets) -> list[list]:
    return [list(values[start:stop]) for start, stop in pairwise(offsets)]


@PROPERTY_SETTINGS
@given(EDGE_CASE_TEXTS)
def test_splits_words_on_ascii_whitespace_only(texts):
    words, offsets = batches.split_words(pa.array(["skipped", *texts], pa.string())[1:])
    assert as_lists(words.to_pylist(), offsets) == [words_of(text) for text in texts]


@PROPERTY_SETTINGS
@given(st.lists(st.text("ab눈😀\x00", max_size=7), max_size=5))
def test_char_ngrams_use_code_points_not_bytes(words):
    hashes, offsets = batches.hash_char_ngrams(pa.array(words, pa.string()), (2, 4))
    for word, actual in zip(words, as_lists(hashes, offsets), strict=True):
        ngrams = [
            f"<{word}>"[start : start + n]
            for n in (2, 4)
            for start in range(len(word) + 3 - n)
        ]
        assert actual == list(batches.hash_strings(pa.array(ngrams, pa.string())))


def test_distinct_strings_have_distinct_hashes():
    strings = {
        "a" * before + "b" + "a" * after for before in range(40) for after in range(40)
    }
    strings |= {"\0" * count for count in range(30)} | {
        "12345678abcdefgh",
        "abcdefgh12345678",
    }
    assert len(set(batches.hash_strings(pa.array(list(strings))))) == len(strings)


def test_rolling_hashes_match_iff_windows_are_equal():
    values = batches.hash_strings(pa.array(Random(1).choices("ab", k=300)))
    rolling_hash, seen = RollingHash(values), set()
    for length in range(1, 12):
        starts = np.arange(len(values) - length + 1)
        seen |= {
            (tuple(values[start : start + length]), h)
            for start, h in enumerate(rolling_hash.of(starts, length))
        }
    assert len(seen) == len({window for window, _ in seen}) == len({h for _, h in seen})


def test_chunks_long_texts_losslessly_at_word_boundaries(monkeypatch):
    monkeypatch.setattr(batches, "PORTION_BYTES", 16)
    texts = ["", "눈 길 " * 30, None, "x" * 70, " " * 40, "short", "y" * 20 + " z"]
    chunks_by_row = [[] for _ in texts]
    for row_indices, batch in batches.iter_text_chunks(pa.array(texts)):
        for row_index, chunk in zip(row_indices, batch.to_pylist(), strict=True):
            chunks_by_row[row_index].append(chunk)
    assert ["".join(chunks) for chunks in chunks_by_row] == [
        text or "" for text in texts
    ]
    assert [sum(map(words_of, chunks), []) for chunks in chunks_by_row] == list(
        map(words_of, texts)
    )
    assert max(len(chunk.encode()) for chunk in chunks_by_row[1]) < 24


def test_rebatching_never_splits_a_group():
    keys = sorted(Random(2).choices(range(40), k=300))
    table = pa.table({"key": keys, "text": ["0123456789"] * len(keys)})
    rebatched = list(
        batches.rebatch_by_group(table.to_batches(7), ["key"], text_bytes=100)
    )
    groups = [
        group
        for batch, offsets in rebatched
        for group in as_lists(batch["key"].to_pylist(), offsets)
    ]
    assert groups == [[key] * keys.count(key) for key in sorted(set(keys))]
    assert len(rebatched) > 10


def test_wavelet_tree_ranks_are_correct_and_size_is_near_entropy():
    samples = np.random.default_rng(3).zipf(1.5, 5000)
    _, symbols, counts = np.unique(samples, return_inverse=True, return_counts=True)
    tree = WaveletTree(symbols)
    alphabet = np.arange(len(counts))
    for position in (0, 1, 63, 64, 65, 2500, 5000):
        (ranks,) = tree.rank(alphabet, np.full((1, len(alphabet)), position))
        assert list(ranks) == list(
            np.bincount(symbols[:position], minlength=len(alphabet))
        )
    entropy = -(counts * np.log2(counts / len(symbols))).sum()
    assert (
        sum(8 * bits.blocks.nbytes for bits, *_ in tree.levels)
        < entropy + len(symbols) + 2000
    )


@PROPERTY_SETTINGS
@given(KEYED_SEQUENCES, KEYED_SEQUENCES)
def test_matching_statistics_only_match_lower_doc_ids(indexed_docs, query_docs):
    def flatten(docs: list[tuple]) -> tuple:
        symbols = np.array([symbol for _, text in docs for symbol in text], np.int64)
        return (
            symbols,
            counts_to_offsets([len(text) for _, text in docs]),
            np.array([doc_id for doc_id, _ in docs]),
        )

    def longest_match_length(doc_id: int, suffix: list[int]) -> int:
        earlier_texts = [
            bytes(text) for other_id, text in indexed_docs if other_id < doc_id
        ]
        return sum(
            any(bytes(suffix[: n + 1]) in text for text in earlier_texts)
            for n in range(len(suffix))
        )

    indexed_docs = [*indexed_docs, (3, [1])]
    expected = [
        longest_match_length(doc_id, text[start:])
        for doc_id, text in query_docs
        for start in range(len(text))
    ]
    assert (
        list(FMIndex(*flatten(indexed_docs)).matching_statistics(*flatten(query_docs)))
        == expected
    )
