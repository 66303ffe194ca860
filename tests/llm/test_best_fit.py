from __future__ import annotations

import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbstone.llm import bins
from kerbstone.llm.best_fit import pack_best_fit, place_items
from kerbstone.llm.byte_tokens import ByteLevelEncoder, create_encoder
from kerbstone.llm.packing import sequences
from kerbstone.llm.queries import load_byte_vocabulary, load_word_vocabulary
from tests.llm.corpus import (
    BLANK_TEXTS,
    TEXT_SCHEMA,
    random_text,
    with_conflicting_columns,
)
from tests.llm.test_packing import SEPARATORS, EDGE_CASE_TOKENS, reference_token_ids
from tests.support import make_df


@pytest.fixture(scope="module")
def encoder():
    return create_encoder(load_byte_vocabulary())


def brute_force_min_bins(
    sizes: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not sizes:
        return len(loads)
    next_states = {
        tuple(sorted((*loads[:index], load + sizes[0], *loads[index + 1 :])))
        for index, load in enumerate((*loads, 0))
    }
    return min(
        brute_force_min_bins(sizes[1:], capacity, state)
        for state in next_states
        if state[-1] <= capacity
    )


def count_sequence_tokens(pieces: list) -> Counter:
    """Count the tokens in each sequence, asserting that its pieces are contiguous."""
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == token_counts[piece.sequence_id]
        token_counts[piece.sequence_id] += piece.length
    return token_counts


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                [*EDGE_CASE_TOKENS, *SEPARATORS, "a", ".", "?", "'", "  ", "\r\n"]
            )
            | st.text(max_size=2)
        ).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_chunked_encoding_matches_reference_token_ids(encoder, texts):
    token_ids, offsets = encoder.documents(pa.array(texts))
    expected = [reference_token_ids(encoder.tokenizer, text, 0) for text in texts]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
    ] == expected


def test_byte_level_encoder_is_used_only_for_standard_byte_level_tokenizers(encoder):
    assert isinstance(encoder, ByteLevelEncoder)
    assert not isinstance(create_encoder(load_word_vocabulary()), ByteLevelEncoder)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.data(), st.integers(1, 30))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(data, capacity):
    sizes = data.draw(st.lists(st.integers(1, capacity), min_size=1, max_size=8))
    loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in loads if load + size <= capacity), default=0)
        loads = [*(Counter(loads) - Counter([best_load])).elements(), best_load + size]
    bin_ids = bins.best_fit_decreasing(np.array(sizes), capacity)
    assert sorted(np.bincount(bin_ids, sizes)) == sorted(loads)
    bound = bins.lower_bound(np.array(sizes), capacity)
    assert (
        sum(sizes) / capacity
        <= bound
        <= brute_force_min_bins(sizes, capacity)
        <= len(loads)
    )


@pytest.mark.parametrize(
    ("sizes", "bound"), [([34] * 9, 5), ([51] * 9, 9), ([75, 26] * 6, 8)]
)
def test_lower_bound_is_tighter_than_volume_bound(sizes, bound):
    assert bins.lower_bound(np.array(sizes), 100) == bound > -(-sum(sizes) // 100)


def test_repacking_keeps_previous_packing_if_it_uses_fewer_sequences():
    items = {"item": range(6), "length": [4, 3, 3] * 2, "partition": [0] * 6}
    for previous_ids, expected in ((range(6), 3), ([0, 0, 0, 3, 3, 3], 2)):
        placements = bins.pack_partition(
            pa.table({**items, "sequence_id": previous_ids}), 10, 6
        ).to_pydict()
        assert len(set(placements["sequence_id"])) == expected
        assert any(placements["offered"]) == (expected > 2)


def test_cross_partition_exchange_reduces_sequence_count(spark):
    random = Random(1)
    rows = [(item, random.randint(15, 60)) for item in range(2000)]
    items_df = make_df(spark, "item long, length long", rows)
    placements_df, certificates = place_items(items_df, 100, partition_items=200)
    pieces, certificates = (
        placements_df.join(items_df, "item").collect(),
        certificates.collect(),
    )
    assert sorted(piece.item for piece in pieces) == list(range(2000))
    assert max((token_counts := count_sequence_tokens(pieces)).values()) <= 100
    assert len(token_counts) < sum(
        row.sequences for row in certificates if row.exchange == 0
    )
    assert all(row.lower_bound <= row.sequences for row in certificates)
    assert all(row.pieces <= 200 for row in certificates if row.exchange)


@pytest.mark.parametrize("length", [1, 64])
def test_splits_only_long_documents_and_packs_all_tokens(spark, encoder, length):
    random = Random(length)
    texts = [random_text(random, "cc", random.randrange(40)) for _ in range(50)]
    texts += [
        *BLANK_TEXTS,
        *EDGE_CASE_TOKENS,
        *(" a" * count for count in (62, 63, 64, 127)),
    ]
    docs = [
        *enumerate(texts),
        (0, texts[0]),
        (0, "other"),
        (None, "word " * 150 * length),
    ]
    expected = Counter()
    for doc_id, text in docs:
        token_ids = np.array(reference_token_ids(encoder.tokenizer, text, 0), "<u4")
        stops = range((len(token_ids) - 1) % length + 1, len(token_ids) + 1, length)
        for index, stop in enumerate(stops):
            token_bytes = token_ids[(start := max(stop - length, 0)) : stop].tobytes()
            expected[
                doc_id, index, start, stop - start, token_bytes, zlib.crc32(token_bytes)
            ] += 1
    docs_df = with_conflicting_columns(make_df(spark, TEXT_SCHEMA, docs)).repartition(3)
    pieces_df = pack_best_fit(docs_df, load_byte_vocabulary(), length).pieces
    pieces = pieces_df.collect()
    assert Counter(piece[:6] for piece in pieces) == expected
    assert max((token_counts := count_sequence_tokens(pieces)).values()) == length
    assert len(token_counts) <= token_counts.total() / length + 2
    assert sequences(pieces_df, length).count() == len(token_counts)


def test_empty_input_returns_no_pieces(spark):
    empty_df = make_df(spark, TEXT_SCHEMA, [])
    assert all(df.isEmpty() for df in pack_best_fit(empty_df, load_byte_vocabulary()))
    with pytest.raises(ValueError):
        pack_best_fit(empty_df, load_byte_vocabulary(), length=0)
