from __future__ import annotations

import os
from collections import Counter
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kerbstone.llm import tokens
from kerbstone.llm.packing import pack, sequences
from kerbstone.llm.queries import load_word_vocabulary
from kerbstone.llm.tokens import Encoder, Vocabulary
from tests.llm.corpus import (
    BLANK_TEXTS,
    TEXT_SCHEMA,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_df

EDGE_CASE_TOKENS = [
    "it's",
    "'ll",
    "ΟΔΟΣ",
    "İ",
    "\u0301",
    "e\u0301",
    "<|endoftext|>",
    "`",
    "a`",
    "12",
    "눈",
    "😀",
]
SEPARATORS = ["", " ", "\n", "\x0b", "\x1c", "\x85", "\xa0", "\u2003", "\0"]


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return load_word_vocabulary()


@pytest.fixture(scope="module")
def encoder(vocabulary) -> Encoder:
    return Encoder(vocabulary)


def reference_token_ids(
    tokenizer: Tokenizer, text: str | None, eos_id: int = 1
) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]


def unpacked(pieces: list, length: int) -> Counter:
    """Check that pieces are contiguous and count the reassembled documents by (doc_id, ids)."""
    documents, position = [], 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert divmod(position, length) == (piece.sequence_id, piece.offset)
        assert 0 < piece.length == len(piece.ids) / 4 <= length - piece.offset
        if piece.start == 0:
            documents.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.doc_id, piece.start) == (documents[-1][0], len(documents[-1][2]))
        documents[-1][2].extend(np.frombuffer(piece.ids, "<u4").tolist())
        position += piece.length
    assert all(count == len(ids) for _, count, ids in documents)
    return Counter((doc_id, tuple(ids)) for doc_id, _, ids in documents)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from(EDGE_CASE_TOKENS + SEPARATORS) | st.text(max_size=3)).map(
        "".join
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, text):
    ids, offsets = encoder.documents(pa.array([text, None]))
    assert ids.tolist() == [*reference_token_ids(encoder.tokenizer, text), 1]
    assert offsets.tolist() == [0, len(ids) - 1, len(ids)]


def test_word_cache_size_is_bounded(encoder, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 50)
    for seed in range(9):
        text = random_text(Random(seed), "aa", 40)
        assert encoder.documents(pa.array([text]))[0].tolist() == reference_token_ids(
            encoder.tokenizer, text
        )
        assert len(encoder.remembered) <= 90


@pytest.mark.parametrize("length", [7, 2048])
def test_packing_round_trips_every_row(spark, vocabulary, encoder, length):
    rng = Random(length)
    docs = [(n, random_text(rng, "cc", rng.randrange(90))) for n in range(60)]
    docs += [
        *enumerate(BLANK_TEXTS),
        *docs[:5],
        (None, "no id"),
        (99, random_text(rng, "bb", 100 * length)),
    ]
    docs_df = with_conflicting_columns(make_df(spark, TEXT_SCHEMA, docs)).repartition(
        9, "doc_id"
    )
    expected = Counter(
        (doc_id, tuple(reference_token_ids(encoder.tokenizer, text)))
        for doc_id, text in docs
    )
    assert unpacked(pack(docs_df, vocabulary, length).collect(), length) == expected


def test_whitespace_preserving_tokenizer(spark):
    path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "Two  spaces,\n\ttab and 눈"
    pieces = pack(
        make_df(spark, TEXT_SCHEMA, [(1, text)]), Vocabulary.from_file(path, 50256), 4
    ).collect()
    assert list(unpacked(pieces, 4)) == [
        (1, tuple(reference_token_ids(Tokenizer.from_file(str(path)), text, 50256)))
    ]


@pytest.mark.parametrize(("words", "padding"), [(18, 13), (19, 0), (31, 0)])
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, vocabulary, encoder, words, padding
):
    pieces_df = pack(make_df(spark, TEXT_SCHEMA, [(5, "a " * words)]), vocabulary, 16)
    first, last = sorted(sequences(pieces_df, 16, pad_id=-1).collect())
    assert (
        first.input_ids + last.input_ids
        == reference_token_ids(encoder.tokenizer, "a " * words) + [-1] * padding
    )
    assert (first.n_padding, last.n_padding) == (0, padding)
    assert first.boundaries + last.boundaries == [(0, 5, 0, 16), (0, 5, 16, words - 15)]


def test_empty_table(spark, vocabulary):
    assert sequences(pack(make_df(spark, TEXT_SCHEMA, []), vocabulary)).isEmpty()
