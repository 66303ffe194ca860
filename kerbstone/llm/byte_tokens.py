"""Word-by-word tokenization for byte-level vocabularies, where whitespace is significant."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from kerbstone.llm.arrays import counts_to_offsets, concat_ranges
from kerbstone.llm.batches import to_binary_array, flatten_bytes
from kerbstone.llm.tokens import Encoder, Vocabulary

# Byte classes that determine where text can be split. All other bytes are class 0.
LETTER, MARK, SPACE = 1, 2, 3
_BYTE_CLASSES = bytes(
    LETTER * byte.isalpha()
    + MARK * (byte in b"!\"#$%&'()*+,-./:;=?@")
    + SPACE * byte.isspace()
    for byte in (bytes([value]) for value in range(256))
)

# Latin and Cyrillic letters with an optional leading space.
PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏЀ-џ]+")
SEPARATOR = "\x01"


def create_encoder(vocabulary: Vocabulary) -> Encoder:
    """Create the fastest encoder guaranteed to produce the same token ids as the tokenizer."""
    definition = json.loads(vocabulary.definition)
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    is_standard_byte_bpe = (
        (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex"),
            pre_tokenizer.get("add_prefix_space"),
        )
        == ("ByteLevel", True, False)
        and not definition["normalizer"]
        and model["type"] == "BPE"
        and {name for name, setting in model.items() if setting}
        == {"type", "vocab", "merges"}
        and all(_is_split_safe_token(token) for token in definition["added_tokens"])
    )
    return ByteLevelEncoder(vocabulary) if is_standard_byte_bpe else Encoder(vocabulary)


class ByteLevelEncoder(Encoder):
    """Encoder that splits only at pre-tokenizer boundaries and encodes each distinct span once.

    Most spans are single plain words that need no further pre-tokenization. These go directly to
    the BPE model, joined into one string by a separator that appears in no merge rule.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__(vocabulary)
        self.by_word = True
        self.merger = Tokenizer(self.tokenizer.model)
        self.merger.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        self.divider = self._ids(SEPARATOR)
        separator_token = (
            self.tokenizer.id_to_token(self.divider[0]) if self.divider else ""
        )
        self.can_divide = [
            token for token in self.tokenizer.get_vocab() if separator_token in token
        ] == [separator_token]

    def _word_by_word(self, texts: pa.Array):
        data, text_offsets = flatten_bytes(texts)
        is_split = _find_safe_splits(data)
        is_split[text_offsets] = True
        split_points = np.flatnonzero(is_split)
        words = (
            to_binary_array(data, split_points)
            .view(pa.large_string())
            .dictionary_encode()
        )
        id_bytes, id_offsets = flatten_bytes(
            self._ids_by_word(words.dictionary).take(words.indices)
        )
        yield np.arange(len(texts)), id_bytes.view("<u4"), id_offsets[
            np.searchsorted(split_points, text_offsets)
        ] // 4

    def _together(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        if not self.can_divide or SEPARATOR in "".join(words):
            return self._one_by_one(words)
        is_plain = np.array(
            [bool(PLAIN_WORD_PATTERN.fullmatch(word)) for word in words], bool
        )
        non_plain_parts = [
            part for word in compress(words, ~is_plain) for part in (word, SEPARATOR)
        ]
        encodings = self.merger.encode_batch_fast(
            [SEPARATOR.join([*compress(words, is_plain), ""])]
        )
        encodings += self.tokenizer.encode_batch_fast(
            [non_plain_parts], is_pretokenized=True, add_special_tokens=False
        )
        token_ids = np.array(encodings[0].ids + encodings[1].ids, "<u4")
        word_ends = np.flatnonzero(token_ids == self.divider[0])
        inverse_order = np.argsort(np.argsort(~is_plain, kind="stable"))
        counts = np.diff(word_ends, prepend=-1)[inverse_order] - 1
        return token_ids[
            concat_ranges(word_ends[inverse_order] - counts, counts)
        ], counts_to_offsets(counts)


def _find_safe_splits(data: np.ndarray) -> np.ndarray:
    """Return a mask over byte boundaries, including both ends, marking splits that change no token.

    The standard byte-level pre-tokenizer splits between a letter and punctuation, and between
    either of those and whitespace. A whitespace character directly before a letter is split from
    any preceding whitespace, and also from the letter unless it is a space.
    """
    byte_classes = np.frombuffer(bytearray(data).translate(_BYTE_CLASSES), np.uint8)
    # All of U+00C0 to U+017F are letters, except the multiplication and division signs.
    latin_starts = np.flatnonzero(data[:-1] - np.uint8(0xC3) < 3)
    latin_starts = latin_starts[data[latin_starts + 1] & 0xDF != 0x97]
    byte_classes[latin_starts] = byte_classes[latin_starts + 1] = LETTER
    before = byte_classes[:-1]
    after = byte_classes[1:]
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (before == LETTER) & (after >= MARK) | (before == MARK) & (
        after == SPACE
    )
    is_leading_whitespace = (before == SPACE) & (after == LETTER)
    is_split[:-2] |= is_leading_whitespace
    is_split[1:-1] |= is_leading_whitespace & (data[:-1] != ord(" "))
    return is_split


def _is_split_safe_token(token: dict) -> bool:
    """Check that an added token introduces no split point and does not depend on adjacent text."""
    content = np.frombuffer(f"\n{token['content']}a".encode(), np.uint8)
    is_context_sensitive = token["lstrip"] or token["rstrip"] or token["single_word"]
    return not is_context_sensitive and not _find_safe_splits(content).any()
