"""Executor-side text tokenization using a `tokenizers` vocabulary file."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from kerbstone.llm.arrays import counts_to_offsets
from kerbstone.llm.batches import (
    to_binary_array,
    flatten_bytes,
    split_words,
    iter_text_chunks,
)

# Capacity of the word-to-token-ids cache, in words (about 60 MB).
REMEMBERED_WORDS = 1_500_000
WORDS_PER_CALL = 256

# A rare single-token separator, inserted between words to encode a batch in one call.
DIVIDER = "`"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition and its end-of-document token id.

    Set `by_word` if the tokenizer drops whitespace and encodes words independently. Each
    distinct word is then encoded only once, which gives the same ids several times faster.
    """

    definition: str
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(
        cls, path: str | Path, end_id: int, by_word: bool = False
    ) -> Vocabulary:
        """Load the vocabulary file on the driver; executors receive its contents."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id, by_word)


class Encoder:
    """Encodes texts without special tokens, truncation or padding."""

    def __init__(self, vocabulary: Vocabulary):
        self.end_id = vocabulary.end_id
        self.tokenizer = Tokenizer.from_str(vocabulary.definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = vocabulary.by_word
        self.divider = self._ids(DIVIDER)
        self.remembered = pa.schema(
            {"word": "large_string", "ids": "large_binary"}
        ).empty_table()

    def documents(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with `end_id` after each text, and document offsets."""
        counts = np.zeros(len(texts), np.int64)
        id_chunks = []
        encoded = self._word_by_word(texts) if self.by_word else self._whole(texts)
        for rows, ids, offsets in encoded:
            np.add.at(counts, rows, np.diff(offsets))
            id_chunks.append(ids)
        ids = np.insert(np.concatenate(id_chunks), np.cumsum(counts), self.end_id)
        return ids, counts_to_offsets(counts + 1)

    def _whole(self, texts: pa.Array):
        yield np.arange(len(texts)), *self._one_by_one(texts.fill_null("").to_pylist())

    def _word_by_word(self, texts: pa.Array):
        chunks = [
            (rows, *split_words(chunk)) for rows, chunk in iter_text_chunks(texts)
        ]
        words = pa.concat_arrays(
            [chunk_words for _, chunk_words, _ in chunks]
        ).dictionary_encode()
        ids_by_word = self._ids_by_word(words.dictionary)
        start = 0
        for rows, chunk_words, word_offsets in chunks:
            data, byte_offsets = flatten_bytes(
                ids_by_word.take(words.indices.slice(start, len(chunk_words)))
            )
            yield rows, data.view("<u4"), byte_offsets[word_offsets] // 4
            start += len(chunk_words)

    def _ids_by_word(self, unique_words: pa.Array) -> pa.Array:
        """Return each word's token ids as one binary value, encoding only cache misses."""
        positions = pc.index_in(self.remembered["word"], unique_words)
        cached_ids = self.remembered["ids"].filter(positions.is_valid()).chunks
        hits = positions.drop_null().to_numpy()
        misses = np.delete(np.arange(len(unique_words)), hits)
        words = unique_words.take(misses)
        batches = (
            words.slice(i, WORDS_PER_CALL)
            for i in range(0, len(words) + 1, WORDS_PER_CALL)
        )
        encoded = pa.concat_arrays(
            [to_binary_array(*self._together(batch.to_pylist())) for batch in batches]
        )
        ids = pa.concat_arrays([*cached_ids, encoded]).take(
            np.argsort(np.concatenate((hits, misses)))
        )
        if len(self.remembered) + len(misses) <= REMEMBERED_WORDS:
            new_entries = pa.table({"word": words, "ids": encoded})
            self.remembered = pa.concat_tables([self.remembered, new_entries])
        else:
            self.remembered = pa.table({"word": unique_words, "ids": ids})
        return ids

    def _together(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = np.array(self._ids(f" {DIVIDER} ".join(["", *words, ""])), "<u4")
        sep_indices = (
            np.flatnonzero(ids == self.divider[0]) if len(self.divider) == 1 else ()
        )
        if len(sep_indices) != len(words) + 1:
            return self._one_by_one(words)
        return np.delete(ids, sep_indices), sep_indices - np.arange(len(sep_indices))

    def _one_by_one(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [self._ids(text) for text in texts]
        return np.fromiter(chain.from_iterable(id_lists), "<u4"), counts_to_offsets(
            list(map(len, id_lists))
        )

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
