"""Texts inside tasks: Arrow batches cut to a bounded size, split into words and hashed."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbstone.llm.arrays import (
    counts_to_offsets,
    hash_spans,
    chunk_by_weight,
    concat_ranges,
    find_run_offsets,
    sum_segments,
)

# Working arrays take some tens of times the text that they describe.
PORTION_BYTES = 1 << 20

SPACE = re.compile(rb"[\x20\x09-\x0D]")


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings or binaries, and their bounds; a null has none."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Each list of numbers as one binary value."""
    buffers = [None, pa.py_buffer(bounds * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """The size of each string or binary; zero for a null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words, which ASCII white space separates, and the bounds of each text's words."""
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = lists.flatten()
    filled = byte_lengths(words) > 0
    return words.filter(filled), counts_to_offsets(filled)[lists.offsets.to_numpy()]


def hash_strings(texts: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    data, bounds = flatten_bytes(texts)
    return hash_spans(data, bounds[:-1], bounds[1:])


def hash_char_ngrams(
    texts: pa.Array, sizes: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the character n-grams of each `<text>`, brackets included, and their bounds."""
    opening, closing, nothing = (pa.scalar(mark, texts.type) for mark in ("<", ">", ""))
    data, bounds = flatten_bytes(
        pc.binary_join_element_wise(opening, texts, closing, nothing)
    )
    characters = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    edges = np.searchsorted(characters, bounds)
    counts = np.maximum(np.diff(edges)[:, None] - np.array(sizes) + 1, 0)
    first = concat_ranges(np.repeat(edges[:-1], len(sizes)), counts.ravel())
    last = first + np.repeat(np.tile(sizes, len(texts)), counts.ravel())
    return hash_spans(data, characters[first], characters[last]), counts_to_offsets(
        counts.sum(axis=1)
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, column_bytes: int = PORTION_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows, with about so much of `column` at a time."""
    _release_freed_memory()
    for batch in batches:
        for start, stop in chunk_by_weight(byte_lengths(batch[column]), column_bytes):
            yield batch.slice(start, stop - start)
    _release_freed_memory()


def iter_text_chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """About `PORTION_BYTES` of text at a time, with the row that each string comes from.

    A longer text comes as several strings, cut before white space at places that depend on that
    text alone. This suits whatever adds up over a text.
    """
    data, bounds = flatten_bytes(texts)
    cuts = []
    for row in np.flatnonzero(np.diff(bounds) > PORTION_BYTES):
        at = bounds[row]
        while space := SPACE.search(data, at + PORTION_BYTES, bounds[row + 1]):
            cuts.append(at := space.start())
    places = np.searchsorted(bounds, cuts)
    rows = np.insert(np.arange(len(texts)), places, places - 1)
    bounds = np.insert(bounds, places, cuts)
    strings = to_binary_array(data, bounds).view(pa.large_string())
    for start, stop in chunk_by_weight(np.diff(bounds), PORTION_BYTES):
        yield rows[start:stop], strings[start:stop]


def iter_flagged_text_chunks(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """Like `text_portions`, with whether each string begins its text or continues the last."""
    previous = -1
    for rows, portion in iter_text_chunks(texts):
        yield rows, np.diff(rows, prepend=previous) > 0, portion
        previous = rows[-1]
    _release_freed_memory()


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch],
    keys: Sequence[str],
    text_bytes: int = PORTION_BYTES,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows sorted by `keys`, as batches of whole groups with about so much `text`, and bounds."""

    def regroup(
        waiting: list[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        rows = pa.concat_batches(waiting)
        bounds = find_run_offsets(*(rows[key].to_numpy() for key in keys))
        for first, last in chunk_by_weight(
            sum_segments(byte_lengths(rows["text"]), bounds), text_bytes
        ):
            yield rows[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[
                first
            ]

    waiting = []
    for batch in batches:
        waiting.append(batch)
        if sum(part["text"].nbytes for part in waiting) > 2 * text_bytes:
            *complete, (unfinished, _) = regroup(waiting)
            yield from complete
            waiting = [unfinished]
    if waiting:
        yield from regroup(waiting)


def _release_freed_memory() -> None:
    """A worker serves task after task, and its allocators would each keep their own peak."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
