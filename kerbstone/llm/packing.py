"""Pack documents into training sequences by concatenating and chunking their token IDs.

The first pass tokenizes each document and records its offset within its partition. A prefix sum
over the partition totals converts these to global offsets in the corpus token stream, and the
second pass splits at multiples of the sequence length. Neither pass shuffles text or tokens.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.llm import frames
from kerbstone.llm.arrays import counts_to_offsets, get_parent_indices, concat_ranges
from kerbstone.llm.batches import to_binary_array, flatten_bytes, split_batches
from kerbstone.llm.tokens import Encoder, Vocabulary

SEQUENCE_TOKENS = 2048
ENCODE_BATCH_BYTES = 8 << 20

TOKENIZED_SCHEMA = (
    "doc_id long, partition long, before long, doc_tokens long, ids binary"
)
CHUNK_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long,"
    " offset long"
)
SEQUENCE_SCHEMA = (
    "sequence_id long, boundaries array<struct<offset long, doc_id long, start long, length long>>,"
    " input_ids array<int>, n_padding long"
)


def pack(
    docs: DataFrame, vocabulary: Vocabulary, length: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize documents and split them at sequence boundaries, returning one row per chunk.

    A chunk holds `length` of the `doc_tokens` tokens of `doc_id`, beginning at `start`, and is
    placed at `offset` in `sequence_id`. Its `ids` are encoded as little-endian uint32. Sequences
    are numbered from 0, and all but the last are full. Documents follow input partition order.

    Every row is packed regardless of its ID, including duplicates; a null or blank text yields only
    the end-of-document token. Invalid UTF-8 bytes are decoded as the replacement character. Long
    texts span as many sequences as needed. Other columns are ignored, and empty input produces
    empty output.
    """
    if length < 1:
        raise ValueError("the sequence length must be positive")
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(string(text)) AS text"
    )
    # Workers reuse broadcast values across tasks, which preserves the encoder and its word cache.
    worker_cache = docs.sparkSession.sparkContext.broadcast({})
    tokenize = partial(_tokenize, vocabulary=vocabulary, per_worker=worker_cache)
    # Materialize the first pass so that recomputation after a failure cannot change the offsets.
    tokenized = frames.stored(texts.mapInArrow(tokenize, TOKENIZED_SCHEMA))
    token_counts = dict(
        sorted(tokenized.groupBy("partition").sum("doc_tokens").collect())
    )
    partition_offsets = dict(
        zip(token_counts, accumulate(token_counts.values(), initial=0))
    )
    return tokenized.mapInArrow(
        partial(_split_into_chunks, origins=partition_offsets, length=length),
        CHUNK_SCHEMA,
    )


def sequences(
    chunks: DataFrame, length: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Assemble chunks into training sequences.

    Returns `boundaries`, `input_ids` and `n_padding` per `sequence_id`. Each sequence is padded to
    `length` unless its token count is a power of two.
    """
    chunk_struct = F.struct("offset", "doc_id", "start", "length", "ids")
    return (
        chunks.groupBy("sequence_id")
        .agg(F.sort_array(F.collect_list(chunk_struct)).alias("pieces"))
        .select(
            "sequence_id",
            F.transform("pieces", lambda chunk: chunk.dropFields("ids")).alias(
                "boundaries"
            ),
            "pieces.ids",
        )
        .mapInArrow(
            partial(_pad_sequences, length=length, pad_id=pad_id), SEQUENCE_SCHEMA
        )
    )


def _tokenize(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, per_worker: Broadcast
) -> Iterator[pa.RecordBatch]:
    total_tokens = 0
    for batch in split_batches(batches, "text", ENCODE_BATCH_BYTES):
        if not per_worker.value:
            per_worker.value["encoder"] = Encoder(vocabulary)
        token_ids, offsets = per_worker.value["encoder"].documents(batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "partition": np.full(len(batch), TaskContext.get().partitionId()),
                "before": total_tokens + offsets[:-1],
                "doc_tokens": np.diff(offsets),
                "ids": to_binary_array(token_ids, offsets).cast(pa.binary()),
            }
        )
        total_tokens += len(token_ids)


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], origins: Mapping[int, int], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "ids"):
        doc_lengths = batch["doc_tokens"].to_numpy()
        doc_starts = batch["before"].to_numpy() + [
            origins[partition_id] for partition_id in batch["partition"].to_pylist()
        ]
        chunk_counts = (
            (doc_starts + doc_lengths - 1) // length - doc_starts // length + 1
        )
        doc_indices = get_parent_indices(counts_to_offsets(chunk_counts))
        sequence_ids = concat_ranges(doc_starts // length, chunk_counts)
        chunk_starts = np.maximum(doc_starts[doc_indices], sequence_ids * length)
        chunk_lengths = (
            np.minimum(
                (doc_starts + doc_lengths)[doc_indices], (sequence_ids + 1) * length
            )
            - chunk_starts
        )
        token_bytes, _ = flatten_bytes(batch["ids"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": chunk_starts - doc_starts[doc_indices],
                "length": chunk_lengths,
                "ids": to_binary_array(
                    token_bytes, 4 * counts_to_offsets(chunk_lengths)
                ).cast(pa.binary()),
                "doc_tokens": doc_lengths[doc_indices],
                "sequence_id": sequence_ids,
                "offset": chunk_starts % length,
            }
        )


def _pad_sequences(
    batches: Iterator[pa.RecordBatch], length: int, pad_id: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        token_bytes, byte_offsets = flatten_bytes(batch["ids"].flatten())
        token_counts = (
            np.diff(
                byte_offsets[counts_to_offsets(batch["ids"].value_lengths().to_numpy())]
            )
            // 4
        )
        padded_offsets = counts_to_offsets(
            np.where(np.bitwise_count(token_counts) == 1, token_counts, length)
        )
        padded_ids = np.full(padded_offsets[-1], pad_id, np.int32)
        padded_ids[concat_ranges(padded_offsets[:-1], token_counts)] = token_bytes.view(
            "<u4"
        )
        yield (
            batch.drop_columns("ids")
            .append_column(
                "input_ids", pa.ListArray.from_arrays(padded_offsets, padded_ids)
            )
            .append_column(
                "n_padding", pa.array(np.diff(padded_offsets) - token_counts)
            )
        )
