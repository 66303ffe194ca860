"""Best-fit packing: minimize the sequence count without splitting documents that fit in a sequence.

See Ding et al., "Fewer truncations improve language modeling" (2024). Pieces are hashed into
partitions of bounded size, and each partition is packed with best-fit decreasing. A partition whose
sequence count equals its lower bound is certified optimal. The others are merged in small groups to
repack their least-filled sequences, until one partition remains or all are certified.

Packing uses only piece lengths. Token ids are written once, by the task that read their text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.llm import bins, frames
from kerbstone.llm.arrays import counts_to_offsets, get_parent_indices, concat_ranges
from kerbstone.llm.batches import to_binary_array, split_batches
from kerbstone.llm.byte_tokens import create_encoder
from kerbstone.llm.tokens import Vocabulary

SEQUENCE_TOKENS = 2048
ENCODE_BATCH_BYTES = 8 << 20

PIECES_PER_PARTITION = 20_000
# Partitions merged per exchange. Each contributes at most 1 / EXCHANGE_WIDTH of a full partition.
EXCHANGE_WIDTH = 4

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


class PackingResult(NamedTuple):
    """The packed `pieces` and their per-partition optimality `certificates`.

    Each certificate has the `exchange` round (0 for the initial packing), the `partition`, counts
    of `pieces` and `sequences`, and a `lower_bound`. It is `certified` if the last two are equal.
    """

    pieces: DataFrame
    certificates: DataFrame


def pack_best_fit(
    docs: DataFrame,
    vocabulary: Vocabulary,
    length: int = SEQUENCE_TOKENS,
    pieces_per_partition: int = PIECES_PER_PARTITION,
) -> PackingResult:
    """Pack each document's token ids, plus an EOS token, into sequences of at most `length`.

    Longer documents of any size are split into full-length pieces, with the remainder in the first.
    Each piece has a `doc_id`, `piece` index, `start`, `length`, `ids` (little-endian uint32),
    `ids_crc32`, `sequence_id` and contiguous `offset`. Use `packing.sequences` to assemble the
    pieces into training rows.

    Every row is packed regardless of its id, including duplicates, and equal-length pieces are
    placed in input order. Null or empty text produces only the EOS token, and empty input produces
    no pieces. Invalid UTF-8 is decoded as the replacement character. Other columns are ignored.
    """
    if min(length, pieces_per_partition) < 1:
        raise ValueError("sequences and partitions must have a positive size")
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(string(text)) AS text"
    )
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    worker_cache = docs.sparkSession.sparkContext.broadcast({})
    tokenize = partial(
        _tokenize_and_split,
        vocabulary=vocabulary,
        length=length,
        per_worker=worker_cache,
    )
    # Materialize to keep the generated ids stable. They are unique even across duplicate rows.
    pieces = frames.stored(
        texts.mapInArrow(tokenize, PIECE_SCHEMA).selectExpr(
            "*", "crc32(ids) AS ids_crc32", "monotonically_increasing_id() AS item"
        )
    )
    full_pieces = pieces.filter(f"length = {length}")
    short_pieces = pieces.filter(f"length < {length}")
    placements, certificates = place_items(short_pieces, length, pieces_per_partition)
    packed_pieces = short_pieces.join(placements, "item").unionByName(
        full_pieces.selectExpr("*", "item AS sequence_id", "0L AS offset")
    )
    return PackingResult(packed_pieces.drop("item"), certificates)


def place_items(items: DataFrame, capacity: int, partition_items: int) -> PackingResult:
    """Assign a `sequence_id` and `offset` to each unique `item` of `length` up to `capacity`."""

    def pack(group: pa.Table) -> pa.Table:
        return bins.pack_partition(group, capacity, partition_items // EXCHANGE_WIDTH)

    num_partitions = max(math.ceil(items.count() / partition_items), 1)
    rounds = []
    pending = items.selectExpr(
        "item",
        "length",
        "item AS sequence_id",
        f"pmod(xxhash64(item), {num_partitions}) AS partition",
    )
    while True:
        grouped = pending.repartition(num_partitions, "partition").groupBy("partition")
        placements = frames.stored(grouped.applyInArrow(pack, bins.PLACEMENT_SCHEMA))
        repack_candidates = placements.filter("offered")
        should_repack = num_partitions > 1 and not repack_candidates.isEmpty()
        round_exprs = (
            f"{len(rounds)} AS exchange",
            f"offered AND {should_repack} AS moved",
        )
        rounds.append(placements.selectExpr("*", *round_exprs))
        if not should_repack:
            break
        num_partitions = math.ceil(num_partitions / EXCHANGE_WIDTH)
        pending = repack_candidates.selectExpr(
            "item",
            "length",
            "sequence_id",
            f"partition div {EXCHANGE_WIDTH} AS partition",
        )
    history = reduce(DataFrame.union, rounds)
    certificates = history.groupBy("exchange", "partition").agg(
        F.expr("count(*) AS pieces"),
        F.expr("count_if(offset = 0) AS sequences"),
        F.expr("max(lower_bound) AS lower_bound"),
    )
    return PackingResult(
        history.filter("NOT moved").select("item", "sequence_id", "offset"),
        certificates.selectExpr("*", "sequences = lower_bound AS certified"),
    )


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    length: int,
    per_worker: Broadcast,
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", ENCODE_BATCH_BYTES):
        if not per_worker.value:
            per_worker.value["encoder"] = create_encoder(vocabulary)
        token_ids, offsets = per_worker.value["encoder"].documents(batch["text"])
        doc_lengths = np.diff(offsets)
        piece_counts = -(-doc_lengths // length)
        row_indices = get_parent_indices(counts_to_offsets(piece_counts))
        piece_indices = concat_ranges(0, piece_counts)
        stops = (
            doc_lengths[row_indices]
            - (piece_counts[row_indices] - 1 - piece_indices) * length
        )
        piece_lengths = np.minimum(stops, length)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": stops - piece_lengths,
                "length": piece_lengths,
                "ids": to_binary_array(
                    token_ids, counts_to_offsets(piece_lengths)
                ).cast(pa.binary()),
            }
        )
