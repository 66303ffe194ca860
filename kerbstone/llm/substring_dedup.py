"""Remove passages that already occur in an earlier document, using one FM-index per shard.

Querying every shard with every document would be quadratic, so the data is sharded by content:

1. Each window of `min_words` words has an *anchor* (a minimizer): the minimum hash of its word
   n-grams, skipping boilerplate where possible. Equal windows have equal anchors. Consecutive
   windows with the same anchor form a *segment*.
2. Most segments have an anchor that occurs in only one document. They cannot match and are dropped.
3. The rest are deduplicated and shuffled by anchor as *chunks*, keyed by the `piece` column. An
   anchor with many distinct segments would skew its shard, so its windows are partitioned
   individually by their own hash.
4. Each shard indexes its chunks and queries the index with them. It emits an interval wherever the
   matching statistic against earlier documents reaches `min_words`.
5. The intervals are joined back to every occurrence of the chunk, and merged per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbstone.llm import frames
from kerbstone.llm.arrays import (
    RollingHash,
    counts_to_offsets,
    get_parent_indices,
    concat_ranges,
    find_run_offsets,
)
from kerbstone.llm.batches import (
    hash_strings,
    split_batches,
    split_words,
    rebatch_by_group,
)
from kerbstone.llm.fm_index import FMIndex
from kerbstone.operators.skew import salted_join

SHARD_BYTES = 3 << 20
CROWDED_SEGMENTS = 128

# Broadcast up to this many spans (about 32 MB). Above that, both sides of the join are shuffled.
BROADCAST_SPANS = 400_000

# Boilerplate is text shared by several sampled documents. Sampling affects anchors, never results.
SAMPLED_DOCUMENTS = 4_000
SAMPLED_SHARE = 0.05
BOILERPLATE_HOLDERS = 3
BOILERPLATE_RUNS = 200_000

SEGMENTS = (
    "doc_id long, version long, start long, length long, anchor long, segment long"
)
INTERVALS = "anchor long, piece long, since long, start long, stop long"

SIGN = -(1 << 63)


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove the words identified by `find_repeated_spans` from `text`, keeping every row.

    Adds `n_words` (before removal), `n_removed` and `removed_spans`, overwriting existing columns
    with those names. All other columns pass through.

    Each word is removed with its trailing whitespace, and nothing else in `text` changes. Null text
    and text without repeats are unchanged; a fully duplicated text is left with no words. Texts are
    never truncated, duplicate rows get identical results, and empty input gives empty output.
    """
    spans = find_repeated_spans(docs, min_words)
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "stop")))
    spans_by_doc = spans.groupBy("doc_id", "version").agg(sorted_spans.alias("spans"))
    if spans.count() <= BROADCAST_SPANS:
        spans_by_doc = F.broadcast(spans_by_doc)
    removed_spans = F.coalesce("spans", F.array())
    return frames.join_doc_results(
        docs,
        spans_by_doc,
        text=F.when(F.isnull("spans"), F.col("text")).otherwise(
            _remove_spans(F.col("spans"))
        ),
        n_words=F.size(frames.words("text")).cast("long"),
        n_removed=F.aggregate(
            removed_spans,
            F.lit(0).cast("long"),
            lambda acc, span: acc + span.stop - span.start,
        ),
        removed_spans=removed_spans,
    )


def find_repeated_spans(
    docs: DataFrame,
    min_words: int = 50,
    shard_bytes: int = SHARD_BYTES,
    crowded_segments: int = CROWDED_SEGMENTS,
    sampled_share: float = SAMPLED_SHARE,
) -> DataFrame:
    """Find sequences of `min_words` words that also occur in a document with a smaller `doc_id`.

    Returns one row per merged span: `doc_id`, `version` (a hash of the document's `text`), and the
    zero-based word positions `start` (inclusive) and `stop` (exclusive). Words are compared without
    normalization. Repeats within a document or between rows with the same id are ignored, as are
    rows with a null id or text. The last three parameters tune sharding and never affect results.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    texts = frames.select_versioned_text(docs).dropna()
    with frames.intermediates(docs) as store:
        boilerplate = _find_boilerplate_hashes(
            texts, docs.count(), min_words, sampled_share
        )
        extract_segments = partial(
            _extract_segments, min_words=min_words, boilerplate=boilerplate
        )
        segments = store(texts.mapInArrow(extract_segments, SEGMENTS))
        candidates = store(_with_shared_anchors(segments, crowded_segments))
        chunks = store(_extract_segment_chunks(candidates, texts, min_words))
        intervals = _build_shards(chunks).mapInArrow(
            partial(_search_shards, min_words=min_words, shard_bytes=shard_bytes),
            INTERVALS,
        )
        chunk_positions = chunks.select("anchor", "piece", "segment", "shift")
        segment_spans = salted_join(
            chunk_positions, intervals, ["anchor", "piece"], ["segment"]
        ).selectExpr(
            "anchor",
            "segment",
            "since",
            "shift + start AS start",
            "shift + stop AS stop",
        )
        merged_segment_spans = _merge_spans(segment_spans, "anchor", "segment", "since")
        occurrences = candidates.selectExpr(
            "anchor", "segment", "doc_id", "version", "start AS shift"
        )
        doc_spans = (
            salted_join(
                occurrences, merged_segment_spans, ["anchor", "segment"], ["doc_id"]
            )
            .where("doc_id >= since")
            .selectExpr(
                "doc_id", "version", "shift + start AS start", "shift + stop AS stop"
            )
        )
        return frames.stored(_merge_spans(doc_spans, "doc_id", "version"))


def _anchor_length(min_words: int) -> int:
    return max(min_words // 4, 1)


def _find_boilerplate_hashes(
    texts: DataFrame, count: int, min_words: int, sample_fraction: float
) -> np.ndarray:
    """Return the hashes of word n-grams with a high document frequency in a sample of `texts`.

    A window that partly overlaps boilerplate can then be anchored on its other words, and windows
    entirely inside it form identical segments. Otherwise the anchors of a boilerplate passage would
    become hot keys, with a distinct segment for every context it appears in.
    """
    anchor_length = _anchor_length(min_words)

    def hash_word_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            words, text_offsets = split_words(batch["text"])
            counts = np.maximum(np.diff(text_offsets) - anchor_length + 1, 0)
            hashes = RollingHash(hash_strings(words)).of(
                concat_ranges(text_offsets[:-1], counts), anchor_length
            )
            yield pa.record_batch(
                {"runs": pa.ListArray.from_arrays(counts_to_offsets(counts), hashes)}
            )

    frequent_ngrams = (
        texts.sample(min(sample_fraction, SAMPLED_DOCUMENTS / max(count, 1)), seed=0)
        .mapInArrow(hash_word_ngrams, "runs array<long>")
        .selectExpr("explode(array_distinct(runs)) AS run")
        .groupBy("run")
        .count()
        .where(f"count >= {BOILERPLATE_HOLDERS}")
        .orderBy(F.desc("count"), "run")
    )
    return frequent_ngrams.limit(BOILERPLATE_RUNS).toArrow()["run"].to_numpy()


def _extract_segments(
    batches: Iterator[pa.RecordBatch], min_words: int, boilerplate: np.ndarray
) -> Iterator[pa.RecordBatch]:
    anchor_length = _anchor_length(min_words)
    boilerplate_index = pd.Index(boilerplate)
    for batch in split_batches(batches, "text"):
        words, text_offsets = split_words(batch["text"])
        rolling_hash = RollingHash(hash_strings(words))
        min_hashes = rolling_hash.of(
            np.arange(len(words) - anchor_length + 1), anchor_length
        )
        # Only boilerplate gets a non-negative hash, so the minimum prefers any other n-gram.
        min_hashes = np.where(
            boilerplate_index.get_indexer(min_hashes) < 0,
            min_hashes | SIGN,
            min_hashes & ~SIGN,
        )
        ngrams_covered = 1
        ngrams_per_window = min_words - anchor_length + 1
        while step := min(ngrams_covered, ngrams_per_window - ngrams_covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            ngrams_covered += step

        counts = np.maximum(np.diff(text_offsets) - min_words + 1, 0)
        window_starts = concat_ranges(text_offsets[:-1], counts)
        rows = get_parent_indices(counts_to_offsets(counts))
        run_offsets = find_run_offsets(min_hashes[window_starts], rows)
        # Long runs of the same anchor only occur in periodic text; split them into segments.
        segments_per_run = -(-np.diff(run_offsets) // min_words)
        first_windows = np.repeat(
            run_offsets[:-1], segments_per_run
        ) + min_words * concat_ranges(0, segments_per_run)
        lengths = np.diff(first_windows, append=len(window_starts)) + min_words - 1
        starts = window_starts[first_windows]
        rows = rows[first_windows]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "version": batch["version"].take(rows),
                "start": starts - text_offsets[rows],
                "length": lengths,
                "anchor": min_hashes[starts],
                "segment": rolling_hash.of(starts, lengths),
            }
        )


def _with_shared_anchors(segments: DataFrame, crowded_segments: int) -> DataFrame:
    shared_anchors = (
        segments.groupBy("anchor")
        .agg(
            (F.min("doc_id") < F.max("doc_id")).alias("shared"),
            (F.approx_count_distinct("segment", 0.3) > crowded_segments).alias(
                "crowded"
            ),
        )
        .where("shared")
        .drop("shared")
    )
    return salted_join(segments, shared_anchors, ["anchor"], ["doc_id"])


def _extract_segment_chunks(
    segments: DataFrame, texts: DataFrame, min_words: int
) -> DataFrame:
    """Extract the text of each distinct segment from the first document that contains it.

    Returns one chunk per segment, or one per window if the segment's anchor is a hot key.
    """
    segments_by_doc = (
        segments.groupBy("anchor", "segment", "length", "crowded")
        .agg(
            F.min(F.struct("doc_id", "version", "start")).alias("place"),
            F.max("doc_id").alias("last_holder"),
        )
        .groupBy("place.doc_id", "place.version")
        .agg(
            F.collect_list(
                F.struct(
                    "anchor",
                    "segment",
                    "crowded",
                    "last_holder",
                    "place.start",
                    "length",
                )
            ).alias("wanted")
        )
    )

    def slice_segments(words: Column) -> Column:
        return F.transform(
            "wanted",
            lambda seg: seg.withField(
                "words", F.slice(words, seg.start + 1, seg.length)
            ),
        )

    return (
        frames.deduplicate_by_key(
            texts.join(segments_by_doc, ["doc_id", "version"]), ["doc_id", "version"]
        )
        .select(
            "doc_id", F.inline(frames.bind_once(frames.words("text"), slice_segments))
        )
        .selectExpr(
            "*", f"explode(sequence(0, if(crowded, length - {min_words}, 0))) AS shift"
        )
        .selectExpr(
            "anchor",
            "segment",
            "shift",
            "crowded",
            "doc_id AS first_holder",
            "last_holder",
            f"array_join(if(crowded, slice(words, shift + 1, {min_words}), words), ' ') AS text",
        )
        .withColumn("piece", F.xxhash64("text"))
    )


def _build_shards(chunks: DataFrame) -> DataFrame:
    """Partition and sort distinct chunks so that those that may share a window are contiguous."""
    key_cols = ["anchor", "piece", "text"]
    segment_chunks = chunks.where("NOT crowded").selectExpr(
        *key_cols, "first_holder", "last_holder", "anchor AS route"
    )
    window_chunks = (
        chunks.where("crowded")
        .groupBy(*key_cols)
        .agg(
            F.min("first_holder").alias("first_holder"),
            F.max("last_holder").alias("last_holder"),
        )
        .where("first_holder < last_holder")
        .withColumn("route", F.col("piece"))
    )
    return (
        segment_chunks.unionByName(window_chunks)
        .repartition("route")
        .sortWithinPartitions("route")
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], min_words: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's duplicate intervals, which apply to occurrences with `doc_id >= since`."""
    for shard, group_offsets in rebatch_by_group(batches, ["route"], shard_bytes):
        words, chunk_offsets = split_words(shard["text"])
        symbols = words.dictionary_encode().indices.to_numpy()
        lengths = np.diff(chunk_offsets)
        first_ids = shard["first_holder"].to_numpy()
        last_ids = shard["last_holder"].to_numpy()
        index = FMIndex(symbols, chunk_offsets, first_ids)

        # Query each chunk once for its first document, and once more for all later documents.
        group_min_ids = np.repeat(
            np.minimum.reduceat(first_ids, group_offsets[:-1]), np.diff(group_offsets)
        )
        first_doc_rows = np.flatnonzero(first_ids > group_min_ids)
        later_doc_rows = np.flatnonzero(last_ids > first_ids)
        query_rows = np.concatenate((first_doc_rows, later_doc_rows))
        doc_id_cutoffs = np.concatenate(
            (first_ids[first_doc_rows], first_ids[later_doc_rows] + 1)
        )
        query_offsets = counts_to_offsets(lengths[query_rows])
        query_symbols = symbols[
            concat_ranges(chunk_offsets[query_rows], lengths[query_rows])
        ]
        match_lengths = index.matching_statistics(
            query_symbols, query_offsets, doc_id_cutoffs
        )

        starts = np.flatnonzero(match_lengths >= min_words)
        starts = starts[find_run_offsets(starts + match_lengths[starts])[:-1]]
        query_indices = np.searchsorted(query_offsets, starts, "right") - 1
        yield pa.record_batch(
            {
                "anchor": shard["anchor"].take(query_rows[query_indices]),
                "piece": shard["piece"].take(query_rows[query_indices]),
                "since": doc_id_cutoffs[query_indices],
                "start": starts - query_offsets[query_indices],
                "stop": starts - query_offsets[query_indices] + match_lengths[starts],
            }
        )


def _merge_spans(spans: DataFrame, *keys: str) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", F.col("start") > prev_max_stop)
        .withColumn("stretch", F.count_if("opens").over(window))
        .groupBy(*keys, "stretch")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .drop("stretch")
    )


def _remove_spans(spans: Column) -> Column:
    def concat_remaining_words(words: Column) -> Column:
        starts = F.array_prepend(spans["stop"], F.lit(0).cast("long"))
        stops = F.array_append(spans["start"], F.size(words).cast("long"))
        gaps = F.zip_with(
            starts, stops, lambda start, stop: F.slice(words, start + 1, stop - start)
        )
        return F.array_join(F.flatten(gaps), "")

    words_with_whitespace = F.regexp_extract_all(
        "text", F.lit(f"{frames.WORD}{frames.SPACE}*"), 0
    )
    leading_whitespace = F.regexp_extract("text", f"^{frames.SPACE}*", 0)
    return F.concat(
        leading_whitespace,
        frames.bind_once(words_with_whitespace, concat_remaining_words),
    )
