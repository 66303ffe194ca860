"""Mix sources to target weights by systematic sampling, using only Spark built-in functions.

A document's expected copy count is its source's target divided by its source's size. The running
total of these counts within each source is shifted by a single random offset, and a document is
emitted once for every integer that its interval of the total crosses. Documents are sorted by size,
so a source deviates from its target by at most about the size of its largest document, regardless
of how many documents it has.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.llm import frames
from kerbstone.operators.ordering import number_rows, with_running_total
from kerbstone.operators.skew import Lookup

# Expected copy counts use fixed-point units of 1 / COPY_SCALE so that sums are order-independent.
COPY_SCALE = 1 << 24

# Identical rows are shuffled as a single row. Above this many copies, replication is split across
# multiple tasks.
COPIES_PER_CHUNK = 1_000


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling limits for a data mix.

    `weights` is either a mapping from source to weight, where unlisted sources get zero weight, or
    a sequence that is cycled over the sources in code point order, nulls last. A total of `budget`
    times the corpus word count is allocated to the sources by weight. Each target is capped at
    `max_repeats` times its source's size; the excess is redistributed to the other sources, or left
    unused if none has capacity.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_repeats: float = 4.0
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        values = *weights, self.budget, self.max_repeats
        if not weights or not all(0 <= value < math.inf for value in values):
            raise ValueError(
                "a recipe needs weights, and numbers that are finite and not negative"
            )


def build_mix_plan(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many copies of each row of `docs` to include in the mix.

    Returns `doc_id`, `size`, `source_size`, `target`, `taken`, `copies` and `source` per input row.
    Sizes are word counts of `text`, and `taken` is `copies` times `size`. A null or blank text has
    size 0 and gets no copies. A null `source` is treated as its own source. Duplicate rows and rows
    with a null or duplicate ID are counted separately. The plan is independent of row order and
    partitioning. Texts are never truncated, other columns are ignored, and empty input produces
    empty output.
    """
    return _build_plan(docs.select("doc_id", "source", "text"), config).drop(
        "fingerprint"
    )


def mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the rows of `docs` unchanged, each repeated as specified by `build_mix_plan`.

    Each copy gets its own position in a seeded random order, so packing the output sequentially
    doesn't group a document's copies into the same sequence.
    """
    join_keys = ["id_hash", "fingerprint"]
    copy_counts = frames.stored(
        _build_plan(docs, config)
        .groupBy(F.xxhash64("doc_id").alias("id_hash"), "fingerprint")
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 0")
    )
    keyed_rows = docs.select(
        F.xxhash64("doc_id").alias("id_hash"),
        _fingerprint(docs),
        F.struct("*").alias("row"),
    )
    sampled = frames.deduplicate_by_key(keyed_rows, join_keys).join(
        copy_counts, join_keys
    )
    if not copy_counts.filter(f"copies > {COPIES_PER_CHUNK}").isEmpty():
        sampled = _replicate_in_chunks(sampled)
    replicated = sampled.selectExpr(
        "row", "fingerprint", "explode(sequence(1, copies)) AS copy"
    )
    sort_key = F.expr(f"xxhash64({config.seed}L, fingerprint, copy)")
    return replicated.sortWithinPartitions(sort_key).select("row.*")


def _replicate_in_chunks(sampled: DataFrame) -> DataFrame:
    num_partitions = int(sampled.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        sampled.selectExpr(
            "*", f"explode(sequence(0, copies - 1, {COPIES_PER_CHUNK})) AS made"
        )
        .repartition(num_partitions, "fingerprint", "made")
        .selectExpr(
            "row", "fingerprint", f"least(copies - made, {COPIES_PER_CHUNK}) AS copies"
        )
    )


def _build_plan(docs: DataFrame, config: MixConfig) -> DataFrame:
    with frames.intermediates(docs) as materialize:
        doc_sizes = materialize(
            docs.select(
                "doc_id",
                # Non-null join key that sorts in source order, nulls last.
                F.expr("coalesce('+' || string(source), '-') AS source_key"),
                F.size(frames.words("text")).cast("long").alias("size"),
                _fingerprint(docs),
            )
        )
        sources = doc_sizes.groupBy("source_key").agg(
            F.sum("size").alias("source_size")
        )
        targets = _with_targets(_with_weights(sources, config.weights), config)
        expected_copies = F.expr(
            f"if(size = 0, 0, floor(target / source_size * {COPY_SCALE}))"
        )
        docs_with_targets = Lookup(targets, ["source_key"]).attach(
            doc_sizes, ["fingerprint"]
        )
        docs_with_expected = docs_with_targets.withColumn("expected", expected_copies)
        sort_keys = [
            "source_key",
            "size",
            f"xxhash64({config.seed}L, doc_id)",
            "fingerprint",
        ]
        running_totals = with_running_total(
            docs_with_expected, sort_keys, "expected", "reached"
        )

    offset_expr = f"pmod(xxhash64({config.seed}L, source_key), {COPY_SCALE})"
    source_shifts = running_totals.groupBy("source_key").agg(
        F.expr(f"{offset_expr} - min(reached - expected) AS shift")
    )
    copies_expr = f"(reached + shift) div {COPY_SCALE} - (reached + shift - expected) div {COPY_SCALE}"
    return (
        Lookup(source_shifts, ["source_key"])
        .attach(running_totals, ["fingerprint"])
        .withColumn("copies", F.expr(copies_expr))
        .selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "copies * size AS taken",
            "copies",
            "if(source_key = '-', NULL, substr(source_key, 2)) AS source",
            "fingerprint",
        )
    )


def _with_weights(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    indexed_sources = number_rows(sources, ["source_key"], "place", start=0)
    if isinstance(weights, Mapping):
        keys = ["-" if source is None else f"+{source}" for source in weights]
        weight_map = F.map_from_arrays(
            F.lit(keys), F.lit(list(map(float, weights.values())))
        )
        weight = F.coalesce(F.try_element_at(weight_map, "source_key"), F.lit(0.0))
    else:
        weight = F.lit(list(map(float, weights)))[F.col("place") % len(weights)]
    return indexed_sources.select("source_key", "source_size", weight.alias("weight"))


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate word targets by water-filling until the budget is used or all sources are capped."""
    cap = F.col("source_size") * float(config.max_repeats)
    weight = F.col("weight")
    budget = F.sum("source_size") * float(config.budget)
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        remaining = budget - F.sum(F.when(is_capped, cap).otherwise(0))
        (next_estimate,) = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_estimate is None or next_estimate <= words_per_weight:
            target = F.least(cap, weight * words_per_weight).alias("target")
            return sources.select("source_key", "source_size", target)
        words_per_weight = next_estimate


def _fingerprint(docs: DataFrame) -> Column:
    columns = [frames.quoted_col(name) for name in docs.columns]
    hash_inputs = [
        *(column.cast("string") for column in columns),
        *map(F.isnull, columns),
    ]
    return F.xxhash64(*hash_inputs).alias("fingerprint")
