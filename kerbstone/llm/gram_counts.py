"""Aggregate n-gram counts for Kneser-Ney character models into sorted hash arrays with Spark.

Each order's counts are aggregated from the next higher order, without joins. Executors write them
to size-bounded files, sorted by language and hash. The driver collects only each file's hash range
and the statistics for each order's discount, so the models can scale with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from kerbstone.llm import frames
from kerbstone.llm.batches import to_binary_array, flatten_bytes
from kerbstone.llm.kneser_ney import (
    CharacterModel,
    Shard,
    hash_ngrams,
    iter_ngram_chunks,
)
from kerbstone.sources import files
from kerbstone.sources.scratch import create_scratch_folder

# Each count is stored twice: "trial" excludes the calibration texts, "final" includes all texts.
FIT_STAGES = ("trial", "final")

# N-grams are stored in tables as binary values with this many bytes per code point.
CODE_POINT_BYTES = 4
SUFFIX_SQL = f"substring(gram, {CODE_POINT_BYTES + 1})"
CONTEXT_SQL = (
    f"rpad(substring(gram, 1, length(gram) - {CODE_POINT_BYTES}), length(gram), X'00')"
)

NGRAM_COUNT_SCHEMA = "lang string, gram binary, calibrates boolean, count long"


def fit_models(
    labelled_df: DataFrame, order: int, shard_grams: int
) -> tuple[dict[str, CharacterModel], ...]:
    """Fit one model per language for each stage in `FIT_STAGES`.

    `labelled_df` must have `lang`, `text` and a `calibrates` flag marking the calibration rows.
    Model files are stored in the shared scratch folder for the session's lifetime.
    """
    spark = labelled_df.sparkSession
    path = f"{create_scratch_folder(spark, 'language-models')}/counts"
    with frames.intermediates(labelled_df) as materialize:
        highest_order_df = materialize(
            labelled_df.mapInArrow(
                partial(_count_ngrams, order=order), NGRAM_COUNT_SCHEMA
            )
            .groupBy("lang", "gram")
            .agg(
                F.expr("sum(if(calibrates, 0, count)) AS trial"),
                F.sum("count").alias("final"),
            )
        )
        hash_udf = F.arrow_udf(lambda ngrams: _hash_ngram_keys(ngrams, order), "long")
        counts_df = _expand_to_all_orders(highest_order_df, order).withColumns(
            {
                "key": hash_udf(
                    F.expr(f"lpad(gram, {CODE_POINT_BYTES * order}, X'00')")
                ),
                "model": F.md5("lang"),
            }
        )
        counts_df = counts_df.drop("gram").orderBy("model", "key")
        counts_df.write.option("maxRecordsPerFile", shard_grams).partitionBy(
            "model"
        ).parquet(path)
    return _build_models(
        spark.read.schema(counts_df.schema).parquet(files.literal(path)), order
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = (
            pa.table(batch)
            .group_by(["lang", "calibrates"], use_threads=False)
            .aggregate([])
        )
        for group in groups.to_pylist():
            in_group = pc.and_(
                *(pc.equal(batch[name], value) for name, value in group.items())
            )
            chunk_counts = []
            for _, ngrams in iter_ngram_chunks(batch["text"].filter(in_group), order):
                counts = np.bincount(ngrams.occurrences)
                packed = to_binary_array(
                    ngrams.distinct.ravel(), order * np.arange(len(counts) + 1)
                )
                chunk_counts.append(pa.table({"gram": packed, "count": counts}))
            grouped = pa.concat_tables(chunk_counts).group_by("gram", use_threads=False)
            for totals in grouped.aggregate([("count", "sum")]).to_batches():
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(group["lang"], len(totals)),
                        "gram": totals["gram"].cast(pa.binary()),
                        "calibrates": pa.repeat(group["calibrates"], len(totals)),
                        "count": totals["count_sum"],
                    }
                )


def _expand_to_all_orders(highest_order_df: DataFrame, order: int) -> DataFrame:
    """Derive n-gram and context counts for every order, recording the order in `size`.

    Contexts end in a zero code point and have size 0. Each holds the total count of its n-grams
    and its follower count, the number of distinct n-grams with that context.
    """
    order_dfs = [highest_order_df]
    for _ in range(order - 1):
        # Lower orders use continuation counts: the number of distinct preceding characters.
        aggs = [F.expr(f"count_if({stage} > 0) AS {stage}") for stage in FIT_STAGES]
        order_dfs.append(
            order_dfs[-1].groupBy("lang", F.expr(f"{SUFFIX_SQL} AS gram")).agg(*aggs)
        )
    ngrams_df = reduce(DataFrame.union, order_dfs)
    contexts_df = ngrams_df.groupBy("lang", F.expr(f"{CONTEXT_SQL} AS gram")).agg(
        *(F.expr(f"sum({stage}) AS {stage}") for stage in FIT_STAGES),
        *(
            F.expr(f"int(count_if({stage} > 0)) AS {stage}_followers")
            for stage in FIT_STAGES
        ),
        F.lit(0).alias("size"),
    )
    return contexts_df.unionByName(
        ngrams_df.selectExpr(
            "*",
            *(f"0 AS {stage}_followers" for stage in FIT_STAGES),
            f"int(length(gram) div {CODE_POINT_BYTES}) AS size",
        )
    )


def _hash_ngram_keys(ngrams: pa.Array, order: int) -> pa.Array:
    return pa.array(
        hash_ngrams(flatten_bytes(ngrams)[0].view("<u4").reshape(-1, order))
    )


def _build_models(
    counts_df: DataFrame, order: int
) -> tuple[dict[str, CharacterModel], ...]:
    """Build the models from the stored counts, collecting one summary row per file."""
    sizes = range(1, order + 1)
    count_aggs = [
        F.array(
            *(
                F.expr(f"count_if(size = {size} AND {stage} {predicate})")
                for size in sizes
            )
        ).alias(f"{stage}_{name}")
        for stage in FIT_STAGES
        for name, predicate in (("seen", "> 0"), ("once", "= 1"), ("twice", "= 2"))
    ]
    shards = (
        counts_df.groupBy("lang", F.col("_metadata.file_path").alias("uri"))
        .agg(F.min("key").alias("least"), F.max("key").alias("greatest"), *count_aggs)
        .collect()
    )
    shards.sort(key=attrgetter("lang", "least"))
    by_language = {
        lang: list(group) for lang, group in groupby(shards, attrgetter("lang"))
    }
    alphabet_sizes = (
        counts_df.filter("size = 1")
        .selectExpr(
            *(
                f"size(collect_set(if({stage} > 0, key, NULL))) + 1"
                for stage in FIT_STAGES
            )
        )
        .first()
    )
    return tuple(
        {
            language: _build_model(group, stage, alphabet_size)
            for language, group in by_language.items()
            if any(any(shard[f"{stage}_seen"]) for shard in group)
        }
        for stage, alphabet_size in zip(FIT_STAGES, alphabet_sizes, strict=True)
    )


def _build_model(
    shards: Sequence[Row], stage: str, alphabet_size: int
) -> CharacterModel:
    singletons, doubletons = (
        np.sum([shard[f"{stage}_{name}"] for shard in shards], axis=0)
        for name in ("once", "twice")
    )
    columns = stage, f"{stage}_followers"
    return CharacterModel(
        tuple(
            Shard(shard.uri, columns, shard.least, shard.greatest) for shard in shards
        ),
        tuple(((singletons + 1) / (singletons + 2 * doubletons + 2)).tolist()),
        alphabet_size,
    )
