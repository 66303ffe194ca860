"""Language identification using one Kneser-Ney character model per language.

Each text is assigned the language with the lowest cross-entropy, in bits per character, and is
rejected if that exceeds the language's threshold. Thresholds are calibrated on held-out texts. Each
lies halfway between the language's own texts and the closest texts in other languages, and is
raised if needed to meet the configured false rejection rate.

Models of all sizes are scored the same way. They are stored as sorted hash arrays in the shared
scratch folder, which each task reads through Arrow filesystems within a memory limit. Texts are
never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.llm.arrays import sum_segments
from kerbstone.llm.gram_counts import fit_models
from kerbstone.llm.kneser_ney import (
    CharacterModel,
    ShardCache,
    NGramLookups,
    iter_ngram_chunks,
)

UNDETERMINED = "und"

# One in this many labelled texts is held out to calibrate the thresholds.
CALIBRATION_FOLDS = 5
BINS_PER_BIT = 20
CLOSEST_FOREIGN_SHARE = 0.05

VALID_UTF8_SQL = "make_valid_utf8(string(text))"
PREDICTION_SCHEMA = (
    "lang_pred string, score double, bits_per_char double, rejected boolean"
)


@dataclass(frozen=True)
class LanguageModels:
    """Models keyed by language in code point order, with thresholds in bits per character.

    Each task caches up to `memory_bytes` of model shards and rereads the rest for each text chunk.
    """

    order: int
    models: Mapping[str, CharacterModel]
    thresholds: Mapping[str, float]
    memory_bytes: int

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return bits per character by text and language, and each text's character count.

        The count is zero for texts without letters.
        """
        bits = np.zeros((len(texts), len(self.models)))
        char_counts = np.zeros(len(texts), np.int64)
        has_letter = np.zeros(len(texts), bool)
        for rows, ngrams in iter_ngram_chunks(texts, self.order):
            np.add.at(char_counts, rows, np.diff(ngrams.bounds))
            has_letter[rows[ngrams.has_letter]] = True
            lookups = NGramLookups(ngrams.distinct)
            for column, model in zip(bits.T, self.models.values(), strict=True):
                surprisal = -np.log2(model.probabilities(lookups, self._held))
                np.add.at(
                    column,
                    rows,
                    sum_segments(surprisal.take(ngrams.occurrences), ngrams.bounds),
                )
        return bits / np.maximum(char_counts, 1)[:, None], char_counts * has_letter

    @cached_property
    def _held(self) -> ShardCache:
        return ShardCache(self.memory_bytes)

    def __getstate__(self) -> dict:
        """Exclude the shard cache from pickling so it is not sent to executors."""
        return {name: value for name, value in vars(self).items() if name != "_held"}


def train_language_models(
    docs: DataFrame,
    order: int = 4,
    false_rejection_rate: float = 0.001,
    shard_grams: int = 1_000_000,
    memory_bytes: int = 256 << 20,
) -> LanguageModels:
    """Train language models on all rows with non-null `text` and `lang`, including duplicates.

    Texts are never truncated. The models store every n-gram, in files of up to `shard_grams`
    20-byte entries. Neither `shard_grams` nor `memory_bytes` affects the results. A language with
    no calibration texts uses the entropy of a uniform distribution as its rejection threshold.
    Other columns are ignored, and empty input produces no models.
    """
    labelled_df = docs.selectExpr(
        "string(lang) AS lang",
        f"{VALID_UTF8_SQL} AS text",
        f"pmod(xxhash64(text), {CALIBRATION_FOLDS}) = 0 AS calibrates",
    ).dropna()
    trial, final = (
        LanguageModels(order, models, _compute_uniform_entropies(models), memory_bytes)
        for models in fit_models(labelled_df, order, shard_grams)
    )
    calibrated = _calibrate_thresholds(
        labelled_df.filter("calibrates"), trial, false_rejection_rate
    )
    return replace(final, thresholds={**final.thresholds, **calibrated})


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Classify each row's `text`, adding `lang_pred`, `score`, `bits_per_char` and `rejected`.

    `lang_pred` is the best-scoring language, even if rejected; ties are broken by code point order.
    `score` is a confidence from 0 to 1 relative to the other languages and the threshold, and is
    below 0.5 for rejected texts. Texts that are null or have no letters are labelled `und`, score 0
    and are rejected. With no trained models, all texts are `und`, but those with letters are
    accepted.

    `docs` may be a streaming DataFrame. Texts are never truncated, duplicate rows are each scored,
    and empty input produces empty output. Existing columns with the same names as the four outputs
    are replaced; all others pass through.
    """
    predict_udf = F.arrow_udf(
        lambda texts: _predict_languages(
            *models.cross_entropies(texts), models.thresholds
        ),
        PREDICTION_SCHEMA,
    )
    # Mark the UDF as nondeterministic so a downstream filter doesn't make Spark evaluate it twice.
    scored_df = docs.withColumn(
        "lang_pred", predict_udf.asNondeterministic()(F.expr(VALID_UTF8_SQL))
    )
    fields = scored_df.schema["lang_pred"].dataType.names
    return scored_df.withColumns(
        {field: scored_df["lang_pred"][field] for field in fields}
    )


def _predict_languages(
    entropies: np.ndarray, char_counts: np.ndarray, thresholds: Mapping[str, float]
) -> pa.Array:
    """Return a `PREDICTION_SCHEMA` struct for each text."""
    is_scorable = (char_counts > 0) & bool(thresholds)
    # Append a column for unknown languages, using the best language's threshold as its entropy.
    entropies = np.column_stack((entropies, np.full(len(char_counts), np.inf)))
    best = np.where(is_scorable, entropies.argmin(axis=1), len(thresholds))
    entropies[:, -1] = np.array([*thresholds.values(), 0.0])[best]
    # Characters in a text are highly correlated, so scale the evidence by the square root of length.
    excess_bits = entropies - entropies.min(axis=1, keepdims=True)
    odds = 2 ** (-excess_bits * np.sqrt(char_counts)[:, None])
    rows = np.arange(len(char_counts))
    return pa.record_batch(
        {
            "lang_pred": pa.array([*thresholds, UNDETERMINED]).take(best),
            "score": is_scorable * odds[rows, best] / odds.sum(axis=1),
            "bits_per_char": pa.array(entropies[rows, best], mask=~is_scorable),
            "rejected": (char_counts == 0) | (entropies[rows, best] > entropies[:, -1]),
        }
    ).to_struct_array()


def _compute_uniform_entropies(
    models: Mapping[str, CharacterModel],
) -> dict[str, float]:
    return {
        language: math.log2(model.alphabet_size) for language, model in models.items()
    }


def _calibrate_thresholds(
    holdout_df: DataFrame, trial: LanguageModels, false_rejection_rate: float
) -> dict:
    def compute_entropies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits, char_counts = trial.cross_entropies(batch["text"])
            for language, column in zip(trial.models, bits.T, strict=True):
                yield pa.record_batch(
                    {
                        "model": pa.repeat(language, len(batch)),
                        "own": pc.equal(batch["lang"], language),
                        "bits": np.ceil(column * BINS_PER_BIT) / BINS_PER_BIT,
                    }
                ).filter(char_counts > 0)

    # Binning keeps the aggregation state small enough to compute exact percentiles.
    same_lang_bits = F.expr("if(own, bits, NULL)")
    other_lang_bits = F.expr("if(own, NULL, bits)")
    percentiles_df = (
        holdout_df.mapInArrow(
            compute_entropies, "model string, own boolean, bits double"
        )
        .groupBy("model")
        .agg(
            F.percentile(same_lang_bits, 0.5).alias("usual"),
            F.percentile(same_lang_bits, 1 - false_rejection_rate),
            F.percentile(other_lang_bits, CLOSEST_FOREIGN_SHARE),
        )
        .dropna(subset="usual")
    )
    return {
        language: max(
            min_threshold,
            (median + (closest_foreign or trial.thresholds[language])) / 2,
        )
        for language, median, min_threshold, closest_foreign in percentiles_df.collect()
    }
