"""URL classification with explicit rules, falling back to logistic regression if none matches.

The model's features are character n-grams, hashed separately for the host and the path.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.llm.arrays import get_parent_indices, chunk_by_weight
from kerbstone.llm.batches import PORTION_BYTES, byte_lengths, hash_char_ngrams

NGRAM_SIZES = (3, 4, 5)
BUCKETS = 1 << 17

URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule matching `host`, all its subdomains, and the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a verdict is allow or block, not {self.verdict}")


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression with one weight per n-gram bucket: host buckets, then path buckets."""

    weights: np.ndarray
    bias: float

    def block_chances(self, hosts: pa.Array, paths: pa.Array) -> np.ndarray:
        """Predict the probability that each URL should be blocked."""
        logits = np.full(len(hosts), self.bias)
        sizes = byte_lengths(hosts) + byte_lengths(paths) + 1
        for start, stop in chunk_by_weight(sizes, PORTION_BYTES // len(NGRAM_SIZES)):
            rows, buckets, values = _features(hosts[start:stop], paths[start:stop])
            logits[start:stop] += np.bincount(
                rows, self.weights[buckets] * values, stop - start
            )
        return _sigmoid(logits)


def parse_host_and_path(url: Column | str) -> dict[str, Column]:
    """Extract the host and path after the first `://`, dropping the query and fragment.

    Both are empty without a `://`. The host keeps any user info and port, with A-Z lowercased.
    """
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS_PATTERN, group)
        for group in (1, 2)
    )
    return {
        "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path,
    }


def train_url_model(
    examples_df: DataFrame,
    max_examples: int = 20_000,
    l2_penalty: float = 1e-4,
    num_steps: int = 400,
) -> UrlModel:
    """Train on `url` and boolean `blocked` using L2-regularized accelerated gradient descent.

    Collects at most `max_examples` rows, sampled by hash after dropping nulls and duplicates.
    With no training examples, every URL scores 0.5 and is allowed.
    """
    sample = (
        examples_df.select("url", "blocked")
        .dropna()
        .distinct()
        .orderBy(F.xxhash64("url"), "url", "blocked")
        .limit(max_examples)
        .withColumns(parse_host_and_path("url"))
        .toArrow()
    )
    labels = sample["blocked"].to_numpy().astype(float)
    num_examples = max(len(sample), 1)
    rows, buckets, values = _features(
        *(sample[name].combine_chunks() for name in ("host", "path"))
    )
    active_buckets, columns = np.unique(buckets, return_inverse=True)

    # The bias is the last parameter. Features have roughly unit norm, so a step size of 1 is safe.
    params = prev_params = np.zeros(len(active_buckets) + 1)
    for step in range(num_steps):
        lookahead = params + step / (step + 3) * (params - prev_params)
        logits = (
            np.bincount(rows, lookahead[columns] * values, len(sample)) + lookahead[-1]
        )
        errors = (_sigmoid(logits) - labels) / num_examples
        gradient = (
            np.bincount(columns, errors[rows] * values, len(active_buckets))
            + l2_penalty * lookahead[:-1]
        )
        prev_params = params
        params = lookahead - np.append(gradient, errors.sum())
    weights = np.zeros(2 * BUCKETS, np.float32)
    weights[active_buckets] = params[:-1]
    return UrlModel(weights, float(params[-1]))


def classify_urls(
    pages_df: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each row's `url`, adding `host`, `path`, `rule`, `verdict` and `block_score`.

    The matching rule with the longest combined host and path applies, with ties broken by input
    order; `rule` holds its host and path. If none matches, `rule` is null and URLs scoring above
    `threshold` are blocked. Null or malformed URLs are scored with an empty host and path. URLs
    are never truncated, empty input gives empty output, and existing output columns are replaced.
    """
    score_udf = F.arrow_udf(
        lambda hosts, paths: pa.array(model.block_chances(hosts, paths)), "double"
    )
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    rule_matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted_rules
    ]
    best_match = F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
    model_verdict = F.when(F.col("block_score") > threshold, "block").otherwise("allow")
    return (
        pages_df.withColumns(parse_host_and_path("url"))
        .withColumn("block_score", score_udf("host", "path"))
        .withColumns(
            {"rule": best_match[0], "verdict": F.coalesce(best_match[1], model_verdict)}
        )
    )


def _features(hosts: pa.Array, paths: pa.Array) -> list[np.ndarray]:
    """Return sparse features as (rows, buckets, values), with host and path each L2-normalized."""
    blocks = []
    for block_index, texts in enumerate((hosts, paths)):
        hashes, offsets = hash_char_ngrams(texts, NGRAM_SIZES)
        flat_indices = np.sort(
            get_parent_indices(offsets) * BUCKETS + (hashes % BUCKETS).astype(np.int64)
        )
        rows, buckets = np.divmod(
            flat_indices[np.diff(flat_indices, prepend=-1) > 0], BUCKETS
        )
        blocks.append(
            (rows, buckets + block_index * BUCKETS, np.bincount(rows)[rows] ** -0.5)
        )
    return [np.concatenate(arrays) for arrays in zip(*blocks, strict=True)]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
