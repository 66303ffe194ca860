"""Collocation extraction: find phrases far more frequent than their parts' counts would suggest.

Every word starts a suffix. Suffixes are bucketed by their leading words to co-locate all
occurrences of a phrase. Each bucket is sorted with multikey quicksort, whose equal-key partitions
give the phrase counts. An initial statistics pass determines the number of buckets and detects hot
prefixes, whose suffixes are partitioned on an additional word to reduce skew.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.llm import frames, suffix_sort
from kerbstone.operators.ordering import top_n_per_key
from kerbstone.operators.skew import salted_join

SUFFIXES_PER_BUCKET = 1_000_000
BUCKETS_PER_TASK = 2
# A prefix is a hot key if it exceeds this fraction of a bucket. At most MAX_HOT_KEYS are sent to
# the tasks; any others are still counted exactly, but end up in oversized buckets.
HOT_KEY_FRACTION = 0.25
MAX_HOT_KEYS = 100_000

UNKNOWN_LANGUAGE = "und"
FULL_SCORE = 1_000_000


@dataclass(frozen=True)
class PhraseConfig:
    """Settings for selecting candidate phrases.

    Candidates have 2 to `max_words` words and occur at least `min_count` times. One is dropped if
    a longer candidate containing it accounts for at least `nested_percent` of its occurrences.
    """

    max_words: int = 3
    min_count: int = 10
    nested_percent: int = 50

    def __post_init__(self):
        if self.max_words < 2 or self.min_count < 1:
            raise ValueError("phrases need at least two words and one occurrence")


class PhraseCounts(NamedTuple):
    """Phrase counts (`lang`, `phrase`, `length` in words, `count`) and word totals (`lang`, `n`)."""

    phrases: DataFrame
    words: DataFrame


def count_frequent_phrases(
    docs: DataFrame,
    rule: PhraseConfig = PhraseConfig(),
    bucket_suffixes: int = SUFFIXES_PER_BUCKET,
) -> PhraseCounts:
    """Return exact counts per `lang` of the words and phrases in `text` that meet `min_count`.

    ASCII letters are lowercased. Words are separated by spaces and tabs, and phrases never span a
    line break or any of `.,;:!?`. Overlapping occurrences and duplicate rows are all counted. Null
    text is treated as empty, a null language becomes `und`, and empty input produces no counts.
    Texts are never truncated, and invalid UTF-8 is decoded as the replacement character. Other
    columns are ignored, and `bucket_suffixes` does not affect the result.
    """
    texts = docs.selectExpr(
        f"coalesce(make_valid_utf8(string(lang)), '{UNKNOWN_LANGUAGE}') AS lang",
        "make_valid_utf8(string(text)) AS text",
    )
    prefix_counts = frames.stored(
        texts.mapInArrow(
            partial(suffix_sort.take_census, depth=rule.max_words), suffix_sort.CENSUS
        )
        .groupBy("lang", "prefix")
        .agg(F.sum("suffixes").alias("n"))
    )
    word_totals = prefix_counts.filter("prefix IS NULL").drop("prefix")
    (total_words,) = word_totals.selectExpr("coalesce(sum(n), 0)").first()
    min_tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = max(
        math.ceil(total_words / bucket_suffixes / BUCKETS_PER_TASK), min_tasks
    )
    num_buckets = num_tasks * max(
        math.ceil(total_words / bucket_suffixes / num_tasks), 1
    )
    hot_prefixes = prefix_counts.filter(
        f"prefix IS NOT NULL AND n > {HOT_KEY_FRACTION * total_words / num_buckets}"
    )
    top_prefixes = hot_prefixes.orderBy(F.desc("n")).select("prefix").take(MAX_HOT_KEYS)
    hot_keys = np.array([prefix for (prefix,) in top_prefixes], np.int64).view(
        np.uint64
    )

    route_suffixes = partial(
        suffix_sort.route, depth=rule.max_words, buckets=num_buckets, crowded=hot_keys
    )
    count_phrases = partial(
        suffix_sort.count_phrases, depth=rule.max_words, least=rule.min_count
    )
    phrases = (
        texts.mapInArrow(route_suffixes, suffix_sort.PACKETS)
        .repartitionById(num_tasks, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(count_phrases, suffix_sort.COUNTS)
    )
    return PhraseCounts(frames.stored(phrases), word_totals)


def score_collocations(
    counts: PhraseCounts, rule: PhraseConfig = PhraseConfig()
) -> DataFrame:
    """Score the candidate phrases that are not subsumed by a longer candidate.

    Returns `lang`, `phrase`, `a`, `l`, `r`, `n` and `score`. A phrase that occurs `a` times, split
    into parts that occur `l` and `r` times, scores floor(1,000,000 * a^2 / (l * r)) in exact
    arithmetic. The lowest-scoring split is used, with ties going to the earliest.
    """
    candidates = counts.phrases.filter("length > 1").withColumnRenamed("count", "a")
    subphrases_sql = "substring_index(phrase, ' ', length - 1), substring_index(phrase, ' ', 1 - length)"
    # One-word extensions suffice: any enclosing phrase contains one that is at least as frequent.
    extensions = (
        candidates.filter("length > 2")
        .selectExpr("lang", f"explode(array({subphrases_sql})) AS inside", "a")
        .groupBy("lang", F.col("inside").alias("phrase"))
        .agg(F.max("a").alias("longer"))
    )
    splits = (
        candidates.join(extensions, ["lang", "phrase"], "left")
        .filter(f"longer IS NULL OR 100BD * longer < {rule.nested_percent}BD * a")
        .selectExpr(
            "lang", "phrase", "a", "length", "explode(sequence(1, length - 1)) AS cut"
        )
    )
    for column, word_count_sql in (("l", "cut"), ("r", "cut - length")):
        part_counts = counts.phrases.filter(f"length < {rule.max_words}")
        splits = salted_join(
            splits.withColumn(
                "part", F.expr(f"substring_index(phrase, ' ', {word_count_sql})")
            ),
            part_counts.selectExpr("lang", "phrase AS part", f"count AS {column}"),
            ["lang", "part"],
            spread_by=["phrase"],
        )
    a, left, right = (f"CAST({column} AS decimal(19))" for column in "alr")
    min_score_sql = f"min(struct({FULL_SCORE} * {a} * {a} div ({left} * {right}) AS score, cut, l, r))"
    scored = splits.groupBy("lang", "phrase", "a").agg(
        F.expr(f"{min_score_sql} AS weakest")
    )
    return salted_join(scored, counts.words, ["lang"], ["phrase"]).select(
        "lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"
    )


def get_top_collocations(
    docs: DataFrame, top_n: int, rule: PhraseConfig = PhraseConfig()
) -> DataFrame:
    """Return the `top_n` highest-scoring collocations per language, with a 1-based `rank`.

    Ties are broken by descending frequency, then by phrase in byte order. See
    `count_frequent_phrases` for input handling and `score_collocations` for scoring.
    """
    scored = score_collocations(count_frequent_phrases(docs, rule), rule)
    ranked = top_n_per_key(scored, ["lang"], ["-score", "-a", "phrase"], top_n, "rank")
    return ranked.selectExpr("lang", "bigint(rank) AS rank", *scored.columns[1:])
