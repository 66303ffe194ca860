"""Word statistics over a `text` column.

A word is a maximal sequence of ASCII letters, digits and underscores, converted to lowercase.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.strings import extract_words
from kerbstone.operators.ordering import number_rows, top_n_rows
from kerbstone.sources.inputs import estimate_task_count

# Target bytes of n-grams per task. The task's hash tables need about 20 times as much memory.
TASK_PHRASE_BYTES = 16 << 20


def words(texts: DataFrame, *extra_cols: str) -> DataFrame:
    """Tokenize texts into one row per `word` occurrence, passing through `extra_cols`."""
    tokens = texts.select(*extra_cols, F.explode(extract_words("text")).alias("run"))
    return tokens.selectExpr(*extra_cols, "lower(run) AS word")


def count_words(texts: DataFrame) -> DataFrame:
    """Count the `occurrences` of each word."""
    return words(texts).groupBy("word").agg(F.expr("count(*) AS occurrences"))


def get_top_words(texts: DataFrame, count: int) -> DataFrame:
    """Return the `count` most frequent words, ranked in `place`, breaking ties by code point."""
    top_words = top_n_rows(count_words(texts), ["-occurrences", "word"], count, "place")
    return top_words.withColumn("place", F.expr("int(place)"))


def get_most_common_words(
    texts: DataFrame, key: str, stop_words: Sequence[str]
) -> DataFrame:
    """Return each text's most frequent word not in `stop_words`, breaking ties by code point.

    Each text is a single row, so no shuffle is needed: in the sorted array, a word exceeds the
    current maximum count n if and only if it equals the word n positions earlier.
    """
    tokens = F.transform(extract_words("text"), lambda token: F.lower(token))
    sorted_words = F.sort_array(
        F.filter(tokens, lambda word: ~word.isin(list(stop_words)))
    )
    mode_expr = """aggregate(sequence(0, size(words) - 1), struct('' AS word, 0 AS uses), (best, i) ->
                if(words[i] = words[i - best.uses],
                   struct(words[i] AS word, best.uses + 1 AS uses), best))"""
    return (
        texts.select(key, F.explode(F.array(sorted_words)).alias("words"))
        .filter("size(words) > 0")
        .selectExpr(key, f"{mode_expr} AS best")
        .selectExpr(key, "best.word", "bigint(best.uses) AS occurrences")
    )


def group_anagrams(texts: DataFrame) -> DataFrame:
    """Group distinct words by their sorted characters."""
    signature = F.expr("array_join(sort_array(split(word, '')), '') AS signature")
    return (
        count_words(texts)
        .groupBy(signature)
        .agg(
            F.expr("sort_array(collect_list(word)) AS words"),
            F.expr("count(*) AS word_count"),
            F.expr("sum(occurrences) AS occurrences"),
        )
    )


def count_ngrams(texts: DataFrame, max_n: int) -> DataFrame:
    """Count all n-grams of 1 to `max_n` words, without crossing text boundaries.

    Most longer n-grams are distinct, so their counts need far more memory than the input. The
    input is therefore measured first and pre-aggregated in fixed-size partitions. The same number
    of tasks merges the partial counts, regardless of input split size or shuffle partition count.
    """
    if max_n < 1:
        raise ValueError("a sequence has at least one word")
    (total_bytes,) = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()
    # Each word appears in up to n n-grams of length n.
    min_partitions = math.ceil(total_bytes * sum(range(max_n + 1)) / TASK_PHRASE_BYTES)
    num_partitions = max(
        estimate_task_count(texts.sparkSession, total_bytes), min_partitions
    )
    # Include the input partition id in the hash so duplicate texts don't skew one partition.
    partition_expr = (
        f"int(pmod(xxhash64(text, spark_partition_id()), {num_partitions})) AS portion"
    )
    # Explode the lengths before the n-grams so that no n-gram row carries a copy of the full text.
    ngrams_expr = """transform(sequence(1, size(runs) - word_count + 1),
                           first -> array_join(slice(runs, first, word_count), ' '))"""
    return (
        texts.selectExpr("text", partition_expr)
        .repartitionById(num_partitions, "portion")
        .select("portion", extract_words("text").alias("runs"))
        .selectExpr("*", f"explode(sequence(1, {max_n})) AS word_count")
        .filter("size(runs) >= word_count")
        .selectExpr("portion", "word_count", f"explode({ngrams_expr}) AS phrase")
        .groupBy("portion", F.expr("lower(phrase) AS phrase"), "word_count")
        .agg(F.expr("count(*) AS occurrences"))
        .repartition(num_partitions, "phrase")
        .groupBy("phrase", "word_count")
        .agg(F.expr("coalesce(sum(occurrences), 0) AS occurrences"))
    )


def build_vocabulary(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return distinct words with a flag per source, ranked in `place` by length, then by word."""
    word_dfs = [
        words(texts).withColumn("source", F.lit(name))
        for name, texts in sources.items()
    ]
    source_flags = [F.expr(f"any(source = '{name}') AS in_{name}") for name in sources]
    vocabulary = (
        reduce(DataFrame.union, word_dfs)
        .groupBy("word")
        .agg(F.expr("length(word) AS word_length"), *source_flags)
    )
    return number_rows(vocabulary, ["word_length", "word"], "place")
