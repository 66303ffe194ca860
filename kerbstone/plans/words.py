"""Word-level queries over documents and conversations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbstone import words
from kerbstone.sources.inputs import read_table


def _read_texts(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return read_table(spark, data_dir, table_name, spread=True)


def top_words(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return the `top_n` most frequent words across all documents."""
    return words.get_top_words(_read_texts(spark, data_dir), top_n)


def most_common_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's most frequent word, excluding the ten most frequent overall."""
    stop_words = [row.word for row in top_words(spark, data_dir).collect()]
    return words.get_most_common_words(
        _read_texts(spark, data_dir), "doc_id", stop_words
    )


def anagram_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the words in the documents into sets of anagrams."""
    return words.group_anagrams(_read_texts(spark, data_dir))


def word_sequences(spark: SparkSession, data_dir: str, max_n: int = 3) -> DataFrame:
    """Count the n-grams of up to `max_n` words in the conversations."""
    return words.count_ngrams(read_table(spark, data_dir, "conversations"), max_n)


def vocabulary_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the combined vocabulary of documents and conversations, shortest words first."""
    sources = {
        name: _read_texts(spark, data_dir, name)
        for name in ("documents", "conversations")
    }
    return words.build_vocabulary(sources)
