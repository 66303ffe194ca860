"""Queries that run the corpus operators with production settings, given `(spark, data_dir)`."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.llm import frames
from kerbstone.llm.best_fit import pack_best_fit
from kerbstone.llm.bottom_k import SimilarityConfig
from kerbstone.llm.collocations import PhraseConfig, get_top_collocations
from kerbstone.llm.exact_search import exact_top_k, quantize
from kerbstone.llm.fill_in_middle import InfillingConfig, fill_in_middle, restore_text
from kerbstone.llm.language_id import identify_languages, train_language_models
from kerbstone.llm.licenses import scan_licenses
from kerbstone.llm.mixing import MixConfig, build_mix_plan
from kerbstone.llm.near_dedup import cluster_near_duplicates
from kerbstone.llm.packing import pack
from kerbstone.llm.quality import score_quality, train_quality_model
from kerbstone.llm.substring_dedup import remove_repeated_passages
from kerbstone.llm.tokens import Vocabulary
from kerbstone.llm.url_examples import build_seed_examples
from kerbstone.llm.url_filter import Rule, classify_urls, train_url_model
from kerbstone.llm.vantage_trees import nearest_neighbours
from kerbstone.sources import files
from kerbstone.sources.inputs import ensure_parallelism, table_path

MIX = MixConfig(weights=(5, 2, 1), budget=1.5, max_repeats=2)

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

NEIGHBOUR_RELAXATION = 6.0
NEIGHBOUR_RECALL = 0.95

PHRASES = PhraseConfig(max_words=3, min_count=10, nested_percent=50)
INFILLING = InfillingConfig(seed=7, percent=100, spm_percent=50, unit="line")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a table, repartitioning `documents` for parallelism if needed."""
    df = spark.read.parquet(files.literal(table_path(data_dir, name)))
    return ensure_parallelism(df, data_dir, name) if name == "documents" else df


def load_word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the word-level BPE vocabulary from `tokenizer_dir`, defaulting to `$TOKENIZER_DIR`."""
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return Vocabulary.from_file(path, end_id=1, by_word=True)


def load_byte_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the byte-level BPE vocabulary from `tokenizer_dir`, defaulting to `$TOKENIZER_DIR`."""
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return Vocabulary.from_file(path, end_id=0)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also occur in an earlier document.

    Returns each document's total and removed word counts, and a digest of the remaining words.
    """
    deduplicated = remove_repeated_passages(_read_texts(spark, data_dir), min_words=50)
    digest = F.sha2(F.array_join(frames.words("text"), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def exact_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 inner products for every 50th vector, quantizing to steps of 1/256."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    vectors = vectors.select("vec_id", quantize("embedding").alias("embedding"))
    return exact_top_k(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20 approximate nearest neighbours for every 20th vector."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    query_vectors = vectors.filter("vec_id % 20 = 0")
    return nearest_neighbours(
        vectors, query_vectors, 20, NEIGHBOUR_RELAXATION, least_recall=NEIGHBOUR_RECALL
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the production mix takes from each document."""
    return build_mix_plan(read_corpus_table(spark, data_dir, "documents"), MIX)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule if any.

    The model trains on the `url_labels` table in `data_dir`, falling back to the seed examples.
    """
    if files.exists(spark, table_path(data_dir, "url_labels")):
        examples = read_corpus_table(spark, data_dir, "url_labels")
    else:
        examples = build_seed_examples(spark)
    pages = read_corpus_table(spark, data_dir, "pages")
    classified = classify_urls(pages, train_url_model(examples), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, train_language_models(docs.filter(~_is_held_out()))
    )
    return predictions.select(
        "doc_id", _is_held_out(), "lang_pred", "score", "bits_per_char", "rejected"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose word bigrams have a Jaccard similarity of at least 0.8."""
    config = SimilarityConfig(shingle_words=2, threshold=0.8)
    return cluster_near_duplicates(_read_texts(spark, data_dir), config).drop("version")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk's position and checksum."""
    chunks = pack(_read_texts(spark, data_dir), load_word_vocabulary())
    return chunks.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences that each document names or quotes."""
    return scan_licenses(_read_texts(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the documents from training."""
    docs = _read_texts(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    scored = score_quality(
        docs, train_quality_model(docs, labels.filter(~_is_held_out()))
    )
    return scored.select("doc_id", _is_held_out(), "score", "predicted")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2000 collocations of two or three words for each language."""
    return get_top_collocations(
        read_corpus_table(spark, data_dir, "documents"), 2000, PHRASES
    )


def infilled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's infilling layout, with digests of the output and restored text."""
    return fill_in_middle(_read_texts(spark, data_dir), INFILLING).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(restore_text("text", "form", INFILLING), 256).alias("restored_sha256"),
    )


def best_fit_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position after best-fit packing into 2048-token sequences.

    Only documents longer than one sequence are split.
    """
    return pack_best_fit(
        _read_texts(spark, data_dir), load_byte_vocabulary()
    ).pieces.drop("ids")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return F.expr("crc32(binary(string(doc_id))) % 3 <=> 1").alias("held_out")
