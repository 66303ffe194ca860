"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, processes the full output of the previous stage, and
returns a DataFrame. The last stage returns the packed segments; all others return the document
columns and pass extra columns through unchanged, regardless of their names. Every stage handles
texts of any length without truncation and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.llm import frames
from kerbstone.llm.language_id import identify_languages, train_language_models
from kerbstone.llm.mixing import mix
from kerbstone.llm.near_dedup import drop_near_duplicates
from kerbstone.llm.packing import pack
from kerbstone.llm.queries import MIX, read_corpus_table, load_word_vocabulary
from kerbstone.llm.substring_dedup import remove_repeated_passages
from kerbstone.session import changed_settings
from kerbstone.sources import files
from kerbstone.sources.folders import list_completed_runs, write_run

# Each Arrow batch sent to Python has several off-heap copies, and the stages share executors.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the languages in `lang`.

    The same filter applies to rows with a null `lang` or ID. Duplicate rows get the same result.
    """
    with changed_settings(spark, SMALL_BATCHES):
        models = train_language_models(docs)
    predictions = identify_languages(_nest_extra_columns(docs), models)
    return _unnest_extra_columns(predictions.filter("NOT rejected"), F.col("others"))


def keep_one_per_near_duplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest ID, per near-duplicate cluster (80% five-word shingle overlap).

    Null and blank texts never match other texts. Rows with a null ID are kept.
    """
    with changed_settings(spark, SMALL_BATCHES):
        return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word spans that also occur in a lower-ID document, and drop documents left empty.

    Null or blank texts and rows with a null ID pass through unchanged.
    """
    with changed_settings(spark, SMALL_BATCHES):
        deduplicated = remove_repeated_passages(_nest_extra_columns(docs))
    cleaned = deduplicated.filter("n_removed = 0 OR n_removed < n_words")
    extra_columns = F.col("others")
    if "n_chars" in docs.columns:
        length = F.expr("if(n_removed = 0, others.n_chars, length(text))")
        extra_columns = extra_columns.withField(
            "n_chars", length.cast(docs.schema["n_chars"].dataType)
        )
    return _unnest_extra_columns(cleaned, extra_columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the target source weights.

    Upsampled copies keep their ID and are spread among the other rows. Null is treated as a
    separate source, duplicate rows count individually, and null or blank texts are dropped.
    """
    return mix(docs, MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and split the token stream into sequences of 2048 tokens.

    A null or blank text yields only its end token. Rows with null or duplicate IDs are packed too.
    """
    with changed_settings(spark, SMALL_BATCHES):
        return pack(docs, load_word_vocabulary())


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_per_near_duplicate),
    ("substring_dedup", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Empty input yields an empty result.

    Each stage's result is written as Parquet to the shared folder and read back for the next stage.
    If `output` is set, results are persisted there and an interrupted run resumes after its last
    completed stage. Use a separate `output` folder for each input dataset.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if output is None:
            docs = frames.stored(stage(spark, docs, sf_dir))
            continue
        completed_runs = list_completed_runs(spark, stage_dir := f"{output}/{name}")
        run_path = (
            completed_runs[-1]
            if completed_runs
            else write_run(stage(spark, docs, sf_dir), stage_dir)
        )
        docs = spark.read.parquet(files.literal(run_path))
    return docs


def _nest_extra_columns(docs: DataFrame) -> DataFrame:
    """Select ID and text, nesting the rest in `others` to avoid clashes with operator columns."""
    extra_columns = F.struct("*").withField("text", F.lit(False))
    return docs.select("doc_id", "text", extra_columns.alias("others"))


def _unnest_extra_columns(df: DataFrame, extra_columns: Column) -> DataFrame:
    return df.select(
        extra_columns.withField("text", F.col("text")).alias("row")
    ).select("row.*")
