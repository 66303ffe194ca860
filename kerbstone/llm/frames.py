"""Shared DataFrame helpers for the corpus operators."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbstone.sources import files
from kerbstone.sources.scratch import create_scratch_folder, temporary_folder

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]"

LONG_STEP_SECONDS = 3

# Maximum number of 64-bit masks in a Bloom filter, which bounds its broadcast size.
FILTER_MASKS = 1 << 20

Materializer = Callable[[DataFrame], DataFrame]


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), 0)


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, escaping any special characters."""
    return F.col("`" + name.replace("`", "``") + "`")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, making Spark evaluate `value` once rather than per array element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def select_versioned_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `text` and a `version` hash that distinguishes texts with the same ID."""
    return nest_rows_by_key(docs).selectExpr(
        "doc_id", "version", "string(row.text) AS text"
    )


def nest_rows_by_key(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `version`, nesting all columns in `row` to avoid name collisions."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS version", "struct(*) AS row"
    )


def join_doc_results(
    docs: DataFrame, results_df: DataFrame, **columns: Column
) -> DataFrame:
    """Left join `results_df` to `docs` and add `columns` computed from `text` and the results.

    `results_df` must have at most one row per `doc_id` and `version`.
    """
    joined_df = nest_rows_by_key(docs).join(results_df, ["doc_id", "version"], "left")
    updated_row = F.col("row")
    for name, value in columns.items():
        updated_row = updated_row.withField(name, F.col(f"found.{name}"))
    result_struct = F.struct(*(value.alias(name) for name, value in columns.items()))
    return (
        joined_df.withColumn("text", F.col("row.text").cast("string"))
        .select("row", result_struct.alias("found"))
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def deduplicate_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key. Duplicates within a partition are dropped before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*keys))
    return rows.withColumn("place", row_number).filter("place = 1").drop("place")


def apply_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose `keys` are in `lookup_df`, plus false positives, without shuffling `rows`.

    Keys are hashed into a Bloom filter, so their types must match on both sides. The false
    positive rate grows by about 1.5% per million lookup keys.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    slot = f"pmod(shiftright({key_hash}, 6), {FILTER_MASKS})"
    bit = f"int({key_hash} & 63)"
    masks_df = lookup_df.groupBy(F.expr(f"{slot} AS _slot")).agg(
        F.expr(f"bit_or(shiftleft(1L, {bit})) AS _mask")
    )
    join_condition = F.expr(f"{slot} = _slot AND getbit(_mask, {bit}) = 1")
    return rows.join(F.broadcast(masks_df), join_condition, "left_semi")


def stored(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet in the shared scratch folder for the session's lifetime."""
    return _written(rows, f"{create_scratch_folder(rows.sparkSession, 'corpus')}/rows")


@contextmanager
def intermediates(rows: DataFrame) -> Iterator[Materializer]:
    """Yield a materializer like `stored` for the session of `rows`, deleting its files on exit."""
    table_ids = count()
    with temporary_folder(rows.sparkSession, "corpus") as folder:
        yield lambda df: _written(df, f"{folder}/{next(table_ids)}")


def _written(rows: DataFrame, path: str) -> DataFrame:
    start_time = time.monotonic()
    rows.write.parquet(path)
    if time.monotonic() - start_time > LONG_STEP_SECONDS:
        # Spark only removes a finished step's shuffle files after its plan is garbage collected.
        rows.sparkSession._jvm.System.gc()
    return rows.sparkSession.read.schema(rows.schema).parquet(files.literal(path))
