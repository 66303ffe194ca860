"""Gap filling for series of numbered buckets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def fill_gaps(
    df: DataFrame,
    keys: Sequence[str],
    bucket_col: str,
    bucket_range: tuple[int, int] | None = None,
) -> DataFrame:
    """Add a row with null values for every missing bucket of each key.

    Fills `bucket_range` if given, otherwise the range from each key's first bucket to its last.
    `df` must have one row per key and bucket, so the bucket count bounds each window partition.
    Each row generates the missing buckets after it, avoiding a calendar table or a second scan.
    """
    window = f"(PARTITION BY {', '.join(keys)} ORDER BY {bucket_col})"
    first_bucket, last_bucket = bucket_range or (bucket_col, bucket_col)
    exploded_df = df.selectExpr(
        "*",
        f"if(lag({bucket_col}) OVER {window} IS NULL, {first_bucket}, {bucket_col}) AS _from",
        f"coalesce(lead({bucket_col}) OVER {window} - 1, {last_bucket}) AS _to",
    ).selectExpr("*", "explode(sequence(_from, _to)) AS _bucket")
    value_cols = [column for column in df.columns if column not in (*keys, bucket_col)]
    return exploded_df.selectExpr(
        *keys,
        f"_bucket AS {bucket_col}",
        *(
            f"if(_bucket = {bucket_col}, {column}, NULL) AS {column}"
            for column in value_cols
        ),
    )
