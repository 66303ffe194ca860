"""Validate rows against named constraints."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_violations(
    df: DataFrame, failure_conditions: Mapping[str, Column]
) -> DataFrame:
    """Add `violations` (names of the failure conditions met, in the order given) and `valid`."""
    violations = F.array_compact(
        F.array(
            *(F.when(condition, name) for name, condition in failure_conditions.items())
        )
    )
    return df.withColumn("violations", violations).selectExpr(
        "*", "size(violations) = 0 AS valid"
    )
