"""Transformations of raw device record values, regardless of routing outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from kerbstone.functions.json_text import NUMBER, JsonField, parse_json_fields
from kerbstone.functions.times import HOUR, MINUTE, floor_time
from kerbstone.operators.ordering import number_rows

SAMPLE_GRID_FIELD = JsonField("grid", "$", ArrayType(ArrayType(NUMBER)))


def concat_hourly_values(records: DataFrame) -> DataFrame:
    """Concatenate values per topic and hour, in record order.

    Each minute is sorted and concatenated in parallel first, leaving at most 60 partial results
    to merge per hour.
    """

    def concat_ordered(order_by: str, value_col: str):
        return F.expr(
            f"array_join(sort_array(collect_list(struct({order_by}, {value_col}))).{value_col}, '') AS joined"
        )

    per_minute_df = (
        records.filter("value IS NOT NULL")
        .groupBy("topic", floor_time("ts", MINUTE).alias("minute"))
        .agg(F.expr("count(*) AS records"), concat_ordered("ts, record_id", "value"))
    )
    return per_minute_df.groupBy(
        "topic", floor_time("minute", HOUR).alias("hour_start")
    ).agg(F.expr("sum(records) AS records"), concat_ordered("minute", "joined"))


def explode_sample_cells(records: DataFrame) -> DataFrame:
    """Explode two-dimensional JSON arrays into one row per cell. Non-numeric cells become null."""
    candidates_df = records.filter("contains(value, '[')")
    return (
        parse_json_fields(candidates_df, "value", [SAMPLE_GRID_FIELD])
        .selectExpr("record_id", "posexplode_outer(grid) AS (row_index, cells)")
        .selectExpr("record_id", "row_index", "posexplode(cells) AS (cell_index, cell)")
    )


def reorder_log(records: DataFrame) -> DataFrame:
    """Assign line numbers to the non-empty log lines.

    Text lines come first, sorted by value and topic. Lines starting with a digit follow in record
    order.
    """
    lines = records.filter("value <> ''").selectExpr(
        "record_id",
        "ts",
        "topic",
        "value",
        "left(value, 1) BETWEEN '0' AND '9' AS is_digit",
    )
    order_by = [
        "is_digit",
        "if(is_digit, '', value)",
        "if(is_digit, '', topic)",
        "ts",
        "record_id",
    ]
    return number_rows(lines, order_by, "line_number").selectExpr(
        "record_id", "line_number", "is_digit", "topic || ' ' || value AS line"
    )
