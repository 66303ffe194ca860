"""Queries for exact totals and arithmetic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone import accounting
from kerbstone.functions.numbers import apply_arithmetic_ops, apply_bitwise_ops
from kerbstone.sources.inputs import read_table
from kerbstone.vehicles.readings import pivot_readings


def integer_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact sum of the line numbers and the sum of squares of the even ones."""
    return accounting.integer_sums(
        read_table(spark, data_dir, "lineitem"), "l_linenumber"
    )


def exact_money_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact gross and discounted totals per return flag and line status."""
    lineitem_df = read_table(spark, data_dir, "lineitem")
    keys = ["l_returnflag", "l_linestatus"]
    return accounting.sum_gross_and_net(
        lineitem_df, keys, "l_extendedprice", "l_discount"
    )


def arithmetic_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum, difference, product and quotient of speed and acceleration per reading."""
    readings_df = pivot_readings(read_table(spark, data_dir, "sensor_points"))
    results = apply_arithmetic_ops("speed", "acceleration")
    return readings_df.select("vehicle_id", "ts", F.inline(results))


def bit_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the shift and bitwise operators to each member's age."""
    members_df = read_table(spark, data_dir, "team_members")
    return members_df.withColumn("bits", apply_bitwise_ops("age")).select(
        "member_id", "bits.*"
    )
