"""Numeric predicates and operators. A `column` argument is a column name or any SQL expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# SQL template for each arithmetic operator; division by zero returns null.
ARITHMETIC_TEMPLATES = {
    "+": "{} + {}",
    "-": "{} - {}",
    "*": "{} * {}",
    "/": "try_divide({}, {})",
}


def is_finite(column: str) -> Column:
    """Check that a value is not null, NaN or infinite."""
    return F.expr(f"abs({column}) < double('inf')")


def apply_arithmetic_ops(left: str, right: str) -> Column:
    """Apply each arithmetic operator and return an array of (`symbol`, `result`) structs."""
    results = (
        f"struct('{symbol}' AS symbol, {template.format(f'({left})', f'({right})')} AS result)"
        for symbol, template in ARITHMETIC_TEMPLATES.items()
    )
    return F.expr(f"array({', '.join(results)})")


def apply_bitwise_ops(column: str) -> Column:
    """Return a struct of the one-bit shifts, AND/OR/XOR with 1, and the bitwise complement."""
    return F.expr(f"""struct(shiftleft({column}, 1) AS shift_left,
                   shiftright({column}, 1) AS shift_right,
                   shiftrightunsigned({column}, 1) AS shift_right_unsigned,
                   ({column}) & 1 AS and_one,
                   ({column}) | 1 AS or_one,
                   ({column}) ^ 1 AS xor_one,
                   ~({column}) AS inverted)""")
