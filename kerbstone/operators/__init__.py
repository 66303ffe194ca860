"""General-purpose DataFrame operators that stay parallel under key skew.

Column names must be plain SQL identifiers. Names with a leading underscore are reserved for
internal columns.
"""
