"""Executor-side fallback parser for the few strings that Spark's JSON parser rejects.

Spark also rejects valid JSON that exceeds its size limits or, depending on the session config, has
duplicate keys. This module parses those with the standard `json` module and converts their fields.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Sequence
from decimal import Decimal

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

# Matches a JSON number or a numeric string such as "42.5".
DECIMAL_TEXT = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"

# A field's key path and expected type.
FieldSpec = tuple[Sequence[str], DataType]


class _RawNumber(str):
    """The source text of a JSON number, which may not fit any numeric type."""


def extract_fields(
    texts: pa.Array, field_specs: Sequence[FieldSpec], result_type: pa.StructType
) -> pa.Array:
    """Parse each string into a struct of an is-object flag and the fields, or null if invalid."""
    records = []
    for text in texts.drop_null().to_pylist():
        try:
            value = parse(text)
        except ValueError:
            records.append(None)
        else:
            field_values = (
                _convert_value(_get_at_path(value, path), kind)
                for path, kind in field_specs
            )
            records.append((isinstance(value, dict), *field_values))
    indices = pc.cumulative_sum(texts.is_valid().cast(pa.int64()), start=-1)
    return pa.array(records, result_type).take(
        pc.if_else(texts.is_valid(), indices, None)
    )


def parse(text: str) -> object:
    """Parse exactly one strict JSON value of any depth; raise `ValueError` for anything else."""
    decoder = json.JSONDecoder(
        parse_int=_RawNumber, parse_float=_RawNumber, parse_constant=int
    )
    try:
        return decoder.decode(text)
    except RecursionError:
        # The pure-Python scanner is slower, but doesn't recurse on the C stack.
        decoder.scan_once = json.scanner.py_make_scanner(decoder)
    original_limit = sys.getrecursionlimit()
    sys.setrecursionlimit(min(original_limit + 2 * len(text), 2**31 - 1))
    try:
        return decoder.decode(text)
    finally:
        sys.setrecursionlimit(original_limit)


def dump(value: object) -> str:
    """Serialize a value from `parse` to JSON without recursion, preserving number literals."""
    parts, stack = [], [("", value, "")]
    while stack:
        prefix, item, suffix = stack.pop()
        if item and isinstance(item, dict | list):
            opening, closing = "{}" if isinstance(item, dict) else "[]"
            key_prefixes = [
                f"{json.dumps(key)}:" if opening == "{" else "" for key in item
            ]
            values = list(item.values()) if opening == "{" else item
            parts.append(prefix + opening)
            stack.append((closing, _RawNumber(), suffix))
            for index in reversed(range(len(item))):
                stack.append(
                    (key_prefixes[index], values[index], "," * (index < len(item) - 1))
                )
        else:
            parts.append(
                prefix
                + (item if type(item) is _RawNumber else json.dumps(item))
                + suffix
            )
    return "".join(parts)


def _get_at_path(value: object, path: Sequence[str]) -> object:
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def _convert_value(value: object, kind: DataType) -> object:
    match kind, value:
        case VariantType(), dict():
            return dump(value)
        case StringType(), str() if type(value) is str:
            return _sanitize_utf8(value)
        case DoubleType(), str() if re.fullmatch(DECIMAL_TEXT, value):
            return float(value)
        case LongType(), str() if re.fullmatch(DECIMAL_TEXT, value):
            number = float(value) if "e" in value.lower() else Decimal(value)
            return int(number) if -(2**63) <= number < 2**63 else None
        case BooleanType(), bool():
            return value
        case ArrayType(elementType=element_type), list():
            return [_convert_value(element, element_type) for element in value]
        case MapType(valueType=StructType(fields=[])), dict():
            return sorted(map(_sanitize_utf8, value))
        case MapType(valueType=value_type), dict():
            return [
                *{
                    _sanitize_utf8(key): _convert_value(value[key], value_type)
                    for key in value
                }.items()
            ]
        case StructType(fields=fields), dict():
            return tuple(
                _convert_value(value.get(field.name), field.dataType)
                for field in fields
            )
    return None


def _sanitize_utf8(text: str) -> str:
    return text.encode(errors="replace").decode()
