"""Strict JSON parsing into declared, typed columns.

`from_json` accepts trailing garbage, coerces numbers to strings and lets one malformed field
invalidate others. This module parses each string once into a variant and converts each declared
field independently: a field that is missing, null or of the wrong type becomes null.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)
from pyspark.sql.pandas.types import to_arrow_type

from kerbstone.functions import json_fallback

# Pickle the fallback parser by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(json_fallback)

TEXT = StringType()
NUMBER = DoubleType()
COUNT = LongType()
FLAG = BooleanType()
# OBJECT extracts an object as a JSON string; OBJECT_KEYS extracts only its keys.
OBJECT = VariantType()
OBJECT_KEYS = MapType(TEXT, StructType())

DECIMAL_PATTERN = rf"^{json_fallback.DECIMAL_TEXT}\z"
PLAIN_DECIMAL_PATTERN = r"^([+-]?\d+)(\.\d+)?\z"


class JsonField(NamedTuple):
    """A field to extract: its output column name, JSON path and expected type."""

    name: str
    path: str
    data_type: DataType


def struct_type(**fields: DataType) -> StructType:
    """Build the schema of a JSON object with the given fields."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def parse_json_fields(
    df: DataFrame, column: str, fields: Sequence[JsonField] = ()
) -> DataFrame:
    """Add `is_json`, `is_object` and one column per field to a batch or streaming DataFrame.

    `is_json` is true if `column` contains exactly one JSON value, of any size and depth. If an
    object has duplicate keys, the last value is used.
    """
    field_specs = [(path.split(".")[1:], data_type) for _, path, data_type in fields]
    result_type = struct_type(
        is_object=FLAG,
        **{name: _column_type(data_type) for name, _, data_type in fields},
    )
    arrow_result_type = to_arrow_type(result_type)

    def parse_fallback(texts: pa.Array) -> pa.Array:
        return json_fallback.extract_fields(texts, field_specs, arrow_result_type)

    def variant_get_sql(path: str, data_type: DataType) -> str:
        return f"try_variant_get(_whole, '$[0]{path.removeprefix('$')}', '{_lenient_type(data_type)}')"

    native_exprs = {
        "is_object": f"{variant_get_sql('$', struct_type())} IS NOT NULL",
        **{
            name: _strict_cast_sql(variant_get_sql(path, data_type), data_type)
            for name, path, data_type in fields
        },
    }
    # Only strings that Spark fails to parse are sent to the Python UDF.
    fallback_input = F.expr(f"if(_whole IS NULL, make_valid_utf8({column}), NULL)")
    return (
        _with_variant(df, column)
        .withColumn("_second", F.arrow_udf(parse_fallback, result_type)(fallback_input))
        .selectExpr(
            "* EXCEPT (_second, _whole)",
            "_whole IS NOT NULL OR _second IS NOT NULL AS is_json",
            *(
                f"if(_second IS NULL, {sql}, _second.{name}) AS {name}"
                for name, sql in native_exprs.items()
            ),
        )
    )


def _with_variant(df: DataFrame, column: str) -> DataFrame:
    """Add `_whole`, a variant array whose first element is the parsed value, or null on failure.

    The parser stops after one value. To detect trailing content, the input is wrapped in an array
    and followed by a sentinel it cannot contain: its own hash. Generators prevent the optimizer
    from inlining the parse into every filter that reads a field.
    """
    sentinel = f"xxhash64({column})"
    validated_sql = (
        f"if(try_variant_get(_sealed, '$[1]', 'bigint') = {sentinel}, _sealed, NULL)"
    )
    return df.selectExpr(
        "*",
        f"explode(array(try_parse_json('[' || {column} || ',' || {sentinel} || ']'))) AS _sealed",
    ).selectExpr("* EXCEPT (_sealed)", f"explode(array({validated_sql})) AS _whole")


def _column_type(data_type: DataType) -> DataType:
    return {OBJECT: TEXT, OBJECT_KEYS: ArrayType(TEXT)}.get(data_type, data_type)


def _lenient_type(data_type: DataType) -> str:
    """Return an intermediate type for variant extraction that doesn't mask type mismatches."""
    match data_type:
        case VariantType() | BooleanType():
            return "variant"
        case StringType():
            # Every variant casts to string, but only a JSON string casts to binary.
            return "binary"
        case DoubleType() | LongType():
            return "string"
        case ArrayType(elementType=element_type):
            return f"array<{_lenient_type(element_type)}>"
        case MapType(valueType=value_type):
            return f"map<string, {_lenient_type(value_type)}>"
        case StructType(fields=fields):
            return f"struct< {', '.join(f'{f.name}: {_lenient_type(f.dataType)}' for f in fields)} >"
    raise TypeError(f"JSON members cannot be read as {data_type.simpleString()}")


def _strict_cast_sql(value: str, data_type: DataType) -> str:
    """Build SQL that casts a leniently extracted value to `data_type`, or null on a mismatch."""
    match data_type:
        case StringType():
            return f"string({value})"
        case DoubleType():
            return (
                f"try_cast(regexp_extract({value}, r'{DECIMAL_PATTERN}', 0) AS double)"
            )
        case LongType():
            integer_part = f"try_cast(regexp_extract({value}, r'{PLAIN_DECIMAL_PATTERN}', 1) AS bigint)"
            return f"coalesce({integer_part}, try_cast({_strict_cast_sql(value, NUMBER)} AS bigint))"
        case BooleanType():
            return f"if(schema_of_variant({value}) = 'BOOLEAN', boolean({value}), NULL)"
        case ArrayType(elementType=element_type):
            return f"transform({value}, v -> {_strict_cast_sql('v', element_type)})"
        case VariantType():
            return f"if(try_variant_get({value}, '$', 'struct< >') IS NULL, NULL, to_json({value}))"
        case MapType() if data_type == OBJECT_KEYS:
            return f"map_keys({value})"
        case MapType(valueType=value_type):
            return f"transform_values({value}, (k, v) -> {_strict_cast_sql('v', value_type)})"
        case StructType(fields=fields):
            field_exprs = (
                f"{_strict_cast_sql(f'{value}.{f.name}', f.dataType)} AS {f.name}"
                for f in fields
            )
            return f"if({value} IS NULL, NULL, struct({', '.join(field_exprs)}))"
    return value
