from __future__ import annotations

import json
from datetime import UTC, date, datetime
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType

from kerbstone.functions import json_fallback
from kerbstone.functions.json_text import (
    COUNT,
    FLAG,
    OBJECT_KEYS,
    NUMBER,
    OBJECT,
    TEXT,
    JsonField,
    parse_json_fields,
    struct_type,
)
from kerbstone.functions.strings import is_blank, split_list_items
from kerbstone.functions.times import (
    HOUR,
    floor_time,
    instant,
    local_midnight,
    parse_instant,
    utc_date,
)
from tests.support import assert_rows_equal, make_df, collect_sorted_rows

TIMESTAMP_CASES = {
    "2026-03-16T09:00:00+09:00": datetime(2026, 3, 16, tzinfo=UTC),
    "2026-03-16T00:00:00": datetime(2026, 3, 16, tzinfo=UTC),
    "2026-03-16T00:00:00.1234567Z": datetime(2026, 3, 16, 0, 0, 0, 123456, tzinfo=UTC),
    "2026-03-16T00:00:00-23:59": datetime(2026, 3, 16, 23, 59, tzinfo=UTC),
    "2024-02-29T00:00:00-00:30": datetime(2024, 2, 29, 0, 30, tzinfo=UTC),
    "2026-02-29T00:00:00Z": None,
    "2026-03-16T24:00:00Z": None,
    "2026-03-16T00:00:60Z": None,
    "0000-01-01T00:00:00Z": None,
    "2026-03-16 00:00:00": None,
    "2026-03-16T00:00:00+0900": None,
    "２０２６-03-16T00:00:00Z": None,
    "2026-03-16": None,
    "": None,
}


def evaluate_column(spark, data_type: str, values, column) -> dict:
    df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return dict(collect_sorted_rows(df.select("x", column.alias("result"))))


def test_parses_timestamp_columns(spark):
    assert (
        evaluate_column(spark, "string", TIMESTAMP_CASES, instant("x"))
        == TIMESTAMP_CASES
    )


@pytest.mark.parametrize(("text", "expected"), TIMESTAMP_CASES.items())
def test_parses_timestamp_parameters(text, expected):
    if expected:
        assert parse_instant(text) == expected
    else:
        with pytest.raises(ValueError):
            parse_instant(text)


def test_pre_epoch_timestamps_round_down(spark):
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC)
    hour_start = datetime(1969, 12, 31, 23, tzinfo=UTC)
    assert evaluate_column(spark, "timestamp", [pre_epoch], floor_time("x", HOUR)) == {
        pre_epoch: hour_start
    }
    assert evaluate_column(spark, "timestamp", [pre_epoch], utc_date("x")) == {
        pre_epoch: date(1969, 12, 31)
    }


def test_local_midnight_in_dst_gap_resolves_to_transition_time(spark):
    day = date(2026, 9, 6)
    actual = evaluate_column(
        spark, "date", [day], local_midnight("x", "'America/Santiago'")
    )
    assert actual == {day: datetime(2026, 9, 6, 4, tzinfo=UTC)}


def test_is_blank_allows_only_code_points_up_to_ascii_space(spark):
    expected = {None: True, "": True, " \t\x00\n": True, "\u00a0": False, " a ": False}
    assert evaluate_column(spark, "string", expected, is_blank("x")) == expected


def test_split_list_items(spark):
    expected = {
        "[a, b]": ["a", "b"],
        "a,\tb,,a": ["a", "b"],
        " [a]": ["[a]"],
        "[a": ["[a"],
        '["a"]': ['"a"'],
        "[]": [],
    }
    assert (
        evaluate_column(spark, "string", expected, split_list_items(F.col("x")))
        == expected
    )


def test_is_json_requires_exactly_one_complete_value(spark):
    # The malformed strings are synthetic test data.
    valid = ["null", " 1 ", '"a"', "[]", '{"a":1,"a":2}', "1e999"]
    malformed = [
        None,
        "",
        "1 2",
        "1,2",
        "1]",
        "{}x",
        "{'a':1}",
        "[1,]",
        "NaN",
        "01",
        '"a',
        '"\t"',
    ]
    input_df = make_df(spark, "text string", [(text,) for text in valid + malformed])
    actual = dict(
        collect_sorted_rows(
            parse_json_fields(input_df, "text").select("text", "is_json")
        )
    )
    assert actual == {**dict.fromkeys(valid, True), **dict.fromkeys(malformed, False)}


def test_accepts_valid_json_exceeding_parser_limits(spark):
    oversized = {
        "string": f'"{"x" * 21_000_000}"',
        "name": f'{{"{"n" * 60_000}": 1}}',
        "number": "0." + "5" * 1001,
        "levels": "[" * 1000 + "]" * 1000,
        "many levels": '{"a":' * 50_000 + "1" + "}" * 50_000,
    }
    rows = [(kind, f'{{"note": {text}, "b": 1}}') for kind, text in oversized.items()]
    # These rows are deliberately truncated.
    rows += [(f"cut {kind}", text[:-1]) for kind, text in rows]
    input_df = make_df(spark, "kind string, body string", rows)
    b_field = JsonField("b", "$.b", COUNT)
    assert_rows_equal(
        parse_json_fields(input_df, "body", [b_field]).select(
            "kind", "is_json", "is_object", "b"
        ),
        [
            (kind, *[kind in oversized] * 2, 1 if kind in oversized else None)
            for kind, _ in rows
        ],
    )
    field_types = {
        "number": NUMBER,
        "text": TEXT,
        "names": OBJECT_KEYS,
        "whole": OBJECT,
    }
    parsed_df = parse_json_fields(
        input_df,
        "body",
        [JsonField(n, "$.note", data_type) for n, data_type in field_types.items()],
    )
    assert_rows_equal(
        parsed_df.filter("is_json").selectExpr(
            "kind", "number", "len(text)", "len(names[0])", "whole"
        ),
        [
            ("string", None, 21_000_000, None, None),
            ("name", None, None, 60_000, oversized["name"].replace(" ", "")),
            ("number", 5 / 9, None, None, None),
            ("levels", None, None, None, None),
            ("many levels", None, None, 1, oversized["many levels"]),
        ],
    )


def test_fallback_parser_matches_strict_parser_and_preserves_values():
    seeds = [
        '{"a":[1,{"b":[]},"x\\u00e9"],"\\u0061":{},"c":-2.5e3}',
        "[[1],[2,null]] ",
        '"a"',
        "0",
    ]
    for text in generate_mutations(seeds, '{}[]",:\\-.01eN \n', 20_000):
        actual = parse_or_none(
            lambda t: [json.loads(json_fallback.dump(json_fallback.parse(t)))], text
        )
        assert actual == parse_or_none(lambda t: [json.loads(t)], text)


def test_json_parsing_does_not_modify_session_config(spark):
    original_conf = spark.conf.getAll
    parse_json_fields(make_df(spark, "text string", [("{}",)]), "text").collect()
    assert spark.conf.getAll == original_conf


def generate_mutations(seeds: list[str], alphabet: str, count: int) -> set[str]:
    """Generate fuzz inputs by replacing, inserting or deleting a few characters in the seeds."""
    rng, mutations = Random(1), set()
    for _ in range(count):
        text = rng.choice(seeds)
        for _ in range(rng.randint(1, 2)):
            position = rng.randint(0, len(text))
            replacement = rng.choice(["", *alphabet])
            text = text[:position] + replacement + text[position + rng.randint(0, 1) :]
        mutations.add(text)
    return mutations


def parse_or_none(parse, text: str):
    try:
        return parse(text)
    except ValueError:
        return None


def test_json_validation_matches_strict_parser_on_fuzzed_input(spark):
    seeds = [
        '{"a":[1,-2.5e3,"x\\n\\u00e9"],"b":null}',
        "10",
        "0.5",
        "true",
        '"a"',
        "[[]]",
        "{}",
    ]
    mutations = generate_mutations(
        seeds, "{}[]\",:\\/'#+-.0123eEux \t\n\r\f\0\x7f\u00a0\ufeff😀", 30_000
    )
    input_df = make_df(spark, "text string", [(text,) for text in mutations])
    actual = dict(
        collect_sorted_rows(
            parse_json_fields(input_df, "text").select("text", "is_json")
        )
    )
    assert actual == {
        text: bool(parse_or_none(lambda t: [json.loads(t)], text)) for text in mutations
    }


def test_column_and_parameter_parsers_match_on_fuzzed_timestamps(spark):
    seeds = [text for text, expected in TIMESTAMP_CASES.items() if expected]
    mutations = generate_mutations(seeds, "0123456789TZz+-:.", 10_000)
    expected = {text: parse_or_none(parse_instant, text) for text in mutations}
    assert evaluate_column(spark, "string", mutations, instant("x")) == expected


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        (TEXT, {'"5"': "5", "5": None, "true": None, '["a"]': None, "null": None}),
        (NUMBER, {"5": 5.0, '"-2.5"': -2.5, "1e2": 100.0, "0.0000001": 1e-7}),
        (NUMBER, {"true": None, '"NaN"': None, '"1d"': None, '{"a": 1}': None}),
        (
            COUNT,
            {
                "2.9": 2,
                '"-2.9"': -2,
                "9007199254740993": 9007199254740993,
                "1e30": None,
            },
        ),
        (FLAG, {"true": True, "false": False, '"true"': None, "1": None}),
        (
            ArrayType(struct_type(n=COUNT)),
            {'[{"n":1},{"n":"x"},3]': [(1,), (None,), None], "{}": None},
        ),
        (OBJECT_KEYS, {'{"y": [], "x": null}': ["x", "y"], "{}": [], "[]": None}),
        (OBJECT, {'{"y": [1.5, "}"]}': '{"y":[1.5,"}"]}', "null": None, "[]": None}),
    ],
)
@pytest.mark.parametrize(
    "other_name", ["other", "a"], ids=["first parser", "second parser"]
)
def test_type_mismatch_yields_null_without_affecting_other_fields(
    spark, data_type, expected, other_name
):
    rows = [(text, f'{{"{other_name}": 0, "a": {text}, "b": 1}}') for text in expected]
    fields = [JsonField("a", "$.a", data_type), JsonField("b", "$.b", COUNT)]
    parsed_df = parse_json_fields(
        make_df(spark, "text string, body string", rows), "body", fields
    )
    assert (
        dict(collect_sorted_rows(parsed_df.filter("b = 1").select("text", "a")))
        == expected
    )


def test_rejects_unsupported_json_field_type(spark):
    with pytest.raises(TypeError):
        parse_json_fields(
            make_df(spark, "body string", []),
            "body",
            [JsonField("a", "$.a", DateType())],
        )
