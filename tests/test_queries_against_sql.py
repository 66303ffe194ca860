"""Check that each built-in query with reference SQL returns the same rows as that SQL."""

from __future__ import annotations

from functools import partial
from importlib import import_module, util

import pyarrow as pa
import pytest

from kerbstone.cli import discover_queries
from tests.support import MANY_PARTITIONS, assert_rows_equal, run_sql

QUERIES = discover_queries()


def _get_reference_sql(name: str) -> str | None:
    module_name = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if util.find_spec(module_name)
        else None
    )


QUERIES_WITH_SQL = sorted(filter(_get_reference_sql, QUERIES))


def _run_spark_and_duckdb(data_dir: str, spark, name: str) -> tuple[pa.Table, pa.Table]:
    return QUERIES[name](spark, data_dir).toArrow(), run_sql(
        _get_reference_sql(name), data_dir
    )


@pytest.fixture(scope="module")
def sample_results(request, run_ahead, sample_dir):
    return run_ahead(request, partial(_run_spark_and_duckdb, sample_dir))


@pytest.fixture(scope="module")
def awkward_results(request, run_ahead, awkward_dir):
    return run_ahead(
        request, partial(_run_spark_and_duckdb, awkward_dir), MANY_PARTITIONS
    )


def _assert_results_match(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert expected.num_rows > 0
    assert_rows_equal(actual, expected)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_sample_tables(sample_results, name):
    _assert_results_match(*sample_results[name].result())


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_edge_case_tables(awkward_results, name):
    _assert_results_match(*awkward_results[name].result())
