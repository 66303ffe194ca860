"""Check that every built-in query handles empty tables and has a scalable physical plan."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from kerbstone.cli import discover_queries
from kerbstone.features.training import NoTrainingRows
from kerbstone.sources.inputs import SCHEMAS, read_table
from kerbstone.streaming.replay import stream_table
from tests.support import make_arrow_table

QUERIES = discover_queries()

# Reports that return rows even on empty input, and training jobs that must fail on it.
FIXED_ROW_COUNTS = {
    "raw_store_status": 1,
    "integer_sums": 1,
    "feature_catalog_coverage": 3,
    "team_tables_import": 3,
    "alert_transition_counts": 32,
}
TRAINING_DEPENDENT_QUERIES = {
    "training_dataset",
    "training_export_summary",
    "risk_level_classifier",
    "risk_score_regression",
    "risk_model_serving",
}


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        pq.write_table(make_arrow_table(name, []), data_dir / f"{name}.parquet")
    return str(data_dir)


def assert_scalable(plan: str) -> None:
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan)


@pytest.fixture(scope="module")
def checked_writes(spark):
    """Check the plan of every DataFrame a job writes or checkpoints, not just its result."""

    def with_plan_check(method, get_df):
        def wrapper(instance, *args, **kwargs):
            assert_scalable(get_physical_plan(get_df(instance).select("*")))
            return method(instance, *args, **kwargs)

        return wrapper

    df_class = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch:
        for name in ("parquet", "json", "csv", "saveAsTable"):
            checked_write = with_plan_check(
                getattr(DataFrameWriter, name), lambda writer: writer._df
            )
            patch.setattr(DataFrameWriter, name, checked_write)
        patch.setattr(
            df_class, "checkpoint", with_plan_check(df_class.checkpoint, lambda df: df)
        )
        yield


@pytest.fixture(scope="module")
def empty_results(request, run_ahead, empty_dir, checked_writes):
    def collect_plan_and_rows(spark, name: str) -> tuple[str, list]:
        result_df = QUERIES[name](spark, empty_dir)
        return get_physical_plan(result_df), result_df.collect()

    return run_ahead(request, collect_plan_and_rows)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - TRAINING_DEPENDENT_QUERIES))
def test_query_handles_empty_tables_and_has_scalable_plan(empty_results, name):
    plan, rows = empty_results[name].result()
    assert_scalable(plan)
    assert len(rows) == FIXED_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize("name", sorted(TRAINING_DEPENDENT_QUERIES))
def test_training_raises_on_empty_tables(empty_results, name):
    with pytest.raises(NoTrainingRows):
        empty_results[name].result()


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("sensor_features", "EqualTo(measurement,vehicle-sensors)", "written_at"),
        ("sensor_range_scan", "GreaterThanOrEqual(ts,", "written_at"),
        ("cpu_busy_percent", "EqualTo(mode,idle)", None),
        ("memory_used_percent", "In(metric,", "cpu"),
        ("entity_timeline", "StringStartsWith(object_path,raw/)", "written_at"),
    ],
)
def test_predicate_pushdown_and_column_pruning(
    spark, small_dir, settings, name, pushed, unread
):
    with settings({"spark.sql.maxMetadataStringLength": "10000"}):
        plan = get_physical_plan(QUERIES[name](spark, small_dir))
    assert pushed in plan
    assert not re.search(f"ReadSchema: .*{unread}:", plan)


def test_feature_grid_scans_only_required_days(spark, small_dir, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().optimizedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    QUERIES["hourly_feature_grid"](spark, small_dir)
    assert any(
        re.search(r"Filter .*ts#\d+ >= 2026-03-0[78] .*\n.*Relation", plan)
        for plan in plans
    )


def test_read_table_repartitions_only_with_fewer_files_than_cores(spark, tmp_path):
    documents_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "sha2(string(id), 256) AS text"
    )
    cores = spark.sparkContext.defaultParallelism
    for file_count in {1, cores}:
        documents_df.repartition(file_count).write.parquet(
            f"{tmp_path}/{file_count}/documents.parquet"
        )
        df = read_table(spark, f"{tmp_path}/{file_count}", "documents", spread=True)
        assert ("Exchange" in get_physical_plan(df)) == (file_count < cores)


def test_stream_table_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_table(spark, str(tmp_path), "device_records")
