from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrameReader

from kerbstone.sources import files, scratch
from kerbstone.sources.exports import read_dataset, set_aside, write_dataset
from kerbstone.sources.external import JdbcSource, read_media_objects
from kerbstone.sources.folders import (
    list_completed_runs,
    read_folders,
    read_or_empty,
    read_run_note,
    write_run,
)
from kerbstone.sources.topics import KafkaTopic, as_device_records, as_vehicle_messages
from tests.support import NOW, assert_rows_equal, make_df, relative_time

SCHEMA = "key string, version int, day date"
MONDAY = date(2026, 3, 16)
TUESDAY = date(2026, 3, 17)


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "odd [name] 100%")


def test_missing_or_empty_runs_read_as_empty_table(spark, folder):
    empty_df = read_or_empty(spark, folder, SCHEMA)
    assert empty_df.dtypes == [("key", "string"), ("version", "int"), ("day", "date")]
    assert empty_df.isEmpty() and not list_completed_runs(spark, folder)
    write_run(make_df(spark, SCHEMA, []), folder, ["day"])
    assert read_folders(
        spark, folder, list_completed_runs(spark, folder), SCHEMA
    ).isEmpty()


def test_only_completed_runs_are_listed_and_runs_are_isolated(spark, folder, settings):
    df = make_df(spark, SCHEMA, [("a", 1, MONDAY), ("b", 1, TUESDAY)])
    with pytest.raises(PySparkException):
        write_run(
            df.repartition(2).filter("assert_true(version = 0) IS NULL"),
            folder,
            note="",
        )
    assert not list_completed_runs(spark, folder)
    with settings({"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}):
        for note in ("first", "second"):
            write_run(df, folder, ["day"], note)
    runs = list_completed_runs(spark, folder)
    assert [read_run_note(spark, run) for run in runs] == ["first", "second"]
    stored_df = read_folders(spark, folder, runs, f"{SCHEMA}, run int").filter(
        f"day = '{TUESDAY}'"
    )
    assert_rows_equal(stored_df, [("b", 1, TUESDAY, 1), ("b", 1, TUESDAY, 2)])


@pytest.mark.parametrize("name", ["rows.csv", "rows.parquet"])
def test_exports_round_trip_and_never_overwrite(spark, tmp_path, name):
    schema = "text string, ts timestamp, value double, flag boolean"
    texts = [
        None,
        "",
        " padded ",
        'a,"b"',
        "two\nlines",
        "old\r\nlines",
        "\\",
        "#1",
        "차량",
    ]
    rows = [(text, relative_time(microseconds=1), 0.1 + 0.2, None) for text in texts]
    path = str(tmp_path / name)
    write_dataset(make_df(spark, schema, rows), path)
    assert_rows_equal(read_dataset(spark, path, schema), rows)
    with pytest.raises(AnalysisException):
        write_dataset(make_df(spark, schema, []), path)


def test_set_aside_quarantines_matching_rows(spark, folder):
    accepted_df, quarantined_df = set_aside(spark.range(4), folder, "id > 2")
    assert_rows_equal(accepted_df, [(0,), (1,), (2,)])
    assert_rows_equal(quarantined_df, [(3,)])


def test_scratch_folders_are_unique_and_under_checkpoint_folder(spark):
    first_path, second_path = (
        scratch.create_scratch_folder(spark, "test") for _ in range(2)
    )
    assert first_path != second_path
    assert scratch.get_checkpoint_folder(spark) in first_path


def test_temporary_folder_is_deleted_on_exit_and_existing_path_is_rejected(
    spark, tmp_path
):
    with pytest.raises(ZeroDivisionError), scratch.temporary_folder(
        spark, "test"
    ) as temp_dir:
        files.write_text(spark, f"{temp_dir}/note", "text")
        raise ZeroDivisionError
    assert not files.exists(spark, temp_dir)
    with pytest.raises(OSError), files.made_for_block(spark, str(tmp_path)):
        pass
    assert tmp_path.exists()


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )


def test_reads_media_objects_from_folder(spark, folder):
    file_contents = {
        "raw/images/V 1/a.json": b"{}",
        "features/b.json": b"\xff",
        "raw/c.txt": b"{}",
    }
    for name, content in file_contents.items():
        path = Path(folder, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    objects_df = read_media_objects(spark, folder).select("object_path", "body")
    assert_rows_equal(
        objects_df, [("raw/images/V 1/a.json", "{}"), ("features/b.json", None)]
    )


def test_kafka_options_and_record_conversion(spark):
    assert (
        KafkaTopic("host:9092", "a-.*", True).reader_options()["subscribePattern"]
        == "a-.*"
    )
    assert (
        KafkaTopic("host:9092", "events").reader_options()["startingOffsets"]
        == "earliest"
    )
    assert (
        KafkaTopic("host:9092", "events", False, 9).reader_options()[
            "maxOffsetsPerTrigger"
        ]
        == "9"
    )
    with pytest.raises(ValueError):
        KafkaTopic("host:9092", "a-.*", True).writer_options()
    schema = "key binary, value binary, topic string, partition int, offset bigint,"
    schema += " timestamp timestamp"
    kafka_df = make_df(spark, schema, [(b"k", "눈".encode(), "t", 1, 7, NOW)])
    assert_rows_equal(as_vehicle_messages(kafka_df), [(2**48 + 7, NOW, "k", "눈")])
    assert_rows_equal(
        as_device_records(kafka_df).drop("record_id"), [(NOW, "t", "k", "눈")]
    )
    multi_topic_rows = [
        (None, None, topic, 0, offset, NOW) for topic in "tu" for offset in (0, 1)
    ]
    ids = [
        row.record_id
        for row in as_device_records(make_df(spark, schema, multi_topic_rows)).collect()
    ]
    assert len(set(ids)) == 4 and ids[0] < ids[1] and ids[2] < ids[3]


def test_jdbc_read_partitions_by_id_range_and_casts_to_schema(spark, monkeypatch):
    calls = []

    def fake_jdbc(reader, url, table, *partition_args, properties=None):
        calls.append(partition_args[:4])
        if partition_args:
            return make_df(spark, "NAME string, TEAM_ID int", [("red", 3)])
        return make_df(spark, "first_id int, last_id int", [(3, 90)])

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    teams_df = JdbcSource("jdbc:example", connections=4).read(spark, "teams")
    assert teams_df.dtypes == [("team_id", "bigint"), ("name", "string")]
    assert calls[-1] == ("team_id", 3, 91, 4)
