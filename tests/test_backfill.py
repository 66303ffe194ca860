from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from kerbstone.flow import FleetStore
from kerbstone.sources.topics import FolderTopic
from kerbstone.vehicles import backfill
from kerbstone.vehicles.backfill import Backfill, publish_backfill
from tests.support import NOW, assert_rows_equal, make_df, relative_time


class PartialFailureTopic(FolderTopic):
    """Publishes all messages except vehicle `c`'s, then fails if the batch contains `c`."""

    def publish(self, messages):
        super().publish(messages.filter("message_key <> 'c'"))
        messages.filter("assert_true(message_key <> 'c', 'refused') IS NULL").collect()


class BatchRejectingTopic(FolderTopic):
    """Rejects the entire batch if it contains any vehicle other than `d`."""

    def publish(self, messages):
        if not messages.filter("message_key <> 'd'").isEmpty():
            raise PySparkException("refused")
        super().publish(messages)


@pytest.fixture
def seen(spark):
    return make_df(
        spark, "vehicle_messages", [(n, NOW, key, None) for n, key in enumerate("abcd")]
    )


def test_sensor_and_media_consumers_accept_backfill_messages(spark, seen, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    result = publish_backfill(
        seen, topic, Backfill.from_text(NOW, "차량, 차량", 720, None)
    )
    assert_rows_equal(
        result.vehicles,
        [("차량", 3, 3, 0, relative_time(days=-1), NOW, 84.0, -2.4, 80.5, 3330)],
    )
    assert result.totals == (3, 3, 0) and result.totals.succeeded
    store = FleetStore(spark, str(tmp_path / "store"))
    store.consume(
        topic.stream(spark).selectExpr("*", "0L AS message_id", "now() AS received_at")
    )
    assert_rows_equal(
        store.sensors.result().select("speed"), [(42.0,), (18.0,), (24.0,)]
    )
    assert store.media.result().count() == 6
    assert store.sensors.quarantine().isEmpty() and store.media.quarantine().isEmpty()


def test_publish_failure_counts_only_against_the_affected_vehicle(seen, tmp_path):
    result = publish_backfill(
        seen, PartialFailureTopic(str(tmp_path / "topic")), Backfill(NOW, 1440)
    )
    assert_rows_equal(
        result.vehicles.select("vehicle_id", "planned", "published", "failed"),
        [("a", 2, 2, 0), ("b", 2, 2, 0), ("c", 2, 0, 2), ("d", 2, 2, 0)],
    )
    assert result.totals == (8, 6, 2) and not result.totals.succeeded


def test_rejected_vehicles_do_not_abort_the_backfill(seen, tmp_path, monkeypatch):
    monkeypatch.setattr(backfill, "MOST_FAILURES", 2)
    result = publish_backfill(
        seen, BatchRejectingTopic(str(tmp_path / "topic")), Backfill(NOW, 1440)
    )
    assert_rows_equal(
        result.vehicles.select("vehicle_id", "published"),
        [("a", 0), ("b", 0), ("c", 0), ("d", 2)],
    )


def test_publish_is_retried_after_transient_outage(seen, tmp_path):
    failures = iter([True] * 4)

    class RecoveringTopic(FolderTopic):
        def publish(self, messages):
            if next(failures, False):
                raise PySparkException("unreachable")
            super().publish(messages)

    topic = RecoveringTopic(str(tmp_path / "topic"))
    assert publish_backfill(seen, topic, Backfill(NOW, 1440, ["a"])).totals == (2, 2, 0)


def test_backfill_aborts_when_topic_is_unavailable(seen, tmp_path, monkeypatch, caplog):
    monkeypatch.setattr(backfill, "MOST_FAILURES", 2)
    (tmp_path / "file").touch()
    result = publish_backfill(
        seen, FolderTopic(str(tmp_path / "file/topic")), Backfill(NOW, 1440)
    )
    assert result.totals == (8, 0, 8)
    assert caplog.text.count("could not send") == 2


@pytest.mark.parametrize(
    ("interval", "end"), [(0, None), (1441, None), (10, "tomorrow")]
)
def test_config_rejects_invalid_parameters(interval, end):
    with pytest.raises(ValueError):
        Backfill.from_text(NOW, None, interval, end)
