"""Queries over the device topics and their subscribers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbstone.devices import routing, subscriptions, values
from kerbstone.devices.grid import Grid
from kerbstone.sources.inputs import read_table
from kerbstone.sources.scratch import checkpointed, create_scratch_folder
from kerbstone.streaming.devices import DeviceRouter, LiveDeliveries, SubscriptionFanOut
from kerbstone.streaming.replay import replay_table, stream_table


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "device_records", spread=True)


def device_route_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume all device topics and route each value to its device as `{name: value}` JSON."""
    job = DeviceRouter(spark, create_scratch_folder(spark, "routing"))
    return job.run(stream_table(spark, data_dir, "device_records", spread=True)).drop(
        "topic"
    )


def device_route_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count routed and rejected records per topic, broken down by rejection reason."""
    return routing.summarize_outcomes(_read_records(spark, data_dir))


def device_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's latest value for every name."""
    return routing.get_latest_state(_read_records(spark, data_dir))


def subscription_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active device subscriptions of each connected user."""
    return subscriptions.get_current_subscriptions(
        read_table(spark, data_dir, "subscription_log")
    )


def subscription_fanout_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out each streaming message to all subscribers of its device."""
    subscriptions_df = checkpointed(subscription_current(spark, data_dir))
    job = SubscriptionFanOut(
        spark, create_scratch_folder(spark, "deliveries"), subscriptions_df
    )
    return job.run(stream_table(spark, data_dir, "device_records", spread=True)).drop(
        "topic"
    )


def subscription_delivery_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver streaming messages while users subscribe, change subscriptions and disconnect."""
    tables = "device_records", "subscription_log"
    grid = Grid.fitted(*(read_table(spark, data_dir, name) for name in tables))
    job = LiveDeliveries(spark, create_scratch_folder(spark, "deliveries"), grid)
    job.sized_for(data_dir, "device_records")
    return job.run(
        job.combine(*(replay_table(spark, data_dir, name) for name in tables))
    )


def subscription_delivery_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize deliveries per user and device, using the subscriptions active at event time."""
    log_df = read_table(spark, data_dir, "subscription_log")
    return subscriptions.replay_deliveries(
        routing.get_routed_records(_read_records(spark, data_dir)), log_df
    )


def device_value_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate raw values into one string per topic and hour."""
    return values.concat_hourly_values(read_table(spark, data_dir, "device_records"))


def device_value_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the nested sample arrays in device records into one row per cell."""
    return values.explode_sample_cells(_read_records(spark, data_dir))


def device_log_reorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder the device log: sorted text lines first, followed by numeric lines."""
    return values.reorder_log(read_table(spark, data_dir, "device_records"))
