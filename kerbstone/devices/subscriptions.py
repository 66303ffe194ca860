"""Device subscriptions and message delivery to subscribers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.strings import is_blank, split_list_items
from kerbstone.functions.times import MINUTE
from kerbstone.operators.intervals import summarize_within
from kerbstone.operators.latest import latest_per_key
from kerbstone.operators.skew import grid_join
from kerbstone.operators.slices import with_next_time


def get_effective_entries(subscription_log: DataFrame) -> DataFrame:
    """Return the log entries that replace a user's device list. A disconnect clears the list."""
    is_valid_subscribe = F.expr("kind = 'subscribe'") & ~is_blank("device_ids")
    return subscription_log.filter(
        is_valid_subscribe | F.expr("kind = 'disconnect'")
    ).selectExpr(
        "user_id",
        "ts",
        "entry_id",
        "if(kind = 'subscribe', device_ids, NULL) AS device_ids",
    )


def explode_watched_devices(entries: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode `device_ids` into one row per user and device, also selecting `extra_cols`."""
    device_id = F.explode(split_list_items("device_ids"))
    return entries.withColumn("device_id", device_id).selectExpr(
        "user_id", "device_id", *extra_cols
    )


def get_current_subscriptions(subscription_log: DataFrame) -> DataFrame:
    """Return one row per user-device subscription that is active at the end of the log."""
    latest_entries = latest_per_key(
        get_effective_entries(subscription_log), ["user_id"], ["ts", "entry_id"]
    )
    return explode_watched_devices(latest_entries, "ts AS subscribed_at")


def build_subscription_periods(subscription_log: DataFrame) -> DataFrame:
    """Return the `[since, until)` periods per user and device, with a null `until` if still open."""
    latest_entries = latest_per_key(
        get_effective_entries(subscription_log), ["user_id", "ts"], ["entry_id"]
    )
    periods = with_next_time(latest_entries, "user_id", "ts", MINUTE, "until")
    return explode_watched_devices(periods, "ts AS since", "until")


def fan_out(messages: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return one delivery per routed message and subscriber, salting hot devices across tasks."""
    return grid_join(
        messages.select("topic", "record_id", "device_id", "name", "payload"),
        subscriptions.select("user_id", "device_id"),
        ["device_id"],
    ).select("topic", "record_id", "user_id", "device_id", "name", "payload")


def replay_deliveries(messages: DataFrame, subscription_log: DataFrame) -> DataFrame:
    """Return the delivery count and the first and last message timestamps per user and device.

    Deliveries are aggregated per subscription period without materializing individual rows.
    """
    periods = build_subscription_periods(subscription_log)
    return (
        summarize_within(periods, messages, "device_id", "ts", "since", "until")
        .groupBy("user_id", "device_id")
        .agg(
            F.expr("sum(events) AS deliveries"),
            F.expr("min(first_event) AS first_ts"),
            F.expr("max(last_event) AS last_ts"),
        )
    )
