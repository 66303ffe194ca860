"""Queries over the scraped host metrics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kerbstone.monitoring import dashboard, notifications, rules, signals, states
from kerbstone.plans import NOW
from kerbstone.sources.inputs import read_table
from kerbstone.sources.scratch import checkpointed, create_scratch_folder
from kerbstone.streaming.alerts import AlertStateStream, NotificationStream
from kerbstone.streaming.replay import replay, replay_table


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_samples")


def counter_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-second CPU counter rates over five-minute windows, handling counter resets."""
    return signals.compute_counter_rates(_read_samples(spark, data_dir))


def cpu_busy_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CPU utilization per host and minute."""
    return signals.cpu_busy(_read_samples(spark, data_dir))


def memory_used_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute memory usage per host and minute."""
    return signals.compute_memory_usage(_read_samples(spark, data_dir))


def disk_used_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute disk usage per non-virtual file system and minute."""
    return signals.compute_disk_usage(_read_samples(spark, data_dir))


def disk_fill_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast free space 24 hours ahead, per non-virtual file system and minute."""
    return signals.disk_forecast(_read_samples(spark, data_dir))


def host_availability_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's contiguous up, down and no-data intervals."""
    return signals.compute_availability_runs(_read_samples(spark, data_dir))


def alert_rule_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert rule's value and breach status per minute."""
    return rules.evaluate(_read_samples(spark, data_dir))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending, firing and resolution timestamps of each alert episode."""
    return states.episodes(alert_rule_evaluation(spark, data_dir))


def alert_episodes_with_silence(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return alert episodes, treating missing data as a breach."""
    return states.episodes(
        rules.silence_as_breach(alert_rule_evaluation(spark, data_dir), now)
    )


def alert_notifications(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the grouped notifications and reminders triggered by alerts."""
    return notifications.notifications(alert_episodes(spark, data_dir), now)


def alert_messages(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return each notification's firing and resolved alerts, with summary and description."""
    return notifications.messages(alert_episodes(spark, data_dir), now)


def host_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize availability, CPU, memory, disk usage and firing alerts per host and hour."""
    signals_df = checkpointed(rules.signal_values(_read_samples(spark, data_dir)))
    return dashboard.summarize_hosts_hourly(
        signals_df, states.episodes(rules.apply_rules(signals_df))
    )


def alert_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between each pair of alert states per rule to identify noisy rules."""
    return states.transition_counts(
        states.state_changes(alert_rule_evaluation(spark, data_dir))
    )


def alert_state_stream(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Incrementally update and correct the alert state history from streaming samples."""
    job = AlertStateStream(spark, create_scratch_folder(spark, "alerts"), now)
    job.sized_for(data_dir, "metric_samples")
    return job.run(replay_table(spark, data_dir, "metric_samples"))


def alert_state_live(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Build the alert state history in scrape order, carrying state across micro-batches."""
    job = AlertStateStream(spark, create_scratch_folder(spark, "alerts"), now)
    job.sized_for(data_dir, "metric_samples")
    return job.run(replay(_read_samples(spark, data_dir), "ts"))


def alert_notifications_stream(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Emit notifications when they are due and correct them as more samples arrive."""
    job = NotificationStream(spark, create_scratch_folder(spark, "notifications"), now)
    job.sized_for(data_dir, "metric_samples")
    return job.run(replay_table(spark, data_dir, "metric_samples"))
