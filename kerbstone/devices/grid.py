"""Two-sided key salting for streaming delivery joins, which cannot measure skew before joining."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.devices.subscriptions import get_current_subscriptions

CELL_KEYS = ("device_id", "message_share", "watcher_share")

# A device is a hot key if it exceeds both MIN_ROWS_PER_SALT and 1 / SALTS_PER_TASK of a task's rows.
MIN_ROWS_PER_SALT = 1_000
SALTS_PER_TASK = 4

# Target backlog rows per state bucket. The minimum count gives small backlogs room to grow.
BUCKET_ROWS = 4_000
MIN_BUCKETS = 256


@dataclass(frozen=True)
class Grid:
    """A grid of salts in which each of a device's message-subscriber pairs joins in exactly one cell.

    Messages are salted along one axis and replicated along the other; subscribers use the opposite
    axes. `message_shares` and `watcher_shares` are the default salt counts, and `busy` and
    `popular` hold their respective per-device overrides.

    A state store access costs as much as processing hundreds of rows, so users and devices are
    hashed into `buckets` whose members are processed together. Different salts are never processed
    together. Each state entry holds `block_minutes` of a bucket's messages.
    """

    message_shares: int = 1
    watcher_shares: int = 1
    block_minutes: int = 360
    busy: Mapping[str, int] = field(default_factory=dict)
    popular: Mapping[str, int] = field(default_factory=dict)
    buckets: int = MIN_BUCKETS

    def __post_init__(self):
        settings = (
            self.message_shares,
            self.watcher_shares,
            self.block_minutes,
            self.buckets,
        )
        if min(*settings, *self.busy.values(), *self.popular.values()) < 1:
            raise ValueError(
                "a grid needs a bucket, a share each way, and blocks of a minute"
            )

    @classmethod
    def fitted(cls, records: DataFrame, subscription_log: DataFrame) -> Grid:
        """Build a grid that salts the hot device keys in a backlog or representative traffic."""
        device_ids_df = records.selectExpr("split_part(topic, '-', 4) AS device_id")
        num_partitions = int(
            records.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        backlog_buckets = (records.count() + subscription_log.count()) // BUCKET_ROWS
        return cls(
            busy=_shares(device_ids_df),
            popular=_shares(get_current_subscriptions(subscription_log)),
            buckets=max(backlog_buckets, SALTS_PER_TASK * num_partitions, MIN_BUCKETS),
        )

    def bucket(self, key_col: str) -> Column:
        """Return the state bucket for the user or device ID in `key_col`."""
        return F.pmod(F.xxhash64(key_col), F.lit(self.buckets)).alias("bucket")

    def of_messages(self, messages: DataFrame) -> DataFrame:
        """Salt each message and replicate it across its device's subscriber salts."""
        message_salt = F.pmod(
            F.xxhash64("record_id"), _lookup_salt_count(self.busy, self.message_shares)
        )
        subscriber_salts = F.explode(
            F.sequence(
                F.lit(0), _lookup_salt_count(self.popular, self.watcher_shares) - 1
            )
        )
        return messages.withColumns(
            {
                "message_share": message_salt.cast("int"),
                "watcher_share": subscriber_salts,
            }
        )

    def of_watchers(self, subscribers: DataFrame) -> DataFrame:
        """Salt each subscriber row and replicate it across its device's message salts."""
        subscriber_salt = F.pmod(
            F.xxhash64("user_id"), _lookup_salt_count(self.popular, self.watcher_shares)
        )
        message_salts = F.explode(
            F.sequence(F.lit(0), _lookup_salt_count(self.busy, self.message_shares) - 1)
        )
        return subscribers.withColumns(
            {
                "message_share": message_salts,
                "watcher_share": subscriber_salt.cast("int"),
            }
        )


def _shares(df: DataFrame) -> dict[str, int]:
    """Return the salt count for each device that needs more than one salt.

    There are fewer such devices than total salts, which bounds the collected result.
    """
    total_salts = SALTS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    row_counts = df.dropna(subset="device_id").groupBy("device_id").count()
    rows_per_salt = row_counts.selectExpr(
        f"greatest(sum(count) / {total_salts}, {MIN_ROWS_PER_SALT})"
    ).scalar()
    salt_counts = row_counts.select(
        "device_id", F.ceil(F.col("count") / rows_per_salt).alias("shares")
    )
    return dict(salt_counts.filter("shares > 1").collect())


def _lookup_salt_count(overrides: Mapping[str, int], default: int) -> Column:
    counts_by_device = F.from_json(F.lit(json.dumps(overrides)), "map<string, int>")
    return F.coalesce(
        F.try_element_at(counts_by_device, F.col("device_id")), F.lit(default)
    )
