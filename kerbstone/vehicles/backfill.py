"""Backfills: generate a time grid of scenario events per vehicle, publish it and reconcile it."""

from __future__ import annotations

import json
import logging
from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.strings import parse_list, unpadded
from kerbstone.functions.times import DAY, MINUTE, micros, parse_instant
from kerbstone.operators.ordering import number_rows
from kerbstone.sources.scratch import checkpointed
from kerbstone.sources.topics import Topic
from kerbstone.vehicles.publishing import (
    SENSOR_DATA_DDL,
    PublishReport,
    decode_readings,
    encode_readings,
)
from kerbstone.vehicles.readings import FIELDS

log = logging.getLogger(__name__)

# Driving scenarios, assigned round-robin. Each holds a reading (speed, acceleration, obstacle
# distance, lidar points), front camera object and pedestrian counts, noise level and a siren flag.
SCENARIOS = {
    "normal": ((42, 0.2, 65, 1300), 4, 0, 58, False),
    "heavy_traffic": ((18, -0.8, 9, 980), 14, 1, 76, False),
    "pedestrian_nearby": ((24, -1.8, 6.5, 1050), 7, 3, 63, False),
    "sensor_missing": ((32, 0, 22, 0), 2, 0, 55, False),
    "emergency_vehicle": ((55, -2.5, 18, 1180), 6, 0, 94, True),
}

_FRAME = "struct<objects_detected: int, pedestrians: int, lane_confidence: double>"
_AUDIO = "struct<noise_level_db: double, siren_detected: boolean>"
_MEDIA = f"struct<camera_frames: map<string, {_FRAME}>, audio: {_AUDIO}>"
_CONTENT = f"struct<{SENSOR_DATA_DDL}, media_data: {_MEDIA}>"

# Stop after this many consecutive sends find the topic unavailable; unsent events count as failed.
MOST_FAILURES = 64


@dataclass(frozen=True)
class Backfill:
    """Settings for a backfill of the day up to `end`, inclusive of both bounds.

    If `vehicles` is None, every vehicle on the topic is backfilled.
    """

    end: datetime
    interval_minutes: int = 10
    vehicles: Sequence[str] | None = None

    def __post_init__(self):
        if not 1 <= self.interval_minutes <= DAY // MINUTE:
            raise ValueError("the interval must be from 1 to 1440 minutes")

    @classmethod
    def from_text(
        cls, now: datetime, vehicles: str | None, interval_minutes: int, end: str | None
    ) -> Backfill:
        """Parse job parameters; `end` defaults to `now`."""
        return cls(
            parse_instant(end) if end else now, interval_minutes, parse_list(vehicles)
        )


class BackfillResult(NamedTuple):
    """Per-vehicle publish results and overall totals for a backfill."""

    vehicles: DataFrame
    totals: PublishReport


def build_backfill_grid(
    messages: DataFrame, start: datetime, end: datetime, step: timedelta
) -> DataFrame:
    """Build a numbered slot per vehicle on the topic and time step, `start` to `end` inclusive.

    Only the vehicles are sorted; slot numbers are computed from the vehicle rank and time step.
    """
    return _generate_slots(_rank_vehicles(messages), start, end, step)


def publish_backfill(
    messages: DataFrame, topic: Topic, config: Backfill
) -> BackfillResult:
    """Publish one event per slot, then read the topic back to compute counts and totals.

    A failed batch of vehicles is split in half and retried, so one failing vehicle does not block
    the others. Retried events keep their ids and are deduplicated before counting. The job stops
    early only if the topic stays unavailable, regardless of how many vehicles are rejected.
    """
    spark = messages.sparkSession
    if config.vehicles is not None:
        vehicle_ids = F.explode(F.lit(list(config.vehicles)))
        messages = spark.range(1).select(vehicle_ids.alias("message_key"))
    ranked = _rank_vehicles(messages)

    def build_events(ranks: range) -> DataFrame:
        batch = ranked.filter(f"rank >= {ranks.start} AND rank < {ranks.stop}")
        slots = _generate_slots(
            batch, config.end - DAY, config.end, config.interval_minutes * MINUTE
        )
        return encode_readings(
            _with_scenario_payload(slots), also=["scenario", "media_data"]
        )

    all_ranks = range(ranked.count())
    planned = build_events(all_ranks)
    pending, outages = deque([all_ranks]), 0
    while pending and outages < MOST_FAILURES:
        ranks = pending.popleft()
        try:
            topic.publish(build_events(ranks))
            outages = 0
        except (PySparkException, Py4JJavaError) as error:
            log.warning("could not send for %d vehicles: %.200s", len(ranks), error)
            outages = (
                outages + 1 if _is_topic_unavailable(topic, planned.limit(0)) else 0
            )
            if midpoint := len(ranks) // 2:
                pending += [ranks[:midpoint], ranks[midpoint:]]
            elif outages:
                pending.append(ranks)

    published = decode_readings(topic.read(spark)).dropDuplicates(
        ["message_key", "event_id"]
    )
    report = checkpointed(
        planned.join(published.drop("vehicle_id"), ["message_key", "event_id"], "left")
        .groupBy(F.col("message_key").alias("vehicle_id"))
        .agg(
            F.expr("count(*) AS planned"),
            F.expr("count(ts) AS published"),
            F.expr("count(*) - count(ts) AS failed"),
            F.expr("min(ts) AS first_ts"),
            F.expr("max(ts) AS last_ts"),
            *(F.expr(f"sum({field}) AS {field}_sum") for field in FIELDS),
        )
    )
    totals = report.selectExpr(
        *(f"coalesce(sum({name}), 0)" for name in PublishReport._fields)
    )
    result = BackfillResult(report, PublishReport(*totals.first()))
    log.info("planned %d messages, published %d, failed %d", *result.totals)
    return result


def _is_topic_unavailable(topic: Topic, empty_df: DataFrame) -> bool:
    """Probe the topic with an empty batch to distinguish an outage from a data error."""
    try:
        topic.publish(empty_df)
        # An empty publish may never contact a broker, but a read does.
        topic.read(empty_df.sparkSession).isEmpty()
    except (PySparkException, Py4JJavaError):
        return True
    return False


def _rank_vehicles(messages: DataFrame) -> DataFrame:
    vehicles = messages.select(unpadded("message_key").alias("vehicle_id"))
    return number_rows(
        vehicles.filter("vehicle_id <> ''").distinct(),
        ["vehicle_id"],
        "rank",
        0,
        "fleet_size",
    )


def _generate_slots(
    ranked: DataFrame, start: datetime, end: datetime, step: timedelta
) -> DataFrame:
    if step <= timedelta(0) or start > end:
        raise ValueError(
            "a backfill needs a positive step and a start no later than its end"
        )
    return (
        ranked.selectExpr(
            "*", f"explode(sequence(0L, {(end - start) // step}L)) AS step"
        )
        .selectExpr(
            "vehicle_id",
            f"timestamp_micros({micros(start)} + step * {micros(step)}) AS ts",
            "step * fleet_size + rank AS slot",
        )
        .withColumn(
            "scenario", F.lit(list(SCENARIOS))[F.expr(f"int(slot % {len(SCENARIOS)})")]
        )
    )


def _with_scenario_payload(slots: DataFrame) -> DataFrame:
    payloads = {}
    for name, (reading, objects, pedestrians, noise, siren) in SCENARIOS.items():
        front = {
            "objects_detected": objects,
            "pedestrians": pedestrians,
            "lane_confidence": 0.9,
        }
        rear = {
            "objects_detected": objects // 2,
            "pedestrians": 0,
            "lane_confidence": 0.8,
        }
        audio = {"noise_level_db": noise, "siren_detected": siren}
        media = {"camera_frames": {"front": front, "rear": rear}, "audio": audio}
        payloads[name] = {
            **dict(zip(FIELDS, reading, strict=True)),
            "media_data": media,
        }
    payload_map = F.from_json(F.lit(json.dumps(payloads)), f"map<string, {_CONTENT}>")
    return slots.withColumn("content", payload_map[F.col("scenario")]).select(
        "*", "content.*"
    )
