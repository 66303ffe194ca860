"""The producer side of the event topic: encoding readings and publishing them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from kerbstone.functions.times import instant
from kerbstone.vehicles.readings import FIELD_TYPES, FIELDS

SENSOR_DATA_DDL = ", ".join(
    f"{field}: {data_type}" for field, data_type in FIELD_TYPES.items()
)
PUBLISHED_ENVELOPE_SCHEMA = f"event_id string, vehicle_id string, timestamp string, sensor_data struct<{SENSOR_DATA_DDL}>"


class PublishReport(NamedTuple):
    """Counts of planned, published and failed readings."""

    planned: int
    published: int
    failed: int

    @property
    def succeeded(self) -> bool:
        return not self.failed


def encode_readings(readings: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Encode readings as `message_key`, `event_id` and a JSON `value` including `also` columns.

    The event id is derived from the vehicle and timestamp, so consumers can deduplicate retries.
    The value is null if the vehicle id is null or the year is outside the supported range, 1-9999.
    """
    events = readings.selectExpr(
        "*",
        "vehicle_id || '@' || unix_micros(ts) AS event_id",
        """timestamp_ntz'1970-01-01 00:00:00'
           + unix_micros(ts) * INTERVAL '0.000001' SECOND AS utc_clock""",
    )
    return events.selectExpr(
        "vehicle_id AS message_key",
        "event_id",
        f"""if(vehicle_id IS NOT NULL AND year(utc_clock) BETWEEN 1 AND 9999,
               to_json(struct({", ".join(["event_id", "vehicle_id", *also])},
                              utc_clock AS timestamp,
                              struct({", ".join(FIELDS)}) AS sensor_data),
                       map('ignoreNullFields', 'false',
                           'timestampNTZFormat', 'yyyy-MM-dd\\'T\\'HH:mm:ss.SSSSSS\\'Z\\'')),
               NULL) AS value""",
    )


def decode_readings(messages: DataFrame) -> DataFrame:
    """Decode messages into readings, assuming all were produced by `encode_readings`."""
    return messages.selectExpr(
        "message_key", f"inline(array(from_json(value, '{PUBLISHED_ENVELOPE_SCHEMA}')))"
    ).select(
        "message_key",
        "event_id",
        "vehicle_id",
        instant("timestamp").alias("ts"),
        "sensor_data.*",
    )


def publish_readings(
    readings: DataFrame, send: Callable[[DataFrame], None]
) -> PublishReport:
    """Publish encoded readings with `send` (e.g. `Topic.publish`), counting in the same pass."""
    observation = Observation()
    messages = encode_readings(readings).observe(
        observation, F.expr("count(*) AS planned"), F.expr("count(value) AS published")
    )
    send(messages.filter("value IS NOT NULL"))
    planned = observation.get["planned"]
    published = observation.get["published"]
    return PublishReport(planned, published, planned - published)


def build_publish_summary(readings: DataFrame) -> DataFrame:
    """Return the message counts and total bytes that publishing would produce for each vehicle."""
    return (
        encode_readings(readings)
        .groupBy(F.col("message_key").alias("vehicle_id"))
        .agg(
            F.expr("count(*) AS planned"),
            F.expr("count(value) AS published"),
            F.expr("count(*) - count(value) AS failed"),
            F.expr("coalesce(sum(octet_length(value)), 0) AS message_bytes"),
        )
    )
