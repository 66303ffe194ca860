"""Route device records by topic name, `tenant-site-line-DEVICE-NAME`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.json_text import parse_json_fields
from kerbstone.operators.latest import latest_per_key

# Topic subscription pattern. DEVICE is six alphanumeric pairs joined by underscores.
TOPIC_PATTERN = (
    "[A-Za-z0-9]+-[0-9]+-[0-9]+-([A-Za-z0-9]{2}_){5}[A-Za-z0-9]{2}-[A-Za-z0-9_-]+"
)
DESTINATION_PREFIX = "/come-out/"


def classify_records(records: DataFrame) -> DataFrame:
    """Add each record's routing `outcome`, plus the `destination` and `payload` of routed records.

    The outcome is the first of `not_subscribed`, `bad_topic` and `bad_json` that applies, otherwise
    `routed`. The payload embeds the raw value text, which preserves number formatting.
    """
    classified_df = (
        parse_json_fields(records, "value")
        .selectExpr("*", "split(trim(TRAILING '-' FROM topic), '-') AS pieces")
        .selectExpr(
            "*",
            rf"""CASE WHEN NOT topic RLIKE r'^{TOPIC_PATTERN}\z' THEN 'not_subscribed'
                      WHEN size(pieces) <> 5 THEN 'bad_topic'
                      WHEN NOT is_json THEN 'bad_json'
                      ELSE 'routed' END AS outcome""",
        )
        .selectExpr(
            *records.columns,
            "outcome",
            "if(outcome = 'routed', get(pieces, 3), NULL) AS device_id",
            "if(outcome = 'routed', get(pieces, 4), NULL) AS name",
        )
    )
    return classified_df.selectExpr(
        "*",
        f"'{DESTINATION_PREFIX}' || device_id AS destination",
        """'{"' || name || '":' || value || '}' AS payload""",
    )


def get_routed_records(records: DataFrame) -> DataFrame:
    """Return only the successfully routed records."""
    return classify_records(records).filter("outcome = 'routed'").drop("outcome")


def summarize_outcomes(records: DataFrame) -> DataFrame:
    """Return the record count and the first and last timestamps per topic and outcome."""
    return (
        classify_records(records)
        .groupBy("topic", "outcome")
        .agg(
            F.expr("count(*) AS records"),
            F.expr("min(ts) AS first_ts"),
            F.expr("max(ts) AS last_ts"),
        )
    )


def get_latest_state(records: DataFrame) -> DataFrame:
    """Return one row per device with the latest routed value for each name."""
    routed_df = get_routed_records(records).select(
        "device_id", "name", "ts", "record_id", "value"
    )
    return (
        latest_per_key(routed_df, ["device_id", "name"], ["ts", "record_id"])
        .groupBy("device_id")
        .agg(
            F.expr("sort_array(collect_list(struct(name, value))) AS state"),
            F.expr("max(ts) AS updated_at"),
        )
    )
