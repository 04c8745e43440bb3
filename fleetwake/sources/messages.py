"""Message parsing and conversion for each topic. All functions support batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwake.functions.rules import alert_id, alert_type
from fleetwake.functions.times import is_after_epoch, utc_date
from fleetwake.schemas import (
    ALERT,
    ARRIVAL_ORDER,
    CLEAN_EVENT,
    LAKE_COLUMNS,
    RAW_EVENT,
    Payload,
    only,
)
from fleetwake.sources.payloads import (
    decode_leniently,
    decode_trusted,
    encode,
    decode_valid_rows,
)


def parse_raw_events(
    messages: DataFrame, *columns: str, keep_rejected: bool = False
) -> DataFrame:
    """Parse raw messages, keeping those valid for ingestion: JSON objects with an event ID.

    If ``columns`` are given, only those fields and ``event_id`` are decoded. With ``keep_rejected``,
    invalid messages are also returned; use :func:`is_event` to distinguish them.
    """
    payload = only(RAW_EVENT, "event_id", *columns) if columns else RAW_EVENT
    decoded = decode_leniently(messages, "msg_value", payload).drop("is_object")
    return decoded if keep_rejected else decoded.where(is_event())


def is_event() -> Column:
    """Return a predicate matching decoded raw messages that are valid for ingestion."""
    return F.col("event_id").isNotNull()


def clean_events(messages: DataFrame) -> DataFrame:
    """Decode messages from the clean topic, dropping invalid ones. Missing fields are null."""
    return decode_valid_rows(messages, "msg_value", CLEAN_EVENT)


def rover_reports(messages: DataFrame) -> DataFrame:
    """Return the clean events that can update rover state: those with a rover ID and a post-epoch event time."""
    return clean_events(messages).where(
        F.isnotnull("rover_id") & is_after_epoch("event_time")
    )


def published_alerts(messages: DataFrame) -> DataFrame:
    """Decode messages from the alert topic, dropping invalid ones. Missing fields are null."""
    return decode_valid_rows(messages, "msg_value", ALERT)


def derive_alerts(events: DataFrame) -> DataFrame:
    """Filter to events that trigger an alert, adding ``alert_type`` and ``alert_id``."""
    alerts = events.withColumn("alert_type", alert_type()).where(
        "alert_type IS NOT NULL"
    )
    return alerts.withColumn("alert_id", alert_id())


def lake_rows(events: DataFrame) -> DataFrame:
    """Convert accepted raw events to the lake schema, preserving the original JSON."""
    derived_columns = {
        "kafka_key": F.expr("make_valid_utf8(CAST(msg_key AS string))"),
        "kafka_timestamp": F.col("msg_time"),
        "json_text": F.expr("CAST(msg_value AS string)"),
        "event_date": utc_date("event_time"),
    }
    return events.withColumns(derived_columns).selectExpr(*LAKE_COLUMNS)


def to_records(df: DataFrame, payload: Payload) -> DataFrame:
    """Serialize rows as JSON messages keyed by rover ID, preserving the arrival-order columns."""
    return df.select(
        F.expr("CAST(rover_id AS binary) AS msg_key"),
        encode(payload).cast("binary").alias("msg_value"),
        *ARRIVAL_ORDER,
    )


def from_records(records: DataFrame, payload: Payload) -> DataFrame:
    """Deserialize records from :func:`to_records`, adding the key as the string column ``record_key``."""
    keyed = records.withColumn("record_key", F.expr("CAST(msg_key AS string)"))
    return decode_trusted(keyed, "msg_value", payload)
