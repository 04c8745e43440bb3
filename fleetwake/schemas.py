"""Explicit schemas for the JSON payloads and tables. Schemas are never inferred from data."""

from typing import NamedTuple


class Field(NamedTuple):
    """Mapping from a top-level JSON field to a typed column."""

    json_name: str
    column: str
    sql_type: str


Payload = tuple[Field, ...]

# Wire formats for raw rover events, ingest output and state store values.
RAW_EVENT: Payload = (
    Field("eventId", "event_id", "string"),
    Field("roverId", "rover_id", "string"),
    Field("timestampUtc", "event_time", "timestamp"),
    Field("lat", "latitude", "double"),
    Field("lon", "longitude", "double"),
    Field("headingDegrees", "heading_degrees", "double"),
    Field("speedMetersPerSecond", "speed_meters_per_second", "double"),
    Field("airQualityIndex", "air_quality_index", "int"),
    Field("airQualityRaw", "air_quality_raw", "double"),
    Field("batteryPercent", "battery_percent", "double"),
    Field("isAlive", "is_alive", "boolean"),
    Field("eventType", "event_type", "string"),
    Field("sequence", "sequence_no", "int"),
)
TRACE_METADATA: Payload = (
    Field("stationId", "station_id", "string"),
    Field("traceId", "trace_id", "string"),
)
CLEAN_EVENT: Payload = (
    Field("eventId", "event_id", "string"),
    Field("roverId", "rover_id", "string"),
    Field("eventTime", "event_time", "timestamp"),
    Field("latitude", "latitude", "double"),
    Field("longitude", "longitude", "double"),
    Field("headingDegrees", "heading_degrees", "double"),
    Field("speedMetersPerSecond", "speed_meters_per_second", "double"),
    Field("airQualityIndex", "air_quality_index", "int"),
    Field("airQualityRaw", "air_quality_raw", "double"),
    Field("batteryPercent", "battery_percent", "double"),
    Field("isAlive", "is_alive", "boolean"),
    Field("eventType", "event_type", "string"),
    Field("sequence", "sequence_no", "int"),
)
ALERT: Payload = (
    Field("alertId", "alert_id", "string"),
    Field("alertType", "alert_type", "string"),
    Field("eventId", "event_id", "string"),
    Field("roverId", "rover_id", "string"),
    Field("eventTime", "event_time", "timestamp"),
    Field("latitude", "latitude", "double"),
    Field("longitude", "longitude", "double"),
    Field("airQualityIndex", "air_quality_index", "int"),
    Field("airQualityRaw", "air_quality_raw", "double"),
    Field("batteryPercent", "battery_percent", "double"),
)
ROVER_STATE: Payload = (
    Field("roverId", "rover_id", "string"),
    Field("lat", "lat", "double"),
    Field("lon", "lon", "double"),
    Field("headingDegrees", "heading_degrees", "double"),
    Field("speedMetersPerSecond", "speed_meters_per_second", "double"),
    Field("batteryPercent", "battery_percent", "double"),
    Field("airQualityIndex", "air_quality_index", "int"),
    Field("lastSeenUtc", "last_seen_utc", "timestamp"),
    Field("status", "status", "string"),
    Field("activeAlerts", "active_alerts", "array<string>"),
    Field("processedSequence", "processed_sequence", "int"),
    Field("lastEventId", "last_event_id", "string"),
)


def columns(payload: Payload) -> list[str]:
    """Return the payload's column names in order."""
    return [field.column for field in payload]


def only(payload: Payload, *column_names: str) -> Payload:
    """Return the payload fields that map to the given columns."""
    return tuple(field for field in payload if field.column in column_names)


def to_ddl(payload: Payload) -> str:
    """Return the payload's schema as a DDL string."""
    return ", ".join(f"{field.column} {field.sql_type}" for field in payload)


# Sorting a topic's messages by these columns puts them in arrival order.
ARRIVAL_ORDER = ("msg_time", "partition_id", "msg_offset")
ARRIVAL_SCHEMA = "msg_time timestamp, partition_id bigint, msg_offset bigint"

MESSAGE_SCHEMA = f"msg_key binary, msg_value binary, {ARRIVAL_SCHEMA}"
LAKE_COLUMNS = [
    "kafka_key",
    "kafka_timestamp",
    *columns(RAW_EVENT),
    "json_text",
    "event_date",
]
LAKE_SCHEMA = (
    f"kafka_key string, kafka_timestamp timestamp, {to_ddl(RAW_EVENT)}, "
    "json_text string, event_date date"
)
STORE_SCHEMA = "store_key string, store_value string, expires_at timestamp"
ACTIVE_SET_SCHEMA = "rover_id string"

TABLE_SCHEMAS = {
    "raw_topic": MESSAGE_SCHEMA,
    "clean_topic": MESSAGE_SCHEMA,
    "alert_topic": MESSAGE_SCHEMA,
    "telemetry_lake": LAKE_SCHEMA,
    "state_store": STORE_SCHEMA,
    "alert_store": STORE_SCHEMA,
    "active_rovers": ACTIVE_SET_SCHEMA,
    "dashboard_polls": f"poll_time timestamp, {to_ddl(ROVER_STATE)}",
}
