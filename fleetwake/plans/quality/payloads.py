"""Payload audits: rejected messages, skipped messages and unused fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.functions.common import evaluate_once, is_blank
from fleetwake.operators.unions import labelled_union
from fleetwake.schemas import (
    ALERT,
    CLEAN_EVENT,
    MESSAGE_SCHEMA,
    RAW_EVENT,
    Payload,
    columns,
    only,
)
from fleetwake.sources.payloads import (
    decode_leniently,
    decode_strictly,
    parse_strict_json,
    get_parsed_value,
)
from fleetwake.sources.tables import read_table_for_parsing
from fleetwake.workspace import make_unique_path

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_END_OF_NAME = r'":(?<=\w":)'
_PLAIN_TEXT_VALUE = _END_OF_NAME + r' ?"[\w:.+ -]*+"'
_PLAIN_NUMBER_VALUE = _END_OF_NAME + r" ?-?(?:0|[1-9]\d*+)(?:\.\d++)?(?=[,}])"


def find_rejected_messages(raw_messages: DataFrame) -> DataFrame:
    """Return the messages rejected at ingestion, unchanged, with a ``reason`` column. Supports streaming input."""
    reason = (
        F.when(F.isnull("msg_value"), "no_value")
        .when(~F.col("msg_value").cast("string").rlike(r"[^ \t\r\n]"), "blank")
        .when(~F.col("is_object"), "not_object")
        .otherwise("no_event_id")
    )
    decoded = decode_leniently(raw_messages, "msg_value", only(RAW_EVENT, "event_id"))
    return decoded.where("event_id IS NULL").select(
        *raw_messages.columns, reason.alias("reason")
    )


def count_outcomes(messages: DataFrame, payload: Payload) -> DataFrame:
    """Count messages per partition by strict decoding outcome: skipped (by reason), defaulted or complete."""
    text = F.col("msg_value").cast("string")
    has_null = F.expr(" OR ".join(f"{name} IS NULL" for name in columns(payload)))
    missing_fields = F.array_except(
        F.lit([field.json_name for field in payload]), F.json_object_keys(text)
    )
    outcome = (
        F.when(is_blank(text), "blank")
        .when(~F.col("is_object"), "not_object")
        .when(~F.col("is_readable"), "mistyped")
        .when(has_null & (F.size(missing_fields) > 0), "defaulted")
        .otherwise("complete")
    )
    return (
        decode_strictly(messages, "msg_value", payload)
        .groupBy("partition_id", outcome.alias("outcome"))
        .agg(
            F.expr("count(*) AS messages"),
            F.expr("min(msg_offset) AS first_offset"),
            F.expr("max(msg_offset) AS last_offset"),
        )
    )


def profile_fields(messages: DataFrame, payload: Payload = RAW_EVENT) -> DataFrame:
    """Profile top-level fields by JSON type, and flag those included in the ``payload`` schema.

    Values are parsed as strings, which makes ``"1"`` and ``1`` indistinguishable. Every JSON string,
    including keys, is therefore prefixed with ``s`` so that a value's first character identifies its type.
    """
    tagged_json = F.regexp_replace("shape", _JSON_STRING, '"s$1"')
    json_type_expr = """CASE left(value, 1) WHEN 's' THEN 'string' WHEN '{' THEN 'object' WHEN '[' THEN 'array'
        WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE IF(value IS NULL, 'null', 'number') END"""
    return (
        _count_shapes(messages)
        .withColumn(
            "parsed",
            evaluate_once(parse_strict_json(tagged_json, "map<string, string>")),
        )
        .withColumn("last_first", F.reverse(F.map_entries(get_parsed_value("parsed"))))
        .selectExpr("*", "explode(array_distinct(last_first.key)) AS name")
        .withColumn(
            "value",
            F.expr("last_first.value[array_position(last_first.key, name) - 1]"),
        )
        .groupBy(
            F.expr("substring(name, 2) AS field_name"),
            F.expr(f"{json_type_expr} AS json_kind"),
        )
        .agg(
            F.expr("sum(messages) AS messages"),
            F.expr("min(first_seen) AS first_seen"),
            F.expr("max(last_seen) AS last_seen"),
        )
        .withColumn(
            "is_read", F.col("field_name").isin([field.json_name for field in payload])
        )
    )


def _count_shapes(messages: DataFrame) -> DataFrame:
    """Count messages by ``shape``: the JSON text with simple values masked, leaving few distinct strings to parse.

    Masking preserves field names, value types and whether the JSON is valid.
    """
    text = F.try_validate_utf8(F.col("msg_value").cast("string"))
    shape = F.regexp_replace(
        F.regexp_replace(text, _PLAIN_TEXT_VALUE, '":""'), _PLAIN_NUMBER_VALUE, '":0'
    )
    return messages.groupBy(shape.alias("shape")).agg(
        F.expr("count(*) AS messages"),
        F.expr("min(msg_time) AS first_seen"),
        F.expr("max(msg_time) AS last_seen"),
    )


def raw_reject_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine the raw messages rejected at ingestion, and list them with their rejection reasons."""
    quarantine_path = target or make_unique_path(spark, "quarantine")
    find_rejected_messages(
        read_table_for_parsing(spark, data_dir, "raw_topic")
    ).write.parquet(quarantine_path)
    quarantined = spark.read.schema(f"{MESSAGE_SCHEMA}, reason string").parquet(
        quarantine_path
    )
    return quarantined.selectExpr(
        "partition_id",
        "msg_offset",
        "msg_time",
        "reason",
        "length(msg_value) AS value_bytes",
    )


def consumer_skip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many clean and alert messages the read model skips or fills with defaults, per partition."""
    payloads = {"clean_topic": CLEAN_EVENT, "alert_topic": ALERT}
    counts = {
        name: count_outcomes(
            read_table_for_parsing(spark, data_dir, name), payloads[name]
        )
        for name in payloads
    }
    return labelled_union("source", counts)


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in raw telemetry: observed fields, their JSON types, and which are ignored."""
    return profile_fields(read_table_for_parsing(spark, data_dir, "raw_topic"))
