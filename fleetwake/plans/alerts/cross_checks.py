"""Reconcile and enrich the alert topic using the clean topic. The two are written independently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.functions.common import struct_of
from fleetwake.functions.times import seconds_to_micros
from fleetwake.operators.as_of import as_of_join
from fleetwake.operators.winners import first_per_key
from fleetwake.schemas import ALERT, ARRIVAL_ORDER, columns
from fleetwake.sources.messages import (
    clean_events,
    from_records,
    published_alerts,
    derive_alerts,
    to_records,
)
from fleetwake.sources.tables import read_table_for_parsing
from fleetwake.sources.topics import FolderTopic, Topic
from fleetwake.workspace import checkpoint_to_parquet, make_unique_path

PRIOR_READING_SECONDS = 300


def reconcile(alert_messages: DataFrame, clean_messages: DataFrame) -> DataFrame:
    """Return alert IDs that are missing, unexpected or duplicated relative to the alerts derived from clean events."""
    expected_df = derive_alerts(clean_events(clean_messages)).selectExpr(
        "alert_id", "false AS is_published"
    )
    published_df = published_alerts(alert_messages).selectExpr(
        "alert_id", "true AS is_published"
    )
    verdict = (
        F.when(F.expr("published = 0"), "missing")
        .when(F.expr("expected = 0"), "unexpected")
        .when(F.expr("published > 1"), "repeated")
    )
    return (
        expected_df.unionByName(published_df)
        .where("alert_id IS NOT NULL")
        .groupBy("alert_id")
        .agg(
            F.expr("count_if(NOT is_published) AS expected"),
            F.expr("count_if(is_published) AS published"),
        )
        .withColumn("verdict", verdict)
        .where("verdict IS NOT NULL")
    )


def publish_missing(
    alert_messages: DataFrame, clean_messages: DataFrame, topic: Topic
) -> None:
    """Publish deduplicated alerts derived from clean events that are in neither ``alert_messages`` nor ``topic``.

    Their offsets are greater than all existing offsets in both sources.
    """
    spark = alert_messages.sparkSession
    if topic.exists(spark):
        alert_messages = alert_messages.unionByName(topic.read(spark))
    published_df = published_alerts(alert_messages).select("alert_id").distinct()
    expected_df = derive_alerts(clean_events(clean_messages)).where(
        "alert_id IS NOT NULL"
    )
    deduped_df = first_per_key(
        expected_df.selectExpr(*columns(ALERT), *ARRIVAL_ORDER),
        ["alert_id"],
        *ARRIVAL_ORDER
    )
    next_offset = alert_messages.selectExpr("zeroifnull(max(msg_offset) + 1)").first()[
        0
    ]
    missing_df = deduped_df.join(published_df, "alert_id", "left_anti").withColumn(
        "msg_offset", F.col("msg_offset") + next_offset
    )
    topic.publish(to_records(missing_df, ALERT))


def attach_prior_reading(
    alert_messages: DataFrame,
    clean_messages: DataFrame,
    lookback_seconds: float = PRIOR_READING_SECONDS,
) -> DataFrame:
    """As-of join each alert to its rover's latest strictly earlier reading, regardless of when that reading arrived."""
    alerts_df = published_alerts(alert_messages).selectExpr(
        "rover_id",
        "unix_micros(event_time) - 1 AS position",
        "partition_id",
        "msg_offset",
        "alert_id",
    )
    reading = struct_of(
        *ARRIVAL_ORDER, "event_id", "event_time", "air_quality_index", "battery_percent"
    ).alias("match")
    events_df = clean_events(clean_messages).select(
        "rover_id", F.expr("unix_micros(event_time) AS position"), reading
    )
    combined_df = checkpoint_to_parquet(
        alerts_df.unionByName(events_df, allowMissingColumns=True)
    )
    joined_df = as_of_join(
        combined_df,
        ["rover_id"],
        "position",
        seconds_to_micros(lookback_seconds) - 1,
        "match",
    )
    return joined_df.selectExpr(
        "partition_id",
        "msg_offset",
        "alert_id",
        "match.event_id AS prior_event_id",
        "match.event_time AS prior_time",
        "match.air_quality_index AS prior_aqi",
        "match.battery_percent AS prior_battery",
    )


def _read_alert_and_clean_topics(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table_for_parsing(spark, data_dir, name)
        for name in ("alert_topic", "clean_topic")
    ]


def alert_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the alert topic against the clean topic to find missing, unexpected and duplicate alerts."""
    return reconcile(*_read_alert_and_clean_topics(spark, data_dir))


def missing_alert_repair(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild missing alerts from their clean events, publish them and read them back."""
    topic = FolderTopic(target or make_unique_path(spark, "repaired-alerts"))
    publish_missing(*_read_alert_and_clean_topics(spark, data_dir), topic)
    return from_records(topic.read(spark), ALERT).selectExpr(
        "record_key", *columns(ALERT)
    )


def alert_prior_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each alert with the prior reading to distinguish sudden onsets from sustained conditions."""
    return attach_prior_reading(*_read_alert_and_clean_topics(spark, data_dir))
