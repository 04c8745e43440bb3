"""Detect message loss from gaps in broker offsets and rover sequence numbers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwake.functions.geo import map_cell
from fleetwake.operators.ordered import with_previous
from fleetwake.operators.timeline import Timeline
from fleetwake.operators.unions import labelled_union
from fleetwake.plans.readings import positions, readings, with_previous_reading
from fleetwake.sources.tables import read_lake_table, read_table


def audit_offsets(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Report offset gaps, out-of-order timestamps and load share for each topic partition."""
    messages = labelled_union("source", topics)
    key_stats = (
        with_previous(
            messages,
            Timeline.of(messages, ["source", "partition_id"], ["msg_offset"]),
            "msg_time",
        )
        .groupBy("source", "partition_id", "msg_key")
        .agg(
            F.expr("count(*) AS key_messages"),
            F.expr("min(msg_offset) AS low"),
            F.expr("max(msg_offset) AS high"),
            F.expr("count_if(msg_offset - 1 > previous.msg_offset) AS gaps"),
            F.expr("count_if(msg_time < previous.msg_time) AS time_reversals"),
        )
    )
    partition_stats = key_stats.groupBy("source", "partition_id").agg(
        F.expr("sum(key_messages) AS messages"),
        F.expr("min(low) AS first_offset"),
        F.expr("max(high) AS last_offset"),
        F.expr("max(high) - min(low) + 1 - sum(key_messages) AS missing_offsets"),
        F.expr("sum(gaps) AS gaps"),
        F.expr("sum(time_reversals) AS time_reversals"),
        F.expr("max(IF(msg_key IS NULL, 0, key_messages)) AS top_key_messages"),
    )
    return partition_stats.withColumn(
        "load_share",
        F.col("messages") / F.sum("messages").over(Window.partitionBy("source")),
    )


def audit_sequences(lake: DataFrame) -> DataFrame:
    """Count sequence number gaps (lost reports), decreases (restarts) and repeats (stalls) per rover."""
    series = readings(lake.where("sequence_no IS NOT NULL"), "sequence_no")
    return (
        with_previous_reading(series, "sequence_no")
        .selectExpr(
            "rover_id", "CAST(sequence_no AS bigint) - previous.sequence_no AS step"
        )
        .groupBy("rover_id")
        .agg(
            F.expr("count(*) AS readings"),
            F.expr("count_if(step > 1) AS gaps"),
            F.expr("sum(IF(step > 1, step - 1, 0)) AS missing_reports"),
            F.expr("count_if(step < 0) AS restarts"),
            F.expr("count_if(step = 0) AS stalls"),
        )
        .withColumn(
            "loss_rate", F.expr("missing_reports / (missing_reports + readings)")
        )
    )


def find_dead_spots(lake: DataFrame) -> DataFrame:
    """Find map cells with lost reports, attributing each loss to the rover's last position before the gap."""
    series = positions(lake.where("sequence_no IS NOT NULL"), "sequence_no")
    skipped_expr = (
        "greatest(CAST(sequence_no AS bigint) - previous.sequence_no - 1, 0) AS skipped"
    )
    return (
        with_previous_reading(series, "latitude", "longitude", "sequence_no")
        .where("previous IS NOT NULL")
        .selectExpr("rover_id", "previous.latitude", "previous.longitude", skipped_expr)
        .groupBy(*map_cell())
        .agg(
            F.expr("count(*) AS steps"),
            F.expr("count_if(skipped > 0) AS dropouts"),
            F.expr("sum(skipped) AS missing_reports"),
            F.expr(
                "count(DISTINCT IF(skipped > 0, rover_id, NULL)) AS rovers_affected"
            ),
        )
        .where("dropouts > 0")
        .withColumn("loss_rate", F.expr("missing_reports / (missing_reports + steps)"))
    )


def signal_dead_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message loss by map cell, to distinguish poor radio coverage from faulty rovers."""
    return find_dead_spots(read_lake_table(spark, data_dir))


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the raw, clean and alert topics for missing offsets, out-of-order timestamps and partition skew."""
    topic_names = ("raw_topic", "clean_topic", "alert_topic")
    return audit_offsets(
        {name: read_table(spark, data_dir, name) for name in topic_names}
    )


def sequence_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each rover's lost reports and restarts from its sequence numbers."""
    return audit_sequences(read_lake_table(spark, data_dir))
