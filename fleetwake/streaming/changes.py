"""Change feeds derived by comparing each accepted report with the previous one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.functions.geo import (
    course_error,
    is_valid_position,
    max_plausible_distance_meters,
)
from fleetwake.functions.rules import status
from fleetwake.functions.times import seconds_between
from fleetwake.plans.readings import CONTACT_GAP_SECONDS
from fleetwake.schemas import ARRIVAL_ORDER
from fleetwake.sources.batch_table import BatchTable
from fleetwake.sources.messages import rover_reports
from fleetwake.sources.tables import stream_table
from fleetwake.streaming.arrivals import for_each_accepted, latest_report_table
from fleetwake.streaming.job import StreamJob

_EVENT_SCHEMA = "rover_id string, event_time timestamp, event_id string"
STATUS_CHANGE_SCHEMA = (
    f"{_EVENT_SCHEMA}, old_status string, new_status string, changed_at timestamp"
)
JUMP_SCHEMA = (
    f"{_EVENT_SCHEMA}, previous_event_id string, elapsed_seconds double, miss_m double"
)


def feed_status_changes(job: StreamJob, clean_messages: DataFrame) -> BatchTable:
    """Append a row for each rover's initial status and every subsequent status change."""
    changes = job.table("status_changes", STATUS_CHANGE_SCHEMA)
    reports = rover_reports(clean_messages).select(
        "rover_id", "event_time", "event_id", *ARRIVAL_ORDER, status().alias("status")
    )

    def write_changes(accepted: DataFrame, batch_id: int) -> None:
        changed = accepted.where("status IS DISTINCT FROM previous.status").selectExpr(
            "*",
            "previous.status AS old_status",
            "status AS new_status",
            "msg_time AS changed_at",
        )
        changes.commit(changed, batch_id)

    for_each_accepted(
        job,
        "status_changes",
        reports,
        latest_report_table(job, "status_changes", reports),
        write_changes,
    )
    return changes


def flag_impossible_jumps(job: StreamJob, clean_messages: DataFrame) -> BatchTable:
    """Append reports that deviate from the dead-reckoned position by more than any turn could explain."""
    jumps = job.table("impossible_jumps", JUMP_SCHEMA)
    motion_cols = [
        "latitude",
        "longitude",
        "heading_degrees",
        "speed_meters_per_second",
    ]
    reports = (
        rover_reports(clean_messages)
        .where(
            F.expr(
                "heading_degrees IS NOT NULL AND speed_meters_per_second IS NOT NULL"
            )
            & is_valid_position()
        )
        .selectExpr("rover_id", "event_time", "event_id", *ARRIVAL_ORDER, *motion_cols)
    )

    def write_jumps(accepted: DataFrame, batch_id: int) -> None:
        elapsed = F.col("elapsed_seconds")
        flagged = (
            accepted.withColumn(
                "elapsed_seconds", seconds_between("previous.event_time", "event_time")
            )
            .withColumn("miss_m", F.hypot(*course_error("previous", elapsed)))
            .where(
                (elapsed <= CONTACT_GAP_SECONDS)
                & (F.col("miss_m") > max_plausible_distance_meters(elapsed))
            )
            .withColumn("previous_event_id", F.col("previous.event_id"))
        )
        jumps.commit(flagged, batch_id)

    for_each_accepted(
        job,
        "impossible_jumps",
        reports,
        latest_report_table(job, "impossible_jumps", reports),
        write_jumps,
    )
    return jumps


def status_change_stream(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Build a rover status change feed so dashboards can receive updates without polling."""
    with StreamJob.once(spark, "status-changes", home) as job:
        changes = feed_status_changes(job, stream_table(spark, data_dir, "clean_topic"))
    return changes.read()


def impossible_jump_stream(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Return streamed events whose position is inconsistent with the previous position, speed and heading."""
    with StreamJob.once(spark, "live-jumps", home) as job:
        jumps = flag_impossible_jumps(job, stream_table(spark, data_dir, "clean_topic"))
    return jumps.read()
