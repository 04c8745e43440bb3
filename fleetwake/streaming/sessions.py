"""Event-time sessionization of each rover's reports."""

from functools import partial

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from fleetwake.functions.times import floor_time, seconds_to_micros, micros_between
from fleetwake.plans.readings import CONTACT_GAP_SECONDS
from fleetwake.sources.batch_table import BatchTable
from fleetwake.sources.messages import clean_events
from fleetwake.sources.tables import stream_table
from fleetwake.streaming.clock import is_within_clock_tolerance
from fleetwake.streaming.job import StreamJob


def keep_sessions(
    job: StreamJob, clean_messages: DataFrame, gap_seconds: float = CONTACT_GAP_SECONDS
) -> BatchTable:
    """Group each rover's reports into sessions in which consecutive reports are at most ``gap_seconds`` apart.

    Each batch commits the sessions of its own reports, and the table merges overlapping or adjacent ones,
    so a report can extend or merge sessions however late it is read.
    """
    reports = clean_events(clean_messages).where(
        F.isnotnull("rover_id") & is_within_clock_tolerance()
    )
    single_report_sessions = reports.selectExpr(
        "rover_id",
        "event_time AS session_start",
        "event_time AS session_end",
        "1L AS messages",
        "battery_percent AS min_battery",
        "air_quality_index AS max_aqi",
    )
    merge_sessions = partial(_merge_adjacent_sessions, gap_seconds=gap_seconds)
    sessions = job.table(
        "sessions", single_report_sessions.schema.toDDL(), merge_sessions
    )

    def commit_sessions(batch_df: DataFrame, batch_id: int) -> None:
        # Reports in the same gap-sized bucket share a session, so pre-aggregating bounds the rows of even a hot key.
        partial_sessions = _aggregate_sessions(
            batch_df.groupBy(
                "rover_id", floor_time("session_start", gap_seconds).alias("part")
            )
        )
        sessions.commit(merge_sessions(partial_sessions), batch_id)

    job.for_each_batch("sessions", single_report_sessions, commit_sessions)
    return sessions


def _merge_adjacent_sessions(sessions: DataFrame, gap_seconds: float) -> DataFrame:
    rover_window = Window.partitionBy("rover_id").orderBy("session_start")
    previous_end = F.max("session_end").over(
        rover_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = sessions.withColumn(
        "opens",
        micros_between(previous_end, "session_start") > seconds_to_micros(gap_seconds),
    )
    return _aggregate_sessions(
        flagged.withColumn("part", F.count_if("opens").over(rover_window)).groupBy(
            "rover_id", "part"
        )
    )


def _aggregate_sessions(grouped_sessions: GroupedData) -> DataFrame:
    return grouped_sessions.agg(
        F.expr("min(session_start) AS session_start"),
        F.expr("max(session_end) AS session_end"),
        F.expr("sum(messages) AS messages"),
        F.expr("min(min_battery) AS min_battery"),
        F.expr("max(max_aqi) AS max_aqi"),
    ).drop("part")


def rover_session_stream(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Sessionize each rover's streamed reports and return all sessions, including open ones."""
    with StreamJob.once(spark, "sessions", home) as job:
        sessions = keep_sessions(job, stream_table(spark, data_dir, "clean_topic"))
    return sessions.read()
