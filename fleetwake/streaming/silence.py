"""Streaming detection of rover silences: when a rover stops reporting and when it recovers."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.functions.rules import STALE_AFTER_SECONDS, is_stale, status
from fleetwake.functions.times import TimestampLike, as_timestamp, add_seconds
from fleetwake.schemas import ARRIVAL_ORDER
from fleetwake.sources.batch_table import BatchTable
from fleetwake.sources.messages import rover_reports
from fleetwake.sources.tables import STORE_DUMP_TIME, stream_table
from fleetwake.streaming.arrivals import for_each_accepted, latest_report_table
from fleetwake.streaming.clock import filter_arrived_by, max_arrival_time
from fleetwake.streaming.job import StreamJob
from fleetwake.workspace import cached

SILENCE_SCHEMA = "rover_id string, last_seen_utc timestamp, stale_at timestamp, recovered_at timestamp"


class SilenceTracker(NamedTuple):
    """Tables of ``ended`` silences, silences ``ongoing`` as of the last batch, and each rover's ``latest`` report."""

    ended: BatchTable
    ongoing: BatchTable
    latest: BatchTable
    stale_after_seconds: float

    def read(self, as_of: TimestampLike | None = None) -> DataFrame:
        """Return all silences. Pass ``as_of`` to advance the clock past the last batch when the topic is idle."""
        ongoing = (
            self.ongoing.read()
            if as_of is None
            else self.ongoing_at(self.latest.read(), as_timestamp(as_of))
        )
        return self.ended.read().unionByName(ongoing)

    def ongoing_at(self, latest_reports: DataFrame, as_of: Column) -> DataFrame:
        """Return an ongoing silence for each rover whose last accepted report is stale at ``as_of``."""
        return self.gone_stale(
            latest_reports.withColumn("recovered_at", F.lit(None).cast("timestamp")),
            as_of,
        )

    def gone_stale(self, reports: DataFrame, as_of: Column) -> DataFrame:
        """Return a silence for each report that is stale at ``as_of``. ``stale_at`` never precedes the arrival time."""
        return reports.where(
            is_stale("event_time", as_of, self.stale_after_seconds)
        ).select(
            "rover_id",
            F.col("event_time").alias("last_seen_utc"),
            F.greatest(
                add_seconds("event_time", self.stale_after_seconds), "msg_time"
            ).alias("stale_at"),
            "recovered_at",
        )


def watch_for_silence(
    job: StreamJob,
    clean_messages: DataFrame,
    stale_after_seconds: float = STALE_AFTER_SECONDS,
) -> SilenceTracker:
    """Track silent rovers, except dead ones. Any rover's report advances the clock, so none can block detection."""
    reports = rover_reports(clean_messages).select(
        "rover_id", "event_time", *ARRIVAL_ORDER, status().alias("status")
    )
    tracker = SilenceTracker(
        job.table("ended_silences", SILENCE_SCHEMA),
        job.table("ongoing_silences", SILENCE_SCHEMA),
        latest_report_table(job, "silences", reports),
        stale_after_seconds,
    )

    def commit_silences(accepted_reports: DataFrame, batch_id: int) -> None:
        previous_reports = accepted_reports.selectExpr(
            "previous.*", "msg_time AS recovered_at"
        )
        tracker.ended.commit(
            tracker.gone_stale(previous_reports, F.col("recovered_at")), batch_id
        )
        with cached(tracker.latest.read()) as latest_reports:
            tracker.ongoing.replace(
                tracker.ongoing_at(latest_reports, max_arrival_time(latest_reports)),
                batch_id,
            )

    for_each_accepted(job, "silences", reports, tracker.latest, commit_silences)
    return tracker


def stale_rover_stream(
    spark: SparkSession,
    data_dir: str,
    as_of: TimestampLike = STORE_DUMP_TIME,
    home: str | None = None,
) -> DataFrame:
    """Return each rover's silences of over 30 seconds, with their recovery times, up to ``as_of``."""
    with StreamJob.once(spark, "silences", home) as job:
        tracker = watch_for_silence(
            job, filter_arrived_by(stream_table(spark, data_dir, "clean_topic"), as_of)
        )
    return tracker.read(as_of)
