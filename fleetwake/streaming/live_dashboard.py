"""Streaming dashboard: builds polls, counters, markers, the AQI trace and the alert panel from the topics.

The streams log only the writes visible to a poll: each rover's last accepted state before each poll, and the
latest alerts before it. Polls are computed from these logs, so the two topics are processed independently and
even the busiest rover has at most one row per poll.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwake.functions.air import aqi_band
from fleetwake.functions.display import (
    age_label,
    map_position,
    round_half_ceiling,
    status_class,
)
from fleetwake.functions.rules import LIFETIME_SECONDS, STALE_AFTER_SECONDS
from fleetwake.functions.times import (
    EPOCH,
    TimestampLike,
    ceil_time,
    floor_time,
    as_timestamp,
    add_seconds,
    time_grid,
)
from fleetwake.operators.lookups import broadcast_or_shuffle
from fleetwake.operators.winners import last_per_key
from fleetwake.plans.serving.alert_list import (
    DEFAULT_TAKE,
    format_alerts,
    get_recent_alerts,
    serve_alerts,
    drop_expired_alerts,
)
from fleetwake.plans.serving.dashboard import count_statuses, build_trace_dots
from fleetwake.plans.serving.fleet_view import to_served_states
from fleetwake.plans.serving.state import reports_to_states
from fleetwake.schemas import (
    ALERT,
    ARRIVAL_ORDER,
    ARRIVAL_SCHEMA,
    ROVER_STATE,
    columns,
    to_ddl,
)
from fleetwake.sources.files import publishing
from fleetwake.sources.tables import (
    STORE_DUMP_TIME,
    read_table,
    stream_table,
    table_path,
)
from fleetwake.streaming.clock import filter_arrived_by
from fleetwake.streaming.expiry import keep_expiring_state
from fleetwake.streaming.job import StreamJob
from fleetwake.streaming.read_model import (
    start_alert_stores,
    filter_unexpired_collection,
)
from fleetwake.workspace import checkpoint_to_parquet, make_unique_path

POLL_SECONDS = 2


@dataclass(frozen=True)
class PollingSchedule:
    """Dashboard poll times, at multiples of ``poll_seconds`` in Unix time, with the TTL and staleness threshold."""

    last_poll: TimestampLike
    first_poll: TimestampLike = EPOCH
    poll_seconds: float = POLL_SECONDS
    lifetime_seconds: float = LIFETIME_SECONDS
    stale_after_seconds: float = STALE_AFTER_SECONDS

    def last(self) -> Column:
        """Return the time of the last poll."""
        return floor_time(as_timestamp(self.last_poll), self.poll_seconds)

    def first_to_see(self) -> Column:
        """Return the time of the first poll at or after the row's ``msg_time``."""
        return ceil_time("msg_time", self.poll_seconds)

    def between(self, start: Column, end: Column) -> Column:
        """Explode to one row per poll from ``start`` (inclusive) to ``end`` (exclusive)."""
        start = F.greatest(start, as_timestamp(self.first_poll))
        end = F.least(end, add_seconds(self.last(), self.poll_seconds))
        return F.explode(time_grid(start, end, self.poll_seconds)).alias("poll_time")


class StateLog:
    """Log of the rover states that are visible at poll times."""

    def __init__(self, job: StreamJob, schedule: PollingSchedule):
        schema = f"{to_ddl(ROVER_STATE)}, seen_from timestamp, expires_at timestamp, batch bigint"
        self._table = job.table("state_log", schema)
        self._polling = schedule

    def commit(self, accepted_reports: DataFrame, batch_id: int) -> None:
        """Log the batch's last accepted report per rover and poll interval."""
        reports = accepted_reports.withColumns(
            {"seen_from": self._polling.first_to_see(), "batch": F.lit(batch_id)}
        )
        latest_reports = last_per_key(
            reports, ["rover_id", "seen_from"], *ARRIVAL_ORDER
        )
        self._table.commit(
            reports_to_states(latest_reports, "seen_from", "expires_at", "batch"),
            batch_id,
        )

    def polls(self) -> DataFrame:
        """Return the fleet snapshot at each poll, in the ``dashboard_polls`` schema."""
        states = self._table.read().where(
            F.col("expires_at") > as_timestamp(self._polling.first_poll)
        )
        replaced_at = F.lead("seen_from").over(
            Window.partitionBy("rover_id").orderBy("seen_from", "batch")
        )
        intervals = states.withColumn("until", F.least(replaced_at, "expires_at"))
        snapshots = intervals.select(
            self._polling.between(F.col("seen_from"), F.col("until")), *states.columns
        )
        served_states = to_served_states(
            snapshots, F.col("poll_time"), self._polling.stale_after_seconds
        )
        return served_states.select("poll_time", *columns(ROVER_STATE))


class AlertLog:
    """Log of the alerts that are visible in the panel at poll times."""

    def __init__(self, job: StreamJob, schedule: PollingSchedule):
        self._table = job.table("alert_log", f"{to_ddl(ALERT)}, {ARRIVAL_SCHEMA}")
        self._polling = schedule

    def commit(self, alerts: DataFrame, batch_id: int) -> None:
        """Log the batch's last ``DEFAULT_TAKE`` alerts per poll interval. Each task applies the limit locally first."""
        newest_first = Window.partitionBy(self._polling.first_to_see()).orderBy(
            *map(F.desc, ARRIVAL_ORDER)
        )
        ranked = alerts.withColumn("rank", F.row_number().over(newest_first))
        self._table.commit(ranked.where(F.col("rank") <= DEFAULT_TAKE), batch_id)

    def panel(self) -> DataFrame:
        """Return the alert panel rows as of the last poll."""
        poll_time = self._polling.last()
        recent = get_recent_alerts(filter_arrived_by(self._table.read(), poll_time))
        recent = drop_expired_alerts(
            recent.withColumn(
                "expires_at", add_seconds("msg_time", self._polling.lifetime_seconds)
            )
        )
        return format_alerts(
            serve_alerts(filter_unexpired_collection(recent, poll_time)), poll_time
        )

    def top_alerts(self) -> DataFrame:
        """Return ``poll_time, top_alert_id`` for each poll with a non-empty alert panel.

        A panel's lookback is bounded by one TTL per entry, so alerts are partitioned into periods of that length
        and processed in parallel. Each period uses its own alerts and those of the previous period.
        """
        ttl = self._polling.lifetime_seconds
        lookback = DEFAULT_TAKE * ttl
        period_start = floor_time("msg_time", lookback)
        alerts = self._table.read().where(
            F.col("msg_time")
            >= add_seconds(as_timestamp(self._polling.first_poll), -lookback)
        )
        period_window = Window.partitionBy("period").orderBy(*ARRIVAL_ORDER)
        # "life" is the list's generation: alerts pushed after an expiry outrank all earlier ones.
        sort_key = F.struct("life", "event_time", *ARRIVAL_ORDER, "alert_id")
        top_alert = F.max(sort_key).over(period_window.rowsBetween(1 - DEFAULT_TAKE, 0))
        valid_until = F.least(
            F.lead("msg_time").over(period_window),
            add_seconds("msg_time", ttl),
            add_seconds("period", lookback),
        )
        return (
            alerts.withColumn(
                "period",
                F.explode(F.array(period_start, add_seconds(period_start, lookback))),
            )
            .withColumn(
                "revives",
                F.col("msg_time")
                >= add_seconds(F.lag("msg_time").over(period_window), ttl),
            )
            .withColumn("life", F.count_if("revives").over(period_window))
            .withColumns({"top_alert_id": top_alert.alert_id, "until": valid_until})
            .select(
                self._polling.between(F.greatest("msg_time", "period"), F.col("until")),
                "top_alert_id",
            )
        )


class LiveDashboard:
    """Maintains the state and alert logs from both topics and builds the dashboard's polls from them."""

    def __init__(
        self,
        job: StreamJob,
        clean_messages: DataFrame,
        alert_messages: DataFrame,
        schedule: PollingSchedule,
    ):
        self._spark, self._polling = job.spark, schedule
        self._states = StateLog(job, schedule)
        self._alerts = AlertLog(job, schedule)
        keep_expiring_state(
            job,
            clean_messages,
            schedule.lifetime_seconds,
            on_accept=self._states.commit,
        )
        start_alert_stores(job, alert_messages, self._alerts)

    def deliver(self, target: str) -> DataFrame:
        """Publish ``dashboard_polls``, and the last poll's ``alert_panel`` and ``aqi_trace``, as a new data folder.

        Returns the display fields per poll and rover, joined with that poll's counters and top alert.
        """
        with publishing(self._spark, target) as folder:
            self._states.polls().write.parquet(table_path(folder, "dashboard_polls"))
            trace = build_trace_dots(read_table(self._spark, folder, "dashboard_polls"))
            trace.write.parquet(table_path(folder, "aqi_trace"))
            self._alerts.panel().write.parquet(table_path(folder, "alert_panel"))
        polls = read_table(self._spark, target, "dashboard_polls")
        poll_summaries = checkpoint_to_parquet(
            count_statuses(polls).join(self._alerts.top_alerts(), "poll_time", "left")
        )
        return polls.join(broadcast_or_shuffle(poll_summaries), "poll_time").select(
            "poll_time",
            "rover_id",
            "last_event_id",
            *map_position(),
            status_class().alias("status_class"),
            aqi_band().alias("aqi_band"),
            round_half_ceiling("heading_degrees").alias("heading"),
            age_label("last_seen_utc", "poll_time").alias("seen_label"),
            *poll_summaries.columns[1:],
        )


def live_dashboard_stream(
    spark: SparkSession,
    data_dir: str,
    last_poll: TimestampLike = STORE_DUMP_TIME,
    first_poll: TimestampLike = EPOCH,
    poll_seconds: float = POLL_SECONDS,
    lifetime_seconds: float = LIFETIME_SECONDS,
    stale_after_seconds: float = STALE_AFTER_SECONDS,
    home: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Build the full dashboard at each poll from the streamed states and alerts."""
    schedule = PollingSchedule(
        last_poll, first_poll, poll_seconds, lifetime_seconds, stale_after_seconds
    )
    with StreamJob.once(spark, "live-dashboard", home) as job:
        streams = (
            stream_table(spark, data_dir, name)
            for name in ("clean_topic", "alert_topic")
        )
        dashboard = LiveDashboard(job, *streams, schedule)
    return dashboard.deliver(target or make_unique_path(spark, "dashboard"))
