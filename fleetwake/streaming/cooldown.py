"""Throttle high-volume per-event alerts into rate-limited notices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.functions.times import MINUTE, seconds_to_micros
from fleetwake.operators.chain import mark_accepted_rows
from fleetwake.operators.timeline import Timeline
from fleetwake.operators.winners import first_per_key
from fleetwake.schemas import ARRIVAL_ORDER
from fleetwake.sources.batch_table import BatchTable
from fleetwake.sources.messages import published_alerts
from fleetwake.sources.tables import stream_table
from fleetwake.streaming.arrivals import (
    arrival_timeline,
    for_each_settled_batch,
    carrying_over,
)
from fleetwake.streaming.job import StreamJob
from fleetwake.workspace import cached

COOLDOWN_SECONDS = MINUTE
NOTICE_SCHEMA = "rover_id string, alert_type string, notified_at timestamp, alert_id string, suppressed_before bigint"

_ALERT_KEY = ("rover_id", "alert_type")
_OPEN_PERIOD_SCHEMA = (
    "rover_id string, alert_type string, msg_time timestamp, alerts bigint"
)


def send_notices(
    job: StreamJob,
    alert_messages: DataFrame,
    cooldown_seconds: float = COOLDOWN_SECONDS,
) -> BatchTable:
    """Append at most one notice per cooldown period for each rover and alert type.

    Suppressed alerts are counted and reported with the next notice; they do not extend the cooldown.
    """
    notices = job.table("notices", NOTICE_SCHEMA)
    open_periods = job.upsert_table("open_cooldowns", _OPEN_PERIOD_SCHEMA, _ALERT_KEY)
    cooldown_micros = seconds_to_micros(cooldown_seconds)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        alert_counts = first_per_key(
            batch,
            ["msg_time", *_ALERT_KEY],
            *ARRIVAL_ORDER,
            totals=[F.expr("count(*) AS alerts")],
        )
        timeline = arrival_timeline(batch, _ALERT_KEY).spaced(cooldown_micros)
        with (
            carrying_over(alert_counts, open_periods, _ALERT_KEY, batch_id) as rows,
            cached(
                _aggregate_cooldown_periods(rows, timeline, cooldown_micros)
            ) as periods,
        ):
            new_notices = periods.where("closed_by IS NOT NULL").selectExpr(
                *_ALERT_KEY,
                "closed_by.*",
                "greatest(alerts - 1, 0) AS suppressed_before",
            )
            notices.commit(new_notices, batch_id)
            open_periods.commit(
                periods.where("closed_by IS NULL").withColumnRenamed(
                    "opened_at", "msg_time"
                ),
                batch_id,
            )

    alerts = (
        published_alerts(alert_messages)
        .selectExpr(*_ALERT_KEY, "alert_id", *ARRIVAL_ORDER)
        .dropna(subset=_ALERT_KEY)
    )
    for_each_settled_batch(job, "notices", alerts, process_batch)
    return notices


def _aggregate_cooldown_periods(
    alert_counts: DataFrame, timeline: Timeline, cooldown_micros: int
) -> DataFrame:
    """Return one row per period between notices, with its ``alerts`` count and ``closed_by`` notice.

    Each row adds its alert count to the period containing it, and a new notice also closes the previous
    period. A key's first notice closes an empty period with a null ``opened_at``.
    """
    contributions_expr = """stack(2,
        IF(is_accepted, msg_time, anchor_time), alerts, NULL,
        anchor_time, 0L, IF(is_accepted AND is_new, struct(msg_time AS notified_at, alert_id), NULL)
    ) AS (opened_at, alerts, closed_by)"""
    return (
        mark_accepted_rows(alert_counts, timeline, cooldown_micros)
        .selectExpr(*_ALERT_KEY, contributions_expr)
        .where("alerts > 0 OR closed_by IS NOT NULL")
        .groupBy(*_ALERT_KEY, "opened_at")
        .agg(F.expr("sum(alerts) AS alerts"), F.expr("max(closed_by) AS closed_by"))
    )


def alert_cooldown_stream(
    spark: SparkSession,
    data_dir: str,
    cooldown_seconds: float = COOLDOWN_SECONDS,
    home: str | None = None,
) -> DataFrame:
    """Return at most one notice per cooldown period (one minute by default) for each rover and alert type."""
    with StreamJob.once(spark, "cooldown", home) as job:
        notices = send_notices(
            job, stream_table(spark, data_dir, "alert_topic"), cooldown_seconds
        )
    return notices.read()
