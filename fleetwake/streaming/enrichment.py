"""Enrich each alert with the heading, speed and liveness of its matching clean event.

A stream-stream join would pair every duplicate of an alert with every duplicate of its event, and would
delay unmatched alerts until the watermark passes. Instead, each batch runs an as-of join against the
stored messages in its time range: an alert is emitted immediately and updated if its event arrives
later. Messages are never evicted, because a partition that has not been read yet may contain a match.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.functions.common import struct_of
from fleetwake.functions.times import MINUTE, seconds_to_micros
from fleetwake.operators.as_of import as_of_join
from fleetwake.operators.lookups import broadcast_or_shuffle
from fleetwake.schemas import (
    ARRIVAL_ORDER,
    ARRIVAL_SCHEMA,
    CLEAN_EVENT,
    columns,
    to_ddl,
    only,
)
from fleetwake.sources.batch_table import BatchTable
from fleetwake.sources.messages import clean_events, published_alerts
from fleetwake.sources.tables import stream_table
from fleetwake.streaming.clock import in_batch_time_range
from fleetwake.streaming.job import StreamJob
from fleetwake.workspace import cached

MATCH_WINDOW_SECONDS = 5 * MINUTE

_ENRICHMENT_FIELDS = only(
    CLEAN_EVENT, "heading_degrees", "speed_meters_per_second", "is_alive", "sequence_no"
)
_MATCHES_SCHEMA = f"partition_id bigint, msg_offset bigint, alert_id string, match struct<{ARRIVAL_SCHEMA}, {to_ddl(_ENRICHMENT_FIELDS)}>"


class EnrichedAlerts(NamedTuple):
    """The best match found so far for each alert message."""

    matches: BatchTable

    def read(self) -> DataFrame:
        """Return one row per alert message, with the event's fields populated when ``is_matched`` is true."""
        enrichment_cols = (f"match.{name}" for name in columns(_ENRICHMENT_FIELDS))
        return self.matches.read().selectExpr(
            "* EXCEPT (match)", "match IS NOT NULL AS is_matched", *enrichment_cols
        )


def enrich_alerts(
    job: StreamJob,
    alert_messages: DataFrame,
    clean_messages: DataFrame,
    match_seconds: float = MATCH_WINDOW_SECONDS,
) -> EnrichedAlerts:
    """Join each alert to the earliest arrival of its clean event within ``match_seconds`` before or after it."""
    event_id = F.expr("nullif(event_id, '') AS event_id")
    alerts = published_alerts(alert_messages).select(
        *ARRIVAL_ORDER, event_id, "alert_id"
    )
    match_struct = struct_of(*ARRIVAL_ORDER, *columns(_ENRICHMENT_FIELDS))
    events = clean_events(clean_messages).select(
        *ARRIVAL_ORDER, event_id, match_struct.alias("match")
    )
    combined = alerts.unionByName(
        events.where("event_id IS NOT NULL"), allowMissingColumns=True
    )
    history = job.table("recent_messages", combined.schema.toDDL())
    matches = job.table("alert_matches", _MATCHES_SCHEMA, _get_earliest_matches)
    tolerance_micros = seconds_to_micros(match_seconds)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            candidates = history.read(before=batch_id)
            if not history.is_unwritten(before=batch_id):
                in_window = candidates.where(
                    in_batch_time_range(batch, "msg_time", match_seconds)
                )
                candidates = in_window.join(
                    broadcast_or_shuffle(batch.select("event_id").distinct()),
                    "event_id",
                    "left_semi",
                )
            matches.commit(
                _match_alerts_to_events(
                    batch.unionByName(candidates), tolerance_micros
                ),
                batch_id,
            )
            history.commit(batch, batch_id)

    job.for_each_batch("alert_matches", combined, process_batch)
    return EnrichedAlerts(matches)


def _match_alerts_to_events(messages: DataFrame, tolerance_micros: int) -> DataFrame:
    """Match each alert in ``messages`` to its earliest event within ``tolerance_micros`` before or after it."""
    with_sort_key = messages.selectExpr(
        "*",
        f"IF(match IS NULL, {tolerance_micros}, 0) - unix_micros(msg_time) AS countdown",
    )
    return as_of_join(
        with_sort_key, ["event_id"], "countdown", 2 * tolerance_micros, "match"
    )


def _get_earliest_matches(matches: DataFrame) -> DataFrame:
    return matches.groupBy("partition_id", "msg_offset", "alert_id").agg(
        F.expr("min(match) AS match")
    )


def alert_enrichment_stream(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Join the alert stream with the clean event stream to add the fields that alerts lack."""
    with StreamJob.once(spark, "enrichment", home) as job:
        alerts, events = (
            stream_table(spark, data_dir, name)
            for name in ("alert_topic", "clean_topic")
        )
        enriched = enrich_alerts(job, alerts, events)
    return enriched.read()
