"""Streaming deduplication of redelivered raw events with bounded memory."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from fleetwake.operators.winners import first_per_key
from fleetwake.schemas import ARRIVAL_ORDER, ARRIVAL_SCHEMA, RAW_EVENT, columns, to_ddl
from fleetwake.sources.batch_table import BatchTable
from fleetwake.sources.messages import parse_raw_events
from fleetwake.sources.tables import stream_table
from fleetwake.sources.topics import FolderTopic
from fleetwake.streaming.clock import is_within_clock_tolerance, in_batch_time_range
from fleetwake.streaming.job import StreamJob
from fleetwake.workspace import cached

# An ID reused with a different event time is treated as a distinct event.
EVENT_KEY = ["event_time", "event_id"]


class DeduplicatedEvents(NamedTuple):
    """Deduplicated events, plus a side output of unmodified messages with an invalid event time."""

    events: BatchTable
    set_aside: FolderTopic

    def read(self) -> DataFrame:
        """Return the deduplicated events committed so far."""
        return self.events.read()


def deduplicate_events(job: StreamJob, raw_messages: DataFrame) -> DeduplicatedEvents:
    """Append the first occurrence of each event in the batch where it arrives.

    Duplicates share the original's event time, so each batch is anti-joined only with stored events in its time
    range, and no IDs are kept in memory. Messages with a missing or out-of-tolerance event time go to a side output.
    """
    schema = f"{to_ddl(RAW_EVENT)}, {ARRIVAL_SCHEMA}"
    result = DeduplicatedEvents(
        job.table("events", schema), FolderTopic(job.path("set_aside"))
    )

    def append_new_events(batch: DataFrame, batch_id: int) -> None:
        deduped = first_per_key(batch, EVENT_KEY, *ARRIVAL_ORDER)
        if result.events.is_unwritten(before=batch_id):
            result.events.commit(deduped, batch_id)
            return
        with cached(deduped):
            existing = result.events.read(before=batch_id).where(
                in_batch_time_range(deduped, "event_time")
            )
            result.events.commit(
                deduped.join(existing, EVENT_KEY, "left_anti"), batch_id
            )

    valid_events = (
        parse_raw_events(raw_messages)
        .where(is_within_clock_tolerance())
        .select(*columns(RAW_EVENT), *ARRIVAL_ORDER)
    )
    job.for_each_batch("events", valid_events, append_new_events)
    quarantined = (
        parse_raw_events(raw_messages, "event_time")
        .where(~is_within_clock_tolerance())
        .select(raw_messages.columns)
    )
    job.start("set_aside", result.set_aside.stream_writer(quarantined))
    return result


def event_dedup_stream(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Deduplicate raw events by event ID and event time, within a bounded lateness."""
    with StreamJob.once(spark, "dedup", home) as job:
        result = deduplicate_events(job, stream_table(spark, data_dir, "raw_topic"))
    return result.read().select(
        "event_id", "event_time", "rover_id", "air_quality_index", "battery_percent"
    )
