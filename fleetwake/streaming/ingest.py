"""Ingest raw telemetry into clean events, the historical data lake and alerts.

The three outputs run as independent queries, so slow lake writes do not delay alerts. All three are
stateless and avoid shuffling their rows, so throughput scales with the number of partitions.
"""

import time
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.functions.rules import alert_type
from fleetwake.operators.unions import labelled_union
from fleetwake.schemas import (
    ALERT,
    ARRIVAL_ORDER,
    CLEAN_EVENT,
    RAW_EVENT,
    columns,
    only,
)
from fleetwake.sources import files
from fleetwake.sources.batch_table import BatchTable
from fleetwake.sources.lake import Lake, read_lake
from fleetwake.sources.messages import (
    from_records,
    is_event,
    lake_rows,
    derive_alerts,
    parse_raw_events,
    to_records,
)
from fleetwake.sources.tables import stream_table, get_archived_topic
from fleetwake.sources.topics import (
    ALERT_TOPIC,
    CLEAN_TOPIC,
    RAW_TOPIC,
    FolderTopic,
    KafkaTopic,
    Topic,
)
from fleetwake.streaming.job import StreamJob
from fleetwake.workspace import cached

_PROGRESS_SCHEMA = (
    "batch_id bigint, partition_id bigint, messages bigint, records bigint, "
    "first_offset bigint, last_offset bigint, duration_ms bigint, finished_at timestamp"
)


class OutputSpec(NamedTuple):
    """An output's transformation of accepted events, required input columns and row filter."""

    shape: Callable[[DataFrame], DataFrame]
    needed: Sequence[str]
    gives_row: Callable[[], Column] = lambda: F.lit(True)


OUTPUT_SPECS = {
    "clean": OutputSpec(
        lambda events: to_records(events, CLEAN_EVENT), columns(CLEAN_EVENT)
    ),
    "lake": OutputSpec(lake_rows, ["msg_key", "msg_value", *columns(RAW_EVENT)]),
    "alerts": OutputSpec(
        lambda events: to_records(derive_alerts(events), ALERT),
        columns(only(RAW_EVENT, *columns(ALERT))),
        gives_row=lambda: alert_type().isNotNull(),
    ),
}


def start_ingest(
    job: StreamJob,
    source: Topic = RAW_TOPIC,
    clean_topic: Topic = CLEAN_TOPIC,
    alert_topic: Topic = ALERT_TOPIC,
    lake_path: str | None = None,
    keep_progress: bool = False,
) -> None:
    """Start all three output queries. The lake defaults to the ``lake`` directory under ``job.home``.

    ``keep_progress`` records batch metrics, at the cost of one small Spark job per batch. It must be enabled
    on the first run in a given ``job.home``, and stays enabled afterwards.
    """
    sinks = {
        "clean": clean_topic,
        "lake": Lake(job.spark, lake_path or job.path("lake")),
        "alerts": alert_topic,
    }
    keep_progress = _resolve_progress_tracking(job, keep_progress)
    events = parse_raw_events(messages := source.read_stream(job.spark))
    for name, sink in sinks.items():
        direct_source = resolve_direct_source(source, sink)
        if keep_progress or direct_source is None:
            _write_by_batch(job, name, messages, sink, keep_progress)
        else:
            _write_directly(
                job,
                name,
                (
                    events
                    if direct_source is source
                    else parse_raw_events(direct_source.read_stream(job.spark))
                ),
                sink,
            )


def _resolve_progress_tracking(job: StreamJob, is_requested: bool) -> bool:
    """Return whether progress tracking is enabled, persisting the choice on the first run.

    The two write modes detect replayed batches differently, so an existing ``job.home`` cannot switch modes.
    """
    marker_path = job.checkpoint("keeps_progress")
    if is_requested and not files.exists(job.spark, marker_path):
        if any(files.exists(job.spark, job.checkpoint(name)) for name in OUTPUT_SPECS):
            raise ValueError(
                f"{job.home} was started without keeping progress; choose a new home"
            )
        files.create(job.spark, marker_path)
    return files.exists(job.spark, marker_path)


def resolve_direct_source(source: Topic, sink: Topic | Lake) -> Topic | None:
    """Return ``source`` configured for direct writes to ``sink``, or ``None`` if batches must be sorted first.

    File sinks persist arrival metadata, but a broker orders a rover's messages as producers send them.
    """
    if not isinstance(sink, KafkaTopic):
        return source
    return source.unsplit() if isinstance(source, KafkaTopic) else None


def get_progress_table(job: StreamJob, name: str) -> BatchTable:
    """Return the table of an output's read and write metrics per batch and source partition."""
    return job.table(f"{name}_progress", _PROGRESS_SCHEMA)


def publish_clean_events(job: StreamJob, events: DataFrame, topic: Topic) -> None:
    """Publish every accepted event as a clean record keyed by rover ID."""
    _write_directly(job, "clean", events, topic)


def export_to_lake(job: StreamJob, events: DataFrame, path: str) -> None:
    """Append every accepted event and its raw payload to the lake, partitioned by UTC date."""
    _write_directly(job, "lake", events, Lake(job.spark, path))


def publish_alerts(job: StreamJob, events: DataFrame, topic: Topic) -> None:
    """Publish one alert for every event that reports air pollution or a low battery."""
    _write_directly(job, "alerts", events, topic)


def _write_directly(
    job: StreamJob, name: str, events: DataFrame, sink: Topic | Lake
) -> None:
    job.start(name, sink.stream_writer(OUTPUT_SPECS[name].shape(events)))


def _write_by_batch(
    job: StreamJob,
    name: str,
    messages: DataFrame,
    sink: Topic | Lake,
    keep_progress: bool,
) -> None:
    spec = OUTPUT_SPECS[name]
    progress_table = get_progress_table(job, name)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        # Messages that produce no output still count as read. Flag them to avoid a second scan of the source.
        is_written = (is_event() & spec.gives_row()).alias("is_written")
        with cached(
            parse_raw_events(batch, keep_rejected=True).select(
                *spec.needed, *ARRIVAL_ORDER, is_written
            )
        ) as parsed:
            sink.commit(
                spec.shape(parsed.where("is_written")),
                f"{job.query_id(name)}-{batch_id}",
            )
            if keep_progress:
                progress_table.commit(
                    _compute_batch_metrics(
                        parsed, batch_id, time.monotonic() - start_time
                    ),
                    batch_id,
                )

    job.for_each_batch(name, messages, write_batch)


def _compute_batch_metrics(
    messages: DataFrame, batch_id: int, duration_seconds: float
) -> DataFrame:
    return messages.groupBy("partition_id").agg(
        F.expr("count(*) AS messages"),
        F.expr("count_if(is_written) AS records"),
        F.expr("min(msg_offset) AS first_offset"),
        F.expr("max(msg_offset) AS last_offset"),
        F.lit(batch_id).alias("batch_id"),
        F.lit(round(1000 * duration_seconds)).alias("duration_ms"),
        F.current_timestamp().alias("finished_at"),
    )


def start_ingest_to_folders(
    job: StreamJob, source: Topic, keep_progress: bool = False
) -> tuple[FolderTopic, FolderTopic]:
    """Start ingestion with all outputs under ``job.home``, and return the clean and alert topics."""
    clean_topic = FolderTopic(job.path("clean"))
    alert_topic = FolderTopic(job.path("alerts"))
    start_ingest(job, source, clean_topic, alert_topic, keep_progress=keep_progress)
    return clean_topic, alert_topic


def ingest_stream(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Run the full ingest job and return record and distinct event counts per sink and rover."""
    with StreamJob.once(spark, "ingest", home) as job:
        clean_topic, alert_topic = start_ingest_to_folders(
            job, get_archived_topic(data_dir, "raw_topic")
        )
    id_fields = only(CLEAN_EVENT, "event_id", "rover_id")
    sinks = {
        "clean": from_records(clean_topic.read(spark), id_fields),
        "lake": read_lake(spark, job.path("lake")),
        "alerts": from_records(alert_topic.read(spark), id_fields),
    }
    return (
        labelled_union(
            "sink",
            {name: df.select("rover_id", "event_id") for name, df in sinks.items()},
        )
        .groupBy("sink", "rover_id")
        .agg(
            F.expr("count(*) AS records"),
            F.expr("count(DISTINCT event_id) AS distinct_events"),
        )
    )


def clean_events_stream(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Normalize raw telemetry into clean JSON records and read them back."""
    with StreamJob.once(spark, "clean-events", home) as job:
        topic = FolderTopic(job.path("clean"))
        publish_clean_events(
            job, parse_raw_events(stream_table(spark, data_dir, "raw_topic")), topic
        )
    return from_records(topic.read(spark), CLEAN_EVENT).selectExpr(
        "record_key",
        *columns(CLEAN_EVENT),
        "size(json_object_keys(CAST(msg_value AS string))) AS field_count",
    )


def lake_export_stream(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Append raw telemetry to a lake partitioned by event date and return its contents."""
    with StreamJob.once(spark, "lake-export", home) as job:
        export_to_lake(
            job,
            parse_raw_events(stream_table(spark, data_dir, "raw_topic")),
            job.path("lake"),
        )
    return read_lake(spark, job.path("lake"))


def alert_events_stream(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Publish pollution and low-battery alerts as JSON records and read them back."""
    with StreamJob.once(spark, "alert-events", home) as job:
        topic = FolderTopic(job.path("alerts"))
        publish_alerts(
            job, parse_raw_events(stream_table(spark, data_dir, "raw_topic")), topic
        )
    return from_records(topic.read(spark), ALERT).selectExpr(
        "record_key", *columns(ALERT)
    )
