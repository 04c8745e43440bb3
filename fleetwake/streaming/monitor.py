"""Ingest monitoring: throughput, batch duration, offsets, backlog and failures.

Totals come from the progress tables that ingest writes when ``keep_progress`` is set. They cover every batch since
the job's home directory was first used, and any process can read them during or after a run.
"""

import json
from contextlib import suppress

import pyarrow as pa
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.operators.lookups import broadcast_or_shuffle
from fleetwake.operators.unions import labelled_union
from fleetwake.sources.batch_table import BatchTable
from fleetwake.sources.tables import get_archived_topic
from fleetwake.sources.topics import Topic
from fleetwake.streaming.ingest import (
    OUTPUT_SPECS,
    get_progress_table,
    start_ingest_to_folders,
)
from fleetwake.streaming.job import StreamJob

_RUNS_SCHEMA = (
    "run int, sink string, partition_id bigint, messages bigint, records bigint, "
    "last_offset bigint, backlog bigint, batches bigint"
)
_QUERY_STATUS_SCHEMA = pa.schema(
    {
        "output": pa.string(),
        "state": pa.string(),
        "backlog_messages": pa.int64(),
        "failure": pa.string(),
    }
)


def read_batch_history(job: StreamJob) -> DataFrame:
    """Read the stored metrics of every batch, per ``sink`` and partition."""
    return labelled_union(
        "sink", {name: get_progress_table(job, name).read() for name in OUTPUT_SPECS}
    )


def positions(job: StreamJob, source: Topic) -> DataFrame:
    """Return cumulative totals, the last consumed offset and the backlog per sink and partition of ``source``."""
    consumed = (
        read_batch_history(job)
        .groupBy("sink", "partition_id")
        .agg(
            F.expr("sum(messages) AS messages"),
            F.expr("sum(records) AS records"),
            F.expr("max(last_offset) AS last_offset"),
            F.expr("count(*) AS batches"),
        )
    )
    backlog = (
        source.read(job.spark)
        .select(
            "partition_id",
            "msg_offset",
            F.explode(F.lit(list(OUTPUT_SPECS))).alias("sink"),
        )
        .join(broadcast_or_shuffle(consumed), ["sink", "partition_id"], "left")
        .groupBy("sink", "partition_id")
        .agg(
            F.expr(
                "count_if(last_offset IS NULL OR msg_offset > last_offset) AS backlog"
            )
        )
    )
    return consumed.join(backlog, ["sink", "partition_id"], "full").fillna(
        0, ["messages", "records", "batches", "backlog"]
    )


def record_run(job: StreamJob, source: Topic) -> None:
    """Store a run's final :func:`positions` under the next run number."""
    runs_table = _runs(job)
    previous_run = runs_table.read().selectExpr("zeroifnull(max(run))").first()[0]
    runs_table.commit(
        positions(job, source).withColumn("run", F.lit(previous_run + 1)), previous_run
    )


def read_run_history(job: StreamJob) -> DataFrame:
    """Read the final positions of each recorded run."""
    return _runs(job).read()


def _runs(job: StreamJob) -> BatchTable:
    return job.table("runs", _RUNS_SCHEMA)


def build_progress_report(job: StreamJob, source: Topic) -> DataFrame:
    """Return one row of status and metrics per query of a running or finished job that reads ``source``.

    ``backlog_messages`` counts the messages the query has yet to read; it is null until a batch has finished.
    """
    statuses = [_get_query_status(job, name, source) for name in job.queries]
    batch_metrics = (
        read_batch_history(job)
        .groupBy(F.col("sink").alias("output"), "batch_id")
        .agg(
            F.expr("sum(messages) AS read"),
            F.expr("sum(records) AS written"),
            F.expr("max(duration_ms) AS millis"),
        )
    )
    query_metrics = batch_metrics.groupBy("output").agg(
        F.expr("count(*) AS batches"),
        F.expr("sum(read) AS input_rows"),
        F.expr("sum(written) AS output_rows"),
        F.expr("try_divide(sum(read) * 1000, sum(millis)) AS rows_per_second"),
        F.expr("avg(millis) AS mean_batch_ms"),
        F.expr("max(millis) AS max_batch_ms"),
    )
    return (
        job.spark.createDataFrame(pa.Table.from_pylist(statuses, _QUERY_STATUS_SCHEMA))
        .join(query_metrics, "output", "left")
        .fillna(0, ["batches", "input_rows"])
        .select(
            "output", "state", *query_metrics.columns[1:], "backlog_messages", "failure"
        )
    )


def _get_query_status(job: StreamJob, name: str, source: Topic) -> dict:
    query = job.queries[name]
    error = query.exception()
    last_progress = query.lastProgress
    source_progress = (
        json.loads(last_progress.json)["sources"][0] if last_progress else {}
    )
    backlog = (
        source.backlog(job.spark, job.checkpoint(name), source_progress)
        if source_progress.get("endOffset")
        else None
    )
    return {
        "output": name,
        "state": "failed" if error else "running" if query.isActive else "stopped",
        "backlog_messages": backlog,
        "failure": str(error).splitlines()[0] if error else None,
    }


def stream_progress_monitor(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Run ingest and report each output's throughput, batch duration, backlog and failure, if any."""
    source = get_archived_topic(data_dir, "raw_topic")
    with suppress(StreamingQueryException), StreamJob.once(
        spark, "monitored-ingest", home
    ) as job:
        start_ingest_to_folders(job, source, keep_progress=True)
    return build_progress_report(job, source)
