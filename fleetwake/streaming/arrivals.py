"""Helpers for stateful processing that depends on per-key message arrival order.

A per-key state function would have to collect and sort all of a rover's messages in one task. These
jobs instead prepend each key's single state row to the micro-batch and apply the time-sliced batch
operators, so a hot key is still distributed across many tasks.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwake.functions.common import struct_of
from fleetwake.functions.times import add_seconds
from fleetwake.operators.lookups import broadcast_or_shuffle
from fleetwake.operators.measures import max_measure
from fleetwake.operators.ordered import with_running_aggregate
from fleetwake.operators.timeline import Timeline
from fleetwake.operators.winners import latest_per_key
from fleetwake.schemas import ARRIVAL_ORDER
from fleetwake.sources.batch_table import BatchTable, UpsertTable
from fleetwake.streaming.clock import max_arrival_time, min_arrival_time
from fleetwake.streaming.job import BatchHandler, StreamJob
from fleetwake.workspace import cached

# Arrival order, with the carried-over state row sorted before new messages with the same timestamp.
CARRYOVER_FIRST_ORDER = ("msg_time", "is_new", "partition_id", "msg_offset")


def for_each_settled_batch(
    job: StreamJob, name: str, messages: DataFrame, handler: BatchHandler
) -> None:
    """Call ``handler`` on messages at least ``job.settle_seconds`` older than the latest message.

    The rest are buffered in a table, because the next batch may contain messages with earlier arrival times.
    """
    buffer_table = job.table(f"{name}_held", messages.schema.toDDL())

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            if job.settle_seconds or not buffer_table.is_unwritten(before=batch_id):
                pending = batch.unionByName(buffer_table.read(before=batch_id))
                is_settled = add_seconds(
                    "msg_time", job.settle_seconds
                ) <= max_arrival_time(pending)
                buffer_table.replace(pending.where(~is_settled), batch_id)
                handler(pending.where(is_settled), batch_id)
            else:
                handler(batch, batch_id)

    job.for_each_batch(name, messages, process_batch)


def arrival_timeline(batch: DataFrame, keys: Sequence[str]) -> Timeline:
    """Build the timeline for the rows that :func:`carrying_over` yields for a batch."""
    return Timeline.of(
        batch.withColumn("is_new", F.lit(True)), keys, CARRYOVER_FIRST_ORDER
    )


@contextmanager
def carrying_over(
    batch: DataFrame,
    state: BatchTable | UpsertTable,
    keys: Sequence[str],
    batch_id: int,
) -> Iterator[DataFrame]:
    """Yield the union of the batch's rows, flagged ``is_new``, and the prior ``state`` rows for their keys.

    An out-of-order message that predates its key's state row cannot retract earlier output, so it is
    treated as arriving immediately after that row. The state is read only once within the block.
    """
    new_rows = batch.withColumn("is_new", F.lit(True))
    prior_state = state.read(before=batch_id).withColumn("is_new", F.lit(False))
    if state.is_unwritten(before=batch_id):
        yield new_rows.unionByName(prior_state, allowMissingColumns=True)
        return
    with cached(
        prior_state.join(batch.select(*keys).distinct(), list(keys), "left_semi")
    ) as carryover:
        lower_bounds = carryover.where(
            F.col("msg_time") > min_arrival_time(batch)
        ).selectExpr(*keys, "msg_time AS _not_before")
        if lower_bounds.count():
            new_rows = new_rows.join(
                broadcast_or_shuffle(lower_bounds), list(keys), "left"
            )
            new_rows = new_rows.withColumn(
                "msg_time", F.greatest("msg_time", "_not_before")
            ).drop("_not_before")
        yield new_rows.unionByName(carryover, allowMissingColumns=True)


def latest_report_table(job: StreamJob, name: str, reports: DataFrame) -> BatchTable:
    """Return the table where :func:`for_each_accepted` stores each rover's latest accepted report."""
    return job.table(f"{name}_latest", reports.schema.toDDL(), _get_latest_reports)


def for_each_accepted(
    job: StreamJob,
    name: str,
    reports: DataFrame,
    latest_table: BatchTable,
    handler: Callable[[DataFrame, int], None],
) -> None:
    """Call ``handler`` on the reports in each batch that are newer than all earlier arrivals from the same rover.

    Each row has a ``previous`` struct holding the accepted report it supersedes, or null. The batch is
    committed to ``latest_table`` before ``handler`` is called.
    """
    # The max over preceding arrivals selects the latest event time, with ties broken by earliest arrival.
    candidate = F.struct(
        F.expr(
            "struct(event_time, -unix_micros(msg_time), NOT is_new, ~partition_id, ~msg_offset) AS strength"
        ),
        struct_of(*reports.columns).alias("report"),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        latest_table.commit(_get_latest_reports(batch), batch_id)
        with carrying_over(batch, latest_table, ["rover_id"], batch_id) as rows:
            ranked = with_running_aggregate(
                rows,
                arrival_timeline(batch, ["rover_id"]),
                "leader",
                max_measure(candidate),
            )
            accepted = ranked.where(
                "is_new AND (leader IS NULL OR event_time > leader.report.event_time)"
            )
            handler(
                accepted.selectExpr(*reports.columns, "leader.report AS previous"),
                batch_id,
            )

    for_each_settled_batch(job, name, reports, process_batch)


def _get_latest_reports(reports: DataFrame) -> DataFrame:
    return latest_per_key(reports, ["rover_id"], "event_time", ARRIVAL_ORDER)
