"""Latest state with a time to live (TTL), matching the semantics of a store with expiring keys.

Once a state has expired, the next event is accepted even if it is older. This also lets a rover
recover after clock skew produces a report with a far-future timestamp.
"""

from collections.abc import Callable
from contextlib import nullcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.functions.common import struct_of
from fleetwake.functions.rules import LIFETIME_SECONDS
from fleetwake.functions.store import is_live
from fleetwake.functions.times import TimestampLike, seconds_to_micros, add_seconds
from fleetwake.operators.chain import find_first_greater, mark_accepted_rows
from fleetwake.operators.groups import values
from fleetwake.operators.measures import max_measure
from fleetwake.operators.ordered import with_running_aggregate
from fleetwake.operators.timeline import Timeline
from fleetwake.operators.winners import last_per_key
from fleetwake.schemas import ARRIVAL_ORDER, CLEAN_EVENT, Payload, columns, to_ddl, only
from fleetwake.sources.batch_table import UpsertTable
from fleetwake.sources.messages import rover_reports
from fleetwake.sources.tables import STORE_DUMP_TIME, stream_table
from fleetwake.streaming.arrivals import (
    CARRYOVER_FIRST_ORDER,
    arrival_timeline,
    carrying_over,
    for_each_settled_batch,
)
from fleetwake.streaming.clock import expires_after_batch, min_partition_watermark
from fleetwake.streaming.job import BatchHandler, StreamJob
from fleetwake.workspace import cached

_STATE_METADATA_SCHEMA = "msg_time timestamp, expires_at timestamp, accepted bigint, rejected bigint, revivals bigint"


def keep_expiring_state(
    job: StreamJob,
    clean_messages: DataFrame,
    lifetime_seconds: float = LIFETIME_SECONDS,
    kept: Payload = CLEAN_EVENT,
    on_accept: BatchHandler | None = None,
    forget_expired: bool = False,
    on_renew: Callable[[DataFrame, DataFrame, int], None] | None = None,
) -> UpsertTable:
    """Upsert the ``kept`` fields of each rover's latest accepted report, with its expiry and message counters.

    ``on_accept`` receives each batch's accepted reports, with their arrival columns and ``expires_at``. With
    ``forget_expired``, a rover's row and counters are evicted once every partition in a batch has passed its expiry.
    ``on_renew(latest, accepted, batch_id)`` additionally receives each rover's latest accepted report in the batch.
    """
    states = job.upsert_table(
        "expiring_states", f"{to_ddl(kept)}, {_STATE_METADATA_SCHEMA}", ["rover_id"]
    )
    expires_at = add_seconds("msg_time", lifetime_seconds).alias("expires_at")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        timeline = arrival_timeline(batch, ["rover_id"])
        with (
            carrying_over(batch, states, ["rover_id"], batch_id) as rows,
            cached(_find_state_resets(rows, timeline, lifetime_seconds)) as resets,
            cached(_flag_accepted_rows(rows, resets, timeline)) as flagged,
        ):
            if timeline.cuts:
                # Materialize the cache: merging slices reads the resets in concurrent jobs that would each recompute them.
                resets.write.format("noop").mode("append").save()
            accepted = flagged.where("is_new AND is_accepted").select(
                *batch.columns, expires_at
            )
            if on_accept:
                on_accept(accepted, batch_id)
            retention_filter = (
                expires_after_batch(min_partition_watermark(batch))
                if forget_expired
                else None
            )
            next_states = _compute_next_states(flagged, kept, lifetime_seconds)
            with cached(next_states) if on_renew else nullcontext():
                if on_renew:
                    on_renew(
                        next_states.where("is_new").select(accepted.columns),
                        accepted,
                        batch_id,
                    )
                states.commit(next_states, batch_id, retention_filter)

    reports = rover_reports(clean_messages).selectExpr(*columns(kept), *ARRIVAL_ORDER)
    for_each_settled_batch(job, "expiring_states", reports, process_batch)
    return states


def _find_state_resets(
    rows: DataFrame, timeline: Timeline, lifetime_seconds: float
) -> DataFrame:
    """Return the timestamps at which a message arrives for a rover whose state has expired.

    Only the latest event per broker millisecond is needed, so the number of rows per rover within
    one TTL is bounded regardless of message volume.
    """
    max_event_times = rows.groupBy("msg_time", "rover_id").agg(
        F.expr("max(event_time) AS event_time")
    )
    ttl_micros = seconds_to_micros(lifetime_seconds)
    return (
        mark_accepted_rows(
            max_event_times,
            timeline.by_first_column().spaced(ttl_micros),
            ttl_micros,
            _find_first_newer,
        )
        .where(F.col("msg_time") >= add_seconds("anchor_time", lifetime_seconds))
        .selectExpr("rover_id", "msg_time", "msg_time AS revived_at")
    )


def _flag_accepted_rows(
    rows: DataFrame, resets: DataFrame, timeline: Timeline
) -> DataFrame:
    """Union the rows with the state resets, setting ``is_accepted`` if a row is the newest since the last reset.

    A reset has a null offset, so it sorts before messages with the same timestamp.
    """
    combined = rows.unionByName(resets, allowMissingColumns=True)
    version = F.when(F.isnull("revived_at"), struct_of("life", "event_time"))
    with_last_reset = with_running_aggregate(
        combined, timeline, "life", max_measure("revived_at")
    )
    return with_running_aggregate(
        with_last_reset, timeline, "leader", max_measure(version)
    ).withColumn("is_accepted", F.isnull("leader") | (version > F.col("leader")))


def _compute_next_states(
    flagged: DataFrame, state_fields: Payload, lifetime_seconds: float
) -> DataFrame:
    """Return each rover's latest accepted report, with the batch's counts added to its prior counters."""
    order_cols = ("is_accepted", *CARRYOVER_FIRST_ORDER)
    counter_cols = ("accepted", "rejected", "revivals")
    totals = [
        F.expr(
            "zeroifnull(sum(accepted)) + count_if(is_new AND is_accepted) AS all_accepted"
        ),
        F.expr(
            "zeroifnull(sum(rejected)) + count_if(is_new AND NOT is_accepted) AS all_rejected"
        ),
        F.expr("zeroifnull(sum(revivals)) + count(revived_at) AS all_revivals"),
    ]
    rows = flagged.select(
        *order_cols, *columns(state_fields), *counter_cols, "revived_at"
    )
    return last_per_key(rows, ["rover_id"], *order_cols, totals=totals).select(
        *columns(state_fields),
        *CARRYOVER_FIRST_ORDER,
        add_seconds("msg_time", lifetime_seconds).alias("expires_at"),
        *(F.col(f"all_{name}").alias(name) for name in counter_cols),
    )


def _find_first_newer(
    rows: pa.Table, start: np.ndarray, stop: np.ndarray
) -> np.ndarray:
    return find_first_greater(values(rows, "event_time"), start, stop)


def build_expiry_report(states: DataFrame, as_of: TimestampLike) -> DataFrame:
    """Return a report of the expiring states, with liveness evaluated at ``as_of``."""
    return states.withColumn("is_live", is_live(as_of)).selectExpr(
        "rover_id",
        "event_id AS last_event_id",
        "event_time AS last_seen_utc",
        "expires_at",
        "accepted",
        "rejected",
        "revivals",
        "is_live",
    )


def fleet_state_expiry_stream(
    spark: SparkSession,
    data_dir: str,
    lifetime_seconds: float = LIFETIME_SECONDS,
    as_of: TimestampLike = STORE_DUMP_TIME,
    home: str | None = None,
) -> DataFrame:
    """Track the latest rover state with a TTL that only accepted events renew, so inactive rovers expire."""
    state_fields = only(CLEAN_EVENT, "event_id", "rover_id", "event_time")
    with StreamJob.once(spark, "expiring-state", home) as job:
        states = keep_expiring_state(
            job,
            stream_table(spark, data_dir, "clean_topic"),
            lifetime_seconds,
            state_fields,
        )
    return build_expiry_report(states.read(), as_of)
