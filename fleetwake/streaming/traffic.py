"""Ingest traffic metrics: counters per minute and partition, and hot key detection."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.functions.rules import alert_counts, alert_type
from fleetwake.functions.times import MINUTE, floor_time
from fleetwake.schemas import RAW_EVENT, only
from fleetwake.sources.batch_table import BatchTable, sum_by_key
from fleetwake.sources.payloads import decode_leniently
from fleetwake.sources.tables import stream_table
from fleetwake.streaming.job import StreamJob

HOT_KEY_SHARE = 0.01

# The error of a frequent-items sketch with n counters is less than 3.5 / n of the total count.
_COUNTERS_PER_HOT_KEY = 40


def count_traffic(raw_messages: DataFrame) -> DataFrame:
    """Count messages, bytes, rejects, unparseable event times and alerts per partition and arrival minute."""
    metric_fields = only(
        RAW_EVENT, "event_id", "event_time", "air_quality_index", "battery_percent"
    )
    return (
        decode_leniently(raw_messages, "msg_value", metric_fields)
        .groupBy("partition_id", floor_time("msg_time", MINUTE).alias("minute_start"))
        .agg(
            F.expr("count(*) AS messages"),
            F.expr("sum(zeroifnull(length(msg_value))) AS value_bytes"),
            F.expr("count(event_id) AS accepted"),
            F.expr("count_if(event_id IS NULL) AS rejected"),
            F.expr(
                "count_if(event_id IS NOT NULL AND event_time IS NULL) AS no_event_time"
            ),
            *alert_counts(F.when(F.isnotnull("event_id"), alert_type())),
        )
    )


def keep_traffic_counters(job: StreamJob, raw_messages: DataFrame) -> BatchTable:
    """Add each batch's counts to a table. Counts are additive, so no state is needed and late data is never dropped."""
    schema = count_traffic(raw_messages).schema.toDDL()
    counters = job.table("traffic", schema, sum_by_key("partition_id", "minute_start"))
    job.for_each_batch(
        "traffic",
        raw_messages,
        lambda batch_df, batch_id: counters.commit(count_traffic(batch_df), batch_id),
    )
    return counters


def spot_chatty_rovers(
    job: StreamJob, raw_messages: DataFrame, share: float = HOT_KEY_SHARE
) -> BatchTable:
    """Maintain a table of hot keys: every key with at least ``share`` of all messages, and none below half that.

    Each task and the streaming state hold one fixed-size sketch, regardless of fleet size.
    """
    top_k = math.ceil(2 / share)
    num_counters = math.ceil(_COUNTERS_PER_HOT_KEY / share)
    summary = raw_messages.where("msg_key IS NOT NULL").selectExpr(
        f"approx_top_k(make_valid_utf8(CAST(msg_key AS string)), {top_k}, {num_counters}) AS leaders",
        "count(*) AS total_messages",
    )
    hot_keys = summary.selectExpr(
        "inline(leaders) AS (rover_key, approx_messages)", "total_messages"
    ).where(F.col("approx_messages") >= F.col("total_messages") * (0.75 * share))
    hot_keys_table = job.table(
        "chatty_rovers",
        "rover_key string, approx_messages bigint, total_messages bigint",
    )
    job.for_each_batch(
        "chatty_rovers", hot_keys, hot_keys_table.replace, mode="complete"
    )
    return hot_keys_table


def ingest_metrics_stream(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Return the ingest stream's message, byte, reject and alert counts per minute and partition."""
    with StreamJob.once(spark, "traffic", home) as job:
        counters = keep_traffic_counters(
            job, stream_table(spark, data_dir, "raw_topic")
        )
    return counters.read()


def approx_chatty_rovers_stream(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Estimate which rovers are hot keys in the raw topic, using memory independent of fleet size."""
    with StreamJob.once(spark, "chatty-rovers", home) as job:
        hot_keys_table = spot_chatty_rovers(
            job, stream_table(spark, data_dir, "raw_topic")
        )
    return hot_keys_table.read()
