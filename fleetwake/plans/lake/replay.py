"""Backfill downstream consumers by replaying historical events."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.operators.ranking import with_row_number
from fleetwake.plans.readings import LAKE_ARRIVAL_ORDER
from fleetwake.schemas import CLEAN_EVENT, columns
from fleetwake.sources.lake import partition_date_between
from fleetwake.sources.messages import from_records, to_records
from fleetwake.sources.tables import read_lake_table
from fleetwake.sources.topics import FolderTopic, Topic
from fleetwake.workspace import make_unique_path


def replay(
    lake_df: DataFrame, first_date: date | str, last_date: date | str, topic: Topic
) -> None:
    """Publish a range of date partitions to ``topic`` as clean records, in event-time order per rover.

    Each rover gets its own topic partition, with offsets starting at 1. Because the order is
    encoded in the records, a high-volume rover can be written by multiple tasks.
    """
    events_df = lake_df.where(partition_date_between(first_date, last_date)).selectExpr(
        *columns(CLEAN_EVENT), "kafka_timestamp"
    )
    numbered_df = with_row_number(
        events_df,
        ["rover_id"],
        [F.asc_nulls_last("event_time"), *LAKE_ARRIVAL_ORDER],
        "msg_offset",
    )
    messages_df = numbered_df.withColumns(
        {"partition_id": F.xxhash64("rover_id"), "msg_time": F.current_timestamp()}
    )
    topic.publish(to_records(messages_df, CLEAN_EVENT))


def lake_replay(
    spark: SparkSession,
    data_dir: str,
    first_date: date | str = "2025-03-05",
    last_date: date | str = "2025-03-06",
    target: str | None = None,
) -> DataFrame:
    """Replay a date range of the lake as clean records, and read them back."""
    topic = FolderTopic(target or make_unique_path(spark, "replay"))
    replay(read_lake_table(spark, data_dir), first_date, last_date, topic)
    return from_records(topic.read(spark), CLEAN_EVENT).selectExpr(
        "record_key", "msg_offset AS replay_position", *columns(CLEAN_EVENT)
    )
