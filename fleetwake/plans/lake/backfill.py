"""Backfill the lake from a raw backlog without duplicating existing events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.operators.winners import first_per_key
from fleetwake.schemas import ARRIVAL_ORDER
from fleetwake.sources.files import publishing
from fleetwake.sources.lake import Lake, rebalance_by_date, read_lake, write_lake
from fleetwake.sources.messages import lake_rows, parse_raw_events
from fleetwake.sources.tables import read_lake_table, read_table_for_parsing
from fleetwake.workspace import make_unique_path


def find_missing_rows(lake_df: DataFrame, backlog_df: DataFrame) -> DataFrame:
    """Return backlog events missing from the lake, in the lake schema, keeping the first arrival per event ID."""
    deduped_df = first_per_key(
        parse_raw_events(backlog_df), ["event_id"], *ARRIVAL_ORDER
    )
    return rebalance_by_date(
        lake_rows(
            deduped_df.join(
                lake_df.select("event_id").distinct(), "event_id", "left_anti"
            )
        )
    )


def append_backlog(lake_path: str, backlog_df: DataFrame) -> None:
    """Atomically append the missing rows in place. Idempotent, and safe while a stream is writing to the lake."""
    lake = Lake(backlog_df.sparkSession, lake_path)
    snapshot = lake.snapshot()
    with lake.revising(snapshot) as revision_dir:
        write_lake(find_missing_rows(snapshot.rows(), backlog_df), revision_dir)


def merge_backlog(lake_df: DataFrame, backlog_df: DataFrame, target: str) -> DataFrame:
    """Publish the lake plus the missing rows, flagged ``is_backfilled``, and return row counts per date."""
    spark = lake_df.sparkSession
    backfilled_df = find_missing_rows(lake_df, backlog_df).withColumn(
        "is_backfilled", F.lit(True)
    )
    with publishing(spark, target) as staging_dir:
        write_lake(
            lake_df.withColumn("is_backfilled", F.lit(False)).unionByName(
                backfilled_df
            ),
            staging_dir,
        )
    return (
        read_lake(spark, target, "is_backfilled boolean")
        .groupBy("event_date")
        .agg(
            F.expr("count_if(NOT is_backfilled) AS existing_rows"),
            F.expr("count_if(is_backfilled) AS inserted_rows"),
            F.expr("count(*) AS total_rows"),
        )
    )


def lake_backfill_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the raw backlog into a new copy of the lake, and count existing and inserted rows per date."""
    backlog_df = read_table_for_parsing(spark, data_dir, "raw_topic")
    return merge_backlog(
        read_lake_table(spark, data_dir),
        backlog_df,
        target or make_unique_path(spark, "backfilled-lake"),
    )
