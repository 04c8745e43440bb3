"""Rewrite the lake to fix rows in the wrong date partition and deduplicate redelivered events.

Few rows need repair, so the rest are written by the tasks that read them, without a shuffle.
"""

from collections.abc import Iterator
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.functions.times import utc_date
from fleetwake.operators.lookups import (
    BROADCAST_THRESHOLD_BYTES,
    fits_broadcast,
    broadcast_or_shuffle,
)
from fleetwake.operators.winners import first_per_key
from fleetwake.schemas import LAKE_COLUMNS
from fleetwake.sources.files import publishing
from fleetwake.sources.lake import FILE_ID, rebalance_by_date, read_lake, write_lake
from fleetwake.sources.tables import read_lake_table
from fleetwake.workspace import checkpoint_to_parquet, make_unique_path

# Twice the broadcast size of one hash, to allow for skew between file groups.
_BYTES_PER_DUPLICATE = 128


def repartition_by_utc_date(lake_df: DataFrame, target: str) -> DataFrame:
    """Write the lake to ``target`` partitioned by UTC event date, and return row counts by old and new date."""
    expected_date = utc_date("event_time")
    in_correct_partition = F.col("event_date").eqNullSafe(expected_date)
    corrected_df = rebalance_by_date(
        lake_df.where(~in_correct_partition).withColumn("event_date", expected_date)
    )
    with publishing(lake_df.sparkSession, target) as staging_dir:
        write_lake(
            lake_df.where(in_correct_partition).unionByName(corrected_df), staging_dir
        )
    return (
        lake_df.groupBy(
            F.col("event_date").alias("old_date"), expected_date.alias("new_date")
        )
        .agg(F.expr("count(*) AS records"))
        .withColumn("moved", F.expr("old_date IS DISTINCT FROM new_date"))
    )


def deduplicate_lake(
    lake_df: DataFrame, target: str, broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Write the earliest-arriving record for each event ID to ``target`` and return the result.

    Adds the audit columns ``copies`` (records with that ID) and ``has_conflict`` (whether their
    payloads differed, which means the ID was reused rather than redelivered).

    Duplicates are detected from ID hashes alone, and only candidate rows are shuffled. ``lake_df`` must be
    read directly from files or include a snapshot's ``file`` column.
    """
    df = (
        lake_df
        if "file" in lake_df.columns
        else lake_df.withColumn("file", F.expr(FILE_ID))
    )
    audit_aggs = [
        F.expr("count(*) AS copies"),
        F.expr("min(md5(json_text)) != max(md5(json_text)) AS has_conflict"),
    ]
    with publishing(lake_df.sparkSession, target) as staging_dir:
        # Write groups separately so that each write holds only one group's broadcast.
        *other_groups, (unique_df, candidates_df) = starmap(
            _split_duplicate_candidates, _iter_file_groups(df, broadcast_bytes)
        )
        for group_unique_df, group_candidates_df in other_groups:
            write_lake(group_unique_df, staging_dir, append=True)
            candidates_df = candidates_df.union(
                checkpoint_to_parquet(group_candidates_df)
            )
        deduplicated_df = first_per_key(
            candidates_df,
            ["event_id"],
            "kafka_timestamp",
            "json_text",
            totals=audit_aggs,
        )
        write_lake(
            unique_df.unionByName(rebalance_by_date(deduplicated_df)),
            staging_dir,
            append=True,
        )
    return read_lake(
        lake_df.sparkSession, target, "copies bigint, has_conflict boolean"
    )


def _split_duplicate_candidates(
    rows: DataFrame, repeats: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into unique records, with audit columns added, and duplicate candidates."""
    matches_duplicate_hash = F.xxhash64("event_id") == F.col("hash")
    unique_df = rows.join(repeats, matches_duplicate_hash, "left_anti").selectExpr(
        "*", "1L AS copies", "false AS has_conflict"
    )
    return unique_df, rows.join(repeats, matches_duplicate_hash, "left_semi")


def _iter_file_groups(
    rows: DataFrame, broadcast_bytes: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield each file group's rows and duplicate ID hashes, sizing groups so the hashes can be broadcast.

    Scanning a group opens only that group's files.
    """
    id_hashes_df = rows.select(
        F.xxhash64("event_id").alias("hash"), F.hash("file").alias("holder")
    )
    duplicate_hashes_df = checkpoint_to_parquet(
        id_hashes_df.groupBy("hash").count().where("count > 1").select("hash")
    )
    if fits_broadcast(duplicate_hashes_df, broadcast_bytes):
        yield rows.select(LAKE_COLUMNS), F.broadcast(duplicate_hashes_df)
        return
    duplicate_hashes_df = checkpoint_to_parquet(
        id_hashes_df.join(duplicate_hashes_df, "hash").distinct()
    )
    num_groups = min(
        duplicate_hashes_df.count() * _BYTES_PER_DUPLICATE // max(broadcast_bytes, 1)
        + 1,
        len(rows.inputFiles()),
    )
    for group_id in range(num_groups):
        group_df = rows.where(f"pmod(hash(file), {num_groups}) = {group_id}").select(
            LAKE_COLUMNS
        )
        yield group_df, broadcast_or_shuffle(
            duplicate_hashes_df.where(
                f"pmod(holder, {num_groups}) = {group_id}"
            ).select("hash"),
            broadcast_bytes,
        )


def lake_partition_repair(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Move rows that a writer in another time zone wrote to the wrong date partition."""
    return repartition_by_utc_date(
        read_lake_table(spark, data_dir),
        target or make_unique_path(spark, "refiled-lake"),
    )


def lake_dedup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Remove redelivered events from the lake, keeping the earliest-arriving record for each event ID."""
    deduplicated_df = deduplicate_lake(
        read_lake_table(spark, data_dir),
        target or make_unique_path(spark, "deduplicated-lake"),
    )
    return deduplicated_df.selectExpr(
        "event_id",
        "kafka_timestamp",
        "rover_id",
        "event_time",
        "air_quality_index",
        "battery_percent",
        "copies",
        "has_conflict",
    )
