"""Compact the small files written by a streaming job into fewer, larger files.

Each task reads small files from one date partition and writes one large file, so there is no shuffle and no
partition's file count grows. Files are bin-packed by size, so a large partition gets more tasks, not larger ones.
"""

import heapq
import math
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor, wait
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.sources.files import (
    adding_files,
    create,
    exists,
    publishing,
    require_not_stream_sink,
)
from fleetwake.sources.lake import (
    PARTITION_COLUMN,
    Lake,
    Snapshot,
    date_folder,
    write_lake,
)

TARGET_FILE_BYTES = 256 * 2**20
MAX_CONCURRENT_DATES = 16

# Partition date (string or None) -> file name -> size in bytes.
FileSizes = dict[str | None, dict[str, int]]


class SnapshotInventory(NamedTuple):
    """A snapshot and its materialized :func:`build_inventory` result."""

    snapshot: Snapshot
    totals: DataFrame


def compact_in_place(
    lake: Lake,
    date_filter: Column | str = "true",
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Compact each partition's files that are under half the target size, in a single revision.

    The stream can keep writing concurrently. Rows it adds later, to any partition, are picked up by the next run.
    """
    snapshot, files_to_compact = lake.snapshot(), {}
    for partition_date, file_sizes in _get_file_sizes(snapshot, date_filter).items():
        if (
            len(
                small_files := {
                    name: size
                    for name, size in file_sizes.items()
                    if 2 * size < target_file_bytes
                }
            )
            > 1
        ):
            files_to_compact[partition_date] = small_files
    if files_to_compact:
        with lake.revising(
            snapshot,
            snapshot.only(
                name
                for small_files in files_to_compact.values()
                for name in small_files
            ),
        ) as revision_dir:
            _compact_partitions(
                snapshot, files_to_compact, target_file_bytes, revision_dir
            )


def compact(
    spark: SparkSession,
    source: str,
    target: str,
    date_filter: Column | str = "true",
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Compact the partitions matching ``date_filter`` from the lake at ``source`` into the archive at ``target``.

    ``source`` is not modified, and a partition appears in ``target`` only once fully written. A rerun resumes with
    the missing partitions and replaces those that have received late-arriving rows since they were copied.
    """
    require_not_stream_sink(spark, target)
    snapshot = Lake(spark, source).snapshot()
    archive = Lake(spark, target)
    source_files = _get_file_sizes(snapshot, date_filter)
    write_lake(snapshot.rows().limit(0), target, append=True)
    archive_snapshot = archive.snapshot()
    missing_partitions = {
        day: sizes
        for day, sizes in source_files.items()
        if not exists(spark, date_folder(target, day))
    }
    _compact_partitions(snapshot, missing_partitions, target_file_bytes, target)
    if len(missing_partitions) == len(source_files):
        return
    source_counts, archive_counts = (
        dict(
            snap.rows()
            .where(date_filter)
            .groupBy(_partition_date_string())
            .count()
            .collect()
        )
        for snap in (snapshot, archive_snapshot)
    )
    archive_files = _get_file_sizes(archive_snapshot, date_filter)
    if stale_partitions := {
        day: source_files[day]
        for day in archive_files
        if source_counts.get(day, 0) > archive_counts.get(day, 0)
    }:
        with archive.revising(
            archive_snapshot,
            archive_snapshot.only(
                name for day in stale_partitions for name in archive_files[day]
            ),
        ) as revision_dir:
            _compact_partitions(
                snapshot, stale_partitions, target_file_bytes, revision_dir
            )


def build_inventory(
    lake: Lake | Snapshot, previous_inventory: SnapshotInventory | None = None
) -> DataFrame:
    """Return the record count, JSON size, latest arrival time and file count for each date partition.

    Files are immutable, so if none have been removed since ``previous_inventory``, only new files are read.
    """
    snapshot = lake.snapshot() if isinstance(lake, Lake) else lake
    if (
        previous_inventory
        and previous_inventory.snapshot.files.keys() <= snapshot.files.keys()
    ):
        new_files_snapshot = snapshot.only(
            name
            for name in snapshot.files
            if name not in previous_inventory.snapshot.files
        )
        partial_totals_df = _compute_file_totals(new_files_snapshot).unionByName(
            previous_inventory.totals
        )
    else:
        partial_totals_df = _compute_file_totals(snapshot)
    return partial_totals_df.groupBy(PARTITION_COLUMN).agg(
        F.expr("sum(records) AS records"),
        F.expr("sum(json_bytes) AS json_bytes"),
        F.expr("max(last_arrival) AS last_arrival"),
        F.expr("sum(files) AS files"),
    )


def build_compaction_report(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Return per-date statistics for the compacted lake, with file counts before and after compaction."""
    source_df, compacted_df = (
        Lake(spark, path).snapshot().rows(with_files=True) for path in (source, target)
    )
    source_by_date = source_df.groupBy(F.col("event_date").alias("source_date"))
    compacted_stats_df = compacted_df.groupBy("event_date").agg(
        F.expr("count(*) AS records"),
        F.expr("count(DISTINCT event_id) AS distinct_events"),
        F.expr("min(event_time) AS first_event_time"),
        F.expr("max(event_time) AS last_event_time"),
        F.expr("sum(octet_length(json_text)) AS json_bytes"),
        F.expr("count(DISTINCT file) AS files_after"),
    )
    return compacted_stats_df.join(
        source_by_date.agg(F.expr("count(DISTINCT file) AS files_before")),
        F.expr("event_date <=> source_date"),
    ).select(*compacted_stats_df.columns[:-1], "files_before", "files_after")


def _partition_date_string() -> Column:
    return F.col(PARTITION_COLUMN).cast("string")


def _compute_file_totals(snapshot: Snapshot) -> DataFrame:
    totals_df = (
        snapshot.rows(with_files=True)
        .groupBy(PARTITION_COLUMN, "file")
        .agg(
            F.expr("count(*) AS records"),
            F.expr("sum(octet_length(json_text)) AS json_bytes"),
            F.expr("max(kafka_timestamp) AS last_arrival"),
            F.expr("1L AS files"),
        )
    )
    return totals_df.drop("file")


def _get_file_sizes(snapshot: Snapshot, date_filter: Column | str) -> FileSizes:
    listing_df = (
        snapshot.listing()
        .where(date_filter)
        .select(_partition_date_string(), "file", "file_size")
    )
    file_sizes = defaultdict(dict)
    for partition_date, name, size in listing_df.collect():
        file_sizes[partition_date][name] = size
    return file_sizes


def _bin_pack_files(file_sizes: dict[str, int], max_bytes: int) -> list[list[str]]:
    """Pack files into similarly sized bins of at most ``max_bytes``. No input file may exceed that limit."""
    bins = [(0, []) for _ in range(math.ceil(sum(file_sizes.values()) / max_bytes))]
    for name in sorted(file_sizes, key=lambda name: (-file_sizes[name], name)):
        fits_smallest_bin = bins[0][0] + file_sizes[name] <= max_bytes
        bin_bytes, file_names = heapq.heappop(bins) if fits_smallest_bin else (0, [])
        file_names.append(name)
        heapq.heappush(bins, (bin_bytes + file_sizes[name], file_names))
    return [file_names for _, file_names in bins]


def _plan_rewrites(
    file_sizes: dict[str, int], target_file_bytes: int
) -> list[tuple[list[str], int]]:
    """Group a partition's files into (input files, output file count) pairs.

    Each group produces one file, except that oversized files are split as far as the file count saved by merging allows.
    """
    oversized_files = {
        name: size for name, size in file_sizes.items() if size > target_file_bytes
    }
    bins = _bin_pack_files(
        {
            name: size
            for name, size in file_sizes.items()
            if name not in oversized_files
        },
        target_file_bytes,
    )
    max_splits = (len(file_sizes) - len(bins)) // max(len(oversized_files), 1)
    splits = [
        ([name], min(max_splits, math.ceil(size / target_file_bytes)))
        for name, size in oversized_files.items()
    ]
    return splits + [(file_names, 1) for file_names in bins]


def _compact_partitions(
    snapshot: Snapshot,
    files_to_compact: FileSizes,
    target_file_bytes: int,
    output_root: str,
) -> None:
    """Rewrite each date's selected files into its partition directory under ``output_root``.

    Each file group runs as a separate job, because ``coalesce`` over a whole date would merge Spark partitions
    by count and locality, regardless of size.
    """
    spark = snapshot.spark

    @inheritable_thread_target(spark)
    def write_file_group(
        partition_dir: str, file_names: list[str], num_output_files: int
    ) -> None:
        df = (
            snapshot.only(file_names)
            .rows()
            .drop(PARTITION_COLUMN)
            .coalesce(num_output_files)
        )
        with adding_files(spark, partition_dir) as staging_dir:
            df.write.option("maxRecordsPerFile", 0).parquet(staging_dir)

    def compact_partition(partition_date: str | None) -> None:
        with publishing(
            spark, date_folder(output_root, partition_date)
        ) as partition_dir:
            futures = [
                job_pool.submit(write_file_group, partition_dir, *group)
                for group in _plan_rewrites(
                    files_to_compact[partition_date], target_file_bytes
                )
            ]
            # A failure discards the directory, so wait for all writes to finish before raising.
            for future in wait(futures).done:
                future.result()
            create(spark, f"{partition_dir}/_SUCCESS")

    max_concurrent_jobs = max(
        MAX_CONCURRENT_DATES, spark.sparkContext.defaultParallelism
    )
    with ThreadPoolExecutor(max_concurrent_jobs) as job_pool, ThreadPoolExecutor(
        MAX_CONCURRENT_DATES
    ) as partition_pool:
        list(partition_pool.map(compact_partition, files_to_compact))
