"""The historical data lake: Parquet partitioned by event date.

The streaming sink tracks its files in a metadata log, so other jobs cannot write alongside it. Maintenance jobs
write to separate directories under ``_upkeep``, each published atomically by a rename. A *revision* is such a
directory with a manifest of the files it replaces. :func:`read_lake` returns both streaming and maintenance
output, reading each row once.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fleetwake.schemas import LAKE_COLUMNS, LAKE_SCHEMA
from fleetwake.sources import files

PARTITION_COLUMN = "event_date"

# The partition directory and file name, which together uniquely identify a file within a lake.
FILE_ID = "substring_index(_metadata.file_path, '/', -2)"

_CHANGE_LOG_FOLDER = "_upkeep/changes"
_REVISION_PREFIX = "change=revision-"
_REPLACED = "_replaced"
_FILES_SCHEMA = f"path string, modificationTime timestamp, length bigint, content binary, {PARTITION_COLUMN} date"


@dataclass(frozen=True)
class Snapshot:
    """A point-in-time view of a lake: revision directories, plus current and replaced file paths by file ID."""

    spark: SparkSession
    path: str
    revisions: list[str]
    files: dict[str, str]
    replaced: dict[str, str]

    def rows(self, with_files: bool = False) -> DataFrame:
        """Read the snapshot, optionally including each row's ``file`` ID and ``file_size``."""
        columns = (
            [*LAKE_COLUMNS, f"{FILE_ID} AS file", "_metadata.file_size"]
            if with_files
            else LAKE_COLUMNS
        )
        return self._scan("parquet", LAKE_SCHEMA, columns)

    def listing(self) -> DataFrame:
        """List each file's partition date, ``file`` ID and ``file_size`` without opening it."""
        if not self.files:
            return self.rows(with_files=True).select(
                PARTITION_COLUMN, "file", "file_size"
            )
        return self._scan(
            "binaryFile",
            _FILES_SCHEMA,
            [PARTITION_COLUMN, f"{FILE_ID} AS file", "_metadata.file_size"],
        )

    def only(self, file_ids: Iterable[str]) -> "Snapshot":
        """Return a snapshot restricted to the given files."""
        return replace(
            self, files={file_id: self.files[file_id] for file_id in file_ids}
        )

    def holding(self, condition: Column) -> "Snapshot":
        """Return a snapshot restricted to files with at least one row matching ``condition``."""
        matching_files = (
            self.rows(with_files=True).where(condition).select("file").distinct()
        )
        return self.only(row.file for row in matching_files.collect())

    def _scan(self, file_format: str, schema: str, columns: list[str]) -> DataFrame:
        paths_by_root = {self.path: []}
        for path in self.files.values():
            paths_by_root.setdefault(
                (
                    f"{self.path}/{_CHANGE_LOG_FOLDER}"
                    if _CHANGE_LOG_FOLDER in path
                    else self.path
                ),
                [],
            ).append(path)
        scans = (
            self.spark.read.load(paths, file_format, schema, basePath=root).selectExpr(
                *columns
            )
            for root, paths in paths_by_root.items()
            if paths or not self.files
        )
        return reduce(DataFrame.union, scans)


class Lake:
    """A data lake that supports concurrent streaming ingestion and maintenance."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._changes = f"{self.path}/{_CHANGE_LOG_FOLDER}"
        self._own = files.PathAllocator(spark)

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the lake's current state."""
        changes = set(files.list_entry_names(self.spark, self._changes))
        revisions = [
            f"{self._changes}/{name}"
            for name in sorted(changes)
            if name.startswith(_REVISION_PREFIX)
        ]
        manifests = (
            files.read_text(self.spark, f"{revision_dir}/{_REPLACED}")
            for revision_dir in revisions
        )
        replaced_ids = {
            file_id for manifest in manifests for file_id in manifest.splitlines()
        }
        reader = self.spark.read.schema(LAKE_SCHEMA)
        paths = reader.parquet(self.path).inputFiles()
        if changes:
            paths += [
                path
                for path in reader.parquet(self._changes).inputFiles()
                if path.split("/")[-3] in changes
            ]
        paths_by_id = {"/".join(path.split("/")[-2:]): unquote(path) for path in paths}
        replaced = {
            file_id: paths_by_id.pop(file_id)
            for file_id in replaced_ids & paths_by_id.keys()
        }
        return Snapshot(self.spark, self.path, revisions, paths_by_id, replaced)

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends each row exactly once, without a shuffle."""
        return (
            df.writeStream.format("parquet")
            .partitionBy(PARTITION_COLUMN)
            .option("path", self.path)
        )

    def commit(self, df: DataFrame, name: str) -> None:
        """Append rows, using ``name`` as the idempotency key."""
        if not files.exists(self.spark, target := f"{self._changes}/change={name}"):
            with self._own.publishing(target) as staging_dir:
                write_lake(df, staging_dir)

    @contextmanager
    def revising(
        self, base: Snapshot, replaced: Snapshot | None = None
    ) -> Iterator[str]:
        """Yield a staging directory for date-partitioned data that supersedes the ``replaced`` files on success.

        Uses optimistic concurrency: fails without changes if another revision has been published since ``base``.
        """
        with self._own.publishing(
            f"{self._changes}/{_REVISION_PREFIX}{len(base.revisions):08d}"
        ) as staging_dir:
            yield staging_dir
            files.create(
                self.spark,
                f"{staging_dir}/{_REPLACED}",
                "\n".join(replaced.files if replaced else ()),
            )

    def discard_replaced(self) -> None:
        """Delete replaced files written by this instance. Any others must be cleaned up by the operator."""
        for file_id, path in self.snapshot().replaced.items():
            self._own.discard_inside(f"{self._changes}/{path.split('/')[-3]}", file_id)


def read_lake(spark: SparkSession, path: str, extra_columns: str = "") -> DataFrame:
    """Read a lake. ``extra_columns`` is the DDL for any columns that a job added to its own copy of the lake."""
    if files.exists(spark, f"{path}/{_CHANGE_LOG_FOLDER}"):
        return Lake(spark, path).snapshot().rows()
    return spark.read.schema(
        ", ".join(filter(None, (LAKE_SCHEMA, extra_columns)))
    ).parquet(path)


def partition_date_between(start_date: date | str, end_date: date | str) -> Column:
    """Return a partition-pruning predicate for an inclusive date range."""
    return F.col(PARTITION_COLUMN).between(
        F.lit(start_date).cast("date"), F.lit(end_date).cast("date")
    )


def rebalance_by_date(df: DataFrame) -> DataFrame:
    """Shuffle rows by date to produce evenly sized files, splitting skewed dates across tasks."""
    return df.hint("rebalance", PARTITION_COLUMN)


def write_lake(df: DataFrame, path: str, *, append: bool = False) -> None:
    """Write date-partitioned Parquet without a shuffle. Rows read from a lake are already clustered by date."""
    df.write.partitionBy(PARTITION_COLUMN).mode(
        "append" if append else "errorifexists"
    ).parquet(path)


def date_folder(path: str, event_date: date | str | None) -> str:
    """Return the partition directory for a date."""
    return f"{path}/{PARTITION_COLUMN}={event_date or '__HIVE_DEFAULT_PARTITION__'}"
