"""Lifecycle management for streaming queries that start, fail and resume together."""

import json
import math
import threading
import time
import zlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetwake.sources import files
from fleetwake.sources.batch_table import BatchTable, MergeFunction, UpsertTable
from fleetwake.workspace import cached, make_unique_path

BatchHandler = Callable[[DataFrame, int], None]

# Applied to each query unless already set on the session.
STREAM_DEFAULTS = {
    # Store keyed state on local disk with changelog checkpointing, so it can exceed the heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the exact state row count would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Results are emitted as they change, so state eviction can wait for the next non-empty batch.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # Unlike the legacy INT96 encoding, this supports predicate pushdown on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Defaults for checkpoints on a mounted file system. Hadoop already checksums files there, and Spark's
# default file manager may spawn several shell processes per file rename.
MOUNTED_CHECKPOINT_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

_POLL_SECONDS = 0.2
_SETTINGS_LOCK = threading.Lock()


class StreamJob:
    """A group of streaming queries whose checkpoints and tables share a root directory, ``home``.

    Starting the same queries with the same ``home`` resumes them. Without ``trigger_seconds``, the job
    processes all available input and terminates; with it, the job runs until any query stops. Exiting
    a ``with`` block awaits termination.

    ``settle_seconds`` is how long order-sensitive queries buffer messages, for sources that can
    deliver messages out of arrival order across consecutive batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        home: str,
        trigger_seconds: float | None = None,
        settle_seconds: float = 0,
    ):
        self.spark = spark
        self.home = home.rstrip("/")
        self.trigger_seconds = trigger_seconds
        self.settle_seconds = settle_seconds
        self.queries: dict[str, StreamingQuery] = {}

    @classmethod
    def once(
        cls, spark: SparkSession, label: str, home: str | None = None
    ) -> "StreamJob":
        """Create a job that processes all available input and terminates. Without ``home``, it starts from scratch."""
        return cls(spark, home or make_unique_path(spark, label))

    def __enter__(self) -> "StreamJob":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_type is None:
            self.wait()
        else:
            self.stop()

    def path(self, name: str) -> str:
        """Return the path of the output ``name``."""
        return f"{self.home}/{name}"

    def query_id(self, name: str) -> str:
        """Return a started query's ID, which is stable for the lifetime of its checkpoint and batch ID sequence."""
        return json.loads(
            files.read_text(self.spark, f"{self.checkpoint(name)}/metadata")
        )["id"]

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location of the query ``name``."""
        return self.path(f"checkpoints/{name}")

    def table(
        self, name: str, schema: str, merge_fn: MergeFunction | None = None
    ) -> BatchTable:
        """Return a table owned by this job, append-only unless ``merge_fn`` is given."""
        return BatchTable(self.spark, self.path(name), schema, merge_fn)

    def upsert_table(self, name: str, schema: str, keys: Sequence[str]) -> UpsertTable:
        """Return a table owned by this job that upserts rows by ``keys``."""
        return UpsertTable(self.spark, self.path(name), schema, keys)

    def superseded_folders(self) -> list[str]:
        """List the obsolete directories of this job's tables. A run only cleans up directories that it wrote."""
        tables = (
            self.table(name, "unread int")
            for name in files.list_entry_names(self.spark, self.home)
        )
        return [
            path
            for table in tables
            for path in table.superseded_folders()
            if files.exists(self.spark, path)
        ]

    def start(self, name: str, writer: DataStreamWriter) -> None:
        """Start a query with its own checkpoint and the job's trigger."""
        if self.trigger_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{round(self.trigger_seconds * 1000)} milliseconds"
            )
        writer = writer.queryName(f"{name}_{zlib.crc32(self.home.encode()):08x}")
        with _SETTINGS_LOCK, _temporary_conf_defaults(
            self.spark, self._default_settings()
        ):
            self.queries[name] = writer.option(
                "checkpointLocation", self.checkpoint(name)
            ).start()

    def for_each_batch(
        self, name: str, df: DataFrame, handler: BatchHandler, mode: str = "append"
    ) -> None:
        """Start a query that calls ``handler(batch, batch_id)`` per micro-batch. Interrupted batches are replayed."""
        self.start(name, df.writeStream.outputMode(mode).foreachBatch(handler))

    def wait(self, timeout_seconds: float = math.inf) -> bool:
        """Await termination, returning ``False`` on timeout. If a query fails, stop the others and re-raise."""
        deadline = time.monotonic() + timeout_seconds
        try:
            while not self._has_ended():
                if time.monotonic() >= deadline:
                    return False
        except BaseException:
            self.stop()
            raise
        self.stop()
        return True

    def stop(self) -> None:
        """Stop all queries."""
        for query in self.queries.values():
            if query.isActive:
                query.stop()

    def _has_ended(self) -> bool:
        terminated = [
            query.awaitTermination(_POLL_SECONDS) for query in self.queries.values()
        ]
        return all(terminated) or (self.trigger_seconds is not None and any(terminated))

    def _default_settings(self) -> dict[str, str]:
        sc = self.spark.sparkContext
        settings = dict(STREAM_DEFAULTS)
        if files.is_mounted(self.spark, self.home):
            settings |= MOUNTED_CHECKPOINT_DEFAULTS
        if sc.master.startswith("local"):
            # State partitions are never coalesced at runtime, and each one commits its own files.
            settings["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
        return settings


class JobReader(StreamJob):
    """Provides access to a job's tables without starting its queries. The job may be running elsewhere."""

    def start(self, name: str, writer: DataStreamWriter) -> None:
        """Do nothing; only the actual job starts queries."""


def fan_out(*handlers: BatchHandler) -> BatchHandler:
    """Return a handler that computes each batch once and passes it to all ``handlers``."""

    def dispatch_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            for handler in handlers:
                handler(batch, batch_id)

    return handlers[0] if len(handlers) == 1 else dispatch_batch


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session config keys, so a query can copy them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
