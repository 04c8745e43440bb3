"""Parquet tables with exactly-once appends and upserts from ``foreachBatch``.

Each micro-batch writes only its own rows to a new directory, then creates a commit marker. Readers ignore
uncommitted directories, and replaying a committed batch is a no-op, so a failure at any point neither
loses nor duplicates rows. Nothing is overwritten or renamed, which suits object stores.

Every 8th batch compacts the last 8 into one directory, every 64th the last 64, and so on. Write amplification
and the number of directories per read therefore grow only logarithmically with the number of batches.
"""

import time
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetwake.operators.winners import last_per_key
from fleetwake.sources import files

MergeFunction = Callable[[DataFrame], DataFrame]

FOLDERS_PER_REWRITE = 8
READER_GRACE_SECONDS = 900

_SEED_BATCH = -1
_SWEEP = "sweep"


class _Part(NamedTuple):
    """A data directory holding the merged result of batches ``first..last``."""

    first: int
    last: int
    attempt: str

    @property
    def name(self) -> str:
        return f"{self.first}_{self.last}_{self.attempt}"

    @property
    def is_sweep(self) -> bool:
        return self.attempt.startswith(_SWEEP)

    @classmethod
    def named(cls, name: str) -> "_Part":
        first_batch, last_batch, attempt = name.split("_")
        return cls(int(first_batch), int(last_batch), attempt)


class BatchTable:
    """A table written in micro-batches by a single stream.

    Without ``merge`` it is append-only. Otherwise, it holds ``merge`` applied to all committed rows.
    ``merge`` must preserve the schema and be associative (merging subsets first gives the same result),
    and the rows within each batch must already be merged.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: MergeFunction | None = None,
    ):
        self.spark = spark
        self.path = path
        self._schema = StructType.fromDDL(schema).toNullable()
        self._merge = merge or (lambda rows: rows)
        self._own = files.PathAllocator(spark)
        self._superseded: list[tuple[float, _Part]] = []
        self._last_sweep: _Part | None = None

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch ``before``."""
        parts = self._current_parts(before, swept=before is None)
        df = self._scan(parts)
        return self._merge(df) if len(parts) > 1 else df

    def is_unwritten(self, before: int | None = None) -> bool:
        """Return True if no batch has been committed (prior to batch ``before``, if given)."""
        return not self._current_parts(before)

    def seed(self, rows: DataFrame) -> None:
        """Load initial rows ahead of the first batch. Does nothing if the table already has commits."""
        if self.is_unwritten():
            self.replace(rows, _SEED_BATCH)

    def commit(
        self, rows: DataFrame, batch_id: int, retain: Column | None = None
    ) -> None:
        """Append a batch, unless it has already been committed.

        With ``retain``, the whole table is rewritten to keep only the matching rows, so use it
        for tables that the filter keeps small.
        """
        self._write(
            rows,
            _compaction_start_batch(batch_id) if retain is None else _SEED_BATCH,
            batch_id,
            retain,
        )

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Replace the table's contents with ``rows``, unless ``batch_id`` has already been committed."""
        self._write(rows, _SEED_BATCH, batch_id, absorb=False)

    def sweep(self, retain: Callable[[DataFrame], DataFrame]) -> None:
        """Run a retention sweep between batches, rewriting the table with ``retain`` applied.

        Later batches build on the previous batch, not on the sweep, so sweep timing does not affect results.
        """
        if parts := self._current_parts():
            part = _Part(_SEED_BATCH, parts[0].last, f"{_SWEEP}{time.time_ns()}")
            self._publish(retain(self.read(before=part.last + 1)), part)

    def superseded_folders(self) -> list[str]:
        """List directories, from any run, that neither new readers nor a replay of the last batch need."""
        committed = self._committed_parts()
        current = self._current_parts()
        replay_parts = self._current_parts(before=current[0].last) if current else []
        live_parts = {*current, *replay_parts, *self._current_parts(swept=True)}
        return [self._folder(part) for part in committed if part not in live_parts]

    def _write(
        self,
        rows: DataFrame,
        first_batch: int,
        batch_id: int,
        retain: Column | None = None,
        absorb: bool = True,
    ) -> None:
        parts = self._current_parts()
        if parts and parts[0].last > batch_id:
            raise ValueError(
                f"{self.path} is ahead of its stream; was the checkpoint replaced?"
            )
        if parts and parts[0].last == batch_id:
            # Upstream stateful operators commit their state only if their output is consumed.
            rows.write.format("noop").mode("append").save()
            return
        self._discard_superseded()
        superseded = [part for part in parts if part.first >= first_batch]
        rows = rows.selectExpr(*self._schema.names)
        if superseded and absorb:
            rows = self._merge(rows.unionByName(self._scan(superseded)))
        part = _Part(
            superseded[-1].first if superseded else batch_id, batch_id, uuid.uuid4().hex
        )
        self._publish(rows if retain is None else rows.where(retain), part)
        self._superseded += [(time.monotonic(), old_part) for old_part in superseded]

    def _publish(self, rows: DataFrame, part: _Part) -> None:
        rows.to(self._schema).write.parquet(self._own.claim(self._folder(part)))
        files.create(self.spark, self._own.claim(self._marker(part)))
        if self._last_sweep:
            self._superseded.append((time.monotonic(), self._last_sweep))
        self._last_sweep = part if part.is_sweep else None

    def _discard_superseded(self) -> None:
        """Delete superseded directories written by this run once the reader grace period has elapsed."""
        while (
            self._superseded
            and time.monotonic() - self._superseded[0][0] >= READER_GRACE_SECONDS
        ):
            _, part = self._superseded.pop(0)
            self._own.discard(self._marker(part))
            self._own.discard(self._folder(part))

    def _committed_parts(self) -> list[_Part]:
        return [
            _Part.named(name)
            for name in files.list_entry_names(self.spark, f"{self.path}/commits")
        ]

    def _current_parts(
        self, before: int | None = None, swept: bool = False
    ) -> list[_Part]:
        """Return the fewest committed parts that cover each batch exactly once, newest first.

        With ``swept``, return their latest retention sweep instead, if there is one.
        """
        committed, selected = self._committed_parts(), []
        for part in sorted(committed, key=lambda part: (-part.last, part.first)):
            if not part.is_sweep and (before is None or part.last < before):
                selected.append(part)
                before = part.first
        sweeps = [
            part
            for part in committed
            if swept and part.is_sweep and part.last == selected[0].last
        ]
        return [max(sweeps)] if sweeps else selected

    def _scan(self, parts: Sequence[_Part]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self._schema).limit(0)
        return self.spark.read.schema(self._schema).parquet(*map(self._folder, parts))

    def _folder(self, part: _Part) -> str:
        return f"{self.path}/data/{part.name}"

    def _marker(self, part: _Part) -> str:
        return f"{self.path}/commits/{part.name}"


class UpsertTable:
    """A keyed table in which each batch inserts new keys and overwrites existing ones."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        self._versions = BatchTable(
            spark,
            path,
            f"{schema}, batch_id bigint",
            lambda rows: last_per_key(rows, key, "batch_id"),
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest row for each key (prior to batch ``before``, if given)."""
        return self._versions.read(before).drop("batch_id")

    def is_unwritten(self, before: int | None = None) -> bool:
        """Return True if no batch has been committed (prior to batch ``before``, if given)."""
        return self._versions.is_unwritten(before)

    def commit(
        self, rows: DataFrame, batch_id: int, retain: Column | None = None
    ) -> None:
        """Upsert a batch, which must have unique keys. See :meth:`BatchTable.commit`."""
        self._versions.commit(
            rows.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id, retain
        )

    def sweep(self, retain: Callable[[DataFrame], DataFrame]) -> None:
        """Run a retention sweep. See :meth:`BatchTable.sweep`."""
        self._versions.sweep(retain)


def sum_by_key(*key: str) -> MergeFunction:
    """Return a merge function for counter tables that groups by ``key`` and sums all other columns."""

    def sum_counters(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*key).agg(
            *(F.sum(name).alias(name) for name in rows.columns if name not in key)
        )

    return sum_counters


def _compaction_start_batch(batch_id: int) -> int:
    """Return the earliest batch to compact into the directory for ``batch_id``."""
    span = 1
    while (batch_id + 1) % (span * FOLDERS_PER_REWRITE) == 0:
        span *= FOLDERS_PER_REWRITE
    return batch_id + 1 - span if span <= batch_id or span == 1 else _SEED_BATCH
