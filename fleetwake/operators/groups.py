"""Apply vectorised Python functions to many small sorted groups at once.

``applyInPandas`` has a fixed per-group overhead, which dominates when there are millions of small
groups. Here, each function call receives an Arrow batch of complete groups instead.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

GroupFunction = Callable[[pa.Table, np.ndarray], pa.Table]


def map_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    func: GroupFunction,
    schema: StructType | str,
) -> DataFrame:
    """Call ``func(rows, group)`` on batches of complete groups, each sorted by ``order``.

    ``group`` holds each row's zero-based group index. Keys must not be null, and the caller must
    choose them so that group sizes are bounded.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in _align_batches_to_groups(batches, keys):
            group = np.concatenate([[0], np.cumsum(_differs_from_next(rows, keys))])
            yield from func(rows, group).to_batches()

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(process_partition, schema)
    )


def extend_schema(df: DataFrame, columns: str) -> StructType:
    """Return the schema of ``df`` with the fields in the DDL string ``columns`` appended."""
    return StructType([*df.schema, *StructType.fromDDL(columns)])


def values(rows: pa.Table, column_name: str) -> np.ndarray:
    """Return a column as a NumPy array, converting timestamps to epoch microseconds."""
    column = rows[column_name]
    return (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
    ).to_numpy()


def group_bounds(group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and end (exclusive) row indices of each group."""
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    return starts, np.append(starts[1:], len(group))


def _differs_from_next(
    rows: pa.Table | pa.RecordBatch, keys: Sequence[str]
) -> np.ndarray:
    differs = np.zeros(rows.num_rows - 1, dtype=bool)
    for key in keys:
        differs |= pc.not_equal(rows[key][:-1], rows[key][1:]).to_numpy(
            zero_copy_only=False
        )
    return differs


def _align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Rebatch sorted rows so that no group spans multiple batches."""
    buffer = []
    for batch in filter(len, batches):
        boundaries = np.flatnonzero(_differs_from_next(batch, keys))
        if boundaries.size:
            split_index = int(boundaries[-1]) + 1
            yield pa.Table.from_batches([*buffer, batch[:split_index]])
            buffer, batch = [], batch[split_index:]
        buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)
