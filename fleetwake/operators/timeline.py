"""Range-partition hot keys into slices to avoid data skew in ordered operations.

A window partitioned by rover sends the busiest rover's entire history to one task. This module
samples the input to detect hot keys and splits each into slices of roughly equal size, regardless
of how its rows are distributed over time. Every other key is a single slice, so most of the data is
shuffled and sorted only once. Split points affect task size, never the result of an exact operator.
"""

import json
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from fleetwake.operators.groups import group_bounds
from fleetwake.workspace import cached

# Slice size defaults to a quarter of an average task, clamped to these limits. The session config overrides it.
SLICE_ROWS_SETTING = "spark.fleetwake.sliceRows"
LEAST_SLICE_ROWS = 10_000
MOST_SLICE_ROWS = 1_000_000

# Up to this total row count, the extra stages that merge slices cost more than they save.
SMALL_INPUT_ROWS = 100_000

# Slice size grows to stay within this limit, which bounds the sample and any data broadcast per split point.
MAX_SPLIT_POINTS = 30_000

# Helper columns: a slice ID that increases within each key, and a flag that is true for a slice's
# original rows and false for overlap copies.
SLICE, OWN = "_slice", "_own"

_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 32
# Spark adds the partition index to the seed, so keep this far from the seeds used by the initial sample.
_DOWNSAMPLING_SEED = 2**40
_NULL_POSITION = -(2**62)


@dataclass(frozen=True)
class Timeline:
    """Ordering and slicing specification for the rows of each key. Create one with :meth:`of`.

    ``positions`` are the ``order`` columns as bigint SQL expressions. ``cuts`` are the split points,
    each a key hash followed by the start positions of a slice. ``has_crowded_ties`` indicates that
    more rows than fit in a slice share the same key and order values, so they cannot be split.
    ``busy_names`` are the hot keys' values in the first key column, if it is a string column.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    positions: tuple[str, ...]
    cuts: tuple[tuple[int, ...], ...] = ()
    has_crowded_ties: bool = False
    busy_names: tuple[str | None, ...] = ()
    look_back: int = 0
    look_ahead: int = 0

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> "Timeline":
        """Build a timeline by sampling ``df`` in one pass. ``order`` columns must be timestamps, integers or booleans.

        The sample is large enough for the minimum slice size and is cached on the executors. Its size gives an
        estimated row count, which sets the downsampling rate. Only inputs near ``SMALL_INPUT_ROWS`` are fully counted.
        """
        dtypes = dict(df.dtypes)
        unsplit = cls(
            tuple(keys),
            tuple(order),
            tuple(_position(name, dtypes[name]) for name in order),
        )
        name_expr = keys[0] if keys and dtypes[keys[0]] == "string" else "string(NULL)"
        fraction = min(
            _SAMPLES_PER_SLICE
            / (_get_configured_slice_rows(df.sparkSession) or LEAST_SLICE_ROWS),
            1.0,
        )
        with cached(
            df.sample(fraction, seed=0).selectExpr(
                name_expr, unsplit._key_hash, *unsplit.positions
            )
        ) as sample:
            row_count = round(sample.count() / fraction)
            if abs(row_count - SMALL_INPUT_ROWS) < SMALL_INPUT_ROWS / 3:
                row_count = df.count()
            slice_rows = rows_per_slice(df.sparkSession, row_count)
            if row_count <= slice_rows:
                return unsplit
            step = min(_SAMPLES_PER_SLICE, slice_rows)
            sample_table = sample.sample(
                step / slice_rows / fraction, seed=_DOWNSAMPLING_SEED
            ).toArrow()
        points = np.column_stack(
            [column.to_numpy() for column in sample_table.columns[1:]]
        )
        sort_indices = np.lexsort(points.T[::-1])
        points = points[sort_indices]
        split_mask = _select_split_points(points, step)
        return replace(
            unsplit,
            cuts=tuple(dict.fromkeys(map(tuple, points[split_mask].tolist()))),
            has_crowded_ties=bool((points[step:] == points[:-step]).all(axis=1).any()),
            busy_names=tuple(
                sample_table[0].take(sort_indices[split_mask]).unique().to_pylist()
            ),
        )

    def spaced(self, spacing: int) -> "Timeline":
        """Return a copy with split points rounded down to multiples of ``spacing`` in the first order column."""
        split_points = {
            (key_hash, position - position % spacing)
            for key_hash, position, *_ in self.cuts
        }
        return replace(self, cuts=tuple(sorted(split_points)))

    def overlapping(self, look_back: int, look_ahead: int = 0) -> "Timeline":
        """Return a copy whose slices overlap by ``look_back`` and ``look_ahead`` in the first order column.

        Split points are aligned to multiples of the overlap, so overlap rows come only from adjacent slices.
        """
        return replace(
            self.spaced(max(look_back, look_ahead, 1)),
            look_back=look_back,
            look_ahead=look_ahead,
        )

    def is_crowded(self, width: int) -> bool:
        """Return whether any key has more rows within ``width`` positions than an average task processes."""
        splits_per_bucket = Counter(
            (key_hash, position // width) for key_hash, position, *_ in self.cuts
        )
        return max(splits_per_bucket.values(), default=0) > _SLICES_PER_TASK

    def by_first_column(self) -> "Timeline":
        """Return a copy for data reduced to one row per key and value of the first order column."""
        split_points = tuple(
            dict.fromkeys(split_point[:2] for split_point in self.cuts)
        )
        return replace(
            self, order=self.order[:1], positions=self.positions[:1], cuts=split_points
        )

    @property
    def slice_keys(self) -> list[str]:
        """The columns that identify a slice. The slice ID comes first because it is the fastest to sort by."""
        return [SLICE, *self.keys]

    def in_slice(self, *tiebreakers: str) -> WindowSpec:
        """Return a window partitioned by slice and sorted by the order columns, then ``tiebreakers``."""
        return Window.partitionBy(*self.slice_keys).orderBy(
            *dict.fromkeys([*self.order, *tiebreakers])
        )

    def is_cut(self) -> Column:
        """Return a predicate for rows whose key may span multiple slices. It can be pushed down to the scan."""
        if not (self.keys and self.cuts):
            return F.lit(not self.keys)
        hashes = ", ".join(
            dict.fromkeys(f"{split_point[0]}L" for split_point in self.cuts)
        )
        hash_matches = F.expr(f"{self._key_hash} IN ({hashes})")
        # Parquet data skipping works on the key value, but not on its hash.
        return (
            hash_matches
            if None in self.busy_names
            else F.col(self.keys[0]).isin(*self.busy_names) & hash_matches
        )

    def sliced(self, df: DataFrame) -> DataFrame:
        """Assign rows to slices. Input that is already sliced keeps its partitioning."""
        if SLICE in df.columns:
            return df
        offsets = (-self.look_ahead, 0, self.look_back) if self.cuts else (0, 0, 0)
        count_cols = {
            offset: f"_passed_{index}" for index, offset in enumerate(offsets)
        }
        first, current, last = (
            f"{self._key_hash} + zeroifnull({count_cols[offset]})" for offset in offsets
        )
        slices = (
            f"sequence(greatest({first}, _home - 1), least({last}, _home + 1))"
            if any(offsets)
            else "array(_home)"
        )
        return (
            self._with_cuts_passed(df, count_cols)
            .selectExpr("*", f"{current} AS _home")
            .selectExpr("*", f"explode({slices}) AS {SLICE}")
            .selectExpr(*df.columns, SLICE, f"{SLICE} = _home AS {OWN}")
        )

    def lent_onward(self, sliced_df: DataFrame, max_distance: int) -> DataFrame:
        """Return a copy of each row for every later slice that starts within ``max_distance`` of it."""
        last_slice = f"{self._key_hash} + _passed"
        boundary_df = self._with_cuts_passed(
            sliced_df, {max_distance: "_passed"}
        ).where(f"{last_slice} > {SLICE}")
        replicated_df = boundary_df.withColumn(
            SLICE, F.expr(f"explode(sequence({SLICE} + 1, {last_slice}))")
        )
        return replicated_df.withColumn(OWN, F.lit(False)).drop("_passed")

    @property
    def _key_hash(self) -> str:
        return f"shiftright(xxhash64({', '.join(self.keys)}), 1)" if self.keys else "0L"

    def _with_cuts_passed(
        self, df: DataFrame, count_cols: Mapping[int, str]
    ) -> DataFrame:
        """For hot-key rows, add one column per offset counting the split points at or before position + offset.

        This is a binary search with one projection per iteration, which Spark compiles into the scan.
        """
        first, *rest = self.positions
        search_keys = {
            name: [self._key_hash, f"{first} + {offset}L", *rest]
            for offset, name in count_cols.items()
        }
        df = df.withColumns(dict.fromkeys(search_keys, F.when(self.is_cut(), 0)))
        for bit in reversed(range(len(self.cuts).bit_length())):
            pivots = f"from_json('{json.dumps(self.cuts[2**bit - 1 :: 2 ** (bit + 1)])}', 'array<array<bigint>>')"
            search_step = {
                name: F.expr(
                    f"2 * {name} + IF(get({pivots}, {name}) <= array({', '.join(search_key)}), 1, 0)"
                )
                for name, search_key in search_keys.items()
            }
            df = df.withColumns(search_step)
        return df


def drop_slice_overlap(df: DataFrame) -> DataFrame:
    """Drop overlap copies and helper columns from a sliced DataFrame."""
    return df.where(OWN).drop(SLICE, OWN)


def _position(column: str, sql_type: str) -> str:
    bigint_expr = (
        f"unix_micros({column})"
        if sql_type == "timestamp"
        else f"CAST({column} AS bigint)"
    )
    return f"coalesce({bigint_expr}, {_NULL_POSITION}L)"


def rows_per_slice(spark: SparkSession, row_count: int) -> int:
    """Return the target slice size for an input of ``row_count`` rows."""
    target_rows = row_count // (
        _SLICES_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    default = (
        row_count
        if row_count <= SMALL_INPUT_ROWS
        else min(max(target_rows, LEAST_SLICE_ROWS), MOST_SLICE_ROWS)
    )
    return max(
        _get_configured_slice_rows(spark) or default, row_count // MAX_SPLIT_POINTS + 1
    )


def _get_configured_slice_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(SLICE_ROWS_SETTING, None) or 0)


def _select_split_points(points: np.ndarray, step: int) -> np.ndarray:
    """Return a mask selecting every ``step``-th sorted point per key, unless under half a slice would remain."""
    group_ids = np.unique(points[:, 0], return_inverse=True)[1]
    start, end = group_bounds(group_ids)
    index = np.arange(len(points))
    return (
        (index > start[group_ids])
        & ((index - start[group_ids]) % step == 0)
        & (2 * (end[group_ids] - index) >= step)
    )
