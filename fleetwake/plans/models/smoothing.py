"""Estimate each rover's track by Kalman smoothing its position fixes with speed and heading.

Along each axis, motion is modelled as dead reckoning plus process noise (drift) whose variance grows with time;
a fix is the true position plus measurement noise. Both variances are estimated from the fleet's residuals:
measurement noise enters two consecutive residuals with opposite signs, while process noise enters only one.

The filter is an associative scan (Särkkä and García-Fernández, 2021). Each slice of a hot key therefore reduces to
one filter element per direction, and every estimate uses the whole track regardless of slice boundaries.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.functions.geo import (
    METERS_PER_DEGREE,
    POSITION_NOISE_METERS,
    TOP_SPEED,
    course_error,
    dead_reckoning_displacement,
    max_plausible_distance_meters,
)
from fleetwake.functions.times import MICROS_PER_SECOND
from fleetwake.operators.groups import (
    extend_schema,
    group_bounds,
    map_sorted_groups,
    values,
)
from fleetwake.operators.ordered import with_slice_overlap, with_previous
from fleetwake.operators.timeline import OWN, SLICE, Timeline
from fleetwake.plans.readings import (
    CONTACT_GAP_SECONDS,
    ReadingSeries,
    positions,
    seconds_driven,
    with_previous_reading,
)
from fleetwake.sources.tables import read_lake_table
from fleetwake.workspace import checkpoint_to_parquet

_MIN_VARIANCE = 1e-4
_UNTRUSTED_VARIANCE = 1e14
_OUTLIER_MEDIANS = 6
_BINS_PER_DOUBLING = 32
# Number of fixes needed on each side to validate a fix and its adjacent displacements.
_OUTLIER_CONTEXT_FIXES = 4
_DIRECTIONS = {"_past": 1, "_future": -1}
_FIX_COLUMNS = ["rover_id", "event_time", "latitude", "longitude"]


class NoiseModel(NamedTuple):
    """Per-axis variances: measurement noise (``fix``) in m^2 and process noise (``drift``) in m^2/s."""

    fix: float
    drift: float


class _Stretch(NamedTuple):
    """A batch of associative Kalman filter elements, each summarising a run of consecutive fixes.

    Given the position x before the run, the last position has mean ``carry * x + mean`` and ``variance``.
    The run's estimate of x is held in information form, as ``evidence / precision``.
    """

    carry: np.ndarray
    mean: np.ndarray
    variance: np.ndarray
    evidence: np.ndarray
    precision: np.ndarray

    @classmethod
    def unpacked(cls, column: pa.ChunkedArray) -> "_Stretch":
        carry, variance, precision, *components = (
            column.combine_chunks().flatten().to_numpy().reshape(-1, 7).T
        )
        return cls(
            carry,
            components[0] + 1j * components[1],
            variance,
            components[2] + 1j * components[3],
            precision,
        )

    def packed(self) -> pa.Array:
        components = (
            self.mean.real,
            self.mean.imag,
            self.evidence.real,
            self.evidence.imag,
        )
        matrix = np.column_stack(
            [self.carry, self.variance, self.precision, *components]
        )
        return pa.array(list(matrix), pa.list_(pa.float64()))

    def at(self, rows: np.ndarray | slice) -> "_Stretch":
        return _Stretch(*(field[rows] for field in self))

    def then(self, other: "_Stretch") -> "_Stretch":
        scale = 1 / (1 + self.variance * other.precision)
        forward_weight = other.carry * scale
        backward_weight = self.carry * scale
        return _Stretch(
            forward_weight * self.carry,
            forward_weight * (self.mean + self.variance * other.evidence) + other.mean,
            forward_weight * other.carry * self.variance + other.variance,
            backward_weight * (other.evidence - other.precision * self.mean)
            + self.evidence,
            backward_weight * self.carry * other.precision + self.precision,
        )

    def scanned(self, group: np.ndarray, direction: int) -> "_Stretch":
        """Compute an inclusive prefix scan per group (suffix scan for direction -1) by recursive doubling."""
        result = _Stretch(*(field.copy() for field in self))
        stride = direction
        start, end = group_bounds(group)
        rows = np.arange(len(group))
        while rows.size:
            in_bounds = (rows - stride >= start[group[rows]]) & (
                rows - stride < end[group[rows]]
            )
            rows = rows[in_bounds & (result.carry[rows] != 0)]
            result.put(rows, result.at(rows - stride).then(result.at(rows)))
            stride *= 2
        return result

    def put(self, rows: np.ndarray, elements: "_Stretch") -> None:
        for field, new_values in zip(self, elements):
            field[rows] = new_values


def smooth_tracks(lake: DataFrame) -> DataFrame:
    """Return each position with its smoothed estimate, standard error ``sigma_m``, and ``is_outlier`` flag.

    An outlier is a fix that is inconsistent with its neighbours; it is ignored and replaced by an estimate.
    The filter resets after an outage or a persistent position jump.
    """
    series = positions(lake, "heading_degrees", "speed_meters_per_second", "is_alive")
    steps = checkpoint_to_parquet(compute_step_residuals(series))
    noise = estimate_noise(steps)
    timeline = series.timeline
    rows = with_slice_overlap(
        steps.select(*_FIX_COLUMNS, SLICE, OWN, "driven_north", "driven_east"),
        timeline,
        _OUTLIER_CONTEXT_FIXES,
    )
    return map_sorted_groups(
        _with_cross_slice_context(rows, timeline, noise) if timeline.cuts else rows,
        timeline.slice_keys,
        timeline.order,
        partial(_smooth_slices, noise=noise),
        extend_schema(
            steps.select(*_FIX_COLUMNS),
            "smoothed_latitude double, smoothed_longitude double, sigma_m double, is_outlier boolean",
        ),
    )


def compute_step_residuals(series: ReadingSeries) -> DataFrame:
    """Return each position with its dead-reckoning displacement from the previous one and the residual, in metres.

    ``error_product`` is the dot product of the current and previous residuals. Out-of-range speeds are
    treated as missing.
    """
    steps = with_previous_reading(
        series, "latitude", "longitude", "is_alive", within_seconds=CONTACT_GAP_SECONDS
    )
    north, east = course_error("previous", seconds_driven())
    speed = F.col("speed_meters_per_second")
    residuals = (
        steps.withColumn(
            "speed_meters_per_second", F.when(speed.between(0, TOP_SPEED), speed)
        )
        .withColumns(
            dict(
                zip(
                    ["driven_north", "driven_east"],
                    dead_reckoning_displacement(seconds_driven()),
                )
            )
        )
        .withColumn("error", F.struct(north.alias("north"), east.alias("east")))
        .drop("previous")
    )
    return with_previous(residuals, series.timeline, "error").selectExpr(
        *_FIX_COLUMNS,
        SLICE,
        OWN,
        "elapsed_seconds",
        "driven_north",
        "driven_east",
        "hypot(error.north, error.east) AS error_m",
        "hypot(previous.error.north, previous.error.east) AS error_before_m",
        "error.north * previous.error.north + error.east * previous.error.east AS error_product",
    )


def estimate_noise(steps: DataFrame) -> NoiseModel:
    """Estimate both noise variances by the method of moments, excluding residuals far above the median."""
    error_bin = F.expr(f"ceil({_BINS_PER_DOUBLING} * log2(error_m + 1e-9)) AS size")
    # Unlike a quantile sketch, a histogram gives the same median regardless of partitioning.
    histogram = sorted(
        steps.where("error_m < double('inf')").groupBy(error_bin).count().collect()
    )
    if not histogram:
        return NoiseModel(POSITION_NOISE_METERS**2, _MIN_VARIANCE)
    bins, counts = np.array(histogram).T
    median = 2 ** float(
        bins[np.searchsorted(np.cumsum(counts), counts.sum() / 2)] / _BINS_PER_DOUBLING
    )
    outlier_threshold = _OUTLIER_MEDIANS * median
    variance, covariance, mean_elapsed_seconds = (
        steps.where(F.col("error_m") <= outlier_threshold)
        .selectExpr(
            "avg(error_m * error_m) / 2",
            f"zeroifnull(avg(error_product) FILTER (WHERE error_before_m <= {outlier_threshold!r}D)) / 2",
            "avg(elapsed_seconds)",
        )
        .first()
    )
    fix_variance = max(min(-covariance, variance / 2), _MIN_VARIANCE)
    return NoiseModel(
        fix_variance,
        max((variance - 2 * fix_variance) / mean_elapsed_seconds, _MIN_VARIANCE),
    )


def _with_cross_slice_context(
    rows: DataFrame, timeline: Timeline, noise: NoiseModel
) -> DataFrame:
    """Add ``_past`` and ``_future``: filter elements summarising the rover's fixes before and after the row's slice."""
    keys = timeline.slice_keys
    schema = extend_schema(
        rows.select(keys), "_past array<double>, _future array<double>"
    )

    def summarise_slices(fixes: pa.Table, group: np.ndarray) -> pa.Table:
        owned_rows, group, (forward, backward) = _run_slice_filters(fixes, group, noise)
        start, end = group_bounds(group)
        elements = [forward.at(end - 1).packed(), backward.at(start).packed()]
        return pa.table(
            [*owned_rows.select(keys).take(start).columns, *elements],
            [*keys, *_DIRECTIONS],
        )

    def scan_summaries(slices: pa.Table, rover_group: np.ndarray) -> pa.Table:
        result = slices.select(keys)
        for (name, direction), boundary_index in zip(
            _DIRECTIONS.items(), group_bounds(rover_group) - np.array([[0], [1]])
        ):
            index = np.arange(len(rover_group))
            neighbour_index = pa.array(
                index - direction, mask=index == boundary_index[rover_group]
            )
            elements = _Stretch.unpacked(slices[name]).scanned(rover_group, direction)
            result = result.append_column(name, elements.packed().take(neighbour_index))
        return result

    summaries = map_sorted_groups(
        rows.where(timeline.is_cut()), keys, timeline.order, summarise_slices, schema
    )
    # Small enough to broadcast: one row per slice of a split key, and the timeline caps the number of splits.
    slice_context = map_sorted_groups(
        summaries, timeline.keys, [SLICE], scan_summaries, schema
    )
    return rows.repartition(*keys).join(F.broadcast(slice_context), keys, "left")


def _smooth_slices(rows: pa.Table, group: np.ndarray, noise: NoiseModel) -> pa.Table:
    """Apply two-filter smoothing: combine the forward and backward estimates, counting their shared fix once."""
    owned_rows, group, scans = _run_slice_filters(rows, group, noise)
    for name, scan in zip(_DIRECTIONS, scans):
        if name in owned_rows.column_names:
            context_indices = np.flatnonzero(owned_rows[name].is_valid())
            scan.put(
                context_indices,
                _Stretch.unpacked(owned_rows[name].drop_null()).then(
                    scan.at(context_indices)
                ),
            )
    fix, (forward, backward) = _to_complex_positions(owned_rows), scans
    fix_variance = np.where(
        values(owned_rows, "is_outlier"), _UNTRUSTED_VARIANCE, noise.fix
    )
    variance = 1 / (1 / forward.variance + 1 / backward.variance - 1 / fix_variance)
    smoothed = fix + variance * (
        (forward.mean - fix) / forward.variance
        + (backward.mean - fix) / backward.variance
    )
    return (
        owned_rows.select(_FIX_COLUMNS)
        .append_column("smoothed_latitude", pa.array(smoothed.imag))
        .append_column("smoothed_longitude", pa.array(smoothed.real))
        .append_column("sigma_m", pa.array(np.sqrt(variance)))
        .append_column("is_outlier", owned_rows["is_outlier"])
    )


def _to_complex_positions(rows: pa.Table) -> np.ndarray:
    """Encode positions as complex numbers, ``longitude + 1j * latitude``, in degrees."""
    return values(rows, "longitude") + 1j * values(rows, "latitude")


def _run_slice_filters(
    rows: pa.Table, group: np.ndarray, noise: NoiseModel
) -> tuple[pa.Table, np.ndarray, list[_Stretch]]:
    """Return the non-overlap rows with ``is_outlier``, their group IDs, and the per-slice forward and backward scans."""
    fix = _to_complex_positions(rows)
    seconds = np.diff(values(rows, "event_time"), prepend=0) / MICROS_PER_SECOND
    has_prev = (np.diff(group, prepend=-1) == 0) & (seconds <= CONTACT_GAP_SECONDS)
    seconds = np.where(has_prev, seconds, 1.0)
    is_outlier, continues_track, reference_latitude = _classify_fixes(
        fix, seconds, has_prev
    )

    east = values(rows, "driven_east") / np.cos(np.radians(reference_latitude))
    displacement = (east + 1j * values(rows, "driven_north")) / METERS_PER_DEGREE
    residual_meters = _degrees_to_meters(
        fix - np.roll(fix, 1) - displacement, reference_latitude
    )
    expected_variance = 2 * noise.fix + noise.drift * seconds
    # Inflate the process variance where speed and heading are missing or inconsistent with two valid fixes.
    is_inconsistent = (
        (residual_meters**2 > _OUTLIER_MEDIANS**2 * expected_variance)
        & ~is_outlier
        & ~np.roll(is_outlier, 1)
    )
    process_variance = np.where(
        is_inconsistent | np.isnan(displacement),
        max_plausible_distance_meters(seconds) ** 2,
        noise.drift * seconds,
    )
    displacement = np.where(is_inconsistent, 0, np.nan_to_num(displacement))
    fix_variance = np.where(is_outlier, _UNTRUSTED_VARIANCE, noise.fix)

    forward = _init_filter_elements(
        fix, fix_variance, displacement, process_variance, continues_track
    )
    backward = _init_filter_elements(
        fix,
        fix_variance,
        *(
            np.roll(array, -1)
            for array in (-displacement, process_variance, continues_track)
        ),
    )
    is_owned = values(rows, OWN)
    scans = [
        forward.at(is_owned).scanned(group[is_owned], 1),
        backward.at(is_owned).scanned(group[is_owned], -1),
    ]
    return (
        rows.append_column("is_outlier", pa.array(is_outlier)).filter(is_owned),
        group[is_owned],
        scans,
    )


def _degrees_to_meters(degrees: np.ndarray, latitude: np.ndarray) -> np.ndarray:
    return (
        np.hypot(degrees.imag, degrees.real * np.cos(np.radians(latitude)))
        * METERS_PER_DEGREE
    )


def _classify_fixes(
    fix: np.ndarray, seconds: np.ndarray, has_prev: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return an outlier flag, a track continuity flag and a reliable reference latitude for each fix."""
    prev_fix = np.roll(fix, 1)
    next_fix = np.roll(fix, -1)
    has_next = np.roll(has_prev, -1)
    fits_prev = has_prev & (
        _degrees_to_meters(fix - prev_fix, fix.imag)
        <= max_plausible_distance_meters(seconds)
    )
    fits_next = np.roll(fits_prev, -1)
    prev_fits_next = _degrees_to_meters(
        next_fix - prev_fix, next_fix.imag
    ) <= max_plausible_distance_meters(seconds + np.roll(seconds, -1))
    neighbours_agree = np.select(
        [has_prev & has_next, has_prev, has_next],
        [prev_fits_next, np.roll(fits_prev, 1), np.roll(fits_next, -1)],
        default=False,
    )
    is_suspect = ~fits_prev & ~fits_next & neighbours_agree
    is_outlier = (
        is_suspect
        & ~(has_prev & np.roll(is_suspect, 1))
        & ~(has_next & np.roll(is_suspect, -1))
    )
    continues_track = has_prev & (fits_prev | is_outlier | np.roll(is_outlier, 1))
    return (
        is_outlier,
        continues_track,
        np.where(is_outlier, np.where(has_prev, prev_fix, next_fix), fix).imag,
    )


def _init_filter_elements(
    fix: np.ndarray,
    fix_variance: np.ndarray,
    displacement: np.ndarray,
    process_variance: np.ndarray,
    continues_track: np.ndarray,
) -> _Stretch:
    """Build one filter element from each fix and the displacement leading to it."""
    total_variance = process_variance + fix_variance
    carry = np.where(continues_track, fix_variance / total_variance, 0.0)
    gain = np.where(continues_track, process_variance / total_variance, 1.0)
    precision = continues_track / total_variance
    return _Stretch(
        carry,
        carry * displacement + gain * fix,
        gain * fix_variance,
        (fix - displacement) * precision,
        precision,
    )


def track_smoothing_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rover's smoothed track and its uncertainty, using noise levels estimated from the data."""
    return smooth_tracks(read_lake_table(spark, data_dir))
