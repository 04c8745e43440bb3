"""Score events by their Mahalanobis distance from the fleet's baseline behaviour.

Outliers would inflate a plain covariance estimate and mask themselves. Signals are therefore first
standardized with quantile-based robust scaling, and the covariance is estimated from inliers only.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.functions.air import INDEX_FLOOR, INDEX_SPAN
from fleetwake.functions.common import clamp
from fleetwake.functions.geo import course_error
from fleetwake.plans.readings import (
    CONTACT_GAP_SECONDS,
    has_rover_and_event_time,
    readings,
    seconds_driven,
    with_previous_reading,
)
from fleetwake.sources.tables import read_lake_table
from fleetwake.workspace import checkpoint_to_parquet

ANOMALY_SCORE = 8.0
INLIER_DEVIATIONS = 6.0

# The 5% and 95% quantiles of a normal distribution lie this many standard deviations apart.
_QUANTILE_SPAN = 3.29
_VARIANCE_FLOOR = 0.25
_MAX_DEVIATION = 1e9


class Signal(NamedTuple):
    """A SQL expression over an event and its ``previous`` reading, with its smallest meaningful change."""

    formula: str
    resolution: float


SIGNALS = {
    "speed": Signal("speed_meters_per_second", 0.1),
    "speed_change": Signal(
        "speed_meters_per_second - previous.speed_meters_per_second", 0.1
    ),
    "turn": Signal(
        "pmod(heading_degrees - previous.heading_degrees + 180, 360) - 180", 2.0
    ),
    "course_error": Signal("log1p(miss_m)", 0.3),
    "battery": Signal("battery_percent", 1.0),
    "battery_drain": Signal(
        "(previous.battery_percent - battery_percent) / greatest(elapsed_seconds, 1)",
        0.01,
    ),
    "air": Signal("air_quality_raw", 0.01),
    "air_change": Signal("air_quality_raw - previous.air_quality_raw", 0.005),
    "index_mismatch": Signal(
        f"air_quality_index - ({INDEX_FLOOR} + {INDEX_SPAN} * air_quality_raw)", 0.5
    ),
}


class BaselineModel(NamedTuple):
    """The centre and scale of each signal, and a whitening matrix that decorrelates the standardized signals."""

    centre: np.ndarray
    scale: np.ndarray
    whitening: np.ndarray


def extract_signals(lake_df: DataFrame) -> DataFrame:
    """Compute the signals for every lake row. Signals that need a recent previous reading may be null."""
    lag_columns = [
        "latitude",
        "longitude",
        "heading_degrees",
        "speed_meters_per_second",
    ]
    lag_columns += ["battery_percent", "air_quality_raw", "is_alive"]
    lagged_df = with_previous_reading(
        readings(lake_df, *lag_columns),
        *lag_columns,
        within_seconds=CONTACT_GAP_SECONDS,
    )
    join_keys = ["event_time", "rover_id"]
    # Rows without a valid event time have no previous reading, and would skew the join by sharing one key per rover.
    invalid_key_df = lake_df.where(~has_rover_and_event_time().eqNullSafe(True))
    return (
        lake_df.where(has_rover_and_event_time())
        .join(
            lagged_df.select(*join_keys, "previous", "elapsed_seconds"),
            join_keys,
            "left",
        )
        .unionByName(invalid_key_df, allowMissingColumns=True)
        .withColumn("miss_m", F.hypot(*course_error("previous", seconds_driven())))
        .selectExpr(
            "event_id",
            "rover_id",
            "event_time",
            *(f"{signal.formula} AS {name}" for name, signal in SIGNALS.items()),
        )
    )


def fit_baseline_model(signals_df: DataFrame) -> BaselineModel:
    """Fit the model with two aggregations, each of which returns a single row."""
    quantiles_df = signals_df.selectExpr(
        *(
            f"percentile_approx({name}, array(.05D, .5D, .95D), 1000)"
            for name in SIGNALS
        )
    )
    p05, centre, p95 = np.array(
        [quantiles or [0.0] * 3 for quantiles in quantiles_df.first()]
    ).T
    scale = np.maximum(
        (p95 - p05) / _QUANTILE_SPAN, [signal.resolution for signal in SIGNALS.values()]
    )

    names = list(SIGNALS)
    row_indices, col_indices = np.tril_indices(len(names))
    inliers_df = _standardize_signals(signals_df, centre, scale).where(
        " AND ".join(f"abs({name}) < {INLIER_DEVIATIONS}" for name in names)
    )
    moments_df = inliers_df.selectExpr(
        *(
            f"zeroifnull(avg({names[i]} * {names[j]}))"
            for i, j in zip(row_indices, col_indices)
        )
    )
    covariance = np.zeros((len(names), len(names)))
    covariance[row_indices, col_indices] = covariance[col_indices, row_indices] = (
        moments_df.first()[:]
    )
    # The variance floor prevents noise from being flagged in a signal that was constant during training.
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    return BaselineModel(
        centre, scale, (eigenvectors / np.sqrt(eigenvalues.clip(min=_VARIANCE_FLOOR))).T
    )


def score_signals(
    signals_df: DataFrame, model: BaselineModel, threshold: float = ANOMALY_SCORE
) -> DataFrame:
    """Return each event's ``anomaly_score`` and the signal that deviates most. Null signals count as zero deviation."""
    component_exprs = (
        " + ".join(f"{name} * {weight!r}D" for name, weight in zip(SIGNALS, weights))
        for weights in model.whitening.tolist()
    )
    magnitudes_sql = ", ".join(
        f"struct(abs({name}) AS size, '{name}' AS name)" for name in SIGNALS
    )
    scored_df = _standardize_signals(signals_df, model.centre, model.scale).selectExpr(
        "event_id",
        "rover_id",
        "event_time",
        f"sqrt({' + '.join(f'pow({component}, 2)' for component in component_exprs)}) AS anomaly_score",
        f"greatest({magnitudes_sql}).name AS main_signal",
    )
    return scored_df.withColumn("is_anomaly", F.col("anomaly_score") > threshold)


def _standardize_signals(
    signals_df: DataFrame, centre: np.ndarray, scale: np.ndarray
) -> DataFrame:
    """Centre and scale the signals, clamping them so that even extreme readings get a finite score."""
    deviations = {
        name: clamp(
            F.zeroifnull((F.col(name) - signal_centre) / signal_scale),
            -_MAX_DEVIATION,
            _MAX_DEVIATION,
        )
        for name, signal_centre, signal_scale in zip(
            SIGNALS, centre.tolist(), scale.tolist()
        )
    }
    return signals_df.withColumns(deviations)


def score_anomalies(lake_df: DataFrame) -> DataFrame:
    """Fit a baseline model on the lake and score every row against it."""
    signals_df = checkpoint_to_parquet(extract_signals(lake_df))
    return score_signals(signals_df, fit_baseline_model(signals_df))


def telemetry_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score for each event from its motion, battery and air quality readings."""
    return score_anomalies(read_lake_table(spark, data_dir))
