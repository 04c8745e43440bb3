"""Forecast battery life by fitting a least-squares line to each discharge cycle."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.functions.rules import BATTERY_LIMIT
from fleetwake.functions.times import seconds_to_micros, micros_between
from fleetwake.operators.runs import RUN_SEGMENT_COLUMN, collapse_runs
from fleetwake.plans.readings import readings
from fleetwake.sources.tables import read_lake_table

DISCHARGE_GAP_SECONDS = 300
MIN_READINGS = 5


def forecast_battery_life(
    lake_df: DataFrame, min_readings: int = MIN_READINGS
) -> DataFrame:
    """Estimate each discharge cycle's drain rate and the seconds until the battery is low and until it is empty.

    A cycle ends when the level rises or after a long gap. The regression is computed from
    per-segment moments, with times and levels shifted to nearby origins for numerical stability.
    """
    series = readings(
        lake_df.where("battery_percent > 0 AND battery_percent <= 100"),
        "battery_percent",
    )
    segment_seconds_sql = f"(unix_micros(event_time) - {RUN_SEGMENT_COLUMN}) / 1e6"
    segment_moments = [
        f"avg({segment_seconds_sql}) AS mean_time",
        "avg(battery_percent) AS mean_level",
        f"var_pop({segment_seconds_sql}) AS time_variance",
        f"covar_pop({segment_seconds_sql}, battery_percent) AS covariance",
    ]
    time_offset_sql = (
        f"(mean_time + ({RUN_SEGMENT_COLUMN} - unix_micros(head.event_time)) / 1e6)"
    )
    level_offset_sql = "(mean_level - head.battery_percent)"
    run_sums = [
        f"sum(piece_rows * {time_offset_sql}) AS t",
        f"sum(piece_rows * {level_offset_sql}) AS b",
        f"sum(piece_rows * (time_variance + {time_offset_sql} * {time_offset_sql})) AS tt",
        f"sum(piece_rows * (covariance + {time_offset_sql} * {level_offset_sql})) AS tb",
    ]
    discharges_df = collapse_runs(
        *series,
        ["battery_percent"],
        _starts_discharge,
        least_rows=min_readings,
        piece_measures=[F.expr(moment_sql) for moment_sql in segment_moments],
        run_measures=[F.expr(sum_sql) for sum_sql in run_sums],
    )
    return (
        discharges_df.where("tail.battery_percent < head.battery_percent")
        .selectExpr(
            "rover_id",
            "head.event_time AS start_time",
            "tail.event_time AS end_time",
            "row_count AS readings",
            "tail.battery_percent AS last_battery",
            "try_divide(t * b / row_count - tb, tt - t * t / row_count) AS drain_per_second",
        )
        .selectExpr(
            "*",
            "try_divide(last_battery, drain_per_second) AS seconds_to_empty",
            f"try_divide(greatest(last_battery - {BATTERY_LIMIT}, 0), drain_per_second) AS seconds_to_low",
        )
    )


def _starts_discharge(before: Column, after: Column) -> Column:
    exceeds_max_gap = micros_between(
        before["event_time"], after["event_time"]
    ) > seconds_to_micros(DISCHARGE_GAP_SECONDS)
    return exceeds_max_gap | (after["battery_percent"] > before["battery_percent"])


def battery_life_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each discharge cycle's drain rate, time to the low-battery alert and time to empty."""
    return forecast_battery_life(read_lake_table(spark, data_dir))
