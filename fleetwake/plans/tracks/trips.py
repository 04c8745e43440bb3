"""Sessionize each rover's readings into trips, which are periods of continuous contact."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.functions.geo import displacement_from, max_plausible_distance_meters
from fleetwake.functions.times import seconds_to_micros, micros_between
from fleetwake.operators.runs import collapse_runs
from fleetwake.plans.readings import (
    CONTACT_GAP_SECONDS,
    positions,
    with_previous_reading,
)
from fleetwake.sources.tables import read_lake_table


def find_trips(lake: DataFrame, gap_seconds: float = CONTACT_GAP_SECONDS) -> DataFrame:
    """Return one row per trip with its start and end times and positions, distance and battery usage.

    Distance excludes impossible jumps. Battery usage sums only decreases, so charging mid-trip does not offset it.
    """
    series = positions(lake, "battery_percent")
    steps = with_previous_reading(
        series, "latitude", "longitude", "battery_percent", within_seconds=gap_seconds
    )
    step_meters = F.hypot(*displacement_from("previous"))

    def follows_outage(previous: Column, current: Column) -> Column:
        return micros_between(
            previous["event_time"], current["event_time"]
        ) > seconds_to_micros(gap_seconds)

    trips = collapse_runs(
        steps.withColumn(
            "step_m",
            F.when(
                step_meters <= max_plausible_distance_meters(F.col("elapsed_seconds")),
                step_meters,
            ).otherwise(0.0),
        ),
        series.timeline,
        ["latitude", "longitude"],
        follows_outage,
        piece_measures=[
            F.expr("sum(step_m) AS piece_m"),
            F.expr(
                "sum(greatest(previous.battery_percent - battery_percent, 0)) AS piece_drain"
            ),
        ],
        run_measures=[
            F.expr("sum(piece_m) AS distance_m"),
            F.expr("sum(piece_drain) AS battery_used"),
        ],
    )
    return trips.selectExpr(
        "rover_id",
        "head.event_time AS start_time",
        "tail.event_time AS end_time",
        "row_count AS readings",
        "head.latitude AS start_latitude",
        "head.longitude AS start_longitude",
        "tail.latitude AS end_latitude",
        "tail.longitude AS end_longitude",
        "distance_m",
        "battery_used",
    )


def rover_trips(
    spark: SparkSession, data_dir: str, gap_seconds: float = CONTACT_GAP_SECONDS
) -> DataFrame:
    """Return all historical trips with their endpoints, distance and battery usage."""
    return find_trips(read_lake_table(spark, data_dir), gap_seconds)
