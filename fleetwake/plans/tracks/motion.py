"""Motion between consecutive positions: plausibility checks, dead reckoning, and distance and heading summaries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.functions.geo import (
    METERS_PER_DEGREE,
    POSITION_NOISE_METERS,
    displacement_from,
    dead_reckoning_displacement,
    meters_east,
    meters_north,
    normalize_heading,
    max_plausible_distance_meters,
)
from fleetwake.functions.times import utc_date
from fleetwake.plans.readings import (
    CONTACT_GAP_SECONDS,
    positions,
    seconds_driven,
    with_previous_reading,
)
from fleetwake.sources.tables import read_lake_table

SECTOR_DEGREES = 45


def _step_meters() -> Column:
    return F.hypot(*displacement_from("previous"))


def find_impossible_jumps(lake: DataFrame) -> DataFrame:
    """Find steps longer than top speed and position noise allow. A single outlier yields two jumps: out and back."""
    return (
        with_previous_reading(
            positions(lake, "event_id"), "latitude", "longitude", "event_id"
        )
        .withColumn("distance_m", _step_meters())
        .where(
            F.col("distance_m")
            > max_plausible_distance_meters(F.col("elapsed_seconds"))
        )
        .selectExpr(
            "rover_id",
            "event_time",
            "event_id",
            "previous.event_id AS previous_event_id",
            "elapsed_seconds",
            "distance_m",
        )
    )


def total_distance(lake: DataFrame) -> DataFrame:
    """Sum distance and tracked time per rover and UTC day, excluding outages and impossible jumps."""
    elapsed = F.col("elapsed_seconds")
    return (
        with_previous_reading(positions(lake), "latitude", "longitude")
        .withColumn("step_m", _step_meters())
        .withColumn(
            "counts",
            (elapsed <= CONTACT_GAP_SECONDS)
            & (F.col("step_m") <= max_plausible_distance_meters(elapsed)),
        )
        .groupBy("rover_id", utc_date("event_time").alias("utc_date"))
        .agg(
            F.expr("count_if(counts) AS steps"),
            F.expr("count_if(NOT counts) AS skipped_steps"),
            F.expr("sum(IF(counts, step_m, 0)) AS distance_m"),
            F.expr("sum(IF(counts, elapsed_seconds, 0)) AS tracked_seconds"),
        )
    )


def check_dead_reckoning(
    lake: DataFrame, tolerance_meters: float = POSITION_NOISE_METERS
) -> DataFrame:
    """Check each position against a prediction from the previous one, speed and heading. Dead rovers are assumed stationary."""
    valid_readings = lake.where(
        "heading_degrees IS NOT NULL AND speed_meters_per_second IS NOT NULL AND abs(latitude) < 90"
    )
    series = positions(
        valid_readings,
        "event_id",
        "heading_degrees",
        "speed_meters_per_second",
        "is_alive",
    )
    north, east = dead_reckoning_displacement(seconds_driven())
    error_meters = F.hypot(
        meters_north(F.expr("latitude - expected_latitude")),
        meters_east(F.expr("longitude - expected_longitude"), "expected_latitude"),
    )
    meters_per_degree_east = meters_east(F.lit(1.0), "expected_latitude")
    return (
        with_previous_reading(
            series,
            "latitude",
            "longitude",
            "is_alive",
            within_seconds=CONTACT_GAP_SECONDS,
        )
        .where("previous IS NOT NULL")
        .withColumn(
            "expected_latitude", F.col("previous.latitude") + north / METERS_PER_DEGREE
        )
        .withColumn(
            "expected_longitude",
            F.col("previous.longitude") + east / meters_per_degree_east,
        )
        .withColumn("is_off_course", error_meters > tolerance_meters)
        .selectExpr(
            "rover_id",
            "event_time",
            "event_id",
            "expected_latitude",
            "expected_longitude",
            "is_off_course",
        )
    )


def summarize_headings(lake: DataFrame) -> DataFrame:
    """Return the reading count, out-of-range heading count and mean speed per rover and compass sector."""
    sector = F.floor(normalize_heading() / SECTOR_DEGREES).cast("int")
    return (
        lake.where("rover_id IS NOT NULL AND heading_degrees IS NOT NULL")
        .groupBy("rover_id", sector.alias("sector"))
        .agg(
            F.expr("count(*) AS readings"),
            F.expr(
                "count_if(heading_degrees < 0 OR heading_degrees >= 360) AS wrapped"
            ),
            F.expr("avg(speed_meters_per_second) AS mean_speed"),
        )
    )


def impossible_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical steps that exceed the distance a rover can drive in the elapsed time."""
    return find_impossible_jumps(read_lake_table(spark, data_dir))


def distance_travelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rover's daily distance and tracked time, excluding outages and impossible jumps."""
    return total_distance(read_lake_table(spark, data_dir))


def dead_reckoning_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each position from the previous one and flag off-course readings."""
    return check_dead_reckoning(read_lake_table(spark, data_dir))


def heading_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each rover's travel by compass sector."""
    return summarize_headings(read_lake_table(spark, data_dir))
