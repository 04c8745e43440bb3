"""Detect air sensor faults: stuck values, deviation from the reference field, and bias relative to peers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.functions.air import expected_raw
from fleetwake.functions.geo import is_valid_position, map_cell
from fleetwake.functions.times import MINUTE, floor_time
from fleetwake.operators.ordered import with_total
from fleetwake.operators.runs import changes, collapse_runs
from fleetwake.operators.timeline import Timeline
from fleetwake.plans.readings import readings
from fleetwake.sources.tables import read_lake_table
from fleetwake.workspace import checkpoint_to_parquet

MIN_STUCK_READINGS = 10
PEER_WINDOW_SECONDS = 10 * MINUTE
MIN_PEER_MEAN = 0.001


def find_stuck_runs(
    lake: DataFrame, min_readings: int = MIN_STUCK_READINGS
) -> DataFrame:
    """Find each rover's runs of at least ``min_readings`` consecutive readings with the same raw value."""
    series = readings(lake.where("air_quality_raw IS NOT NULL"), "air_quality_raw")
    runs = collapse_runs(
        *series,
        ["air_quality_raw"],
        changes("air_quality_raw"),
        least_rows=min_readings
    )
    return runs.selectExpr(
        "rover_id",
        "head.event_time AS start_time",
        "tail.event_time AS end_time",
        "head.air_quality_raw",
        "row_count AS readings",
    )


def _filter_valid_samples(lake: DataFrame) -> DataFrame:
    is_complete = F.expr(
        "rover_id IS NOT NULL AND event_time IS NOT NULL AND air_quality_raw IS NOT NULL"
    )
    return lake.where(is_complete & is_valid_position())


def compare_with_field(lake: DataFrame) -> DataFrame:
    """Measure how far each rover's raw values deviate from the reference air-quality field."""
    return (
        _filter_valid_samples(lake)
        .withColumn("expected", expected_raw())
        .groupBy("rover_id")
        .agg(
            F.expr("count(*) AS readings"),
            F.expr("avg(air_quality_raw) AS mean_observed"),
            F.expr("avg(expected) AS mean_expected"),
            F.expr("sqrt(avg(pow(air_quality_raw - expected, 2))) AS rms_residual"),
        )
    )


def compare_with_peers(
    lake: DataFrame, window_seconds: int = PEER_WINDOW_SECONDS
) -> DataFrame:
    """Compare each rover's mean raw value with that of other rovers in the same map cell and time window.

    The peer mean is derived from the group total minus the rover's own value, which avoids a self-join.
    """
    rover_means = checkpoint_to_parquet(
        _filter_valid_samples(lake)
        .groupBy(
            "rover_id",
            floor_time("event_time", window_seconds).alias("slot"),
            *map_cell()
        )
        .agg(
            F.expr("avg(air_quality_raw) AS own_value"),
            F.expr("hash(rover_id) AS salt"),
        )
    )
    peer_timeline = Timeline.of(rover_means, ["slot", "cell_y", "cell_x"], ["salt"])
    with_rover_counts = with_total(rover_means, peer_timeline, "rovers", F.lit(1))
    return (
        with_total(with_rover_counts, peer_timeline, "total", F.col("own_value"))
        .where("rovers > 1")
        .groupBy("rover_id")
        .agg(
            F.expr("count(*) AS meetings"),
            F.expr("avg(own_value) AS own_mean"),
            F.expr("avg((total - own_value) / (rovers - 1)) AS peer_mean"),
        )
        .withColumn(
            "gain",
            F.when(F.col("peer_mean") >= MIN_PEER_MEAN, F.expr("own_mean / peer_mean")),
        )
    )


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals in which a rover's air sensor is stuck at one value."""
    return find_stuck_runs(read_lake_table(spark, data_dir))


def air_field_residual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each rover's air readings with the reference field to detect faulty sensors."""
    return compare_with_field(read_lake_table(spark, data_dir))


def sensor_peer_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each rover's air sensor bias relative to rovers in the same map cell and time window."""
    return compare_with_peers(read_lake_table(spark, data_dir))
