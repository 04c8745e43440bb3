"""Row-level validation of the lake against the constraints of the telemetry format."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.functions.air import aqi_from_raw
from fleetwake.functions.common import is_blank
from fleetwake.functions.geo import MIN_SPEED, TOP_SPEED, is_valid_position
from fleetwake.functions.rules import is_polluted
from fleetwake.functions.times import is_after_epoch
from fleetwake.sources.files import publishing
from fleetwake.sources.lake import PARTITION_COLUMN, read_lake
from fleetwake.sources.tables import read_lake_table
from fleetwake.workspace import make_unique_path


def broken_rules() -> Column:
    """Return the names of the validation rules a row violates. Only IDs, event time and position are required."""
    violations = {
        "blank_id": is_blank("event_id") | is_blank("rover_id"),
        "bad_time": ~is_after_epoch("event_time").eqNullSafe(True),
        "bad_position": ~is_valid_position().eqNullSafe(True),
        "bad_heading": F.expr("heading_degrees < 0 OR heading_degrees >= 360"),
        "bad_speed": ~F.col("speed_meters_per_second").between(MIN_SPEED, TOP_SPEED),
        "bad_battery": F.expr("battery_percent NOT BETWEEN 0 AND 100"),
        "bad_air": F.expr("air_quality_raw NOT BETWEEN 0 AND 1"),
        "alive_mismatch": F.expr("is_alive != (battery_percent > 0)"),
        "key_mismatch": F.expr("kafka_key != rover_id"),
    }
    return F.array_compact(
        F.array(
            *(F.when(is_violated, rule) for rule, is_violated in violations.items())
        )
    )


def split_by_validity(lake: DataFrame, target: str) -> DataFrame:
    """Publish two lakes in one pass, ``verdict=valid`` and ``verdict=quarantined``, under ``target``.

    Returns the quarantined rows, each with its ``broken_rules``.
    """
    validated = lake.withColumn("broken_rules", broken_rules()).withColumn(
        "verdict", F.expr("IF(size(broken_rules) = 0, 'valid', 'quarantined')")
    )
    with publishing(lake.sparkSession, target) as staging_path:
        validated.write.partitionBy("verdict", PARTITION_COLUMN).parquet(staging_path)
    published = read_lake(
        lake.sparkSession, target, "broken_rules array<string>, verdict string"
    )
    return published.where("verdict = 'quarantined'").drop("verdict")


def find_index_mismatches(lake: DataFrame) -> DataFrame:
    """Find rows whose AQI does not match their raw value, and flag mismatches that change the alert outcome."""
    return (
        lake.select("event_id", "rover_id", "air_quality_raw", "air_quality_index")
        .where("air_quality_raw IS NOT NULL AND air_quality_index IS NOT NULL")
        .withColumn("expected_index", aqi_from_raw())
        .where("air_quality_index IS DISTINCT FROM expected_index")
        .withColumn(
            "verdict",
            F.expr("IF(expected_index IS NULL, 'raw_out_of_range', 'mismatch')"),
        )
        .withColumn("changes_alert", is_polluted() != is_polluted("expected_index"))
    )


def reading_validation(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine invalid lake rows and return one row per rule violation."""
    quarantined = split_by_validity(
        read_lake_table(spark, data_dir),
        target or make_unique_path(spark, "validated-lake"),
    )
    return quarantined.selectExpr(
        "event_id", "rover_id", "kafka_timestamp", "explode(broken_rules) AS rule"
    )


def aqi_index_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings whose air-quality index is inconsistent with their raw sensor value."""
    return find_index_mismatches(read_lake_table(spark, data_dir))
