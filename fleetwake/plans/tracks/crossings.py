"""Detect geofence crossings, where rovers exit or re-enter an area."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.functions.geo import MAP_AREA, Area
from fleetwake.functions.times import seconds_between
from fleetwake.operators.runs import changes, collapse_runs
from fleetwake.plans.readings import positions
from fleetwake.sources.tables import read_lake_table


def find_crossings(lake: DataFrame, area: Area = MAP_AREA) -> DataFrame:
    """Return the first reading after each boundary crossing. Re-entries include the time spent outside."""
    series = positions(lake.withColumn("inside", area.contains()), "inside")
    runs = collapse_runs(
        *series, ["inside", "latitude", "longitude"], changes("inside")
    )
    return runs.where("next IS NOT NULL").select(
        "rover_id",
        "next.event_time",
        F.expr("IF(next.inside, 'enter', 'exit') AS direction"),
        "next.latitude",
        "next.longitude",
        F.when(
            F.col("next.inside"), seconds_between("head.event_time", "next.event_time")
        ).alias("seconds_outside"),
    )


def map_area_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when rovers exit or re-enter the area covered by the dashboard map."""
    return find_crossings(read_lake_table(spark, data_dir))
