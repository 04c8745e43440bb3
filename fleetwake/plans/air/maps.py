"""Air quality and coverage by map cell."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwake.functions.air import aqi_band, aqi_hue
from fleetwake.functions.geo import is_valid_position, map_cell
from fleetwake.functions.rules import is_polluted
from fleetwake.functions.times import HOUR, floor_time, utc_date
from fleetwake.sources.tables import read_lake_table

TOP_CELLS = 10
MIN_CELL_READINGS = 5

# 2 ** 14 HLL registers give a standard error under 1%; a cell with few rovers takes only a few bytes.
COVERAGE_SKETCH_BITS = 14


def filter_mappable_readings(lake_df: DataFrame) -> DataFrame:
    """Keep rows that have an AQI, an event time and a valid position."""
    return lake_df.where(
        F.expr("event_time IS NOT NULL AND air_quality_index IS NOT NULL")
        & is_valid_position()
    )


def hourly_heatmap(lake_df: DataFrame) -> DataFrame:
    """Compute reading and rover counts, mean and max AQI, and the mean's band and colour per hour and cell."""
    return (
        filter_mappable_readings(lake_df)
        .groupBy(floor_time("event_time", HOUR).alias("hour_start"), *map_cell())
        .agg(
            F.expr("count(*) AS readings"),
            F.expr("count(DISTINCT rover_id) AS rovers"),
            F.expr("avg(air_quality_index) AS mean_aqi"),
            F.expr("max(air_quality_index) AS max_aqi"),
        )
        .withColumns({"aqi_band": aqi_band("mean_aqi"), "hue": aqi_hue("mean_aqi")})
    )


def rank_cells(
    lake_df: DataFrame, top_n: int = TOP_CELLS, min_readings: int = MIN_CELL_READINGS
) -> DataFrame:
    """Return the ``top_n`` cells by mean AQI per UTC day, among those with enough readings to be reliable."""
    rank_window = Window.partitionBy("utc_date").orderBy(
        F.desc("mean_aqi"), F.desc("readings"), "cell_y", "cell_x"
    )
    return (
        filter_mappable_readings(lake_df)
        .groupBy(utc_date("event_time").alias("utc_date"), *map_cell())
        .agg(
            F.expr("count(*) AS readings"),
            F.expr("avg(air_quality_index) AS mean_aqi"),
            F.avg(is_polluted().cast("int")).alias("polluted_share"),
        )
        .where(F.col("readings") >= min_readings)
        .withColumn("cell_rank", F.row_number().over(rank_window))
        .where(F.col("cell_rank") <= top_n)
        .selectExpr(
            "utc_date",
            "cell_rank",
            "cell_y",
            "cell_x",
            "readings",
            "mean_aqi",
            "polluted_share",
        )
    )


def estimate_coverage(lake_df: DataFrame) -> DataFrame:
    """Estimate distinct rovers per cell for each UTC day, and overall by merging the daily HLL sketches."""
    daily_df = (
        lake_df.where(
            F.expr("rover_id IS NOT NULL AND event_time IS NOT NULL")
            & is_valid_position()
        )
        .groupBy(*map_cell(), utc_date("event_time").alias("utc_date"))
        .agg(
            F.expr("count(*) AS readings"),
            # Hash the ID first because the sketch ignores empty strings, which are valid IDs.
            F.hll_sketch_agg(F.xxhash64("rover_id"), COVERAGE_SKETCH_BITS).alias(
                "sketch"
            ),
        )
    )
    return (
        daily_df.selectExpr(
            "*", "explode(array(CAST(utc_date AS string), 'all')) AS period"
        )
        .groupBy("cell_y", "cell_x", "period")
        .agg(
            F.expr("sum(readings) AS readings"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_rovers"),
        )
    )


def aqi_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly air quality per map cell, with the dashboard's bands and colours."""
    return hourly_heatmap(read_lake_table(spark, data_dir))


def top_polluted_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most polluted map cells per day."""
    return rank_cells(read_lake_table(spark, data_dir))


def approx_cell_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct rovers that visited each map cell, per day and overall."""
    return estimate_coverage(read_lake_table(spark, data_dir))
