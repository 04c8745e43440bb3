"""Contiguous pollution zones and spatial interpolation of unvisited cells."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.functions.geo import map_cell
from fleetwake.functions.rules import is_polluted
from fleetwake.functions.times import HOUR, floor_time, utc_date
from fleetwake.operators.components import with_grid_zone
from fleetwake.operators.ordered import with_total
from fleetwake.operators.timeline import Timeline
from fleetwake.plans.air.maps import filter_mappable_readings
from fleetwake.sources.tables import read_lake_table

ZONE_CELLS_PER_DEGREE = 1000
FILL_RINGS = 5


def find_zones(
    lake_df: DataFrame, cells_per_degree: int = ZONE_CELLS_PER_DEGREE
) -> DataFrame:
    """Label each UTC day's polluted cells with their zone (connected component) and its cell count."""
    polluted_df = (
        filter_mappable_readings(lake_df)
        .groupBy(utc_date("event_time").alias("utc_date"), *map_cell(cells_per_degree))
        .agg(F.expr("avg(air_quality_index) AS mean_aqi"))
        .where(is_polluted("mean_aqi"))
    )
    cells_df = with_grid_zone(polluted_df, ["utc_date"])
    zone_timeline = Timeline.of(
        cells_df, ["utc_date", "zone_y", "zone_x"], ["cell_y", "cell_x"]
    )
    return with_total(cells_df, zone_timeline, "zone_cells", F.lit(1)).selectExpr(
        *cells_df.columns, "zone_cells"
    )


def fill_gaps(lake_df: DataFrame, num_rings: int = FILL_RINGS) -> DataFrame:
    """Fill the hourly map outward ring by ring, giving each new cell the mean of its populated neighbours.

    ``fill_round`` is a cell's ring, or 0 if it was measured. Each ring takes one aggregation and no
    join: frontier cells propagate their value to their neighbours, and populated cells keep theirs.
    """
    cells_df = (
        filter_mappable_readings(lake_df)
        .groupBy(floor_time("event_time", HOUR).alias("hour_start"), *map_cell())
        .agg(F.expr("avg(air_quality_index) AS aqi"), F.expr("0 AS fill_round"))
    )
    zero_offset = "struct(0 AS north, 0 AS east)"
    neighbour_offsets = ", ".join(
        f"struct({y} AS north, {x} AS east)"
        for y, x in ((1, 0), (-1, 0), (0, 1), (0, -1))
    )
    for ring in range(1, num_rings + 1):
        offsets = f"IF(fill_round = {ring - 1}, array({zero_offset}, {neighbour_offsets}), array({zero_offset}))"
        cells_df = (
            cells_df.selectExpr("*", f"inline({offsets})")
            .selectExpr("*", "north = 0 AND east = 0 AS is_own")
            .groupBy(
                "hour_start",
                F.expr("cell_y + north AS cell_y"),
                F.expr("cell_x + east AS cell_x"),
            )
            .agg(
                F.expr("coalesce(max(IF(is_own, aqi, NULL)), avg(aqi)) AS aqi"),
                F.expr(f"min(IF(is_own, fill_round, {ring})) AS fill_round"),
            )
        )
    return cells_df


def pollution_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent polluted map cells into contiguous zones for each day."""
    return find_zones(read_lake_table(spark, data_dir))


def aqi_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly air quality map, interpolating unvisited cells from their measured neighbours."""
    return fill_gaps(read_lake_table(spark, data_dir))
