"""Suggest charging sites by running k-means on the locations of low-battery readings."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.functions.geo import (
    BASE_LATITUDE,
    BASE_LONGITUDE,
    MAP_AREA,
    METERS_PER_DEGREE,
    METERS_PER_DEGREE_EAST_AT_BASE,
)
from fleetwake.functions.rules import is_low_battery
from fleetwake.sources.tables import read_lake_table
from fleetwake.workspace import cached

Site = tuple[float, float]

ITERATIONS = 10
SITE_SPACING_DEGREES = 0.03
STARTING_SITES = tuple(
    (
        BASE_LATITUDE + SITE_SPACING_DEGREES * lat_step,
        BASE_LONGITUDE + SITE_SPACING_DEGREES * lon_step,
    )
    for lat_step, lon_step in product((-1, 0, 1), repeat=2)
)


def place_charging_sites(
    lake_df: DataFrame,
    initial_centroids: tuple[Site, ...] = STARTING_SITES,
    max_iterations: int = ITERATIONS,
) -> DataFrame:
    """Run Lloyd's algorithm and return each site's position and cluster size (``points``) from the last iteration.

    Fixed initial centroids make the result reproducible. Each iteration is a single aggregation that
    returns one row per cluster; an empty cluster keeps its centroid.
    """
    needs_charging = (F.col("battery_percent") > 0) & is_low_battery()
    centroids, cluster_sizes = list(initial_centroids), {}
    with cached(
        lake_df.where(needs_charging & MAP_AREA.contains()).select(
            "latitude", "longitude"
        )
    ) as points_df:
        for _ in range(max_iterations):
            clusters_df = points_df.groupBy(_nearest_site(centroids)).agg(
                F.avg("latitude"), F.avg("longitude"), F.count("*")
            )
            previous_centroids, cluster_sizes = list(centroids), {}
            for site_id, latitude, longitude, count in clusters_df.collect():
                centroids[site_id], cluster_sizes[site_id] = (
                    latitude,
                    longitude,
                ), count
            if centroids == previous_centroids:
                break
    sql_rows = (
        f"({site_id}, {lat!r}D, {lon!r}D, {cluster_sizes.get(site_id, 0)}L)"
        for site_id, (lat, lon) in enumerate(centroids)
    )
    return lake_df.sparkSession.sql(
        f"VALUES {', '.join(sql_rows)} AS sites(site_id, latitude, longitude, points)"
    )


def _nearest_site(sites: list[Site]) -> Column:
    """Return the index of the site nearest to each row, breaking ties by lowest index."""
    squared_distances_sql = ", ".join(
        f"pow((latitude - {latitude!r}D) * {METERS_PER_DEGREE!r}D, 2)"
        f" + pow((longitude - {longitude!r}D) * {METERS_PER_DEGREE_EAST_AT_BASE!r}D, 2)"
        for latitude, longitude in sites
    )
    return F.expr(
        f"array_position(array({squared_distances_sql}), array_min(array({squared_distances_sql}))) - 1 AS site_id"
    )


def charging_site_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest nine charging sites by clustering the locations where rovers report a low battery."""
    return place_charging_sites(read_lake_table(spark, data_dir))
