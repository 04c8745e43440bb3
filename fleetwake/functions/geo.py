"""Geospatial helpers using an equirectangular approximation, which is accurate over the distances rovers travel."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwake.functions.common import ColumnOrName, as_column

# Base station coordinates, half-width of the map around them, and length of one degree of latitude.
BASE_LATITUDE, BASE_LONGITUDE = 52.2297, 21.0122
MAP_RANGE_DEGREES = 0.06
METERS_PER_DEGREE = 111_320.0

# Rover speed range in metres per second, and error tolerance for a valid position fix.
MIN_SPEED, TOP_SPEED = 0.5, 7.0
POSITION_NOISE_METERS = 25.0

METERS_PER_DEGREE_EAST_AT_BASE = METERS_PER_DEGREE * math.cos(
    math.radians(BASE_LATITUDE)
)
CELLS_PER_DEGREE = 200


class Area(NamedTuple):
    """A latitude/longitude bounding box with inclusive bounds."""

    south: float
    north: float
    west: float
    east: float

    def contains(self) -> Column:
        """Check whether the row's ``latitude`` and ``longitude`` are within the bounding box."""
        return F.col("latitude").between(self.south, self.north) & F.col(
            "longitude"
        ).between(self.west, self.east)


MAP_AREA = Area(south=52.1697, north=52.2897, west=20.9522, east=21.0722)


def is_valid_position(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Check whether coordinates are valid, using range filters to allow predicate pushdown."""
    return as_column(latitude).between(-90, 90) & as_column(longitude).between(
        -180, 180
    )


def map_cell(cells_per_degree: int = CELLS_PER_DEGREE) -> list[Column]:
    """Return the grid indices ``cell_y`` and ``cell_x`` for the row's position, which must be valid."""
    return [
        F.floor(F.col("latitude") * cells_per_degree).cast("int").alias("cell_y"),
        F.floor(F.col("longitude") * cells_per_degree).cast("int").alias("cell_x"),
    ]


def meters_north(latitude_delta: Column) -> Column:
    """Convert a latitude difference to metres."""
    return latitude_delta * METERS_PER_DEGREE


def meters_east(longitude_delta: Column, latitude: ColumnOrName) -> Column:
    """Convert a longitude difference to metres at the given latitude."""
    return longitude_delta * METERS_PER_DEGREE * F.cos(F.radians(latitude))


def displacement_from(origin: str) -> tuple[Column, Column]:
    """Return the (north, east) displacement in metres from the struct column ``origin`` to the row's position."""
    return (
        meters_north(F.expr(f"latitude - {origin}.latitude")),
        meters_east(F.expr(f"longitude - {origin}.longitude"), "latitude"),
    )


def dead_reckoning_displacement(seconds: ColumnOrName) -> tuple[Column, Column]:
    """Estimate the (north, east) displacement in metres after ``seconds`` at the row's speed and heading."""
    distance = F.col("speed_meters_per_second") * as_column(seconds)
    heading = F.radians("heading_degrees")
    return distance * F.cos(heading), distance * F.sin(heading)


def course_error(origin: str, seconds: ColumnOrName) -> tuple[Column, Column]:
    """Return the actual displacement from ``origin`` minus the dead-reckoning estimate, in metres (north, east)."""
    (actual_north, actual_east), (expected_north, expected_east) = displacement_from(
        origin
    ), dead_reckoning_displacement(seconds)
    return actual_north - expected_north, actual_east - expected_east


def max_plausible_distance_meters(seconds):
    """Return the maximum plausible distance between position fixes ``seconds`` apart. Accepts a column or array."""
    return seconds * TOP_SPEED + POSITION_NOISE_METERS


def normalize_heading(heading: ColumnOrName = "heading_degrees") -> Column:
    """Normalize a heading to the range [0, 360) degrees."""
    return F.pmod(heading, 360.0)
