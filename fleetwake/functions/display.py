"""Map positions, status classes and formatted labels for the dashboard."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwake.functions.common import ColumnOrName, as_column, clamp
from fleetwake.functions.geo import BASE_LATITUDE, BASE_LONGITUDE, MAP_RANGE_DEGREES
from fleetwake.functions.times import DAY, HOUR, MINUTE, seconds_between

# Marker positions are clamped to these percentages, so distant rovers appear at the edge of the map.
MAP_EDGE_LOW, MAP_EDGE_HIGH = 3.0, 97.0
NO_TIME_LABEL = "--"


def map_position(
    latitude: ColumnOrName = "lat", longitude: ColumnOrName = "lon"
) -> list[Column]:
    """Return ``x_percent`` and ``y_percent``, measured from the map's top-left corner."""
    offsets = {
        "x_percent": as_column(longitude) - BASE_LONGITUDE,
        "y_percent": BASE_LATITUDE - as_column(latitude),
    }
    return [
        clamp(offset / MAP_RANGE_DEGREES * 50 + 50, MAP_EDGE_LOW, MAP_EDGE_HIGH).alias(
            name
        )
        for name, offset in offsets.items()
    ]


def status_class(status: ColumnOrName = "status") -> Column:
    """Return the lowercase status, defaulting to ``stale`` if it is null or empty."""
    status = as_column(status)
    return F.when(status != "", F.lower(status)).otherwise("stale")


def round_half_ceiling(value: ColumnOrName) -> Column:
    """Round to the nearest integer, breaking ties toward positive infinity."""
    floored = F.floor(value)
    return F.try_add(floored, (as_column(value) - floored >= 0.5).cast("long"))


def battery_text(battery: ColumnOrName = "battery_percent") -> Column:
    """Format a battery level as a percentage such as ``57.0%``, normalizing negative zero."""
    return F.replace(F.format_string("%.1f%%", battery), F.lit("-0.0%"), F.lit("0.0%"))


def age_label(time: ColumnOrName, now: ColumnOrName) -> Column:
    """Format elapsed time as a label such as ``12s ago`` or ``3m ago``. Future timestamps return ``0s ago``."""
    seconds = F.greatest(round_half_ceiling(seconds_between(time, now)), F.lit(0))
    return (
        F.when(F.isnull(time), NO_TIME_LABEL)
        .when(seconds < MINUTE, F.concat(seconds, F.lit("s ago")))
        .otherwise(F.concat(F.floor((seconds + MINUTE // 2) / MINUTE), F.lit("m ago")))
    )


def time_label(time: ColumnOrName) -> Column:
    """Format the UTC time of day as ``HH:mm:ss``."""
    second_of_day = F.pmod(F.unix_seconds(time), DAY)
    parts = (
        F.floor(second_of_day / HOUR),
        F.floor(second_of_day % HOUR / MINUTE),
        second_of_day % MINUTE,
    )
    return F.when(F.isnull(time), NO_TIME_LABEL).otherwise(
        F.format_string("%02d:%02d:%02d", *parts)
    )
