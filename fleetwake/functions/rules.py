"""Fleet alert, status and freshness rules, defined on the standard reading columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwake.functions.common import ColumnOrName, as_column
from fleetwake.functions.times import seconds_to_micros, micros_between

# Fleet operating thresholds.
AQI_LIMIT = 100
BATTERY_LIMIT = 20
STALE_AFTER_SECONDS = 30
LIFETIME_SECONDS = 300

# Labels exposed to downstream consumers.
HEALTHY = "Healthy"
WARNING = "Warning"
STALE = "Stale"
DEAD = "Dead"
STATUSES = (HEALTHY, WARNING, STALE, DEAD)
DEAD_ROVER = "DEAD_ROVER"
LOW_BATTERY = "LOW_BATTERY"
HIGH_AIR_POLLUTION = "HIGH_AIR_POLLUTION"
STALE_ROVER = "STALE_ROVER"
DEATH_EVENT = "rover_died"


def is_polluted(aqi: ColumnOrName = "air_quality_index") -> Column:
    """Check whether the AQI is at or above the alert threshold. Null input returns null."""
    return as_column(aqi) >= AQI_LIMIT


def is_low_battery(battery: ColumnOrName = "battery_percent") -> Column:
    """Check whether the battery level is at or below the alert threshold. Null input returns null."""
    return as_column(battery) <= BATTERY_LIMIT


def alert_type() -> Column:
    """Return a reading's alert type, or null if there is none. Pollution takes precedence over low battery."""
    return F.when(is_polluted(), HIGH_AIR_POLLUTION).when(is_low_battery(), LOW_BATTERY)


def alert_id(type_col: ColumnOrName = "alert_type") -> Column:
    """Build a deterministic alert id that is stable across replays of the same event."""
    return F.concat("event_id", F.lit(":"), type_col)


def alert_counts(type_col: ColumnOrName) -> list[Column]:
    """Return the ``pollution_alerts`` and ``battery_alerts`` count aggregates for an alert type column."""
    type_col = as_column(type_col)
    return [
        F.count_if(type_col == HIGH_AIR_POLLUTION).alias("pollution_alerts"),
        F.count_if(type_col == LOW_BATTERY).alias("battery_alerts"),
    ]


def _death_condition() -> Column:
    return F.expr(
        f"NOT is_alive OR battery_percent <= 0 OR lower(event_type) <=> '{DEATH_EVENT}'"
    )


def reports_death() -> Column:
    """Check whether a reading explicitly reports the rover as dead, ignoring null fields."""
    return _death_condition().eqNullSafe(True)


def counts_as_dead() -> Column:
    """Check whether a rover is dead in the live state, where a null battery level or liveness flag also counts."""
    return ~_death_condition().eqNullSafe(False)


def status() -> Column:
    """Classify a single reading as Dead, Warning or Healthy."""
    return (
        F.when(counts_as_dead(), DEAD)
        .when(is_low_battery() | is_polluted(), WARNING)
        .otherwise(HEALTHY)
    )


def active_alerts() -> Column:
    """Return an array of all alert types that apply to a reading. A null battery level is treated as zero."""
    return F.array_compact(
        F.array(
            F.when(counts_as_dead(), DEAD_ROVER),
            F.when(~is_low_battery().eqNullSafe(False), LOW_BATTERY),
            F.when(is_polluted(), HIGH_AIR_POLLUTION),
        )
    )


def is_stale(
    last_seen: ColumnOrName,
    now: ColumnOrName,
    stale_after_seconds: float = STALE_AFTER_SECONDS,
) -> Column:
    """Check whether a rover was last seen over ``stale_after_seconds`` ago and its ``status`` is not Dead."""
    timed_out = micros_between(last_seen, now) > seconds_to_micros(stale_after_seconds)
    return timed_out & ~F.col("status").eqNullSafe(DEAD)
