"""Dashboard datasets derived from polls, which are fleet view snapshots keyed by ``poll_time``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.functions.air import aqi_band, aqi_hue
from fleetwake.functions.common import struct_of
from fleetwake.functions.display import (
    age_label,
    battery_text,
    map_position,
    round_half_ceiling,
    status_class,
)
from fleetwake.functions.rules import STATUSES
from fleetwake.operators.lookups import broadcast_or_shuffle
from fleetwake.operators.nearest import with_nearest
from fleetwake.operators.ordered import with_previous
from fleetwake.operators.ranking import top_n
from fleetwake.operators.timeline import Timeline
from fleetwake.sources.tables import read_table
from fleetwake.workspace import checkpoint_to_parquet

TRACE_DOTS = 900
RESCUE_RANGE_METERS = 2000.0
SHOWN_FIELDS = (
    "lat",
    "lon",
    "heading_degrees",
    "battery_percent",
    "air_quality_index",
    "last_seen_utc",
    "status",
)


def status_counts() -> list[Column]:
    """Return aggregate expressions for ``total`` and a count per status. Unknown statuses only count toward the total."""
    status_col = status_class()
    status_classes = [status.lower() for status in STATUSES]
    return [
        F.expr("count(*) AS total"),
        *(F.count_if(status_col == name).alias(name) for name in status_classes),
    ]


def count_statuses(polls: DataFrame) -> DataFrame:
    """Count the rovers in each poll, in total and by status."""
    return polls.groupBy("poll_time").agg(*status_counts())


def place_markers(polls: DataFrame) -> DataFrame:
    """Return each rover's map position and marker style classes."""
    return polls.select(
        "poll_time",
        "rover_id",
        *map_position(),
        status_class().alias("status_class"),
        aqi_band().alias("aqi_band"),
        "heading_degrees",
    )


def build_trace_dots(polls: DataFrame, max_dots: int = TRACE_DOTS) -> DataFrame:
    """Return the latest AQI-coloured dots, one per rover per poll, ranked by descending poll time and rover ID."""
    readings = polls.select("poll_time", "rover_id", "air_quality_index", "lat", "lon")
    return top_n(
        readings, [F.desc("poll_time"), F.desc("rover_id")], max_dots, "dot_rank"
    ).select(
        "dot_rank",
        "poll_time",
        "rover_id",
        "air_quality_index",
        *map_position(),
        aqi_hue().alias("hue"),
    )


def format_rovers(polls: DataFrame) -> DataFrame:
    """Format each rover's row for the list beside the map."""
    return polls.select(
        "poll_time",
        "rover_id",
        status_class().alias("status_class"),
        "air_quality_index",
        battery_text().alias("battery_text"),
        round_half_ceiling("heading_degrees").alias("heading"),
        age_label("last_seen_utc", "poll_time").alias("seen_label"),
    )


def diff_snapshots(polls: DataFrame) -> DataFrame:
    """Return the rovers ``added`` or ``removed`` in each poll relative to the previous poll.

    Each row contributes +1 to its own poll and -1 to the next, so rovers present in both sum to zero.
    """
    return (
        _expand_to_next_poll(polls)
        .groupBy("poll_time", "rover_id")
        .agg(F.expr("sum(IF(is_current, 1, -1)) AS balance"))
        .where("balance != 0")
        .selectExpr(
            "poll_time", "rover_id", "IF(balance > 0, 'added', 'removed') AS change"
        )
    )


def build_change_feed(polls: DataFrame) -> DataFrame:
    """Return the rovers ``added``, ``removed`` or visibly ``updated`` in each poll, with their current display fields."""
    display_fields = struct_of(*SHOWN_FIELDS)
    change_expr = "CASE WHEN before IS NULL THEN 'added' WHEN now IS NULL THEN 'removed' ELSE 'updated' END AS change"
    return (
        _expand_to_next_poll(
            polls.select("poll_time", "rover_id", display_fields.alias("shown"))
        )
        .groupBy("poll_time", "rover_id")
        .agg(
            F.expr("max(IF(is_current, shown, NULL)) AS now"),
            F.expr("max(IF(is_current, NULL, shown)) AS before"),
        )
        .where("now IS DISTINCT FROM before")
        .selectExpr("poll_time", "rover_id", change_expr, "now.*")
    )


def _expand_to_next_poll(polls: DataFrame) -> DataFrame:
    """Emit each row for its own poll, flagged ``is_current``, and again for the next poll if there is one."""
    poll_times = checkpoint_to_parquet(
        polls.select("poll_time")
        .distinct()
        .withColumn("countdown", -F.unix_micros("poll_time"))
    )
    reverse_timeline = Timeline.of(poll_times, [], ["countdown"])
    next_poll_lookup = with_previous(
        poll_times, reverse_timeline, "poll_time"
    ).selectExpr("poll_time", "previous.poll_time AS next_poll")
    stack_expr = (
        "stack(2, poll_time, true, next_poll, false) AS (poll_time, is_current)"
    )
    return (
        polls.join(broadcast_or_shuffle(next_poll_lookup), "poll_time")
        .selectExpr(stack_expr, "* EXCEPT (poll_time, next_poll)")
        .where("poll_time IS NOT NULL")
    )


def find_nearest_healthy_rovers(
    polls: DataFrame, range_meters: float = RESCUE_RANGE_METERS
) -> DataFrame:
    """Find the nearest healthy rover within range of each dead or stale rover in the latest poll."""
    latest_poll_micros = polls.selectExpr("unix_micros(max(poll_time))").first()[0]
    fleet = polls.where(
        F.col("poll_time") == F.timestamp_micros(F.lit(latest_poll_micros))
    ).select("rover_id", status_class().alias("status_class"), "lat", "lon")
    stranded_rovers = fleet.where(
        "status_class IN ('dead', 'stale')"
    ).withColumnRenamed("rover_id", "seeker_id")
    healthy_rovers = fleet.where("status_class = 'healthy'").selectExpr(
        "rover_id AS target_id", "lat", "lon"
    )
    return with_nearest(stranded_rovers, healthy_rovers, range_meters).selectExpr(
        "seeker_id AS rover_id", "status_class", "target_id AS helper_id", "distance_m"
    )


def _read_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dashboard_polls")


def fleet_summary_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, healthy, warning, stale and dead rover counts for each poll."""
    return count_statuses(_read_polls(spark, data_dir))


def map_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rover's base map position, status class and AQI band for each poll."""
    return place_markers(_read_polls(spark, data_dir))


def aqi_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 900 dots of the map's air-quality trace."""
    return build_trace_dots(_read_polls(spark, data_dir))


def rover_list_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rover list rows for each poll, including battery, heading and time since last seen."""
    return format_rovers(_read_polls(spark, data_dir))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rovers added to or removed from the map between consecutive polls."""
    return diff_snapshots(_read_polls(spark, data_dir))


def dashboard_push_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an incremental change feed that could be pushed to the dashboard instead of full snapshots."""
    return build_change_feed(_read_polls(spark, data_dir))


def nearest_healthy_rover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest healthy rover within rescue range of each dead or stale rover."""
    return find_nearest_healthy_rovers(_read_polls(spark, data_dir))
