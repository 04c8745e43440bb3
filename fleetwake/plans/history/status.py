"""Status history: status intervals and deaths per rover, and per-minute fleet status counts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwake.functions.rules import (
    LIFETIME_SECONDS,
    STALE,
    is_low_battery,
    is_stale,
    reports_death,
    status,
)
from fleetwake.functions.times import (
    MINUTE,
    ceil_time,
    seconds_between,
    add_seconds,
    time_grid,
)
from fleetwake.operators.runs import changes, collapse_runs
from fleetwake.operators.winners import latest_per_key
from fleetwake.plans.readings import LAKE_ARRIVAL_ORDER, readings, timed_rows
from fleetwake.plans.serving.dashboard import status_counts
from fleetwake.sources.tables import read_lake_table


def find_status_spans(lake_df: DataFrame) -> DataFrame:
    """Return each rover's status intervals, each valid until the next one begins."""
    series = readings(lake_df.withColumn("status", status()), "status")
    return collapse_runs(*series, ["status"], changes("status")).selectExpr(
        "rover_id",
        "head.event_time AS valid_from",
        "next.event_time AS valid_to",
        "head.status",
        "row_count AS readings",
    )


def find_deaths(lake_df: DataFrame) -> DataFrame:
    """Return each alive-to-dead transition with the start of any low-battery period immediately before it."""
    phase = (
        F.when(reports_death(), "dead").when(is_low_battery(), "low").otherwise("fine")
    )
    detail_cols = ["phase", "event_id", "latitude", "longitude"]
    series = readings(lake_df.withColumn("phase", phase), *detail_cols)
    return (
        collapse_runs(*series, detail_cols, changes("phase"))
        .where("next.phase = 'dead'")
        .selectExpr(
            "rover_id",
            "next.event_time AS died_at",
            "next.event_id",
            "next.latitude",
            "next.longitude",
            "IF(head.phase = 'low', head.event_time, NULL) AS warned_at",
        )
        .withColumn("warning_seconds", seconds_between("warned_at", "died_at"))
    )


def count_statuses_over_time(
    lake_df: DataFrame,
    tick_seconds: int = MINUTE,
    lifetime_seconds: float = LIFETIME_SECONDS,
) -> DataFrame:
    """Reconstruct the dashboard's status counts at each tick with at least one rover present.

    Only a rover's latest reading before a tick is visible, so readings are deduplicated to at most
    one row per rover and tick before the window function computes how long each remains valid.
    """
    reports_df = timed_rows(lake_df).select(
        "rover_id",
        "event_time",
        *LAKE_ARRIVAL_ORDER,
        status().alias("status"),
        ceil_time("event_time", tick_seconds).alias("first_tick"),
    )
    next_event_time = F.lead("event_time").over(
        Window.partitionBy("rover_id").orderBy("first_tick")
    )
    return (
        latest_per_key(
            reports_df, ["first_tick", "rover_id"], "event_time", LAKE_ARRIVAL_ORDER
        )
        .withColumn(
            "holds_until",
            F.least(next_event_time, add_seconds("event_time", lifetime_seconds)),
        )
        .withColumn(
            "tick_time", F.explode(time_grid("event_time", "holds_until", tick_seconds))
        )
        .withColumn(
            "status",
            F.when(is_stale("event_time", "tick_time"), STALE).otherwise(
                F.col("status")
            ),
        )
        .groupBy("tick_time")
        .agg(*status_counts())
    )


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each rover's status history, with a validity interval for every status."""
    return find_status_spans(read_lake_table(spark, data_dir))


def rover_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where and when rovers died, with the lead time of the low-battery warning."""
    return find_deaths(read_lake_table(spark, data_dir))


def fleet_status_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's status counts for every minute of history."""
    return count_statuses_over_time(read_lake_table(spark, data_dir))
