"""Backtest alert thresholds and sessionize historical alerts into episodes."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.functions.rules import alert_type
from fleetwake.functions.times import seconds_to_micros
from fleetwake.operators.ordered import with_session_start
from fleetwake.operators.timeline import Timeline
from fleetwake.plans.readings import CONTACT_GAP_SECONDS
from fleetwake.sources.tables import read_lake_table

CANDIDATE_AQI_LIMITS = (90, 100, 110)
CANDIDATE_BATTERY_LIMITS = (10, 20, 30)


def backtest_limits(
    lake_df: DataFrame,
    aqi_limits: Sequence[int] = CANDIDATE_AQI_LIMITS,
    battery_limits: Sequence[int] = CANDIDATE_BATTERY_LIMITS,
) -> DataFrame:
    """Count the alerts and affected rovers that each pair of thresholds would have produced on historical data.

    All pairs are evaluated in a single scan, aggregating first per rover and then overall.
    """
    rover_agg_exprs, result_structs = [], []
    for index, (aqi_limit, battery_limit) in enumerate(
        product(aqi_limits, battery_limits)
    ):
        high_aqi = f"air_quality_index >= {aqi_limit:d}"
        low_battery = f"battery_percent <= {battery_limit:d}"
        rover_agg_exprs += [
            f"count_if({high_aqi}) AS polluted_{index}",
            f"count_if({low_battery}) AS low_{index}",
            f"count_if({high_aqi} AND {low_battery}) AS both_{index}",
        ]
        result_structs.append(f"""struct(
                {aqi_limit} AS aqi_limit,
                {battery_limit} AS battery_limit,
                zeroifnull(sum(polluted_{index})) AS pollution_alerts,
                zeroifnull(sum(low_{index} - both_{index})) AS battery_alerts,
                zeroifnull(sum(both_{index})) AS masked_battery,
                count_if(rover_id IS NOT NULL AND polluted_{index} + low_{index} > 0) AS rovers_alerted
            )""")
    rover_counts_df = lake_df.groupBy("rover_id").agg(*map(F.expr, rover_agg_exprs))
    return rover_counts_df.selectExpr(
        f"array({', '.join(result_structs)}) AS outcomes"
    ).selectExpr("inline(outcomes)")


def find_episodes(
    lake_df: DataFrame, gap_seconds: float = CONTACT_GAP_SECONDS
) -> DataFrame:
    """Sessionize alerts per rover and alert type, with at most ``gap_seconds`` between consecutive alerts."""
    alerts_df = (
        lake_df.where("rover_id IS NOT NULL AND event_time IS NOT NULL")
        .selectExpr(
            "rover_id", "event_time", "event_id", "air_quality_index", "battery_percent"
        )
        .withColumn("alert_type", alert_type())
        .where("alert_type IS NOT NULL")
        .withColumn("salt", F.hash("event_id"))
    )
    timeline = Timeline.of(
        alerts_df, ["rover_id", "alert_type"], ["event_time", "salt"]
    )
    if timeline.has_crowded_ties:
        alerts_df = alerts_df.distinct()
    return (
        with_session_start(
            alerts_df, timeline, seconds_to_micros(gap_seconds), "start_time"
        )
        .groupBy("rover_id", "alert_type", "start_time")
        .agg(
            F.expr("max(event_time) AS end_time"),
            F.expr("count(DISTINCT event_id) AS alerts"),
            F.expr("max(air_quality_index) AS peak_aqi"),
            F.expr("min(battery_percent) AS min_battery"),
        )
    )


def alert_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts and affected rovers under alternative alert thresholds."""
    return backtest_limits(read_lake_table(spark, data_dir))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group historical alerts into episodes with start and end times, peak AQI and minimum battery level."""
    return find_episodes(read_lake_table(spark, data_dir))
