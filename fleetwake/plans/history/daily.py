"""Daily summaries with one row per rover and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.functions.rules import alert_counts, alert_type
from fleetwake.functions.times import utc_date
from fleetwake.plans.readings import readings
from fleetwake.sources.tables import read_lake_table


def summarize_days(lake_df: DataFrame) -> DataFrame:
    """Aggregate activity, battery, air quality and alert metrics per rover and UTC event date."""
    battery_time_expr = "IF(battery_percent IS NULL, NULL, event_time)"
    series = readings(
        lake_df, "battery_percent", "speed_meters_per_second", "air_quality_index"
    )
    return series.rows.groupBy(
        "rover_id", utc_date("event_time").alias("utc_date")
    ).agg(
        F.expr("count(*) AS readings"),
        F.expr("min(event_time) AS first_seen"),
        F.expr("max(event_time) AS last_seen"),
        F.expr(f"min_by(battery_percent, {battery_time_expr}) AS first_battery"),
        F.expr(f"max_by(battery_percent, {battery_time_expr}) AS last_battery"),
        F.expr("avg(speed_meters_per_second) AS mean_speed"),
        F.expr("avg(air_quality_index) AS mean_aqi"),
        F.expr("max(air_quality_index) AS max_aqi"),
        *alert_counts(alert_type()),
    )


def rover_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each rover's daily activity, battery, air quality and alerts."""
    return summarize_days(read_lake_table(spark, data_dir))
