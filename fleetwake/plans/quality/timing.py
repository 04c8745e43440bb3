"""Compare event time with arrival time to find late events, measure clock skew and size watermark delays."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.functions.rules import STALE_AFTER_SECONDS
from fleetwake.functions.times import (
    HOUR,
    is_after_epoch,
    floor_time,
    seconds_to_micros,
    micros_between,
)
from fleetwake.operators.measures import max_measure
from fleetwake.operators.median import lower_median
from fleetwake.operators.ordered import with_running_aggregate
from fleetwake.operators.timeline import Timeline
from fleetwake.plans.readings import timed_rows
from fleetwake.schemas import ARRIVAL_ORDER
from fleetwake.sources.messages import parse_raw_events, rover_reports
from fleetwake.sources.tables import read_lake_table, read_table_for_parsing
from fleetwake.workspace import checkpoint_to_parquet

CANDIDATE_DELAY_SECONDS = (1, 5, 30, 120, 300, 3600)

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
LAG_QUANTILE_ACCURACY = 10_000


def find_late_events(clean_messages: DataFrame) -> DataFrame:
    """Return reports at or before the maximum event time already seen for their rover, with their lateness."""
    reports = checkpoint_to_parquet(
        rover_reports(clean_messages).selectExpr(
            *ARRIVAL_ORDER, "rover_id", "event_id", "event_time"
        )
    )
    timeline = Timeline.of(reports, ["rover_id"], ARRIVAL_ORDER)
    return (
        with_running_aggregate(reports, timeline, "newest", max_measure("event_time"))
        .where("event_time <= newest")
        .selectExpr(
            "partition_id",
            "msg_offset",
            "rover_id",
            "event_id",
            "(unix_micros(newest) - unix_micros(event_time)) div 1000 AS behind_ms",
            "IF(event_time = newest, 'tie', 'older') AS kind",
        )
    )


def evaluate_watermark_delays(
    raw_messages: DataFrame, delays: Sequence[int] = CANDIDATE_DELAY_SECONDS
) -> DataFrame:
    """For each candidate delay, count events that lag the maximum event time seen so far by more than that delay.

    Events timestamped after their arrival are excluded, since one fast clock would make all other events late.
    """
    valid_events = (
        parse_raw_events(raw_messages, "event_time")
        .where(is_after_epoch("event_time"))
        .where("event_time <= msg_time")
    )
    events = checkpoint_to_parquet(
        valid_events.selectExpr(*ARRIVAL_ORDER, "event_time")
    )
    timeline = Timeline.of(events, [], ARRIVAL_ORDER)
    lateness = micros_between("event_time", "newest")
    late_counts = [
        F.struct(
            F.lit(delay).alias("delay_seconds"),
            F.count_if(lateness > seconds_to_micros(delay)).alias("late_messages"),
        )
        for delay in delays
    ]
    return (
        with_running_aggregate(events, timeline, "newest", max_measure("event_time"))
        .agg(F.expr("count(*) AS messages"), F.array(*late_counts).alias("outcomes"))
        .selectExpr("messages", "inline(outcomes)")
        .selectExpr(
            "delay_seconds",
            "messages",
            "late_messages",
            "try_divide(late_messages, messages) AS late_share",
        )
    )


def measure_clock_skew(
    lake: DataFrame, tolerance_seconds: float = STALE_AFTER_SECONDS
) -> DataFrame:
    """Compute the minimum, maximum and exact median lag (arrival time minus event time) per rover."""
    lag = micros_between("event_time", "kafka_timestamp").alias("lag_us")
    histogram = (
        timed_rows(lake).groupBy("rover_id", lag).agg(F.expr("count(*) AS records"))
    )
    lag_stats = histogram.groupBy("rover_id").agg(
        F.expr("sum(records) AS records"),
        F.expr("min(lag_us) AS min_lag_us"),
        F.expr("max(lag_us) AS max_lag_us"),
        F.expr("sum(IF(lag_us < 0, records, 0)) AS future_records"),
    )
    medians = lower_median(
        histogram, ["rover_id"], "lag_us", "records", "median_lag_us"
    )
    return lag_stats.join(medians, "rover_id").selectExpr(
        "rover_id",
        "records",
        "min_lag_us",
        "median_lag_us",
        "max_lag_us",
        "future_records",
        f"abs(median_lag_us) > {seconds_to_micros(tolerance_seconds)} AS is_skewed",
    )


def estimate_arrival_lag(raw_messages: DataFrame) -> DataFrame:
    """Compute approximate quantiles of arrival lag, in microseconds, for each arrival hour."""
    quantiles = F.percentile_approx(
        micros_between("event_time", "msg_time"),
        [0.5, 0.95, 0.99],
        LAG_QUANTILE_ACCURACY,
    )
    return (
        parse_raw_events(raw_messages, "event_time")
        .where(is_after_epoch("event_time"))
        .groupBy(floor_time("msg_time", HOUR).alias("hour_start"))
        .agg(F.expr("count(*) AS messages"), quantiles.alias("lags"))
        .selectExpr(
            "hour_start",
            "messages",
            "lags[0] AS p50_us",
            "lags[1] AS p95_us",
            "lags[2] AS p99_us",
        )
    )


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean events rejected by the out-of-order rule, with their lateness."""
    return find_late_events(read_table_for_parsing(spark, data_dir, "clean_topic"))


def watermark_delay_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw events that each candidate watermark delay would drop."""
    return evaluate_watermark_delays(
        read_table_for_parsing(spark, data_dir, "raw_topic")
    )


def clock_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each rover's clock skew relative to the broker."""
    return measure_clock_skew(read_lake_table(spark, data_dir))


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly quantiles of the lag between event time and arrival at the broker."""
    return estimate_arrival_lag(read_table_for_parsing(spark, data_dir, "raw_topic"))
