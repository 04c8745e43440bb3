"""Air quality trends: daily station rollups, hourly quantiles and rolling aggregates per rover."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.functions.air import BANDS, aqi_band
from fleetwake.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    seconds_to_micros,
    utc_date,
)
from fleetwake.operators.measures import max_measure, total
from fleetwake.operators.timeline import drop_slice_overlap
from fleetwake.operators.trailing import for_windows, with_rolling_aggregates
from fleetwake.plans.readings import readings
from fleetwake.schemas import TRACE_METADATA
from fleetwake.sources.payloads import decode_leniently
from fleetwake.sources.tables import read_lake_table, read_table_for_parsing

ROLLING_SECONDS = 5 * MINUTE

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def roll_up_bands(lake_df: DataFrame) -> DataFrame:
    """Count readings per AQI band at three rollup levels: ``day`` (per station), ``station`` and ``all``."""
    valid_df = lake_df.where("event_time IS NOT NULL AND air_quality_index IS NOT NULL")
    return (
        decode_leniently(valid_df, "json_text", TRACE_METADATA)
        .withColumns({"utc_date": utc_date("event_time"), "band": aqi_band()})
        .rollup("station_id", "utc_date")
        .agg(
            F.expr(
                "CASE grouping_id() WHEN 0 THEN 'day' WHEN 1 THEN 'station' ELSE 'all' END AS level"
            ),
            F.expr("count(*) AS readings"),
            *(F.expr(f"count_if(band = '{band}') AS {band}") for band in BANDS),
            F.expr("avg(air_quality_index) AS mean_aqi"),
        )
        .selectExpr("level", "station_id", "utc_date", "readings", *BANDS, "mean_aqi")
    )


def estimate_hourly_quantiles(lake_df: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 and the exact maximum of the raw values per UTC hour."""
    return (
        lake_df.where("event_time IS NOT NULL AND air_quality_raw IS NOT NULL")
        .groupBy(floor_time("event_time", HOUR).alias("hour_start"))
        .agg(
            F.expr("count(*) AS readings"),
            F.percentile_approx(
                "air_quality_raw", [0.5, 0.9, 0.99], QUANTILE_ACCURACY
            ).alias("levels"),
            F.expr("max(air_quality_raw) AS max_raw"),
        )
        .selectExpr(
            "hour_start",
            "readings",
            "levels[0] AS p50",
            "levels[1] AS p90",
            "levels[2] AS p99",
            "max_raw",
        )
    )


def compute_rolling_aqi(
    lake_df: DataFrame, window_seconds: float = ROLLING_SECONDS
) -> DataFrame:
    """Return each reading with the count, mean and maximum of its rover's AQI over the trailing window."""
    window_micros = seconds_to_micros(window_seconds)
    valid_df = lake_df.where("air_quality_index IS NOT NULL")
    rolling_df = with_rolling_aggregates(
        *readings(
            valid_df,
            "air_quality_index",
            lending=partial(for_windows, back=window_micros),
        ),
        window_micros,
        window_readings=total(F.lit(1)),
        window_sum=total("air_quality_index"),
        rolling_max=max_measure("air_quality_index"),
    )
    return drop_slice_overlap(rolling_df).selectExpr(
        "rover_id",
        "event_time",
        "air_quality_index",
        "window_readings",
        "window_sum / window_readings AS rolling_mean",
        "rolling_max",
    )


def station_aqi_band_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings in each AQI band by station and day, with subtotals."""
    return roll_up_bands(read_table_for_parsing(spark, data_dir, "telemetry_lake"))


def approx_aqi_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hourly median and upper percentiles of the fleet's raw air quality readings."""
    return estimate_hourly_quantiles(read_lake_table(spark, data_dir))


def rolling_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rover's five-minute rolling AQI to distinguish sustained pollution from spikes."""
    return compute_rolling_aqi(read_lake_table(spark, data_dir))
