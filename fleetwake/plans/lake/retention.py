"""Limit lake growth by replacing expired rows with hourly rollups per rover."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwake.functions.times import HOUR, floor_time, utc_date
from fleetwake.operators.unions import labelled_union
from fleetwake.sources import files
from fleetwake.sources.lake import PARTITION_COLUMN, Lake, Snapshot, write_lake

_SUMMARY_FOLDER = "_retired/hours"


def retire(lake: Lake, cutoff: date | str) -> None:
    """Roll up rows with a partition date before ``cutoff`` and delete them from the lake.

    Rows with a null date expire by arrival date. The rollup and delete commit as one revision, so an interrupted or
    repeated run never loses or double-counts rows. Only files that mix expired and retained rows are rewritten.
    """
    partition_date = F.col(PARTITION_COLUMN)
    cutoff_date = F.lit(cutoff).cast("date")
    is_expired = (partition_date < cutoff_date) | (
        partition_date.isNull() & (utc_date("kafka_timestamp") < cutoff_date)
    )
    snapshot = lake.snapshot()
    affected_snapshot = snapshot.holding(is_expired)
    if affected_snapshot.files:
        with lake.revising(snapshot, replaced=affected_snapshot) as revision_dir:
            write_lake(
                affected_snapshot.rows().where(
                    partition_date.isNull() & ~is_expired.eqNullSafe(True)
                ),
                revision_dir,
            )
            _aggregate_hourly(affected_snapshot.rows().where(is_expired)).write.parquet(
                f"{revision_dir}/{_SUMMARY_FOLDER}"
            )


def build_hourly_report(lake: Lake) -> DataFrame:
    """Return retired and retained row counts per rover and hour, with metrics aggregated over both."""
    snapshot = lake.snapshot()
    return (
        labelled_union(
            "kind",
            {
                "retired": read_hourly_rollups(snapshot),
                "kept": _aggregate_hourly(snapshot.rows()),
            },
        )
        .groupBy("rover_id", "hour_start")
        .agg(
            F.expr("sum(IF(kind = 'retired', records, 0)) AS retired_rows"),
            F.expr("sum(IF(kind = 'kept', records, 0)) AS kept_rows"),
            F.expr("try_divide(sum(aqi_sum), sum(aqi_count)) AS mean_aqi"),
            F.expr("max(max_aqi) AS max_aqi"),
            F.expr("min(min_battery) AS min_battery"),
        )
    )


def read_hourly_rollups(snapshot: Snapshot) -> DataFrame:
    """Read the hourly rollups. Each retention run adds partial aggregates per rover and hour, which must be combined."""
    empty_df = _aggregate_hourly(snapshot.only([]).rows())
    rollup_dirs = (f"{revision}/{_SUMMARY_FOLDER}" for revision in snapshot.revisions)
    existing_dirs = [path for path in rollup_dirs if files.exists(snapshot.spark, path)]
    return (
        snapshot.spark.read.schema(empty_df.schema).parquet(*existing_dirs)
        if existing_dirs
        else empty_df
    )


def _aggregate_hourly(df: DataFrame) -> DataFrame:
    return df.groupBy(
        "rover_id", floor_time("event_time", HOUR).alias("hour_start")
    ).agg(
        F.expr("count(*) AS records"),
        F.expr("sum(air_quality_index) AS aqi_sum"),
        F.expr("count(air_quality_index) AS aqi_count"),
        F.expr("max(air_quality_index) AS max_aqi"),
        F.expr("min(battery_percent) AS min_battery"),
    )
