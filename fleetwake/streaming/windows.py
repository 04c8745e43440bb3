"""Streaming aggregations over event-time windows.

A window's row appears with its first event and is never finalized. Each batch commits partial aggregates to a
table that merges them, so a message is counted however far its partition lags behind the others.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.functions.geo import is_valid_position, map_cell
from fleetwake.functions.rules import is_polluted
from fleetwake.functions.times import MINUTE, floor_time, add_seconds
from fleetwake.operators.unions import labelled_union
from fleetwake.sources.batch_table import BatchTable, sum_by_key
from fleetwake.sources.messages import clean_events, published_alerts
from fleetwake.sources.tables import stream_table
from fleetwake.streaming.clock import is_within_clock_tolerance, in_batch_time_range
from fleetwake.streaming.job import StreamJob
from fleetwake.workspace import cached

WINDOW_MINUTES = 5


class CellWindowAggregates(NamedTuple):
    """Counts, sums and maxima per window and map cell."""

    totals: BatchTable

    def read(self) -> DataFrame:
        """Return the current aggregates, with the AQI sum converted to ``mean_aqi``."""
        return (
            self.totals.read()
            .withColumn("aqi", F.expr("aqi / readings"))
            .withColumnRenamed("aqi", "mean_aqi")
        )


def keep_cell_windows(
    job: StreamJob, clean_messages: DataFrame, window_minutes: int = WINDOW_MINUTES
) -> CellWindowAggregates:
    """Maintain air-quality aggregates per map cell and tumbling window."""
    valid_readings = clean_events(clean_messages).where(
        F.isnotnull("air_quality_index")
        & is_valid_position()
        & is_within_clock_tolerance()
    )
    reading_metrics = valid_readings.select(
        floor_time("event_time", window_minutes * MINUTE).alias("window_start"),
        *map_cell(),
        F.expr("1L AS readings"),
        F.expr("bigint(air_quality_index) AS aqi"),
        F.expr("air_quality_index AS max_aqi"),
        is_polluted().cast("long").alias("polluted_readings"),
    )
    totals = job.table(
        "cell_windows", reading_metrics.schema.toDDL(), _aggregate_cell_windows
    )
    job.for_each_batch(
        "cell_windows",
        reading_metrics,
        lambda batch_df, batch_id: totals.commit(
            _aggregate_cell_windows(batch_df), batch_id
        ),
    )
    return CellWindowAggregates(totals)


def _aggregate_cell_windows(rows: DataFrame) -> DataFrame:
    return rows.groupBy("window_start", "cell_y", "cell_x").agg(
        F.expr("sum(readings) AS readings"),
        F.expr("sum(aqi) AS aqi"),
        F.expr("max(max_aqi) AS max_aqi"),
        F.expr("sum(polluted_readings) AS polluted_readings"),
    )


def keep_alert_rates(
    job: StreamJob, alert_messages: DataFrame, window_minutes: int = WINDOW_MINUTES
) -> BatchTable:
    """Maintain exact distinct counts of alerts and rovers per alert type, over a window that slides every minute.

    Each alert id and rover id is counted at its first occurrence in a window. Seen ids are stored per minute,
    and a batch deduplicates only against those that share a window with its own rows.
    """
    group_keys = ["window_start", "alert_type"]
    rates = job.table(
        "alert_rates",
        "window_start timestamp, alert_type string, alerts bigint, rovers bigint",
        sum_by_key(*group_keys),
    )
    id_occurrences = (
        published_alerts(alert_messages)
        .where(
            F.expr("alert_id IS NOT NULL AND alert_type IS NOT NULL")
            & is_within_clock_tolerance()
        )
        .withColumn("minute", floor_time("event_time", MINUTE))
        .selectExpr(
            "minute",
            "alert_type",
            "stack(2, true, alert_id, false, rover_id) AS (is_alert, member)",
        )
        .where("member IS NOT NULL")
    )
    seen_ids = job.table("alert_sightings", id_occurrences.schema.toDDL())
    window_starts = F.array(
        *(add_seconds("minute", -offset * MINUTE) for offset in range(window_minutes))
    )

    def count_new_ids(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.distinct()) as distinct_ids:
            in_range = in_batch_time_range(
                distinct_ids, "minute", (window_minutes - 1) * MINUTE
            )
            new_ids = (
                labelled_union(
                    "age",
                    {
                        "new": distinct_ids,
                        "old": seen_ids.read(before=batch_id).where(in_range),
                    },
                )
                .withColumn("window_start", F.explode(window_starts))
                .groupBy(*group_keys, "is_alert", "member")
                .agg(F.expr("bool_and(age = 'new') AS is_new"))
                .where("is_new")
            )
            counts = F.expr("count_if(is_alert) AS alerts"), F.expr(
                "count_if(NOT is_alert) AS rovers"
            )
            rates.commit(new_ids.groupBy(*group_keys).agg(*counts), batch_id)
            seen_ids.commit(distinct_ids, batch_id)

    job.for_each_batch("alert_rates", id_occurrences, count_new_ids)
    return rates


def cell_aqi_window_stream(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Return five-minute air-quality aggregates per map cell from the clean stream."""
    with StreamJob.once(spark, "cell-windows", home) as job:
        aggregates = keep_cell_windows(
            job, stream_table(spark, data_dir, "clean_topic")
        )
    return aggregates.read()


def alert_rate_sliding_stream(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Count distinct alerts and affected rovers per alert type over a sliding five-minute window."""
    with StreamJob.once(spark, "alert-rates", home) as job:
        rates = keep_alert_rates(job, stream_table(spark, data_dir, "alert_topic"))
    return rates.read()
