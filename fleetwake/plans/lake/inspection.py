"""Query the lake by date and area, and extract fields that exist only in the raw JSON."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetwake.functions.geo import MAP_AREA, Area
from fleetwake.schemas import TRACE_METADATA
from fleetwake.sources.lake import partition_date_between
from fleetwake.sources.payloads import decode_leniently
from fleetwake.sources.tables import read_lake_table, read_table_for_parsing


def scan_area(
    lake_df: DataFrame,
    first_date: date | str,
    last_date: date | str,
    area: Area = MAP_AREA,
) -> DataFrame:
    """Filter rows by partition date range and area. Both predicates are pushed down to the Parquet scan."""
    return lake_df.where(
        partition_date_between(first_date, last_date) & area.contains()
    ).selectExpr(
        "event_date",
        "event_id",
        "rover_id",
        "event_time",
        "latitude",
        "longitude",
        "air_quality_index",
        "battery_percent",
    )


def recover_trace_metadata(lake_df: DataFrame) -> DataFrame:
    """Extract each row's station and trace IDs, and check the trace ID against its rover ID and sequence number."""
    return decode_leniently(lake_df, "json_text", TRACE_METADATA).selectExpr(
        "event_id",
        "rover_id",
        "station_id",
        "trace_id",
        "trace_id = concat('trace-', rover_id, '-', sequence_no) AS trace_matches",
    )


def lake_area_scan(
    spark: SparkSession,
    data_dir: str,
    first_date: date | str = "2025-03-07",
    last_date: date | str = "2025-03-08",
    area: Area = MAP_AREA,
) -> DataFrame:
    """Return the lake's readings for a date range within ``area``, which defaults to the dashboard's map."""
    return scan_area(
        read_lake_table(spark, data_dir), first_date, last_date, Area(*area)
    )


def trace_metadata_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw JSON to recover the station and trace IDs dropped during ingestion."""
    return recover_trace_metadata(
        read_table_for_parsing(spark, data_dir, "telemetry_lake")
    )
