"""Derive each rover's latest state from events, upsert it into the state store, or rebuild it from the lake."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.functions.rules import LIFETIME_SECONDS, active_alerts, status
from fleetwake.functions.store import rover_key
from fleetwake.functions.times import (
    TimestampLike,
    is_after_epoch,
    truncate_to_millis,
    as_timestamp,
    add_seconds,
)
from fleetwake.operators.winners import latest_per_key
from fleetwake.plans.readings import LAKE_ARRIVAL_ORDER, timed_rows
from fleetwake.schemas import (
    ARRIVAL_ORDER,
    CLEAN_EVENT,
    ROVER_STATE,
    STORE_SCHEMA,
    columns,
    to_ddl,
)
from fleetwake.sources.files import publishing
from fleetwake.sources.messages import rover_reports
from fleetwake.sources.payloads import decode_strictly, encode, with_defaults
from fleetwake.sources.tables import (
    read_lake_table,
    read_table,
    table_path,
    read_table_for_parsing,
)
from fleetwake.workspace import make_unique_path


def get_latest_states(
    reports: DataFrame, arrival_cols: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return one state per rover from its latest report, along with that report's ``arrival_cols``.

    An older report never replaces a newer one, and ties on event time go to the earliest arrival. On a
    stream, this is a keyed aggregation that emits state changes as updates.
    """
    projected = reports.selectExpr(
        *dict.fromkeys([*columns(CLEAN_EVENT), *arrival_cols])
    )
    return reports_to_states(
        latest_per_key(projected, ["rover_id"], "event_time", arrival_cols),
        *arrival_cols,
    )


def reports_to_states(reports: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Map each report to the rover state columns, followed by ``passthrough_cols``."""
    derived_cols = {
        "lat": F.col("latitude"),
        "lon": F.col("longitude"),
        "last_seen_utc": F.col("event_time"),
        "status": status(),
        "active_alerts": active_alerts(),
        "processed_sequence": F.col("sequence_no"),
        "last_event_id": F.col("event_id"),
    }
    return (
        with_defaults(reports, CLEAN_EVENT)
        .withColumns(derived_cols)
        .selectExpr(*columns(ROVER_STATE), *passthrough_cols)
    )


def merge_states(
    store: DataFrame,
    clean_messages: DataFrame,
    lifetime_seconds: float = LIFETIME_SECONDS,
) -> DataFrame:
    """Return the store with the messages upserted, plus each key's ``action`` and, if written, its ``rover_id``.

    A rover's latest report replaces its entry only if the report is strictly newer or the entry is
    malformed. All other entries keep their exact serialized value and expiry.
    """
    existing = _with_stored_state(store).selectExpr(
        *store.columns, "last_seen_utc", "true AS is_stored"
    )
    updates = get_latest_states(rover_reports(clean_messages)).select(
        rover_key(),
        "rover_id",
        F.col("last_seen_utc").alias("new_time"),
        encode(ROVER_STATE, fraction_digits=6).alias("new_value"),
        add_seconds("msg_time", lifetime_seconds).alias("new_expiry"),
    )
    action = (
        F.when(F.isnull("is_stored"), "inserted")
        .when(F.isnull("new_time"), "untouched")
        .when(F.expr("new_time <= last_seen_utc"), "kept")
        .otherwise("updated")
    )
    return (
        existing.join(updates, "store_key", "full")
        .withColumns(
            {"action": action, "is_written": action.isin("inserted", "updated")}
        )
        .selectExpr(
            "store_key",
            "IF(is_written, new_value, store_value) AS store_value",
            "IF(is_written, new_expiry, expires_at) AS expires_at",
            "IF(is_written, rover_id, NULL) AS rover_id",
            "action",
        )
    )


def write_merged_store(
    store: DataFrame, active_rovers: DataFrame, clean_messages: DataFrame, target: str
) -> DataFrame:
    """Publish the merged ``state_store`` and ``active_rovers`` tables together to the ``target`` data directory.

    Returns the merge action and resulting state for each key.
    """
    spark = store.sparkSession
    reader = spark.read.schema(f"{STORE_SCHEMA}, rover_id string, action string")
    with publishing(spark, target) as staging_dir:
        merge_states(store, clean_messages).write.parquet(
            table_path(staging_dir, "state_store")
        )
        upserted_ids = (
            reader.parquet(table_path(staging_dir, "state_store"))
            .select("rover_id")
            .dropna()
        )
        active_rovers.unionByName(upserted_ids).distinct().write.parquet(
            table_path(staging_dir, "active_rovers")
        )
    merged = _with_stored_state(
        reader.parquet(table_path(target, "state_store")).drop("rover_id")
    )
    return merged.select(
        "store_key", "action", "last_seen_utc", "last_event_id", "battery_percent"
    )


def _with_stored_state(store: DataFrame) -> DataFrame:
    """Add each entry's main state fields, which are null if the entry is malformed or has no valid timestamp."""
    is_valid = F.col("is_readable") & is_after_epoch("last_seen_utc")
    fields = [
        F.when(is_valid, F.col(name)).alias(name)
        for name in ("last_seen_utc", "last_event_id", "battery_percent")
    ]
    entries = with_defaults(
        decode_strictly(store, "store_value", ROVER_STATE), ROVER_STATE
    )
    return entries.select(*store.columns, *fields)


def get_states_as_of(lake: DataFrame, as_of: TimestampLike) -> DataFrame:
    """Reconstruct the live pipeline's states at ``as_of``, comparing event times at the same millisecond precision."""
    ingested = lake.where(F.col("kafka_timestamp") <= as_timestamp(as_of))
    reports = timed_rows(
        ingested.withColumn("event_time", truncate_to_millis("event_time"))
    )
    return get_latest_states(reports, LAKE_ARRIVAL_ORDER).drop(*LAKE_ARRIVAL_ORDER)


def fleet_state_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert pending clean events into the state store, applying only those newer than the stored state."""
    store, messages = (
        read_table_for_parsing(spark, data_dir, name)
        for name in ("state_store", "clean_topic")
    )
    active_rovers = read_table(spark, data_dir, "active_rovers")
    return write_merged_store(
        store,
        active_rovers,
        messages,
        target or make_unique_path(spark, "merged-store"),
    )


def fleet_state_rebuild(
    spark: SparkSession,
    data_dir: str,
    as_of: TimestampLike = "2025-03-08T13:10:00Z",
    target: str | None = None,
) -> DataFrame:
    """Rebuild a point-in-time state table from the lake records that had arrived by ``as_of``."""
    target = target or make_unique_path(spark, "rebuilt-state")
    get_states_as_of(read_lake_table(spark, data_dir), as_of).write.parquet(target)
    return spark.read.schema(to_ddl(ROVER_STATE)).parquet(target)
