"""Build the dashboard's fleet view from the state store and audit why entries are excluded."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.functions.common import is_blank
from fleetwake.functions.geo import is_valid_position
from fleetwake.functions.rules import STALE, STALE_AFTER_SECONDS, STALE_ROVER, is_stale
from fleetwake.functions.store import is_live, rover_key
from fleetwake.functions.times import TimestampLike, is_after_epoch, as_timestamp
from fleetwake.operators.ranking import with_row_number
from fleetwake.schemas import ROVER_STATE, columns
from fleetwake.sources.payloads import decode_strictly, decode_valid_rows, with_defaults
from fleetwake.sources.tables import STORE_DUMP_TIME, read_table


def state_validation_error() -> Column:
    """Return a state's first validation error, or null if it is valid."""
    return (
        F.when(is_blank("rover_id") | is_blank("last_event_id"), "blank_id")
        .when(~is_after_epoch("last_seen_utc").eqNullSafe(True), "bad_time")
        .when(~is_valid_position("lat", "lon"), "bad_position")
    )


def decode_stored_states(store: DataFrame) -> DataFrame:
    """Decode key-value store entries into typed states with their key and expiry, dropping malformed entries."""
    return with_defaults(
        decode_valid_rows(store, "store_value", ROVER_STATE), ROVER_STATE
    ).drop("store_value")


def serve_fleet(
    states: DataFrame,
    active_rovers: DataFrame,
    as_of: TimestampLike,
    stale_after_seconds: float = STALE_AFTER_SECONDS,
) -> DataFrame:
    """Return the valid, unexpired states of active rovers, marking those with no recent report as stale."""
    active_keys = active_rovers.select("rover_id", rover_key())
    served_states = to_served_states(states, as_of, stale_after_seconds).drop(
        "rover_id"
    )
    return active_keys.join(served_states, "store_key").selectExpr(
        *columns(ROVER_STATE)
    )


def to_served_states(
    states: DataFrame,
    as_of: TimestampLike,
    stale_after_seconds: float = STALE_AFTER_SECONDS,
) -> DataFrame:
    """Filter to valid, unexpired states and mark those with no recent report as stale. ``as_of`` may vary per row."""
    stale = is_stale("last_seen_utc", as_timestamp(as_of), stale_after_seconds)
    has_stale_alert = F.array_contains("active_alerts", STALE_ROVER).eqNullSafe(True)
    updated_alerts = F.when(
        stale & ~has_stale_alert, F.array_append("active_alerts", STALE_ROVER)
    )
    stale_overrides = {
        "status": F.when(stale, STALE).otherwise(F.col("status")),
        "active_alerts": F.coalesce(updated_alerts, "active_alerts"),
    }
    return states.where(is_live(as_of) & state_validation_error().isNull()).withColumns(
        stale_overrides
    )


def audit_store(
    store: DataFrame, active_rovers: DataFrame, as_of: TimestampLike
) -> DataFrame:
    """Return a ``verdict`` for each stored or expected key: ``served``, or the first reason it is excluded."""
    entry_error = (
        F.when(~is_live(as_of), "expired")
        .when(~F.col("is_readable"), "unreadable")
        .otherwise(state_validation_error())
    )
    entries = with_defaults(
        decode_strictly(store, "store_value", ROVER_STATE), ROVER_STATE
    ).select("store_key", F.coalesce(entry_error, F.lit("served")).alias("finding"))
    verdict = (
        F.when(F.isnull("finding"), "no_entry")
        .when(F.isnull("rover_id"), "not_member")
        .otherwise(F.col("finding"))
    )
    active_keys = active_rovers.select("rover_id", rover_key())
    return entries.join(active_keys, "store_key", "full").select(
        "store_key", verdict.alias("verdict")
    )


def fleet_state_view(
    spark: SparkSession,
    data_dir: str,
    as_of: TimestampLike = STORE_DUMP_TIME,
    stale_after_seconds: float = STALE_AFTER_SECONDS,
) -> DataFrame:
    """Return the current fleet from the state store, with ``list_position`` as the row number by rover ID."""
    states = decode_stored_states(read_table(spark, data_dir, "state_store"))
    fleet = serve_fleet(
        states, read_table(spark, data_dir, "active_rovers"), as_of, stale_after_seconds
    )
    return with_row_number(fleet, [], ["rover_id"], "list_position")


def state_store_audit(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = STORE_DUMP_TIME
) -> DataFrame:
    """Report why the fleet view includes or excludes each stored state and active rover."""
    return audit_store(
        read_table(spark, data_dir, "state_store"),
        read_table(spark, data_dir, "active_rovers"),
        as_of,
    )
