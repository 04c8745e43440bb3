"""The read model: rover states, the active set, recent alerts and alerts by id, materialized from streams.

Every write stores its key's expiry time, so readers do not need to know the TTL. The set and the list are each a
single key: any write refreshes the TTL of the whole collection, and all its entries expire together.
"""

from functools import partial, reduce
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwake.functions.rules import LIFETIME_SECONDS, STALE_AFTER_SECONDS
from fleetwake.functions.store import (
    ACTIVE_SET_KEY,
    RECENT_ALERTS_KEY,
    alert_key,
    is_live,
    rover_key,
)
from fleetwake.functions.times import TimestampLike, floor_time, add_seconds
from fleetwake.operators.winners import last_per_key
from fleetwake.plans.serving.alert_list import (
    get_recent_alerts,
    serve_alerts,
    drop_expired_alerts,
)
from fleetwake.plans.serving.fleet_view import serve_fleet
from fleetwake.plans.serving.state import reports_to_states, get_latest_states
from fleetwake.schemas import (
    ACTIVE_SET_SCHEMA,
    ALERT,
    ARRIVAL_ORDER,
    ARRIVAL_SCHEMA,
    ROVER_STATE,
    STORE_SCHEMA,
    columns,
    to_ddl,
)
from fleetwake.sources.batch_table import UpsertTable
from fleetwake.sources.messages import published_alerts, parse_raw_events, rover_reports
from fleetwake.sources.payloads import (
    decode_strictly,
    decode_trusted,
    encode,
    with_defaults,
)
from fleetwake.sources.tables import (
    RAW_TOPIC_END,
    STORE_DUMP_TIME,
    read_table,
    stream_table,
    get_archived_topic,
)
from fleetwake.sources.topics import ALERT_TOPIC, CLEAN_TOPIC, FolderTopic, Topic
from fleetwake.streaming.clock import (
    filter_arrived_by,
    max_arrival_time,
    expires_after_batch,
)
from fleetwake.streaming.expiry import keep_expiring_state
from fleetwake.streaming.ingest import publish_clean_events
from fleetwake.streaming.job import StreamJob, fan_out


class FleetState:
    """Each rover's latest state with its expiry, and the set of rovers that have reported."""

    def __init__(self, job: StreamJob):
        self.states: UpsertTable = job.upsert_table(
            "states", f"{to_ddl(ROVER_STATE)}, expires_at timestamp", ["rover_id"]
        )
        active_schema = f"{ACTIVE_SET_SCHEMA}, expires_at timestamp"
        self.active: UpsertTable = job.upsert_table(
            "active_rovers", active_schema, ["rover_id"]
        )

    def commit(self, states: DataFrame, batch_id: int) -> None:
        """Upsert a batch's states and add their rovers to the active set."""
        fan_out(self.states.commit, self.active.commit)(states, batch_id)

    def commit_expiring(
        self,
        latest_reports: DataFrame,
        accepted_reports: DataFrame,
        batch_id: int,
        lifetime_seconds: float,
    ) -> None:
        """Apply a batch's accepted reports, evicting states, or the whole active set, that expire during the batch.

        ``latest_reports`` holds each rover's last report in ``accepted_reports``.
        """
        set_created_at = _get_last_creation_time(
            accepted_reports, self.active.read(before=batch_id), lifetime_seconds
        )
        is_member = ~(F.col("expires_at") <= set_created_at).eqNullSafe(True)
        states = reports_to_states(latest_reports, "expires_at")
        self.states.commit(states, batch_id, retain=expires_after_batch(latest_reports))
        self.active.commit(states, batch_id, retain=is_member)

    def view(
        self, as_of: TimestampLike, stale_after_seconds: float = STALE_AFTER_SECONDS
    ) -> DataFrame:
        """Return the fleet view served to the dashboard at ``as_of``."""
        return serve_fleet(
            self.states.read().select("*", rover_key()),
            self.active.read(),
            as_of,
            stale_after_seconds,
        )


class AlertStore(Protocol):
    """A sink that commits each batch of alerts exactly once."""

    def commit(self, alerts: DataFrame, batch_id: int) -> None: ...


class RecentAlerts:
    """Bounded list of the most recently received alerts. Replayed alerts are not deduplicated."""

    def __init__(
        self,
        job: StreamJob,
        lifetime_seconds: float = LIFETIME_SECONDS,
        forget_expired: bool = False,
    ):
        self.table = job.table(
            "recent_alerts",
            f"list_index int, {to_ddl(ALERT)}, {ARRIVAL_SCHEMA}, expires_at timestamp",
        )
        self._lifetime_seconds = lifetime_seconds
        self._forget_expired = forget_expired

    def commit(self, alerts: DataFrame, batch_id: int) -> None:
        """Push a batch's alerts and trim the list."""
        stored = self.table.read(before=batch_id).drop("list_index", "expires_at")
        recent = get_recent_alerts(alerts.select(stored.columns).unionByName(stored))
        recent = recent.withColumn(
            "expires_at", add_seconds("msg_time", self._lifetime_seconds)
        )
        self.table.replace(
            drop_expired_alerts(recent) if self._forget_expired else recent, batch_id
        )

    def read(self) -> DataFrame:
        """Return the list as of the last push. A gap of at least the TTL between pushes clears the list."""
        return drop_expired_alerts(self.table.read())

    def view(self, as_of: TimestampLike, limit: int | None = None) -> DataFrame:
        """Return the alerts served at ``as_of`` for the requested ``limit``, or no rows if the list has expired."""
        return serve_alerts(
            filter_unexpired_collection(self.read(), as_of), [limit]
        ).drop("request")


class AlertsById:
    """The last alert received for each id, stored as JSON with an expiry. A replay overwrites the existing entry.

    Expired entries stay readable unless ``forget_expired`` is set, which evicts them to keep the table small.
    """

    def __init__(
        self,
        job: StreamJob,
        lifetime_seconds: float = LIFETIME_SECONDS,
        forget_expired: bool = False,
    ):
        schema = f"{STORE_SCHEMA}, {ARRIVAL_SCHEMA}, writes bigint, was_stored boolean"
        self.table = job.table("alerts_by_id", schema, self._last_writes)
        self._lifetime_seconds = lifetime_seconds
        self._forget_expired = forget_expired

    def seed(self, store: DataFrame) -> None:
        """Seed the table from an existing store. Arrival columns are null, so any message overwrites a seeded entry."""
        null_arrival_columns = (f"NULL AS {name}" for name in ARRIVAL_ORDER)
        self.table.seed(
            store.selectExpr(
                "*", *null_arrival_columns, "0L AS writes", "true AS was_stored"
            )
        )

    def commit(self, alerts: DataFrame, batch_id: int) -> None:
        """Upsert a batch's alerts."""
        keyed_alerts = alerts.select("*", alert_key())
        latest_alerts = last_per_key(
            keyed_alerts,
            ["store_key"],
            *ARRIVAL_ORDER,
            totals=[F.expr("count(*) AS writes")],
        )
        entries = with_defaults(latest_alerts, ALERT).select(
            "store_key",
            encode(ALERT, fraction_digits=6).alias("store_value"),
            add_seconds("msg_time", self._lifetime_seconds).alias("expires_at"),
            *ARRIVAL_ORDER,
            "writes",
            F.expr("false AS was_stored"),
        )
        self.table.commit(
            entries,
            batch_id,
            retain=expires_after_batch(alerts) if self._forget_expired else None,
        )

    def report(self, as_of: TimestampLike) -> DataFrame:
        """Return each key's origin, write count and main fields, and whether it is unexpired at ``as_of``."""
        entries = with_defaults(
            decode_strictly(self.table.read(), "store_value", ALERT), ALERT
        )
        payload_columns = ("rover_id", "event_time", "battery_percent")
        return entries.select(
            "store_key",
            F.expr(
                "CASE WHEN writes = 0 THEN 'stored' WHEN was_stored THEN 'replaced' ELSE 'inserted' END AS origin"
            ),
            "writes",
            *(
                F.expr(f"IF(is_readable, {name}, NULL) AS {name}")
                for name in payload_columns
            ),
            "expires_at",
            is_live(as_of).alias("is_live"),
        )

    @staticmethod
    def _last_writes(writes: DataFrame) -> DataFrame:
        totals = [
            F.expr("sum(writes) AS all_writes"),
            F.expr("bool_or(was_stored) AS ever_stored"),
        ]
        latest_writes = last_per_key(
            writes, ["store_key"], *ARRIVAL_ORDER, totals=totals
        ).drop("writes", "was_stored")
        return latest_writes.withColumnsRenamed(
            {"all_writes": "writes", "ever_stored": "was_stored"}
        )


class ReadModel(NamedTuple):
    """The stores that the dashboard reads."""

    fleet: FleetState
    recent_alerts: RecentAlerts
    alerts_by_id: AlertsById

    def keys(self) -> DataFrame:
        """Return each store key with its number of ``entries`` and the event id of its latest entry."""
        states = self.fleet.states.read().select(
            rover_key(), F.expr("1L AS entries"), F.expr("last_event_id AS event_id")
        )
        alerts = decode_trusted(
            self.alerts_by_id.table.read(), "store_value", ALERT
        ).selectExpr("store_key", "1L AS entries", "event_id")
        active = self.fleet.active.read().selectExpr(
            f"'{ACTIVE_SET_KEY}' AS store_key",
            "count(*) AS entries",
            "NULL AS event_id",
        )
        recent = self.recent_alerts.table.read().selectExpr(
            f"'{RECENT_ALERTS_KEY}' AS store_key",
            "count(*) AS entries",
            "min_by(event_id, list_index) AS event_id",
        )
        return (
            states.unionByName(alerts)
            .unionByName(active)
            .unionByName(recent)
            .where("entries > 0")
        )

    def evict(self, as_of: TimestampLike) -> None:
        """Evict the keys that have expired by ``as_of``. Use when no new messages advance the stream clock."""
        for table in (self.fleet.states, self.alerts_by_id.table):
            table.sweep(lambda df: df.where(is_live(as_of)))
        for table in (self.fleet.active, self.recent_alerts.table):
            table.sweep(lambda df: filter_unexpired_collection(df, as_of))

    def entries(self, just_evicted: bool = False) -> DataFrame:
        """Return all entries as ``store_key, entry, event_id, expires_at``. ``entry`` is a set member or list index.

        :meth:`evict` writes the collection-level expiry to every set and list entry. If no batch has been committed
        since, pass ``just_evicted`` to skip recomputing it.
        """
        alerts = decode_trusted(self.alerts_by_id.table.read(), "store_value", ALERT)
        active = self.fleet.active.read()
        recent = self.recent_alerts.table.read()
        if not just_evicted:
            active = _with_collection_expiry(active)
            recent = _with_collection_expiry(recent)
        entry_dfs = [
            alerts.select(
                "store_key", F.lit("").alias("entry"), "event_id", "expires_at"
            ),
            self.fleet.states.read().select(
                rover_key(), F.lit(""), "last_event_id", "expires_at"
            ),
            active.select(F.lit(ACTIVE_SET_KEY), "rover_id", F.lit(None), "expires_at"),
            recent.select(
                F.lit(RECENT_ALERTS_KEY),
                F.col("list_index").cast("string"),
                "event_id",
                "expires_at",
            ),
        ]
        return reduce(DataFrame.union, entry_dfs)


def _with_collection_expiry(entries: DataFrame) -> DataFrame:
    """Set ``expires_at`` on every entry of a set or list to the expiry of the collection's last write."""
    return entries.withColumn(
        "expires_at", max_arrival_time(entries.selectExpr("expires_at AS msg_time"))
    )


def filter_unexpired_collection(entries: DataFrame, as_of: TimestampLike) -> DataFrame:
    """Return all entries of a set or list if its last write is unexpired at ``as_of``, otherwise no rows."""
    return _with_collection_expiry(entries).where(is_live(as_of))


def _get_last_creation_time(
    writes: DataFrame, stored: DataFrame, lifetime_seconds: float
) -> Column:
    """Return the last time one of ``writes`` recreated the key after it had expired, or null if none did.

    A key cannot expire between writes in the same TTL-sized bucket, so writes are pre-aggregated to one row per bucket.
    """
    buckets = writes.groupBy(floor_time("msg_time", lifetime_seconds).alias("stretch"))
    intervals = buckets.agg(
        F.expr("min(msg_time) AS msg_time"), F.expr("max(expires_at) AS expires_at")
    )
    intervals = intervals.unionByName(
        stored.selectExpr("max(expires_at) AS expires_at"), allowMissingColumns=True
    )
    preceding_window = Window.orderBy("msg_time").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return max_arrival_time(
        intervals.withColumn("ended", F.max("expires_at").over(preceding_window)).where(
            "ended <= msg_time"
        )
    )


def keep_fleet_state(
    job: StreamJob,
    clean_messages: DataFrame,
    lifetime_seconds: float = LIFETIME_SECONDS,
    forget_expired: bool = False,
) -> FleetState:
    """Maintain each rover's latest state. Only accepted reports refresh the state's TTL.

    With ``forget_expired``, expired states and an expired active set are evicted. Without it, an expired state is not
    served but still causes older reports to be rejected, which lets each task pre-aggregate to one report per rover.
    """
    fleet = FleetState(job)
    if forget_expired:
        commit = partial(fleet.commit_expiring, lifetime_seconds=lifetime_seconds)
        keep_expiring_state(
            job, clean_messages, lifetime_seconds, forget_expired=True, on_renew=commit
        )
    else:
        expires_at = add_seconds("msg_time", lifetime_seconds)
        states = get_latest_states(rover_reports(clean_messages)).withColumn(
            "expires_at", expires_at
        )
        job.for_each_batch("fleet_state", states, fleet.commit, mode="update")
    return fleet


def start_alert_stores(
    job: StreamJob, alert_messages: DataFrame, *stores: AlertStore
) -> None:
    """Start a query that decodes alerts once and writes them to every store, skipping undecodable messages."""
    alerts = published_alerts(alert_messages).selectExpr(
        *columns(ALERT), *ARRIVAL_ORDER
    )
    job.for_each_batch(
        "alert_stores", alerts, fan_out(*(store.commit for store in stores))
    )


def start_read_model(
    job: StreamJob,
    clean_topic: Topic = CLEAN_TOPIC,
    alert_topic: Topic = ALERT_TOPIC,
    lifetime_seconds: float = LIFETIME_SECONDS,
    forget_expired: bool = False,
) -> ReadModel:
    """Maintain the full read model from both topics. Blank and undecodable messages are skipped."""
    streams = clean_topic.read_stream(job.spark), alert_topic.read_stream(job.spark)
    return materialize_read_model(job, *streams, lifetime_seconds, forget_expired)


def materialize_read_model(
    job: StreamJob,
    clean_messages: DataFrame,
    alert_messages: DataFrame,
    lifetime_seconds: float,
    forget_expired: bool,
) -> ReadModel:
    """Maintain the full read model from two message streams. The same TTL applies to all four key types."""
    fleet = keep_fleet_state(job, clean_messages, lifetime_seconds, forget_expired)
    stores = [
        store_cls(job, lifetime_seconds, forget_expired)
        for store_cls in (RecentAlerts, AlertsById)
    ]
    start_alert_stores(job, alert_messages, *stores)
    return ReadModel(fleet, *stores)


def read_model_stream(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Build the full read model from the clean and alert topics, and return its keys."""
    with StreamJob.once(spark, "read-model", home) as job:
        model = start_read_model(
            job,
            get_archived_topic(data_dir, "clean_topic"),
            get_archived_topic(data_dir, "alert_topic"),
        )
    return model.keys()


def read_model_eviction_stream(
    spark: SparkSession,
    data_dir: str,
    lifetime_seconds: float = LIFETIME_SECONDS,
    as_of: TimestampLike = STORE_DUMP_TIME,
    home: str | None = None,
) -> DataFrame:
    """Build the read model with TTL eviction, and return all entries stored at ``as_of``."""
    with StreamJob.once(spark, "evicting-read-model", home) as job:
        streams = (
            filter_arrived_by(stream_table(spark, data_dir, name), as_of)
            for name in ("clean_topic", "alert_topic")
        )
        model = materialize_read_model(
            job, *streams, lifetime_seconds, forget_expired=True
        )
    model.evict(as_of)
    return model.entries(just_evicted=True)


def fleet_state_stream(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Return each rover's latest state, with status and active alerts. Out-of-order events are rejected."""
    with StreamJob.once(spark, "fleet-state", home) as job:
        fleet = keep_fleet_state(job, stream_table(spark, data_dir, "clean_topic"))
    return fleet.states.read().drop("expires_at")


def expiring_fleet_view_stream(
    spark: SparkSession,
    data_dir: str,
    as_of: TimestampLike = STORE_DUMP_TIME,
    home: str | None = None,
) -> DataFrame:
    """Return the fleet view with expired states evicted, so a future-dated report cannot hide a rover permanently."""
    with StreamJob.once(spark, "expiring-view", home) as job:
        messages = filter_arrived_by(
            stream_table(spark, data_dir, "clean_topic"), as_of
        )
        fleet = keep_fleet_state(job, messages, forget_expired=True)
    return fleet.view(as_of)


def recent_alerts_stream(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Return the bounded list of the 100 most recently received alerts."""
    with StreamJob.once(spark, "recent-alerts", home) as job:
        recent_alerts = RecentAlerts(job)
        start_alert_stores(
            job, stream_table(spark, data_dir, "alert_topic"), recent_alerts
        )
    return recent_alerts.read().drop(*ARRIVAL_ORDER, "expires_at")


def alert_store_upsert_stream(
    spark: SparkSession,
    data_dir: str,
    as_of: TimestampLike = STORE_DUMP_TIME,
    home: str | None = None,
) -> DataFrame:
    """Upsert incoming alerts into the existing store by id, so that replays overwrite their entries."""
    with StreamJob.once(spark, "alert-store", home) as job:
        alerts_by_id = AlertsById(job)
        alerts_by_id.seed(read_table(spark, data_dir, "alert_store"))
        start_alert_stores(
            job, stream_table(spark, data_dir, "alert_topic"), alerts_by_id
        )
    return alerts_by_id.report(as_of)


def raw_to_fleet_view(
    spark: SparkSession,
    data_dir: str,
    as_of: TimestampLike = RAW_TOPIC_END,
    home: str | None = None,
) -> DataFrame:
    """Run the pipeline end to end: raw messages to clean events to latest states to the dashboard's fleet view."""
    with StreamJob.once(spark, "raw-to-fleet", home) as ingest_job:
        clean_topic = FolderTopic(ingest_job.path("clean"))
        publish_clean_events(
            ingest_job,
            parse_raw_events(
                filter_arrived_by(stream_table(spark, data_dir, "raw_topic"), as_of)
            ),
            clean_topic,
        )
    with StreamJob(spark, ingest_job.home) as state_job:
        fleet = keep_fleet_state(state_job, clean_topic.read_stream(spark))
    return fleet.view(as_of).drop(
        "heading_degrees", "speed_meters_per_second", "processed_sequence"
    )
