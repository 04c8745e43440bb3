"""Tests for streaming behaviour across micro-batches and on failure. All messages are synthetic."""

import json
from datetime import timedelta
from functools import partial
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fleetwake.sources.lake import read_lake
from fleetwake.sources.topics import FolderTopic
from fleetwake.streaming.changes import feed_status_changes
from fleetwake.streaming.cooldown import send_notices
from fleetwake.streaming.dedup import deduplicate_events
from fleetwake.streaming.expiry import keep_expiring_state
from fleetwake.streaming.ingest import start_ingest_to_folders
from fleetwake.streaming.job import STREAM_DEFAULTS, JobReader, StreamJob
from fleetwake.streaming.monitor import positions, build_progress_report
from fleetwake.streaming.read_model import (
    RecentAlerts,
    start_alert_stores,
    keep_fleet_state,
    materialize_read_model,
)
from fleetwake.streaming.sessions import keep_sessions
from fleetwake.streaming.silence import watch_for_silence
from tests.comparing import (
    assert_same_rows,
    assert_same_table,
    records,
    collect_rows,
    select,
)
from tests.made_up import DUMP_TIME, make_table
from tests.scenarios import delete_last_commits, parametrize_job


def _at(seconds):
    return DUMP_TIME + timedelta(seconds=seconds)


def _micros(seconds):
    return round(_at(seconds).timestamp() * 1e6)


def _make_message(arrival, happened=None, **fields):
    """Build a healthy rover's message. Arrival and event time (``happened``) are seconds after ``DUMP_TIME``."""
    event_time = _at(arrival if happened is None else happened).isoformat()
    payload = {
        "roverId": "a",
        "eventId": event_time,
        "eventTime": event_time,
        "timestampUtc": event_time,
    }
    payload |= {"isAlive": True, "batteryPercent": 50, **fields}
    return {
        "msg_value": json.dumps(payload).encode(),
        "msg_time": _at(arrival),
        "partition_id": 0,
    }


class IncrementalStreamHarness:
    """Appends one file per call to a folder topic and restarts a job to process each file."""

    def __init__(self, spark, folder):
        (folder / "topic").mkdir()
        self.spark = spark
        self.home = str(folder / "home")
        self.topic = FolderTopic(str(folder / "topic"))
        self._offsets = count()

    def add(self, *messages):
        rows = [message | {"msg_offset": next(self._offsets)} for message in messages]
        pq.write_table(
            make_table("clean_topic", rows),
            f"{self.topic.path}/{rows[0]['msg_offset']}.parquet",
        )

    def deliver(self, start_stream, *messages, settle_seconds=0):
        self.add(*messages)
        with StreamJob(self.spark, self.home, settle_seconds=settle_seconds) as job:
            return start_stream(job, self.topic.read_stream(self.spark))


@pytest.fixture
def feed(spark, tmp_path):
    return IncrementalStreamHarness(spark.newSession(), tmp_path)


def test_silent_rover_is_reported_before_it_resumes(feed):
    first_batch = (
        _make_message(0),
        _make_message(0, roverId="dead", isAlive=False),
        _make_message(31, roverId="b"),
    )
    silences = feed.deliver(watch_for_silence, *first_batch)
    assert collect_rows(silences.read()) == [("a", _micros(0), _micros(30), None)]
    silences = feed.deliver(watch_for_silence, _make_message(61))
    assert collect_rows(silences.read()) == [
        ("a", _micros(0), _micros(30), _micros(61))
    ]


@pytest.mark.parametrize(
    "forget_expired, shown", [(False, []), (True, [(_micros(300),)])]
)
def test_future_dated_report_blocks_rover_updates_until_evicted(
    feed, forget_expired, shown
):
    start_stream = partial(keep_fleet_state, forget_expired=forget_expired)
    fleet = feed.deliver(
        start_stream,
        _make_message(0, happened=86_400),
        _make_message(299),
        _make_message(300),
    )
    assert collect_rows(fleet.view(_at(301)).select("last_seen_utc")) == shown


def test_settle_delay_reorders_late_message_across_batches(feed):
    feed.deliver(
        feed_status_changes,
        _make_message(0),
        _make_message(20, batteryPercent=0),
        settle_seconds=15,
    )
    changes = feed.deliver(
        feed_status_changes,
        _make_message(10, batteryPercent=9),
        _make_message(99),
        settle_seconds=15,
    )
    transitions = collect_rows(changes.read().select("old_status", "new_status"))
    assert_same_rows(
        transitions, [(None, "Healthy"), ("Healthy", "Warning"), ("Warning", "Dead")]
    )


def test_late_message_is_ordered_after_emitted_rows_without_settle_delay(feed):
    feed.deliver(send_notices, _make_message(100, alertType="LOW_BATTERY"))
    notices = feed.deliver(
        send_notices,
        _make_message(0, alertType="LOW_BATTERY"),
        _make_message(160, alertType="LOW_BATTERY"),
    )
    sent_notices = collect_rows(
        notices.read().select("notified_at", "suppressed_before")
    )
    assert_same_rows(sent_notices, [(_micros(100), 0), (_micros(160), 1)])


def test_late_report_merges_two_sessions(feed):
    sessions = feed.deliver(keep_sessions, _make_message(0), _make_message(60))
    assert sessions.read().count() == 2
    sessions = feed.deliver(
        keep_sessions, _make_message(500, happened=30), _make_message(9000)
    )
    session_rows = collect_rows(
        sessions.read().select("session_start", "session_end", "messages")
    )
    assert_same_rows(
        session_rows, [(_micros(0), _micros(60), 3), (_micros(9000), _micros(9000), 1)]
    )


def test_dedup_quarantines_invalid_event_times_and_uses_no_state_store(feed):
    feed.deliver(
        deduplicate_events,
        _make_message(0),
        _make_message(1, happened=602),
        _make_message(2, timestampUtc="soon"),
    )
    feed.deliver(
        deduplicate_events,
        _make_message(600, happened=0, batteryPercent=1),
        _make_message(9000),
    )
    outputs = feed.deliver(deduplicate_events, _make_message(9001))
    events = collect_rows(outputs.events.read().select("event_time", "battery_percent"))
    assert_same_rows(events, [(_micros(second), 50.0) for second in (0, 9000, 9001)])
    assert sorted(
        collect_rows(outputs.set_aside.read(feed.spark).select("msg_offset"))
    ) == [(1,), (2,)]
    assert not Path(feed.home, "checkpoints/events/state").exists()


def test_alert_list_expires_when_idle_for_its_ttl(feed):
    def start_stream(job, messages):
        recent_alerts = RecentAlerts(job)
        start_alert_stores(job, messages, recent_alerts)
        return recent_alerts

    feed.deliver(start_stream, _make_message(0, alertId="expired"))
    recent_alerts = feed.deliver(
        start_stream,
        _make_message(300, alertId="older"),
        _make_message(599, happened=5, alertId="newest"),
    )
    assert sorted(
        collect_rows(recent_alerts.read().select("list_index", "alert_id"))
    ) == [(0, "newest"), (1, "older")]
    assert sorted(
        collect_rows(recent_alerts.view(_at(898)).select("list_position", "alert_id"))
    ) == [(1, "older"), (2, "newest")]
    assert recent_alerts.view(_at(899)).isEmpty()


def test_ttl_applies_to_all_keys_and_active_set_expires_as_a_whole(feed):
    def start_stream(job, messages):
        return materialize_read_model(
            job, messages, messages, lifetime_seconds=10, forget_expired=True
        )

    def list_entries(model):
        return sorted(
            f"{key.removeprefix('fleet:')} {entry}".strip()
            for key, entry, *_ in collect_rows(model.entries())
        )

    model = feed.deliver(
        start_stream,
        *(
            _make_message(time, roverId=name, alertId=name)
            for time, name in zip((0, 9, 18), "abb")
        ),
    )
    alert_entries = [f"alerts:latest {index}" for index in range(3)]
    assert list_entries(model) == [
        "alert:b",
        *alert_entries,
        "rover:b:latest",
        "rovers:active a",
        "rovers:active b",
    ]
    model = feed.deliver(start_stream, _make_message(28, roverId="c", alertId="c"))
    assert list_entries(model) == [
        "alert:c",
        "alerts:latest 0",
        "rover:c:latest",
        "rovers:active c",
    ]
    assert RecentAlerts(JobReader(feed.spark, feed.home)).view(_at(38)).isEmpty()
    model.evict(_at(38))
    assert list_entries(model) == []


def test_latest_report_per_rover_is_computed_once_and_passed_to_callback(feed):
    calls = []

    def record_call(latest_df, accepted_df, batch_id):
        uncached_plan = (
            latest_df._jdf.queryExecution()
            .optimizedPlan()
            .toString()
            .split("InMemoryRelation")[0]
        )
        calls.append(
            (
                "Aggregate" in uncached_plan,
                sorted(collect_rows(latest_df.select("rover_id", "msg_time"))),
                accepted_df.count(),
            )
        )

    start_stream = partial(keep_expiring_state, on_renew=record_call)
    feed.deliver(
        start_stream,
        _make_message(0),
        _make_message(1),
        _make_message(2, happened=0),
        _make_message(2, roverId="b"),
    )
    states = feed.deliver(
        start_stream,
        _make_message(3, happened=1),
        _make_message(302, happened=0, roverId="b"),
    )
    assert calls == [
        (False, [("a", _micros(1)), ("b", _micros(2))], 3),
        (False, [("b", _micros(302))], 1),
    ]
    counts = collect_rows(
        states.read().select("rover_id", "accepted", "rejected", "revivals")
    )
    assert_same_rows(counts, [("a", 2, 2, 0), ("b", 2, 0, 1)])


def _materialize_read_model_with_eviction(job, messages):
    return materialize_read_model(
        job, messages, messages, lifetime_seconds=10, forget_expired=True
    )


def test_evicting_model_handles_nulls_duplicates_and_batches_without_ttl_refresh(feed):
    null_id_message = _make_message(1, eventId=None)
    null_payload_message = _make_message(4) | {"msg_value": None}
    first_batch = (
        _make_message(0, roverId="", eventId="blank"),
        null_id_message,
        null_id_message,
        _make_message(2, roverId=None, eventId="nobody"),
    )
    feed.deliver(_materialize_read_model_with_eviction, *first_batch)
    feed.deliver(
        _materialize_read_model_with_eviction,
        _make_message(3, happened=1, eventId="tie"),
    )
    model = feed.deliver(_materialize_read_model_with_eviction, null_payload_message)
    model.evict(_at(10))
    alert_entries = enumerate(["tie", "nobody", None, None, "blank"])
    expected = [
        ("fleet:rover:a:latest", "", None, _micros(11)),
        ("fleet:alert:", "", "tie", _micros(13)),
        *(("fleet:rovers:active", member, None, _micros(11)) for member in ("", "a")),
        *(
            ("fleet:alerts:latest", str(index), event_id, _micros(13))
            for index, event_id in alert_entries
        ),
    ]
    assert_same_rows(collect_rows(model.entries()), expected)


def test_listing_entries_right_after_eviction_skips_expiry_lookup(feed):
    model = feed.deliver(
        _materialize_read_model_with_eviction,
        _make_message(0),
        _make_message(5, roverId="b"),
    )
    context = feed.spark.sparkContext
    model.evict(_at(12))
    context.setLocalProperty("spark.jobGroup.id", feed.home)
    entries_df = model.entries(just_evicted=True)
    context.setLocalProperty("spark.jobGroup.id", None)
    assert not context.statusTracker().getJobIdsForGroup(feed.home)
    assert_same_table(entries_df, model.entries())


def test_progress_persists_across_restarts_and_counts_retried_batch_once(feed):
    feed.spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")
    rate_limited_topic = FolderTopic(feed.topic.path, files_per_batch=1)
    for run in range(2):
        for _ in range(2):
            feed.add(
                _make_message(run),
                _make_message(run, batteryPercent=5),
                _make_message(run, eventId=None),
            )
        delete_last_commits(Path(feed.home))
        with StreamJob(feed.spark, feed.home) as job:
            clean, alerts = start_ingest_to_folders(
                job, rate_limited_topic, keep_progress=run == 0
            )
    feed.add(_make_message(9))
    positions_df = positions(JobReader(feed.spark.newSession(), feed.home), feed.topic)
    totals = collect_rows(
        positions_df.select(
            "sink", "messages", "records", "last_offset", "backlog", "batches"
        )
    )
    assert_same_rows(
        totals,
        [
            ("clean", 12, 8, 11, 1, 4),
            ("lake", 12, 8, 11, 1, 4),
            ("alerts", 12, 4, 11, 1, 4),
        ],
    )
    sinks = (
        clean.read(feed.spark),
        read_lake(feed.spark, job.path("lake")),
        alerts.read(feed.spark),
    )
    assert [sink.count() for sink in sinks] == [8, 8, 4]


def test_progress_tracking_reads_each_message_once_per_sink(feed):
    feed.add(
        _make_message(0),
        _make_message(1, batteryPercent=5),
        _make_message(2, eventId=None),
    )
    with StreamJob(feed.spark, feed.home) as job:
        start_ingest_to_folders(job, feed.topic, keep_progress=True)
    input_counts = {
        name: sum(batch.numInputRows for batch in query.recentProgress)
        for name, query in job.queries.items()
    }
    assert input_counts == {"clean": 3, "lake": 3, "alerts": 3}


def test_progress_counts_rejected_and_duplicate_messages_without_changing_output(feed):
    low_battery_message = _make_message(0, batteryPercent=5)
    malformed_messages = [
        _make_message(1) | {"msg_value": value, "partition_id": 1}
        for value in (None, b"", b"{", b"[]", b"\xff")
    ]
    feed.add(
        low_battery_message,
        low_battery_message,
        _make_message(1, roverId=None, timestampUtc="soon"),
        _make_message(2, eventId=None, batteryPercent=5),
    )
    feed.add(*malformed_messages)
    outputs = []
    for keep_progress in (False, True):
        with StreamJob(feed.spark, f"{feed.home}-{keep_progress}") as job:
            clean, alerts = start_ingest_to_folders(job, feed.topic, keep_progress)
        outputs.append(
            [
                clean.read(feed.spark),
                read_lake(feed.spark, job.path("lake")),
                alerts.read(feed.spark),
            ]
        )
    for untracked_df, tracked_df in zip(*outputs):
        assert_same_table(tracked_df, untracked_df)
    totals = collect_rows(
        positions(job, feed.topic).select(
            "sink", "partition_id", "messages", "records", "last_offset"
        )
    )
    malformed_totals = [(sink, 1, 5, 0, 8) for sink in ("clean", "lake", "alerts")]
    assert_same_rows(
        totals,
        [
            ("clean", 0, 4, 3, 3),
            ("lake", 0, 4, 3, 3),
            ("alerts", 0, 4, 2, 3),
            *malformed_totals,
        ],
    )


def test_one_failing_query_stops_the_others(feed):
    def fail_batch(batch_df, batch_id):
        raise RuntimeError("sink is full")

    feed.add(_make_message(0))
    job = StreamJob(feed.spark, feed.home, trigger_seconds=0.2)
    with pytest.raises(StreamingQueryException, match="sink is full"), job:
        job.start(
            "healthy", feed.topic.read_stream(feed.spark).writeStream.format("noop")
        )
        job.queries["healthy"].processAllAvailable()
        job.for_each_batch("broken", feed.topic.read_stream(feed.spark), fail_batch)
    states = {
        row.output: (row.state, bool(row.failure))
        for row in records(build_progress_report(job, feed.topic))
    }
    assert states == {"healthy": ("stopped", False), "broken": ("failed", True)}


def test_ingest_stops_when_any_query_stops_and_reports_backlog(feed):
    feed.add(_make_message(0), _make_message(1, batteryPercent=5))
    original_settings = [
        feed.spark.conf.get(setting, None) for setting in STREAM_DEFAULTS
    ]
    with StreamJob(feed.spark, feed.home, trigger_seconds=0.2) as job:
        start_ingest_to_folders(job, feed.topic, keep_progress=True)
        for query in job.queries.values():
            query.processAllAvailable()
        assert not job.wait(timeout_seconds=0.1)
        job.queries["lake"].stop()
    assert not feed.spark.streams.active
    assert [
        feed.spark.conf.get(setting, None) for setting in STREAM_DEFAULTS
    ] == original_settings
    feed.add(_make_message(2), _make_message(3), _make_message(4))
    report_df = build_progress_report(job, feed.topic).select(
        "output", "input_rows", "output_rows", "backlog_messages"
    )
    assert_same_rows(
        collect_rows(report_df),
        [("clean", 2, 2, 3), ("lake", 2, 2, 3), ("alerts", 2, 1, 3)],
    )


@parametrize_job("stream_progress_monitor", "sample")
def test_monitor_accounts_for_every_message(result, data_dir):
    counts_sql = "-- uses: raw_messages\nSELECT count(*) AS n, count(event_id) AS accepted FROM raw_messages"
    (topic_counts,) = select(data_dir, counts_sql)
    outputs = {row.output: row for row in records(result)}
    assert {
        (row.input_rows, row.backlog_messages, row.failure) for row in outputs.values()
    } == {(topic_counts.n, 0, None)}
    assert (
        outputs["alerts"].output_rows
        < outputs["clean"].output_rows
        == outputs["lake"].output_rows
        == topic_counts.accepted
    )
